"""SimHash fingerprints of documents, and a search for those that are close.

Each word of a text votes with its weight on the 128 bits of a fingerprint: for a
bit where its hash has a one, against where it has a zero. Similar texts get
fingerprints that differ in few bits. Long words tell documents apart better than
short ones, so a word's weight grows with its length.

Everything is DataFrame expressions. Votes are summed two bits at a time in the
halves of one number, without a Python worker.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakewatch.workspace import materialize

BITS = 128
WHITE_SPACE = r"[\x20\x09-\x0D]+"
TWO_HALVES = (1 << 32) + 1
LOWEST_ID = -(2**63)


def term_weight(term: Column) -> Column:
    """1 for words of up to three characters, 4 more for each further one; 0 for no word."""
    return F.when(F.coalesce(F.length(term), F.lit(0)) > 0, 1 + 4 * F.greatest(F.length(term) - 3, F.lit(0))).otherwise(0).cast("long")


def fingerprint(texts: DataFrame, keys: list[str]) -> DataFrame:
    """The fingerprint of each row's ``text`` as two numbers, ``high`` and ``low``.

    ``keys`` name the columns that identify a row; they are kept. If ``texts`` is
    already partitioned by some of them, nothing is shuffled. An empty text has
    the fingerprint 0.
    """
    terms = texts.select(*keys, F.explode(F.split("text", WHITE_SPACE)).alias("term")).select(
        *keys, F.xxhash64("term").alias("low"), term_weight(F.col("term")).alias("weight")).withColumn("high", F.xxhash64("low"))
    votes = [F.sum(F.col("weight") * F.shiftrightunsigned(half, k).bitwiseAND(F.lit(TWO_HALVES))).alias(f"{half}_{k}")
             for half in ("high", "low") for k in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)

    def bits(half: str) -> str:
        ones = [f"if(2 * ({half}_{k} & 4294967295) > total, {1 << k}L, 0L) | shiftleft(if(2 * shiftrightunsigned({half}_{k}, 32) > total, 1L, 0L), {k + 32})"
                for k in range(32)]
        return " | ".join(ones)

    return counted.select(*keys, F.expr(bits("high")).alias("high"), F.expr(bits("low")).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def likeness(a: str, b: str) -> Column:
    """The share of equal bits of two fingerprints, structs of ``high`` and ``low``."""
    differ = F.bit_count(F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high"))) + F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low")))
    return 1 - differ / F.lit(float(BITS))


def near_fingerprints(fingerprints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart.

    ``fingerprints`` has a column ``fingerprint`` of 32 hexadecimal digits; nulls take no
    part and equal ones count once. Returns ``a``, ``b`` (a < b) and ``distance``. The digits
    are cut into ``blocks``. Fingerprints within the radius agree in at least
    ``blocks - radius`` of them, so there is one table for each choice of that many
    blocks, and only fingerprints that agree in all of them are compared.
    """
    if blocks <= radius:
        raise ValueError("blocks must exceed radius")
    digits = BITS // 4
    cuts = [digits * i // blocks for i in range(blocks + 1)]
    tables = [F.concat(F.lit(f"{i}:"), *[F.substring("fingerprint", cuts[c] + 1, cuts[c + 1] - cuts[c]) for c in chosen])
              for i, chosen in enumerate(combinations(range(blocks), blocks - radius))]
    half = lambda start: F.conv(F.substring("fingerprint", start, 16), 16, -10).cast("long")
    filed = fingerprints.select("fingerprint").where("fingerprint is not null").distinct().select(
        "fingerprint", half(1).alias("high"), half(17).alias("low"), F.explode(F.array(*tables)).alias("key"))
    distance = F.expr("bit_count(a.high ^ b.high) + bit_count(a.low ^ b.low)")
    return filed.alias("a").join(filed.alias("b"), F.expr("a.key = b.key and a.fingerprint < b.fingerprint")).where(
        distance <= radius).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"), distance.alias("distance")).distinct()


def id_ranges(documents: DataFrame) -> list[int]:
    """Ids that cut the rows into about four ranges of equal size for each shuffle partition.

    Each is the id of a row, and the first is the smallest of all.
    """
    n = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = documents.agg(F.percentile_approx("doc_id", [i / n for i in range(n)], 10 * n).alias("ids"), F.min("doc_id").alias("first")).first()
    return sorted({found["first"], *(found["ids"] or [])} - {None})


def range_of(doc_id: Column, starts: list[int]) -> Column:
    """The number of the range an id falls into, from 1, looked up in two steps."""
    step = max(1, round(len(starts) ** 0.5))
    below = lambda ids: F.size(F.filter(ids, lambda s: s <= doc_id))
    coarse = below(F.array(*[F.lit(s) for s in starts[::step]]))
    return (coarse - 1) * step + below(F.slice(F.array(*[F.lit(s) for s in starts]), (coarse - 1) * step + 1, step))


def with_next(documents: DataFrame) -> DataFrame:
    """Adds to each document the ``text`` of the next by ``doc_id``, the first following the last.

    The rows are shuffled once, by ranges of ids. Each row also gets its ``range`` and its
    ``place`` in it, which together identify it.
    """
    starts = id_ranges(documents)
    if not starts:
        return documents.selectExpr("*", "text as next_text", "1 as range", "1 as place")
    placed = documents.withColumn("range", range_of(F.col("doc_id"), starts))
    order = Window.partitionBy("range").orderBy("doc_id", "text")
    within = placed.withColumn("place", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order))
    following = dict(zip(starts, [len(starts), *range(1, len(starts))], strict=True))
    before = F.element_at(F.create_map(*[F.lit(x) for pair in following.items() for x in pair]), F.col("doc_id"))
    firsts = documents.where(F.col("doc_id").isin(starts)).groupBy(before.alias("range")).agg(F.min("text").alias("first_text"))
    return within.join(firsts, "range", "left").withColumn("next_text", F.coalesce("next_text", "first_text")).drop("first_text")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints every whole text, and the text with its second half replaced.

    The last ``floor(n_chars / 2)`` characters give way to as many from the start of the
    next document by ``doc_id`` (or all it has). Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the likeness of the
    fingerprint to the edited text's and to the next document's: ``near_edited``,
    ``near_next``. A null text counts as empty; a null ``doc_id`` comes first; rows with the
    same id follow each other in order of text. Other columns are not read.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = with_next(texts).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    versions = edited.select(
        "range", "place", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprint(versions, ["range", "place", "doc_id", "n_chars", "edited_sha256", "version"])
    side = lambda v: F.max(F.when(F.col("version") == v, F.struct("high", "low")))
    both = materialize(prints.groupBy("range", "place", "doc_id", "n_chars", "edited_sha256").agg(
        side(0).alias("own"), side(1).alias("changed")))
    order = Window.partitionBy("range").orderBy("place")
    ranges = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = both.where("place = 1").select(
        F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(ranges)).alias("range"), F.col("own").alias("first"))
    near = both.withColumn("following", F.lead("own").over(order)).join(firsts, "range", "left").withColumn(
        "following", F.coalesce("following", "first"))
    return near.select(
        F.nullif("doc_id", F.lit(LOWEST_ID)).alias("doc_id"), "n_chars", "edited_sha256",
        as_text(F.col("own.high"), F.col("own.low")).alias("fingerprint"),
        as_text(F.col("changed.high"), F.col("changed.low")).alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, with how far they move when half the text changes."""
    return fingerprint_edits(spark.read.parquet(f"{tables}/documents.parquet"))
