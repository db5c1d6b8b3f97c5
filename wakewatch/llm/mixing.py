"""Mixes the sources of a corpus to target weights, measured in words.

Within a source, documents are drawn by Efraimidis-Spirakis sampling: each has an
exponential key divided by its quality weight, and the smallest keys are taken
until their words fill the source's budget. A budget above the source's size first
takes every document once, twice and so on; only the rest is drawn.

Keys are hashes of the rows, so a rerun draws the same documents. No source is
sorted as a whole: words are summed in ``KEY_RANGES`` ranges of keys, and only the
range in which the budget ends is put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakewatch.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "%&$#*|<>{}[]=_~^\\"
KEY_RANGES = 4096
MAX_BROADCAST_SOURCES = 10_000


def quality(text: Column) -> Column:
    """A weight from 0.1 to 1 that falls with the share of symbols in the text."""
    symbols = 1 - F.length(F.translate(text, SYMBOLS, "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), 1 - 4 * symbols)


def draw_key(doc_id: Column, text: Column, seed: int) -> Column:
    """The sampling key: exponential, with the document's quality as its rate."""
    # The upper 53 bits of the hash as a number above 0 and below 1.
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(u) / quality(text)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Shares all words out among the sources by weight.

    ``sizes`` has ``source`` and ``source_size``. Weights go round the sources in order
    of name, null last. No target exceeds ``max_epochs`` times its source's size; what
    that frees goes to the other sources by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("full_at", max_epochs * F.col("source_size") / F.col("weight"))
    # With sources in the order in which a rising level fills them, the level is the
    # words not yet given to full sources over the weight of the others.
    full_before = F.coalesce(F.sum(max_epochs * F.col("source_size")).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    all_words = F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    levels = limited.withColumn("level", (all_words - full_before) / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))["level"]
    target = F.least(max_epochs * F.col("source_size").cast("double"), level * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def plan_mix(keyed: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """For each source: ``source_size``, ``target``, ``epochs`` (how often every document is
    taken) and ``cut`` (documents with keys up to it are taken once more; null: none).

    ``keyed`` has ``source``, ``size`` and ``key``. The cut is where the words drawn come
    closest to the budget; rows with equal keys stay together.
    """
    ranged = keyed.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * KEY_RANGES))
    summed = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"), F.max("key").alias("last_key"))
    targets = source_targets(summed.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("int")
    budgets = targets.withColumn("epochs", epochs).withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))

    by_range = Window.partitionBy("source").orderBy("range")
    placed = summed.withColumn("before", F.sum("words").over(by_range) - F.col("words")).alias("s").join(
        budgets.alias("b"), F.expr("s.source <=> b.source")).select("s.*", "budget")
    last = placed.where("before < budget and before + words >= budget")
    by_key = Window.partitionBy("r.source").orderBy("r.key")
    inside = ranged.alias("r").join(last.alias("l"), F.expr("r.source <=> l.source and r.range = l.range")).select(
        "r.source", "r.key", "budget", "before", (F.col("before") + F.sum("r.size").over(by_key)).alias("through"))
    # Taking the row that crosses the budget pays if more than half of it lies below.
    by_key = Window.partitionBy("source").orderBy("key")
    steps = inside.distinct().withColumn("start", F.coalesce(F.lag("through").over(by_key), "before"))
    kept = steps.where("through - budget <= budget - start")
    cuts = placed.where("before + words < budget").select("source", F.col("last_key").alias("key")).unionByName(
        kept.select("source", "key")).groupBy("source").agg(F.max("key").alias("cut"))
    return budgets.alias("b").join(cuts.alias("c"), F.expr("b.source <=> c.source"), "left").select(
        "b.source", "source_size", "target", "epochs", "cut")


def with_source_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the plan's columns to each document; the plan is broadcast while it is small."""
    plan = materialize(plan)
    side = F.broadcast(plan) if plan.count() <= MAX_BROADCAST_SOURCES else plan
    return documents.alias("d").join(side.alias("p"), F.expr("d.source <=> p.source")).select(
        "d.*", "source_size", "target", (F.col("epochs") + F.when(F.col("key") <= F.col("cut"), 1).otherwise(0)).alias("times"))


def mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document.

    Returns a row for each row of ``documents`` (``doc_id``, ``text``, ``source``; other
    columns are not read): ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of
    its source) and ``taken`` (words taken, repeats counted). A null or empty text has
    size 0, and a null source is a source of its own. Equal rows are taken equally often.
    """
    text = F.coalesce("text", F.lit(""))
    sized = materialize(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), draw_key(F.col("doc_id"), text, seed).alias("key")))
    return with_source_plan(sized, plan_mix(sized, weights, max_epochs)).select(
        "doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    text = F.coalesce("text", F.lit(""))
    key = draw_key(F.col("doc_id"), text, seed).alias("key")
    sized = materialize(documents.select("source", F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), key))
    taken = with_source_plan(documents.select(F.struct("*").alias("row"), "source", key), plan_mix(sized, weights, max_epochs))
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The whole corpus mixed so that sources weigh 5, 2, 1 in turn."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet"))
