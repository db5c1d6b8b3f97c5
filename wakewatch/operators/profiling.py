"""Profiles of the raw feed and of staged pings: per-file counts, late rows,
repeats, categorical values and the busiest ids.

All of them are aggregations whose partial results combine inside each task before
the shuffle, so a hot id or a file full of copies shrinks to one row per task before
it moves. Only the search for repeated rows reads its input twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.parsing import file_date, utc_day
from wakewatch.operators.ingest import typed_pings, with_verdict
from wakewatch.operators.ranking import top_k


HASH_SLOTS = 1 << 26  # one bit each: 8 MB in every executor at most


def _late_flag() -> F.Column:
    ts_day = utc_day(F.col("typed_epoch_s"))
    return F.coalesce(ts_day < file_date(F.col("source_file")), F.lit(False))


def daily_feed_summary(raw: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per source file: raw rows, accepted rows, vessels among accepted rows, late
    rows, and the accepted time range."""
    v = with_verdict(raw, config)
    ok = F.col("rule").isNull()
    return v.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(ok, 1)).alias("accepted_rows"),
        F.count_distinct(F.when(ok, F.col("typed_mmsi"))).alias("vessels"),
        F.count(F.when(_late_flag(), 1)).alias("late_rows"),
        F.min(F.when(ok, F.col("typed_ts"))).alias("first_ts"),
        F.max(F.when(ok, F.col("typed_ts"))).alias("last_ts"),
    )


def late_rows(raw: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Rows reported on a day before the date of the file that delivered them."""
    t = typed_pings(raw, keep=("source_file",), fields=("ts", "mmsi", "epoch_s"))
    t = t.select("source_file", F.col("mmsi").alias("typed_mmsi"), F.col("ts").alias("typed_ts"),
                 F.col("epoch_s").alias("typed_epoch_s"))
    late = t.filter(_late_flag())
    days = F.datediff(file_date(F.col("source_file")), utc_day(F.col("typed_epoch_s")))
    return late.select("source_file", F.col("typed_mmsi").alias("mmsi"), F.col("typed_ts").alias("ts"),
                       days.cast("bigint").alias("days_late"))


def possible_repeats(df: DataFrame) -> DataFrame:
    """All rows that occur at least twice, and few others.

    Only hashes of the rows are shuffled. Those met twice set bits in a map of fixed
    size, and rows without a bit in it are unique. The more repeats there are, the
    more unique rows stay; none of the repeats is lost."""
    row_hash = F.xxhash64(*df.columns)
    slot = F.pmod(F.col("_hash"), F.lit(HASH_SLOTS))
    bucket, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    twice = df.groupBy(row_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2)
    maps = twice.groupBy(bucket.alias("_bucket")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hashed = df.withColumn("_hash", row_hash).join(F.broadcast(maps), bucket == F.col("_bucket"))
    return hashed.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*df.columns)


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Distinct rows that occur at least twice, with their number of occurrences.
    Nulls group with nulls and text compares exactly."""
    return (possible_repeats(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))
              .filter(F.col(count_name) >= 2))


def category_counts(raw: DataFrame, fields=("mobile_type", "nav_status", "ship_type")) -> DataFrame:
    """Rows per exact value of each categorical field (null a value of its own)."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])
    return (raw.select(F.inline(pairs))
               .groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows")))


def busiest_vessels(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` ids with the most raw rows (ties by id) and their share of all rows."""
    total = raw.select(F.count(F.lit(1))).scalar()
    per_id = raw.filter(F.col("mmsi").isNotNull()).groupBy("mmsi").agg(F.count(F.lit(1)).alias("rows"))
    top = top_k(per_id, [F.col("rows").desc(), F.col("mmsi").asc()], k)
    return top.select("rank", "mmsi", "rows", (F.col("rows") / total).alias("share"))


def repeat_days(pings: DataFrame) -> DataFrame:
    """Per UTC day of the staged pings: rows, distinct rows and exact repeats.

    Rows are merged when equal in every column; grouping treats NaN as equal to
    NaN and null as equal to null."""
    cols = pings.columns
    day = utc_day(F.unix_seconds(F.col("ts")))
    distinct = pings.withColumn("_day", day).groupBy("_day", *cols).agg(F.count(F.lit(1)).alias("_n"))
    return distinct.groupBy(F.col("_day").alias("day")).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("repeats", F.col("rows") - F.col("distinct_rows"))
