"""Global ranks without moving a whole table into one task.

``row_number()`` over an unpartitioned window sorts everything in a single task.
Here rows are first grouped by a coarse, order-preserving key (for example the
distance in millimetres); the groups are counted with partial aggregation, a
small window over the group counts gives each group its starting rank, and rows
are numbered inside their own group only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, order: Sequence[Column], coarse: Column, scope: Sequence[str] = (),
            name: str = "rank") -> DataFrame:
    """Adds a dense 1-based ``name`` column in ``order`` within each ``scope``.

    ``coarse`` must not decrease along ``order`` (rows with a smaller coarse value
    come first). Its distinct values should be far fewer than the rows; that
    summary is the only part that is windowed without a partition key beyond
    ``scope``.
    """
    g = df.withColumn("_g", coarse)
    counts = g.groupBy(*scope, "_g").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*scope).orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*scope, "_g", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*scope, "_g").orderBy(*order)
    numbered = g.join(offsets, on=[*scope, "_g"], how="inner")
    rank = (F.row_number().over(inner) + F.col("_off")).cast("bigint")
    return numbered.withColumn(name, rank).drop("_g", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ranks 1..k. Spark keeps only ``k``
    rows per task before the final merge, so this is a report limit, not a scan cap."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
