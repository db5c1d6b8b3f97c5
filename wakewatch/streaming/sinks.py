"""Restart-safe sinks for micro-batches.

Each micro-batch writes to a folder named by its batch id with overwrite, so a
batch replayed after a failure replaces its own earlier output instead of
adding to it. Readers combine the batch folders:

* an *upsert log* keeps, per key, the row of the latest batch (for streaming
  aggregations in update mode, whose batches carry the new value of each
  changed key);
* a *snapshot log* keeps one complete result per batch; the latest is current.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakewatch.workspace import join

BATCH = "batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to ``<path>/batch=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(join(path, f"{BATCH}={int(batch_id)}"))


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])


def read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches of a log, with their ``batch`` id; empty when nothing was written."""
    try:
        return spark.read.schema(_with_batch(schema)).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], _with_batch(schema))


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch."""
    values = [c for c in log.columns if c not in (*keys, BATCH)]
    agg = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_snapshot(log: DataFrame) -> DataFrame:
    """The rows of the latest batch, which may have none. Batches are known by their
    folders, as an empty one has no row to tell of it."""
    batches = [int(m[1]) for f in log.inputFiles() if (m := re.search(rf"/{BATCH}=(\d+)/", f))]
    return log.filter(F.col(BATCH) == F.lit(max(batches, default=-1))).drop(BATCH)
