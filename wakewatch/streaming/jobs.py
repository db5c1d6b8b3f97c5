"""Structured Streaming versions of ingest, thinning, counts and detection.

Every stream keeps its progress in a checkpoint folder, so a stopped query
started again with the same folders resumes without losing or repeating input.

* ``ingest_stream`` judges each row on its own, so it is stateless and appends
  to a file sink, which commits each batch exactly once.
* ``daily_counts_stream`` and ``downsample_stream`` are streaming aggregations in
  update mode; their state lives in the state store and changed keys go to an
  upsert log. No watermark is set, because late rows must still count.
* ``closest_approach_stream`` and ``suspected_collisions_stream`` depend on whole
  tracks (jumps, stationarity, verification against later pings); each batch
  re-examines only the vessels it brings rows for (see
  :mod:`wakewatch.streaming.detection`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.geo import time_bucket
from wakewatch.functions.ordering import PING_ORDER, PING_TIEBREAK, order_key
from wakewatch.operators import ingest as ing
from wakewatch.sources.tables import PING_COLUMNS, PING_SCHEMA, RAW_SCHEMA
from wakewatch.streaming import detection
from wakewatch.streaming.sinks import latest_per_key, read_log, write_batch
from wakewatch.workspace import join, run_folder


def stream_table(spark: SparkSession, folder: str, schema, pattern: str = "*.parquet",
                 max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_input(spark: SparkSession, tables_dir: str, name: str, schema,
                 max_files: int | None = None) -> DataFrame:
    """A stream of table ``name`` in ``tables_dir``, stored either as a folder of
    Parquet files or as a single Parquet file."""
    path = join(tables_dir, f"{name}.parquet")
    if is_folder(spark, path):
        return stream_table(spark, path, schema, max_files=max_files)
    return stream_table(spark, tables_dir, schema, f"{name}.parquet", max_files)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- ingest ------------------------------------------------------------------------

def ingest_stream(raw: DataFrame, sink: str, checkpoint: str, config: Config = DEFAULT,
                  available_now: bool = True) -> StreamingQuery:
    """Types and judges each arriving raw row and appends accepted pings to ``sink``."""
    writer = (ing.ingest(raw, config).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_ingest(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                     folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "streaming_ingest")
    raw = stream_input(spark, tables_dir, "ais_raw", RAW_SCHEMA)
    _run(ingest_stream(raw, join(folder, "pings"), join(folder, "checkpoint"), config))
    return spark.read.schema(PING_SCHEMA).parquet(join(folder, "pings"))


# -- per-file counts -----------------------------------------------------------------

_COUNT_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("accepted_rows", T.LongType()),
])


def daily_counts_stream(raw: DataFrame, sink: str, checkpoint: str, config: Config = DEFAULT,
                        available_now: bool = True) -> StreamingQuery:
    """Running raw and accepted row counts per source file, into an upsert log."""
    v = ing.with_verdict(raw, config)
    counts = v.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count(F.when(F.col("rule").isNull(), 1)).alias("accepted_rows"),
    )
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, sink, bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    log = read_log(spark, sink, _COUNT_SCHEMA)
    return latest_per_key(log, ["source_file"])


def streaming_daily_counts(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                           folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "streaming_daily_counts")
    raw = stream_input(spark, tables_dir, "ais_raw", RAW_SCHEMA)
    _run(daily_counts_stream(raw, join(folder, "counts"), join(folder, "checkpoint"), config))
    return read_daily_counts(spark, join(folder, "counts"))


# -- thinning ------------------------------------------------------------------------

def downsample_stream(pings: DataFrame, sink: str, checkpoint: str, config: Config = DEFAULT,
                      available_now: bool = True) -> StreamingQuery:
    """First ping per vessel and minute, whenever it arrives, into an upsert log.

    The state keeps, per (vessel, bucket), the least row in ping order; a late row
    that comes first replaces it and the key is written again."""
    order = [*PING_ORDER, *[c for c in PING_TIEBREAK if c in pings.columns]]
    payload = F.struct(*[F.col(c) for c in PING_COLUMNS])
    b = pings.withColumn("bucket", time_bucket(F.col("epoch_s"), config.bucket_s))
    first = b.groupBy("mmsi", "bucket").agg(F.min(F.struct(order_key(order).alias("k"), payload.alias("p"))).alias("_m"))
    out = first.select(*[F.col(f"_m.p.{c}").alias(c) for c in PING_COLUMNS], "bucket")
    writer = (out.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: write_batch(df, sink, bid)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_downsampled(spark: SparkSession, sink: str) -> DataFrame:
    schema = T.StructType(list(PING_SCHEMA.fields) + [T.StructField("bucket", T.LongType(), True)])
    return latest_per_key(read_log(spark, sink, schema), ["mmsi", "bucket"]).select(*schema.names)


def streaming_downsample(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                         folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "streaming_downsample")
    pings = stream_input(spark, tables_dir, "ais_pings", PING_SCHEMA)
    _run(downsample_stream(pings, join(folder, "down"), join(folder, "checkpoint"), config))
    return read_downsampled(spark, join(folder, "down"))


# -- whole-track detection -----------------------------------------------------------

def closest_approach_stream(pings: DataFrame, folder: str, config: Config = DEFAULT,
                            available_now: bool = True, keep_ranked: bool = False) -> StreamingQuery:
    """Maintains the closest approach of every vessel pair, cleaning included, as
    pings arrive; each batch re-examines only the vessels it brings rows for."""
    writer = (pings.writeStream.option("checkpointLocation", join(folder, "checkpoint"))
              .foreachBatch(lambda df, bid: detection.update(df, bid, folder, config, keep_ranked)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def suspected_collisions_stream(pings: DataFrame, folder: str, config: Config = DEFAULT,
                                available_now: bool = True) -> StreamingQuery:
    """Maintains ranked suspected collisions as pings arrive and rewrites the
    ranked table after every batch; an event reported early is withdrawn once
    both vessels are seen moving on."""
    return closest_approach_stream(pings, folder, config, available_now, keep_ranked=True)


def streaming_close_encounters(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                               folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "streaming_close_encounters")
    pings = stream_input(spark, tables_dir, "ais_pings", PING_SCHEMA)
    _run(closest_approach_stream(pings, folder, config))
    return detection.current_events(spark, folder)


def streaming_suspected_collisions(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                                   folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "streaming_suspected_collisions")
    pings = stream_input(spark, tables_dir, "ais_pings", PING_SCHEMA)
    _run(suspected_collisions_stream(pings, folder, config))
    return detection.current_ranked(spark, folder)
