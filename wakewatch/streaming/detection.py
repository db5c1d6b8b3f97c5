"""Incremental detection over a stream of pings.

Cleaning depends on a vessel's whole track (jumps on the predecessor, stationarity
on the whole spread), and a pair's closest approach depends only on the cleaned
tracks of its two vessels, so a micro-batch only changes what involves the
vessels it brings rows for. Two paths keep the work proportional to what changed:

* **Append path.** A vessel whose new rows all come after its last row in ping
  order, and whose moving status does not flip, keeps everything it had: the
  new rows are checked for jumps against the stored last row, appended to its
  cleaned pings, and only its new minutes are searched for encounters. Pair
  rows are merged by taking the minimum distance.
* **Reset path.** A new vessel, one with rows arriving out of order, or one that
  starts or stops counting as moving is re-cleaned from its whole history (read
  from its vessel-bucket folders of the input log). Every pair involving it is
  recomputed, and its older pair rows stop counting.

Per vessel, a small state row holds its last input ping, the extent of its
jump-free pings, whether it moves, and its last moving time. Every write is
keyed by batch id and overwrites, and reads during a batch see only earlier
batches and what that batch has written so far, so a batch replayed after a
failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.geo import distance_nm, time_bucket
from wakewatch.functions.ordering import PING_ORDER, order_key
from wakewatch.operators import encounters as enc
from wakewatch.operators import events as ev
from wakewatch.operators import tracks as tr
from wakewatch.sources.tables import PING_COLUMNS, PING_SCHEMA
from wakewatch.streaming.sinks import BATCH, latest_snapshot, read_log, write_batch
from wakewatch.workspace import join, materialize

VESSEL_BUCKETS = 64
_VESSELS = T.StructType([T.StructField("mmsi", T.StringType())])
_KEY = T.StructType([
    T.StructField("n0", T.BooleanType()), T.StructField("v0", T.LongType()),
    T.StructField("n1", T.BooleanType()), T.StructField("v1", T.DoubleType()),
    T.StructField("n2", T.BooleanType()), T.StructField("v2", T.DoubleType()),
    T.StructField("n3", T.BooleanType()), T.StructField("v3", T.DoubleType()),
    T.StructField("n4", T.BooleanType()), T.StructField("v4", T.StringType()),
])
STATE_SCHEMA = T.StructType([
    T.StructField("mmsi", T.StringType()),
    T.StructField("last_key", _KEY),
    T.StructField("last_epoch", T.LongType()),
    T.StructField("last_lat", T.DoubleType()),
    T.StructField("last_lon", T.DoubleType()),
    T.StructField("min_lat", T.DoubleType()),
    T.StructField("max_lat", T.DoubleType()),
    T.StructField("min_lon", T.DoubleType()),
    T.StructField("max_lon", T.DoubleType()),
    T.StructField("moving", T.BooleanType()),
    T.StructField("jf_last_moving_s", T.LongType()),
])
_INPUT_SCHEMA = T.StructType(list(PING_SCHEMA.fields) + [T.StructField("vb", T.IntegerType())])


def _events_schema() -> T.StructType:
    s, d, lg = T.StringType(), T.DoubleType(), T.LongType()
    fields = []
    for side in ("a", "b"):
        fields += [T.StructField(f"mmsi_{side}", s), T.StructField(f"name_{side}", s),
                   T.StructField(f"lat_{side}", d), T.StructField(f"lon_{side}", d),
                   T.StructField(f"ts_{side}", lg)]
    return T.StructType(fields + [T.StructField("dist_m", d)])


EVENTS_SCHEMA = _events_schema()
RANKED_SCHEMA = T.StructType([T.StructField("rank", T.LongType())] + list(EVENTS_SCHEMA.fields))


def _bucket(mmsi: Column) -> Column:
    return F.pmod(F.xxhash64(mmsi), F.lit(VESSEL_BUCKETS)).cast("int")


def _paths(folder: str) -> dict[str, str]:
    return {k: join(folder, k) for k in ("input", "reset", "state", "cleaned", "events", "ranked")}


def _log(spark: SparkSession, folder: str, name: str, schema: T.StructType, upto: int | None) -> DataFrame:
    log = read_log(spark, _paths(folder)[name], schema)
    return log if upto is None else log.filter(F.col(BATCH) <= upto)


def _last_reset(spark: SparkSession, folder: str, upto: int | None) -> DataFrame:
    return _log(spark, folder, "reset", _VESSELS, upto).groupBy("mmsi").agg(F.max(BATCH).alias("_reset"))


def current_state(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """Per vessel, its latest state row."""
    log = _log(spark, folder, "state", STATE_SCHEMA, upto)
    values = [c for c in STATE_SCHEMA.names if c != "mmsi"]
    latest = log.groupBy("mmsi").agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_s"))
    return latest.select("mmsi", *[F.col(f"_s.{c}").alias(c) for c in values])


def current_cleaned(spark: SparkSession, folder: str, upto: int | None = None,
                    keep_batch: bool = False) -> DataFrame:
    """Cleaned pings of every vessel: those written since its last reset."""
    log = _log(spark, folder, "cleaned", PING_SCHEMA, upto)
    j = log.join(_last_reset(spark, folder, upto), on="mmsi", how="inner").filter(F.col(BATCH) >= F.col("_reset"))
    return j.select(*PING_COLUMNS, *([BATCH] if keep_batch else []))


def current_moving(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """Per vessel, its last moving ping time among cleaned pings (none when stationary)."""
    s = current_state(spark, folder, upto)
    return s.filter(F.col("moving") & F.col("jf_last_moving_s").isNotNull()).select(
        "mmsi", F.col("jf_last_moving_s").alias("last_moving_s"))


def current_events(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    """Closest approach of every vessel pair over all pings seen so far: the least
    distance among pair rows written since the later of the two vessels' resets."""
    log = _log(spark, folder, "events", EVENTS_SCHEMA, upto)
    reset = _last_reset(spark, folder, upto)
    ra = reset.select(F.col("mmsi").alias("mmsi_a"), F.col("_reset").alias("_ra"))
    rb = reset.select(F.col("mmsi").alias("mmsi_b"), F.col("_reset").alias("_rb"))
    valid = (log.join(ra, on="mmsi_a", how="inner").join(rb, on="mmsi_b", how="inner")
                .filter(F.col(BATCH) >= F.greatest("_ra", "_rb")))
    return enc.closest_approach(valid.select(*EVENTS_SCHEMA.names))


def current_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked suspected collisions written by the latest batch."""
    return latest_snapshot(read_log(spark, _paths(folder)["ranked"], RANKED_SCHEMA))


def ranked_now(spark: SparkSession, folder: str, upto: int | None = None) -> DataFrame:
    return ev.suspected_collisions(current_events(spark, folder, upto), last=current_moving(spark, folder, upto))


def _pairs_touching(close: DataFrame, marks: DataFrame) -> DataFrame:
    """Encounter rows where either side matches ``marks``: vessels (column mmsi) or
    pings (columns mmsi and epoch_s)."""
    by_ping = "epoch_s" in marks.columns

    def side(s: str) -> tuple[DataFrame, list[str]]:
        cols = [F.col("mmsi").alias(f"mmsi_{s}")] + ([F.col("epoch_s").alias(f"ts_{s}")] if by_ping else [])
        keys = [f"mmsi_{s}"] + ([f"ts_{s}"] if by_ping else [])
        return marks.select(*cols, F.lit(True).alias(f"_m{s}")).dropDuplicates(keys), keys

    ma, ka = side("a")
    mb, kb = side("b")
    j = close.join(ma, on=ka, how="left").join(mb, on=kb, how="left")
    return j.filter(F.col("_ma").isNotNull() | F.col("_mb").isNotNull()).select(*EVENTS_SCHEMA.names)


def _search(cleaned: DataFrame, lo: int, hi: int, config: Config) -> DataFrame:
    b = time_bucket(F.col("epoch_s"), config.bucket_s)
    nearby = cleaned.filter(b.between(lo - 1, hi + 1))
    return enc.close_encounters(tr.downsample(nearby, config=config), config=config)


def _state_of_history(history: DataFrame, config: Config) -> tuple[DataFrame, DataFrame]:
    """Cleaned pings and state rows of vessels cleaned from their whole history."""
    key = order_key(PING_ORDER)
    # Written once: the state rows and the cleaned pings both read it.
    jf = materialize(tr.drop_speed_jumps(history, config=config))
    ext = jf.groupBy("mmsi").agg(
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.max(F.when(F.col("sog") > 0, F.col("epoch_s"))).alias("jf_last_moving_s"),
    )
    last = history.groupBy("mmsi").agg(
        F.max(key).alias("last_key"),
        F.max_by(F.struct("epoch_s", "lat", "lon"), key).alias("_l"),
    )
    state = (last.join(ext, on="mmsi", how="left")
                 .withColumn("moving", _moving(config))
                 .select("mmsi", "last_key", F.col("_l.epoch_s").alias("last_epoch"),
                         F.col("_l.lat").alias("last_lat"), F.col("_l.lon").alias("last_lon"),
                         "min_lat", "max_lat", "min_lon", "max_lon", "moving", "jf_last_moving_s"))
    movers = state.filter("moving").select("mmsi")
    cleaned = jf.join(movers, on="mmsi", how="left_semi").select(*PING_COLUMNS)
    return cleaned, state


def _moving(config: Config) -> Column:
    d = F.lit(config.min_move_deg)
    return F.coalesce(((F.col("max_lat") - F.col("min_lat")) >= d) | ((F.col("max_lon") - F.col("min_lon")) >= d),
                      F.lit(False))


def _has_batches_before(spark: SparkSession, path: str, n: int) -> bool:
    """Whether a log holds any batch before ``n`` (read from its folder names)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return False
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH}=") and int(name.split("=", 1)[1]) < n:
            return True
    return False


def update(batch: DataFrame, batch_id: int, folder: str, config: Config = DEFAULT,
           keep_ranked: bool = False) -> None:
    """Folds one micro-batch of pings into the detection state under ``folder``."""
    spark = batch.sparkSession
    p = _paths(folder)
    n = int(batch_id)
    before = n - 1
    key = order_key(PING_ORDER)

    rows = batch.select(*PING_COLUMNS).withColumn("vb", _bucket(F.col("mmsi")))
    # One file per vessel bucket and batch, rather than one per bucket and task.
    (rows.repartition("vb").write.mode("overwrite").partitionBy("vb")
         .parquet(join(p["input"], f"{BATCH}={n}")))
    rows = read_log(spark, p["input"], _INPUT_SCHEMA).filter(F.col(BATCH) == n).drop(BATCH)

    # Which touched vessels can take the append path.
    news = rows.groupBy("mmsi").agg(
        F.min(key).alias("first_key"), F.max(key).alias("new_last_key"),
        F.max_by(F.struct("epoch_s", "lat", "lon"), key).alias("_nl"),
        F.first("vb").alias("vb"),
    )
    prev = current_state(spark, folder, before)
    cand = news.join(prev, on="mmsi", how="left").withColumn(
        "_in_order", F.coalesce(F.col("first_key") > F.col("last_key"), F.lit(False)))

    # Jump check of new rows of in-order vessels against their stored last ping.
    ordered = rows.join(cand.filter("_in_order").select("mmsi", "last_epoch", "last_lat", "last_lon"), on="mmsi")
    seg = tr.with_previous(ordered, chunk_s=config.chunk_s)
    pe = F.coalesce(F.col("prev_epoch_s"), F.col("last_epoch"))
    pla = F.coalesce(F.col("prev_lat"), F.col("last_lat"))
    plo = F.coalesce(F.col("prev_lon"), F.col("last_lon"))
    gap = F.col("epoch_s") - pe
    knots = distance_nm(pla, plo, F.col("lat"), F.col("lon")) / (gap / F.lit(3600.0))
    jump = F.coalesce(pe.isNotNull() & (gap > 0) & (knots > F.lit(config.max_knots)), F.lit(False))
    jf_new = seg.filter(~jump).select(*PING_COLUMNS)
    grown = jf_new.groupBy("mmsi").agg(
        F.min("lat").alias("n_min_lat"), F.max("lat").alias("n_max_lat"),
        F.min("lon").alias("n_min_lon"), F.max("lon").alias("n_max_lon"),
        F.max(F.when(F.col("sog") > 0, F.col("epoch_s"))).alias("n_moving_s"),
    )
    appended = (cand.filter("_in_order").join(grown, on="mmsi", how="left")
                .select("mmsi", F.col("new_last_key").alias("last_key"),
                        F.col("_nl.epoch_s").alias("last_epoch"), F.col("_nl.lat").alias("last_lat"),
                        F.col("_nl.lon").alias("last_lon"),
                        F.least("min_lat", "n_min_lat").alias("min_lat"),
                        F.greatest("max_lat", "n_max_lat").alias("max_lat"),
                        F.least("min_lon", "n_min_lon").alias("min_lon"),
                        F.greatest("max_lon", "n_max_lon").alias("max_lon"),
                        F.col("moving").alias("_was_moving"),
                        F.greatest("jf_last_moving_s", "n_moving_s").alias("jf_last_moving_s"))
                .withColumn("moving", _moving(config)))
    if _has_batches_before(spark, p["state"], n):
        fast_state = appended.filter(F.col("moving") == F.col("_was_moving")).drop("_was_moving")
        write_batch(fast_state.select(*STATE_SCHEMA.names), join(folder, "fast"), n)
        fast_state = read_log(spark, join(folder, "fast"), STATE_SCHEMA).filter(F.col(BATCH) == n).drop(BATCH)
    else:
        # Nothing seen before: every vessel is new and takes the reset path.
        fast_state = spark.createDataFrame([], STATE_SCHEMA)
    fast = fast_state.select("mmsi")

    # Reset path: everything touched that cannot append.
    resets = news.join(fast, on="mmsi", how="left_anti").select("mmsi", "vb")
    buckets = sorted(r[0] for r in resets.select("vb").distinct().collect())
    history = (read_log(spark, p["input"], _INPUT_SCHEMA).filter(F.col("vb").isin(buckets or [-1]))
               .filter(F.col(BATCH) <= n)
               .join(resets.select("mmsi"), on="mmsi", how="left_semi").select(*PING_COLUMNS))
    reset_cleaned, reset_state = _state_of_history(history, config)

    appended_cleaned = jf_new.join(fast_state.filter("moving").select("mmsi"), on="mmsi", how="left_semi")
    write_batch(reset_cleaned.unionByName(appended_cleaned), p["cleaned"], n)
    write_batch(resets.select("mmsi"), p["reset"], n)
    write_batch(reset_state.select(*STATE_SCHEMA.names).unionByName(fast_state.select(*STATE_SCHEMA.names)),
                p["state"], n)

    # Encounters: reset vessels against everything in their time span, and new
    # per-minute pings of appending vessels against everything in their minutes.
    cleaned_now = current_cleaned(spark, folder, n, keep_batch=True)
    written = cleaned_now.filter(F.col(BATCH) == n)
    found: list[DataFrame] = []
    reset_rows = written.join(resets.select("mmsi"), on="mmsi", how="left_semi")
    span = reset_rows.agg(F.min("epoch_s").alias("lo"), F.max("epoch_s").alias("hi")).first()
    if span.lo is not None:
        close = _search(cleaned_now.drop(BATCH), span.lo // config.bucket_s, span.hi // config.bucket_s, config)
        found.append(_pairs_touching(close, resets.select("mmsi")))
    new_rows = written.join(fast, on="mmsi", how="left_semi").drop(BATCH)
    span = new_rows.agg(F.min("epoch_s").alias("lo"), F.max("epoch_s").alias("hi")).first()
    if span.lo is not None:
        lo, hi = span.lo // config.bucket_s, span.hi // config.bucket_s
        close = _search(cleaned_now.drop(BATCH), lo, hi, config)
        found.append(_pairs_touching(close, new_rows.select("mmsi", "epoch_s")))
    pairs = spark.createDataFrame([], EVENTS_SCHEMA)
    for f in found:
        pairs = pairs.unionByName(f)
    write_batch(enc.closest_approach(pairs), p["events"], n)
    if keep_ranked:
        write_batch(ranked_now(spark, folder, n), p["ranked"], n)
