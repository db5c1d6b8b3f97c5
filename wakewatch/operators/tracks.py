"""Track cleaning: predecessors, GPS jumps, stationary vessels, thinning, grid.

A track is the pings of one vessel in ping order. One id may carry a large share
of all rows (a shared transponder), so no operator here partitions by vessel
alone: predecessors are found inside (vessel, time chunk) partitions and the
first ping of each chunk takes the last ping of the vessel's previous non-empty
chunk from a small per-chunk summary. Per-vessel totals use aggregation, which
combines partial results before the shuffle.

Every operator accepts ``scope``: extra key columns (a study area, a distance
limit) that split vessels into independent runs of the same job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.geo import cell, distance_nm, time_bucket
from wakewatch.functions.ordering import PING_ORDER, PING_TIEBREAK, order_key, sort_columns
from wakewatch.functions.parsing import utc_day
from wakewatch.sources.staging import stage
from wakewatch.workspace import join, run_folder

SEGMENT_COLUMNS = ("prev_epoch_s", "prev_lat", "prev_lon", "gap_s", "seg_nm", "implied_kn")


def _keys(scope: Sequence[str], vessel: str = "mmsi") -> list[str]:
    return [*scope, vessel]


def with_previous(
    df: DataFrame,
    carry: Sequence[str] = ("epoch_s", "lat", "lon"),
    scope: Sequence[str] = (),
    order: Sequence[str] = PING_ORDER,
    chunk_s: int = DEFAULT.chunk_s,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``<prefix><c>`` for each carried column: its value in the vessel's
    previous row in ping order (null for the first row).

    Rows are windowed per (scope, vessel, chunk of ``chunk_s`` seconds), so the
    largest task holds one vessel-chunk, not one vessel. The previous row of a
    chunk's first row is the last row of the vessel's latest earlier chunk, read
    from a per-(vessel, chunk) summary with one row per chunk.
    """
    keys = _keys(scope)
    order = [*order, *[c for c in PING_TIEBREAK if c in df.columns and c not in order]]
    chunk = time_bucket(F.col("epoch_s"), chunk_s)
    base = df.withColumn("_chunk", chunk)
    carried = F.struct(*[F.col(c).alias(c) for c in carry])

    w = Window.partitionBy(*keys, "_chunk").orderBy(*sort_columns(order))
    inner = base.withColumn("_prev", F.lag(carried).over(w))

    tails = base.groupBy(*keys, "_chunk").agg(F.max_by(carried, order_key(order)).alias("_tail"))
    wt = Window.partitionBy(*keys).orderBy("_chunk")
    carry_in = tails.select(*keys, "_chunk", F.lag("_tail").over(wt).alias("_carry"))

    joined = inner.join(carry_in, on=[*keys, "_chunk"], how="left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.select(*df.columns, *[prev[c].alias(prefix + c) for c in carry])
    return out


def track_segments(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    """Each ping with its vessel's previous ping: gap in seconds, segment length
    in nautical miles and implied speed in knots (0 for a first ping or no gap)."""
    prev = with_previous(pings, scope=scope, chunk_s=config.chunk_s)
    gap = F.col("epoch_s") - F.col("prev_epoch_s")
    seg = distance_nm(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return prev.select(
        *pings.columns,
        "prev_epoch_s", "prev_lat", "prev_lon",
        gap.alias("gap_s"),
        seg.alias("seg_nm"),
        F.when(gap > 0, seg / (gap / F.lit(3600.0))).otherwise(F.lit(0.0)).alias("implied_kn"),
    )


def jump_flag(config: Config = DEFAULT) -> Column:
    """True for a ping whose implied speed from its predecessor exceeds the limit."""
    return F.coalesce(
        F.col("prev_epoch_s").isNotNull() & (F.col("gap_s") > 0)
        & (F.col("implied_kn") > F.lit(config.max_knots)),
        F.lit(False),
    )


def drop_speed_jumps(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    """Drops GPS jumps in one pass against the previous input ping, kept or not."""
    seg = track_segments(pings, scope, config)
    return seg.filter(~jump_flag(config)).select(*pings.columns)


def gps_jumps(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    """The pings the jump rule drops, with their segment evidence."""
    seg = track_segments(pings, scope, config)
    return seg.filter(jump_flag(config))


def track_extent(pings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per vessel: latitude and longitude spread (max - min) and ping count."""
    keys = _keys(scope)
    return pings.groupBy(*keys).agg(
        (F.max("lat") - F.min("lat")).alias("lat_spread"),
        (F.max("lon") - F.min("lon")).alias("lon_spread"),
        F.count(F.lit(1)).alias("pings"),
    )


def moving_condition(config: Config = DEFAULT) -> Column:
    return F.coalesce(
        (F.col("lat_spread") >= F.lit(config.min_move_deg)) | (F.col("lon_spread") >= F.lit(config.min_move_deg)),
        F.lit(False),
    )


def moving_vessels(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    return track_extent(pings, scope).filter(moving_condition(config))


def stationary_vessels(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    return track_extent(pings, scope).filter(~moving_condition(config))


def drop_stationary(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    """Keeps every ping of vessels that moved, judged once over the whole input.

    A semi join against one row per moving vessel. No broadcast is forced: the
    adaptive planner broadcasts the vessel list when its measured size is small
    and otherwise splits a skewed vessel's partition across tasks.
    """
    keys = _keys(scope)
    movers = moving_vessels(pings, scope, config).select(*keys)
    return pings.join(movers, on=keys, how="left_semi").select(*pings.columns)


def clean_tracks(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    """Jump removal, then stationary vessels removed (spreads measured after jumps).

    The jump-free pings are written once, as both the spreads and the result read them.
    """
    return drop_stationary(jump_free(pings, scope, config), scope, config)


def jump_free(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT, path: str | None = None) -> DataFrame:
    """The pings without GPS jumps, staged at ``path`` or else in the shared folder."""
    return stage(drop_speed_jumps(pings, scope, config), path or join(run_folder(pings.sparkSession, "tracks"), "jump_free"))


def per_minute_tracks(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    """Cleaned tracks thinned to the first ping of each vessel and time bucket.

    Equals ``downsample(clean_tracks(pings))``, since stationary vessels go as a whole. They
    go last here: the join by vessel then moves far fewer rows, and no window builds on
    its layout, which may put a busy vessel in one task.
    """
    kept = jump_free(pings, scope, config)
    return of_moving_vessels(downsample(kept, scope, config), kept, scope, config)


def of_moving_vessels(rows: DataFrame, kept: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    """The rows of vessels that moved, judged by their jump-free pings ``kept``.

    Work by vessel can be done first and stationary vessels left out of its result: a window
    after this join might build on its layout, which has all of a vessel in one task.
    """
    keys = _keys(scope)
    return rows.join(moving_vessels(kept, scope, config).select(*keys), on=keys, how="left_semi").select(*rows.columns)


def downsample(pings: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT) -> DataFrame:
    """First ping of each vessel in each time bucket, in ping order; adds ``bucket``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each map task sends at most one row per (vessel, bucket).
    """
    keys = _keys(scope)
    b = pings.withColumn("bucket", time_bucket(F.col("epoch_s"), config.bucket_s))
    tie = [c for c in PING_TIEBREAK if c in pings.columns]
    w = Window.partitionBy(*keys, "bucket").orderBy(*sort_columns([*PING_ORDER, *tie]))
    return b.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def with_grid(pings: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Adds the reported grid: ``lat_cell``, ``lon_cell`` and ``bucket``."""
    return pings.withColumns({
        "lat_cell": cell(F.col("lat"), config.grid_deg),
        "lon_cell": cell(F.col("lon"), config.grid_deg),
        "bucket": time_bucket(F.col("epoch_s"), config.bucket_s),
    })


def vessel_day_tracks(pings: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per vessel and UTC day: pings, first and last time, and distance sailed
    between consecutive pings of that day."""
    day = pings.withColumn("day", utc_day(F.col("epoch_s")))
    prev = with_previous(day, carry=("lat", "lon"), scope=("day",), chunk_s=config.chunk_s)
    seg = distance_nm(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon"))
    return prev.groupBy("mmsi", "day").agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
        F.coalesce(F.sum(seg), F.lit(0.0)).alias("sailed_nm"),
    )


__all__ = [
    "SEGMENT_COLUMNS", "with_previous", "track_segments", "jump_flag", "drop_speed_jumps",
    "gps_jumps", "track_extent", "moving_vessels", "stationary_vessels",
    "drop_stationary", "clean_tracks", "downsample", "with_grid", "vessel_day_tracks", "shared_transponders",
]


def shared_transponders(pings: DataFrame, config: Config = DEFAULT, min_names: int = 2) -> DataFrame:
    """Ids reported under at least ``min_names`` distinct vessel names, with their
    ping count and how many of their pings the jump rule flags. One transponder
    carried by several craft makes its track jump between them, so these ids
    explain many GPS jumps. Counted with aggregations that combine per task."""
    seg = track_segments(pings, config=config)
    return (seg.groupBy("mmsi").agg(
                F.count_distinct("name").alias("names"),
                F.count(F.lit(1)).alias("pings"),
                F.count(F.when(jump_flag(config), 1)).alias("jumps"))
            .filter(F.col("names") >= min_names)
            .withColumn("jump_share", F.col("jumps") / F.col("pings")))
