"""GPS jump removal repeated until no pass drops anything, without running the passes.

Whether and in which pass a ping goes depends only on earlier pings of its vessel. So
one scan in ping order settles every ping, given the earlier pings that can still come
before it in some pass: the last one that is never dropped, and after it those dropped
later than all that follow them. This list is short. It is all that one time chunk of a
track has to hand to the next, so chunks are scanned in parallel, each from an assumed
list, and only those whose assumption proves wrong are scanned again.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakewatch.config import DEFAULT, EARTH_RADIUS_NM, Config
from wakewatch.functions.geo import time_bucket
from wakewatch.functions.ordering import PING_ORDER, PING_TIEBREAK, sort_columns
from wakewatch.operators.tracks import gps_jumps
from wakewatch.sources.staging import stage
from wakewatch.workspace import join, materialize, run_folder

NEVER = 2**62  # stands for the drop pass of a ping that stays

_EARLIER = "array<struct<epoch_s: bigint, lat: double, lon: double, dropped_in: bigint>>"
_EARLIER_ARROW = pa.list_(pa.field("element", pa.struct([
    ("epoch_s", pa.int64()), ("lat", pa.float64()), ("lon", pa.float64()), ("dropped_in", pa.int64())])))


def is_jump(before: dict, ping: dict, max_knots: float) -> bool:
    """The jump rule for two pings, with Spark's treatment of missing and non-finite values."""
    ends = (before["lat"], before["lon"], ping["lat"], ping["lon"])
    if None in ends or before["epoch_s"] is None or ping["epoch_s"] is None:
        return False
    gap_s = ping["epoch_s"] - before["epoch_s"]
    if gap_s <= 0:
        return False
    if not all(map(math.isfinite, ends)):
        return True
    lat_a, lon_a, lat_b, lon_b = map(math.radians, ends)
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_NM * math.asin(math.sqrt(min(h, 1.0))) / (gap_s / 3600.0) > max_knots


def drop_passes(pings: Sequence[dict], earlier: list[dict], max_knots: float) -> tuple[list[int], list[dict]]:
    """The pass that drops each ping (``NEVER`` if none does), and what the next chunk needs."""
    earlier, passes = list(earlier), []
    for ping in pings:
        dropped_in, current = NEVER, 1
        for before in reversed(earlier):
            if is_jump(before, ping, max_knots):
                dropped_in = current
                break
            if before["dropped_in"] == NEVER:
                break
            current = before["dropped_in"] + 1
        while earlier and earlier[-1]["dropped_in"] <= dropped_in:
            earlier.pop()
        earlier.append({**ping, "dropped_in": dropped_in})
        passes.append(dropped_in)
    return passes, earlier


def _scan(chunk: pa.Table, start: pa.Table, max_knots: float) -> tuple[pa.Table, list[int], list[dict]]:
    """One chunk's pings in order, their drop passes, and the list for the next chunk."""
    chunk = chunk.sort_by("_place")
    earlier = start["_before"][0].as_py() or []
    return chunk, *drop_passes(chunk.select(["epoch_s", "lat", "lon"]).to_pylist(), earlier, max_knots)


def drop_speed_jumps_until_stable(pings: DataFrame, scope: Sequence[str] = (),
                                  config: Config = DEFAULT) -> tuple[DataFrame, int]:
    """Repeats the jump rule on its own output until a pass drops nothing.

    Returns the kept pings and the number of passes that dropped something. Vessels
    without a jump in the first pass keep all pings and are not scanned. A task holds one
    vessel and time chunk. Pings without a vessel id form no track and stay.
    """
    keys = [*scope, "mmsi"]
    chunk_keys = [*keys, "_part"]
    folder = run_folder(pings.sparkSession, "repeated_jumps")
    order = [*PING_ORDER, *[c for c in PING_TIEBREAK if c in pings.columns]]
    place = F.row_number().over(Window.partitionBy(*chunk_keys).orderBy(*sort_columns(order)))
    placed = stage(pings.withColumn("_part", time_bucket("epoch_s", config.chunk_s)).withColumn("_place", place),
                   join(folder, "pings"))
    jumping = materialize(gps_jumps(placed, scope, config).select(*keys).distinct())
    # Written, so that the chunks don't inherit the layout by vessel of this join.
    tracks = stage(placed.join(jumping, keys, "left_semi").select(*chunk_keys, "_place", "epoch_s", "lat", "lon"),
                   join(folder, "tracks"))

    max_knots, place_keys = config.max_knots, [*chunk_keys, "_place"]

    def settle(chunk: pa.Table, start: pa.Table) -> pa.Table:
        _, passes, after = _scan(chunk, start, max_knots)
        last = max((p for p in passes if p != NEVER), default=0)
        return (start.append_column("_after", pa.array([after], _EARLIER_ARROW))
                     .append_column("_passes", pa.array([last], pa.int64())))

    def dropped(chunk: pa.Table, start: pa.Table) -> pa.Table:
        chunk, passes, _ = _scan(chunk, start, max_knots)
        return chunk.filter(pa.array([p != NEVER for p in passes])).select(place_keys)

    def per_chunk(rows: DataFrame, starts: DataFrame, function, schema: T.StructType) -> DataFrame:
        return rows.groupBy(*chunk_keys).cogroup(starts.groupBy(*chunk_keys)).applyInArrow(function, schema)

    # The first assumption: the last ping of the chunk before stays for good.
    last_ping = F.array(F.struct("epoch_s", "lat", "lon", F.lit(NEVER).alias("dropped_in")))
    state = tracks.groupBy(*chunk_keys).agg(F.max_by(last_ping, "_place").alias("_after")).select(
        *chunk_keys, F.lit(None).cast(_EARLIER).alias("_before"), "_after", F.lit(None).cast("bigint").alias("_passes"))
    previous = F.lag("_after").over(Window.partitionBy(*keys).orderBy("_part"))
    for attempt in itertools.count():
        linked = stage(state.withColumn("_next", previous), join(folder, f"state-{attempt}"))
        settled = F.col("_passes").isNotNull() & F.col("_before").eqNullSafe(F.col("_next"))
        open_chunks = linked.filter(~settled).select(*chunk_keys, F.col("_next").alias("_before"))
        if open_chunks.isEmpty():
            break
        rows = tracks.join(open_chunks.select(*chunk_keys), chunk_keys, "left_semi")
        state = linked.filter(settled).drop("_next").unionByName(
            per_chunk(rows, open_chunks, settle, linked.drop("_next").schema))

    gone = per_chunk(tracks, linked.select(*chunk_keys, "_before"), dropped, tracks.select(*place_keys).schema)
    kept = placed.join(gone, place_keys, "left_anti").select(*pings.columns)
    return kept, linked.agg(F.max("_passes")).first()[0] or 0
