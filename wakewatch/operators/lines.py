"""Track lines for maps: as few pings as a track's shape needs."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.parsing import utc_day
from wakewatch.operators import tracks as tr

MAX_OFF_M = 10.0
DEGREE_M = 60 * 1852.0


def bends(x: np.ndarray, y: np.ndarray, max_off: float) -> np.ndarray:
    """Which points of a line to keep so that no other lies more than ``max_off`` away from
    the segment between its kept neighbours: the ends, then time and again the farthest one."""
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    open_parts = [(0, len(x) - 1)]
    while open_parts:
        a, b = open_parts.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1:b] - x[a], y[a + 1:b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0.0, 1.0) if length else 0.0
        off = np.hypot(px - along * dx, py - along * dy)
        far = int(off.argmax())  # the earliest on a tie
        if off[far] > max_off:
            keep[a + 1 + far] = True
            open_parts += [(a, a + 1 + far), (a + 1 + far, b)]
    return keep


def simplified_tracks(cleaned: DataFrame, config: Config = DEFAULT, max_off_m: float = MAX_OFF_M) -> DataFrame:
    """The pings that draw each vessel's track of each UTC day: ``mmsi``, ``day``, ``seq``,
    ``epoch_s``, ``lat``, ``lon``.

    Distances are taken on a flat map at the study centre's latitude. Of a vessel's pings in
    one second the first counts, so a track has at most one for each second of its day, and
    one task holds no more than that at once.
    """
    east = DEGREE_M * math.cos(math.radians(config.centre_lat))

    def draw(track: pa.Table) -> pa.Table:
        track = track.sort_by("epoch_s")
        kept = track.filter(pa.array(bends(track["lon"].to_numpy() * east, track["lat"].to_numpy() * DEGREE_M, max_off_m)))
        return kept.append_column("seq", pa.array(range(1, len(kept) + 1), pa.int64())).select(["mmsi", "day", "seq", "epoch_s", "lat", "lon"])

    seconds = tr.downsample(cleaned, config=replace(config, bucket_s=1))
    return seconds.select("mmsi", utc_day(F.col("epoch_s")).alias("day"), "epoch_s", "lat", "lon").groupBy("mmsi", "day").applyInArrow(
        draw, "mmsi string, day date, seq long, epoch_s long, lat double, lon double")
