"""Closest approach between reports: vessels compared at every second they share.

Per-minute pings miss a meeting that happens between two of them. Here each vessel moves
evenly from ping to ping, and its way is cut into slots of some seconds. Every piece is
entered in all grid cells it comes within half the limit of, so two vessels within the
limit share a cell in that slot: the one that holds the point halfway between them. Only
those are compared, second by second. The grid is the one of great-circle geometry: rows of
equal height, each with as many cells as fit round the globe there.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, EARTH_RADIUS_M, Config
from wakewatch.functions.geo import distance_m
from wakewatch.operators import tracks as tr

MAX_GAP_S = 120
SLOT_S = 20
CELL_LIMITS = 4  # height of a cell in distance limits


def legs(cleaned: DataFrame, config: Config = DEFAULT, max_gap_s: int = MAX_GAP_S) -> DataFrame:
    """The way to each ping from the one before, as seconds ``from_s`` to ``to_s``.

    Of a vessel's pings in one second the first counts. Between pings more than
    ``max_gap_s`` apart, or too far apart for ``max_knots``, a vessel has no position, so
    such a leg is the ping's own second alone. ``to_lon`` may pass 180 degrees, so that the
    way from ``from_lon`` is the shorter one.
    """
    seconds = tr.downsample(cleaned, config=replace(config, bucket_s=1)).drop("bucket")
    joined = (F.col("gap_s") <= max_gap_s) & (F.col("implied_kn") <= config.max_knots)
    seg = tr.track_segments(seconds, config=config).withColumn("joined", F.coalesce(joined, F.lit(False)))
    turn = F.pmod(F.col("lon") - F.col("prev_lon") + 180.0, F.lit(360.0)) - 180.0

    def start(c: str) -> Column:
        return F.when(F.col("joined"), F.col(f"prev_{c}")).otherwise(F.col(c))

    return seg.select(
        "mmsi", start("epoch_s").alias("ping_s"), start("lat").alias("from_lat"), start("lon").alias("from_lon"),
        F.when(F.col("joined"), F.col("prev_epoch_s") + 1).otherwise(F.col("epoch_s")).alias("from_s"),
        F.col("epoch_s").alias("to_s"), F.col("lat").alias("to_lat"),
        F.when(F.col("joined") & (F.col("lon") != F.col("prev_lon")), F.col("prev_lon") + turn).otherwise(F.col("lon")).alias("to_lon"))


def _at(second: str, leg: str = "") -> tuple[str, str]:
    """Latitude and longitude on a leg at a second, as SQL; a ping's own second gives the ping."""
    def value(c: str) -> str:
        return (f"CASE WHEN {second} = {leg}to_s THEN {leg}to_{c} ELSE {leg}from_{c} + ({leg}to_{c} - {leg}from_{c}) "
                f"* ({second} - {leg}ping_s) / ({leg}to_s - {leg}ping_s) END")
    return value("lat"), value("lon")


def swept_cells(moves: DataFrame, limit_m: float, slot_s: int = SLOT_S) -> DataFrame:
    """Each leg by slot, once for every cell (``band``, ``cell``) it comes near: ``s0`` to ``s1``
    are its seconds in the slot."""
    half = math.degrees(limit_m / 2 / EARTH_RADIUS_M) * (1 + 1e-6)
    height = 2 * half * CELL_LIMITS
    slots = moves.selectExpr("*", f"explode(sequence(from_s div {slot_s}, to_s div {slot_s})) AS slot")
    slots = slots.selectExpr("*", f"greatest(from_s, slot * {slot_s}) AS s0", f"least(to_s, slot * {slot_s} + {slot_s - 1}) AS s1")
    (lat0, lon0), (lat1, lon1) = _at("s0"), _at("s1")
    ends = slots.selectExpr("*", f"{lat0} AS a0", f"{lon0} AS o0", f"{lat1} AS a1", f"{lon1} AS o1")
    box = ends.selectExpr(*moves.columns, "slot", "s0", "s1", f"least(a0, a1) - {half!r}D AS lat_lo", f"greatest(a0, a1) + {half!r}D AS lat_hi",
                          "least(o0, o1) AS lon_lo", "greatest(o0, o1) AS lon_hi")
    # Half the limit spans this many degrees of longitude at the box's poleward edge; all of them at a pole.
    ratio = f"{math.sin(limit_m / 2 / EARTH_RADIUS_M)!r}D / cos(radians(least(90D, greatest(abs(lat_lo), abs(lat_hi)))))"
    near = box.selectExpr("*", f"CASE WHEN {ratio} < 1 THEN degrees(asin({ratio})) * 1.000001D ELSE 360D END AS reach",
                          f"explode(sequence(cast(floor(lat_lo / {height!r}D) AS bigint), cast(floor(lat_hi / {height!r}D) AS bigint))) AS band")
    cells = near.selectExpr("*", f"greatest(1L, cast(floor(360D / {height!r}D * cos(radians(least(90D, greatest(abs(band), abs(band + 1)) * {height!r}D)))) AS bigint)) AS n")
    first, last = "cast(floor((lon_lo - reach) * n / 360D) AS bigint)", "cast(floor((lon_hi + reach) * n / 360D) AS bigint)"
    return cells.selectExpr(*moves.columns, "slot", "s0", "s1", "lat_lo", "lat_hi", "band", "n",
                            f"explode(sequence({first}, least({last}, {first} + n - 1))) AS turned").selectExpr(
        *moves.columns, "slot", "s0", "s1", "lat_lo", "lat_hi", "band", "pmod(turned, n) AS cell")


def closest_meetings(moves: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """From the vessels' ``legs``, per vessel pair within ``encounter_m`` at some second: the least distance, the first
    second with it and both positions then. ``mmsi_a`` is the smaller id."""
    cells = swept_cells(moves, config.encounter_m)
    a, b = cells.alias("a"), cells.alias("b")
    met = a.join(b, F.expr("""a.slot = b.slot AND a.band = b.band AND a.cell = b.cell AND a.mmsi < b.mmsi AND a.s0 <= b.s1 AND b.s0 <= a.s1
        AND a.lat_lo <= b.lat_hi AND b.lat_lo <= a.lat_hi"""))
    each = met.selectExpr("*", "explode(sequence(greatest(a.s0, b.s0), least(a.s1, b.s1))) AS meet_s")
    (lat_a, lon_a), (lat_b, lon_b) = _at("meet_s", "a."), _at("meet_s", "b.")
    there = each.selectExpr("a.mmsi AS mmsi_a", "b.mmsi AS mmsi_b", "meet_s", f"{lat_a} AS lat_a", f"{lon_a} AS lon_a", f"{lat_b} AS lat_b", f"{lon_b} AS lon_b")
    close = there.withColumn("dist_m", distance_m("lat_a", "lon_a", "lat_b", "lon_b")).where(F.col("dist_m") <= config.encounter_m)
    best = close.groupBy("mmsi_a", "mmsi_b").agg(F.min(F.struct("dist_m", "meet_s", "lat_a", "lon_a", "lat_b", "lon_b")).alias("m"))
    lon = lambda c: F.when((F.col(c) >= -180) & (F.col(c) < 180), F.col(c)).otherwise(F.pmod(F.col(c) + 180.0, F.lit(360.0)) - 180.0)
    return best.select("mmsi_a", "mmsi_b", "m.meet_s", "m.lat_a", lon("m.lon_a").alias("lon_a"), "m.lat_b", lon("m.lon_b").alias("lon_b"), "m.dist_m")
