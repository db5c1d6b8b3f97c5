"""Proximity search: pairs of per-minute pings of two vessels close in space and time.

A distance condition alone would plan as a nested-loop join, so the search is an
equi-join on space-time cells. Each ping is copied into the neighbouring cells it
could share a pair with, and matched against the pings that live in those cells.

Two grids are offered:

* the *reported grid* of ``Config.grid_deg`` cells and minute buckets, whose
  candidate pairs and neighbour copies are published as tables;
* the *search grid* used to find close encounters. Its cells are a small multiple
  of the distance limit, longitude cells widen towards the poles so the search
  stays complete at every latitude (one cell spans all longitudes near a pole),
  and longitude wraps at 180 degrees. A ping is copied only into the half of its
  neighbourhood that is lexicographically ahead of it and only into cells its
  position can reach within the limit, so every pair is found exactly once and
  the copy factor is about 4 instead of 27.

Both joins key on the minute bucket as well as the cell, so a busy area is split
by time and no single key holds more than one cell-minute of per-minute pings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, EARTH_RADIUS_M, Config
from wakewatch.functions.geo import cell, distance_m, time_bucket, wrap_cell

PAIR_SIDE = ("mmsi", "name", "lat", "lon", "epoch_s")
ENCOUNTER_COLUMNS = (
    "mmsi_a", "name_a", "lat_a", "lon_a", "ts_a", "mmsi_b", "name_b", "lat_b", "lon_b", "ts_b",
)

# Neighbour offsets (d_t, d_lat, d_lon) at or ahead of (0, 0, 0) in lexicographic
# order: every unordered pair of neighbouring cells is reached from exactly one side.
HALF_OFFSETS = tuple(
    (dt, dl, dn)
    for dt in (0, 1) for dl in (-1, 0, 1) for dn in (-1, 0, 1)
    if (dt, dl, dn) >= (0, 0, 0)
)
FULL_OFFSETS = tuple((dl, dn, dt) for dl in (-1, 0, 1) for dn in (-1, 0, 1) for dt in (-1, 0, 1))


# -- the reported grid -------------------------------------------------------------

def neighbour_cells(down: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Copies each per-minute ping into its 27 neighbouring space-time cells of the
    reported grid; longitude cells wrap."""
    lat_c = cell(F.col("lat"), config.grid_deg)
    lon_c = cell(F.col("lon"), config.grid_deg)
    bucket = time_bucket(F.col("epoch_s"), config.bucket_s)
    offs = F.array(*[
        F.struct(F.lit(dl).cast("bigint").alias("d_lat"), F.lit(dn).cast("bigint").alias("d_lon"),
                 F.lit(dt).cast("bigint").alias("d_t"))
        for dl, dn, dt in FULL_OFFSETS
    ])
    ex = down.select("mmsi", "epoch_s", "lat", "lon", lat_c.alias("_lc"), lon_c.alias("_nc"),
                     bucket.alias("_b"), F.inline(offs))
    return ex.select(
        "mmsi", "epoch_s", "lat", "lon", "d_lat", "d_lon", "d_t",
        (F.col("_lc") + F.col("d_lat")).alias("adj_lat_cell"),
        wrap_cell(F.col("_nc") + F.col("d_lon"), config.lon_cells).alias("adj_lon_cell"),
        (F.col("_b") + F.col("d_t")).alias("adj_bucket"),
    )


def _d(x: float) -> str:
    """A double literal in Spark SQL."""
    return repr(float(x)) + "D"


def _q(name: str) -> str:
    return f"`{name}`"


def _half_expand(df: DataFrame, keep: Sequence[str], band: str, lon_cell_in, n_lon_in,
                 reach_lat=None, reach_lon=None) -> DataFrame:
    """Copies rows into the half-neighbourhood cells.

    For a latitude step ``dl`` in (-1, 0, 1), ``lon_cell_in(dl)`` and ``n_lon_in(dl)``
    give (as SQL) the row's longitude cell and the number of longitude cells in
    band ``band + dl``; ``reach_lat(dl)`` and ``reach_lon(dl, dn)`` optionally give
    (as SQL) whether the row can reach that neighbour. The copies are one SQL
    expression, handed to Spark in a single call.
    """
    copies = []
    for dt, dl, dn in HALF_OFFSETS:
        n = n_lon_in(dl)
        lc = lon_cell_in(dl)
        conds = ["true" if dn == 0 else f"{n} >= 3"]
        if reach_lat is not None and dl != 0:
            conds.append(reach_lat(dl))
        if reach_lon is not None and dn != 0:
            conds.append(reach_lon(dl, dn))
        is_self = "true" if (dt, dl, dn) == (0, 0, 0) else "false"
        struct = (f"named_struct('_self', {is_self}, '_adj_band', CAST({band} + {dl} AS BIGINT), "
                  f"'_adj_lon', CAST(pmod({lc} + {dn}, {n}) AS BIGINT), "
                  f"'_adj_bucket', CAST(bucket + {dt} AS BIGINT))")
        copies.append(f"CASE WHEN {' AND '.join('(' + c + ')' for c in conds)} THEN {struct} END")
    arr = f"filter(array({', '.join(copies)}), s -> s IS NOT NULL)"
    return df.selectExpr(*[_q(k) for k in keep], f"inline({arr})")


def _pair_up(left: DataFrame, right: DataFrame, scope: Sequence[str], one_sided: bool,
             either: str | None = None) -> DataFrame:
    """Joins home cells with neighbour copies, then orders each pair so side A has
    the smaller id (binary text order). ``either`` names a flag that one side must have."""
    L = left.alias("L")
    R = right.alias("R")
    cond = ("L._band = R._adj_band AND L._lon = R._adj_lon AND L.bucket = R._adj_bucket AND "
            "CASE WHEN R._self THEN L.mmsi < R.mmsi ELSE L.mmsi != R.mmsi END")
    for c in scope:
        cond += f" AND L.{_q(c)} = R.{_q(c)}"
    if either:
        cond += f" AND (L.{_q(either)} OR R.{_q(either)})"
    j = L.join(R, F.expr(cond), "inner")
    cols = [f"L.{_q(c)} AS {_q(c)}" for c in scope]
    for suffix, first in (("a", True), ("b", False)):
        for c in (*PAIR_SIDE, "bucket"):
            x, y = ("L", "R") if first else ("R", "L")
            name = {"epoch_s": "ts", "bucket": "_bucket"}.get(c, c)
            cols.append(f"CASE WHEN L.mmsi < R.mmsi THEN {x}.{c} ELSE {y}.{c} END AS {name}_{suffix}")
    pairs = j.selectExpr(*cols)
    if one_sided:
        pairs = pairs.filter("_bucket_a - _bucket_b IN (0, 1)")
    return pairs


def candidate_pairs(down: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT,
                    one_sided: bool | None = None) -> DataFrame:
    """All ping pairs of two vessels in the same or neighbouring cell and minute of
    the reported grid (longitude cells compared modulo the cell count)."""
    one_sided = config.one_sided if one_sided is None else one_sided
    n = config.lon_cells
    base = down.select(*scope, *PAIR_SIDE, time_bucket(F.col("epoch_s"), config.bucket_s).alias("bucket"))
    lat_c = cell(F.col("lat"), config.grid_deg)
    lon_c = wrap_cell(cell(F.col("lon"), config.grid_deg), n)
    home = base.select("*", lat_c.alias("_band"), lon_c.alias("_lon"))
    keep = [*scope, *PAIR_SIDE, "bucket"]
    copies = _half_expand(home, keep, "_band", lambda dl: "_lon", lambda dl: str(n))
    pairs = _pair_up(home, copies, scope, one_sided)
    return pairs.select(*scope, *ENCOUNTER_COLUMNS)


# -- the search grid ---------------------------------------------------------------

def _search_grid(limit_m: float, factor: float):
    """Band height, reach in degrees, and SQL for a band's longitude span and cell count.

    Two points within the limit whose latitudes are at most ``phi`` from the
    equator differ in longitude by at most ``2 asin(sin(d / 2R) / cos(phi))``
    (from the haversine formula); near a pole any difference is possible and
    the band becomes a single longitude cell.
    """
    eps = 1e-9
    reach_deg = math.degrees(limit_m / EARTH_RADIUS_M) * (1 + eps)
    height = reach_deg * factor
    sin_half = math.sin(limit_m / (2.0 * EARTH_RADIUS_M))

    def span(b: str) -> str:
        poleward = f"(greatest(abs(({b}) * {_d(height)}), abs(({b} + 1) * {_d(height)})) + {_d(height)})"
        ratio = f"({_d(sin_half)} / cos(radians(least({poleward}, 90.0D))))"
        return (f"(CASE WHEN {ratio} >= 1.0D OR {ratio} IS NULL THEN 360.0D "
                f"ELSE degrees(asin({ratio})) * 2.0D END * {_d(1 + eps)})")

    def n_lon(span_sql: str) -> str:
        n = f"floor(360.0D / ({span_sql} * {_d(factor)}))"
        return f"CAST(CASE WHEN {n} >= 3 THEN {n} ELSE 1 END AS BIGINT)"

    return height, reach_deg, span, n_lon


_BAND_KEY = {-1: "m", 0: "z", 1: "p"}


def _band_columns(home: DataFrame, span, n_lon) -> DataFrame:
    """Adds, for the row's band and its two neighbours (``dl`` = -1, 0, 1): the
    longitude span ``_s<k>``, cell count ``_n<k>``, the row's cell ``_c<k>`` and
    its offset into that cell ``_o<k>`` (k = m, z, p). Computed once per row so
    that the neighbour copies only reference them."""
    out = home.selectExpr("*", "pmod(lon + 180.0D, 360.0D) AS _lon360",
                          *[f"{span(f'_band + {dl}')} AS _s{k}" for dl, k in _BAND_KEY.items()])
    out = out.selectExpr("*", *[f"{n_lon(f'_s{k}')} AS _n{k}" for k in _BAND_KEY.values()])
    out = out.selectExpr("*", *[f"CAST(pmod(floor(_lon360 * _n{k} / 360.0D), _n{k}) AS BIGINT) AS _c{k}"
                                for k in _BAND_KEY.values()])
    return out.selectExpr("*", *[f"_lon360 - _c{k} * (360.0D / _n{k}) AS _o{k}" for k in _BAND_KEY.values()])


def close_encounters(down: DataFrame, scope: Sequence[str] = (), config: Config = DEFAULT,
                     limit_m: float | None = None, one_sided: bool | None = None, either: str | None = None) -> DataFrame:
    """Pairs of per-minute pings of two vessels whose minute buckets differ by at
    most one (or, one-sided, ``bucket_a - bucket_b`` in {0, 1}) and whose
    great-circle distance is at most ``limit_m`` metres; side A has the smaller id.

    The result equals comparing every pair in adjacent minutes, at any latitude
    and across 180 degrees. With ``either``, only pairs count of which at least one ping
    has that flag.
    """
    limit_m = config.encounter_m if limit_m is None else float(limit_m)
    one_sided = config.one_sided if one_sided is None else one_sided
    height, reach_deg, span, n_lon = _search_grid(limit_m, config.search_cell_factor)
    extra = [either] if either else []
    base = down.select(*scope, *extra, *PAIR_SIDE, time_bucket(F.col("epoch_s"), config.bucket_s).alias("bucket"))
    banded = _band_columns(base.selectExpr("*", f"CAST(floor(lat / {_d(height)}) AS BIGINT) AS _band"),
                           span, n_lon)
    keep = [*scope, *extra, *PAIR_SIDE, "bucket"]
    home = banded.select(*keep, "_band", F.col("_cz").alias("_lon"))

    def reach_lat(dl: int) -> str:
        if dl > 0:
            return f"lat >= (_band + 1) * {_d(height)} - {_d(reach_deg)}"
        return f"lat < _band * {_d(height)} + {_d(reach_deg)}"

    def reach_lon(dl: int, dn: int) -> str:
        k = _BAND_KEY[dl]
        return f"_o{k} < _s{k}" if dn < 0 else f"_o{k} > 360.0D / _n{k} - _s{k}"

    copies = _half_expand(banded, keep, "_band", lambda dl: f"_c{_BAND_KEY[dl]}",
                          lambda dl: f"_n{_BAND_KEY[dl]}", reach_lat, reach_lon)
    pairs = _pair_up(home, copies, scope, one_sided, either)
    dist = distance_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    return (pairs.withColumn("dist_m", dist)
                 .filter(F.col("dist_m") <= F.lit(limit_m))
                 .select(*scope, *ENCOUNTER_COLUMNS, "dist_m"))


def distinct_encounters(encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """One row per (mmsi_a, ts_a, mmsi_b, ts_b). After thinning to one ping per
    vessel-minute the search already returns each ping pair once, so detection
    does not need this step; it is kept for encounter tables from other sources."""
    return encounters.dropDuplicates([*scope, "mmsi_a", "ts_a", "mmsi_b", "ts_b"])


def closest_approach(encounters: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per vessel pair, its encounter with the least distance (ties: smaller ts_a,
    then smaller ts_b). Aggregated, so partial results combine before the shuffle."""
    cols = [c for c in encounters.columns if c not in (*scope, "mmsi_a", "mmsi_b")]
    best = F.min_by(F.struct(*cols), F.struct("dist_m", "ts_a", "ts_b"))
    agg = encounters.groupBy(*scope, "mmsi_a", "mmsi_b").agg(best.alias("_best"))
    return agg.select(*scope, "mmsi_a", "mmsi_b", *[F.col(f"_best.{c}").alias(c) for c in cols]) \
              .select(*scope, *ENCOUNTER_COLUMNS, "dist_m")


def vessel_encounter_counts(events: DataFrame) -> DataFrame:
    """Per vessel: number of distinct partners within the limit and closest distance."""
    sides = events.select(
        F.inline(F.array(
            F.struct(F.col("mmsi_a").alias("mmsi"), F.col("mmsi_b").alias("other"), "dist_m"),
            F.struct(F.col("mmsi_b").alias("mmsi"), F.col("mmsi_a").alias("other"), "dist_m"),
        ))
    )
    return sides.groupBy("mmsi").agg(
        F.count_distinct("other").alias("partners"),
        F.min("dist_m").alias("closest_m"),
    )


def encounter_hotspots(encounters: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Reported-grid cells of side A's position: encounter rows and distinct pairs."""
    cells = encounters.select(
        cell(F.col("lat_a"), config.grid_deg).alias("lat_cell"),
        cell(F.col("lon_a"), config.grid_deg).alias("lon_cell"),
        "mmsi_a", "mmsi_b",
    )
    return cells.groupBy("lat_cell", "lon_cell").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_distinct("mmsi_a", "mmsi_b").alias("pairs"),
    )


def encounter_episodes(encounters: DataFrame, bucket_s: int = DEFAULT.bucket_s, max_gap: int = 2) -> DataFrame:
    """Splits each vessel pair's encounters into episodes: runs of encounter minutes
    (the minute of the later ping) with no more than ``max_gap`` minutes between
    one and the next. One row per episode with its first and last time, minutes
    with an encounter, encounter rows and closest distance.

    A window per vessel pair marks where a new episode starts and a running sum
    numbers the episodes; a pair's rows are bounded by the minutes it was close.
    """
    pair = ["mmsi_a", "mmsi_b"]
    m = encounters.withColumn("_m", F.floor(F.greatest("ts_a", "ts_b") / F.lit(float(bucket_s))).cast("bigint"))
    w = Window.partitionBy(*pair).orderBy("_m", "ts_a", "ts_b")
    gap = F.col("_m") - F.lag("_m").over(w)
    starts = m.withColumn("_new", F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0))
    numbered = starts.withColumn(
        "episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("bigint"))
    return numbered.groupBy(*pair, "episode").agg(
        F.min(F.least("ts_a", "ts_b")).alias("start_s"),
        F.max(F.greatest("ts_a", "ts_b")).alias("end_s"),
        F.count_distinct("_m").alias("minutes"),
        F.count(F.lit(1)).alias("encounters"),
        F.min("dist_m").alias("closest_m"),
    )
