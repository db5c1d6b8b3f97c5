"""Collision courses: vessels that would meet if both kept course and speed.

How far a vessel must look depends on speed, so each looks around on a grid for its own
speed class, among all vessels that are not faster. A slow vessel therefore only compares
itself with its surroundings, and the wide grid for fast craft holds few that search it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.operators import tracks as tr

AHEAD_S = 600
SOG_UNKNOWN = 102.3  # knots: what transponders send for "not available" and above
NM_M = 1852.0
CLASSES_KN = (1, 2, 4, 8, 16, 32, 64, 128)


def steady_minutes(pings: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """The first ping of each vessel and minute that has a course and a speed."""
    known = (F.col("cog") >= 0) & (F.col("cog") < 360) & ~F.isnan("sog") & (F.col("sog") < SOG_UNKNOWN)
    return tr.downsample(pings.filter(known), config=config).select("mmsi", "epoch_s", "bucket", "lat", "lon", "sog", "cog")


def _cells(minutes: DataFrame, config: Config, ahead_s: int) -> tuple[DataFrame, DataFrame]:
    """Every vessel in its own cell on the grids of its speed class and all faster ones, and
    once more in the cells around it on the grid of its own class."""
    time_h = (config.bucket_s + ahead_s) / 3600.0
    # Two vessels of at most this speed can be so far apart (nautical miles, with a margin) and still meet.
    reach = {k: (2 * k * time_h + config.encounter_m / NM_M) * 1.001 for k in CLASSES_KN}
    grids = "array(" + ", ".join(f"named_struct('class', {k}, 'reach', {r!r}D)" for k, r in reach.items()) + ")"
    rows = minutes.selectExpr("*", f"inline(filter({grids}, g -> sog < g.class))")

    def cells_of(band: str) -> str:
        """How many cells fit round the globe, none narrower than the reach in this row or the next."""
        edge = f"least(90D, (greatest(abs({band}), abs({band} + 1)) + 1) * reach / 60)"
        return f"greatest(1L, cast(floor(21600D * cos(radians({edge})) / reach) AS bigint))"

    placed = rows.selectExpr("*", "cast(floor(lat * 60 / reach) AS bigint) AS band", "pmod(lon + 180D, 360D) / 360D AS turn")
    home = placed.selectExpr(*minutes.columns, "class", "band", f"cast(floor(turn * {cells_of('band')}) AS bigint) AS cell")
    own = placed.where("class = 1 OR sog >= class / 2").selectExpr("*", "explode(array(band - 1, band, band + 1)) AS near_band")
    own = own.selectExpr("*", f"{cells_of('near_band')} AS n")
    around = own.selectExpr(*minutes.columns, "class", "near_band AS band",
                            "explode(array_distinct(transform(array(-1, 0, 1), d -> pmod(cast(floor(turn * n) AS bigint) + d, n)))) AS cell")
    return home, around


def collision_courses(minutes: DataFrame, config: Config = DEFAULT, ahead_s: int = AHEAD_S) -> DataFrame:
    """Pairs of ``steady_minutes`` rows whose vessels come within ``encounter_m`` of each other
    in the ``ahead_s`` seconds after their minute, if both sail on: ``mmsi_a``, ``mmsi_b``, ``bucket``.

    Positions are taken on a flat map, 60 nautical miles a degree, with east-west distances
    scaled by the cosine of the two latitudes' mean.
    """
    home, around = _cells(minutes, config, ahead_s)
    # Of two vessels in the same class, each looks around; the pair counts once.
    pairs = around.alias("a").join(home.alias("b"), F.expr(
        "a.bucket = b.bucket AND a.class = b.class AND a.band = b.band AND a.cell = b.cell AND a.mmsi <> b.mmsi "
        "AND (a.mmsi < b.mmsi OR NOT (b.class = 1 OR b.sog >= b.class / 2))"))
    end = f"((a.bucket + 1) * {config.bucket_s})"
    rate = {v: (f"({v}.sog / 3600 * sin(radians({v}.cog)))", f"({v}.sog / 3600 * cos(radians({v}.cog)))") for v in "ab"}
    east = "(pmod(b.lon - a.lon + 180D, 360D) - 180D) * 60 * cos(radians((a.lat + b.lat) / 2))"
    apart = pairs.selectExpr(
        "least(a.mmsi, b.mmsi) AS mmsi_a", "greatest(a.mmsi, b.mmsi) AS mmsi_b", "a.bucket AS bucket",
        f"{east} + {rate['b'][0]} * ({end} - b.epoch_s) - {rate['a'][0]} * ({end} - a.epoch_s) AS x",
        f"(b.lat - a.lat) * 60 + {rate['b'][1]} * ({end} - b.epoch_s) - {rate['a'][1]} * ({end} - a.epoch_s) AS y",
        f"{rate['b'][0]} - {rate['a'][0]} AS vx", f"{rate['b'][1]} - {rate['a'][1]} AS vy")
    # The moment they are closest, within the time ahead.
    when = apart.selectExpr("*", f"CASE WHEN vx * vx + vy * vy > 0 THEN greatest(0D, least({float(ahead_s)!r}D, -(x * vx + y * vy) / (vx * vx + vy * vy))) ELSE 0D END AS t")
    return when.where(f"sqrt(pow(x + vx * t, 2) + pow(y + vy * t, 2)) * {NM_M}D <= {float(config.encounter_m)!r}D").select("mmsi_a", "mmsi_b", "bucket")


def course_alerts(courses: DataFrame, events: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per pair on a collision course: how many minutes, when the first one began, and the
    time of its closest approach in ``events`` (null if the two never met)."""
    alerts = courses.groupBy("mmsi_a", "mmsi_b").agg(F.count("*").alias("alerts"), (F.min("bucket") * config.bucket_s).alias("first_s"))
    met = events.select("mmsi_a", "mmsi_b", F.greatest("ts_a", "ts_b").alias("met_s"))
    return alerts.join(met, ["mmsi_a", "mmsi_b"], "left")
