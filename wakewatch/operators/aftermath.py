"""What became of vessels after an event, and who else was there.

Both read *heard* pings: everything received from a vessel with a time, a position and an
id, whatever its place, status, type or speed, without GPS jumps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.geo import distance_m, distance_nm, time_bucket
from wakewatch.functions.ordering import PING_ORDER, order_key
from wakewatch.operators import events as ev
from wakewatch.operators import ingest as ing
from wakewatch.operators import tracks as tr
from wakewatch.sources.tables import PING_COLUMNS

HEARD_RULES = ("time", "position", "mmsi")
AROUND_S = 600


def heard_pings(raw: DataFrame, config: Config = DEFAULT, rules: Sequence[str] = HEARD_RULES) -> DataFrame:
    """Typed pings that pass ``rules``, without GPS jumps; written once."""
    skipped = [r for r in ing.RULES if r not in rules]
    return tr.jump_free(ing.accepted(ing.typed_pings(raw), config, skip=skipped).select(*PING_COLUMNS), config=config)


_PARTS = ("n", "lat_lo", "lat_hi", "lon_lo", "lon_hi", "last")


def _parts(last: Column) -> list[Column]:
    return [F.count("lat").alias("n"), F.min("lat").alias("lat_lo"), F.max("lat").alias("lat_hi"),
            F.min("lon").alias("lon_lo"), F.max("lon").alias("lon_hi"), last.alias("last")]


def outcomes(events: DataFrame, heard: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """For both vessels of each event: the pings heard after it, and whether the vessel fell
    ``silent``, ``left`` the study area, ``stayed`` in place or ``moved``.

    Each vessel's pings are summed up by time chunk. Running totals over the chunks, from the
    latest back, give what follows any chunk, so only the event's own chunk is read ping by
    ping. ``silent_s`` counts from the vessel's last ping to the last one heard of any.
    """
    chunk = time_bucket(F.col("epoch_s"), config.chunk_s)
    pings = heard.select("mmsi", "epoch_s", "lat", "lon", chunk.alias("chunk"), F.struct(order_key(PING_ORDER).alias("o"), "lat", "lon").alias("place"))
    chunks = pings.groupBy("mmsi", "chunk").agg(*_parts(F.max("place")))
    party = ["mmsi_a", "mmsi_b", "side"]
    parties = ev.event_parties(events).withColumn("chunk", time_bucket(F.col("event_s"), config.chunk_s))

    later = Window.partitionBy("mmsi").orderBy(F.col("chunk").desc()).rangeBetween(Window.unboundedPreceding, -1)
    totals = {"n": F.sum("n"), "lat_lo": F.min("lat_lo"), "lat_hi": F.max("lat_hi"), "lon_lo": F.min("lon_lo"), "lon_hi": F.max("lon_hi"), "last": F.max("last")}
    after = chunks.unionByName(parties, allowMissingColumns=True).select(
        "mmsi", *party, *[t.over(later).alias(c) for c, t in totals.items()]).where("side is not null")
    edge = parties.join(pings, ["mmsi", "chunk"]).where("epoch_s > event_s").groupBy("mmsi", *party).agg(*_parts(F.max("place")))
    whole = after.unionByName(edge).groupBy("mmsi", *party).agg(*[t.alias(c) for c, t in totals.items()])

    ends = heard.groupBy("mmsi").agg(F.max("epoch_s").alias("end_s"))
    last_s = heard.agg(F.max("epoch_s")).first()[0]
    away = distance_nm(F.col("last.lat"), F.col("last.lon"), F.lit(config.centre_lat), F.lit(config.centre_lon)) > config.radius_nm
    still = (F.col("lat_hi") - F.col("lat_lo") < config.min_move_deg) & (F.col("lon_hi") - F.col("lon_lo") < config.min_move_deg)
    n = F.coalesce("n", F.lit(0))
    outcome = F.when(n == 0, "silent").when(away, "left").when(still, "stayed").otherwise("moved")
    return whole.join(ends, "mmsi", "left").select(
        *party, "mmsi", outcome.alias("outcome"), n.cast("bigint").alias("pings_after"), (F.lit(last_s) - F.col("end_s")).cast("bigint").alias("silent_s"))


def scenes(events: DataFrame, heard: DataFrame, around_s: int = AROUND_S) -> DataFrame:
    """Where every vessel heard within ``around_s`` seconds of an event was at its moment.

    The position lies evenly between the last ping up to the event and the first after it; a
    vessel with only one of them is placed there. Events meet pings by time slot, and each
    vessel's two pings come from one aggregation.
    """
    slot_s = max(around_s, 1)
    at = ev.event_locations(events).select("mmsi_a", "mmsi_b", "mid_lat", "mid_lon", F.col("event_s").alias("t"))
    slots = F.sequence(time_bucket(F.col("t") - around_s, slot_s), time_bucket(F.col("t") + around_s, slot_s))
    pings = heard.select("mmsi", "epoch_s", "lat", "lon", "sog", "name", time_bucket(F.col("epoch_s"), slot_s).alias("slot"))
    near = at.withColumn("slot", F.explode(slots)).join(pings, "slot").where(F.abs(F.col("epoch_s") - F.col("t")) <= around_s)
    # Of a vessel's pings in one second, the first in ping order counts.
    first = order_key(("lat", "lon", "sog", "name"))
    before, after = F.col("epoch_s") <= F.col("t"), F.col("epoch_s") > F.col("t")
    ping = F.struct("epoch_s", "lat", "lon")
    found = near.groupBy("mmsi_a", "mmsi_b", "mid_lat", "mid_lon", "t", "mmsi").agg(
        F.min_by(ping, F.when(before, F.struct((-F.col("epoch_s")).alias("s"), first.alias("o")))).alias("b"),
        F.min_by(ping, F.when(after, F.struct(F.col("epoch_s").alias("s"), first.alias("o")))).alias("a"))
    share = (F.col("t") - F.col("b.epoch_s")) / (F.col("a.epoch_s") - F.col("b.epoch_s"))
    turn = F.pmod(F.col("a.lon") - F.col("b.lon") + 180.0, F.lit(360.0)) - 180.0
    lat = F.coalesce(F.col("b.lat") + (F.col("a.lat") - F.col("b.lat")) * share, "b.lat", "a.lat")
    lon = F.coalesce(F.col("b.lon") + turn * share, "b.lon", "a.lon")
    placed = found.select("*", lat.alias("lat"), (F.when((lon >= -180) & (lon < 180), lon).otherwise(F.pmod(lon + 180.0, F.lit(360.0)) - 180.0)).alias("lon"))
    return placed.select("mmsi_a", "mmsi_b", "mmsi", "lat", "lon", distance_m("lat", "lon", "mid_lat", "mid_lon").alias("dist_m"),
                         F.col("b.epoch_s").alias("before_s"), F.col("a.epoch_s").alias("after_s"))
