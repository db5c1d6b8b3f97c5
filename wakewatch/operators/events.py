"""Verification of closest-approach events and what is derived from them.

An event is a vessel pair's closest encounter. It is a near miss when both
vessels are seen moving (``sog > 0``) after the event time ``max(ts_a, ts_b)``,
at full resolution and with no time horizon; otherwise it is a suspected
collision.

"Has a moving ping after t" equals "the vessel's last moving ping is later than
t", so verification joins each event with one row per vessel (its last moving
time, an aggregate with partial combining) instead of with all later pings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.geo import midpoint, time_bucket
from wakewatch.functions.ordering import PING_ORDER, sort_columns
from wakewatch.functions.parsing import utc_day
from wakewatch.functions.text import display_name
from wakewatch.operators.encounters import ENCOUNTER_COLUMNS
from wakewatch.operators.ranking import rank_by

EVENT_COLUMNS = (*ENCOUNTER_COLUMNS, "dist_m")


def event_time() -> Column:
    return F.greatest(F.col("ts_a"), F.col("ts_b"))


def event_parties(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Two rows per event, one per vessel, with the event time verification uses."""
    sides = F.array(
        F.struct(F.lit("A").alias("side"), F.col("mmsi_a").alias("mmsi")),
        F.struct(F.lit("B").alias("side"), F.col("mmsi_b").alias("mmsi")),
    )
    return events.select(*scope, "mmsi_a", "mmsi_b", event_time().alias("event_s"), F.inline(sides)) \
                 .select(*scope, "mmsi_a", "mmsi_b", "side", "mmsi", "event_s")


def last_moving(pings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Per vessel, the time of its last ping with ``sog > 0`` (NaN counts as moving)."""
    return (pings.filter(F.col("sog") > 0)
                 .groupBy(*scope, "mmsi")
                 .agg(F.max("epoch_s").alias("last_moving_s")))


def post_event_movers(events: DataFrame, pings: DataFrame | None = None, scope: Sequence[str] = (),
                      last: DataFrame | None = None) -> DataFrame:
    """Per event, how many of its two vessels have a moving ping after the event.

    Reads the vessels' last moving times from ``last`` when given (one row per
    vessel: mmsi, last_moving_s), else computes them from ``pings``."""
    last = last_moving(pings, scope) if last is None else last
    la = last.select(*scope, F.col("mmsi").alias("mmsi_a"), F.col("last_moving_s").alias("_la"))
    lb = last.select(*scope, F.col("mmsi").alias("mmsi_b"), F.col("last_moving_s").alias("_lb"))
    t = event_time()
    j = (events.join(la, on=[*scope, "mmsi_a"], how="left")
               .join(lb, on=[*scope, "mmsi_b"], how="left"))
    movers = (F.coalesce(F.col("_la") > t, F.lit(False)).cast("bigint")
              + F.coalesce(F.col("_lb") > t, F.lit(False)).cast("bigint"))
    return j.select(*events.columns, t.alias("event_s"), movers.alias("movers"))


def classify(events: DataFrame, pings: DataFrame | None = None, scope: Sequence[str] = (),
             last: DataFrame | None = None) -> DataFrame:
    """Events with ``movers`` and ``suspected`` (fewer than two vessels moved on)."""
    m = post_event_movers(events, pings, scope, last)
    return m.withColumn("suspected", F.col("movers") < 2)


def rank_events(events: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Ranks 1, 2, ... by distance, then mmsi_a, then mmsi_b, within each scope.

    Distances are grouped by millimetre for the global rank, so no task holds
    more than the events of one millimetre of distance.
    """
    order = [F.col("dist_m").asc(), F.col("mmsi_a").asc(), F.col("mmsi_b").asc()]
    coarse = F.floor(F.col("dist_m") * F.lit(1000.0)).cast("bigint")
    ranked = rank_by(events, order, coarse, scope)
    return ranked.select(*scope, "rank", *EVENT_COLUMNS)


def suspected_collisions(events: DataFrame, pings: DataFrame | None = None, scope: Sequence[str] = (),
                         last: DataFrame | None = None) -> DataFrame:
    """Ranked suspected collisions from closest-approach events and cleaned pings
    (or the vessels' last moving times)."""
    c = classify(events, pings, scope, last).filter(F.col("suspected"))
    return rank_events(c.select(*scope, *EVENT_COLUMNS), scope)


def hidden_collisions(encounters: DataFrame, pings: DataFrame) -> DataFrame:
    """Pairs cleared by their closest encounter although another one is suspicious.

    Each of a pair's encounters is verified, not just the closest. One aggregation keeps the
    closest suspicious one, how many there are, and the closest of all (``cleared_dist_m``).
    """
    c = classify(encounters, pings)
    order = F.struct("dist_m", "ts_a", "ts_b")
    kept = ("ts_a", "lat_a", "lon_a", "ts_b", "lat_b", "lon_b", "dist_m")
    pairs = c.groupBy("mmsi_a", "mmsi_b").agg(
        F.min_by(F.struct(*kept), F.when(F.col("suspected"), order)).alias("worst"),
        F.count(F.when(F.col("suspected"), 1)).alias("encounters"),
        F.min_by(F.struct("dist_m", "suspected"), order).alias("closest"))
    return pairs.filter((F.col("encounters") > 0) & ~F.col("closest.suspected")).select(
        "mmsi_a", "mmsi_b", *[F.col(f"worst.{k}").alias(k) for k in kept], "encounters", F.col("closest.dist_m").alias("cleared_dist_m"))


def near_misses(events: DataFrame, pings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    c = classify(events, pings, scope).filter(~F.col("suspected"))
    return c.select(*scope, *EVENT_COLUMNS)


def event_totals(events: DataFrame, pings: DataFrame) -> DataFrame:
    """One row: events, suspected collisions and near misses (zeros when empty)."""
    c = classify(events, pings)
    return c.agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("suspected"), 1)).alias("suspected"),
        F.count(F.when(~F.col("suspected"), 1)).alias("near_misses"),
    )


def events_by_day(events: DataFrame, pings: DataFrame) -> DataFrame:
    """Per UTC day of the event time: events, suspected collisions, near misses."""
    c = classify(events, pings)
    return c.groupBy(utc_day(F.col("event_s")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("suspected"), 1)).alias("suspected"),
        F.count(F.when(~F.col("suspected"), 1)).alias("near_misses"),
    )


def with_location(events: DataFrame) -> DataFrame:
    """Adds the event location: the midpoint of the two positions."""
    return events.withColumns({
        "mid_lat": midpoint("lat_a", "lat_b"),
        "mid_lon": midpoint("lon_a", "lon_b"),
    })


def event_locations(events: DataFrame) -> DataFrame:
    return with_location(events).select(
        "mmsi_a", "mmsi_b", "mid_lat", "mid_lon", event_time().alias("event_s"), "dist_m"
    )


def event_tracks(events: DataFrame, pings: DataFrame, config: Config = DEFAULT,
                 keys: Sequence[str] = ("mmsi_a", "mmsi_b")) -> DataFrame:
    """Both vessels' pings within ``excerpt_s`` seconds of each event's ``ts_a``.

    An interval join: each event side is matched to pings of its vessel in the
    few time chunks its window touches, so the join key is (vessel, chunk) and a
    busy vessel is spread over its chunks. ``seq`` numbers each event side's rows
    in ping order.
    """
    width = config.excerpt_s
    chunk_s = max(width, 1)
    sides = F.array(
        F.struct(F.lit("A").alias("side"), F.col("mmsi_a").alias("mmsi")),
        F.struct(F.lit("B").alias("side"), F.col("mmsi_b").alias("mmsi")),
    )
    lo = F.col("ts_a") - F.lit(width)
    hi = F.col("ts_a") + F.lit(width)
    parties = events.select(*keys, lo.alias("_lo"), hi.alias("_hi"), F.inline(sides))
    parties = parties.withColumn(
        "_chunk", F.explode(F.sequence(time_bucket(F.col("_lo"), chunk_s), time_bucket(F.col("_hi"), chunk_s)))
    )
    p = pings.withColumn("_chunk", time_bucket(F.col("epoch_s"), chunk_s))
    j = parties.join(p, on=["mmsi", "_chunk"], how="inner").filter(F.col("epoch_s").between(F.col("_lo"), F.col("_hi")))
    w = Window.partitionBy(*keys, "side").orderBy(*sort_columns(PING_ORDER))
    return j.select(
        *keys, "side", F.row_number().over(w).cast("bigint").alias("seq"),
        "mmsi", "epoch_s", "lat", "lon", "ts", "name", "sog",
    )


def top_event(ranked: DataFrame) -> DataFrame:
    """The rank 1 suspected collision with its midpoint (no row when none)."""
    return with_location(ranked.filter(F.col("rank") == 1))


def event_plot_points(events: DataFrame, tracks: DataFrame,
                      keys: tuple[str, ...] = ("mmsi_a", "mmsi_b")) -> DataFrame:
    """The data behind an event plot, per event: track rows labelled with the
    side's display name, plus one marker row at the event midpoint carrying the
    event distance. ``tracks`` are excerpt rows with ``keys``, side and seq."""
    labels = events.select(
        *keys,
        F.inline(F.array(
            F.struct(F.lit("A").alias("side"), display_name(F.col("name_a"), F.col("mmsi_a")).alias("label")),
            F.struct(F.lit("B").alias("side"), display_name(F.col("name_b"), F.col("mmsi_b")).alias("label")),
        )),
    )
    track_rows = tracks.join(labels, on=[*keys, "side"], how="inner").select(
        *keys, F.lit("track").alias("kind"), "side", "seq", "label", "epoch_s", "lat", "lon",
        F.lit(None).cast("double").alias("dist_m"),
    )
    marker = events.select(
        *keys, F.lit("marker").alias("kind"), F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("bigint").alias("epoch_s"),
        midpoint("lat_a", "lat_b").alias("lat"), midpoint("lon_a", "lon_b").alias("lon"), "dist_m",
    )
    return track_rows.unionByName(marker)


PLOT_COLUMNS = ("kind", "side", "seq", "label", "epoch_s", "lat", "lon", "dist_m")


def top_event_plot_points(top: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plot points of the top-ranked event; ``tracks`` are its excerpt rows with
    mmsi_a, mmsi_b, side and seq (as ``event_tracks`` returns them)."""
    return event_plot_points(top, tracks).select(*PLOT_COLUMNS)
