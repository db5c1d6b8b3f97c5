"""Adds new pings to a finished detection run, redoing only what they can change.

A vessel without new pings keeps its cleaned track, and two such vessels keep their closest
encounter. So only the vessels of the new pings are cleaned again, over their whole history,
and only pairs with one of them are searched again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.operators import encounters as enc
from wakewatch.operators import events as ev
from wakewatch.operators import tracks as tr
from wakewatch.workspace import materialize


@dataclass
class Findings:
    """What a detection run leaves for the next one; all written tables.

    per_minute
        Cleaned tracks, thinned to one ping a minute.
    events
        The closest encounter of each vessel pair.
    last
        When each vessel was last seen moving.
    """

    per_minute: DataFrame
    events: DataFrame
    last: DataFrame

    def suspected(self) -> DataFrame:
        return ev.suspected_collisions(self.events, last=self.last)


def detect(pings: DataFrame, config: Config = DEFAULT) -> Findings:
    """A full run over all ``pings``."""
    cleaned = materialize(tr.clean_tracks(pings, config=config))
    per_minute = materialize(tr.downsample(cleaned, config=config))
    events = enc.closest_approach(enc.close_encounters(per_minute, config=config))
    return Findings(per_minute, materialize(events), materialize(ev.last_moving(cleaned)))


def add_pings(before: Findings, history: DataFrame, new: DataFrame, config: Config = DEFAULT) -> Findings:
    """The findings for ``history`` and ``new`` together; ``before`` are those for ``history``."""
    vessels = materialize(new.select("mmsi").distinct())
    own = history.join(vessels, "mmsi", "left_semi").select(*history.columns).unionByName(new.select(*history.columns))
    again = materialize(tr.clean_tracks(own, config=config))
    other = before.per_minute.join(vessels, "mmsi", "left_anti").select(*before.per_minute.columns)
    per_minute = materialize(other.withColumn("again", F.lit(False)).unionByName(
        tr.downsample(again, config=config).withColumn("again", F.lit(True))))
    found = enc.closest_approach(enc.close_encounters(per_minute, config=config, either="again"))
    same = before.events
    for side in ("mmsi_a", "mmsi_b"):
        same = same.join(vessels.withColumnRenamed("mmsi", side), side, "left_anti")
    last = before.last.join(vessels, "mmsi", "left_anti").unionByName(ev.last_moving(again))
    return Findings(per_minute.drop("again"), materialize(same.select(*found.columns).unionByName(found)), materialize(last))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Suspected collisions of two runs by vessel pair: ``new``, ``cleared``, ``kept``, or
    ``replaced`` by another encounter. Values are the later run's where it has the pair."""
    kept = ("ts_a", "ts_b", "dist_m")
    old, now = (x.select("mmsi_a", "mmsi_b", F.struct(*kept).alias(n)) for x, n in ((before, "old"), (after, "now")))
    same = (F.col("old.ts_a") == F.col("now.ts_a")) & (F.col("old.ts_b") == F.col("now.ts_b"))
    change = F.when(F.col("old").isNull(), "new").when(F.col("now").isNull(), "cleared").when(same, "kept").otherwise("replaced")
    both = old.join(now, ["mmsi_a", "mmsi_b"], "full").select("mmsi_a", "mmsi_b", change.alias("change"), F.coalesce("now", "old").alias("v"))
    return both.select("mmsi_a", "mmsi_b", "change", *[F.col(f"v.{k}").alias(k) for k in kept])
