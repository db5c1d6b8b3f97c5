"""Groups of vessels in close quarters, from their encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.operators import tracks as tr
from wakewatch.operators.components import components
from wakewatch.workspace import materialize

WITHIN_S = 600
PAIR = ("mmsi_a", "ts_a", "mmsi_b", "ts_b")


def encounter_groups(encounters: DataFrame, suspected: DataFrame, within_s: int = WITHIN_S) -> DataFrame:
    """Encounters joined into groups as long as one vessel has the next within ``within_s`` seconds.

    Each encounter is linked to the one before it of either vessel, which is enough to join
    all within reach. Per group: its first and last time, the smallest ``mmsi_a`` at its
    start, and how many vessels, encounters and ``suspected`` collisions it has.
    """
    # Written once, so that the numbers stay the same wherever they are read.
    e = materialize(encounters.select(*PAIR, F.greatest("ts_a", "ts_b").alias("t"), F.monotonically_increasing_id().alias("id")))
    sides = e.select("id", F.col("t").alias("epoch_s"), F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi"))
    order = tr.with_previous(sides, carry=("epoch_s", "id"), order=("epoch_s", "id"))
    links = order.filter(F.col("epoch_s") - F.col("prev_epoch_s") <= within_s).select("id", "prev_id")
    grouped = e.join(components(links), "id", "left").withColumn("group", F.coalesce("component_id", "id"))
    marked = grouped.join(suspected.select(*PAIR, F.lit(1).alias("bad")), list(PAIR), "left")
    totals = marked.groupBy("group").agg(
        F.min(F.struct("t", "mmsi_a")).alias("first"), F.max("t").alias("end_s"), F.count("*").alias("encounters"), F.count("bad").alias("suspected"))
    vessels = grouped.select("group", F.explode(F.array("mmsi_a", "mmsi_b")).alias("mmsi")).distinct().groupBy("group").agg(F.count("*").alias("vessels"))
    return totals.join(vessels, "group").select(
        F.col("first.mmsi_a").alias("first_mmsi"), F.col("first.t").alias("start_s"), "end_s", "vessels", "encounters", "suspected")
