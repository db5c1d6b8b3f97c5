"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.workspace import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each node: ``id``, ``component_id``.

    ``links`` has two columns of ids, in either direction. Nodes without a link to
    another are left out. Each pass points every node, and its larger neighbours, to
    the smallest id next to it, until nothing changes; the number of passes grows with
    the logarithm of a component's size. Passes are written to the shared folder.
    """
    a, b = links.columns
    edges = materialize(links.selectExpr(f"greatest(`{a}`, `{b}`) as u", f"least(`{a}`, `{b}`) as v").where("u > v").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.selectExpr("v as u", "u as v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        # Larger neighbours of each node now point to the smallest id around it,
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # and so do the node and its smaller neighbours.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(small.where("u > v").distinct())
        now = edges.agg(F.count("*"), F.expr("sum(cast(u as decimal(38, 0)) * 31 + v)"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    return edges.groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component_id")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
