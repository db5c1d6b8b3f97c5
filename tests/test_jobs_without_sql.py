"""Jobs without a DuckDB statement, checked against another way of computing them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from tests.compare import rows
from wakewatch.config import Config
from wakewatch.operators import ingest as ing
from wakewatch.operators import tracks as tr
from wakewatch.plans import collision_jobs as cj
from wakewatch.plans import ingest_jobs as ij
from wakewatch.plans.pipeline import find_suspected_collisions
from wakewatch.sources.tables import read_areas, read_raw


def test_areas_in_one_job_equal_one_run_per_area(spark, odd):
    scoped = cj.area_suspected_collisions(spark, odd)
    raw = read_raw(spark, odd)
    for area in read_areas(spark, odd).collect():
        config = replace(Config(), centre_lat=area.centre_lat, centre_lon=area.centre_lon, radius_nm=area.radius_nm)
        alone = find_suspected_collisions(ing.ingest(raw, config), config).ranked
        mine = scoped.filter(F.col("area_id") == area.area_id).drop("area_id")
        assert rows(mine.toPandas(), 6) == rows(alone.toPandas(), 6), area.area_name


def test_top_event_plot_points(spark, odd):
    pts = cj.top_event_plot_points(spark, odd).collect()
    tracks = cj.top_event_tracks(spark, odd).collect()
    top = cj.suspected_collisions(spark, odd).filter("rank = 1").collect()
    if not top:
        assert pts == []
        return
    markers = [p for p in pts if p.kind == "marker"]
    assert len(markers) == 1 and markers[0].dist_m == top[0].dist_m
    assert markers[0].lat == (top[0].lat_a + top[0].lat_b) / 2
    assert len([p for p in pts if p.kind == "track"]) == len(tracks)


def test_iterative_removal_fixed_point(spark, odd):
    from wakewatch.plans import track_jobs as tj

    out = tj.iterative_jump_removal(spark, odd)
    kept = out.drop("passes")
    assert tr.gps_jumps(kept).count() == 0
    assert out.select("passes").distinct().count() == 1


def test_combined_feeds_counts(spark, odd):
    both = ij.combined_feeds(spark, odd)
    raw = read_raw(spark, odd).count()
    arch = ij.archive_rows(spark, odd).count()
    counts = {r.origin: r["count"] for r in both.groupBy("origin").count().collect()}
    assert counts == {"feed": raw, "archive": arch}


def test_event_totals_partition_events(spark, odd):
    from wakewatch.plans import detection_jobs as dj

    t = dj.event_count(spark, odd).first()
    assert t.events == t.suspected + t.near_misses
    assert t.suspected == dj.staged_suspected_collisions(spark, odd).count()


def _iterate_by_hand(pdf, max_knots=60.0):
    """The jump rule repeated to a fixed point, one vessel at a time in pandas."""
    import numpy as np

    r_nm = 3440.065
    kept_all, passes = [], 0
    order = ["epoch_s", "lat", "lon", "sog", "name"]
    groups = {m: g.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
              for m, g in pdf.groupby("mmsi")}
    while True:
        dropped = False
        for m, g in groups.items():
            if len(g) < 2:
                continue
            lat1, lon1 = g.lat.shift().to_numpy(), g.lon.shift().to_numpy()
            lat2, lon2 = g.lat.to_numpy(), g.lon.to_numpy()
            h = (np.sin(np.radians(lat2 - lat1) / 2) ** 2
                 + np.cos(np.radians(lat1)) * np.cos(np.radians(lat2)) * np.sin(np.radians(lon2 - lon1) / 2) ** 2)
            seg = 2 * r_nm * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
            gap = (g.epoch_s - g.epoch_s.shift()).to_numpy()
            with np.errstate(divide="ignore", invalid="ignore"):
                knots = np.where(gap > 0, seg / (gap / 3600.0), 0.0)
            jump = (gap > 0) & (knots > max_knots)
            jump[0] = False
            if jump.any():
                dropped = True
                groups[m] = g[~jump].reset_index(drop=True)
        if not dropped:
            break
        passes += 1
    for g in groups.values():
        kept_all.append(g)
    import pandas as pd

    return pd.concat(kept_all), passes


def test_iterative_removal_equals_loop(spark, odd):
    from wakewatch.plans import track_jobs as tj

    pdf = spark.read.parquet(f"{odd}/ais_pings.parquet").select("mmsi", "epoch_s", "lat", "lon", "sog",
                                                                   "name").toPandas()
    want, passes = _iterate_by_hand(pdf)
    got = tj.iterative_jump_removal(spark, odd)
    assert got.select("passes").first().passes == passes
    got_rows = rows(got.select("mmsi", "epoch_s", "lat", "lon", "sog", "name").toPandas(), 6)
    assert got_rows == rows(want[["mmsi", "epoch_s", "lat", "lon", "sog", "name"]], 6)


def test_few_unique_rows_are_compared_whole(spark):
    """Of many rows, those that occur twice stay, nulls included, and hardly any other."""
    from wakewatch.operators.profiling import possible_repeats, repeated_rows

    unique = spark.range(20000).selectExpr("cast(id AS string) AS a", "cast(NULL AS string) AS b")
    again = unique.where("a IN ('7', '4000')").union(spark.sql("SELECT * FROM VALUES (NULL, '7'), (NULL, '7'), (NULL, '7')"))
    df = unique.union(again)
    assert 7 <= possible_repeats(df).count() < 20
    assert {tuple(r) for r in repeated_rows(df).collect()} == {("7", None, 2), ("4000", None, 2), (None, "7", 3)}
