"""Typing, row rules, verification and the report, on rows made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Row

from wakewatch.config import Config
from wakewatch.operators import events as ev
from wakewatch.operators import ingest as ing
from wakewatch.operators.report import collision_report, report_lines, write_report
from wakewatch.sources.tables import PING_SCHEMA, RAW_COLUMNS, RAW_SCHEMA


def _raw(spark, **overrides):
    base = dict.fromkeys(RAW_COLUMNS)
    base.update(msg_time="13/12/2021 02:27:09", mobile_type="Class A", mmsi="219021240",
                latitude="55.223427", longitude="14.244630", nav_status="Under way using engine",
                sog="5.0", name="KARIN HOEJ", ship_type="Cargo", source_file="positions_20211213.csv")
    base.update(overrides)
    return spark.createDataFrame([tuple(base[c] for c in RAW_COLUMNS)], RAW_SCHEMA)


@pytest.mark.parametrize("field, value, rule", [
    ("msg_time", "31/11/2021 12:00:00", "time"),
    ("msg_time", "14/12/2021 25:61:00", "time"),
    ("msg_time", "2021-12-14T06:30:00Z", "time"),
    ("msg_time", None, "time"),
    ("latitude", "91.000000", "position"),
    ("latitude", "NaN", "position"),
    ("longitude", "n/a", "position"),
    ("latitude", "56.300000", "radius"),
    ("mmsi", "000000000", "mmsi"),
    ("mmsi", None, "mmsi"),
    ("nav_status", "Under way using engine ", "status"),
    ("nav_status", "under way using engine", "status"),
    ("mobile_type", "Base Station", "transponder"),
    ("ship_type", None, "ship_type"),
    ("ship_type", "Tug", "ship_type"),
    ("sog", "0.0", "speed"),
    ("sog", "-1", "speed"),
    ("sog", None, "speed"),
])
def test_first_failed_rule(spark, field, value, rule):
    v = ing.with_verdict(_raw(spark, **{field: value})).first()
    assert v.rule == rule


def test_accepted_edge_values(spark):
    # A leading space makes an id of its own; a NaN speed counts as moving.
    for overrides in ({"mmsi": " 219021240"}, {"sog": "NaN"}, {"name": None}):
        assert ing.with_verdict(_raw(spark, **overrides)).first().rule is None


def test_typed_time_is_utc_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Copenhagen")
    try:
        t = ing.typed_pings(_raw(spark)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert t.epoch_s == 1639362429


def test_funnel_counts_add_up(spark, odd):
    from wakewatch.plans import ingest_jobs as ij

    stages = ij.ingest_funnel(spark, odd).orderBy("stage_no").collect()
    assert [s.stage for s in stages] == ["raw", *ing.RULES]
    assert stages[-1].rows_left == ij.ingest_feed(spark, odd).count()
    assert stages[0].rows_left == stages[-1].rows_left + sum(s.rows_dropped for s in stages)


GOLDEN = dict(mmsi_a="219021240", name_a="KARIN HOEJ", lat_a=55.223427, lon_a=14.244630, ts_a=1639362429,
              mmsi_b="232018267", name_b="MV SCOT CARRIER", lat_b=55.223087, lon_b=14.243495, ts_b=1639362485)


def _event(spark, **kw):
    from wakewatch.functions.geo import distance_m
    from pyspark.sql import functions as F

    row = dict(GOLDEN, **kw)
    df = spark.createDataFrame([Row(**row)])
    return df.withColumn("dist_m", distance_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b")))


def test_golden_report(spark):
    ranked = ev.rank_events(_event(spark))
    r = collision_report(ranked).first()
    assert (r.rank, r.event_count, r.distance_m, r.distance_nm) == (1, 1, "81.3", "0.0439")
    assert (r.time_a, r.time_b) == ("2021-12-13 02:27:09 UTC", "2021-12-13 02:28:05 UTC")
    assert (r.lat_text_a, r.lon_text_b, r.display_b) == ("55.223427", "14.243495", "MV SCOT CARRIER")
    lines = [x.text for x in report_lines(collision_report(ranked)).orderBy("line_no").collect()]
    assert lines == [
        "Suspected collisions: 1",
        "1. 81.3 m (0.0439 nm) between KARIN HOEJ (219021240) and MV SCOT CARRIER (232018267)",
        "   2021-12-13 02:27:09 UTC  lat 55.223427 lon 14.244630  KARIN HOEJ",
        "   2021-12-13 02:28:05 UTC  lat 55.223087 lon 14.243495  MV SCOT CARRIER", ""]


def test_report_fields_rounding_and_names(spark):
    ranked = ev.rank_events(_event(spark, name_a="", lat_a=-1.5)).withColumn("dist_m", __import__(
        "pyspark.sql.functions", fromlist=["lit"]).lit(81.25))
    r = collision_report(ranked).first()
    assert r.distance_m == "81.3" and r.display_a == "219021240" and r.lat_text_a == "-1.500000"


def test_empty_report_is_written_with_zero(spark):
    empty = ev.rank_events(_event(spark).limit(0))
    path = os.path.join(tempfile.mkdtemp(prefix="wakewatch-report-"), "report")
    write_report(collision_report(empty), path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part"))
    assert "Suspected collisions: 0" in text


def _pings(spark, rows):
    data = [(None, m, 55.0, 14.0, "Under way using engine", "Class A", sog, "X", "Cargo", t) for m, t, sog in rows]
    return spark.createDataFrame(data, PING_SCHEMA)


def test_verification_has_no_horizon(spark):
    events = _event(spark, ts_a=100, ts_b=120)
    # A moves again days later, B in the same minute: a near miss.
    later = _pings(spark, [("219021240", 100 + 5 * 86400, 5.0), ("232018267", 121, 5.0)])
    m = ev.post_event_movers(events, later).first()
    assert m.movers == 2 and m.event_s == 120
    # B's only later ping is at the event time itself: not after it.
    same = _pings(spark, [("219021240", 500, 5.0), ("232018267", 120, 5.0)])
    assert ev.post_event_movers(events, same).first().movers == 1
    assert ev.suspected_collisions(events, same).count() == 1


def test_ranking_is_global_and_dense(spark):
    rows = [dict(GOLDEN, mmsi_a=f"{i:09d}", mmsi_b=f"{i + 1:09d}") for i in range(40)]
    from pyspark.sql import functions as F

    df = spark.createDataFrame([Row(**r) for r in rows]).withColumn(
        "dist_m", (F.col("mmsi_a").cast("int") % 7).cast("double") + 0.5)
    ranked = ev.rank_events(df).orderBy("rank").collect()
    assert [r.rank for r in ranked] == list(range(1, 41))
    keys = [(r.dist_m, r.mmsi_a) for r in ranked]
    assert keys == sorted(keys)


def test_config_rejects_bad_values():
    with pytest.raises(ValueError):
        Config(time_offsets=(1, 2))
    with pytest.raises(ValueError):
        Config(grid_deg=0.07)
