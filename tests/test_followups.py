"""Meetings between pings, collision courses, aftermath and updates, on small tracks made
up for the tests and against plain loops."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakewatch.config import Config
from wakewatch.operators import aftermath, courses, events, groups, lines, meetings, updates
from wakewatch.plans import followup_jobs as jobs
from wakewatch.sources.tables import PING_SCHEMA
from wakewatch.sources.versions import publish, read_current

ANYWHERE = Config(max_knots=60.0)


def _pings(spark, rows):
    """Rows of (vessel, second, latitude, longitude)."""
    return spark.createDataFrame(
        [(None, m, float(a), float(o), "Under way using engine", "Class A", 5.0, m, "Cargo", int(t)) for m, t, a, o in rows], PING_SCHEMA)


def _distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(min(1, h)))


def _seconds(track):
    """A vessel's position at every second it has one."""
    track, out = sorted(track), {}
    for (s, a, o), (t, b, p) in zip(track, track[1:]):
        if t - s <= 120 and _distance((a, o), (b, p)) / (t - s) <= 60 * 6371000.0 / 3440.065 / 3600:
            turn = (p - o + 180) % 360 - 180
            out.update({x: (a + (b - a) * (x - s) / (t - s), o + turn * (x - s) / (t - s)) for x in range(s + 1, t)})
    return out | {t: (a, o) for t, a, o in track}


@pytest.mark.parametrize("lat, lon", [(55.2, 14.2), (0.0, 179.9995), (88.7, -179.99), (-89.9, 10.0), (89.9995, 0.0)])
def test_meetings_equal_comparing_every_second(spark, lat, lon):
    rng, rows = random.Random(f"{lat}"), []
    wide = min(180.0, 0.004 / max(1e-6, math.cos(math.radians(min(abs(lat) + 0.001, 90)))))
    for v in range(16):
        t = rng.randint(0, 40)
        a, o = lat + rng.uniform(-1, 1) * 0.0004, lon + rng.uniform(-1, 1) * wide
        for _ in range(12):
            rows.append((f"v{v:02}", t, max(-90, min(90, a)), (o + 180) % 360 - 180))
            t += rng.choice([7, 20, 61, 119, 121])
            a, o = a + rng.uniform(-1, 1) * 0.003, o + rng.uniform(-1, 1) * wide
    moves = meetings.legs(_pings(spark, rows), ANYWHERE)
    assert moves.where("to_s < from_s").isEmpty()
    found = {(r.mmsi_a, r.mmsi_b): (r.meet_s, round(r.dist_m, 3)) for r in _meet(spark, rows).collect()}
    ways = {m: _seconds([r[1:] for r in rows if r[0] == m]) for m in {r[0] for r in rows}}
    want = {}
    for x in ways:
        for y in ways:
            near = [(_distance(ways[x][s], ways[y][s]), s) for s in ways[x].keys() & ways[y].keys()] if x < y else []
            if near and min(near)[0] <= 100:
                want[x, y] = (min(near)[1], round(min(near)[0], 3))
    assert found == want and want


def _meet(spark, rows):
    return meetings.closest_meetings(meetings.legs(_pings(spark, rows), ANYWHERE), ANYWHERE)


def test_collision_courses_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    rows = [(f"v{i:03}", 60 * b + rng.randint(0, 59), b, 55 + rng.uniform(-0.3, 0.3), 14 + rng.uniform(-0.5, 0.5), rng.choice([0.1, 0.9, 3.0, 8.0, 12.0, 30.0, 100.0]),
             rng.uniform(0, 359)) for b in range(2) for i in range(150)]
    minutes = spark.createDataFrame(rows, "mmsi string, epoch_s long, bucket long, lat double, lon double, sog double, cog double")
    found = {tuple(r) for r in courses.collision_courses(minutes, Config(encounter_m=400.0)).collect()}

    def meet(p, q):
        def way(v, t):
            d = v[5] * (60 * (v[2] + 1) + t - v[1]) / 3600
            return np.array([v[4] * 60 * math.cos(math.radians((p[3] + q[3]) / 2)) + d * np.sin(np.radians(v[6])), v[3] * 60 + d * np.cos(np.radians(v[6]))])
        start, end = way(p, 0) - way(q, 0), way(p, 600) - way(q, 600)
        step = end - start
        share = min(1, max(0, -(start @ step) / (step @ step)))
        return np.hypot(*(start + share * step)) * 1852 <= 400

    want = {(p[0], q[0], p[2]) for p in rows for q in rows if p[2] == q[2] and p[0] < q[0] and meet(p, q)}
    assert found == want and len(want) > 20


def _event(a, b, ts_a, ts_b, dist):
    return (a, None, 55.0, 14.0, ts_a, b, None, 55.0, 14.0, ts_b, dist)


EVENTS = "mmsi_a string, name_a string, lat_a double, lon_a double, ts_a long, mmsi_b string, name_b string, lat_b double, lon_b double, ts_b long, dist_m double"


def test_closer_near_miss_hides_no_collision(spark):
    rows = [_event("A", "B", 100, 110, 20.0), _event("A", "B", 900, 905, 80.0), _event("A", "B", 950, 950, 70.0),  # passed, then stopped
            _event("A", "C", 100, 100, 90.0), _event("B", "C", 905, 900, 10.0), _event("B", "C", 50, 50, 30.0)]
    pings = _pings(spark, [("A", 2000, 55, 14), ("B", 905, 55, 14), ("C", 2000, 55, 14)])
    found = events.hidden_collisions(spark.createDataFrame(rows, EVENTS), pings).collect()
    assert [(r.mmsi_a, r.mmsi_b, r.ts_a, r.dist_m, r.encounters, r.cleared_dist_m) for r in found] == [("A", "B", 950, 70.0, 2, 20.0)]


@pytest.mark.parametrize("chunk_s", [60, 3600])
def test_outcomes(spark, chunk_s):
    t = 5000
    heard = _pings(spark, [("silent", 10, 55.2, 14.2), ("silent", t, 55.2, 14.2), ("left", t + 1, 55.2, 14.2), ("left", t + 90, 57.5, 14.2),
                           ("stayed", t - 5, 54.9, 14.2), *[("stayed", t + i * 50, 55.2, 14.2001) for i in range(1, 9)], ("moved", t + 1, 55.2, 14.2),
                           ("moved", t + 9000, 55.205001, 14.2), ("moved", t + 9000, 55.205001, 14.2)])
    given = spark.createDataFrame([_event("left", "silent", t, t - 30, 1.0), _event("moved", "stayed", t - 9, t, 1.0)], EVENTS)
    found = {r.mmsi: (r.side, r.outcome, r.pings_after, r.silent_s) for r in aftermath.outcomes(given, heard, Config(chunk_s=chunk_s)).collect()}
    assert found == {"silent": ("B", "silent", 0, 9000), "left": ("A", "left", 2, 8910), "moved": ("A", "moved", 3, 0), "stayed": ("B", "stayed", 8, 8600)}


def test_scene_interpolates_across_180(spark):
    given = spark.createDataFrame([_event("A", "B", 1000, 990, 1.0)], EVENTS)
    heard = _pings(spark, [("A", 900, 10.0, 179.9), ("A", 1100, 11.0, -179.9), ("C", 1001, 1.0, 2.0), ("D", 399, 1.0, 2.0), ("E", 1000, 3.0, 4.0), ("E", 1000, 2.0, 4.0)])
    found = {r.mmsi: (r.lat, round(r.lon, 9), r.before_s, r.after_s) for r in aftermath.scenes(given, heard).collect()}
    assert found == {"A": (10.5, -180.0, 900, 1100), "C": (1.0, 2.0, None, 1001), "E": (2.0, 4.0, 1000, None)}


def test_update_equals_a_full_run(spark):
    """A vessel that stopped sails on in the new pings, and another one turns up."""
    def way(v, start, lat, step, n):
        return [(v, start + 60 * i, lat + step * i, 14.2) for i in range(n)]

    old = way("A", 0, 55.0, 1e-3, 20) + way("B", 0, 55.02, -1e-3, 11) + way("D", 0, 56.0, 1e-3, 9) + way("E", 0, 56.0005, 0.95e-3, 9)
    new = way("B", 90_000, 55.011, 1e-3, 7) + way("A", 90_000, 55.02, 1e-3, 5) + way("C", 90_000, 55.0234, -1e-3, 7)
    history, month = _pings(spark, old), _pings(spark, new)
    before = updates.detect(history)
    after, full = updates.add_pings(before, history, month), updates.detect(history.unionByName(month))
    for part in ("events", "last", "per_minute"):
        a, b = getattr(after, part), getattr(full, part)
        assert sorted(map(str, a.select(*b.columns).collect())) == sorted(map(str, b.collect()))
    change = {(r.mmsi_a, r.mmsi_b): r.change for r in updates.changes(before.suspected(), after.suspected()).collect()}
    assert change["A", "B"] == "cleared" and change["D", "E"] == "kept" and change["B", "C"] == "new"
    none = updates.add_pings(before, history, month.limit(0))
    assert {r.change for r in updates.changes(before.suspected(), none.suspected()).collect()} == {"kept"}


def test_groups_equal_joining_all_links(spark):
    rng = random.Random(8)
    rows = list({(a, b, t): _event(a, b, t, t - rng.randint(0, 50), 1.0) for a, b, t in
                 ((*sorted(rng.sample("ABCDEFGHIJKLMNOP", 2)), rng.randint(0, 40_000)) for _ in range(120))}.values())
    found = groups.encounter_groups(spark.createDataFrame(rows, EVENTS), spark.createDataFrame(rows[:30], EVENTS))
    group = list(range(len(rows)))
    for i, p in enumerate(rows):
        for j, q in enumerate(rows[:i]):
            if {p[0], p[5]} & {q[0], q[5]} and abs(p[4] - q[4]) <= 600:
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for g in set(group):
        own = [r for r, x in zip(rows, group) if x == g]
        start = min(r[4] for r in own)
        want.append((min(r[0] for r in own if r[4] == start), start, max(r[4] for r in own), len({v for r in own for v in (r[0], r[5])}), len(own), len([r for r in own if r in rows[:30]])))
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_simplified_line_stays_close(spark):
    rng = np.random.default_rng(5)
    x, y = np.cumsum(rng.normal(0, 9, (2, 400)), axis=1)
    keep = np.flatnonzero(lines.bends(x, y, 10.0))
    for a, b in zip(keep, keep[1:]):
        for i in range(a + 1, b):
            share = np.linspace(0, 1, 2001)
            assert np.hypot(x[i] - x[a] - share * (x[b] - x[a]), y[i] - y[a] - share * (y[b] - y[a])).min() <= 10.01
    assert 2 < len(keep) < 200 and lines.bends(x[keep], y[keep], 10.0).all()
    rows = [("A", 86_400 - 60, 55.0, 14.0), ("A", 86_400 - 30, 55.0001, 14.0), ("A", 86_400 - 1, 55.0002, 14.0), ("A", 86_400, 55.1, 14.0), ("B", 5, 1, 1), ("B", 5, 0, 1)]
    found = lines.simplified_tracks(_pings(spark, rows)).select("mmsi", F.col("day").cast("string"), "seq", "epoch_s", "lat").collect()
    assert sorted(map(tuple, found)) == [("A", "1970-01-01", 1, 86_340, 55.0), ("A", "1970-01-01", 2, 86_399, 55.0002), ("A", "1970-01-02", 1, 86_400, 55.1), ("B", "1970-01-01", 1, 5, 0.0)]


def test_repair_replaces_the_history_in_one_step(spark, tmp_path):
    rows = [("B", 5, 55, 14), ("A", 9, 55, 14), ("A", 1, 55, 14), ("A", 1, 55, 14), ("A", 1, 56, 14)]
    table = str(tmp_path / "pings")
    with pytest.raises(FileNotFoundError):
        read_current(spark, table)
    old = publish(_pings(spark, rows).repartition(5), table)
    (tmp_path / "pings" / "version-unfinished").mkdir()  # a job that stopped midway
    assert read_current(spark, table).count() == 5
    new = jobs.repaired_history(spark, "", table)
    assert [(r.mmsi, r.epoch_s, r.lat) for r in new.collect()] == [("A", 1, 55.0), ("A", 1, 56.0), ("A", 9, 55.0), ("B", 5, 55.0)]
    assert old.count() == 5 and len(new.inputFiles()) == 1
    assert jobs.repaired_history(spark, "", table).count() == 4
