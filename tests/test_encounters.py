"""The grid proximity search against a direct comparison of every pair, at any
latitude and across 180 degrees, and the documented edge cases of detection."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from wakewatch.config import Config
from wakewatch.operators import encounters as enc
from wakewatch.sources.tables import PING_SCHEMA

R_M = 6371000.0


def _hav(lat1, lon1, lat2, lon2, r=R_M):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * r * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def _pings(spark, rows):
    """rows: (mmsi, epoch_s, lat, lon) made up for the test."""
    data = [(None, m, float(la), float(lo), "Under way using engine", "Class A", 5.0, f"V{m}", "Cargo", int(t))
            for m, t, la, lo in rows]
    return spark.createDataFrame(data, PING_SCHEMA)


def _brute(rows, limit, one_sided):
    df = pd.DataFrame(rows, columns=["mmsi", "epoch_s", "lat", "lon"])
    df["bucket"] = np.floor(df.epoch_s / 60.0).astype(int)
    out = {}
    near = set()
    recs = df.to_records(index=False)
    for i in range(len(recs)):
        for j in range(len(recs)):
            a, b = recs[i], recs[j]
            if not a.mmsi < b.mmsi:
                continue
            d_b = int(a.bucket) - int(b.bucket)
            if (d_b not in (0, 1)) if one_sided else abs(d_b) > 1:
                continue
            d = float(_hav(a.lat, a.lon, b.lat, b.lon))
            key = (a.mmsi, int(a.epoch_s), b.mmsi, int(b.epoch_s))
            if abs(d - limit) < 1e-6:
                near.add(key)
            if d <= limit:
                out[key] = d
    return out, near


def _random_rows(seed, centres, n_vessels=30, spread_m=400.0):
    rnd = random.Random(seed)
    rows = []
    for v in range(n_vessels):
        clat, clon = rnd.choice(centres)
        mmsi = f"{rnd.randint(200000000, 799999999):09d}"
        for k in range(rnd.randint(1, 4)):
            dlat = rnd.uniform(-spread_m, spread_m) / 111195.0
            lat = max(-90.0, min(90.0, clat + dlat))
            coslat = max(math.cos(math.radians(lat)), 1e-6)
            lon = clon + rnd.uniform(-spread_m, spread_m) / (111195.0 * coslat)
            lon = ((lon + 180.0) % 360.0) - 180.0
            rows.append((mmsi, 1_638_316_800 + v % 3 * 40 + k * 61 + rnd.randint(0, 30), lat, lon))
    # One ping per vessel and minute, as the search expects.
    seen, kept = set(), []
    for r in rows:
        key = (r[0], r[1] // 60)
        if key not in seen:
            seen.add(key)
            kept.append(r)
    return kept


CENTRES = [(55.225, 14.245), (0.0, 179.9995), (0.0, -179.9995), (84.99, 30.0), (89.9995, 0.0),
           (-89.9995, 120.0), (-60.0, -179.9999), (0.0, 0.0)]


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("one_sided", [False, True])
def test_search_equals_all_pairs(spark, seed, one_sided):
    rows = _random_rows(seed, CENTRES)
    expected, near = _brute(rows, 100.0, one_sided)
    got = enc.close_encounters(_pings(spark, rows), config=Config(), one_sided=one_sided).collect()
    got_keys = {(r.mmsi_a, r.ts_a, r.mmsi_b, r.ts_b): r.dist_m for r in got}
    assert set(got_keys) - near == set(expected) - near
    for k, d in got_keys.items():
        assert d == pytest.approx(expected.get(k, d), rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("limit", [25.0, 200.0, 1500.0])
def test_search_other_limits(spark, limit):
    rows = _random_rows(7, CENTRES, spread_m=limit * 3)
    expected, near = _brute(rows, limit, False)
    got = enc.close_encounters(_pings(spark, rows), limit_m=limit).collect()
    assert {(r.mmsi_a, r.ts_a, r.mmsi_b, r.ts_b) for r in got} - near == set(expected) - near


def test_cell_corner_and_antimeridian(spark):
    rows = [("219000001", 0, 55.2499, 14.2499), ("219000002", 0, 55.2501, 14.2501),
            ("219000003", 0, 0.0, 179.9998), ("219000004", 0, 0.0, -179.9998)]
    got = {(r.mmsi_a, r.mmsi_b): r.dist_m for r in enc.close_encounters(_pings(spark, rows)).collect()}
    assert got[("219000001", "219000002")] == pytest.approx(25.598, abs=1e-3)
    assert got[("219000003", "219000004")] == pytest.approx(44.478, abs=1e-3)


def test_adjacent_minutes_not_time_difference(spark):
    # 119 s apart but in adjacent minutes: matched. 61 s apart but two minutes apart: not.
    rows = [("219000001", 119, 55.2, 14.245), ("219000002", 0, 55.2001, 14.245),
            ("219000003", 1200, 56.0, 14.245), ("219000004", 1139, 56.0001, 14.245)]
    got = {(r.mmsi_a, r.mmsi_b) for r in enc.close_encounters(_pings(spark, rows)).collect()}
    assert got == {("219000001", "219000002")}


def test_one_sided_depends_on_which_id_is_smaller(spark):
    # A (smaller id) is a minute earlier than B: symmetric finds it, one-sided does not.
    rows = [("219021240", 1639362429, 55.223427, 14.244630), ("232018267", 1639362485, 55.223087, 14.243495)]
    sym = enc.close_encounters(_pings(spark, rows)).collect()
    one = enc.close_encounters(_pings(spark, rows), one_sided=True).collect()
    assert len(sym) == 1 and sym[0].dist_m == pytest.approx(81.309, abs=1e-3)
    assert one == []
    swapped = [("232018267", 1639362429, 55.223427, 14.244630), ("219021240", 1639362485, 55.223087, 14.243495)]
    assert len(enc.close_encounters(_pings(spark, swapped), one_sided=True).collect()) == 1


def test_candidate_pairs_wrap_at_180(spark):
    rows = [("219000003", 0, 0.0, 179.99), ("219000004", 0, 0.0, -179.99)]
    got = enc.candidate_pairs(_pings(spark, rows)).collect()
    assert [(r.mmsi_a, r.mmsi_b) for r in got] == [("219000003", "219000004")]


def test_closest_approach_ties(spark):
    from pyspark.sql import Row

    rows = [Row(mmsi_a="1", name_a="a", lat_a=0.0, lon_a=0.0, ts_a=t, mmsi_b="2", name_b="b", lat_b=0.0,
                lon_b=0.0, ts_b=u, dist_m=d) for t, u, d in [(60, 10, 5.0), (30, 20, 5.0), (30, 10, 5.0), (0, 0, 7.0)]]
    best = enc.closest_approach(spark.createDataFrame(rows)).collect()
    assert [(r.ts_a, r.ts_b) for r in best] == [(30, 10)]


def test_no_pairwise_loop_in_plan(spark):
    rows = _random_rows(1, CENTRES)
    plan = enc.close_encounters(_pings(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def _episodes_by_hand(rows, max_gap=2):
    """rows: (mmsi_a, mmsi_b, ts_a, ts_b, dist_m); a direct loop over each pair."""
    out = []
    pairs = {}
    for r in rows:
        pairs.setdefault((r[0], r[1]), []).append(r)
    for (a, b), rs in pairs.items():
        rs.sort(key=lambda r: (max(r[2], r[3]) // 60, r[2], r[3]))
        episode, prev = 0, None
        groups = {}
        for r in rs:
            m = max(r[2], r[3]) // 60
            if prev is None or m - prev > max_gap:
                episode += 1
            prev = m
            groups.setdefault(episode, []).append(r)
        for e, g in groups.items():
            out.append((a, b, e, min(min(r[2], r[3]) for r in g), max(max(r[2], r[3]) for r in g),
                        len({max(r[2], r[3]) // 60 for r in g}), len(g), min(r[4] for r in g)))
    return sorted(out)


def test_encounter_episodes_by_hand(spark):
    from pyspark.sql import Row

    # Encounters made up for the test: one pair with two episodes, one with a single minute.
    raw = [("1", "2", 0, 10, 50.0), ("1", "2", 60, 65, 40.0), ("1", "2", 170, 175, 30.0),
           ("1", "2", 400, 401, 20.0), ("1", "2", 430, 440, 25.0), ("3", "4", 1000, 990, 90.0)]
    rows = [Row(mmsi_a=a, name_a="A", lat_a=0.0, lon_a=0.0, ts_a=ta, mmsi_b=b, name_b="B", lat_b=0.0,
                lon_b=0.0, ts_b=tb, dist_m=d) for a, b, ta, tb, d in raw]
    got = enc.encounter_episodes(spark.createDataFrame(rows)).collect()
    got = sorted((r.mmsi_a, r.mmsi_b, r.episode, r.start_s, r.end_s, r.minutes, r.encounters, r.closest_m)
                 for r in got)
    assert got == _episodes_by_hand(raw)
    assert [g[2] for g in got if g[0] == "1"] == [1, 2]
