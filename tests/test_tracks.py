"""Track cleaning on small tracks made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wakewatch.config import Config
from wakewatch.operators import tracks as tr
from wakewatch.operators.repeated_jumps import drop_speed_jumps_until_stable, is_jump
from wakewatch.sources.tables import PING_SCHEMA


def _pings(spark, rows, mmsi="219000001"):
    data = []
    for r in rows:
        t, lat = r[0], r[1]
        lon = r[2] if len(r) > 2 else 14.245
        m = r[3] if len(r) > 3 else mmsi
        data.append((None, m, float(lat), float(lon), "Under way using engine", "Class A", 5.0, "X", "Cargo", int(t)))
    return spark.createDataFrame(data, PING_SCHEMA)


def _kept(df):
    return sorted(r.epoch_s for r in df.collect())


@pytest.mark.parametrize("rows, kept", [
    # A lone spike drops itself and the good ping after it.
    ([(0, 55.2), (60, 55.201), (120, 55.5), (180, 55.203), (240, 55.204)], [0, 60, 240]),
    # A bad first ping stays.
    ([(0, 55.5), (60, 55.201), (120, 55.202)], [0, 120]),
    # The second of two consistent bad pings stays.
    ([(0, 55.2), (60, 55.5), (120, 55.501), (180, 55.203), (240, 55.204)], [0, 120, 240]),
    # A zero gap always passes.
    ([(0, 55.2), (0, 55.5)], [0, 0]),
])
def test_jump_rule_single_pass(spark, rows, kept):
    assert _kept(tr.drop_speed_jumps(_pings(spark, rows))) == kept


@pytest.mark.parametrize("chunk_s", [60, 3600, 86400])
def test_predecessor_across_chunks(spark, chunk_s):
    rows = [(t, 55.0 + t * 1e-5) for t in (0, 30, 59, 61, 3599, 3601, 7300, 90000, 90001)]
    seg = tr.track_segments(_pings(spark, rows), config=Config(chunk_s=chunk_s)).orderBy("epoch_s").collect()
    prev = [r.prev_epoch_s for r in seg]
    assert prev == [None, 0, 30, 59, 61, 3599, 3601, 7300, 90000]
    assert seg[0].implied_kn == 0.0 and seg[0].gap_s is None


def test_iterative_removal_reaches_fixed_point(spark):
    rows = [(0, 55.2), (60, 55.201), (120, 55.5), (180, 55.503), (240, 55.506), (300, 55.204)]
    kept, passes = drop_speed_jumps_until_stable(_pings(spark, rows))
    times = _kept(kept)
    assert passes >= 2
    assert _kept(tr.drop_speed_jumps(kept)) == times


def _pass_by_pass(track, max_knots=60.0):
    """One vessel's (time, latitude) pings after the jump rule ran until it dropped nothing."""
    pings = [{"epoch_s": t, "lat": lat, "lon": 14.245} for t, lat in track]
    passes = 0
    while True:
        kept = pings[:1] + [b for a, b in zip(pings, pings[1:]) if not is_jump(a, b, max_knots)]
        if len(kept) == len(pings):
            return [p["epoch_s"] for p in kept], passes
        pings, passes = kept, passes + 1


@pytest.mark.parametrize("chunk_s", [3600, 86400])
def test_two_craft_sharing_an_id_need_many_passes(spark, chunk_s):
    """Craft three degrees apart take turns for 1,200 pings each, so over 1,000 passes drop something."""
    shared = [(10 * i, 50.0 + 3.0 * (i // 1200 % 2)) for i in range(3000)]
    single = [(60 * i, 55.0 + (0.5 if i % 7 == 3 else 0.0)) for i in range(200)]
    steady = [(60 * i, 55.0 + i * 1e-3) for i in range(50)]
    want = {name: _pass_by_pass(track) for name, track in (("A", shared), ("B", single), ("C", steady))}
    assert want["A"][1] > 1000
    rows = [(t, lat, 14.245, name) for name, track in (("A", shared), ("B", single), ("C", steady)) for t, lat in track]
    kept, passes = drop_speed_jumps_until_stable(_pings(spark, rows), config=Config(chunk_s=chunk_s))
    assert passes == max(p for _, p in want.values())
    for name, (times, _) in want.items():
        assert _kept(kept.filter(F.col("mmsi") == name)) == times


def test_repeated_removal_without_pings(spark):
    kept, passes = drop_speed_jumps_until_stable(_pings(spark, []))
    assert (kept.count(), passes) == (0, 0)


def test_stationary_boundary(spark):
    a = [(0, 55.0, 14.245, "A"), (60, 55.005, 14.245, "A")]
    b = [(0, 55.2, 14.245, "B"), (60, 55.205, 14.245, "B")]
    moving = {r.mmsi for r in tr.moving_vessels(_pings(spark, a + b)).collect()}
    # 55.205 - 55.2 is 0.004999... in double precision, so B stays stationary.
    assert moving == {"A"}


def test_one_ping_vessel_is_stationary(spark):
    rows = [(0, 55.0, 14.0, "solo")]
    assert tr.drop_stationary(_pings(spark, rows)).count() == 0


def test_downsample_keeps_first_in_minute(spark):
    rows = [(5, 55.0), (1, 55.1), (59, 55.2), (60, 55.3), (61, 55.4)]
    down = tr.downsample(_pings(spark, rows)).orderBy("bucket").collect()
    assert [(r.bucket, r.epoch_s) for r in down] == [(0, 1), (1, 60)]


def test_day_tracks_split_at_midnight(spark):
    rows = [(86400 - 60, 55.0), (86400 - 1, 55.01), (86400, 55.02), (86400 + 60, 55.03)]
    out = tr.vessel_day_tracks(_pings(spark, rows)).orderBy("day").collect()
    assert [r.pings for r in out] == [2, 2]
    assert out[0].sailed_nm == pytest.approx(0.6, abs=0.01)
    assert out[1].sailed_nm == pytest.approx(0.6, abs=0.01)


def test_grid_floors(spark):
    g = tr.with_grid(_pings(spark, [(0, 55.2, 14.2)])).select("lon_cell").first()
    assert g.lon_cell == 283


def test_no_whole_vessel_window(spark):
    """Per-vessel windows are keyed by a time chunk too, so one busy id is split."""
    plan = tr.track_segments(_pings(spark, [(0, 55.0), (60, 55.1)])).select(F.col("prev_lat"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "_chunk" in text
