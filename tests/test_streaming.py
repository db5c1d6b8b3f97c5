"""Streaming jobs: rows split into files that arrive in any order over several
batches, with a stop and restart in between, end with the batch result."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from wakewatch.plans import detection_jobs as dj
from wakewatch.plans import ingest_jobs as ij
from wakewatch.sources.tables import PING_SCHEMA, RAW_SCHEMA
from wakewatch.streaming import detection
from wakewatch.streaming import jobs as sj


def _split(spark, src: str, parts: int, seed: int) -> tuple[str, list[str]]:
    """Spreads the table's rows over ``parts`` files in a fresh folder (round robin,
    seeded) and returns the folder and the file names, so a test can deliver
    them in any order."""
    staging = tempfile.mkdtemp(prefix="wakewatch-parts-")
    df = spark.read.parquet(src)
    df.orderBy(F.rand(seed)).repartition(parts).write.mode("overwrite").parquet(os.path.join(staging, "all"))
    files = sorted(f for f in os.listdir(os.path.join(staging, "all")) if f.endswith(".parquet"))
    return staging, files


def _deliver(staging: str, files: list[str], inbox: str) -> None:
    for f in files:
        shutil.copy(os.path.join(staging, "all", f), os.path.join(inbox, f))


def _same(a, b):
    assert rows(a.toPandas(), 6) == rows(b.toPandas(), 6)


def test_ingest_stream_restarts_without_loss_or_repeat(spark, sf001):
    staging, files = _split(spark, os.path.join(sf001, "ais_raw.parquet"), 6, 1)
    inbox = tempfile.mkdtemp(prefix="wakewatch-inbox-")
    work = tempfile.mkdtemp(prefix="wakewatch-stream-")
    sink, ck = os.path.join(work, "pings"), os.path.join(work, "ck")
    _deliver(staging, files[:2], inbox)
    sj.ingest_stream(sj.stream_table(spark, inbox, RAW_SCHEMA, max_files=1), sink, ck).awaitTermination()
    _deliver(staging, files[2:], inbox)
    sj.ingest_stream(sj.stream_table(spark, inbox, RAW_SCHEMA, max_files=1), sink, ck).awaitTermination()
    sj.ingest_stream(sj.stream_table(spark, inbox, RAW_SCHEMA, max_files=1), sink, ck).awaitTermination()
    got = spark.read.schema(PING_SCHEMA).parquet(sink)
    _same(got, ij.ingest_feed(spark, sf001))


def test_downsample_stream_corrects_late_rows(spark, odd):
    staging, files = _split(spark, os.path.join(odd, "ais_pings.parquet"), 6, 3)
    inbox = tempfile.mkdtemp(prefix="wakewatch-inbox-")
    work = tempfile.mkdtemp(prefix="wakewatch-stream-")
    sink, ck = os.path.join(work, "down"), os.path.join(work, "ck")
    for chunk in (files[3:], files[:3]):
        _deliver(staging, chunk, inbox)
        sj.downsample_stream(sj.stream_table(spark, inbox, PING_SCHEMA, max_files=1), sink, ck).awaitTermination()
    got = sj.read_downsampled(spark, sink)
    from wakewatch.operators import tracks as tr
    from wakewatch.sources.tables import read_pings

    want = tr.downsample(read_pings(spark, odd))
    _same(got, want)


def test_downsample_stream_of_staged_pings_keeps_the_first_of_a_minute(spark):
    """Pings made up for the test; the minute's first one arrives in the second batch."""
    inbox = tempfile.mkdtemp(prefix="wakewatch-inbox-")
    work = tempfile.mkdtemp(prefix="wakewatch-stream-")
    sink, ck = os.path.join(work, "down"), os.path.join(work, "ck")
    for second, name in ((30, "A"), (10, None), (10, "B")):
        row = spark.range(1).selectExpr(
            f"timestamp_seconds({second}) AS ts", "'1' AS mmsi", "55D AS lat", "11D AS lon", "'x' AS nav_status",
            "'Class A' AS mobile_type", "1D AS sog", f"{repr(name) if name else 'CAST(NULL AS string)'} AS name",
            "'Cargo' AS ship_type", f"{second}L AS epoch_s")
        row.coalesce(1).write.mode("append").parquet(inbox)
        sj.downsample_stream(sj.stream_table(spark, inbox, PING_SCHEMA), sink, ck).awaitTermination()
    got = sj.read_downsampled(spark, sink).select("mmsi", "bucket", "epoch_s", "name").collect()
    assert [tuple(r) for r in got] == [("1", 0, 10, "B")]


@pytest.mark.parametrize("kind", ["closest", "suspected"])
def test_detection_streams_end_with_batch_result(spark, sf001, kind):
    staging, files = _split(spark, os.path.join(sf001, "ais_pings.parquet"), 5, 4)
    inbox = tempfile.mkdtemp(prefix="wakewatch-inbox-")
    folder = tempfile.mkdtemp(prefix="wakewatch-stream-")
    start = sj.closest_approach_stream if kind == "closest" else sj.suspected_collisions_stream
    # Late files first, then the rest, with a restart in between.
    for chunk in (files[3:], files[:3]):
        _deliver(staging, chunk, inbox)
        start(sj.stream_table(spark, inbox, PING_SCHEMA, max_files=1), folder).awaitTermination()
    if kind == "closest":
        got = detection.current_events(spark, folder)
        want = dj.closest_approach(spark, sf001)
    else:
        got = detection.current_ranked(spark, folder)
        want = dj.staged_suspected_collisions(spark, sf001)
    _same(got, want)


@pytest.mark.parametrize("kind", ["closest", "suspected"])
def test_detection_streams_in_time_order(spark, sf001, kind):
    """Rows delivered in time order, one slice per batch, so most vessels take the
    append path; the result still equals the batch job."""
    src = spark.read.parquet(os.path.join(sf001, "ais_pings.parquet"))
    staging = tempfile.mkdtemp(prefix="wakewatch-slices-")
    bounds = src.selectExpr("percentile_approx(epoch_s, array(0.25, 0.5, 0.75))").first()[0]
    edges = [None, *bounds, None]
    files = []
    for i in range(4):
        part = src
        if edges[i] is not None:
            part = part.filter(F.col("epoch_s") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("epoch_s") <= edges[i + 1])
        part.coalesce(1).write.parquet(os.path.join(staging, f"slice{i}"))
        files.append(os.path.join(staging, f"slice{i}"))
    inbox = tempfile.mkdtemp(prefix="wakewatch-inbox-")
    folder = tempfile.mkdtemp(prefix="wakewatch-stream-")
    start = sj.closest_approach_stream if kind == "closest" else sj.suspected_collisions_stream
    for i, f in enumerate(files):
        for name in os.listdir(f):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(f, name), os.path.join(inbox, f"{i:02d}-{name}"))
        start(sj.stream_table(spark, inbox, PING_SCHEMA, max_files=1), folder).awaitTermination()
    if kind == "closest":
        _same(detection.current_events(spark, folder), dj.closest_approach(spark, sf001))
    else:
        _same(detection.current_ranked(spark, folder), dj.staged_suspected_collisions(spark, sf001))
    assert spark.read.parquet(os.path.join(folder, "fast")).count() > 0


def test_latest_batch_may_be_empty(spark):
    from wakewatch.streaming.sinks import latest_snapshot, read_log, write_batch

    path = os.path.join(tempfile.mkdtemp(prefix="wakewatch-log-"), "log")
    write_batch(spark.range(2), path, 0)
    write_batch(spark.range(0), path, 1)
    assert latest_snapshot(read_log(spark, path, spark.range(0).schema)).count() == 0
