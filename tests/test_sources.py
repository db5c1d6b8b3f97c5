"""Archives, CSV members, ZIP files, staging and resumable ingest."""

from __future__ import annotations

import csv
import os
import tempfile
import zipfile

import pytest

from wakewatch.operators import ingest as ing
from wakewatch.plans import ingest_jobs as ij
from wakewatch.sources.staging import ingest_units, read_units
from wakewatch.sources.tables import ARCHIVE_SCHEMA, PING_COLUMNS, RAW_SCHEMA

HEADER = "# Timestamp,Type of mobile,MMSI,Latitude,Longitude,Navigational status,SOG,Name,Ship type"


def _member(spark, members):
    rows = [(i, name, content is None, content or b"") for i, (name, content) in enumerate(members)]
    return spark.createDataFrame(rows, ARCHIVE_SCHEMA)


def test_daily_resume(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "ais_raw.parquet"))
    staged = os.path.join(tempfile.mkdtemp(prefix="wakewatch-resume-"), "pings")
    names = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").collect()]

    def stops(part):
        if part.first().source_file == names[3]:
            raise RuntimeError("stopped")
        return ing.accepted(ing.typed_pings(part, keep=("source_file",))).select(*PING_COLUMNS, "source_file")

    with pytest.raises(RuntimeError, match="stopped"):
        ingest_units(raw, "source_file", stops, staged)
    first = names[:3]
    second = ij.ingest_by_file(spark, raw, staged)
    assert not set(first) & set(second)
    again = ij.ingest_by_file(spark, raw, staged, redeliver=[first[0]])
    assert again == [first[0]]
    table = read_units(spark, staged, ij.RESUMABLE_SCHEMA)
    expected = ij.ingest_feed(spark, sf001)
    assert table.count() == expected.count()
    cols = [c for c in expected.columns]
    assert table.select(*cols).exceptAll(expected).count() == 0
    assert expected.exceptAll(table.select(*cols)).count() == 0


def test_redelivery_replaces_and_survives_a_stop(spark):
    staged = os.path.join(tempfile.mkdtemp(prefix="wakewatch-redeliver-"), "t")
    read = lambda: sorted(r.id for r in read_units(spark, staged, spark.range(0).schema).collect())

    def fails(df):
        raise RuntimeError("stopped")

    run = lambda rows, transform=lambda df: df, **kw: ingest_units(
        None, "id", transform, staged, units=["a"], read_unit=lambda u: rows, spark=spark, **kw)
    run(spark.range(3))
    assert read() == [0, 1, 2]
    with pytest.raises(RuntimeError):
        run(spark.range(3), fails, redeliver=["a"])
    assert read() == [] and run(spark.range(2)) == ["a"] and read() == [0, 1]
    run(spark.range(0), redeliver=["a"])
    assert read() == []


def test_csv_quotes_and_same_names(spark):
    # Position lines made up for the test.
    folder = tempfile.mkdtemp(prefix="wakewatch-quotes-")
    paths = []
    for day, name in (("a", 'SCOT, "CARRIER"'), ("b", "ENDS WITH \\")):
        os.makedirs(os.path.join(folder, day))
        paths.append(os.path.join(folder, day, "positions.csv"))
        with open(paths[-1], "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh, quoting=csv.QUOTE_ALL)
            w.writerow(["# Timestamp", "Type of mobile", "MMSI", "Latitude", "Longitude", "Navigational status", "SOG", "Name", "Ship type"])
            w.writerow(["13/12/2021 02:27:09", "Class A", "219021240", "55.2", "14.2", "Under way using engine", "5.0", name, "Cargo"])
    ij.ingest_csv_files(spark, paths, os.path.join(folder, "staged"))
    got = read_units(spark, os.path.join(folder, "staged"), ij.RESUMABLE_SCHEMA).collect()
    assert sorted(r.name for r in got) == ["ENDS WITH \\", 'SCOT, "CARRIER"']
    assert {r.ship_type for r in got} == {"Cargo"}


def test_stage_replaces_contents(spark):
    from wakewatch.sources.staging import stage

    path = os.path.join(tempfile.mkdtemp(prefix="wakewatch-stage-"), "t")
    stage(spark.range(5), path)
    assert stage(spark.range(2), path).count() == 2


def test_raw_schema_is_text():
    assert all(f.dataType.simpleString() == "string" for f in RAW_SCHEMA.fields)


def _write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)


def test_csv_readers(spark):
    from wakewatch.sources.csv import read_csv, read_csv_by_name

    folder = tempfile.mkdtemp(prefix="wakewatch-csvs-")
    header = ["# Timestamp", "Type of mobile", "MMSI", "Latitude", "Longitude", "Navigational status", "SOG",
              "Name", "Ship type", "Extra"]
    # Position lines made up for the test.
    row = ["13/12/2021 02:27:09", "Class A", "219021240", "55.223427", "14.244630", "Under way using engine",
           "5.0", "KARIN, HOEJ", "Cargo", "x"]
    a = os.path.join(folder, "positions_20211213.csv")
    b = os.path.join(folder, "positions_20211214.csv")
    _write_csv(a, header, [row, row[:6] + ["", "", "Cargo", ""]])
    _write_csv(b, header[::-1], [row[::-1]])
    same = read_csv(spark, [a]).collect()
    assert same[0].name == "KARIN, HOEJ" and same[1].sog is None and same[0].source_file == "positions_20211213.csv"
    by_name = sorted(read_csv_by_name(spark, [a, b]).collect(), key=lambda r: (r.source_file, r.sog is None))
    assert [r.mmsi for r in by_name] == ["219021240"] * 3
    assert by_name[2].name == "KARIN, HOEJ" and by_name[2].source_file == "positions_20211214.csv"
    # Differing headers fail the splittable scan instead of shifting columns.
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_csv(spark, [a, b]).collect()


def test_daily_csv_files_resume(spark, sf001):
    from pyspark.sql import functions as F

    raw = spark.read.parquet(os.path.join(sf001, "ais_raw.parquet"))
    names = [r[0] for r in raw.select("source_file").distinct().orderBy("source_file").limit(3).collect()]
    folder = tempfile.mkdtemp(prefix="wakewatch-daily-")
    headers = {"msg_time": "# Timestamp", "mobile_type": "Type of mobile", "mmsi": "MMSI",
               "latitude": "Latitude", "longitude": "Longitude", "nav_status": "Navigational status",
               "sog": "SOG", "name": "Name", "ship_type": "Ship type"}
    paths = []
    for i, name in enumerate(names):
        cols = list(headers) if i % 2 == 0 else list(headers)[::-1]
        rows_ = raw.filter(F.col("source_file") == name).collect()
        path = os.path.join(folder, name)
        _write_csv(path, [headers[c] for c in cols], [["" if r[c] is None else r[c] for c in cols] for r in rows_])
        paths.append(path)
    staged = os.path.join(folder, "staged")
    first = ij.ingest_csv_files(spark, paths[:2], staged)
    rest = ij.ingest_csv_files(spark, paths, staged)
    assert first == paths[:2] and rest == paths[2:]
    assert ij.ingest_csv_files(spark, paths, staged, redeliver=[paths[1]]) == [paths[1]]
    got = read_units(spark, staged, ij.RESUMABLE_SCHEMA)
    want = ing.accepted(ing.typed_pings(raw.filter(F.col("source_file").isin(names)), keep=("source_file",)))
    want = want.select(*PING_COLUMNS, "source_file")
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
