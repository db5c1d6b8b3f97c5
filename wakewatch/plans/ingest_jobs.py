"""Ingest jobs: raw feed and archive to typed, validated, staged pings.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame. Jobs that stage data write under the session's shared
folder (``spark.checkpoint.dir``), in a folder of their own per run.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakewatch.config import DEFAULT, Config
from wakewatch.operators import ingest as ing
from wakewatch.sources import archive as arc
from wakewatch.sources.csv import read_csv
from wakewatch.sources.staging import ingest_units, read_units, stage
from wakewatch.sources.tables import PING_COLUMNS, PING_SCHEMA, TEXT_FIELDS, read_archive, read_raw
from wakewatch.workspace import join, run_folder


def typed_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine used fields of every raw row, typed; unreadable text is null."""
    return ing.typed_pings(read_raw(spark, tables_dir))


def _one_rule(rule: str):
    def job(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
        return ing.keep_rule(ing.typed_pings(read_raw(spark, tables_dir)), rule, config)

    job.__name__ = f"{rule}_rule_pings"
    job.__doc__ = f"Typed raw rows passing the '{rule}' rule alone; repeats stay."
    return job


valid_time_pings = _one_rule("time")
valid_position_pings = _one_rule("position")
study_area_pings = _one_rule("radius")
valid_mmsi_pings = _one_rule("mmsi")
engine_status_pings = _one_rule("status")
transponder_pings = _one_rule("transponder")
allowed_ship_type_pings = _one_rule("ship_type")
under_way_pings = _one_rule("speed")


def ingest_feed(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                staged: str | None = None) -> DataFrame:
    """Types the raw feed, applies the eight row rules, writes the accepted pings
    as a staged table (replacing earlier contents) and returns it read back."""
    staged = staged or join(run_folder(spark, "ingest_feed"), "pings")
    accepted = ing.ingest(read_raw(spark, tables_dir), config)
    return stage(accepted, staged, PING_SCHEMA)


def ingest_funnel(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Rows left after each row rule, applied cumulatively."""
    return ing.funnel(read_raw(spark, tables_dir), config)


def rejected_rows(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                  quarantine: str | None = None) -> DataFrame:
    """Every raw row ingest drops, with the first rule it failed, written to a
    quarantine table kept apart from the staged pings."""
    quarantine = quarantine or join(run_folder(spark, "rejected_rows"), "quarantine")
    return stage(ing.rejected(read_raw(spark, tables_dir), config), quarantine)


def archive_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data line of every CSV member of the archive, fields matched by header."""
    return arc.member_rows(read_archive(spark, tables_dir))


def archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One validation row per archive member."""
    return arc.member_summary(read_archive(spark, tables_dir))


def archive_as_raw(rows: DataFrame) -> DataFrame:
    """Archive rows in the column layout of the raw feed (text fields only)."""
    return rows.select(*TEXT_FIELDS)


def ingest_archive(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                   staged: str | None = None) -> DataFrame:
    """Reads every CSV member, types and validates its lines, stages the accepted pings."""
    staged = staged or join(run_folder(spark, "ingest_archive"), "pings")
    rows = archive_as_raw(arc.member_rows(read_archive(spark, tables_dir)))
    return stage(ing.ingest(rows, config), staged, PING_SCHEMA)


RESUMABLE_SCHEMA = T.StructType(PING_SCHEMA.fields + [T.StructField("source_file", T.StringType(), True)])


def ingest_by_file(spark: SparkSession, raw: DataFrame, staged: str, config: Config = DEFAULT,
                   redeliver=()) -> list[str]:
    """Ingests ``raw`` one source file at a time into the staged table at ``staged``,
    recording finished files so that a later run resumes where this one stopped.
    Returns the files written by this run."""
    def transform(part: DataFrame) -> DataFrame:
        typed = ing.typed_pings(part, keep=("source_file",))
        return ing.accepted(typed, config).select(*PING_COLUMNS, "source_file")

    return ingest_units(raw, "source_file", transform, staged, redeliver=redeliver)


def ingest_csv_files(spark: SparkSession, paths, staged: str, config: Config = DEFAULT,
                     redeliver=()) -> list[str]:
    """Ingests daily CSV files one file per unit into the staged table, reading
    each file by its own path (a splittable scan of that file, its columns taken
    from its own header), and resumes after a stop without repeating or losing a
    file. The unit is the whole path, so files of the same name in different folders
    are different units; ``source_file`` keeps the name."""
    def read_unit(path: str) -> DataFrame:
        return read_csv(spark, [path])

    def transform(part: DataFrame) -> DataFrame:
        typed = ing.typed_pings(part, keep=("source_file",))
        return ing.accepted(typed, config).select(*PING_COLUMNS, "source_file")

    return ingest_units(None, "source_file", transform, staged, units=sorted(map(str, paths)),
                        redeliver=map(str, redeliver), read_unit=read_unit, spark=spark)


def ingest_daily_resume(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                        staged: str | None = None) -> DataFrame:
    """The staged table after ingesting every daily file, one file per unit. A repeated
    call with the same ``staged`` path skips files already complete; without a path,
    each call starts a table of its own."""
    staged = staged or join(run_folder(spark, "ingest_daily_resume"), "pings")
    ingest_by_file(spark, read_raw(spark, tables_dir), staged, config)
    return read_units(spark, staged, RESUMABLE_SCHEMA)


def combined_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main daily feed and the archive in one raw table, matched by column name."""
    feed = read_raw(spark, tables_dir).select(
        F.lit("feed").alias("origin"), F.col("source_file").alias("source"), *TEXT_FIELDS)
    rows = arc.member_rows(read_archive(spark, tables_dir)).select(
        F.lit("archive").alias("origin"), F.col("member_name").alias("source"), *TEXT_FIELDS)
    return feed.unionByName(rows)
