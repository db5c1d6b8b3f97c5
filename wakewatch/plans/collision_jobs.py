"""The whole job from the raw feed: ingest, clean, detect, verify, report."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, ONE_SIDED, Config
from wakewatch.operators import events as ev
from wakewatch.operators import ingest as ing
from wakewatch.operators.report import collision_report as format_report
from wakewatch.operators.report import write_report
from wakewatch.operators.traffic import pings_in_areas
from wakewatch.plans.pipeline import Outcome, find_suspected_collisions
from wakewatch.sources.staging import stage, write_table
from wakewatch.sources.tables import PING_COLUMNS, PING_SCHEMA, read_areas, read_raw
from wakewatch.workspace import join, materialize, run_folder

TRACK_COLUMNS = ("side", "seq", "mmsi", "epoch_s", "lat", "lon", "ts")


@dataclass
class Run:
    folder: str
    staged: DataFrame
    outcome: Outcome


def run_collision_job(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                      folder: str | None = None) -> Run:
    """Ingests the raw feed into a staged table (replacing earlier contents), then
    cleans, detects and verifies from the staged table. The jump-free pings are
    staged too, since detection, verification and excerpts all read them."""
    folder = folder or run_folder(spark, "suspected_collisions")
    staged = stage(ing.ingest(read_raw(spark, tables_dir), config), join(folder, "pings"), PING_SCHEMA)
    outcome = find_suspected_collisions(staged, config, staging=join(folder, "jump_free"))
    # The ranked events feed the report, the excerpts and the result: write them once.
    outcome.ranked = materialize(outcome.ranked)
    return Run(folder, staged, outcome)


def top_tracks(outcome: Outcome, config: Config = DEFAULT) -> DataFrame:
    """Both vessels' tracks around the rank 1 suspected collision."""
    top = outcome.ranked.filter(F.col("rank") == 1)
    return ev.event_tracks(top, outcome.pings, config).select(*TRACK_COLUMNS)


def suspected_collisions(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                         folder: str | None = None) -> DataFrame:
    """Raw feed to ranked suspected collisions. Writes the staged pings, the text
    report and the top event's tracks under the run folder."""
    run = run_collision_job(spark, tables_dir, config, folder)
    write_report(format_report(run.outcome.ranked), join(run.folder, "report"))
    write_table(top_tracks(run.outcome, config), join(run.folder, "top_event_tracks"))
    return run.outcome.ranked


def suspected_collisions_one_sided(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """The whole job with one-sided minute offsets."""
    return run_collision_job(spark, tables_dir, replace(config, time_offsets=ONE_SIDED)).outcome.ranked


def collision_report(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Formatted report fields per suspected collision; also writes the text report
    (with a count of 0 when there is no event)."""
    run = run_collision_job(spark, tables_dir, config)
    report = format_report(run.outcome.ranked)
    write_report(report, join(run.folder, "report"))
    return report


def top_event_tracks(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    return top_tracks(run_collision_job(spark, tables_dir, config).outcome, config)


def top_event_plot_points(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Labelled tracks around the top event and one closest-approach marker."""
    outcome = run_collision_job(spark, tables_dir, config).outcome
    top = outcome.ranked.filter(F.col("rank") == 1)
    return ev.top_event_plot_points(top, ev.event_tracks(top, outcome.pings, config))


def area_suspected_collisions(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """The whole job once per study area, as one job keyed by area.

    Pings passing every row rule but the geofence are matched to each area whose
    circle holds them; cleaning, detection and verification then run with the
    area as part of every key, so areas never mix and ranks restart per area."""
    raw = read_raw(spark, tables_dir)
    accepted = ing.accepted(ing.typed_pings(raw), config, skip=("radius",)).select(*PING_COLUMNS)
    areas = read_areas(spark, tables_dir)
    scoped = pings_in_areas(accepted, areas).select("area_id", *PING_COLUMNS)
    folder = run_folder(spark, "area_suspected_collisions")
    scoped = stage(scoped, join(folder, "pings"))
    outcome = find_suspected_collisions(scoped, config, scope=("area_id",), staging=join(folder, "jump_free"))
    return outcome.ranked
