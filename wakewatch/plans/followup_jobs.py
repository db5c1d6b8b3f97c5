"""Jobs that look further than the closest per-minute encounter of each pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.parsing import parse_double
from wakewatch.operators import aftermath, courses, groups, lines, meetings, register, updates
from wakewatch.operators import encounters as enc
from wakewatch.operators import events as ev
from wakewatch.operators import ingest as ing
from wakewatch.operators import tracks as tr
from wakewatch.plans.collision_jobs import run_collision_job
from wakewatch.plans.pipeline import clean, detect
from wakewatch.sources.staging import stage, write_table
from wakewatch.sources.versions import publish, read_current
from wakewatch.sources.tables import PING_COLUMNS, PING_SCHEMA, read_all_pings, read_pings, read_raw
from wakewatch.workspace import join, materialize, run_folder


def interpolated_closest_approach(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per vessel pair within the limit at any second, its closest approach with positions
    interpolated between pings, so that meetings between two reports are found."""
    kept = tr.jump_free(read_all_pings(spark, tables_dir), config=config)
    # Both sides of the search read the legs: written once.
    moves = materialize(tr.of_moving_vessels(meetings.legs(kept, config), kept, config=config))
    return meetings.closest_meetings(moves, config)


def collision_course_alerts(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Pairs that would have met in the next ten minutes by course and speed, in how many
    minutes, and when they really met, if they did."""
    typed = ing.typed_pings(read_raw(spark, tables_dir), keep=("cog",))
    pings = ing.accepted(typed, config).select(*PING_COLUMNS, parse_double(typed["cog"]).alias("cog"))
    cleaned = materialize(clean(pings, config))
    minutes = materialize(courses.steady_minutes(cleaned, config))
    return courses.course_alerts(courses.collision_courses(minutes, config), detect(cleaned, config), config)


def hidden_collisions(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Pairs that their closest encounter clears, though a vessel never moved on after another."""
    staged = stage(ing.ingest(read_raw(spark, tables_dir), config), join(run_folder(spark, "hidden_collisions"), "pings"), PING_SCHEMA)
    cleaned = materialize(clean(staged, config))
    close = enc.close_encounters(materialize(tr.downsample(cleaned, config=config)), config=config)
    return ev.hidden_collisions(close, cleaned)


def collision_outcomes(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """What became of both vessels of each suspected collision, from everything heard of them."""
    events = run_collision_job(spark, tables_dir, config).outcome.ranked
    return aftermath.outcomes(events, aftermath.heard_pings(read_raw(spark, tables_dir), config), config)


def collision_scene(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Where every vessel was at the moment of each suspected collision."""
    events = run_collision_job(spark, tables_dir, config).outcome.ranked
    heard = aftermath.heard_pings(read_raw(spark, tables_dir), config, (*aftermath.HEARD_RULES, "transponder"))
    return aftermath.scenes(events, heard)


def monthly_collision_update(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                             history: str | None = None) -> DataFrame:
    """Appends the raw feed's accepted pings to the staged history and lists how that changes
    the suspected collisions; the updated ones are written next to the history.

    ``history`` is the folder of a staged table to extend. Without it, the given pings are
    staged in a folder of their own first, so that the input stays as it is.
    """
    folder = run_folder(spark, "monthly_collision_update")
    if history is None:
        history = join(folder, "pings")
        write_table(read_pings(spark, tables_dir), history)
    # Written once: after the append, the history's folder holds the new month too.
    known = materialize(spark.read.schema(PING_SCHEMA).parquet(history))
    month = materialize(ing.ingest(read_raw(spark, tables_dir), config))
    before = updates.detect(known, config)
    after = updates.add_pings(before, known, month, config)
    write_table(month, history, "append")
    suspected = stage(after.suspected(), join(folder, "suspected_collisions"))
    return updates.changes(before.suspected(), suspected)


def encounter_groups(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Groups of vessels in close quarters at one time, with the suspected collisions among them."""
    cleaned = materialize(clean(read_all_pings(spark, tables_dir), config))
    close = materialize(enc.close_encounters(materialize(tr.downsample(cleaned, config=config)), config=config))
    return groups.encounter_groups(close, ev.suspected_collisions(materialize(enc.closest_approach(close)), cleaned))


def simplified_tracks(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Each vessel's daily track with as few pings as its shape needs."""
    kept = tr.jump_free(read_pings(spark, tables_dir), config=config)
    return tr.of_moving_vessels(lines.simplified_tracks(kept, config), kept, config=config)


def vessel_register(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Name, call sign, IMO number, type and size of each vessel id."""
    return register.vessel_register(read_raw(spark, tables_dir), config)


def without_repeats(history: DataFrame) -> DataFrame:
    """Each distinct row once, stored by vessel and time. Ranges split a busy vessel over
    several files, and the adaptive planner merges small ones."""
    return history.distinct().repartitionByRange("mmsi", "epoch_s").sortWithinPartitions("mmsi", "epoch_s", "lat", "lon")


def repaired_history(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The staged history after repair: repeats of a restarted ingest removed, small files merged.

    ``table`` is the folder of a versioned table to repair. Without it, the given pings become
    the first version of a table of their own.
    """
    if table is None:
        table = join(run_folder(spark, "repaired_history"), "pings")
        publish(read_pings(spark, tables_dir), table)
    return publish(without_repeats(read_current(spark, table)), table)
