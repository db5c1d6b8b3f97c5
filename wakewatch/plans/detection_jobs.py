"""Detection and verification jobs over staged pings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, ONE_SIDED, Config
from wakewatch.operators import encounters as enc
from wakewatch.operators import events as ev
from wakewatch.operators import tracks as tr
from wakewatch.operators.ranking import top_k
from wakewatch.plans.pipeline import clean, detect, detect_per_minute, find_suspected_collisions
from wakewatch.sources.tables import read_pings
from wakewatch.workspace import materialize

THRESHOLDS_M = (25, 50, 100, 200)


def _down(spark: SparkSession, tables_dir: str, config: Config) -> DataFrame:
    """Per-minute pings of the cleaned tracks, written once since the proximity
    join reads them on both sides."""
    return materialize(tr.per_minute_tracks(read_pings(spark, tables_dir), config=config))


def neighbour_cells(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Every per-minute ping copied into its 27 neighbouring space-time cells."""
    return enc.neighbour_cells(_down(spark, tables_dir, config), config)


def candidate_pairs(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Ping pairs in the same or neighbouring reported-grid cell and minute."""
    return enc.candidate_pairs(_down(spark, tables_dir, config), config=config)


def candidate_pairs_one_sided(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    return enc.candidate_pairs(_down(spark, tables_dir, config), config=config, one_sided=True)


def close_encounters(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per-minute pings of two vessels within the limit in the same or adjacent minutes."""
    return enc.close_encounters(_down(spark, tables_dir, config), config=config)


def close_encounters_one_sided(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    return enc.close_encounters(_down(spark, tables_dir, config), config=config, one_sided=True)


def closest_approach(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per vessel pair, its closest encounter."""
    return detect_per_minute(tr.per_minute_tracks(read_pings(spark, tables_dir), config=config), config)


def closest_approach_one_sided(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    one = replace(config, time_offsets=ONE_SIDED)
    return detect_per_minute(tr.per_minute_tracks(read_pings(spark, tables_dir), config=one), one)


def _events_and_pings(spark: SparkSession, tables_dir: str, config: Config):
    """Closest-approach events and the cleaned pings they came from, each written
    once because verification reads both again."""
    cleaned = materialize(clean(read_pings(spark, tables_dir), config))
    return materialize(detect(cleaned, config)), cleaned


def vessel_encounter_counts(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    events, _ = _events_and_pings(spark, tables_dir, config)
    return enc.vessel_encounter_counts(events)


def event_parties(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    events, _ = _events_and_pings(spark, tables_dir, config)
    return ev.event_parties(events)


def post_event_movers(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    events, cleaned = _events_and_pings(spark, tables_dir, config)
    return ev.post_event_movers(events, cleaned).select("mmsi_a", "mmsi_b", "event_s", "movers")


def near_misses(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    events, cleaned = _events_and_pings(spark, tables_dir, config)
    return ev.near_misses(events, cleaned)


def event_count(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """One row of totals: events, suspected collisions, near misses."""
    events, cleaned = _events_and_pings(spark, tables_dir, config)
    return ev.event_totals(events, cleaned)


def staged_suspected_collisions(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Clean, detect and verify from staged pings; ranked suspected collisions."""
    return find_suspected_collisions(read_pings(spark, tables_dir), config).ranked


def top_event(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    ranked = staged_suspected_collisions(spark, tables_dir, config)
    return ev.top_event(ranked)


def event_tracks(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Both vessels' pings around every suspected collision."""
    out = find_suspected_collisions(read_pings(spark, tables_dir), config)
    t = ev.event_tracks(out.ranked, out.pings, config)
    return t.select("mmsi_a", "mmsi_b", "side", "seq", "epoch_s", "lat", "lon", "ts")


def event_locations(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    return ev.event_locations(staged_suspected_collisions(spark, tables_dir, config))


def events_by_day(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    events, cleaned = _events_and_pings(spark, tables_dir, config)
    return ev.events_by_day(events, cleaned)


def encounter_episodes(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per vessel pair, each run of per-minute encounters (gaps of at most two
    minutes), telling long side-by-side passages from brief crossings."""
    return enc.encounter_episodes(close_encounters(spark, tables_dir, config), config.bucket_s)


def encounter_hotspots(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    return enc.encounter_hotspots(close_encounters(spark, tables_dir, config), config)


def top_k_closest_pairs(spark: SparkSession, tables_dir: str, config: Config = DEFAULT, k: int = 10) -> DataFrame:
    """The ``k`` closest vessel pairs before verification."""
    events, _ = _events_and_pings(spark, tables_dir, config)
    ranked = top_k(events, [F.col("dist_m").asc(), F.col("mmsi_a").asc(), F.col("mmsi_b").asc()], k)
    return ranked.select("rank", *ev.EVENT_COLUMNS)


def threshold_sweep(spark: SparkSession, tables_dir: str, config: Config = DEFAULT,
                    limits=THRESHOLDS_M) -> DataFrame:
    """Closest-approach pairs and suspected collisions for several distance limits.

    The proximity search runs once at the largest limit; each encounter is then
    tagged with every limit it satisfies, and closest approach and verification
    run per limit as one job keyed by the limit."""
    cleaned = materialize(clean(read_pings(spark, tables_dir), config))
    down = materialize(tr.downsample(cleaned, config=config))
    close = enc.close_encounters(down, config=config, limit_m=float(max(limits)))
    lims = F.array(*[F.lit(int(x)).cast("bigint") for x in sorted(limits)])
    tagged = close.withColumn("limit_m", F.explode(lims)).filter(F.col("dist_m") <= F.col("limit_m"))
    events = enc.closest_approach(tagged, scope=("limit_m",))
    classified = ev.classify(events, cleaned)
    counts = classified.groupBy("limit_m").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("suspected"), 1)).alias("suspected"),
    )
    all_limits = spark.range(1).select(F.explode(lims).alias("limit_m"))
    return (all_limits.join(counts, on="limit_m", how="left")
                      .select("limit_m",
                              F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
                              F.coalesce("suspected", F.lit(0)).cast("bigint").alias("suspected"))
                      .withColumn("near_misses", F.col("pairs") - F.col("suspected")))
