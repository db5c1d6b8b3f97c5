"""Track jobs over staged pings: segments, jumps, stationarity, thinning, grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.geo import distance_m, distance_nm
from wakewatch.operators import tracks as tr
from wakewatch.operators.repeated_jumps import drop_speed_jumps_until_stable
from wakewatch.sources.tables import read_pings


def track_segments(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Each ping with its vessel's previous ping, gap, segment and implied speed."""
    return tr.track_segments(read_pings(spark, tables_dir), config=config)


def jump_free_pings(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Pings with GPS jumps removed in one pass."""
    return tr.drop_speed_jumps(read_pings(spark, tables_dir), config=config)


def gps_jumps(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """The pings the jump rule drops, with their evidence."""
    return tr.gps_jumps(read_pings(spark, tables_dir), config=config)


def iterative_jump_removal(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """The jump rule repeated until stable, with the number of passes that dropped pings."""
    kept, passes = drop_speed_jumps_until_stable(read_pings(spark, tables_dir), config=config)
    return kept.withColumn("passes", F.lit(passes).cast("bigint"))


def track_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vessel: spread of positions and ping count."""
    return tr.track_extent(read_pings(spark, tables_dir))


def moving_vessels(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    return tr.moving_vessels(read_pings(spark, tables_dir), config=config)


def stationary_vessels(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    return tr.stationary_vessels(read_pings(spark, tables_dir), config=config)


def moving_vessel_pings(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    return tr.drop_stationary(read_pings(spark, tables_dir), config=config)


def cleaned_pings(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """GPS jumps removed, then stationary vessels removed."""
    return tr.clean_tracks(read_pings(spark, tables_dir), config=config)


def distance_to_centre(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Distance of every ping from the study centre, in nautical miles and metres."""
    p = read_pings(spark, tables_dir)
    c = (F.lit(config.centre_lat), F.lit(config.centre_lon))
    return p.select("mmsi", "epoch_s",
                    distance_nm(F.col("lat"), F.col("lon"), *c).alias("dist_nm"),
                    distance_m(F.col("lat"), F.col("lon"), *c).alias("dist_m"))


def downsampled_pings(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Cleaned pings thinned to the first ping per vessel and minute."""
    return tr.per_minute_tracks(read_pings(spark, tables_dir), config=config)


def gridded_pings(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Cleaned pings with their reported-grid cells and minute bucket."""
    return tr.with_grid(tr.clean_tracks(read_pings(spark, tables_dir), config=config), config)


def vessel_day_tracks(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per vessel and UTC day of cleaned tracks: pings, time range, distance sailed."""
    kept = tr.jump_free(read_pings(spark, tables_dir), config=config)
    return tr.of_moving_vessels(tr.vessel_day_tracks(kept, config), kept, config=config)


def shared_transponders(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Ids seen under two or more vessel names, with pings, GPS jumps and their share."""
    return tr.shared_transponders(read_pings(spark, tables_dir), config)
