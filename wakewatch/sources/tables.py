"""Reading the input tables, and their schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Fields of a raw position line, as a headed CSV reader names them in our tables.
RAW_COLUMNS = (
    "msg_time", "mobile_type", "mmsi", "latitude", "longitude", "nav_status", "rot", "sog",
    "cog", "heading", "imo", "callsign", "name", "ship_type", "cargo_type", "width", "length",
    "pos_fixing", "draught", "destination", "eta", "data_source", "source_file",
)
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

# The nine fields the jobs use, by their CSV header names and our column names.
CSV_FIELDS = (
    ("# Timestamp", "msg_time"),
    ("Type of mobile", "mobile_type"),
    ("MMSI", "mmsi"),
    ("Latitude", "latitude"),
    ("Longitude", "longitude"),
    ("Navigational status", "nav_status"),
    ("SOG", "sog"),
    ("Name", "name"),
    ("Ship type", "ship_type"),
)
TEXT_FIELDS = tuple(ours for _, ours in CSV_FIELDS)

PING_COLUMNS = (
    "ts", "mmsi", "lat", "lon", "nav_status", "mobile_type", "sog", "name", "ship_type", "epoch_s",
)
PING_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("mmsi", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), True),
    T.StructField("lon", T.DoubleType(), True),
    T.StructField("nav_status", T.StringType(), True),
    T.StructField("mobile_type", T.StringType(), True),
    T.StructField("sog", T.DoubleType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("ship_type", T.StringType(), True),
    T.StructField("epoch_s", T.LongType(), True),
])

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("member_id", T.LongType(), True),
    T.StructField("member_name", T.StringType(), True),
    T.StructField("is_dir", T.BooleanType(), True),
    T.StructField("content", T.BinaryType(), True),
])

AREA_SCHEMA = T.StructType([
    T.StructField("area_id", T.LongType(), True),
    T.StructField("area_name", T.StringType(), True),
    T.StructField("centre_lat", T.DoubleType(), True),
    T.StructField("centre_lon", T.DoubleType(), True),
    T.StructField("radius_nm", T.DoubleType(), True),
])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw position lines: every field text, empty fields null."""
    return read_table(spark, tables_dir, "ais_raw").select(*RAW_COLUMNS)


def read_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pings staged by an earlier ingest run."""
    return read_table(spark, tables_dir, "ais_pings").select(*PING_COLUMNS)


def read_all_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged pings of the study area and of far waters in one table."""
    far = read_table(spark, tables_dir, "world_pings").select(*PING_COLUMNS)
    return read_pings(spark, tables_dir).unionByName(far)


def read_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of a position archive as raw bytes, one row per member."""
    return read_table(spark, tables_dir, "ais_files").select(*ARCHIVE_SCHEMA.names)


def read_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circular study areas."""
    df = read_table(spark, tables_dir, "study_areas")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in AREA_SCHEMA.fields])
