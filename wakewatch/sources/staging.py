"""Staged tables: writing accepted pings and reading them back.

Staging cuts the lineage between ingest and the cleaning and detection jobs, so
a lost executor later on recomputes from Parquet rather than from raw text.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as Parquet; ``overwrite`` replaces earlier contents."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage(df: DataFrame, path: str, schema: T.StructType | None = None,
          partition_by: Sequence[str] = ()) -> DataFrame:
    """Writes ``df`` to ``path`` (replacing earlier contents) and returns the
    staged table read back, so later jobs start from Parquet."""
    write_table(df, path, "overwrite", partition_by)
    reader = df.sparkSession.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path).select(*df.columns)


def read_staged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


_PROGRESS_SCHEMA = T.StructType([
    T.StructField("unit", T.StringType(), False),
    T.StructField("step", T.LongType(), False),
    T.StructField("delivery", T.StringType(), True),
])


def _deliveries(spark: SparkSession, table_path: str) -> tuple[dict[str, str | None], int]:
    """The folder that holds each unit's rows (null: withdrawn), and the steps recorded."""
    try:
        rows = spark.read.schema(_PROGRESS_SCHEMA).parquet(_progress_path(table_path)).orderBy("step").collect()
    except AnalysisException:
        return {}, 0
    return {r["unit"]: r["delivery"] for r in rows}, len(rows)


def _progress_path(table_path: str) -> str:
    return table_path.rstrip("/") + "_progress"


def read_units(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete units that ``ingest_units`` staged; of a unit delivered
    several times, those of the last delivery."""
    folders = sorted(d for d in _deliveries(spark, table_path)[0].values() if d)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_path.rstrip('/')}/{d}" for d in folders])


def ingest_units(
    source: DataFrame | None,
    unit_column: str,
    transform: Callable[[DataFrame], DataFrame],
    table_path: str,
    units: Iterable[str] | None = None,
    redeliver: Iterable[str] = (),
    read_unit: Callable[[str], DataFrame] | None = None,
    spark: SparkSession | None = None,
) -> list[str]:
    """Adds ``transform(<unit rows>)`` to a staged table one unit at a time.

    A unit's rows are ``read_unit(unit)`` (for example one daily file read by its
    own path) or, without it, the rows of ``source`` whose ``unit_column`` equals
    the unit.

    Each delivery of a unit goes to a new folder, which a progress table next to the
    staged one names once it is complete; ``read_units`` reads these folders only. A
    later run skips complete units, except those in ``redeliver``. These are withdrawn
    first, so a run that stops before their new rows are complete leaves them to the
    next run, and a delivery without accepted rows replaces the earlier ones too.
    Nothing is deleted.

    Returns the units written by this run. The list of units is small (one per
    daily file); each unit's work runs on the cluster.
    """
    spark = spark or source.sparkSession
    if units is None:
        units = [r[0] for r in source.select(unit_column).distinct().orderBy(unit_column).collect()]
    redo = set(redeliver)
    known, step = _deliveries(spark, table_path)

    def record(unit: str, delivery: str | None) -> None:
        nonlocal step
        step += 1
        spark.createDataFrame([(unit, step, delivery)], _PROGRESS_SCHEMA).write.mode("append").parquet(_progress_path(table_path))

    written: list[str] = []
    for unit in units:
        if known.get(unit):
            if unit not in redo:
                continue
            record(unit, None)
        rows = read_unit(unit) if read_unit is not None else source.filter(F.col(unit_column).eqNullSafe(F.lit(unit)))
        delivery = f"delivery-{uuid.uuid4().hex}"
        transform(rows).write.parquet(f"{table_path.rstrip('/')}/{delivery}")
        record(unit, delivery)
        written.append(unit)
    return written
