"""Headed CSV files of position reports on storage every executor can read.

``read_csv`` is the splittable scan for files that share one header: Spark
splits large files across tasks. Header checking stays on, so a file whose
header differs from the first file's fails the scan instead of shifting data
into the wrong columns. ``read_csv_by_name`` reads files whose headers differ:
each file is parsed as a whole (one task per file) and its columns are matched
by name, as archive members are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.sources.archive import member_rows
from wakewatch.sources.tables import CSV_FIELDS, TEXT_FIELDS


def read_csv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """The nine used fields of headed CSV files sharing one header, all as text
    (empty fields null), with the file each line came from as ``source_file``."""
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("enforceSchema", False).option("escape", '"').option("mode", "PERMISSIVE")
          .csv(list(paths) if not isinstance(paths, str) else paths))
    cols = []
    for header, ours in CSV_FIELDS:
        cols.append(F.col(f"`{header}`").alias(ours) if header in df.columns else F.lit(None).cast("string").alias(ours))
    return df.select(*cols, F.col("_metadata.file_name").alias("source_file"))


def read_csv_by_name(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Like ``read_csv`` but for files whose columns differ in order or presence:
    each file's own header decides which field is which."""
    files = (spark.read.text(list(paths) if not isinstance(paths, str) else paths, wholetext=True)
             .select(F.col("_metadata.file_path").alias("member_name"), F.lit(False).alias("is_dir"),
                     F.encode(F.col("value"), "UTF-8").alias("content")))
    rows = member_rows(files)
    return rows.select(*TEXT_FIELDS, F.element_at(F.split("member_name", "/"), -1).alias("source_file"))
