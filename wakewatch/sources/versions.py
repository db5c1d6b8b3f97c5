"""Tables that are replaced as a whole, in one step.

Every version is a folder of its own. A list next to them says which are complete, and
readers take the last one. A new version is added to the list only when all its files are
written, with a single file, so a reader finds the old table or the new one, and a job that
stops midway leaves the old one as it was. Nothing is deleted: readers may still be on an
earlier version.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakewatch.workspace import join

_LIST = "number long, version string"


def _complete(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The last version's number and folder."""
    try:
        last = spark.read.schema(_LIST).parquet(join(path, "complete")).orderBy(F.desc("number"), F.desc("version")).first()
    except AnalysisException:
        last = None
    return (last.number, last.version) if last else (0, None)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table as of its last complete version."""
    number, version = _complete(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table in {path}")
    return spark.read.parquet(join(path, version))


def publish(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as the new version of the table at ``path`` and returns it read back.

    ``df`` may read the current version. One job at a time may publish to a table.
    """
    spark = df.sparkSession
    version = f"version-{uuid.uuid4().hex}"
    df.write.parquet(join(path, version))
    spark.createDataFrame([(_complete(spark, path)[0] + 1, version)], _LIST).coalesce(1).write.mode("append").parquet(join(path, "complete"))
    return read_current(spark, path)
