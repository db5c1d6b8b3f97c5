"""The collision report: formatted fields per event, and the text file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakewatch.functions.text import display_name, fixed, utc_text

REPORT_COLUMNS = (
    "rank", "event_count", "distance_m", "distance_nm",
    "mmsi_a", "display_a", "time_a", "lat_text_a", "lon_text_a",
    "mmsi_b", "display_b", "time_b", "lat_text_b", "lon_text_b",
)


def collision_report(ranked: DataFrame) -> DataFrame:
    """One row per suspected collision with its fields as report text.

    ``event_count`` is the number of suspected collisions, attached through a
    scalar subquery so no window spans the whole table.
    """
    total = ranked.select(F.count(F.lit(1))).scalar()
    cols = [
        F.col("rank"),
        total.cast("bigint").alias("event_count"),
        fixed(F.col("dist_m"), 1).alias("distance_m"),
        fixed(F.col("dist_m") / F.lit(1852.0), 4).alias("distance_nm"),
    ]
    for s in ("a", "b"):
        cols += [
            F.col(f"mmsi_{s}"),
            display_name(F.col(f"name_{s}"), F.col(f"mmsi_{s}")).alias(f"display_{s}"),
            utc_text(F.col(f"ts_{s}")).alias(f"time_{s}"),
            fixed(F.col(f"lat_{s}"), 6).alias(f"lat_text_{s}"),
            fixed(F.col(f"lon_{s}"), 6).alias(f"lon_text_{s}"),
        ]
    return ranked.select(*cols)


def report_lines(report: DataFrame) -> DataFrame:
    """The report as ordered text lines: ``(line_no, text)``.

    The first line says how many suspected collisions there are, also if there are
    none. Each event then has a headline with both vessels and their distance, a line for
    each vessel's position at the time, and an empty line. So a line's number follows
    from its event's rank and needs no global sort.
    """
    total = report.select(F.count(F.lit(1))).scalar()
    title = report.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("line_no"), F.concat(F.lit("Suspected collisions: "), total.cast("string")).alias("text"))
    vessel = lambda s: F.format_string("%s (%s)", F.col(f"display_{s}"), F.col(f"mmsi_{s}"))
    seen = lambda s: F.format_string("   %s  lat %s lon %s  %s", *[F.col(f"{c}_{s}") for c in ("time", "lat_text", "lon_text", "display")])
    headline = F.format_string("%d. %s m (%s nm) between %s and %s", F.col("rank"), F.col("distance_m"), F.col("distance_nm"), vessel("a"), vessel("b"))
    lines = [headline, seen("a"), seen("b"), F.lit("")]
    events = report.select("rank", F.posexplode(F.array(*lines)).alias("k", "text")).select(
        ((F.col("rank") - 1) * len(lines) + F.col("k") + 1).cast("bigint").alias("line_no"), "text")
    return title.unionByName(events)


def write_report(report: DataFrame, path: str) -> None:
    """Writes the report as text: part files that follow each other in order of name,
    each written by its own task."""
    report_lines(report).orderBy("line_no").select("text").write.mode("overwrite").text(path)
