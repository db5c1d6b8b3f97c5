"""The ping order used wherever pings of one vessel are put in sequence.

Pings are ordered by time, then position, speed and name, ascending with nulls
last, so that same-second reports give the same answer on every run and every
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PING_ORDER = ("epoch_s", "lat", "lon", "sog", "name")
# Columns that break the remaining ties between rows equal in PING_ORDER.
PING_TIEBREAK = ("cog", "ts", "nav_status", "mobile_type", "ship_type")


def sort_columns(cols: Sequence[str]) -> list[Column]:
    """Ascending, nulls last."""
    return [F.col(c).asc_nulls_last() for c in cols]


def order_key(cols: Sequence[str]) -> Column:
    """A struct that compares like ``sort_columns(cols)``: each value is preceded by
    its null flag so that nulls sort last inside ``min``/``max`` aggregates."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)
