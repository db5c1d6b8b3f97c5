"""Formatting of report fields as text, evaluated by Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "1970-01-01 00:00:00"


def utc_text(epoch_s: Column, layout: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Epoch seconds as ``<layout> UTC`` text in UTC, whatever the session zone.

    The value is built as a timestamp without zone, so no session setting shifts it.
    """
    ntz = F.lit(_EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(secs=epoch_s.cast("long"))
    return F.concat(F.date_format(ntz, layout), F.lit(" UTC"))


def fixed(value: Column, decimals: int) -> Column:
    """A number with a fixed count of decimals, rounded half up on its decimal
    value (81.25 gives 81.3), with a minus sign when negative."""
    return F.format_string(f"%.{int(decimals)}f", value)


def display_name(name: Column, mmsi: Column) -> Column:
    """The vessel name, or its id when the name is null or empty."""
    return F.coalesce(F.nullif(name, F.lit("")), mmsi)
