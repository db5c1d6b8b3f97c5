"""Typing of raw text fields.

Raw feeds carry every field as text. Unreadable text becomes null rather than
failing the job, whatever the session's ANSI setting, and times are read in an
explicit zone rather than the session's.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of AIS report times: day/month/four-digit year, 24-hour clock.
TIME_LAYOUT = "dd/MM/yyyy HH:mm:ss"
TIME_SHAPE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"

# A plain decimal number with an optional sign and exponent, or NaN / infinity.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
SPECIAL_NUMBER_SHAPE = r"^[+-]?(NaN|Infinity|inf)$"


def parse_time(text: Column, zone: str = "UTC") -> Column:
    """Reads ``dd/MM/yyyy HH:mm:ss`` strictly as a time in ``zone``.

    Null when the text is null, empty, in another layout, or names an impossible
    date or time (31 November, hour 25). The shape check rejects single-digit or
    five-digit fields that the date parser alone would accept.
    """
    stamped = F.concat(text, F.lit(" " + zone))
    parsed = F.try_to_timestamp(stamped, F.lit(TIME_LAYOUT + " VV"))
    return F.when(text.rlike(TIME_SHAPE), parsed)


def parse_double(text: Column) -> Column:
    """Reads a decimal number; text that is not a number gives null, NaN gives NaN."""
    numeric = text.rlike(NUMBER_SHAPE) | text.rlike(SPECIAL_NUMBER_SHAPE)
    return F.when(numeric, text.try_cast("double"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC; independent of the session zone."""
    return F.unix_seconds(ts)


def utc_day(epoch_s: Column) -> Column:
    """UTC calendar date of an epoch second, independent of the session zone."""
    return F.date_from_unix_date(F.floor(epoch_s / F.lit(86400)).cast("int"))


def file_date(source_file: Column) -> Column:
    """Date named by the eight digits ``yyyyMMdd`` in a daily file name."""
    digits = F.regexp_extract(source_file, r"(\d{8})", 1)
    return F.try_to_date(F.when(digits != "", digits), "yyyyMMdd")
