"""Column expressions: distance, grid cells, parsing and text formatting."""

from wakewatch.functions.geo import cell, distance_m, distance_nm, great_circle, midpoint, time_bucket
from wakewatch.functions.parsing import parse_double, parse_time, utc_day
from wakewatch.functions.text import display_name, fixed, utc_text

__all__ = [
    "cell", "distance_m", "distance_nm", "great_circle", "midpoint", "time_bucket",
    "parse_double", "parse_time", "utc_day", "display_name", "fixed", "utc_text",
]
