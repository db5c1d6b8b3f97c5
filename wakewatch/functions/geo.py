"""Distance and grid expressions, built from Spark's own column functions.

All of them stay inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakewatch.config import EARTH_RADIUS_M, EARTH_RADIUS_NM

ColumnOrName = Column | str


def _c(x: ColumnOrName | float) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(float(x))


def great_circle(lat1, lon1, lat2, lon2, radius: float) -> Column:
    """Haversine distance ``2R asin(sqrt(h))`` with ``h`` capped at 1.

    A null coordinate gives null and a NaN coordinate gives NaN. The cap uses
    ``when`` rather than ``least`` so that null stays null, and skips NaN, which
    Spark orders above every number.
    """
    lat1, lon1, lat2, lon2 = _c(lat1), _c(lon1), _c(lat2), _c(lon2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlam / 2), 2
    )
    h = F.when((h > 1.0) & ~F.isnan(h), F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def distance_nm(lat1, lon1, lat2, lon2) -> Column:
    return great_circle(lat1, lon1, lat2, lon2, EARTH_RADIUS_NM)


def distance_m(lat1, lon1, lat2, lon2) -> Column:
    return great_circle(lat1, lon1, lat2, lon2, EARTH_RADIUS_M)


def cell(coord: ColumnOrName, cell_deg: float) -> Column:
    """Grid cell index ``floor(coord / cell_deg)`` computed in double precision."""
    return F.floor(_c(coord) / F.lit(float(cell_deg))).cast("bigint")


def time_bucket(epoch_s: ColumnOrName, bucket_s: int) -> Column:
    """Bucket index ``floor(epoch_s / bucket_s)``."""
    return F.floor(_c(epoch_s) / F.lit(float(bucket_s))).cast("bigint")


def wrap_cell(cell_index: Column, n: int) -> Column:
    """Cell index taken modulo ``n`` and non-negative, so cells wrap at 180 degrees."""
    return F.pmod(cell_index, F.lit(int(n))).cast("bigint")


def midpoint(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Arithmetic mean of two coordinates."""
    return (_c(a) + _c(b)) / 2
