"""Ingest: type raw position lines and apply the eight row rules.

Every step is a narrow projection or filter, so ingest runs as one pipelined
stage per input split with no shuffle, and scales with the number of splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.geo import distance_nm
from wakewatch.functions.parsing import epoch_seconds, parse_double, parse_time
from wakewatch.sources.tables import PING_COLUMNS

# Names of the row rules, in the order ingest applies them.
RULES = ("time", "position", "radius", "mmsi", "status", "transponder", "ship_type", "speed")


def typed_pings(raw: DataFrame, zone: str = "UTC", keep: Sequence[str] = (),
                fields: Sequence[str] = PING_COLUMNS) -> DataFrame:
    """Types the nine fields the jobs use. One row per raw row; unreadable text
    becomes null and no row is dropped. ``keep`` names raw columns to carry along;
    ``fields`` limits the typed columns (and so the raw columns read).

    The typed values are produced by a one-element ``inline``. Filters on them
    cannot be pushed below it, so each field is parsed once per row instead of
    once per rule that reads it.
    """
    return raw.select(*keep, _typed_once(zone, fields=fields))


def _typed_once(zone: str = "UTC", prefix: str = "", fields: Sequence[str] = PING_COLUMNS) -> Column:
    exprs = typed_expressions(zone, prefix)
    return F.inline(F.array(F.struct(*[exprs[c].alias(c) for c in PING_COLUMNS if c in fields])))


def typed_expressions(zone: str = "UTC", prefix: str = "") -> dict[str, Column]:
    """Typed ping fields, by name, computed from raw text columns named
    ``<prefix><field>``."""
    def raw(c: str) -> Column:
        return F.col(prefix + c)

    ts = parse_time(raw("msg_time"), zone)
    return {
        "ts": ts,
        "mmsi": raw("mmsi"),
        "lat": parse_double(raw("latitude")),
        "lon": parse_double(raw("longitude")),
        "nav_status": raw("nav_status"),
        "mobile_type": raw("mobile_type"),
        "sog": parse_double(raw("sog")),
        "name": raw("name"),
        "ship_type": raw("ship_type"),
        "epoch_s": epoch_seconds(ts),
    }


def typed_columns(zone: str = "UTC", prefix: str = "") -> list[Column]:
    """Typed ping columns, in ping column order."""
    return [c.alias(n) for n, c in typed_expressions(zone, prefix).items()]


def _in(col: Column, values: Sequence[str]) -> Column:
    return col.isin(*values)


def rule_predicates(
    config: Config = DEFAULT,
    centre_lat: Column | float | None = None,
    centre_lon: Column | float | None = None,
    radius_nm: Column | float | None = None,
) -> dict[str, Column]:
    """The eight rules as never-null boolean columns over typed pings.

    The geofence defaults to the configured study area; passing columns instead
    lets each row carry its own area. Comparisons are exact: nothing is trimmed
    or case-folded, and a null value fails every rule that reads it.
    """
    lat, lon, sog = F.col("lat"), F.col("lon"), F.col("sog")
    clat = F.lit(config.centre_lat) if centre_lat is None else _as_col(centre_lat)
    clon = F.lit(config.centre_lon) if centre_lon is None else _as_col(centre_lon)
    rad = F.lit(config.radius_nm) if radius_nm is None else _as_col(radius_nm)
    preds = {
        "time": F.col("ts").isNotNull(),
        "position": lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0),
        "radius": lat.isNotNull() & lon.isNotNull() & (distance_nm(lat, lon, clat, clon) <= rad),
        "mmsi": F.col("mmsi").isNotNull() & ~_in(F.col("mmsi"), config.invalid_mmsi),
        "status": _in(F.col("nav_status"), config.allowed_nav_status),
        "transponder": _in(F.col("mobile_type"), config.allowed_mobile_types),
        "ship_type": F.col("ship_type").isNotNull() & ~_in(F.col("ship_type"), config.excluded_ship_types),
        # NaN compares above every number in Spark, so a NaN speed passes.
        "speed": sog.isNotNull() & (sog > 0),
    }
    return {k: F.coalesce(v, F.lit(False)) for k, v in preds.items()}


def _as_col(x: Column | float) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def keep_rule(typed: DataFrame, rule: str, config: Config = DEFAULT) -> DataFrame:
    """Applies one rule alone; repeated rows stay."""
    return typed.filter(rule_predicates(config)[rule])


def accepted(typed: DataFrame, config: Config = DEFAULT, skip: Sequence[str] = (), **area) -> DataFrame:
    """Rows passing all eight rules (except those in ``skip``)."""
    preds = rule_predicates(config, **area)
    cond = F.lit(True)
    for r in RULES:
        if r not in skip:
            cond = cond & preds[r]
    return typed.filter(cond)


def first_failed_rule(config: Config = DEFAULT, **area) -> Column:
    """Name of the first rule a typed row fails, in rule order; null when it passes all."""
    preds = rule_predicates(config, **area)
    expr = None
    for r in RULES:
        expr = F.when(~preds[r], F.lit(r)) if expr is None else expr.when(~preds[r], F.lit(r))
    return expr


def ingest(raw: DataFrame, config: Config = DEFAULT, zone: str = "UTC") -> DataFrame:
    """Raw position lines to accepted pings."""
    return accepted(typed_pings(raw, zone), config).select(*PING_COLUMNS)


def with_verdict(raw: DataFrame, config: Config = DEFAULT, zone: str = "UTC") -> DataFrame:
    """Raw rows, unchanged, plus their typed fields as ``typed_<column>`` and the
    first failed rule as ``rule`` (null when accepted)."""
    renamed = raw.select(*[F.col(c).alias("_raw_" + c) for c in raw.columns])
    typed = renamed.select("*", _typed_once(zone, prefix="_raw_"))
    verdict = typed.withColumn("rule", first_failed_rule(config))
    return verdict.select(
        *[F.col("_raw_" + c).alias(c) for c in raw.columns],
        *[F.col(c).alias("typed_" + c) for c in PING_COLUMNS],
        "rule",
    )


def rejected(raw: DataFrame, config: Config = DEFAULT, zone: str = "UTC") -> DataFrame:
    """Every raw row ingest drops, unchanged, with the first rule it failed."""
    v = with_verdict(raw, config, zone)
    return v.filter(F.col("rule").isNotNull()).select(*raw.columns, "rule")


def funnel(raw: DataFrame, config: Config = DEFAULT, zone: str = "UTC") -> DataFrame:
    """Rows left after each rule, applied cumulatively in rule order.

    One pass over the input: each row is tagged with its first failed rule and
    the tags are counted with partial aggregation; the nine stage rows are then
    derived from that single row of counts.
    """
    v = with_verdict(raw, config, zone)
    counts = v.agg(
        F.count(F.lit(1)).alias("raw"),
        *[F.count(F.when(F.col("rule") == r, 1)).alias(r) for r in RULES],
    )
    stages = [F.struct(F.lit(0).cast("bigint").alias("stage_no"), F.lit("raw").alias("stage"),
                       F.col("raw").alias("rows_left"), F.lit(0).cast("bigint").alias("rows_dropped"))]
    left = F.col("raw")
    for i, r in enumerate(RULES, start=1):
        left = left - F.col(r)
        stages.append(F.struct(F.lit(i).cast("bigint").alias("stage_no"), F.lit(r).alias("stage"),
                               left.alias("rows_left"), F.col(r).alias("rows_dropped")))
    return counts.select(F.inline(F.array(*stages)))
