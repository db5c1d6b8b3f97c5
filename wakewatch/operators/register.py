"""A register of vessels from what their own reports say about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakewatch.config import DEFAULT, Config
from wakewatch.functions.parsing import parse_double
from wakewatch.operators.ingest import rule_predicates

TEXTS = ("name", "callsign", "imo", "ship_type")
SIZES = {"length_m": "length", "width_m": "width"}
UNKNOWN = ("", "unknown", "undefined")


def _known_text(field: str) -> Column:
    """The text without padding (spaces, and the ``@`` that fills unused places); null if unknown."""
    text = F.expr(f"trim(TRAILING ' @' FROM trim(LEADING ' ' FROM `{field}`))")
    return F.when(~F.lower(text).isin(*UNKNOWN), text)


def _known_size(field: str) -> Column:
    size = parse_double(F.col(field))
    return F.when((size > 0) & ~F.isnan(size) & (size < float("inf")), size)


def vessel_register(raw: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """One row per vessel id with the value most of its rows give for each field.

    On a tie the first in binary text order counts, or the smaller number; a field that no
    row knows is null. Rows of placeholder ids and of stations other than ships are left
    out. Equal records are counted before the shuffle, so a busy id costs no more than others.
    """
    rules = rule_predicates(config)
    # Both rules read raw text alone; the others' typed columns are not there.
    rows = raw.filter(rules["mmsi"] & rules["transponder"])
    fields = {**{c: _known_text(c) for c in TEXTS}, **{c: _known_size(raw_name) for c, raw_name in SIZES.items()}}
    records = rows.select("mmsi", *[v.alias(c) for c, v in fields.items()]).groupBy("mmsi", *fields).agg(F.count("*").alias("n"))
    values = records.select("mmsi", "n", F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), (F.col(c) if c in TEXTS else F.lit(None).cast("string")).alias("text"),
                 (F.col(c) if c in SIZES else F.lit(None).cast("double")).alias("size")) for c in fields])))
    counted = values.groupBy("mmsi", "field", "text", "size").agg(F.sum("n").alias("n"))

    def usual(field: str) -> Column:
        value = F.col("text") if field in TEXTS else F.col("size")
        return F.min_by(value, F.when((F.col("field") == field) & value.isNotNull(), F.struct((-F.col("n")).alias("n"), value.alias("v")))).alias(field)

    return counted.groupBy("mmsi").agg(*[usual(c) for c in fields])
