"""Decoding event records read from the event topic.

A record value is accepted when it is a JSON object whose ``eventTime`` is a
JSON integer and whose other event fields, where present and not null, have
their JSON type (integers for ``seStartTime``, numbers for ``lat``/``lgt``,
strings for the rest). Unknown fields are ignored and missing fields give
null. Everything else is rejected with the first reason that applies:
``null_value``, ``not_json``, ``not_object`` or ``bad_field``.

Decoding uses Spark's native VARIANT type: ``try_parse_json`` parses each value
once, and ``schema_of_variant`` tells the JSON type of every field, which
``from_json`` cannot (it silently turns numbers into strings and accepts
quoted numbers for numeric fields).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.functions.scalars import let, whole_json
from eventlens.runtime import spread
from eventlens.tables import EVENT_FIELDS, EVENT_SCHEMA, ms_to_date_key

RECORD_KEYS = ["kafka_partition", "kafka_offset"]
_INTEGER = ("TINYINT", "SMALLINT", "INT", "BIGINT")


_INTEGER_RE = "^(TINYINT|SMALLINT|INT|BIGINT)$"
_NUMBER_RE = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _is_integer(t: Column) -> Column:
    return F.coalesce(t, F.lit("VOID")).rlike(_INTEGER_RE)


def _type_ok(name: str, dtype: T.DataType, t: Column) -> Column:
    """The field is absent, JSON null, or of its expected JSON type.

    ``t`` is referenced once, so each field's type is looked up once per row.
    """
    if isinstance(dtype, T.LongType):
        pattern = "^(VOID|TINYINT|SMALLINT|INT|BIGINT)$"
    elif isinstance(dtype, T.DoubleType):
        pattern = "^(VOID|TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
    else:
        pattern = "^(VOID|STRING)$"
    return F.coalesce(t, F.lit("VOID")).rlike(pattern)


def field_types(v: Column) -> Column:
    """JSON type name of each known event field of a variant; null where it is absent."""
    return F.struct(*[F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant")).alias(name) for name, _ in EVENT_FIELDS])


def classify(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded event fields and a ``reason`` (null when accepted).

    Each value is parsed into a VARIANT, the types of the known fields are looked
    up in it, unknown fields are ignored, and accepted values come from one typed
    ``from_json``. The decoded struct leaves through a generator, so no later
    step recomputes it.
    """

    def decode(v: Column) -> Column:
        def check(x: Column) -> Column:
            t = x["t"]
            ok = _is_integer(t["eventTime"])
            for name, dtype in EVENT_FIELDS:
                if name != "eventTime":
                    ok = ok & _type_ok(name, dtype, t[name])
            reason = (
                F.when(F.col(value_col).isNull(), F.lit("null_value"))
                .when(x["v"].isNull(), F.lit("not_json"))
                .when(~F.coalesce(x["k"], F.lit("")).startswith("OBJECT"), F.lit("not_object"))
                .when(~ok, F.lit("bad_field"))
            )
            return F.struct(reason.alias("reason"), F.from_json(F.col(value_col), EVENT_SCHEMA).alias("e"))

        bound = F.struct(v.alias("v"), F.schema_of_variant(v).alias("k"), field_types(v).alias("t"))
        return let(bound, check)

    decoded = let(whole_json(F.col(value_col)), decode)
    out = spread(records).select(*records.columns, F.inline(F.array(decoded)))
    return out.select(*records.columns, "reason", *[F.col("e")[name].alias(name) for name, _ in EVENT_FIELDS])


def accepted_events(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Accepted records as event rows plus ``date`` and the record keys."""
    c = classify(records, value_col).where(F.col("reason").isNull())
    names = [n for n, _ in EVENT_FIELDS]
    return c.select(
        *names,
        ms_to_date_key(F.col("eventTime")).alias("date"),
        *[k for k in RECORD_KEYS if k in records.columns],
    )


def accepted_with_arrival(records: DataFrame, value_col: str = "value") -> DataFrame:
    """As :func:`accepted_events`, keeping the broker time ``kafka_ts`` of each record."""
    c = classify(records, value_col).where(F.col("reason").isNull())
    names = [n for n, _ in EVENT_FIELDS]
    return c.select(
        *names,
        ms_to_date_key(F.col("eventTime")).alias("date"),
        *[k for k in RECORD_KEYS + ["kafka_ts"] if k in records.columns],
    )


def rejected_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Rejected records with their reason."""
    c = classify(records, value_col).where(F.col("reason").isNotNull())
    return c.select(*records.columns, "reason")


def once_per_record(records: DataFrame) -> DataFrame:
    """Drop redeliveries: one row per (partition, offset)."""
    return records.dropDuplicates(RECORD_KEYS)
