"""Column functions: ids, hex, email cleanup, URL trees, JSON bodies, averages.

All are built from Spark's own functions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.runtime import spread
from eventlens.tables import EVENT_COLUMNS


def let(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` computed once per row.

    Spark's optimizer may copy an expression into every place that uses it;
    binding an expensive value (a parsed JSON document) as a lambda variable
    keeps it to one evaluation.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def short_hash_id(c: Column) -> Column:
    """MD5 hex with leading zeros removed, cut to 16 characters."""
    return F.substring(F.regexp_replace(F.md5(c), "^0+", ""), 1, 16)


def to_hex(c: Column) -> Column:
    """``0x`` and lower-case hex of the 64-bit two's complement; null gives ''."""
    return F.coalesce(F.concat(F.lit("0x"), F.lower(F.hex(c.cast("long")))), F.lit(""))


_EMAIL_SHAPE = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"


def normalise_email(c: Column) -> Column:
    """Trimmed (Unicode white space) and lower-cased; empty becomes null."""
    trimmed = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.when(trimmed != "", trimmed)


def email_is_valid(norm: Column) -> Column:
    return F.coalesce(norm.rlike(_EMAIL_SHAPE), F.lit(False))


def email_domain(norm: Column) -> Column:
    return F.when(email_is_valid(norm), F.substring_index(norm, "@", -1))


def cast_to_int(c: Column) -> Column:
    """String to int dropping a fraction; junk and overflow give null."""
    whole = F.regexp_extract(F.trim(c), r"^([+-]?\d+)(\.\d*)?$", 1)
    return F.when(whole != "", whole.try_cast("int"))


def json_event(cols: list[str] | None = None) -> Column:
    """The event fields as one JSON object; nulls are written, not omitted."""
    names = cols or EVENT_COLUMNS
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


# --- cart and order bodies -------------------------------------------------


def whole_json(text: Column) -> Column:
    """A text as a VARIANT if all of it is one JSON value, else null.

    The parser ignores what follows a value, so the text is read inside an object
    and inside an array: nothing but a single value fits into both.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    return F.when(alone, F.variant_get(inside, "$.v", "variant"))


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _absent_or(t: Column, pattern: str) -> Column:
    """Absent, JSON null, or a JSON type matching ``pattern`` (one lookup of ``t``)."""
    return F.coalesce(t, F.lit("VOID")).rlike(f"^(VOID|{pattern})$")


_INTS = "TINYINT|SMALLINT|INT|BIGINT"
_NUMBERS = "TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*"


def order_items(events: DataFrame, body_col: str = "eventBody", keep: list[str] | None = None) -> DataFrame:
    """One row per item of valid cart/order bodies.

    A body is valid when it parses as a JSON object with a string ``orderId``
    and an array ``items`` of objects whose ``sku`` is a string, ``qty`` an
    integer and ``price`` a number where present. Invalid bodies yield no row.
    Each body is parsed once; the decoded struct leaves through a generator.
    """
    keep = list(keep or [])

    def item_ok(x):
        return (
            F.schema_of_variant(x).startswith("OBJECT")
            & _absent_or(_vtype(x, "$.sku"), "STRING")
            & _absent_or(_vtype(x, "$.qty"), _INTS)
            & _absent_or(_vtype(x, "$.price"), _NUMBERS)
        )

    def decode(v: Column) -> Column:
        items = F.try_variant_get(v, "$.items", "array<variant>")
        valid = (
            v.isNotNull()
            & F.schema_of_variant(v).startswith("OBJECT")
            & (F.coalesce(_vtype(v, "$.orderId"), F.lit("")) == "STRING")
            & F.coalesce(_vtype(v, "$.items"), F.lit("")).startswith("ARRAY")
            & F.coalesce(F.forall(items, item_ok), F.lit(False))
        )
        rows = F.transform(
            items,
            lambda x: F.struct(
                F.try_variant_get(x, "$.sku", "string").alias("sku"),
                F.try_variant_get(x, "$.qty", "int").alias("qty"),
                F.try_variant_get(x, "$.price", "double").alias("price"),
            ),
        )
        return F.when(valid, F.struct(F.variant_get(v, "$.orderId", "string").alias("order_id"), rows.alias("items")))

    decoded = let(whole_json(F.col(body_col)), decode)
    df = spread(events).select(*keep, F.inline(F.array(decoded.alias("d"))))
    return df.where(F.col("order_id").isNotNull()).select(*keep, "order_id", F.inline("items"))


def body_amount(body: Column) -> Column:
    """Numeric ``amount`` of a JSON object body, else null (one parse per row)."""

    def amount(v: Column) -> Column:
        numeric = F.coalesce(_vtype(v, "$.amount"), F.lit("VOID")).rlike(f"^({_NUMBERS})$")
        return F.when(
            F.coalesce(F.schema_of_variant(v), F.lit("")).startswith("OBJECT") & numeric,
            F.try_variant_get(v, "$.amount", "double"),
        )

    return let(whole_json(body), amount)


def body_string_field(body: Column, field: str) -> Column:
    """String field of a JSON object body, else null (one parse per row)."""

    def get(v: Column) -> Column:
        return F.when(
            F.coalesce(F.schema_of_variant(v), F.lit("")).startswith("OBJECT")
            & (F.coalesce(_vtype(v, f"$.{field}"), F.lit("")) == "STRING"),
            F.try_variant_get(v, f"$.{field}", "string"),
        )

    return let(whole_json(body), get)


# --- URL directory trees ---------------------------------------------------


def url_tree(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Host and directory nodes with the number of distinct pages under each."""
    urls = pages.select(F.trim(F.col(url_col)).alias("_url")).distinct()
    rest = F.regexp_replace(F.col("_url"), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    rest = F.regexp_replace(rest, r"[?#].*$", "")
    df = urls.withColumn("_rest", rest)
    slash = F.instr(F.col("_rest"), "/")
    df = df.select(
        "_url",
        F.when(slash > 0, F.expr("substring(_rest, 1, instr(_rest, '/') - 1)")).otherwise(F.col("_rest")).alias("host"),
        F.when(slash > 0, F.expr("substring(_rest, instr(_rest, '/'))")).alias("_path"),
    ).where(F.col("_path").isNotNull() & (F.col("_path") != "/"))
    segs = F.filter(F.split(F.col("_path"), "/"), lambda x: x != "")
    df = df.withColumn("_segs", segs).withColumn(
        "_dirs",
        F.when(F.col("_path").endswith("/"), F.col("_segs")).otherwise(
            F.slice(F.col("_segs"), 1, F.greatest(F.size("_segs") - 1, F.lit(0)))
        ),
    )
    dirs = F.filter(
        F.col("_dirs"),
        lambda x, i: F.when(i == 0, F.lit(True)).otherwise(x != F.element_at(F.col("_dirs"), i)),
    )
    df = df.withColumn("_dirs", dirs)
    nodes = df.select(
        "_url", "host", "_dirs", F.explode(F.sequence(F.lit(0), F.size("_dirs"))).alias("depth")
    ).select("_url", "host", F.slice("_dirs", 1, F.col("depth")).alias("path"), "depth")
    return nodes.groupBy("host", "path").agg(
        F.first("depth").cast("int").alias("depth"), F.count_distinct("_url").alias("pages")
    )


# --- averages ----------------------------------------------------------------


def long_average(c: Column) -> Column:
    """Mean of values taken as whole longs, as a double; null (never NaN) when empty."""
    return F.avg(c.cast("long").cast("double"))


def mean_nulls_as_zero(c: Column) -> Column:
    """Exact decimal mean where a null counts as zero: a true sum over count."""
    return F.avg(F.coalesce(c.cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))).cast(
        "decimal(38,10)"
    )
