"""Reading external stores: a search index and a wide-column store.

The connectors need their own jars on the cluster. The query logic is kept
apart from the reader so that it runs on any DataFrame with the same columns
(Spark pushes the range and key predicates into the connector's scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEARCH_INDEX_FORMAT = "org.elasticsearch.spark.sql"


def read_search_index(spark: SparkSession, index: str, options: dict | None = None) -> DataFrame:
    """An index pattern as a table (needs the search-index connector jar)."""
    return spark.read.format(SEARCH_INDEX_FORMAT).options(**(options or {})).load(index)


def index_counts(
    docs: DataFrame,
    time_col: str,
    start_ms: int | None,
    end_ms: int | None,
    key_col: str,
    keys: list[str] | None = None,
) -> DataFrame:
    """Matches per key inside an open time range ``[start, end)``.

    Either bound may be None. With ``keys`` only those keys are looked up.
    """
    cond = F.lit(True)
    if start_ms is not None:
        cond = cond & (F.col(time_col) >= F.lit(start_ms))
    if end_ms is not None:
        cond = cond & (F.col(time_col) < F.lit(end_ms))
    if keys is not None:
        cond = cond & F.col(key_col).isin(keys)
    return docs.where(cond).groupBy(key_col).agg(F.count(F.lit(1)).alias("matches"))


def rowkey_cells(
    rows: DataFrame,
    rowkey: str,
    families: dict[str, list[str]],
    start: str,
    stop: str,
) -> DataFrame:
    """Cells of rows with ``start <= rowkey < stop``: (rowkey, family, qualifier, value).

    ``families`` maps a column family to its qualifiers (columns). Null cells
    are absent, as in a wide-column store.
    """
    cells = F.array(
        *[
            F.struct(F.lit(fam).alias("family"), F.lit(q).alias("qualifier"), F.col(q).cast("string").alias("value"))
            for fam, quals in families.items()
            for q in quals
        ]
    )
    in_range = (F.col(rowkey) >= F.lit(start)) & (F.col(rowkey) < F.lit(stop))
    return (
        rows.where(in_range)
        .select(rowkey, F.inline(cells))
        .where(F.col("value").isNotNull())
    )
