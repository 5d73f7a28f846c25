import pytest

from eventlens.plans import toolkit as plans
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.scan_table, plans.SCAN_TABLE_SQL),
        (plans.parquet_roundtrip, plans.PARQUET_ROUNDTRIP_SQL),
        (plans.csv_roundtrip, plans.CSV_ROUNDTRIP_SQL),
        (plans.text_roundtrip, plans.TEXT_ROUNDTRIP_SQL),
        (plans.sql_views, plans.SQL_VIEWS_SQL),
        (plans.catalog_table, plans.CATALOG_TABLE_SQL),
        (plans.filter_boolean_tree, plans.FILTER_BOOLEAN_TREE_SQL),
        (plans.math_arithmetic, plans.MATH_ARITHMETIC_SQL),
        (plans.cast_to_int, plans.CAST_TO_INT_SQL),
        (plans.json_scan, plans.JSON_SCAN_SQL),
        (plans.date_keys, plans.DATE_KEYS_SQL),
    ],
)
def test_toolkit_queries_match_sql(spark, sf_small, query, sql):
    assert_same(query(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize(
    "query",
    [
        plans.json_scan, plans.libsvm_scan, plans.date_keys, plans.string_cleanup, plans.string_match,
        plans.scalar_udf, plans.tokenize, plans.stop_words, plans.vector_index, plans.vector_slice,
        plans.interaction, plans.polynomial, plans.dct, plans.elementwise_product, plans.r_formula,
        plans.sql_stage, plans.custom_stage, plans.svd, plans.eval_multilabel, plans.stream_batch_count,
    ],
)
def test_toolkit_queries_run(spark, sf_small, query):
    rows = query(spark, sf_small).collect()
    assert rows is not None


def test_scalar_udf_agrees_with_builtin(spark, sf_small):
    rows = plans.scalar_udf(spark, sf_small).collect()
    assert rows and all(r.words == r.words_builtin for r in rows)


def test_libsvm_round_trip_keeps_rows(spark, sf_small):
    from eventlens.operators import features as FT
    from eventlens.tables import read_table

    n = FT.user_features(read_table(spark, sf_small, "track_events")).count()
    assert plans.libsvm_scan(spark, sf_small).count() == n


def test_custom_stage_hours(spark, sf_small):
    rows = plans.custom_stage(spark, sf_small).collect()
    assert all(0 <= r.hour < 24 for r in rows)
