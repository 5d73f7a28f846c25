import pytest

from eventlens.operators import sessions as S
from eventlens.plans import sessions as plans
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.sessionize, plans.SESSIONIZE_SQL),
        (plans.session_summary, plans.SESSION_SUMMARY_SQL),
        (plans.session_chunk_boundaries, plans.SESSION_CHUNK_BOUNDARIES_SQL),
        (plans.previous_page, plans.PREVIOUS_PAGE_SQL),
        (plans.identity_carry, plans.IDENTITY_CARRY_SQL),
        (plans.device_first_touch, plans.DEVICE_FIRST_TOUCH_SQL),
        (plans.session_paths, plans.SESSION_PATHS_SQL),
        (plans.fill_down, plans.FILL_DOWN_SQL),
    ],
)
def test_session_queries_match_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


def test_fill_down_small_blocks_equal_one_block(spark, sf_mid):
    from eventlens.tables import read_table

    export = read_table(spark, sf_mid, "visit_export")
    cols = ["ip", "os", "agent", "java_enabled", "visit_time", "url"]
    a = rows_of_spark(S.fill_down(export, "row_no", cols, chunk_rows=7))
    b = rows_of_spark(S.fill_down(export, "row_no", cols))
    assert a == b


def test_fill_down_case(spark):
    df = spark.createDataFrame([(0, ""), (1, "x"), (2, None), (3, "y"), (4, " ")], "row_no long, v string")
    got = [r.v for r in S.fill_down(df, "row_no", ["v"], chunk_rows=2).orderBy("row_no").collect()]
    assert got == ["", "x", "x", "y", " "]


def test_sessionize_small_chunks_and_boundaries(spark):
    gap = S.SESSION_GAP_MS
    times = [0, 0, gap, 2 * gap + 1, 2 * gap + 1, 10 * gap]
    df = spark.createDataFrame([("d", t) for t in times], "deviceId string, eventTime long")
    out = S.sessionize(df, chunk_ms=gap // 3).orderBy("eventTime").collect()
    assert [r.session_no for r in out] == [1, 1, 1, 2, 2, 3]
    assert [r.session_start for r in out] == [0, 0, 0, 2 * gap + 1, 2 * gap + 1, 10 * gap]


def test_previous_page_first_view_uses_entry_source(spark):
    rows = [("s", 5, "login", None, "app://x"), ("s", 10, "pageview", "/a", "r1"), ("s", 20, "pageview", "/b", "r2")]
    df = spark.createDataFrame(rows, "sessionId string, eventTime long, eventName string, url string, referer string")
    out = S.previous_page(df, chunk_ms=15).orderBy("eventTime").collect()
    assert [r.prev_url for r in out] == ["app://x", "/a"]
