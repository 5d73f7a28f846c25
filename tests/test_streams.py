import datetime as dt
import math
import os

import numpy as np
import pytest

from eventlens.plans import streams as plans
from eventlens.streaming import online
from eventlens.streaming import sources as src
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.event_stream_ingest, plans.EVENT_STREAM_INGEST_SQL),
        (plans.topic_offset_ranges, plans.TOPIC_OFFSET_RANGES_SQL),
        (plans.stream_order_payments, plans.STREAM_ORDER_PAYMENTS_SQL),
        (plans.stream_tumbling_count, plans.STREAM_TUMBLING_COUNT_SQL),
        (plans.stream_sliding_count, plans.STREAM_SLIDING_COUNT_SQL),
        (plans.stream_active_users, plans.STREAM_ACTIVE_USERS_SQL),
        (plans.stream_error_rate, plans.STREAM_ERROR_RATE_SQL),
        (plans.stream_static_join, plans.STREAM_STATIC_JOIN_SQL),
        (plans.stream_sessions, plans.STREAM_SESSIONS_SQL),
        (plans.stream_seeded_state, plans.STREAM_SEEDED_STATE_SQL),
        (plans.stream_recoverable_filter, plans.STREAM_RECOVERABLE_FILTER_SQL),
        (plans.stream_running_count, plans.STREAM_RUNNING_COUNT_SQL),
        (plans.stream_union_grep, plans.STREAM_UNION_GREP_SQL),
        (plans.stream_custom_sink, plans.STREAM_CUSTOM_SINK_SQL),
    ],
)
def test_stream_final_state_matches_batch_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


def test_late_data_counts_within_bounds(spark, sf_mid):
    late = {(r.window_start, r.siteId): r.events for r in plans.stream_late_data(spark, sf_mid).collect()}
    full = {(r.window_start, r.siteId): r.events for r in plans.stream_tumbling_count(spark, sf_mid).collect()}
    assert late and all(k in full and v <= full[k] for k, v in late.items())


def test_welch_p_value_known_case():
    # t = 2.0 with 10 degrees of freedom: two-sided p = 0.0734 (textbook table value).
    assert abs(plans._t_sf(2.0, 10.0) - 0.07338803) < 1e-6
    assert abs(plans._t_sf(0.0, 5.0) - 1.0) < 1e-12


def test_ab_test_row(spark, sf_mid):
    row = plans.stream_ab_test(spark, sf_mid).collect()
    assert len(row) == 1
    r = row[0]
    if r.t is not None:
        assert 0.0 <= r.p_value <= 1.0 and r.significant == (r.p_value < 0.05)


def test_online_models_run(spark, sf_small):
    km = plans.stream_kmeans(spark, sf_small).collect()
    assert len(km) == 5 and sum(r.weight for r in km) > 0
    lin = plans.stream_linear_regression(spark, sf_small).collect()
    assert len(lin) == 3 and all(math.isfinite(r.weight) for r in lin)
    log = plans.stream_logistic_regression(spark, sf_small).collect()
    assert len(log) == 4 and all(math.isfinite(r.weight) for r in log)


def test_online_state_is_per_batch(spark, tmp_path):
    from eventlens.streaming import online

    root = str(tmp_path / "state")
    online.save_state(spark, root, 0, {"weights": [1.0]})
    online.save_state(spark, root, 1, {"weights": [2.0]})
    assert online.load_state(spark, root, 1) == {"weights": [1.0]}
    online.save_state(spark, root, 1, {"weights": [2.0]})
    assert online.load_state(spark, root, 5) == {"weights": [2.0]}


def test_late_data_lower_bound_and_emission(spark, sf_mid):
    import datetime as dt

    from eventlens.tables import read_table

    recs = read_table(spark, sf_mid, "event_messages").dropDuplicates(["kafka_partition", "kafka_offset"])
    from eventlens.sources import topic

    acc = topic.accepted_events(recs).select("kafka_partition", "kafka_offset", "eventTime", "siteId")
    meta = recs.select("kafka_partition", "kafka_offset", "kafka_ts")
    rows = sorted(
        acc.join(meta, ["kafka_partition", "kafka_offset"]).collect(),
        key=lambda r: (r.kafka_ts, r.kafka_partition, r.kafka_offset),
    )
    on_time, seen_max = {}, None
    for r in rows:
        if seen_max is None or r.eventTime >= seen_max - 300_000:
            key = (r.eventTime // 30_000 * 30_000, r.siteId)
            on_time[key] = on_time.get(key, 0) + 1
        seen_max = r.eventTime if seen_max is None else max(seen_max, r.eventTime)
    final_mark = max(r.eventTime for r in rows) - 300_000
    epoch = dt.datetime(1970, 1, 1)
    got = {
        (int((r.window_start - epoch).total_seconds() * 1000), r.siteId): r.events
        for r in plans.stream_late_data(spark, sf_mid).collect()
    }
    full = {
        (int((r.window_start - epoch).total_seconds() * 1000), r.siteId): r.events
        for r in plans.stream_tumbling_count(spark, sf_mid).collect()
    }
    for key, n in got.items():
        assert on_time.get(key, 0) <= n <= full[key]
    for key in on_time:
        if key[0] + 30_000 <= final_mark:
            assert key in got


def test_a_lagging_partition_loses_nothing(spark, tmp_path):
    """Made-up deliveries: partition 1 runs days behind, and a record comes again three days later."""
    day = lambda n: dt.datetime(2026, 3, n, 12, 0)
    batches = [[(0, 1, day(5))], [(0, 2, day(6)), (1, 1, day(2))], [(1, 2, day(3)), (0, 1, day(5)), (1, 1, day(2))]]
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = src.once(spark.readStream.schema(schema).parquet(str(tmp_path / "in")))
        out = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True)
        out.start(str(tmp_path / "out")).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).select("kafka_partition", "kafka_offset").collect()
    assert sorted(map(tuple, got)) == [(0, 1), (0, 2), (1, 1), (1, 2)]


def _points(spark, path, centres, seed):
    """Append points scattered closely around ``centres``, made up for these tests."""
    made = np.random.default_rng(seed)
    rows = [(f"{seed}-{i}", i, 1, 1, *map(float, made.normal(centres[i % len(centres)], 0.1))) for i in range(300)]
    df = spark.createDataFrame(rows, "deviceId string, session_start long, events long, duration_ms long, x double, y double")
    df.coalesce(2).write.mode("append").parquet(path)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(path)


def test_segments_learned_on_one_stream_score_another_after_a_restart(spark, tmp_path):
    at = lambda name: str(tmp_path / name)
    centres = [(0, 0), (8, 0), (0, 8), (8, 8), (20, 20)]
    for turn in range(2):  # the second turn starts new queries on the folders of the first
        online.run_online(_points(spark, at("learn"), centres, turn), at("model"), at("learning"), online.kmeans_update(5, 1.0, 1, ["x", "y"]))
    state = online.load_state(spark, at("model"), 1 << 62)
    assert sum(state["weights"]) == 600
    assert all(min(math.dist(c, m) for m in state["centres"]) < 0.1 for c in centres)
    for turn in range(2):
        scored = plans.score_segments(spark, _points(spark, at("score"), centres, 10 + turn), at("model"), at("scored"), at("scoring"))
    rows = scored.collect()
    assert len(rows) == 600 and len({(r.segment, r.centre_x, r.centre_y) for r in rows}) == 5 and max(r.distance for r in rows) < 1


def test_streamed_sessions_take_their_nearest_segment(spark, sf_small):
    rows = plans.stream_segment_scoring(spark, sf_small).collect()
    centres = {r.segment: (r.centre_x, r.centre_y) for r in rows}
    points = [(math.log1p(r.events), math.log1p(r.duration_ms / 1000)) for r in rows]
    for r, p in zip(rows, points):
        assert (r.centre_x, r.centre_y) == centres[r.segment] and abs(math.dist(p, centres[r.segment]) - r.distance) < 1e-9
        assert all(math.dist(p, c) >= r.distance - 1e-9 for c in centres.values())
    mean = [sum(x) / len(points) for x in zip(*points)]
    assert sum(r.distance**2 for r in rows) < 0.5 * sum(math.dist(p, mean) ** 2 for p in points)


def test_online_regressions_approach_the_true_weights(spark):
    """Noiseless targets, so the weights must come close to those they were made with."""
    made = np.random.default_rng(8)
    rows = [(float(a), float(b), float(2 * a - b + 0.5), float(2 * a - b > 0)) for a, b in made.normal(size=(800, 2))]
    batch, state = spark.createDataFrame(rows, "a double, b double, y double, up double"), None
    for _ in range(3):
        state = online.sgd_update(["a", "b"], "y", 0.5, 10, "squared")(batch, state)
    assert np.allclose(state["weights"], [2, -1, 0.5], atol=1e-3)
    a, b, bias = online.sgd_update(["a", "b"], "up", 2.0, 30, "logistic")(batch, None)["weights"]
    assert a > 1 and abs(a / b + 2) < 0.2 and abs(bias) < 0.3
