import random

import pytest
from pyspark.sql import functions as F

from eventlens.operators import funnel as fn
from eventlens.plans import funnels as plans
from tests.oracle import assert_same, rows_of_spark

SCHEMA = "actor string, step int, time long"


def _depth(spark, events, window=100, inclusive=False, initial=False, steps=10):
    """Depth of one actor from (step, time) pairs, via the Spark operator."""
    rows = [("a", s, t) for s, t in events]
    df = spark.createDataFrame(rows, SCHEMA)
    funnel = fn.Funnel(
        steps=tuple(fn.Step(f"step = {k}") for k in range(steps)),
        start_ms=-(10**12),
        end_ms=10**12,
        window_ms=window,
        actor=("actor",),
        time_col="time",
        initial="step = -1" if initial else None,
        inclusive=inclusive,
    )
    out = fn.depth_per_actor(df, funnel).collect()
    return out[0]["depth"] if out else fn.NO_START


FULL = [(k, 100 + k) for k in range(10)]


@pytest.mark.parametrize(
    "events,window,expected",
    [
        ([], 100, fn.NO_START),
        ([(0, 100)], 100, 0),
        ([(1, 100)], 100, fn.NO_START),
        ([(0, 100), (1, 100)], 100, 0),
        (FULL, 100, 9),
        (list(reversed(FULL)), 100, 9),
        ([(k, 100 + k) for k in range(12)], 100, 9),
        ([e for e in FULL if e[0] not in (4, 5)], 100, 3),
        ([(k, 100 + k) for k in range(4)] + [(k, 200 + k) for k in range(5)], 100, 4),
        ([(k, 100 + k) for k in range(4)] + [(k, 200 + k) for k in range(5) if k != 2], 100, 3),
        ([(k, 100 + k) for k in range(4)] + [(k, 200 + k) for k in range(5) if k != 2], 200, 4),
        ([(0, 0), (0, 200), (0, 295), (1, 50), (1, 300), (2, 60)], 10, 1),
        ([(0, 0), (1, 100)], 100, 0),
    ],
)
def test_depth_cases(spark, events, window, expected):
    assert _depth(spark, events, window) == expected


def test_inclusive_window_boundary(spark):
    assert _depth(spark, [(0, 0), (1, 100)], 100, inclusive=True) == 1


@pytest.mark.parametrize(
    "events,expected",
    [
        ([(0, 1), (1, 2)], fn.NO_START),
        ([(-1, 1)], -1),
        ([(0, 1), (1, 2), (-1, 9)], 1),
    ],
)
def test_initial_step(spark, events, expected):
    assert _depth(spark, events, 100, initial=True) == expected


def test_validation():
    with pytest.raises(ValueError):
        fn.Funnel(steps=(fn.Step("true"),), start_ms=0, end_ms=1, window_ms=1)
    with pytest.raises(ValueError):
        fn.Funnel(steps=(fn.Step("a"), fn.Step("b")), start_ms=2, end_ms=1, window_ms=1)
    with pytest.raises(ValueError):
        fn.Funnel(steps=(fn.Step("a"), fn.Step("b")), start_ms=0, end_ms=1, window_ms=0)


def _brute(events, window, nsteps):
    best = fn.NO_START
    for s0, t0 in events:
        if s0 != 0:
            continue
        depth, last = 0, t0
        for k in range(1, nsteps):
            later = [t for s, t in events if s == k and t > last and t - t0 < window]
            if not later:
                break
            last = min(later)
            depth = k
        best = max(best, depth)
    return best


def test_depth_matches_brute_force(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for a in range(300):
        events = [(rng.randrange(0, 4), rng.randrange(0, 400)) for _ in range(rng.randrange(1, 25))]
        rows += [(f"a{a}", s, t) for s, t in events]
        expected[f"a{a}"] = _brute(events, 60, 4)
    df = spark.createDataFrame(rows, SCHEMA)
    funnel = fn.Funnel(
        steps=tuple(fn.Step(f"step = {k}") for k in range(4)),
        start_ms=0, end_ms=10_000, window_ms=60, actor=("actor",), time_col="time",
    )
    got = {r["actor"]: r["depth"] for r in fn.depth_per_actor(df, funnel).collect()}
    assert got == expected


def test_depth_unchanged_by_repartitioning(spark):
    rng = random.Random(3)
    rows = [(f"a{rng.randrange(20)}", rng.randrange(0, 3), rng.randrange(0, 1000)) for _ in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    funnel = fn.Funnel(
        steps=tuple(fn.Step(f"step = {k}") for k in range(3)),
        start_ms=0, end_ms=10_000, window_ms=50, actor=("actor",), time_col="time",
    )
    a = sorted(fn.depth_per_actor(df, funnel).collect())
    b = sorted(fn.depth_per_actor(df.repartition(13), funnel).collect())
    assert a == b


@pytest.mark.parametrize(
    "query,sql",
    [
        (plans.funnel_step_events, plans.FUNNEL_STEP_EVENTS_SQL),
        (plans.funnel_depth, plans.FUNNEL_DEPTH_SQL),
        (plans.funnel_inclusive_window, plans.FUNNEL_INCLUSIVE_WINDOW_SQL),
        (plans.funnel_initial_step, plans.FUNNEL_INITIAL_STEP_SQL),
        (plans.funnel_conversion, plans.FUNNEL_CONVERSION_SQL),
        (plans.funnel_by_site, plans.FUNNEL_BY_SITE_SQL),
        (plans.funnel_repeated_step, plans.FUNNEL_REPEATED_STEP_SQL),
        (plans.funnel_negated_step, plans.FUNNEL_NEGATED_STEP_SQL),
    ],
)
def test_funnel_queries_match_sql(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), sf_mid, sql)


def test_funnel_plan_has_no_python(spark, sf_small):
    plan = plans.funnel_conversion(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_depth_of_every_start_equals_brute_force(spark):
    """One very active actor, ties in time, and chains that just miss the window."""
    pick = random.Random(4)
    names = ["pageview", "addCart", "order", "pay"]
    events = [(pick.choice("aaaaaab"), pick.randint(0, 900), pick.choice(names)) for _ in range(600)]
    for inclusive in (False, True):
        f = fn.Funnel.of_events(names, start_ms=0, end_ms=700, window_ms=40, inclusive=inclusive)
        got = fn.depth_per_start(spark.createDataFrame(events, "deviceId string, eventTime long, eventName string"), f).collect()
        want = []
        for actor, t0, name in events:
            if name == "pageview" and t0 <= 700:
                at, depth = t0, 0
                for k in range(1, 4):
                    at = min((t for a, t, e in events if a == actor and e == names[k] and at < t <= 740), default=10**9)
                    if at - t0 > 40 or (at - t0 == 40 and not inclusive):
                        break
                    depth = k
                want.append((actor, t0, depth))
        assert sorted(map(tuple, got)) == sorted(want) and len({d for *_, d in want}) == 4


def test_starts_agree_with_depth_per_actor(spark, sf_mid):
    deepest = F.when(F.col("paid") > 0, 3).when(F.col("ordered") > 0, 2).when(F.col("carted") > 0, 1).otherwise(0)
    starts = plans.funnel_skewed_actor(spark, sf_mid).select("actor", deepest.alias("depth"))
    assert rows_of_spark(starts) == rows_of_spark(plans.funnel_depth(spark, sf_mid).where("depth >= 0"))
