"""Conversion funnels over event rows.

A funnel is an ordered list of steps. An actor reaches depth k when it has
events t0 < t1 < ... < tk for steps 0..k with tk - t0 < window (or <= when the
window is inclusive). Depth is zero-based; an actor without a step-0 event
gets ``NO_START``.

Plan shape. Rows are tagged with their step numbers in one scan (one output
row per matching step), then the chain is evaluated with running maxima over
a window ordered by time. Carrying the latest chain start per step is enough,
because a later start leaves the most room in the window. A range frame that
ends one millisecond before the current row makes ties fail, as the strict
comparisons require.

Skew. One very active actor must not become one task. A chain never spans
more than ``window`` time, so time is cut into buckets of one window: a chain
starting in bucket b only uses rows of buckets b and b + 1. Each non-start
row is sent to its own bucket and the one before; windows are partitioned by
(actor, bucket), so a hot actor is spread over as many tasks as it has
active buckets. The per-actor maximum is a plain aggregate with map-side
combine.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NO_START = -10000
MAX_STEPS = 10


@dataclass(frozen=True)
class Step:
    """One funnel step.

    ``predicate`` is a Spark SQL boolean expression over the event row.
    ``count`` > 1 asks for that many matching events at strictly increasing
    times, all after the previous step, the last ``period_ms`` or less after
    the first (0 means no limit); the step completes at the last of them.
    ``absent`` names an event that must not fall strictly between the previous
    step and this one.
    """

    predicate: str
    name: str = ""
    count: int = 1
    period_ms: int = 0
    absent: str | None = None


@dataclass(frozen=True)
class Funnel:
    """A funnel definition, validated on construction."""

    steps: tuple[Step, ...]
    start_ms: int
    end_ms: int
    window_ms: int
    actor: tuple[str, ...] = ("deviceId",)
    time_col: str = "eventTime"
    initial: str | None = None
    inclusive: bool = False
    date_col: str | None = None
    max_steps: int = MAX_STEPS
    _names: tuple[str, ...] = field(init=False, repr=False, default=())

    def __post_init__(self) -> None:
        if len(self.steps) < 2:
            raise ValueError("a funnel needs two or more steps")
        if len(self.steps) > self.max_steps:
            raise ValueError(f"a funnel has at most {self.max_steps} steps")
        if not self.start_ms < self.end_ms:
            raise ValueError("funnel start must be before its end")
        if self.window_ms <= 0:
            raise ValueError("funnel window must be positive")
        if not self.actor:
            raise ValueError("a funnel needs an actor column")
        for i, step in enumerate(self.steps):
            if step.count < 1 or step.period_ms < 0:
                raise ValueError(f"step {i}: count must be >= 1, period >= 0")
            if i == 0 and (step.count > 1 or step.absent):
                raise ValueError("the first step cannot repeat or carry an absent event")
        object.__setattr__(
            self, "_names", tuple(s.name or f"step{i}" for i, s in enumerate(self.steps))
        )

    @property
    def step_names(self) -> tuple[str, ...]:
        return self._names

    @staticmethod
    def of_events(names, **kwargs) -> "Funnel":
        """A funnel whose steps are exact ``eventName`` matches."""
        steps = tuple(Step(f"eventName = '{n}'", name=n) for n in names)
        return Funnel(steps=steps, **kwargs)


# Internal tag kinds: positive steps use their number; these mark the rest.
_INITIAL = -1
_ABSENT_BASE = 1000  # 1000 + k: an event that must not precede step k


def _in_range(t: Column, lo: int, hi: int) -> Column:
    return (t >= F.lit(lo)) & (t <= F.lit(hi))


def _date_bounds(funnel: Funnel) -> Column | None:
    """Bounds on the date partition column, for partition pruning."""
    if funnel.date_col is None:
        return None
    from eventlens.tables import DAY_MS

    import datetime as dt

    def key(ms: int) -> int:
        d = dt.date(1970, 1, 1) + dt.timedelta(days=ms // DAY_MS)
        return d.year * 10000 + d.month * 100 + d.day

    hi = funnel.end_ms + funnel.window_ms
    return F.col(funnel.date_col).between(key(funnel.start_ms), key(hi))


def _tag(events: DataFrame, funnel: Funnel) -> DataFrame:
    """(actor..., step, time) rows, one per matching step, internal kinds included."""
    t = F.col(funnel.time_col)
    lo, hi0, hi = funnel.start_ms, funnel.end_ms, funnel.end_ms + funnel.window_ms
    tags = []
    for k, step in enumerate(funnel.steps):
        upper = hi0 if k == 0 else hi
        tags.append(F.when(F.expr(step.predicate) & _in_range(t, lo, upper), F.lit(k)))
        if step.absent:
            tags.append(
                F.when(F.expr(step.absent) & _in_range(t, lo, hi), F.lit(_ABSENT_BASE + k))
            )
    if funnel.initial:
        tags.append(F.when(F.expr(funnel.initial) & _in_range(t, lo, hi), F.lit(_INITIAL)))
    pre = t.between(lo, hi)
    bounds = _date_bounds(funnel)
    if bounds is not None:
        pre = pre & bounds
    actor = [F.col(c) for c in funnel.actor]
    return (
        events.where(pre)
        .select(*actor, t.alias("time"), F.array(*tags).alias("_tags"))
        .select(*funnel.actor, "time", F.explode(F.array_compact("_tags")).alias("step"))
    )


def tag_steps(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Rows that match a positive step inside the funnel's time range.

    Step 0 counts in [start, end], later steps in [start, end + window]. A row
    matching several steps yields one row per step; repeated rows repeat.
    """
    tagged = _tag(events, funnel)
    n = len(funnel.steps)
    out = tagged.where((F.col("step") >= 0) & (F.col("step") < n))
    return out.select(
        *funnel.actor,
        F.col("step").cast("int").alias("step"),
        F.col("time").cast("long").alias("time"),
    )


def _chain_depth(tagged: DataFrame, funnel: Funnel) -> DataFrame:
    """Per-row reached depth (or NO_START) after evaluating the chain."""
    actor = list(funnel.actor)
    W = funnel.window_ms
    bucket = F.floor((F.col("time") - F.lit(funnel.start_ms)) / F.lit(W)).cast("long")
    step = F.col("step")
    # Start rows stay in their own bucket; every other row also serves the
    # chains that started in the previous bucket.
    grouped = tagged.withColumn("_b", bucket).withColumn(
        "_grp",
        F.explode(
            F.when(step == 0, F.array(F.col("_b"))).otherwise(
                F.array(F.col("_b"), F.col("_b") - 1)
            )
        ),
    )
    part = [*actor, "_grp"]
    w_before = Window.partitionBy(*part).orderBy("time").rangeBetween(
        Window.unboundedPreceding, -1
    )
    t = F.col("time")

    def fits(start: Column) -> Column:
        return (t - start <= F.lit(W)) if funnel.inclusive else (t - start < F.lit(W))

    # c_k on step-k rows: struct(start, time) of the best chain ending there.
    df = grouped.withColumn(
        "c0",
        F.when(
            (step == 0) & (F.col("_b") == F.col("_grp")),
            F.struct(t.alias("s"), t.alias("t")),
        ),
    )
    n = len(funnel.steps)
    for k in range(1, n):
        spec = funnel.steps[k]
        prev = F.max(F.when(step == k - 1, F.col(f"c{k - 1}"))).over(w_before)
        if spec.count > 1:
            df = _repeated_completion(df.withColumn("_p", prev), part, k, spec)
            cand = F.col("_best")
        else:
            cand = prev
        ok = cand.isNotNull() & fits(cand["s"])
        if spec.absent:
            last_absent = F.max(F.when(step == _ABSENT_BASE + k, t)).over(w_before)
            ok = ok & (last_absent.isNull() | (cand["t"] >= last_absent))
        df = df.withColumn(
            f"c{k}", F.when((step == k) & ok, F.struct(cand["s"].alias("s"), t.alias("t")))
        )
        if spec.count > 1:
            df = df.drop("_best")
    reached = F.coalesce(
        *[F.when((step == k) & F.col(f"c{k}").isNotNull(), F.lit(k)) for k in range(n - 1, -1, -1)],
        F.lit(NO_START),
    )
    return df.select(*actor, "step", reached.alias("_reached"))


def _repeated_completion(df: DataFrame, part: list[str], k: int, spec: Step) -> DataFrame:
    """Add ``_best``: the best chain for a step done ``count`` times.

    On each step-k row e_n, the first of the ``count`` events is taken as late
    as possible: the step-k time ``count - 1`` distinct times earlier. The best
    previous chain ``_p`` is the one available strictly before that first
    event, and every row at one time carries the same ``_p``.
    """
    is_k = F.col("step") == k
    w_k = Window.partitionBy(*part, is_k).orderBy("time")
    df = df.withColumn("_dr", F.when(is_k, F.dense_rank().over(w_k)))
    lag_n = spec.count - 1
    w_first = Window.partitionBy(*part, is_k).orderBy("_dr").rangeBetween(-lag_n, -lag_n)
    first = F.max(F.when(is_k, F.struct(F.col("time").alias("t"), F.col("_p").alias("p")))).over(
        w_first
    )
    df = df.withColumn("_first", first)
    period_ok = F.lit(True) if spec.period_ms == 0 else (
        F.col("time") - F.col("_first.t") <= F.lit(spec.period_ms)
    )
    best = F.when(is_k & F.col("_first").isNotNull() & period_ok, F.col("_first.p"))
    return df.withColumn("_best", best).drop("_p", "_dr", "_first")


def funnel_depth(tagged_all: DataFrame, funnel: Funnel) -> DataFrame:
    """Deepest step per actor, from the internal tagging of :func:`_tag`.

    One row per actor with a positive-step (or initial-step) row.
    """
    actor = list(funnel.actor)
    n = len(funnel.steps)
    per_row = _chain_depth(tagged_all.where(F.col("step") != _INITIAL), funnel)
    positive = (F.col("step") >= 0) & (F.col("step") < n)
    depth = per_row.groupBy(*actor).agg(
        F.max(F.when(positive, F.col("_reached"))).alias("depth"),
        F.max(positive.cast("int")).alias("_has_step"),
    )
    if funnel.initial:
        init = (
            tagged_all.where(F.col("step") == _INITIAL)
            .select(*actor)
            .distinct()
            .withColumn("_has_init", F.lit(True))
        )
        joined = depth.where(F.col("_has_step") == 1).join(init, actor, "full")
        d = F.coalesce(F.col("depth"), F.lit(NO_START))
        depth_col = (
            F.when(F.col("_has_init").isNull(), F.lit(NO_START))
            .when(d == NO_START, F.lit(-1))
            .otherwise(d)
        )
        return joined.select(*actor, depth_col.cast("int").alias("depth"))
    return depth.where(F.col("_has_step") == 1).select(
        *actor, F.coalesce(F.col("depth"), F.lit(NO_START)).cast("int").alias("depth")
    )


def depth_per_actor(events: DataFrame, funnel: Funnel) -> DataFrame:
    """Tag ``events`` and return (actor..., depth)."""
    return funnel_depth(_tag(events, funnel), funnel)


def depth_per_start(events: DataFrame, funnel: Funnel) -> DataFrame:
    """``(actor..., time, depth)`` for every start: how deep the chains that begin with this very row get.

    From the last step backwards each row learns the earliest end of a chain that goes
    on from it, a running minimum over later rows; so no start is paired with the
    events behind it, and starts may share them. Time buckets spread an active actor
    as in :func:`funnel_depth`. Steps that repeat, absent events and an initial event
    are not supported here.
    """
    if funnel.initial or any(s.count > 1 or s.absent for s in funnel.steps):
        raise ValueError("depths per start need plain steps")
    n, actor, step, t = len(funnel.steps), list(funnel.actor), F.col("step"), F.col("time")
    bucket = F.floor((t - F.lit(funnel.start_ms)) / F.lit(funnel.window_ms))
    own = F.when(step == 0, F.array(bucket)).otherwise(F.array(bucket, bucket - 1))
    rows = tag_steps(events, funnel).select(*actor, "step", "time", F.explode(own).alias("_bucket"))
    later = Window.partitionBy(*actor, "_bucket").orderBy(t.desc()).rangeBetween(Window.unboundedPreceding, -1)
    for j in range(n - 2, -1, -1):
        ends = {k: F.min(F.when(step == j + 1, t if k == j + 1 else F.col(f"_end{k}"))).over(later) for k in range(j + 1, n)}
        rows = rows.withColumns({f"_end{k}": F.when(step == j, end).otherwise(F.col(f"_end{k}") if k > j + 1 else None) for k, end in ends.items()})
    fits = [(F.col(f"_end{k}") - t <= funnel.window_ms) if funnel.inclusive else (F.col(f"_end{k}") - t < funnel.window_ms) for k in range(1, n)]
    depth = F.coalesce(*[F.when(fits[k - 1], k) for k in range(n - 1, 0, -1)], F.lit(0))
    return rows.where(step == 0).select(*actor, "time", depth.alias("depth"))


def conversion(depths: DataFrame, funnel: Funnel, by: list[str] | None = None) -> DataFrame:
    """Actors reaching each step and the rate against step 0.

    ``depths`` holds (by..., actor..., depth). With ``by`` empty there is one
    row per step; otherwise one row per (by..., step) for every group with
    at least one actor at depth >= 0.
    """
    by = by or []
    spark = depths.sparkSession
    n = len(funnel.steps)
    names = F.array(*[F.lit(s) for s in funnel.step_names])
    reached = (
        depths.where(F.col("depth") >= 0)
        .select(*by, F.explode(F.sequence(F.lit(0), F.least(F.col("depth"), F.lit(n - 1)))).alias("step"))
        .groupBy(*by, "step")
        .agg(F.count(F.lit(1)).alias("actors"))
    )
    if by:
        frame = reached.select(*by).distinct().select(
            *by, F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("step")
        )
    else:
        frame = spark.range(n).select(F.col("id").cast("int").alias("step"))
    full = frame.join(reached, [*by, "step"], "left").withColumn(
        "actors", F.coalesce(F.col("actors"), F.lit(0)).cast("long")
    )
    base = F.max(F.when(F.col("step") == 0, F.col("actors"))).over(Window.partitionBy(*by))
    rate = F.when(base > 0, F.col("actors").cast("double") / base.cast("double"))
    cols = [*by, F.col("step").cast("int").alias("step")]
    if not by:
        cols.append(F.element_at(names, F.col("step") + 1).alias("step_name"))
    return full.select(*cols, "actors", rate.alias("rate"))
