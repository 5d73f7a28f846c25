"""Online models updated once per micro-batch.

The model state (centres or weights, a handful of numbers) is stored per
batch id: batch N reads the state of the latest earlier batch and writes its
own. A retried batch rewrites the same state, so no batch is applied twice,
and a restarted query resumes from the last committed state. The data-sized
work of each update (assignments, sums, gradients) is a Spark aggregate.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.runtime import read_if_there


def _state_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def load_state(spark: SparkSession, root: str, before: int):
    """The state written by the latest batch before ``before``, or None."""
    df = read_if_there(lambda: spark.read.schema("batch_id long, state string").json(root))
    if df is None:
        return None
    rows = df.where(F.col("batch_id") < before).orderBy(F.col("batch_id").desc()).limit(1).collect()
    return json.loads(rows[0]["state"]) if rows else None


def save_state(spark: SparkSession, root: str, batch_id: int, state) -> None:
    spark.createDataFrame([(json.dumps(state),)], "state string").write.mode("overwrite").json(
        _state_path(root, batch_id)
    )


def run_online(stream: DataFrame, state_root: str, checkpoint: str, update, trigger: dict | None = None):
    """Apply ``update(batch_df, previous_state) -> state`` to every micro-batch."""

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = load_state(spark, state_root, batch_id)
        save_state(spark, state_root, batch_id, update(batch, prev))

    q = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True})
    ).start()
    q.awaitTermination()
    return q


def nearest_centre(centres: list[list[float]], cols: list[str]) -> Column:
    """``(segment, centre, distance)`` of the centre next to a point, ties to the smaller number.

    The few centres travel inside the expression, so scoring needs no join.
    """
    choices = []
    for i, centre in enumerate(centres):
        squares = sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre)), F.lit(0.0))
        choices.append(F.struct(F.sqrt(squares).alias("distance"), F.lit(i).alias("segment"), F.array(*[F.lit(float(v)) for v in centre]).alias("centre")))
    return F.least(*choices) if len(choices) > 1 else choices[0]


def _first_centres(points: DataFrame, k: int, seed: int, cols: list[str], sample: int = 2_000) -> list[list[float]]:
    """Starting centres far from each other, among at most ``sample`` points of the first batch drawn by hash."""
    drawn = [list(r) for r in points.distinct().orderBy(F.xxhash64(F.lit(seed), *cols), *cols).limit(sample).collect()]
    rng = random.Random(seed)
    centres = [drawn[rng.randrange(len(drawn))]] if drawn else []
    while drawn and len(centres) < k:
        far = [min(sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres) for p in drawn]
        centres.append(rng.choices(drawn, far)[0] if sum(far) else [x + rng.random() for x in centres[0]])
    return centres


def kmeans_update(k: int, decay: float, seed: int, cols: list[str]):
    """Streaming k-means step: centres move toward the batch means, old mass decays.

    Points with a null coordinate teach nothing. Until a batch has points there are no centres.
    """

    def update(batch: DataFrame, prev):
        pts = batch.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna().persist()
        try:
            if prev is None or not prev["centres"]:
                prev = {"centres": _first_centres(pts, k, seed, cols), "weights": [0.0] * k}
            if not prev["centres"]:
                return prev
            near = pts.select(*cols, nearest_centre(prev["centres"], cols)["segment"].alias("segment"))
            sums = near.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in cols]).collect()
        finally:
            pts.unpersist()
        centres = [list(c) for c in prev["centres"]]
        weights = [w * decay for w in prev["weights"]]
        for r in sums:
            i, total = r["segment"], weights[r["segment"]] + r["n"]
            centres[i] = [(old * weights[i] + r[c]) / total for old, c in zip(centres[i], cols)]
            weights[i] = total
        return {"centres": centres, "weights": weights}

    return update


def sgd_update(features: list[str], label: str, step: float, iterations: int, loss: str):
    """Mini-batch gradient steps from the previous weights (zero at first).

    ``loss`` is ``squared`` (linear regression) or ``logistic``.
    """

    def update(batch: DataFrame, prev):
        w = prev["weights"] if prev else [0.0] * (len(features) + 1)
        data = batch.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("y"))
        data = data.dropna().persist()
        for _ in range(iterations):
            margin = F.lit(w[-1]) + sum((F.lit(w[i]) * F.col(c) for i, c in enumerate(features)), F.lit(0.0))
            pred = margin if loss == "squared" else 1.0 / (1.0 + F.exp(-margin))
            err = pred - F.col("y")
            g = data.agg(
                F.count(F.lit(1)).alias("n"),
                *[F.sum(err * F.col(c)).alias(f"g{i}") for i, c in enumerate(features)],
                F.sum(err).alias("gb"),
            ).first()
            if not g["n"]:
                break
            n = g["n"]
            w = [w[i] - step * g[f"g{i}"] / n for i in range(len(features))] + [w[-1] - step * g["gb"] / n]
        data.unpersist()
        return {"weights": w}

    return update
