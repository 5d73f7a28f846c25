"""Exact top-k search by inner product with a pivot table.

Every vector keeps its distances to a few pivots. For a query q and a vector x,
``|d(q,p) - d(x,p)|`` is at most ``d(q,x)`` for every pivot p, so the largest of
them bounds the inner product from above. Vectors are scored in the order of
that bound until no remaining bound can reach the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.runtime import new_run_dir, stored

#: Rows a task compares with a block of queries at a time.
CHUNK_ROWS = 4096


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``(id, vector)`` with components ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null, NaN or infinite component are left out.
    """
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return df.where(F.col(id_col).isNotNull() & vector.isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector, lambda x: F.floor(x * F.lit(float(scale)))).alias("vector")
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; a shorter vector ends in zeros."""
    lengths = np.asarray(column.value_lengths().fill_null(0))
    values = np.asarray(column.flatten())
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(((x[:, None, :].astype(float) - pivots[None]) ** 2).sum(2))


def _spread_out(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` rows of the sample, each the farthest from those before it."""
    chosen = [0]
    far = ((sample - sample[0]) ** 2.0).sum(1)
    while len(chosen) < min(n, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2.0).sum(1))
    return sample[chosen].astype(float)


class _Best:
    """The k best rows of every query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, to_pivots: np.ndarray, floor: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.to_pivots, self.floor, self.k = ids, vectors, to_pivots, floor.copy(), k
        self.norms = (vectors.astype(float) ** 2).sum(1)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def offer(self, ids: np.ndarray, vectors: np.ndarray, to_pivots: np.ndarray) -> None:
        norms = (vectors.astype(float) ** 2).sum(1)
        apart = np.zeros((len(self.ids), len(ids)))
        for p in range(to_pivots.shape[1]):
            np.maximum(apart, np.abs(self.to_pivots[:, p, None] - to_pivots[None, :, p]), out=apart)
        bound = (self.norms[:, None] + norms[None, :] - apart**2) / 2
        bound += 1 + 1e-9 * (self.norms[:, None] + norms[None, :])  # rounding never hides a row
        for q in range(len(self.ids)):
            able = np.flatnonzero((bound[q] >= self.floor[q]) & (ids != self.ids[q]))
            order, at, step = able[np.argsort(-bound[q, able])], 0, 8 * self.k
            while at < len(order) and bound[q, order[at]] >= self.floor[q]:
                rows = order[at : at + step]
                self._keep(q, ids[rows], vectors[rows] @ self.vectors[q])
                at, step = at + step, 2 * step

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.found[q][0], ids), np.append(self.found[q][1], scores)
        best = np.lexsort((ids, -scores))[: self.k]
        self.found[q] = ids[best], scores[best]
        if len(best) == self.k:
            self.floor[q] = max(self.floor[q], scores[best[-1]])


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 12, sample_rows: int = 2048, block_queries: int = 1024
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every query, exactly.

    Both inputs are ``(id long, vector array<long>)``; scores must fit a long.
    Returns ``query_id, rank, vec_id, score``, ranks from 1, ties to the smaller
    id. Rows that carry the query's id are its own and no candidates; repeated
    rows of another id each take a rank; a query id that repeats is asked once.
    Vectors shorter than the longest count as ending in zeros. An empty table
    gives no rows.

    Pivots come from ``sample_rows`` rows at most. Queries are asked in blocks of
    about ``block_queries``, the only data that is sent to every task.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(sample_rows).collect()
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    path = new_run_dir(spark, "nearest")
    schema = "query_id long, vec_id long, score long"
    if sample:
        pad = lambda rows: np.array([list(r.vector) + [0] * (width - len(r.vector)) for r in rows], np.int64).reshape(len(rows), width)
        seen, seen_ids = pad(sample), np.array([r.id for r in sample])
        corners = _spread_out(seen, pivots)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK_ROWS):
                    part = batch.slice(at, CHUNK_ROWS)
                    far = _distances(_matrix(part.column(1), width), corners)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(far), pa.list_(pa.float64()))], ["id", "vector", "to_pivots"])

        index = stored(vectors.mapInArrow(measure, "id long, vector array<long>, to_pivots array<double>"), "pivot-table")
        asked = queries.groupBy("id").agg(F.min("vector").alias("vector"))
        blocks = max(1, -(-asked.count() // block_queries))
        asked = stored(asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))), "queries")
        for block in range(blocks):
            rows = asked.where(F.col("block") == block).collect()
            if not rows:
                continue
            ids, wanted = np.array([r.id for r in rows]), pad(rows)
            floor = np.full(len(rows), -np.inf)
            scores = np.where(seen_ids[None] == ids[:, None], -np.inf, (wanted @ seen.T).astype(float))
            if len(sample) > k:
                floor = np.partition(scores, -k, axis=1)[:, -k]
            far = _distances(wanted, corners)

            def search(batches: Iterator[pa.RecordBatch], ids=ids, wanted=wanted, far=far, floor=floor) -> Iterator[pa.RecordBatch]:
                best = _Best(ids, wanted, far, floor, k)
                for batch in batches:
                    for at in range(0, batch.num_rows, CHUNK_ROWS):
                        part = batch.slice(at, CHUNK_ROWS)
                        best.offer(np.asarray(part.column(0)), _matrix(part.column(1), width), np.asarray(part.column(2).flatten()).reshape(part.num_rows, -1))
                sizes = [len(x) for x, _ in best.found]
                if sum(sizes):
                    columns = [np.repeat(ids, sizes), *(np.concatenate(x) for x in zip(*best.found))]
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

            index.mapInArrow(search, schema).write.mode("append").parquet(path)
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    found = spark.read.schema(schema).parquet(path)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
