"""Near-duplicate texts by SimHash with the generalised pigeonhole principle.

Two 64-bit fingerprints that differ in at most ``d`` bits must agree, within some
part of the bits, up to that part's own threshold whenever the thresholds plus one
add up to ``d + 1``. Correlated bits share a part, and thresholds are given out by
dynamic programming on the number of candidates each would bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import row_key
from eventlens.operators.components import connected_components
from eventlens.runtime import stored

#: Fingerprints looked at to plan the probes; the plan changes the work, never the result.
PLAN_SAMPLE = 20_000


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of a text's word shingles: bit i is set if over half the shingle hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    start = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=start[1:])
    last = start[min(shingle, len(words)) :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(start.tolist(), last.tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``(id, key, fp)`` of every row, ``fp`` as a signed long; a null or wordless text has fingerprint zero.

    Equal rows share ``key``, which finds them again without holding the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py() or b"", shingle) for x in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints.view(np.int64))], ["id", "key", "fp"])

    kept = docs.select(F.col(id_col).cast("long").alias("id"), row_key(id_col, text_col).alias("key"), F.col(text_col).cast("binary").alias("text"))
    return kept.mapInArrow(run, "id long, key long, fp long")


@dataclass(frozen=True)
class Part:
    """Some bits of the fingerprint, and in how many of them candidates may differ."""

    bits: tuple[int, ...]
    allowed: int

    @property
    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    @property
    def flips(self) -> list[int]:
        return [_signed(sum(1 << b for b in c)) for n in range(self.allowed + 1) for c in combinations(self.bits, n)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _groups(bits: np.ndarray, n: int) -> list[list[int]]:
    """Split the 64 bits into ``n`` parts of like size, each around bits that vary together."""
    together = np.abs(np.nan_to_num(np.corrcoef(bits.T.astype(float)))) if len(bits) > 1 else np.eye(64)
    free, out = list(range(64)), []
    for size in [64 // n + (i < 64 % n) for i in range(n)]:
        part = [free.pop(0)]
        while len(part) < size:
            part.append(free.pop(int(np.argmax(together[np.ix_(part, free)].sum(0)))))
        out.append(sorted(part))
    return out


def plan_parts(sample: np.ndarray, rows: int, distance: int) -> list[Part]:
    """Parts and thresholds with the least estimated probes and candidates for ``rows`` fingerprints."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") if len(sample) else np.zeros((1, 64), np.uint8)
    unlike = np.clip(2 * bits.mean(0) * (1 - bits.mean(0)), 1e-3, None)
    best: tuple[float, list[Part]] = (np.inf, [])
    for n in range(2, distance + 2):
        groups = _groups(bits, n)
        cost = np.full((n, distance + 2), np.inf)
        cost[:, 0] = 0  # a part that is not probed
        for i, part in enumerate(groups):
            chance = np.zeros(len(part) + 1)  # that two fingerprints differ in so many of these bits
            chance[0] = 1
            for b in part:
                chance[1:] = chance[1:] * (1 - unlike[b]) + chance[:-1] * unlike[b]
                chance[0] *= 1 - unlike[b]
            for t in range(min(distance, len(part) - 1) + 1):
                probes = sum(comb(len(part), j) for j in range(t + 1))
                cost[i, t + 1] = rows * probes * 4 + rows**2 / 2 * chance[: t + 1].sum()
        total, choice = np.full(distance + 2, np.inf), [[] for _ in range(distance + 2)]
        total[0] = 0
        for i in range(n):
            step = [min((total[s - t] + cost[i, t], t) for t in range(s + 1)) for s in range(distance + 2)]
            choice = [choice[s - t] + [t] for s, (_, t) in enumerate(step)]
            total = np.array([c for c, _ in step])
        if total[-1] < best[0]:
            best = total[-1], [Part(tuple(g), t - 1) for g, t in zip(groups, choice[-1]) if t]
    return best[1]


def close_pairs(prints: DataFrame, distance: int = 4) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of the distinct values ``fp`` that differ in 1 to ``distance`` bits."""
    sample = prints.orderBy(F.xxhash64("fp")).limit(PLAN_SAMPLE).collect()
    parts = plan_parts(np.array([r.fp for r in sample], np.int64).view(np.uint64), prints.count(), distance)
    probes = [(i, p.mask, flip) for i, p in enumerate(parts) for flip in p.flips]

    def keys(value: str, wanted: list[tuple[int, int, int]]) -> DataFrame:
        """A row for every part and key under which a fingerprint is filed or looked up."""
        at = F.array(*[F.struct(F.lit(i).alias("part"), F.lit(m).alias("mask"), F.lit(x).alias("flip")) for i, m, x in wanted])
        key = F.col("fp").bitwiseAND(F.col("at.mask")).bitwiseXOR(F.col("at.flip"))
        return prints.select("fp", F.explode(at).alias("at")).select(F.col("fp").alias(value), "at.part", key.alias("key"))

    left, right = keys("a", probes), keys("b", [x for x in probes if x[2] == 0])
    alike = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return left.join(right, ["part", "key"]).where(alike).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """``(id, key, fp, root, component)`` for every row: texts whose fingerprints link at ``distance`` bits or fewer.

    ``component`` is the smallest id reachable over links, the row's own
    included, and ``root`` the smallest fingerprint. Equal texts share a fingerprint and meet as one value, so a large
    group of copies costs one row in the search. Null and empty texts have
    fingerprint zero and link like any other; a null id stays null and names no
    component unless no other id is in it. No rows give no rows.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    values = stored(prints.groupBy("fp").agg(F.min("id").alias("least")), "fingerprint-values")
    linked = connected_components(close_pairs(values, distance)).withColumnRenamed("node", "fp").withColumnRenamed("component", "root")
    named = values.join(linked, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = named.groupBy("root").agg(F.min("least").alias("component"))
    return prints.join(named.select("fp", "root").join(least, "root"), "fp").select("id", "key", "fp", "root", "component")


def first_of_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` for every group of near duplicates: the one with the smallest id, a null id first."""
    found = near_duplicates(docs, id_col, text_col, shingle, distance)
    first = found.groupBy("root").agg(F.min(F.struct("id", "key")).alias("row")).select(F.col("row.key").alias("_key"))
    return docs.withColumn("_key", row_key(id_col, text_col)).join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
