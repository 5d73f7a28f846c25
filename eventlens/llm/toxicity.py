"""Toxicity scores from hashed word n-grams and skip-grams with FTRL-proximal logistic regression.

The learner keeps a step size per coordinate and drops weak weights to exact
zero, so the trained model is a short list of feature numbers and weights that
every task can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import mixed, slices, spans_hashed, byte_codes, words_of

#: Number of hashed features, and so the most weights a model can have.
FEATURES = 1 << 20
#: Bytes of text looked at together: the arrays of their features take many times as much.
SCORED_BYTES = 1 << 19
#: Word beginnings, in bytes, that count as words too, so that inflected and compound words share a weight.
STEMS = (4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    features: np.ndarray
    weights: np.ndarray


def _letters_only(data: np.ndarray) -> np.ndarray:
    """ASCII capitals as small letters; ASCII punctuation and digits as zero bytes."""
    small = np.arange(256, dtype=np.uint8)
    small[65:91] += 32
    small[33:65] = 0
    small[91:97] = 0
    small[123:128] = 0
    return small[data]


def _grams(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(text number, feature)`` of all words and stems, neighbouring pairs, and pairs with one word between."""
    words = words_of(column)
    codes = byte_codes(_letters_only(words.data))
    codes[_letters_only(words.data) == 0] = 0
    # punctuation counts nothing, so only leading marks shift a word; skip them
    start = words.start.copy()
    blank = codes == 0
    for _ in range(3):
        lead = (start < words.end - 1) & blank[np.minimum(start, len(codes) - 1)] if len(start) else np.zeros(0, bool)
        start[lead] += 1
    h, doc = spans_hashed(codes, start, words.end), words.doc
    out = [(doc, h)]
    for n in STEMS:
        longer = words.end - start > n
        out.append((doc[longer], spans_hashed(codes, start[longer], start[longer] + n) + np.uint64(n)))
    for gap in (1, 2):
        same = doc[gap:] == doc[:-gap]
        out.append((doc[gap:][same], mixed(h[:-gap] * np.uint64(2 * gap + 1) + h[gap:])[same]))
    return [(d, (x & np.uint64(FEATURES - 1)).astype(np.int64)) for d, x in out]


def train_ftrl(
    samples: list[np.ndarray], labels: np.ndarray, passes: int = 3, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 1.0
) -> ToxicityModel:
    """Fit weights to texts given as arrays of distinct features; no samples give a model without features."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    penalty = np.full(FEATURES + 1, l1)
    penalty[FEATURES] = 0  # the bias

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - penalty[at], 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(11)
    for _ in range(passes):
        for i in order.permutation(len(samples)):
            at = np.append(samples[i], FEATURES)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    kept = np.flatnonzero(w[:FEATURES])
    return ToxicityModel(float(w[FEATURES]), kept, w[kept].astype(np.float32))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> ToxicityModel:
    """Train on up to ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id, text`` and ``labels`` has ``doc_id, toxic``. Rows with a
    null id or label teach nothing; a document with both labels counts as toxic.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, size=SCORED_BYTES):
            pairs = np.unique(np.concatenate([d * (FEATURES * 1) + x for d, x in _grams(part.column(1))]))
            bounds = np.searchsorted(pairs, np.arange(part.num_rows + 1) * FEATURES)
            found = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array((pairs % FEATURES).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["toxic", "features"])

    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    table = texts.select(F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(features, "toxic int, features array<int>").limit(2 * sample_rows).toArrow()
    samples = [np.asarray(x.values) for x in table.column("features")]
    return train_ftrl(samples, np.asarray(table.column("toxic")))


def _scorer(model: ToxicityModel) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to scores, for one task."""
    weights = np.zeros(FEATURES, np.float32)
    weights[model.features] = model.weights

    def score(texts: pa.Array) -> np.ndarray:
        hits = [(d[k], x[k]) for d, x in _grams(texts) for k in [np.flatnonzero(weights[x])]]
        pairs = np.unique(np.concatenate([d * FEATURES + x for d, x in hits]))
        total = np.bincount(pairs // FEATURES, weights[pairs % FEATURES], len(texts)) + model.bias
        return 1 / (1 + np.exp(-np.clip(total, -35, 35)))

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a column ``score_col`` from 0 to 1 (higher: more likely toxic) in place of the text.

    A null, empty or wordless text gets the score of a text without known features.
    """
    rest = [c for c in docs.columns if c != text_col]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(sent.value)
        for part in slices(batches, text_col, SCORED_BYTES):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(score(part.column(len(rest))))], [*rest, score_col])

    kinds = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest)
    return docs.select(*rest, text_col).mapInArrow(run, f"{kinds}{', ' if rest else ''}`{score_col}` double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores under ``least``.

    Each text goes through a task once. Null, empty and wordless texts have the
    score of a text without known features.
    """
    sent, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = _scorer(sent.value)
        for part in slices(batches, text_col, SCORED_BYTES):
            yield part.filter(pa.array(score(part.column(at)) < least))

    return docs.mapInArrow(run, docs.schema)
