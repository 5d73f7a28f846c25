"""Language of a text by its nearest centroid.

A text is a TF-IDF vector of hashed letter n-grams. Every language has a few
centroids, found by clustering its sample, so that a language written in several
styles keeps one centroid for each. Texts far from all centroids are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import bytes_of, mixed, slices

#: Length of the hashed n-gram vectors.
GRAMS = 4096
#: Text bytes and texts that a task turns into vectors at a time.
SLICE, SLICE_ROWS = 1 << 20, 1024


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    reach: np.ndarray


def _counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed 2- to 4-byte n-grams of every text, without digits and ASCII punctuation."""
    data, offsets = bytes_of(column)
    small = np.arange(256, dtype=np.uint64)
    small[65:91] += 32
    small[:65] = small[91:97] = small[123:128] = 32
    x = small[data]
    doc = np.repeat(np.arange(len(column)), np.diff(offsets))
    out = np.zeros(len(column) * GRAMS)
    gram = x
    for n in (2, 3, 4):
        gram = gram[:-1] * np.uint64(256) + x[n - 1 :]
        inside = doc[n - 1 :] == doc[: len(doc) - n + 1]
        slot = (mixed(gram + np.uint64(n << 40)) % np.uint64(GRAMS)).astype(np.int64)
        out += np.bincount((doc[n - 1 :] * GRAMS + slot)[inside], minlength=len(out))
        if len(gram) < 2:
            break
    return out.reshape(len(column), GRAMS)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, size=SLICE):
        for at in range(0, part.num_rows, SLICE_ROWS):
            yield part.slice(at, SLICE_ROWS)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.sqrt((x * x).sum(-1, keepdims=True)), 1e-12)


def _cluster(x: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors by cosine, the first ones chosen far apart."""
    centres = [x.mean(0)]
    while len(centres) < min(k, len(x)):
        centres.append(x[int((x @ _unit(np.array(centres)).T).max(1).argmin())])
    c = _unit(np.array(centres))
    for _ in range(rounds):
        near = (x @ c.T).argmax(1)
        c = _unit(np.array([x[near == i].mean(0) if (near == i).any() else c[i] for i in range(len(c))]))
    return c


def fit_languages(docs: DataFrame, per_language: int = 600, clusters: int = 3) -> LanguageModel:
    """Learn centroids from ``text, lang``; rows with a null text or language teach nothing.

    Document frequencies cover every row. Centroids come from about
    ``per_language`` rows of each language, chosen by a hash of the text.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(GRAMS, np.int64), 0
        for part in _pieces(batches):
            seen += (_counts(part.column(0)) > 0).sum(0)
            rows += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS + 1)), pa.array(np.append(seen, rows))], ["gram", "n"])

    counted = known.select("text").mapInArrow(frequencies, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    n = np.zeros(GRAMS + 1)
    for r in counted:
        n[r.gram] = r.n
    idf = np.log((1 + n[GRAMS]) / (1 + n[:GRAMS])) + 1

    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _pieces(batches):
            x = _unit(np.sqrt(_counts(part.column(1))) * idf).astype(np.float32)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([r.tobytes() for r in x], pa.binary())], ["lang", "vector"])

    names, centroids, owner, reach = sorted(sizes), [], [], []
    for i, lang in enumerate(names):
        drawn = known.where((F.col("lang") == lang) & (draw < min(1.0, per_language / sizes[lang])))
        rows = drawn.mapInArrow(vectors, "lang string, vector binary").limit(2 * per_language).collect()
        x = np.array([np.frombuffer(r.vector, np.float32) for r in rows]).reshape(-1, GRAMS)
        if len(x):
            found = _cluster(x, clusters)
            centroids.append(found)
            owner += [i] * len(found)
            near = x @ found.T
            reach += [float(np.quantile(near.max(1), 0.001)) * 0.5] * len(found)
    return LanguageModel(names, idf, np.concatenate(centroids).T if centroids else np.zeros((GRAMS, 0)), np.array(owner, int), np.array(reach))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang, score, accepted)`` of every row.

    ``score`` is the cosine to the nearest centroid; ``accepted`` is false if that
    is farther than nearly all of the language's own sample. A text that is null
    or has no letter is ``und`` with score 0, as is every text if nothing was learned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for part in _pieces(batches):
            lettered = np.asarray(part.column(2)) & (len(m.owner) > 0)
            lang, score, accepted = ["und"] * part.num_rows, np.zeros(part.num_rows), np.zeros(part.num_rows, bool)
            if lettered.any():
                near = _unit(np.sqrt(_counts(part.column(1))) * m.idf) @ m.centroids
                best = near.argmax(1)
                score = np.where(lettered, np.clip(near.max(1), 0, 1), 0.0)
                accepted = lettered & (score >= m.reach[best])
                lang = [m.languages[m.owner[b]] if has else "und" for b, has in zip(best, lettered)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)], ["id", "lang", "score", "accepted"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), lettered).mapInArrow(
        run, f"id {docs.schema[id_col].dataType.simpleString()}, lang string, score double, accepted boolean"
    )
