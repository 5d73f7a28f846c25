"""Remove passages that repeat anywhere in a corpus, by compacting a de Bruijn graph.

Every run of ``window`` words is an edge. Neighbouring edges that share their least
inner k-mer form a path, and only one number per path travels: its k-mer. Where
all paths of a k-mer hold the same words the path does not branch and repeats as a
whole. Where they differ, their edges are counted one by one. Coordinates in
the source texts turn repeated edges back into spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import Words, row_key, slices, sliding_min, spans_hashed, window_hashes, words_of
from eventlens.runtime import stored

#: Words of the k-mers that name paths.
KMER = 8


def _edges(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and the words at which a whole window of one text starts."""
    doc, n = words.doc, len(words.start) - window + 1
    return words.hashes(), np.flatnonzero(doc[: max(n, 0)] == doc[window - 1 :])


def _paths(column: pa.Array, window: int) -> dict[str, np.ndarray]:
    """Paths of every text: k-mer, hash of all words, text number, first edge, number of edges, whether an edge repeats inside."""
    words = words_of(column)
    h, at = _edges(words, window)
    if not len(at):
        return {}
    least = sliding_min(window_hashes(h, KMER), window - KMER + 1)[at]
    doc = words.doc[at]
    begins = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])
    size = np.diff(np.r_[begins, len(at)])
    edge, path = window_hashes(h, window)[at], np.repeat(np.arange(len(begins)), size)
    order = np.argsort(edge, kind="stable")
    twin = (edge[order[1:]] == edge[order[:-1]]) & (path[order[1:]] == path[order[:-1]])
    loops = np.zeros(len(begins), bool)
    loops[path[order[1:][twin]]] = True
    first = at[begins]
    return {
        "kmer": least[begins].view(np.int64), "words": spans_hashed(h, first, first + size + window - 1).view(np.int64),
        "doc": doc[begins], "start": first - words.first[doc[begins]], "n": size, "loops": loops,
    }


def _repeated_ranges(docs: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``(_key, id, start, n)``: every repeated edge of every text, runs of them in one row."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _paths(part.column(2), window)
            if found:
                owner = pa.array(found["doc"])
                columns = [found["kmer"], found["words"], found["start"].astype(np.int32), found["n"].astype(np.int32), found["loops"]]
                yield pa.RecordBatch.from_arrays([part.column(0).take(owner), part.column(1).take(owner), *map(pa.array, columns)], ["_key", "id", "kmer", "words", "start", "n", "loops"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.where(F.col(text_col).isNotNull()).select("_key", F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    every = stored(texts.mapInArrow(paths, f"_key long, id {kind}, kmer long, words long, start int, n int, loops boolean"), "paths")
    known = every.groupBy("kmer").agg(F.count("*").alias("times"), (F.max("loops") | (F.min("words") != F.max("words"))).alias("branches"))
    repeated = stored(every.join(known.where("times > 1 or branches"), "kmer").select("_key", "id", "start", "n", "branches"), "repeated-paths")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part.column(2))
            h = words.hashes()
            ranges = part.column(3)
            owner = np.repeat(np.arange(part.num_rows), np.asarray(ranges.value_lengths()))
            start, n = (np.asarray(ranges.flatten().field(i)).astype(np.int64) for i in (0, 1))
            row = np.repeat(owner, n)
            at = np.repeat(start, n) + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            begin = words.first[row] + at
            edge = spans_hashed(h, begin, begin + window).view(np.int64)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays([part.column(0).take(take), part.column(1).take(take), pa.array(at.astype(np.int32)), pa.array(edge)], ["_key", "id", "start", "edge"])

    open_ranges = repeated.where("branches").groupBy("_key").agg(F.collect_set(F.struct("start", "n")).alias("ranges"))
    wanted = texts.join(open_ranges, "_key").select("_key", "id", "text", "ranges")
    single = stored(wanted.mapInArrow(edges, f"_key long, id {kind}, start int, edge long"), "edges")
    twice = single.groupBy("edge").agg(F.count("*").alias("times")).where("times > 1").select("edge")
    return repeated.where("not branches").select("_key", "id", "start", "n").unionByName(
        single.join(twice, "edge").select("_key", "id", "start", F.lit(1).alias("n"))
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """``docs`` without the words that lie in a run of ``window`` words found anywhere else.

    A run also counts if it repeats in the same text, and all runs are judged on
    the input. Adds ``n_words`` and ``n_removed``, and ``kept``: the words left, joined
    by single spaces. The text column holds the same words with their own white
    space, untouched where nothing was removed. A null text stays null and has no
    words; equal rows are each other's repeats. Other columns pass through.
    """
    keyed = docs.withColumn("_key", row_key(id_col, text_col))
    ranges = _repeated_ranges(keyed, id_col, text_col, window).groupBy("_key").agg(F.collect_set(F.struct("start", "n")).alias("_ranges"))
    rest = [c for c in docs.columns if c != text_col]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            words = words_of(part.column(len(rest)))
            ranges = part.column(len(rest) + 1)
            owner = np.repeat(np.arange(part.num_rows), np.asarray(ranges.value_lengths().fill_null(0)))
            start, n = (np.asarray(ranges.flatten().field(i)).astype(np.int64) for i in (0, 1))
            begin = words.first[owner] + start
            change = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + n + window - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            n_words = np.diff(words.first)
            removed = np.diff(np.r_[0, np.cumsum(gone)][words.first])
            texts, kept = [], []
            for i, text in enumerate(part.column(len(rest)).to_pylist()):
                parts = (text or b"").split()
                if removed[i]:
                    left = ~gone[words.first[i] : words.first[i + 1]]
                    parts = [w for w, stays in zip(parts, left.tolist()) if stays]
                    text = _without(text, words, i, left)
                texts.append(text)
                kept.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[: len(rest)], *(pa.array(x, pa.binary()).cast(pa.string()) for x in (texts, kept)), pa.array(n_words), pa.array(removed)],
                [*rest, text_col, "kept", "n_words", "n_removed"],
            )

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in rest)
    joined = keyed.join(ranges, "_key", "left").select(*rest, F.col(text_col).cast("binary").alias(text_col), "_ranges")
    return joined.mapInArrow(cut, f"{kinds}`{text_col}` string, kept string, n_words long, n_removed long")


def _without(text: bytes, words: Words, row: int, left: np.ndarray) -> bytes:
    """The words that are left, each with the white space that follows it."""
    start = words.start[words.first[row] : words.first[row + 1]]
    base = int(start[0]) - (len(text) - len(text.lstrip()))
    bounds = np.r_[start - base, len(text)]
    edges = np.flatnonzero(np.diff(np.r_[False, left, False].astype(np.int8)))
    return b"".join([text[bounds[a] : bounds[b]] for a, b in zip(edges[::2], edges[1::2])])
