"""Remove strings shared with earlier documents, by a distributed merge sort of suffixes.

Every string of ``length`` bytes contains the least of its inner k-mers, so the
suffixes that start there are enough to find all shared strings. A task sorts the
suffixes of its texts and sends them front-coded: each as the number of bytes it
shares with the one before and the rest. Sorted runs are combined eight bytes at a
time, and only where all bytes before are known to be equal.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import byte_codes, bytes_of, row_key, slices, sliding_min, spans_hashed, window_hashes
from eventlens.runtime import stored

#: Bytes of the k-mers at which suffixes start.
KMER = 8
#: Text bytes sorted into one run, text bytes whose suffixes one group gets, and strings compared at a time.
RUN_BYTES, GROUP_BYTES, CHUNK = 8 << 20, 8 << 20, 1 << 18
#: Text bytes that are turned into arrays of k-mers at a time.
STEP_BYTES = (1 << 20) - 4096
#: Slots in which frequent k-mers are marked, and text bytes that are looked at for it (they change the work, not the result).
SLOTS, SAMPLE_BYTES = 1 << 20, 16 << 20


def sorted_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows of 64-bit words, and each row's rank; equal rows share a rank."""
    order = np.argsort(words[:, 0], kind="stable")
    rank = np.cumsum(np.r_[0, np.diff(words[order, 0]) != 0]) if len(order) else order
    for word in range(1, words.shape[1]):
        tied = np.flatnonzero(np.r_[False, rank[1:] == rank[:-1]] | np.r_[rank[1:] == rank[:-1], False])
        if not len(tied):
            break
        rows = order[tied]
        again = np.lexsort((words[rows, word], rank[tied]))
        order[tied] = rows[again]
        new = np.zeros(len(order), bool)
        new[1:] = rank[1:] != rank[:-1]
        value = words[order[tied], word]
        new[tied[1:]] |= (value[1:] != value[:-1]) & (np.diff(tied) == 1)
        rank = np.cumsum(new)
    return order, rank


def _words(grid: np.ndarray) -> np.ndarray:
    """Rows of bytes as big-endian words, which sort as the bytes do."""
    wide = np.zeros((len(grid), -(-grid.shape[1] // 8) * 8), np.uint8)
    wide[:, : grid.shape[1]] = grid
    return wide.view(">u8").astype(np.uint64)


def _slots(kmers: np.ndarray) -> np.ndarray:
    return (kmers & np.uint64(SLOTS - 1)).astype(np.int64)


def _frequent(texts: DataFrame, total: int) -> np.ndarray:
    """Marks of the k-mers that are frequent in a hashed sample of the texts; they start a suffix only where no other can."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SLOTS, np.int64)
        for part in slices(batches, size=STEP_BYTES):
            seen += np.bincount(_slots(window_hashes(byte_codes(bytes_of(part.column(0))[0]), KMER)), minlength=SLOTS)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["slot", "n"])

    share = max(1, total // SAMPLE_BYTES)
    sample = texts.where(F.pmod("_key", F.lit(share)) == 0).select("text")
    often = 4 * min(total, SAMPLE_BYTES) // SLOTS + 8
    marked = sample.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") > often).select("slot").toArrow()
    marks = np.zeros(SLOTS, np.uint64)
    marks[np.asarray(marked.column(0)).astype(np.int64)] = np.uint64(1 << 63)
    return marks


def _suffixes(data: np.ndarray, offsets: np.ndarray, length: int, marks: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with the same least k-mer: first string, their number, the k-mer's place and text."""
    size = np.diff(offsets)
    valid = np.zeros(len(data) + 1, np.int32)
    np.add.at(valid, offsets[:-1][size >= length], 1)
    np.add.at(valid, offsets[1:][size >= length] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(valid)[:-1] > 0)
    if not len(at):
        return {}
    kmers = window_hashes(byte_codes(data), KMER)
    kmers = (kmers >> np.uint64(1)) | marks[_slots(kmers)]
    width = length - KMER + 1
    least = sliding_min(kmers, width)[at]
    begins = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)])
    n, least = np.diff(np.r_[begins, len(at)]), least[begins]
    start = at[begins]
    doc = np.searchsorted(offsets, start, side="right") - 1
    last, anchor = start + n - 1, np.full(len(start), -1)
    open_ = np.arange(len(start))
    for step in range(width):
        hit = kmers[last[open_] + step] == least[open_]
        anchor[open_[hit]] = last[open_[hit]] + step
        open_ = open_[~hit]
        if not len(open_):
            break
    whole = spans_hashed(byte_codes(data), start, start + n + length - 1)
    return {"start": start, "n": n, "anchor": anchor, "kmer": least, "doc": doc, "whole": whole}


def _all_suffixes(data: np.ndarray, offsets: np.ndarray, length: int, marks: np.ndarray) -> dict[str, np.ndarray]:
    """As :func:`_suffixes`, a few texts at a time to save memory."""
    found, at = [], 0
    while at < len(offsets) - 1:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, side="right")) - 1)
        part = _suffixes(data[offsets[at] : offsets[upto]], offsets[at : upto + 1] - offsets[at], length, marks)
        if part:
            found.append(part | {"start": part["start"] + offsets[at], "anchor": part["anchor"] + offsets[at], "doc": part["doc"] + at})
        at = upto
    return {c: np.concatenate([x[c] for x in found]) for c in found[0]} if found else {}


def _front_code(data: np.ndarray, found: dict[str, np.ndarray], rows: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The suffixes of ``rows`` in sorted order, front-coded, with the bytes before them."""
    right = found["start"][rows] + found["n"][rows] - 1 + length - found["anchor"][rows]
    padded = np.r_[data, np.zeros(length, np.uint8)]
    columns = np.arange(length)
    grid = padded[found["anchor"][rows][:, None] + columns]
    grid[columns >= right[:, None]] = 0
    order, _ = sorted_order(_words(grid))
    rows, right, grid = rows[order], right[order], grid[order]
    unlike = grid[1:] != grid[:-1]
    shared = np.r_[0, np.where(unlike.any(1), unlike.argmax(1), length)].astype(np.uint8)
    tails = grid[(columns >= shared[:, None]) & (columns < right[:, None])]
    before = found["anchor"][rows] - found["start"][rows]
    left = np.repeat(found["start"][rows] - np.r_[0, np.cumsum(before)[:-1]], before) + np.arange(before.sum())
    return {"rows": rows, "shared": shared, "tails": tails, "before": before.astype(np.int32), "left": data[left]}


def _decode(run: dict[str, np.ndarray], length: int) -> np.ndarray:
    """Front-coded suffixes as rows of bytes."""
    columns, n = np.arange(length), len(run["shared"])
    run["right"] = (length + run["n"] - 1 - run["before"]).astype(np.uint8)
    own = (columns >= run["shared"][:, None]) & (columns < run["right"][:, None])
    grid = np.zeros((n, length), np.uint8)
    grid[own] = run["tails"]
    rows = np.arange(n)
    for c in range(int(run["shared"].max(initial=0))):
        grid[:, c] = grid[np.maximum.accumulate(np.where(run["shared"] <= c, rows, 0)), c]
    grid[columns >= run["right"][:, None]] = 0
    return grid


def _strings(
    grid: np.ndarray, left: np.ndarray, begin: np.ndarray, before: np.ndarray, right: np.ndarray, n: np.ndarray, rows: np.ndarray, length: int
) -> np.ndarray:
    """Hashes of all strings of some suffixes, each with the bytes before it put back."""
    lefts, rights = before[rows].astype(np.int64), right[rows].astype(np.int64)
    size = lefts + rights
    first = np.cumsum(size) - size
    text = np.zeros(size.sum(), np.uint8)
    ramp = lambda count: np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    inner = ramp(lefts)
    text[np.repeat(first, lefts) + inner] = left[np.repeat(begin[rows], lefts) + inner]
    inner = ramp(rights)
    text[np.repeat(first + lefts, rights) + inner] = grid[np.repeat(rows, rights), inner]
    string = np.repeat(first, n[rows]) + ramp(n[rows].astype(np.int64))
    return spans_hashed(byte_codes(text), string, string + length)


def _earlier(runs: list[dict[str, np.ndarray]], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(key, start, n)`` of all strings that also start in a document with a smaller id."""
    grid = np.concatenate([_decode(r, length) for r in runs])
    key, doc, start, n, before, right = (np.concatenate([r[c] for r in runs]) for c in ("key", "id", "at", "n", "before", "right"))
    left, begin = np.concatenate([r["left"] for r in runs]), np.cumsum(before) - before
    order, rank = sorted_order(_words(grid[:, :KMER]))
    edges = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1], True])
    lowest, highest = np.minimum.reduceat(doc[order], edges[:-1]), np.maximum.reduceat(doc[order], edges[:-1])
    shared = np.repeat(lowest < highest, np.diff(edges))
    order, rank = order[shared], rank[shared]
    if not len(order):
        return
    total, at = np.cumsum(n[order]), 0
    while at < len(order):
        upto = int(np.searchsorted(total, (total[at - 1] if at else 0) + CHUNK, side="right"))
        upto = max(int(np.searchsorted(rank, rank[min(upto, len(rank) - 1)])), int(np.searchsorted(rank, rank[at], side="right")))
        rows = order[at:upto] if upto < len(order) else order[at:]
        at += len(rows)
        owner = np.repeat(np.arange(len(rows)), n[rows])
        step = np.arange(len(owner)) - np.repeat(np.cumsum(n[rows]) - n[rows], n[rows])
        filled = np.cumsum(before[rows].astype(np.int64) + right[rows]) // STEP_BYTES
        steps = np.split(rows, np.flatnonzero(np.diff(filled)) + 1)
        value = np.concatenate([_strings(grid, left, begin, before, right, n, x, length) for x in steps])
        by = np.argsort(value)
        heads = np.flatnonzero(np.r_[True, value[by][1:] != value[by][:-1]])
        least = np.empty(len(by), doc.dtype)
        least[by] = np.repeat(np.minimum.reduceat(doc[rows][owner[by]], heads), np.diff(np.r_[heads, len(by)]))
        hit = np.flatnonzero(least < doc[rows][owner])
        if len(hit):
            new = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)])
            own = rows[owner[hit[new]]]
            yield key[own], start[own] + step[hit[new]], np.diff(np.r_[new, len(hit)])


def shared_ranges(docs: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """``(_key, start, n)``: bytes at which a string starts that also starts in a document with a smaller id."""
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        "_key", F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    sent = docs.sparkSession.sparkContext.broadcast(_frequent(texts, total))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=6)
        for part in slices(batches, size=RUN_BYTES):
            data, offsets = bytes_of(part.column(2))
            found = _all_suffixes(data, offsets, length, sent.value)
            if not found:
                continue
            key, ids = np.asarray(part.column(0)), np.asarray(part.column(1))
            # a run whose words also stand in a smaller document of this slice is settled here
            doc = ids[found["doc"]]
            whole = found["whole"]
            by = np.lexsort((doc, whole))
            heads = np.flatnonzero(np.r_[True, whole[by][1:] != whole[by][:-1]])
            least = np.empty(len(by), doc.dtype)
            least[by] = np.repeat(doc[by][heads], np.diff(np.r_[heads, len(by)]))
            at = (found["start"] - offsets[found["doc"]]).astype(np.int64)
            known = np.flatnonzero(least < doc)
            group = (found["kmer"] % np.uint64(groups)).astype(np.int64)
            group[known] = -1
            rows = np.argsort(group, kind="stable")
            bounds = np.searchsorted(group[rows], np.arange(groups + 1))
            out = []
            for g in range(groups):
                mine = rows[bounds[g] : bounds[g + 1]]
                if len(mine):
                    run = _front_code(data, found, mine, length)
                    mine = run.pop("rows")
                    used, doc_at = np.unique(found["doc"][mine], return_inverse=True)
                    run |= {"keys": key[used], "ids": ids[used], "doc": doc_at.astype(np.int32), "at": at[mine].astype(np.int32), "n": found["n"][mine].astype(np.int32)}
                    out.append((g, pack.compress(pickle.dumps(run, 5))))
            if len(known):
                settled = {"settled": (key[found["doc"][known]], at[known], found["n"][known])}
                out.append((int(whole[0] % np.uint64(groups)), pack.compress(pickle.dumps(settled, 5))))
            yield pa.RecordBatch.from_arrays([pa.array([g for g, _ in out], pa.int64()), pa.array([b for _, b in out], pa.binary())], ["group", "run"])

    def merge(table: pa.Table) -> pa.Table:
        unpack, sorted_runs, found = zstandard.ZstdDecompressor(), [], []
        for packed in table.column("run"):
            run = pickle.loads(unpack.decompress(packed.as_py()))
            if "settled" in run:
                found.append(run["settled"])
            else:
                sorted_runs.append(run | {"key": run["keys"][run["doc"]], "id": run["ids"][run["doc"]]})
        if sorted_runs:
            found += _earlier(sorted_runs, length)
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["_key", "start", "n"])

    dealt = texts.mapInArrow(runs, "group long, run binary")
    return dealt.groupBy("group").applyInArrow(merge, "_key long, start long, n long")


def remove_shared_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """``docs`` without the bytes covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    The text column becomes binary, as a cut can fall inside a character. Adds ``n_bytes``,
    ``n_removed`` and ``n_spans``, the number of separate cuts. Strings never reach over two
    texts and are judged on the input. A null text counts as empty; a document with a null id
    keeps all and takes nothing from others; documents that share an id don't affect each other.
    """
    keyed = docs.withColumn("_key", row_key(id_col, text_col))
    ranges = stored(shared_ranges(keyed, id_col, text_col, length), "shared-strings")
    by_text = ranges.groupBy("_key").agg(F.collect_set(F.struct("start", "n")).alias("_ranges"))
    rest = [c for c in docs.columns if c != text_col]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            data, offsets = bytes_of(part.column(len(rest)))
            ranges = part.column(len(rest) + 1)
            owner = np.repeat(np.arange(part.num_rows), np.asarray(ranges.value_lengths().fill_null(0)))
            start, n = (np.asarray(ranges.flatten().field(i)) for i in (0, 1))
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, offsets[owner] + start, 1)
            np.add.at(change, offsets[owner] + start + n + length - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            fresh = gone & ~np.r_[False, gone[:-1]]
            fresh[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
            removed, spans = (np.diff(np.r_[0, np.cumsum(x)][offsets]) for x in (gone, fresh))
            left = data[~gone].tobytes()
            bounds = offsets - np.r_[0, np.cumsum(gone)][offsets]
            texts = [left[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            columns = [pa.array(texts, pa.binary()), *(pa.array(x.astype(np.int64)) for x in (np.diff(offsets), removed, spans))]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(rest)], *columns], [*rest, text_col, "n_bytes", "n_removed", "n_spans"])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in rest)
    joined = keyed.join(by_text, "_key", "left").select(*rest, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias(text_col), "_ranges")
    return joined.mapInArrow(cut, f"{kinds}`{text_col}` binary, n_bytes long, n_removed long, n_spans long")
