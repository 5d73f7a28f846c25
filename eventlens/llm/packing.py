"""Pack documents into training sequences along a space-filling curve.

Each document's tokens are projected to a few dimensions, and its place on a
Hilbert curve through them is its sort key, so documents with like words follow
each other. The sorted documents form one stream that is cut every
``length`` tokens: only the last sequence is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.bpe import default_tokenizer, read_spec, shared_encoder, token_bytes
from eventlens.llm.text import slices
from eventlens.runtime import stored

DIMENSIONS, BITS = 4, 12


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of integer points (rows, ``bits`` bits a coordinate) on the Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    n, q = len(x), 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            turn = (x[i] & q) > 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turn, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        flip ^= np.where((x[n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def tokenized(docs: DataFrame, tokenizer: str | None, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """``(row, id, key, n, ids)`` of every document, ``ids`` packed as 16- or 32-bit numbers."""
    sent = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer or default_tokenizer()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value)
        known = token_bytes(encoder)
        size = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        axes = np.random.default_rng(5).standard_normal((max(size, end_id + 1), DIMENSIONS)).astype(np.float32)
        end, kind = np.array([end_id], "<u4").tobytes(), "<u2" if size <= 1 << 16 else "<u4"
        for batch in slices(batches):
            packed, lengths, places = [], [], np.zeros((batch.num_rows, DIMENSIONS))
            for i, text in enumerate(batch.column(2)):
                ids = np.frombuffer(b"".join([known[w] for w in (text.as_py() or b"").split()]) + end, "<u4")
                packed.append(ids.astype(kind).tobytes())
                lengths.append(len(ids))
                places[i] = np.add.reduceat(axes[ids], [0])[0] / len(ids)
            grid = ((np.arctan(places * 8) / np.pi + 0.5) * (1 << BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(hilbert_key(grid)), pa.array(lengths, pa.int64()), pa.array(packed, pa.binary())],
                ["row", "id", "key", "n", "ids"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"row long, id {docs.schema[id_col].dataType.simpleString()}, key long, n long, ids binary")


def _places(rows: DataFrame) -> DataFrame:
    """``(row, begin)``: tokens before each row in the order of the curve."""
    ranged = rows.select("key", "row", "n").repartitionByRange("key", "row")
    ranged = stored(ranged.withColumn("part", F.spark_partition_id()), "curve")
    before, offsets = 0, []
    for part, n in sorted(ranged.groupBy("part").agg(F.sum("n")).collect()):
        offsets.append((part, before))
        before += n
    starts = F.broadcast(rows.sparkSession.createDataFrame(offsets, "part int, before long"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1))
    return ranged.withColumn("within", F.coalesce(within, F.lit(0))).join(starts, "part").select("row", (F.col("before") + F.col("within")).alias("begin"))


def pack(
    docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens.

    A document's tokens are those of its text and then ``end_id``; a null or empty
    text has ``end_id`` alone. Returns a row per piece: ``id, start`` (tokens of the
    document before it), ``length, doc_tokens, sequence_id, offset`` and ``ids`` as
    little-endian unsigned 32-bit numbers. Equal rows are separate documents. The
    order of the output rows is free; no documents give no pieces.
    """
    rows = stored(tokenized(docs, tokenizer, id_col, text_col, end_id), "tokens")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids"):
            n, begin = (np.asarray(part.column(i)) for i in (1, 2))
            first, last = begin // length, (begin + n - 1) // length
            row = np.repeat(np.arange(len(n)), last - first + 1)
            sequence = first[row] + np.arange(len(row)) - np.searchsorted(row, row)
            start = np.maximum(sequence * length - begin[row], 0)
            size = np.minimum((sequence + 1) * length - begin[row], n[row]) - start
            packed = part.column(3).to_pylist()
            kinds = ["<u2" if len(x) == 2 * k else "<u4" for x, k in zip(packed, n.tolist())]
            ids = [np.frombuffer(packed[r], kinds[r])[a : a + k].astype("<u4").tobytes() for r, a, k in zip(row.tolist(), start.tolist(), size.tolist())]
            numbers = [pa.array(x, pa.int64()) for x in (start, size, n[row], sequence, (begin[row] + start) % length)]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *numbers, pa.array(ids, pa.binary())], names)

    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    placed = rows.join(_places(rows), "row").select("id", "n", "begin", "ids")
    return placed.mapInArrow(cut, f"id {docs.schema[id_col].dataType.simpleString()}, {', '.join(f'`{x}` long' for x in names[1:6])}, ids binary")
