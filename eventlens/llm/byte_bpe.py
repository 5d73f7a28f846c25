"""Byte-level byte-pair encoding of whole texts by a file of ranks, and decoding.

A text is cut into pieces by a split pattern. Inside a piece the pair of
neighbouring tokens with the least rank merges first, the leftmost of equal ones. A
segment tree over the piece's byte positions holds that minimum at its root, so a
merge costs three point updates of logarithmic length, however long the piece is.
Pieces of like length merge side by side, with a tree each.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import slices

#: The split pattern of the public vocabularies that come as rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most pieces in each of the two tables in which a task remembers ids.
TABLE_PIECES = 1 << 18

#: A text of this many characters is worked off in blocks of so many pieces.
LONG, LONG_PIECES = 1 << 23, 1 << 20

#: Pieces of more bytes merge on their own.
ALONE = 512

#: Greater than the rank of every pair, with any position behind it.
NO_PAIR = 1 << 62


def default_ranks() -> str:
    """Path of the multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def merge_alone(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one long piece, its tree in plain numbers: NumPy gains nothing on a single row."""
    n = len(piece)
    size = 1 << (n - 1).bit_length()
    nothing = len(ranks) * 2 * size
    end, before = array("q", range(1, n + 1)), array("q", range(-1, n))
    # Position i below the leaves: rank of the pair that starts at byte i, then i itself, as one number.
    tree = array("q", [nothing]) * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])

    find = ranks.get
    while tree[1] < nothing:
        i = tree[1] & (size - 1)
        gone = end[i]
        upto = end[i] = end[gone]
        before[upto] = i
        # The token that merged into i begins no pair now; those of i and of the token before it have changed.
        changed = [(gone, None), (i, find(piece[i : end[upto]]) if upto < n else None)]
        if i:
            changed.append((before[i], find(piece[before[i] : upto])))
        for at, rank in changed:
            value = nothing if rank is None else rank * size + at
            at += size
            while tree[at] != value:
                tree[at] = value
                if at == 1:
                    break
                other = tree[at ^ 1]
                if other < value:
                    value = other
                at >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


class Merger:
    """Merges the pairs of many pieces side by side, one merge of each at a time."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.ids = ranks, max(ranks.values()) + 2
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.ids + right + 1] = rank
        self.pairs = np.array(sorted(pairs))
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()])

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece, as 32-bit numbers in a row."""
        found = [np.int32(self.ranks[p]).tobytes() if p in self.ranks else np.array(merge_alone(p, self.ranks), np.int32).tobytes() if len(p) > ALONE else None for p in pieces]
        widths: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if found[i] is None:
                widths.setdefault((len(piece) - 1).bit_length(), []).append(i)
        for bits, at in widths.items():
            for i, ids in zip(at, self._merge([pieces[i] for i in at], bits)):
                found[i] = ids
        return found

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
        """Rank of each pair of ids, then its position, as one number; ``NO_PAIR`` where the two don't merge (-1: no token)."""
        pair = left * self.ids + right + 1
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, (self.merged[place] << bits) + at, NO_PAIR)

    def _merge(self, pieces: list[bytes], bits: int) -> list[bytes]:
        """The ids of pieces of at most ``2**bits`` bytes, each with a segment tree in a row of its own."""
        rows, size = len(pieces), 1 << bits
        length = np.array(list(map(len, pieces)))
        token = np.full((rows, size + 1), -1)
        token[np.arange(size + 1) < length[:, None]] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(size + 1) + 1, size), (rows, 1))
        before = np.tile(np.maximum(np.arange(size + 1) - 1, 0), (rows, 1))
        tree = np.full((rows, 2 * size), NO_PAIR)
        tree[:, size:] = self._keys(token[:, :-1], token[:, 1:], np.arange(size), bits)
        for level in range(bits - 1, -1, -1):
            below = tree[:, 2 << level : 4 << level]
            tree[:, 1 << level : 2 << level] = np.minimum(below[:, ::2], below[:, 1::2])
        token, after, before, tree = (x.ravel() for x in (token, after, before, tree))
        row = np.arange(rows)
        while True:
            least = tree[row * 2 * size + 1]
            row, least = row[least < NO_PAIR], least[least < NO_PAIR]
            if not len(row):
                break
            own, leaf = row * (size + 1), row * 2 * size
            i = least & (size - 1)
            gone = after[own + i]
            following = after[own + gone]
            previous = before[own + i]
            token[own + i] = least >> bits
            token[own + gone] = -1
            after[own + i] = following
            before[own + following] = i
            # Three leaves change: those of the token before, of the merged one (which may be the first), and of the one that is gone.
            changed = np.stack([previous, i, gone]) + size
            tree[leaf + changed[0]] = self._keys(token[own + previous], token[own + i], previous, bits)
            tree[leaf + changed[1]] = self._keys(token[own + i], token[own + following], i, bits)
            tree[leaf + changed[2]] = NO_PAIR
            for _ in range(bits):
                below = leaf + (changed & -2)
                changed >>= 1
                tree[leaf + changed] = np.minimum(tree[below], tree[below + 1])
        token = token.reshape(rows, size + 1)
        live = token >= 0
        ids, ends = token[live].astype(np.int32).tobytes(), np.cumsum(4 * live.sum(1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]


class PieceTable(dict):
    """Piece to ids; pieces are encoded once, and forgotten once a whole table has filled without them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.merger, self.older = Merger(ranks), {}

    def learn(self, pieces: Iterable[str]) -> None:
        """Make sure that the table has all ``pieces``."""
        if len(self) >= TABLE_PIECES:
            self.older = dict(self)
            self.clear()
        new = set(pieces).difference(self)
        known = new.intersection(self.older)
        self.update((p, self.older[p]) for p in known)
        new = list(new - known)
        self.update(zip(new, self.merger.encode([p.encode() for p in new])))

    def encode(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of texts given as lists of pieces."""
        self.learn(chain.from_iterable(texts))
        return [np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32) for pieces in texts]


def encode(docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``(id, ids)``: the token ids of every row's whole text, without special tokens.

    ``ranks`` is the path of a rank file, one base64 token and its rank a line; every
    single byte must have a rank. A null or empty text has no ids. Rows stay as many
    as they are, repeated ones included.
    """
    with open(ranks or default_ranks(), "rb") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, table = regex.compile(pattern), PieceTable(parse_ranks(sent.value))
        for part in slices(batches):
            texts = [text or "" for text in part.column(1).cast(pa.string()).to_pylist()]
            if part.num_rows > 1 or len(texts[0]) < LONG:
                found = table.encode([split.findall(text) for text in texts])
            else:
                blocks = batched((m[0] for m in split.finditer(texts[0])), LONG_PIECES)
                found = [np.concatenate([table.encode([block])[0] for block in blocks])]
            starts = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(starts), pa.array(np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["id", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(run, f"id {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its column ``ids`` stands for. Other columns pass through.

    An id without a token is an error; null ids stay null.
    """
    with open(ranks or default_ranks(), "rb") as f:
        sent = encoded.sparkSession.sparkContext.broadcast(f.read())
    names = [c for c in encoded.columns if c != "decoded"]
    at = names.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(sent.value).items()}
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                texts = [None if ids.as_py() is None else b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*names, "decoded"])

    kinds = ", ".join(f"`{c}` {encoded.schema[c].dataType.simpleString()}" for c in names)
    return encoded.select(*[F.col(f"`{c}`") for c in names]).mapInArrow(run, f"{kinds}, decoded binary")
