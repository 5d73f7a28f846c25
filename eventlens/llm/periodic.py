"""Periodic runs of words: stretches that repeat one block at least three times in a row.

Every run contains a Lyndon word of its period's length that is the longest one at
its start, for the given order of words or for the reverse order. So two
candidates a position suffice, each extended to both sides as far as the text keeps
the period. How far is answered in constant time by suffix trees of the text and of
its reversal: the common prefix of two suffixes ends where their leaves' paths part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.text import slices, window_hashes, words_of

#: A run has this many words at least, and this many times its period.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: Each run of this many words inside a periodic run occurs again in it, one period before or after.
PROBE = 8

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class SuffixTree:
    """Suffix tree of a sequence of positive numbers, built left to right in linear time.

    ``leaf_at`` holds each suffix's place in the order of leaves, in which an edge's
    first number decides, and ``shared`` the length of the common prefix of every leaf
    and the one before it. A suffix that is a prefix of another comes first.
    """

    def __init__(self, text: list[int]) -> None:
        self.n, self.letters = len(text) + 1, max(text) + 1
        self._build([*text, 0])
        self.leaf_at, self.shared = self.tour()

    def _build(self, text: list[int]) -> None:
        """Ukkonen's algorithm: one phase a number, with an active point and suffix links."""
        n, letters = self.n, self.letters
        child: dict[int, int] = {}
        start, end, link = [0], [0], [0]
        node = edge = length = pending = 0
        for i, letter in enumerate(text):
            pending += 1
            inner = 0
            while pending:
                if not length:
                    edge = i
                key = node * letters + text[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(start)
                    start.append(i), end.append(n), link.append(0)
                    if inner:
                        link[inner] = node
                    inner = 0
                else:
                    size = (end[below] if end[below] <= i else i + 1) - start[below]
                    if length >= size:
                        edge, length, node = edge + size, length - size, below
                        continue
                    at = start[below] + length
                    if text[at] == letter:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(start)
                    start.append(start[below]), end.append(at), link.append(0)
                    child[key] = split
                    start[below] = at
                    child[split * letters + text[at]] = below
                    child[split * letters + letter] = split + 1
                    start.append(i), end.append(n), link.append(0)
                    if inner:
                        link[inner] = split
                    inner = split
                pending -= 1
                if not node and length:
                    length -= 1
                    edge = i - pending + 1
                elif node:
                    node = link[node]
        self.keys = np.fromiter(child, np.int64, len(child))
        self.below = np.fromiter(child.values(), np.int64, len(child))
        self.size = np.array(end) - np.array(start)

    def tour(self, turned: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Walk the tree depth first and note the shallowest node between two leaves.

        ``turned`` reverses the order of numbers, but a prefix still comes first.
        """
        node, letter = np.divmod(self.keys, self.letters)
        order = np.lexsort((np.where(letter > 0, self.letters - letter, 0) if turned else letter, node))
        first = np.searchsorted(node[order], np.arange(len(self.size) + 1)).tolist()
        below, size = self.below[order].tolist(), self.size.tolist()
        leaves, shared, parted = [], [], 0
        stack = [(0, 0, 0)]
        while stack:
            node, above, depth = stack.pop()
            if above < parted:
                parted = above
            children = below[first[node] : first[node + 1]]
            if children:
                stack += [(x, depth, depth + size[x]) for x in reversed(children)]
            else:
                leaves.append(self.n - depth)
                shared.append(parted)
                parted = depth
        leaf_at = np.empty(self.n, np.int64)
        leaf_at[leaves] = np.arange(self.n)
        return leaf_at, np.array(shared)

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The length of the common prefix of suffixes ``a`` and ``b``, pair by pair; no pair has equal members.

        It is the depth of their lowest common ancestor, the least value of ``shared``
        between the two leaves, taken from two overlapping spans of a power of two.
        Questions of one span length are answered together, so that one level of
        the table of minima is held at a time.
        """
        x, y = self.leaf_at[a], self.leaf_at[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out, least = np.zeros(len(low), np.int64), self.shared
        for k in range(int(level.max(initial=-1)) + 1):
            if k:
                half = 1 << (k - 1)
                least = np.minimum(least[:-half], least[half:])
            of = np.flatnonzero(level == k)
            out[of] = np.minimum(least[low[of]], least[high[of] - (1 << k)])
        return out


def _longest_lyndon(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at every position: the distance to the next smaller suffix."""
    length, open_at = np.empty(len(rank), np.int64), []
    for i, r in enumerate(rank.tolist()):
        while open_at and open_at[-1][1] > r:
            at = open_at.pop()[0]
            length[at] = i - at
        open_at.append((i, r))
    for at, _ in open_at:
        length[at] = len(rank) - at
    return length


def runs_in(letters: np.ndarray, least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> np.ndarray:
    """Start, length and smallest period of every maximal run in a sequence of positive numbers, by start, then period."""
    n = len(letters)
    if n < least:
        return np.zeros((0, 3), np.int64)
    tree = SuffixTree(letters.tolist())
    period = np.r_[_longest_lyndon(tree.leaf_at[:n]), _longest_lyndon(tree.tour(turned=True)[0][:n])]
    at = np.tile(np.arange(n), 2)
    inside = at + period < n
    at, period = at[inside], period[inside]
    after = tree.common_prefix(at, at + period)
    del tree
    tree = SuffixTree(letters[::-1].tolist())
    before = tree.common_prefix(n - at, n - at - period)
    found = np.c_[at - before, before + period + after, period]
    found = found[(found[:, 1] >= least) & (found[:, 1] >= periods * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repeating_stretches(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the stretches that can hold runs, over the words of all texts in a row.

    Every word of a run lies in a run of ``PROBE`` words that occurs again in the same
    run, so text outside such repeats needs no tree. What is left falls into
    stretches, and a repeat must lie in its own stretch to count the next time.
    """
    probe = window_hashes(hashes, PROBE)
    at = np.flatnonzero(doc[: len(probe)] == doc[PROBE - 1 :]) if len(probe) else np.zeros(0, np.int64)
    stretch, again = doc, np.zeros(len(at), bool)
    while len(at) and not again.all():
        order = at[np.lexsort((probe[at], stretch[at]))]
        twin = (probe[order[1:]] == probe[order[:-1]]) & (stretch[order[1:]] == stretch[order[:-1]])
        again = np.r_[twin, False] | np.r_[False, twin]
        at = np.sort(order[again])
        change = np.zeros(len(doc) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + PROBE, -1)
        covered = np.cumsum(change)[:-1] > 0
        begins = covered & np.r_[True, ~covered[:-1] | (doc[1:] != doc[:-1])]
        stretch = np.cumsum(begins) * covered
    if not len(at):
        return at, at
    start, size = np.flatnonzero(begins), np.bincount(stretch)[1:]
    long = size >= LEAST_WORDS
    return start[long], (start + size)[long]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, runs, collapsed)`` for every row: its periodic runs of words, and the text with one period of each.

    A run is a stretch of ``LEAST_WORDS`` words or more that has its smallest period
    ``LEAST_PERIODS`` times at least and that no neighbouring word extends. ``runs`` lists start,
    length and period by start, then period. ``collapsed`` joins by single spaces the
    words that no run contains after its first period. A null or blank text has no
    words and no runs. Repeated rows are judged one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = words_of(part.column(1))
            start, end = _repeating_stretches(words.hashes(), words.doc)
            owner = words.doc[start]
            found, gone = [[] for _ in range(part.num_rows)], {}
            texts = [(text or b"").split() for text in part.column(1).to_pylist()]
            for row, a, b in zip(owner.tolist(), (start - words.first[owner]).tolist(), (end - words.first[owner]).tolist()):
                numbers: dict[bytes, int] = {}
                letters = np.array([numbers.setdefault(w, len(numbers) + 1) for w in texts[row][a:b]])
                for at, length, period in (runs_in(letters) + [a, 0, 0]).tolist():
                    found[row].append({"start": at, "length": length, "period": period})
                    gone.setdefault(row, np.zeros(len(texts[row]), bool))[at + period : at + length] = True
            n_words = list(map(len, texts))
            for row, drop in gone.items():
                texts[row] = [w for w, dropped in zip(texts[row], drop.tolist()) if not dropped]
            columns = [pa.array(n_words, pa.int64()), pa.array(found, RUNS), pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
