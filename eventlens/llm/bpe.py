"""Byte-pair encoding and decoding of whole texts through a table of distinct words.

White space never becomes part of a token of the vocabularies meant here, so a
text's ids are its words' ids in a row. Words are split and counted by Spark, the
frequent ones are encoded once each, and every text takes its ids from that table
by word position; the rare rest is encoded where it stands.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlens.llm.text import slices

#: Most entries of a table of words that a task holds at a time.
TABLE_WORDS = 1 << 18
#: Most pieces of words, without case and punctuation, whose ids a task remembers.
TABLE_PIECES = 1 << 20

#: ASCII without "<", which begins special tokens, and the letters of Latin-1 and Latin Extended-A whose small form is one letter.
_PLAIN = re.compile("[!-;=-~À-ÖØ-öø-įı-ſ]+")


def default_tokenizer() -> str:
    """Path of the word-end vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_spec(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordEncoder:
    """Encodes single words with a ``tokenizers`` specification and remembers them.

    Plain Latin words go straight to the merge table after the specification's own
    lower-casing and split pattern; every other word takes the library's full path.
    """

    def __init__(self, spec: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        rules = json.loads(spec)
        steps = [x["type"] for x in (rules["normalizer"] or {}).get("normalizers", [])]
        splits = [x for x in (rules["pre_tokenizer"] or {}).get("pretokenizers", []) if x["type"] == "Split"]
        self.split = regex.compile(splits[0]["pattern"]["Regex"]) if steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 1 else None
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}

    def encode(self, word: bytes) -> list[int]:
        return np.frombuffer(self.packed(word), "<u4").tolist()

    def packed(self, word: bytes) -> bytes:
        """The ids of a word as little-endian unsigned 32-bit numbers."""
        text = word.decode("utf-8", "replace")
        if self.split is None or not _PLAIN.fullmatch(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        out = b""
        for piece in self.split.findall(text.lower()):
            ids = self.pieces.get(piece)
            if ids is None:
                seen = piece if piece.isascii() else "".join([self.letters[b] for b in piece.encode()])
                ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(seen)])
                if len(self.pieces) >= TABLE_PIECES:
                    self.pieces.clear()
                self.pieces[piece] = ids
            out += ids
        return out


@lru_cache(maxsize=2)
def shared_encoder(spec: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(spec)


class WordTable(dict):
    """Word to value; a missing word is made by ``make`` and kept until the table is full."""

    def __init__(self, make, known: dict | None = None) -> None:
        super().__init__(known or {})
        self.make, self.known = make, known or {}

    def __missing__(self, word: bytes):
        value = self.make(word)
        if len(self) >= len(self.known) + TABLE_WORDS:
            self.clear()
            self.update(self.known)
        self[word] = value
        return value


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = TABLE_WORDS) -> DataFrame:
    """``(word)``: the words that occur most often in all texts, ``most`` of them at most.

    Words that tie with the first one left out are left out too.
    """
    words = docs.select(F.explode(F.split(text_col, r"[ \t-\r]+")).alias("word")).where("word <> ''").groupBy("word").count().where("count > 1").persist()
    steps = words.groupBy("count").agg(F.count("*").alias("n")).orderBy(F.desc("count")).limit(most).collect()
    total, least = 0, None
    for r in steps:
        total += r.n
        if total > most:
            break
        least = r["count"]
    found = words.where(F.col("count") >= least) if least is not None else words.limit(0)
    return found.select("word")


def encode_decode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text", most: int = TABLE_WORDS) -> DataFrame:
    """``(id, n_tokens, ids, decoded)`` for every row: token ids joined by spaces, and the text they decode to.

    The same ids as ``encode(text, add_special_tokens=False)`` gives without
    truncation or padding, and the same text as ``decode(ids,
    skip_special_tokens=False)`` of a vocabulary without a decoder. A null text
    counts as empty and gives two empty strings.
    """
    spec = read_spec(tokenizer or default_tokenizer())
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(spec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value)
        for batch in batches:
            ids = [encoder.encode(w.as_py().encode()) for w in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))], ["word", "ids"])

    words = frequent_words(docs, text_col, most)
    table = words.mapInArrow(encode, "word string, ids array<int>").toArrow()
    known = context.broadcast((table.column("word").to_pylist(), table.column("ids").to_pylist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value)
        size = encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        pieces = [encoder.tokenizer.id_to_token(i) or "" for i in range(size)]
        entry = lambda ids: (len(ids), " ".join(map(str, ids)), " ".join([pieces[i] for i in ids]))
        found = WordTable(lambda w: entry(encoder.encode(w)), {w.encode(): entry(i) for w, i in zip(*known.value)})
        for part in slices(batches):
            rows = []
            for text in part.column(1):
                words = [found[w] for w in (text.as_py() or b"").split()]
                ids, decoded = (" ".join([w[i] for w in words if w[0]]) for i in (1, 2))
                rows.append((sum([w[0] for w in words]), ids, decoded))
            n, ids, decoded = zip(*rows)
            columns = [part.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(run, f"id {kind}, n_tokens long, ids string, decoded string")


@lru_cache(maxsize=2)
def token_bytes(encoder: WordEncoder) -> WordTable:
    """Word to its ids as little-endian unsigned 32-bit numbers."""
    return WordTable(encoder.packed)
