"""Byte-level token ids against the tiktoken library, on rows made up for these tests."""

import random

import numpy as np
import pytest
import tiktoken

from eventlens.llm import byte_bpe, queries

RANDOM = random.Random(5)
TEXTS = [
    None, "", " ", "\n\n  \t", "It's we'll don't I'D", "naïve café 日本語の文章 русский текст", "x" * 5000, "\U0001f600\U0001f600 ok",
    "".join(RANDOM.choice("etaoin shrdlu\n") for _ in range(20000)), "".join(RANDOM.choice("aeéж本 1") for _ in range(3000)), "same", "same", "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    with open(byte_bpe.default_ranks(), "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library, monkeypatch):
    rows = [(i // 2, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = byte_bpe.decode(byte_bpe.encode(docs)).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    assert sorted((r.id, list(r.ids), bytes(r.decoded)) for r in got) == sorted(want)
    assert byte_bpe.encode(docs.limit(0)).count() == 0
    monkeypatch.setattr(byte_bpe, "LONG", 100)
    monkeypatch.setattr(byte_bpe, "LONG_PIECES", 7)
    one = byte_bpe.encode(docs.where("length(text) = 20000"))
    assert list(one.first().ids) == library.encode_ordinary(next(t for t in TEXTS if t and len(t) == 20000))


def test_leftmost_least_pair_merges_first(library):
    with open(byte_bpe.default_ranks(), "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    pieces = ["".join(RANDOM.choice("aenrst") for _ in range(RANDOM.randint(1, 70))) for _ in range(2000)] + ["e", "en" * 20000]
    assert byte_bpe.Merger(ranks).encode([p.encode() for p in pieces]) == [np.array(library.encode_ordinary(p), np.int32).tobytes() for p in pieces]


def test_full_tables_forget_nothing_needed(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "TABLE_PIECES", 3)
    table = byte_bpe.PieceTable({bytes([b]): b for b in range(256)} | {b"ab": 256})
    for pieces in (["ab", "cd", "ef", "gh"], ["ab", "abc", "ij", "kl"], ["cd", "ab", "ij", "ab"]):
        assert [x.tolist() for x in table.encode([pieces, []])] == [np.frombuffer(b"".join(table.merger.encode([p.encode() for p in pieces])), np.int32).tolist(), []]
    assert [np.frombuffer(table[p], np.int32).tolist() for p in ("ab", "cd")] == [[256], [99, 100]]


def test_digests_of_the_document_job(spark, library, sf_small):
    from hashlib import sha256

    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in queries.byte_token_round_trip(spark, sf_small).collect()}
    ids = {i: library.encode_ordinary(t) for i, t in docs.items()}
    assert got == {i: (len(ids[i]), sha256(",".join(map(str, ids[i])).encode()).hexdigest(), sha256(t.encode()).hexdigest()) for i, t in docs.items()}
