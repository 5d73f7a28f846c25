"""Periodic runs of words against a search over all periods, on rows made up for these tests."""

import random
from hashlib import sha256

import numpy as np

from eventlens.llm import periodic, queries

RANDOM = random.Random(11)


def all_runs(w, least=24, periods=3):
    """Every maximal stretch with a period, found period by period, without those that have a smaller period."""
    found = set()
    for p in range(1, len(w) // periods + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            if j > i and j - i + p >= max(least, periods * p):
                found.add((i, j - i + p, p))
            i = j + 1
    smaller = lambda a, n, p: any(w[a : a + n - q] == w[a + q : a + n] for q in range(1, p))
    return sorted((r for r in found if not smaller(*r)), key=lambda r: (r[0], r[2]))


def periodic_text(n):
    block = [RANDOM.choice("ab c dd é".split()) for _ in range(RANDOM.randint(1, 12))]
    middle = (block * (n // len(block) + 1))[:n]
    return [f"w{RANDOM.randint(0, 9)}" for _ in range(20)] + middle + [f"w{RANDOM.randint(0, 9)}" for _ in range(20)]


def test_runs_of_short_sequences_equal_all_periods():
    for _ in range(1500):
        w = [RANDOM.randint(1, RANDOM.randint(1, 4)) for _ in range(RANDOM.randint(0, 50))]
        w += w[-RANDOM.randint(1, 9) :] * RANDOM.randint(0, 6)
        for least in (2, 24):
            assert [tuple(r) for r in periodic.runs_in(np.array(w, int), least).tolist()] == all_runs(w, least)


def test_documents_collapse_to_one_period(spark):
    texts = [None, "", " \n", "a " * 23, "a " * 24, "\ta\nb " * 300, " ".join(f"x{i}" for i in range(3000))]
    texts += [" ".join(periodic_text(RANDOM.randint(5, 90)) + periodic_text(RANDOM.randint(20, 400))) for _ in range(60)]
    texts += [" ".join([str(i % 700) for i in range(2500)])] * 2
    docs = spark.createDataFrame([(i % 50, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    want, digests = [], []
    for i, t in enumerate(texts):
        w = (t or "").split()
        runs = all_runs(w)
        gone = {x for a, n, p in runs for x in range(a + p, a + n)}
        want.append((i % 50, len(w), runs, " ".join(x for j, x in enumerate(w) if j not in gone)))
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else None
        lines = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        digests.append((i % 50, len(runs), *top, sha256(lines.encode()).hexdigest(), sha256(want[-1][3].encode()).hexdigest()))
    got = [(r.id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic.collapse_runs(docs).collect()]
    assert sorted(got) == sorted(want) and sum(bool(r[2]) for r in want) > 50
    assert sorted(map(str, map(tuple, queries.periodic_runs(docs).collect()))) == sorted(map(str, digests))
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_texts_whose_repeats_lie_apart_have_no_runs(spark):
    line = " ".join(f"y{i}" for i in range(9))
    for text in (line, line + " z " + line, line + " " + line):
        row = periodic.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert row.runs == [] and row.collapsed == text
