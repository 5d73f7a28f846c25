"""Merkle manifests against trees built in plain Python, on rows made up for these tests."""

from hashlib import sha256

import pytest

from eventlens.llm import merkle, queries

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and for every leaf the siblings of its path in order."""
    paths, at, proofs = [[i] for i in range(len(nodes))], nodes, [[] for _ in nodes]
    while len(at) > 1:
        for i, path in enumerate(paths):
            p = path[-1]
            proofs[i] += [at[x] for x in range(p - p % 3, min(p - p % 3 + 3, len(at))) if x != p]
            path.append(p // 3)
        at = [digest(*at[i : i + 3]) for i in range(0, len(at), 3)]
    return at[0], proofs


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r[1] is not None, (r[1] or "").encode()), []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5])))
    trees = {g: tree([leaf(r[:5]) for r in groups[g]]) for g in sorted(groups)}
    root, tops = tree([trees[g][0] for g in trees])
    for top, (g, (subroot, proofs)) in zip(tops, trees.items()):
        for r, proof in zip(groups[g], proofs):
            yield r[0] if r[0] is not None else -1, leaf(r[:5]), subroot, root, digest(*proof, *top), r[5] == r[4]


def made_up_rows():
    rows = [(i, "big", "en", i, f"text {i}\n") for i in range(100)] + [(200 + i, f"s{i:02}", None, 1, "é\n") for i in range(11)]
    rows += [(300, None, None, None, None), (301, None, "de", 2, ""), (302, "", "de", 2, "x"), (None, "big", "en", 0, "no id"), (7, "big", "en", 7, "text 7\n")]
    return [(*r, r[4].replace("\n", "") if r[4] and r[0] and r[0] % 2 else r[4]) for r in rows]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received_text string").withColumn("tree", merkle.F.lit(0))
    found = queries.manifest_proofs(docs.repartition(5)).collect()
    got = [(r.doc_id if r.doc_id is not None else -1, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found]
    assert sorted(got) == sorted(expected(rows))
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_small_and_empty_tables(spark):
    kinds = "doc_id long, source string, lang string, n_chars long, text string, received_text string"
    one = [(1, "a", "en", 1, "x", "x")]
    docs = spark.createDataFrame(one, kinds)
    row = queries.manifest_proofs(docs).first()
    assert row.root == row.leaf == row.folded_root == leaf(one[0][:5]) and row.proof_sha256 == digest()
    assert merkle.prove(docs.limit(0), FIELDS).count() == 0
