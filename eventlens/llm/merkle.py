"""Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it belongs to it.

Rows are leaves of one tree per group, and the roots of these trees are leaves of a
tree above them. Proofs are made a block of leaves at a time: a block needs only the
nodes that it can't derive from its own leaves, fetches each of them once, derives
the interior that its leaves share, and expands single proofs from that.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.runtime import cut_lineage, stored

#: Neighbouring nodes that become one node of the next level.
ARITY = 3

#: Levels inside a block of leaves; a block holds ARITY ** BLOCK_LEVELS leaves at most.
BLOCK_LEVELS = 8

#: The tree whose leaves are the roots of the others; their names are empty or start with "=".
TOP = "^"

PROOF = "array<struct<before:string,after:string>>"
SIDES = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*fields: Column) -> Column:
    """Lowercase hex SHA-256 of a row: each field as ``byte count:value``, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""
    return F.aggregate(proof, leaf, lambda digest, side: F.sha2(F.concat(side["before"], digest, side["after"]), 256))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``place``, from 0 within their tree by ``order``, and ``size``, the tree's number of leaves.

    Rows are sorted by range, so a large tree lies in many partitions; only one row a
    tree and partition is needed to number them.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    kept = stored(ranged.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "leaves")
    parts = kept.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    shift = (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")
    parts = parts.select("tree", "part", shift, F.sum("n").over(tree).alias("size"))
    return kept.join(parts, ["tree", "part"]).select(*rows.columns, (F.col("row") + F.col("shift")).alias("place"), "size")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """``(tree, level, place, size, digest)`` of all nodes, one table a level; ``size`` counts the level's nodes in the tree."""
    levels = [leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        above = levels[-1].where("size > 1").groupBy("tree", F.expr(f"place div {ARITY}").alias("place"), F.ceil(F.col("size") / ARITY).alias("size"))
        nodes = above.agg(F.sha2(F.array_join(run, ""), 256).alias("digest"))
        levels.append(cut_lineage(nodes.select("tree", F.lit(len(levels)).alias("level"), "place", "size", "digest")))
        largest = -(-largest // ARITY)
    return levels


def _union(tables: list[DataFrame]) -> DataFrame:
    whole = tables[0]
    for t in tables[1:]:
        whole = whole.unionByName(t)
    return whole


def _missing(place: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Level by level, the fewest nodes from which, with the leaves at ``place``, all proofs of these leaves follow."""
    level = 0
    while size > 1:
        above = np.unique(place // ARITY)
        run = (above[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield level, np.setdiff1d(run[run < size], place)
        place, size, level = above, -(-size // ARITY), level + 1


def _needs(block: pd.DataFrame) -> pd.DataFrame:
    """The nodes that a block of leaves has to fetch, in its own tree and in the one above."""
    tree, number, size, top_place, top_size = block.iloc[0][["tree", "block", "size", "top_place", "top_size"]]
    wanted = [(tree, number, name, level, p) for name, places, n in ((tree, block["place"].to_numpy(), size), (TOP, np.array([top_place]), top_size)) for level, of in _missing(places, n) for p in of]
    return pd.DataFrame(wanted, columns=["tree", "block", "of", "level", "place"])


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Every leaf's proof, and the roots that its block derives."""
    nodes: dict[tuple, dict[int, str]] = {}
    for of, level, place, digest in zip(*(fetched.column(c).to_pylist() for c in ("of", "level", "place", "digest"))):
        nodes.setdefault((of, level), {})[place] = digest
    first = {c: leaves.column(c)[0].as_py() for c in ("tree", "size", "top_place", "top_size")}
    place = leaves.column("place").to_numpy()
    known = dict(zip(place.tolist(), leaves.column("digest").to_pylist()))
    before, after, steps, roots = [], [], [], []
    for tree, size in ((first["tree"], first["size"]), (TOP, first["top_size"])):
        level = 0
        while size > 1:
            whole, above = known | nodes.get((tree, level), {}), {}
            own = np.array(sorted(known))
            steps.append(len(before) + np.searchsorted(own, place))
            for p in own.tolist():
                run = [whole[x] for x in range(p - p % ARITY, min(p - p % ARITY + ARITY, size))]
                before.append("".join(run[: p % ARITY]))
                after.append("".join(run[p % ARITY + 1 :]))
                if p // ARITY not in above:
                    above[p // ARITY] = sha256("".join(run).encode()).hexdigest()
            known, place, size, level = above, place // ARITY, -(-size // ARITY), level + 1
        (root,) = known.values()
        roots.append(pa.array([root] * leaves.num_rows))
        place, known = np.full(leaves.num_rows, first["top_place"]), {first["top_place"]: root}
    order = pa.array(np.stack(steps, 1).ravel() if steps else np.zeros(0, np.int64))
    sides = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(order) for x in (before, after)], fields=list(SIDES))
    proof = pa.ListArray.from_arrays(pa.array(np.arange(leaves.num_rows + 1, dtype=np.int32) * len(steps)), sides)
    return pa.table([leaves.column("id"), leaves.column("digest"), leaves.column("received"), *roots, proof], ["id", "leaf", "received", "subroot", "root", "proof"])


def prove(docs: DataFrame, fields: list[str], id_col: str = "doc_id", group_col: str = "source", received: dict[str, str] | None = None) -> DataFrame:
    """``(id, leaf, received, subroot, root, proof)``: every row's digest, its group's root, the root of all, and its proof.

    A leaf is the digest of ``fields``. Leaves are ordered by id within a group (null
    first; equal ids by digest), groups by their UTF-8 bytes (null first), and
    ``ARITY`` neighbours become a node until one is left. ``proof`` has the siblings before and
    after the row's own node on every level; ``fold`` computes the root from it.

    ``received`` names, for some fields, the column with the value as it arrived
    elsewhere; the column ``received`` is the digest of the row with these values, and
    ``fold(received, proof)`` equals ``root`` only if they are unchanged. Repeated rows are
    leaves of their own. An empty table has no leaves and gives no rows.
    """
    came = received or {}
    group = F.col(f"`{group_col}`").cast("string")
    leaves = docs.select(
        F.when(group.isNull(), "").otherwise(F.concat(F.lit("="), group)).alias("tree"), F.col(f"`{id_col}`").alias("id"),
        row_digest(*[F.col(f"`{c}`") for c in fields]).alias("digest"), row_digest(*[F.col(f"`{came.get(c, c)}`") for c in fields]).alias("received"),
    )
    leaves = cut_lineage(_placed(leaves, "id", "digest"))
    levels = _levels(leaves)
    roots = _union(levels).where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("of"), "digest")
    roots = cut_lineage(_placed(roots, "of"))
    nodes = _union([*levels, *_levels(roots)])
    tops = roots.select(F.col("of").alias("tree"), F.col("place").alias("top_place"), F.col("size").alias("top_size"))
    blocks = leaves.join(tops, "tree").withColumn("block", F.expr(f"place div {ARITY**BLOCK_LEVELS}"))
    needs = blocks.select("tree", "block", "place", "size", "top_place", "top_size").groupBy("tree", "block").applyInPandas(_needs, "tree string, block long, of string, level int, place long")
    named = nodes.select(F.col("tree").alias("of"), "level", "place", "digest")
    fetched = needs.join(named, ["of", "level", "place"])
    kind = docs.schema[id_col].dataType.simpleString()
    return blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block")).applyInArrow(
        _expand, f"id {kind}, leaf string, received string, subroot string, root string, proof {PROOF}"
    )
