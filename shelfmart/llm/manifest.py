"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each row.

Every node of the tree is labelled with the interval of leaf ranks that it covers.
An interval lies within those of the node's ancestors, so ancestors are found by a join on
containment, for some levels at a time: nodes are bucketed by the ancestor at the
top of these levels.  What remains of a parent's interval without the node's own
one is the interval of its sibling.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfmart.operators.ordering import sequence_numbers
from shelfmart.session import materialize

_NODE = "tree long, size long, lo long, hi long, hash string"
_STEP = T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])
_PATH = T.StructType([T.StructField("tree", T.LongType()), T.StructField("lo", T.LongType()),
                      T.StructField("path", T.ArrayType(_STEP)), T.StructField("subroot", T.StringType())])


class Node(NamedTuple):
    """A subtree over the leaves ``lo`` to ``hi``, which isn't included."""

    lo: int
    hi: int
    hash: str


def record_hash(*fields: Column | str) -> Column:
    """Hash of a row: each field as ``-`` if null, else its length in UTF-8, ``:`` and its text."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(nodes: list[Node], levels: int | None = None) -> list[list[Node]]:
    """``nodes`` and the levels above them, each made by hashing pairs; the last of a
    level may be alone.  Without ``levels``, up to the root."""
    found = [nodes]
    while len(found) <= levels if levels is not None else len(found[-1]) > 1:
        pairs = [found[-1][i:i + 2] for i in range(0, len(found[-1]), 2)]
        found.append([Node(p[0].lo, p[-1].hi, sha256("".join(n.hash for n in p).encode()).hexdigest()) for p in pairs])
    return found


def sibling_hashes(nodes: list[Node], parents: list[Node]) -> list[tuple[str, str]]:
    """For each of a level's ``nodes``, the hashes before and after it in its parent."""
    starts = {n.lo: n.hash for n in nodes}
    found = []
    for i, own in enumerate(nodes):
        parent = parents[i // 2]
        found.append((starts[parent.lo] if parent.lo < own.lo else "", starts[own.hi] if own.hi < parent.hi else ""))
    return found


def _bucket(nodes: pa.Table, below: int, levels: int) -> tuple[pa.Table, list[list[Node]]]:
    """A bucket's nodes in order, and the ``levels`` up to the bucket's top.  There are
    ``below`` levels under them."""
    nodes = nodes.sort_by("lo")
    width = -(-nodes["size"][0].as_py() >> below)  # nodes of the whole tree on this level
    own = [Node(*n) for n in zip(*(nodes[c].to_pylist() for c in ("lo", "hi", "hash")), strict=True)]
    return nodes, climb(own, levels if width > 1 << levels else None)


def _key(top: int) -> list[Column]:
    """The ancestor ``top`` levels above the leaves."""
    return [F.col("tree"), F.shiftright("lo", top).alias("bucket")]


def _top_of(below: int, levels: int) -> Callable[[pa.Table], pa.Table]:
    """Hashes a bucket up to its top node."""
    def top(nodes: pa.Table) -> pa.Table:
        nodes, found = _bucket(nodes, below, levels)
        root = found[-1][0]
        return pa.table([nodes["tree"][:1], nodes["size"][:1], [root.lo], [root.hi], [root.hash]],
                        ["tree", "size", "lo", "hi", "hash"])

    return top


def _extend(below: int, levels: int, own: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Gives a bucket's nodes their paths, from the path of its top node, and keeps their ``own`` columns."""
    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, found = _bucket(nodes, below, levels)
        steps = [sibling_hashes(*pair) for pair in zip(found, found[1:])]
        rest = [(s["before"], s["after"]) for s in above["path"][0].as_py()]
        flat = [s for i in range(len(nodes)) for s in (*(level[i >> k] for k, level in enumerate(steps)), *rest)]
        length = len(steps) + len(rest)
        path = pa.ListArray.from_arrays(
            pa.array([i * length for i in range(len(nodes) + 1)], pa.int32()),
            pa.StructArray.from_arrays([pa.array([s[k] for s in flat], pa.string()) for k in (0, 1)], ["before", "after"]))
        subroot = pa.array([above["subroot"][0].as_py()] * len(nodes), pa.string())
        return pa.table([nodes["tree"], nodes["lo"], path, subroot, *(nodes[c] for c in own)],
                        ["tree", "lo", "path", "subroot", *own])

    return extend


def _grow(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes on every ``levels``-th level of all trees; the last are the roots."""
    largest = leaves.agg(F.max("size")).first()[0] or 1
    bands = [leaves]
    for below in range(0, max(1, (largest - 1).bit_length()), levels):
        bands.append(materialize(bands[-1].select("tree", "size", "lo", "hi", "hash")
                                          .groupBy(*_key(below + levels)).applyInArrow(_top_of(below, levels), _NODE), "tree-nodes"))
    return bands


def _attach_paths(bands: list[DataFrame], paths: DataFrame, levels: int) -> DataFrame:
    """Hand the ``paths`` of the trees' roots down to the leaves.

    A path is what to put before and after a hash to get the next one, up to the
    root.  ``paths`` has ``tree``, ``lo``, ``path`` and ``subroot``.  No node has more than two
    to the power of ``levels`` below it on the next band, so no group is large.
    """
    row = bands[0].schema["row"]
    for band in range(len(bands) - 2, -1, -1):
        own = ["row"] if band == 0 else []
        below = band * levels
        members = bands[band].groupBy(*_key(below + levels))
        schema = T.StructType([*_PATH.fields, *([row] if own else [])])
        paths = members.cogroup(paths.groupBy(*_key(below + levels))).applyInArrow(_extend(below, levels, own), schema)
    return paths


def follow(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and its ``path`` lead to."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def merkle_proofs(rows: DataFrame, id_col: str, group_col: str, leaf_col: str,
                  levels: int = 10) -> DataFrame:
    """Build a binary Merkle tree over the rows of each group, and one over the groups.

    ``leaf_col`` holds the rows' hashes, see :func:`record_hash`.  A group's leaves are
    ordered by id and the groups by name, null first.  Two neighbours are hashed together,
    and the last node of a level alone if their number is odd.

    Returns ``row`` (a struct of all columns of ``rows``), ``subroot`` (of its group), ``root`` and
    ``path``: the hashes to put ``before`` and ``after`` the row's own on each level, up to the root.
    :func:`follow` checks a row by them.  Rows with equal ids are leaves of their own, ordered by
    hash.  An empty table has no root.

    ``levels`` of a tree are handled at once, in groups of at most two to that power of nodes.
    """
    named = rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), F.col(leaf_col).alias("hash"),
                        F.struct(*[F.col(c) for c in rows.columns]).alias("row"))
    # Hashed once: ordering samples its input first.
    placed = sequence_numbers(materialize(named, "leaves"), ["group", "id", "hash"], "place", start=0)
    # A group's tree is named by the place of its first leaf.
    trees = placed.groupBy("group").agg(F.min("place").alias("tree"), F.count(F.lit(1)).alias("size"))
    one, other = placed.alias("one"), trees.alias("other")
    lo = F.col("place") - F.col("tree")
    leaves = materialize(one.join(other, F.col("one.group").eqNullSafe(F.col("other.group"))).select(
        "tree", "size", lo.alias("lo"), (lo + 1).alias("hi"), "hash", "row"), "tree-leaves")
    bands = _grow(leaves, levels)

    subroots = sequence_numbers(bands[-1].select("tree", "hash"), ["tree"], "lo", start=0)
    tops = materialize(subroots.select(
        F.lit(0).cast("long").alias("tree"), F.lit(bands[-1].count()).cast("long").alias("size"), "lo",
        (F.col("lo") + 1).alias("hi"), "hash", F.struct("tree", "hash").alias("row")), "tree-leaves")
    top_bands = _grow(tops, levels)
    root = top_bands[-1].select(F.col("tree"), F.col("lo"), F.array().cast(_PATH["path"].dataType).alias("path"),
                                F.lit(None).cast("string").alias("subroot"))
    group_paths = materialize(_attach_paths(top_bands, root, levels).select(
        "row.tree", F.lit(0).cast("long").alias("lo"), "path", F.col("row.hash").alias("subroot")), "tree-paths")
    found = top_bands[-1].first()
    return _attach_paths(bands, group_paths, levels).select(
        "row", "subroot", F.lit(found["hash"] if found else None).cast("string").alias("root"), "path")
