"""Merkle trees over the rows of a dataset: one digest for everything, and a proof for each row.

The rows of a group, in order of their ids, are the leaves of a binary tree.  A node is
labelled with the interval of leaves that it covers.  Labels make the tree a plain table:

* a node's ancestors on a level are the nodes whose interval contains its own; they are
  found by an equality join, since intervals of one level are equally long;
* the sibling of a node covers what remains of the parent's interval.

Nodes are hashed block by block, ``TIER`` levels at once.  Within a block of leaves each
task builds the few thousand nodes it needs; those above the blocks are a written table,
smaller than the leaves by that factor.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import bounded_broadcast, materialize, ship_to_workers

TIER = 12  # levels hashed at once: a block has 4096 leaves
_NODE = "tree long, size long, level int, first long, end long, digest string"


def row_digest(*values: str | Column) -> Column:
    """SHA-256 over the values, each as its length in UTF-8 bytes, a colon and the value, or ``-`` if null."""
    text = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text]).cast("binary"), 256)


def fold_proof(leaf: Column | str, before: Column | str = "before", after: Column | str = "after") -> Column:
    """The root that a leaf and the siblings on its way up give."""
    steps = F.arrays_zip(F.col(before) if isinstance(before, str) else before, F.col(after) if isinstance(after, str) else after)
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]).cast("binary"), 256))


def proof_digest() -> Column:
    """SHA-256 over all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda b, a: F.concat(b, a)), "").cast("binary"), 256)


def _depth(size: int) -> int:
    return (size - 1).bit_length()


def _next_level(digests: list[str]) -> list[str]:
    return [sha256("".join(digests[i : i + 2]).encode()).hexdigest() for i in range(0, len(digests), 2)]


def _climb(level: int):
    """Hash the levels above one block of a level's nodes; those below ``TIER`` are not kept."""

    def climb(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        tree, size, at = int(block["tree"].iat[0]), int(block["size"].iat[0]), int(block["at"].iat[0])
        digests, nodes = list(block["digest"]), []
        for up in range(level, min(level + TIER, _depth(size)) + 1):
            if up > level:
                digests, at = _next_level(digests), at >> 1
            if up > level and up >= TIER or up == _depth(size):
                nodes += [(tree, size, up, (at + i) << up, min((at + i + 1) << up, size), d) for i, d in enumerate(digests)]
        return pd.DataFrame(nodes, columns=["tree", "size", "level", "first", "end", "digest"])

    return climb


def _upper_nodes(leaves: DataFrame, largest: int) -> DataFrame:
    """All nodes from level ``TIER`` up, and each tree's root, of ``leaves(tree, size, at, digest)``."""
    found, below = [], leaves
    for level in range(0, max(_depth(largest), 1), TIER):
        blocks = below.withColumn("block", F.shiftright("at", TIER)).groupBy("tree", "block")
        nodes = materialize(blocks.applyInPandas(_climb(level), _NODE))
        found.append(nodes)
        below = nodes.filter((F.col("level") == level + TIER) & (F.col("end") - F.col("first") < F.col("size"))).select(
            "tree", "size", F.shiftright("first", level + TIER).alias("at"), "digest"
        )
    out = found[0]
    for nodes in found[1:]:
        out = out.unionByName(nodes)
    return out


def _block_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """For each block of leaves, the siblings from level ``TIER`` to the top.

    ``above`` continues the way of each tree's root: ``tree, subroot, root, before, after``.
    """
    roots = nodes.filter("first = 0 and end = size").groupBy("tree", "size").agg(F.max("level").alias("depth"))
    blocks = roots.select("tree", "depth", F.explode(F.sequence(F.lit(0), F.shiftright(F.col("size") - 1, TIER))).alias("block"))
    levels = F.when(F.col("depth") > TIER, F.sequence(F.lit(TIER), F.col("depth") - 1))
    steps = blocks.select("tree", "block", F.explode(levels).alias("level"), F.shiftleft("block", TIER).alias("leaf"))
    # the interval two levels' nodes share is their parent's; what does not cover the block there is the sibling
    parent = lambda place: F.expr(f"shiftright({place}, level + 1)")
    other = nodes.select("tree", "level", parent("first").alias("parent"), "first", "end", "digest")
    pairs = steps.withColumn("parent", parent("leaf")).join(other, ["tree", "level", "parent"])
    ways = (
        pairs.groupBy("tree", "block", "level")
        .agg(
            F.coalesce(F.max(F.when(F.col("end") <= F.col("leaf"), F.col("digest"))), F.lit("")).alias("before"),
            F.coalesce(F.max(F.when(F.col("first") > F.col("leaf"), F.col("digest"))), F.lit("")).alias("after"),
        )
        .groupBy("tree", "block")
        .agg(F.array_sort(F.collect_list(F.struct("level", "before", "after"))).alias("way"))
    )
    joined = blocks.join(ways, ["tree", "block"], "left").join(above, "tree")
    way = F.coalesce("way", F.array().cast("array<struct<level:int,before:string,after:string>>"))
    return joined.select(
        "tree", "block", "subroot", "root", *[F.concat(way[side], F.col(side)).alias(side) for side in ("before", "after")]
    )


def _prove(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Complete the proofs of one block's leaves: nodes within the block, then the block's own way."""
    leaves = leaves.sort_values("at")
    levels = [list(leaves["digest"])]
    while len(levels) <= min(TIER, _depth(int(leaves["size"].iat[0]))):
        levels.append(_next_level(levels[-1]))
    way = above.iloc[0]
    upper_before, upper_after = list(way["before"]), list(way["after"])
    before = [["" if i % 2 == 0 else nodes[i - 1] for i in range(len(nodes))] for nodes in levels[:-1]]
    after = [[nodes[i + 1] if i % 2 == 0 and i + 1 < len(nodes) else "" for i in range(len(nodes))] for nodes in levels[:-1]]
    return pd.DataFrame(
        {
            **{name: leaves[name] for name in leaves.columns if name.startswith("_")},
            "leaf": leaves["digest"],
            "subroot": way["subroot"],
            "root": way["root"],
            "before": [[b[i >> up] for up, b in enumerate(before)] + upper_before for i in range(len(leaves))],
            "after": [[a[i >> up] for up, a in enumerate(after)] + upper_after for i in range(len(leaves))],
        }
    )


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their position ``place`` in the order of the columns, counted over all tasks."""
    at = F.monotonically_increasing_id()  # the task's number in the upper bits, the row's in the lower 33
    ordered = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at))
    task = F.shiftright("_at", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row a task
    starts = ordered.groupBy(task.alias("_task")).count().select("_task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    placed = ordered.withColumn("_task", task).join(F.broadcast(starts), "_task")
    return placed.withColumn("place", F.col("_start") + F.col("_at").bitwiseAND(2**33 - 1)).drop("_at", "_task", "_start")


def build_manifest(docs: DataFrame, columns: Sequence[str], group: str, order: str, keep: Sequence[str] = ()) -> DataFrame:
    """A hash tree over ``docs``, as one row with a proof for each row of it.

    The leaves are :func:`row_digest` of ``columns``.  Rows with the same ``group`` form a
    tree in ascending ``order``; the trees' roots, in order of the groups, form the tree on
    top.  Every two consecutive nodes become one, and so does a last node without a
    partner.  Returns ``order``, the columns in ``keep`` (as text), and

    * ``leaf``, ``subroot``, ``root``: digests of the row, its group and everything,
    * ``before``, ``after``: for each level from the leaf up, the sibling to the left or
      right, or an empty text.

    Nulls come first, both as groups and within them, and are values like any other.
    Rows with the same ``order`` are sorted by their digests, so repeated rows always
    give the same tree.  An empty table gives no rows.  Other columns are ignored.
    """
    ship_to_workers("eventlake.llm.merkle")
    carried = {f"_{i}": F.col(f"`{c}`").cast("string") for i, c in enumerate([order, *keep])}
    leaves = materialize(
        docs.select(
            F.col(f"`{group}`").alias("part"), F.col(f"`{order}`").alias("rank"), row_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"),
            F.monotonically_increasing_id().alias("row"), *[c.alias(name) for name, c in carried.items()],
        )
    )
    leaves = _numbered(leaves, "part", "rank", "digest", "row")
    # a tree is known by the place of its first leaf
    trees = materialize(leaves.groupBy("part").agg(F.min("place").alias("tree"), F.count("*").alias("size")))
    largest = trees.agg(F.max("size"), F.count("*")).first()
    mine = bounded_broadcast(trees.select(F.col("part").alias("_part"), "tree", "size"))
    leaves = leaves.join(mine, F.col("part").eqNullSafe(F.col("_part"))).select(
        "tree", "size", (F.col("place") - F.col("tree")).alias("at"), "digest", *carried
    )
    nodes = _upper_nodes(leaves.select("tree", "size", "at", "digest"), largest[0] or 1)
    roots = nodes.filter("first = 0 and end = size").select(F.col("tree").alias("_0"), "digest")
    tops = _numbered(roots, "_0").select(F.lit(0).cast("long").alias("tree"), F.lit(largest[1]).cast("long").alias("size"), F.col("place").alias("at"), "digest", "_0")
    top_nodes = _upper_nodes(tops.drop("_0"), largest[1] or 1)
    none = F.array().cast("array<string>")
    top = top_nodes.filter("first = 0 and end = size").select(
        "tree", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("before"), none.alias("after")
    )
    above = _complete(tops, _block_proofs(top_nodes, top), ["_0"]).select(
        F.col("_0").cast("long").alias("tree"), F.col("leaf").alias("subroot"), "root", "before", "after"
    )
    types = dict(docs.select(F.col(f"`{order}`").alias("order")).dtypes)
    return _complete(leaves, _block_proofs(nodes, materialize(above)), list(carried)).select(
        F.col("_0").cast(types["order"]).alias(order), *[F.col(f"_{i}").alias(c) for i, c in enumerate(keep, 1)],
        "leaf", "subroot", "root", "before", "after",
    )


def _complete(leaves: DataFrame, ways: DataFrame, carried: list[str]) -> DataFrame:
    schema = ", ".join([*[f"{c} string" for c in carried], "leaf string, subroot string, root string, before array<string>, after array<string>"])
    blocks = leaves.withColumns({"block": F.shiftright("at", TIER), **{c: F.col(c).cast("string") for c in carried}}).groupBy("tree", "block")
    return blocks.cogroup(ways.groupBy("tree", "block")).applyInPandas(_prove, schema)
