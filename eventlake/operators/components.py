"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import materialize


def _towards_minimum(links: DataFrame, larger: bool) -> DataFrame:
    """Re-hang each node's neighbours on the smallest node it knows.

    ``larger`` re-hangs the neighbours above the node, otherwise those below it
    and the node itself.  Alternating both keeps components whole and halves the
    distance to the smallest node, so the number of passes follows the logarithm
    of the longest chain.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    hung = both.join(lowest, "a")
    if larger:
        moved = hung.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links(a, b)``; ``root`` is the smallest node of its group.

    Links may repeat, point either way or join a node to itself.  Links with a
    null end are ignored.  Each pass is written to the shared checkpoint folder,
    so a lost executor costs one pass.
    """
    nodes = links.filter("a is not null and b is not null")
    current = materialize(nodes.filter("a <> b").select("a", "b").distinct())
    before = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        current = materialize(_towards_minimum(_towards_minimum(current, True), False))
    every = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return every.join(current.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("root")
    )
