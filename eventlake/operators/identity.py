"""Listing identity: catalog rows that are one real listing under several ids.

A listing that is canceled, renamed or moved gets a new content key, so the
catalog keeps the old row next to the new one.  Rows of the same source that
share a source listing id, or a link of their own (not just the calendar's
address), describe the same listing.  Groups are the connected components
of that relation.

Each key links its rows to the smallest id among them, one link a row, so a key
shared by a large share of the rows gives no more links than it has rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.components import connected_groups
from eventlake.session import bounded_broadcast, materialize


def link_keys(catalog: DataFrame, sources: DataFrame) -> DataFrame:
    """``(id, key)`` pairs: the source's listing id, and links that differ from the calendar address."""
    reg = bounded_broadcast(sources.select("source_name", F.col("url").alias("_calendar_url")))
    c = catalog.select("id", "source_name", "source_event_id", "source_url").join(reg, "source_name", "left")
    by_event_id = F.when(
        F.coalesce(F.length("source_event_id"), F.lit(0)) > 0,
        F.concat_ws("\u0000", F.col("source_name"), F.lit("e"), F.col("source_event_id")),
    )
    own_link = F.coalesce(F.length("source_url"), F.lit(0)) > 0
    own_link = own_link & ~F.coalesce(F.col("source_url") == F.col("_calendar_url"), F.lit(False))
    by_link = F.when(own_link, F.concat_ws("\u0000", F.col("source_name"), F.lit("u"), F.col("source_url")))
    keys = c.select("id", F.explode(F.array(by_event_id, by_link)).alias("key"))
    return keys.filter(F.col("key").isNotNull()).distinct()


def identity_groups(catalog: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per catalog row with ``group_id`` (smallest id in its group) and ``group_size``."""
    keys = materialize(link_keys(catalog, sources))
    smallest = keys.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = connected_groups(keys.join(smallest, "key").select(F.col("id").alias("a"), "b"))
    labels = materialize(
        catalog.select("id").join(groups.withColumnRenamed("node", "id"), "id", "left").select("id", F.coalesce("root", "id").alias("group_id"))
    )
    sizes = labels.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "group_id").select("id", "group_id", "group_size")
