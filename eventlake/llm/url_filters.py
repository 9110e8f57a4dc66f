"""Filtering captured pages by block and allow lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import bounded_broadcast


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host without user, port and final dot, and the path without query and fragment."""
    authority = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    host = F.regexp_replace(F.lower(authority), r"^.*@|:[0-9]*$|\.(?=:[0-9]*$|$)", "")
    return host, F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)", 1)


def url_keys(url: Column) -> Column:
    """Everything a list entry can say to match a URL.

    These are the host, each parent domain, and the host followed by each leading part
    of the path: ``a.b.example``, ``b.example``, ``example``, ``a.b.example/x``,
    ``a.b.example/x/y``.  A URL without a host has none.
    """
    host, path = _host_and_path(url)
    labels = F.split(host, r"\.")
    segments = F.array_remove(F.split(path, "/"), "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    places = F.when(
        F.size(segments) > 0,
        F.transform(F.sequence(F.lit(1), F.size(segments)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(segments, 1, i), "/"))),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, places))).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals ``[valid_from, valid_to)`` in which an entry is active.

    ``entries`` has ``list_name, entry, action, changed_at``; ``action`` is ``block``, ``allow`` or
    ``remove``.  A change holds until the next change of the same entry in the same list, the last one
    for good (``valid_to`` is null).  Of changes at one time the last in order of action holds.  Changes
    without an entry, action or time are left out.
    """
    same = Window.partitionBy("list_name", "entry").orderBy("changed_at", "action")
    known = entries.filter("entry is not null and action is not null and changed_at is not null")
    return (
        known.select("list_name", F.lower(F.regexp_extract("entry", r"^[^/]*", 0)).alias("domain"), "entry", "action", "changed_at")
        .select("list_name", F.concat("domain", F.regexp_replace("entry", r"^[^/]*|/+$", "")).alias("entry"), "action", "changed_at")
        .withColumn("valid_to", F.lead("changed_at").over(same))
        .filter("action <> 'remove' and (valid_to is null or valid_to > changed_at)")
        .select("list_name", "entry", "action", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every row of ``captures(url, fetched_at, ...)`` by the entries active at its fetch time.

    Adds ``blocked``, and the deciding ``list_name``, ``entry`` and ``valid_from`` (null if no entry
    applies, which leaves a page unblocked).  The longest matching entry decides; among equally long ones
    ``allow`` beats ``block``, then the first list by name counts.  Captures of one URL at one time get
    one judgement, so a page fetched many times over costs as much as any.  A null URL or time matches
    no entry.  Columns of ``captures`` with the names of added ones are replaced.
    """
    added = ("blocked", "list_name", "entry", "valid_from")
    rows = captures.select(*[F.col(f"`{c}`") for c in captures.columns if c not in added])
    asked = rows.filter("url is not null and fetched_at is not null").select("url", "fetched_at").distinct()
    intervals = validity_intervals(entries)
    active = asked.select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("entry")).join(
        bounded_broadcast(intervals), "entry"
    ).filter("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
    decided = active.groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).agg(
        F.min(F.struct((-F.length("entry")).alias("rank"), "action", "list_name", "entry", "valid_from")).alias("_best")
    )
    return rows.join(decided, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left").select(
        *[F.col(f"`{c}`") for c in rows.columns],
        F.coalesce(F.col("_best.action") == "block", F.lit(False)).alias("blocked"),
        "_best.list_name",
        "_best.entry",
        "_best.valid_from",
    )
