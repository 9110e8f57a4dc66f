"""Changes that followers of an event want to hear of.

A canceled, renamed, moved or rescheduled listing gets a new content key, so the catalog
holds it as another row.  Its source's own id stays the same and links the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.keys import normalized_title
from eventlake.functions.text import unicode_strip

EVENT = ["source_name", "source_event_id"]


def _appearances(rows: DataFrame) -> DataFrame:
    """One row per event and crawl; crawls that list a series under one id are left out."""
    seen = F.struct("title", F.substring("start_datetime", 1, 16).alias("start"), "location")
    named = rows.filter("source_event_id <> ''")
    both = named.groupBy(*EVENT, "run_id", "started_at").agg(F.min(seen).alias("seen"), F.max(seen).alias("other"))
    return both.filter(F.col("seen").eqNullSafe(F.col("other"))).drop("other")


def _canceled(title: Column) -> Column:
    return F.coalesce(F.lower(title).startswith("canceled"), F.lit(False))


def _name(title: Column) -> Column:
    return F.regexp_replace(normalized_title(F.coalesce(title, F.lit(""))), "^canceled( |$)", "")


def _place(location: Column) -> Column:
    return unicode_strip(F.lower(F.coalesce(location, F.lit(""))))


def schedule_changes(stored: DataFrame, runs: DataFrame, listings: DataFrame) -> DataFrame:
    """What changed about each event since it was last seen, one row per run with changes.

    Events are known by their source's ids.  They are first seen in the stored catalog, if it
    has them, then in each completed run that lists them.  An event that is merely missing
    from a run gives no row.
    """
    columns = [*EVENT, "title", "start_datetime", "location"]
    dated = listings.select("run_id", *columns).join(runs.filter("completed_at is not null").select("run_id", "started_at"), "run_id")
    rows = dated.unionByName(stored.select(*columns), allowMissingColumns=True)
    order = Window.partitionBy(*EVENT).orderBy(F.asc_nulls_first("started_at"), "run_id")
    pairs = _appearances(rows).withColumn("previous", F.lag("seen").over(order)).filter("previous is not null")
    new, old = (lambda name: F.col("seen")[name]), (lambda name: F.col("previous")[name])
    places = [_place(new("location")), _place(old("location"))]
    changes = {
        "canceled": _canceled(new("title")) & ~_canceled(old("title")),
        "moved": (places[0] != "") & (places[1] != "") & (places[0] != places[1]),
        "reinstated": ~_canceled(new("title")) & _canceled(old("title")),
        "renamed": _name(new("title")) != _name(old("title")),
        "rescheduled": ~new("start").eqNullSafe(old("start")),
    }
    found = pairs.withColumn("changes", F.array_compact(F.array(*[F.when(test, name) for name, test in changes.items()])))
    return found.filter(F.size("changes") > 0).select(
        *EVENT, "run_id", "changes", "seen.*", *[old(c).alias(f"previous_{c}") for c in ("title", "start", "location")]
    ).select(*EVENT, "run_id", "changes", "title", "start", "location", "previous_title", "previous_start", "previous_location")
