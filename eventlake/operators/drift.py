"""What the JSON objects of a feed look like, and how that changes from crawl to crawl.

An adapter reads fields by name and type.  When a feed renames a field or starts to send
a list instead of a text, the adapter silently reads nulls; these reports show it first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions import jsonv

CRAWL = ["source_name", "run_id"]


def json_type_name(value: Column) -> Column:
    """``array``, ``boolean``, ``number``, ``object`` or ``string``; null for a JSON null."""
    kind = jsonv.jtype(value)
    return (
        F.when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind == "BOOLEAN", "boolean")
        .when(jsonv.is_number(value), "number")
        .when(kind == "STRING", "string")
    )


def field_profile(items: DataFrame) -> DataFrame:
    """Per crawl and top-level field of ``items(source_name, run_id, item)``: how many items have it, and its types."""
    fields = items.select(*CRAWL, F.explode(F.col("item").cast("map<string,variant>")).alias("field", "value"))
    return fields.groupBy(*CRAWL, "field").agg(
        F.count("*").alias("with_field"), F.array_sort(F.collect_set(json_type_name(F.col("value")))).alias("types")
    )


def feed_field_drift(items: DataFrame, runs: DataFrame, failures: DataFrame) -> DataFrame:
    """Fields that a source's items gained, lost or changed the type of since its previous crawl.

    ``items`` holds a feed's objects as variants.  Crawls are completed runs in which a
    source has items and did not fail, in order of their start.  A field is compared by its
    presence and by the set of types of its values; nulls count as present, without a type.
    """
    completed = runs.filter("completed_at is not null").select("run_id", "started_at")
    failed = failures.filter("failed").select(*CRAWL)
    order = Window.partitionBy("source_name").orderBy("started_at", "run_id")
    crawls = (
        items.groupBy(*CRAWL).agg(F.count("*").alias("items")).join(completed, "run_id").join(failed, CRAWL, "left_anti")
        .withColumns({"crawl": F.row_number().over(order), "previous_run_id": F.lag("run_id").over(order)})
    )
    # each profile takes part twice: as its own crawl's, and as what the next crawl is compared with
    profiles = field_profile(items).join(crawls.select(*CRAWL, "crawl"), CRAWL)
    side = lambda crawl, now: F.struct(crawl.alias("crawl"), F.lit(now).alias("now"))
    sides = profiles.select(
        "source_name", "field", "types", "with_field", F.inline(F.array(side(F.col("crawl"), True), side(F.col("crawl") + 1, False)))
    )
    now, before = F.col("now"), ~F.col("now")
    compared = sides.groupBy("source_name", "crawl", "field").agg(
        F.max(F.when(now, F.col("types"))).alias("types"),
        F.max(F.when(before, F.col("types"))).alias("previous_types"),
        F.coalesce(F.max(F.when(now, F.col("with_field"))), F.lit(0)).alias("with_field"),
    )
    retyped = (F.size("types") > 0) & (F.size("previous_types") > 0) & (F.col("types") != F.col("previous_types"))
    change = F.when(F.col("previous_types").isNull(), "added").when(F.col("types").isNull(), "removed").when(retyped, "retyped")
    none = F.array().cast("array<string>")
    return (
        compared.withColumn("change", change).filter("change is not null")
        .join(crawls.filter("crawl > 1"), ["source_name", "crawl"])
        .select(
            "source_name", "run_id", "field", "previous_run_id", "change", F.coalesce("types", none).alias("types"),
            F.coalesce("previous_types", none).alias("previous_types"), "items", "with_field",
        )
    )
