"""From normalized feed rows to classified, enriched and keyed listings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.keys import listing_key
from eventlake.functions.text import clean, non_empty, unicode_strip
from eventlake.operators.classify import (
    DECLARED_FIELDS,
    METADATA_FIELDS,
    fill_gaps,
    resolve_declared,
    with_inference,
)
from eventlake.session import bounded_broadcast

LISTING_FIELDS = [
    "title",
    "start_datetime",
    "end_datetime",
    "location",
    "source_url",
    "source_name",
    "category",
    "description",
    "raw_title",
    "source_event_id",
    "interest_flags",
    "is_spam",
    "price_text",
    "price_amount_min",
    "price_amount_max",
    "price_currency",
    "payment_required",
    "registration_required",
    "access_type",
    "joinability",
]
LINEAGE = ["run_id", "source_ord", "page_no", "item_pos"]
CRAWL_LISTING_COLUMNS = LINEAGE + ["id"] + LISTING_FIELDS


def union_feeds(parts: list[DataFrame]) -> DataFrame:
    """Concatenate normalized rows of all formats, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), parts)


def split_dropped(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rows dropped for an empty title or an unreadable start)."""
    return candidates.filter(F.col("drop_reason").isNull()), candidates.filter(F.col("drop_reason").isNotNull())


def apply_source_defaults(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Fill empty source name or URL from the registry and attach the source's interest flags."""
    reg = bounded_broadcast(
        sources.select(
            F.col("source_name").alias("_reg_name"), F.col("url").alias("_reg_url"), F.col("interest_flags").alias("_reg_flags")
        )
    )
    out = rows.join(reg, rows["source_name"] == reg["_reg_name"], "left")
    blank_url = F.coalesce(F.length(unicode_strip(F.col("source_url"))), F.lit(0)) == 0
    flags = F.when((F.col("parser") == "revize_json") & F.col("category").isNull(), F.array().cast("array<string>")).otherwise(
        F.coalesce(F.col("_reg_flags"), F.array().cast("array<string>"))
    )
    return out.withColumns(
        {
            "source_name": F.coalesce(non_empty(F.col("source_name")), F.col("_reg_name")),
            "source_url": F.when(blank_url, F.col("_reg_url")).otherwise(F.col("source_url")),
            "interest_flags": flags,
        }
    ).drop("_reg_name", "_reg_url", "_reg_flags")


def declared_struct(rows: DataFrame) -> DataFrame:
    return rows.withColumn("declared", F.struct(*[F.col(f"decl_{f}").alias(f) for f in DECLARED_FIELDS]))


def resolve_metadata(rows: DataFrame) -> DataFrame:
    """Declared values beat values inferred from the row's own text, field by field."""
    rows = with_inference(declared_struct(rows))
    return resolve_declared(rows).drop("inferred")


def enrich_from_details(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Apply each listing's detail page from the same run (matched on its URL).

    A non-empty description from the page replaces the listing's; the page's
    location is used only when the listing has none.  Rows with a usable page
    are then classified a second time on the new text: fields still null take
    the new inference, and ``unknown`` access values are replaced unless the
    new inference is also ``unknown``.  ``enriched`` tells whether the
    description or location changed.
    """
    p = pages.select(
        F.col("run_id").alias("_d_run"),
        F.col("url").alias("_d_url"),
        F.col("usable").alias("_d_usable"),
        F.col("detail_description").alias("_d_desc"),
        F.col("detail_location").alias("_d_loc"),
    )
    # A listing without a link of its own has the calendar's address and no page.  Keys that match
    # nothing spread such rows over all tasks instead of gathering a run's in one.
    own_page = F.when(rows["source_url"] != rows["source_url_default"], rows["source_url"]).otherwise(
        F.concat_ws("#", F.lit(""), rows["payload_id"], rows["item_pos"])
    )
    j = rows.join(p, (rows["run_id"] == p["_d_run"]) & (own_page == p["_d_url"]), "left")
    has_page = F.coalesce(F.col("_d_usable"), F.lit(False))
    new_desc = F.when(has_page & F.col("_d_desc").isNotNull(), non_empty(clean(F.col("_d_desc"))))
    new_loc = F.when(has_page & F.col("_d_loc").isNotNull(), non_empty(clean(F.col("_d_loc"))))
    j = j.withColumns({"_new_desc": new_desc, "_new_loc": new_loc, "_has_page": has_page})
    description = F.coalesce(F.col("_new_desc"), F.col("description"))
    location = F.when(F.col("location").isNull() & F.col("_new_loc").isNotNull(), F.col("_new_loc")).otherwise(
        F.col("location")
    )
    changed = (F.col("_new_desc").isNotNull() & ~F.col("_new_desc").eqNullSafe(F.col("description"))) | (
        F.col("location").isNull() & F.col("_new_loc").isNotNull()
    )
    j = j.withColumns({"enriched": changed, "description": description, "location": location})
    j = with_inference(j, out="_second")
    filled = fill_gaps({f: F.col(f) for f in METADATA_FIELDS}, F.col("_second"), replace_unknown=True, keep_unknown_inference=True)
    j = j.withColumns({f: F.when(F.col("_has_page"), filled[f]).otherwise(F.col(f)) for f in METADATA_FIELDS})
    return j.drop("_d_run", "_d_url", "_d_usable", "_d_desc", "_d_loc", "_new_desc", "_new_loc", "_has_page", "_second")


def assign_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "id", listing_key(F.col("title"), F.col("start_datetime"), F.col("location"), F.col("source_event_id"))
    )
