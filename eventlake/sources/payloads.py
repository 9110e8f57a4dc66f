"""Landed responses: deduplication, fetch outcome, envelopes, paging and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import jsonv
from eventlake.session import bounded_broadcast
from eventlake.sources.registry import ACTIVE_PARSERS, JSON_ARRAY_PARSERS, JSON_OBJECT_PARSERS, JSON_PARSERS

# Markers of a block page served instead of the markdown calendar.
BLOCK_PAGE_MARKERS = ("Target URL returned error 403", "Attention Required! | Cloudflare")
BLOCK_PAGE_MESSAGE = "reader fallback reached Cloudflare block"


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per payload id.  Copies of a payload id are identical, so any one is kept.

    The rows are hash-partitioned on ``payload_id`` into the session's shuffle
    partition count, and the deduplication reuses that partitioning.  Ids are
    unique afterwards, so the responses are spread evenly over tasks even when
    one source holds a large share of them; an explicit count also keeps
    adaptive execution from merging this CPU-heavy text work into a few tasks
    just because the bytes are few.
    """
    n = int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return payloads.repartition(n, "payload_id").dropDuplicates(["payload_id"])


def scan_payloads(payloads: DataFrame) -> DataFrame:
    """Distinct responses with their fetch outcome, body size and lateness."""
    d = distinct_payloads(payloads.drop("content_type", "fetch_error", "url"))
    outcome = (
        F.when(F.col("http_status").isNull(), F.lit("transport_error"))
        .when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull() | ~F.col("body").rlike(r"(?U)\S"), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    return d.select(
        "payload_id",
        "run_id",
        "source_name",
        "role",
        "page_no",
        "fetched_at",
        "landed_at",
        outcome.alias("outcome"),
        F.length("body").cast("bigint").alias("body_chars"),
        late.alias("late"),
    )


def with_registry(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Distinct payloads with the parser, order and options of their registered source."""
    reg = bounded_broadcast(
        sources.select(
            "source_name",
            "source_ord",
            "parser",
            F.col("url").alias("source_url_default"),
            "time_zone",
            "interest_flags",
            "link_host",
            "closed_weekday",
            "locality",
        )
    )
    return payloads.join(reg, "source_name", "inner")


def top_level(body_v, body):
    """``(is_array, is_object)`` of a parsed body, read from its first significant character."""
    head = F.substring(F.regexp_replace(body, r"^[ \t\r\n]+", ""), 1, 1)
    return body_v.isNotNull() & (head == "["), body_v.isNotNull() & (head == "{")


def unwrap_envelopes(list_payloads: DataFrame) -> DataFrame:
    """Inner feed of month-grid (``d``, JSON text) and venue-card (``html``) wrappers."""
    p = list_payloads.filter(
        (F.col("role") == "list") & (F.col("http_status") == 200) & F.col("parser").isin("month_grid", "venue_cards")
    )
    v = jsonv.parse(F.col("body"))
    p = p.withColumn("_v", v)
    _, is_obj = top_level(F.col("_v"), F.col("body"))
    d = jsonv.field(F.col("_v"), "d")
    html = jsonv.field(F.col("_v"), "html")
    grid_inner = F.when(is_obj, jsonv.as_string(d))
    html_str = jsonv.as_string(html)
    cards_inner = F.when(is_obj, F.when(F.length(html_str) > 0, html_str).otherwise(F.lit("")))
    inner = F.when(F.col("parser") == "month_grid", grid_inner).otherwise(cards_inner)
    error = F.when(
        F.col("parser") == "month_grid", F.when(grid_inner.isNull(), F.lit("missing envelope"))
    ).otherwise(F.when(~is_obj, F.lit("not an object")))
    return p.withColumn("inner", inner).withColumn("error", error).drop("_v")


def validation(list_payloads: DataFrame) -> DataFrame:
    """Each list payload of an active format with ``error_kind`` and a health message (null when fine)."""
    p = list_payloads.filter((F.col("role") == "list") & F.col("parser").isin(*ACTIVE_PARSERS))
    p = p.withColumn("_v", F.when(F.col("parser").isin(*JSON_PARSERS), jsonv.parse(F.col("body"))))
    is_arr, is_obj = top_level(F.col("_v"), F.col("body"))
    inner = jsonv.as_string(jsonv.field(F.col("_v"), "d"))
    inner_ok = F.coalesce(F.try_parse_json(inner).isNotNull(), F.lit(False))
    parser = F.col("parser")
    blocked = F.lit(False)
    for marker in BLOCK_PAGE_MARKERS:
        blocked = blocked | F.coalesce(F.col("body").contains(marker), F.lit(False))
    wrong_shape = (
        (parser.isin(*JSON_ARRAY_PARSERS) & ~is_arr)
        | (parser.isin(*JSON_OBJECT_PARSERS) & ~is_obj)
        | ((parser == "month_grid") & ~inner_ok)
    )
    kind = (
        F.when(F.col("http_status").isNull(), F.lit("transport"))
        .when(F.col("http_status") != 200, F.lit("http"))
        .when(parser.isin(*JSON_PARSERS) & F.col("_v").isNull(), F.lit("invalid_json"))
        .when(parser.isin(*JSON_PARSERS) & wrong_shape, F.lit("wrong_shape"))
        .when((parser == "webtrac_reader") & blocked, F.lit("blocked"))
    )
    p = p.withColumn("error_kind", kind)
    message = (
        F.when(F.col("error_kind") == "transport", F.coalesce(F.col("fetch_error"), F.lit("TransportError: no response")))
        .when(
            F.col("error_kind") == "http",
            F.format_string("HTTPError: %d error for url: %s", F.col("http_status"), F.col("url")),
        )
        .when(F.col("error_kind") == "invalid_json", F.lit("JSONDecodeError: response is not valid JSON"))
        .when(
            F.col("error_kind") == "wrong_shape",
            F.format_string("TypeError: %s feed returned an unexpected top-level value", parser),
        )
        .when(F.col("error_kind") == "blocked", F.lit(BLOCK_PAGE_MESSAGE))
    )
    return p.withColumn("message", message).drop("_v")


CHECKED_COLUMNS = ["payload_id", "run_id", "source_name", "error_kind", "role", "url", "http_status", "fetch_error"]


def checked_rows(validated: DataFrame) -> DataFrame:
    """Validated responses as they are kept: ``failing`` tells them apart, and only failing ones keep their ``body``."""
    failing = F.col("error_kind").isNotNull()
    return validated.select(*CHECKED_COLUMNS, F.when(failing, F.col("body")).alias("body"), failing.alias("failing"))


def write_checked(validated: DataFrame, root: str) -> DataFrame:
    """Write validated responses to ``root``, failing ones in a folder of their own, and read them back."""
    rows = checked_rows(validated)
    rows.write.mode("errorifexists").partitionBy("failing").parquet(root)
    return validated.sparkSession.read.schema(rows.schema).parquet(root)


def isolate_failures(validated: DataFrame) -> DataFrame:
    """Per run and source: whether any list payload failed, and the first failure by page order."""
    failing = F.col("error_kind").isNotNull()
    order = F.struct(F.col("page_no"), F.col("payload_id"))
    return validated.groupBy("run_id", "source_name").agg(
        F.max(failing).alias("failed"),
        F.min_by(F.when(failing, F.col("error_kind")), F.when(failing, order)).alias("first_error"),
        F.min_by(F.when(failing, F.col("message")), F.when(failing, order)).alias("first_message"),
    )


def assemble_pages(list_payloads: DataFrame) -> DataFrame:
    """Per run and paged-API source: pages, item count and the feed's reported totals."""
    p = list_payloads.filter((F.col("role") == "list") & (F.col("parser") == "tribe_events_api"))
    p = p.withColumn("_v", jsonv.parse(F.col("body")))
    _, is_obj = top_level(F.col("_v"), F.col("body"))
    ok = (F.col("http_status") == 200) & is_obj
    events = jsonv.elements(jsonv.field(F.col("_v"), "events"))
    total = jsonv.field(F.col("_v"), "total")
    pages_total = jsonv.field(F.col("_v"), "total_pages")

    def nonzero_number(v):
        num = F.when(jsonv.is_number(v), F.try_variant_get(v, "$", "double"))
        return F.when(num != 0, num.cast("bigint"))

    p = p.select(
        "run_id",
        "source_name",
        "page_no",
        ok.alias("ok"),
        F.coalesce(F.size(events), F.lit(0)).alias("n"),
        nonzero_number(total).alias("total"),
        nonzero_number(pages_total).alias("total_pages"),
    )
    g = p.groupBy("run_id", "source_name").agg(
        F.min("ok").alias("all_ok"),
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("n").cast("bigint").alias("item_count"),
        F.max_by("total", "page_no").alias("last_total"),
        F.max_by("total_pages", F.when(F.col("total_pages").isNotNull(), F.col("page_no"))).alias("last_pages"),
    )
    return g.filter("all_ok").select(
        "run_id",
        "source_name",
        "pages",
        "item_count",
        F.coalesce("last_total", "item_count").alias("total"),
        F.coalesce("last_pages", F.lit(1).cast("bigint")).alias("total_pages"),
    )
