"""The source registry: which calendars are tracked, their format, and which runs select them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import bounded_broadcast

# Feed formats that have a normalization job.
ACTIVE_PARSERS = (
    "revize_json",
    "tribe_events_api",
    "calendar_25live",
    "presence_events",
    "month_grid",
    "librarymarket",
    "civicengage_microdata",
    "venue_cards",
    "generic_jsonld",
    "webtrac_reader",
)
# Formats that are tracked but have no adapter yet.
PENDING_PARSERS = ("unsupported_webtrac", "static_links", "eventbrite_optional", "civiclive_calendar_pending")
# Valid source kinds.
SOURCE_KINDS = ("civic_gov", "library", "venue", "college", "aggregator", "ticketed")

JSON_ARRAY_PARSERS = ("revize_json", "calendar_25live", "presence_events")
JSON_OBJECT_PARSERS = ("tribe_events_api", "venue_cards", "month_grid")
JSON_PARSERS = JSON_ARRAY_PARSERS + JSON_OBJECT_PARSERS
HTML_PARSERS = ("librarymarket", "civicengage_microdata", "generic_jsonld")


def format_status(parser: Column) -> Column:
    return (
        F.when(parser.isin(*ACTIVE_PARSERS), F.lit("active"))
        .when(parser.isin(*PENDING_PARSERS), F.lit("pending"))
        .otherwise(F.lit("unknown"))
    )


def source_registry(sources: DataFrame, kinds: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Tracked sources with their format status and a validity check, optionally limited to kinds."""
    out = sources
    if kinds:
        out = out.filter(F.col("kind").isin(*kinds))
    return out.select(
        "source_ord",
        "source_name",
        "url",
        "kind",
        "parser",
        "notes",
        format_status(F.col("parser")).alias("format_status"),
        (F.col("kind").isin(*SOURCE_KINDS) & F.coalesce(F.col("url").startswith("https://"), F.lit(False))).alias(
            "valid"
        ),
    )


def selects(needles: Column, name: Column) -> Column:
    """True when a run's needle list selects a source name (empty or null list selects all)."""
    lowered = F.lower(name)
    return (
        needles.isNull()
        | (F.size(needles) == 0)
        | F.exists(needles, lambda n: F.coalesce(lowered.contains(F.lower(n)), F.lit(False)))
    )


def select_sources(runs: DataFrame, sources: DataFrame) -> DataFrame:
    """One row per run and selected registry source.

    The registry is a fixed, small table (tens of rows), so it is broadcast and
    each run's needle list is tested against every name.
    """
    reg = bounded_broadcast(sources.select("source_name", "source_ord", "parser", "kind", "url"))
    r = runs.select("run_id", "source_needles")
    return r.join(reg, selects(r["source_needles"], reg["source_name"]), "inner").select(
        "run_id", "source_name", "source_ord", "parser", "kind", "url"
    )


def route(parser: Column) -> Column:
    return (
        F.when(parser.isNull(), F.lit("unregistered"))
        .when(parser.isin(*ACTIVE_PARSERS), parser)
        .when(parser.isin(*PENDING_PARSERS), F.lit("pending"))
        .otherwise(F.lit("unknown"))
    )


def route_payloads(payloads: DataFrame, sources: DataFrame) -> DataFrame:
    """Attach each distinct payload to its registry entry and format route."""
    reg = bounded_broadcast(sources.select("source_name", "source_ord", "parser"))
    return payloads.join(reg, "source_name", "left").select(
        "payload_id", "run_id", "source_name", "role", "source_ord", "parser", route(F.col("parser")).alias("route")
    )
