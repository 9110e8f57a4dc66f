"""The crawl job: landed payloads of completed runs to classified, enriched and keyed listings.

``payloads ⋈ registry → validate → normalize per format → union → filter to
selected, non-failing sources of completed runs → registry defaults →
declared-vs-inferred metadata → detail-page enrichment → content key``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators import feeds_agenda, feeds_html, feeds_json
from eventlake.operators.listings import (
    CRAWL_LISTING_COLUMNS,
    apply_source_defaults,
    assign_ids,
    enrich_from_details,
    resolve_metadata,
    split_dropped,
    union_feeds,
)
from eventlake.session import bounded_broadcast, materialize, materialize_table
from eventlake.sources.payloads import (
    distinct_payloads,
    isolate_failures,
    unwrap_envelopes,
    validation,
    with_registry,
)
from eventlake.sources.registry import ACTIVE_PARSERS, PENDING_PARSERS, select_sources, selects
from eventlake.sources.tables import Tables

# Listings repeat from crawl to crawl and compress well; by bytes alone, one task would read and
# classify millions of them.
LISTINGS_PER_FILE = 10_000


class CrawlPlan:
    """Lazily built DataFrames of one data folder's crawl, shared by the queries."""

    def __init__(self, tables: Tables, only_runs: DataFrame | None = None, parsers: tuple[str, ...] = ()) -> None:
        """``only_runs`` (a DataFrame with ``run_id``) limits the plan to those runs' payloads.

        The tables are semi-joined with the runs; the smallest and largest run id
        are pushed down to the scans, so row groups outside that range are skipped.

        ``parsers`` limits the plan to sources of these formats.  Their payloads are
        then read where they landed, not copied first.
        """
        self.tables = tables
        self.parsers = parsers
        self.only_runs = None if only_runs is None else only_runs.select("run_id").distinct()
        if self.only_runs is not None:
            self.first_run, self.last_run = self.only_runs.agg(F.min("run_id"), F.max("run_id")).first()

    def _limit(self, df: DataFrame) -> DataFrame:
        if self.only_runs is None:
            return df
        in_range = df.filter(F.col("run_id").between(F.lit(self.first_run), F.lit(self.last_run)))
        return in_range.join(self.only_runs, "run_id", "left_semi")

    # -- inputs ---------------------------------------------------------------
    @property
    def sources(self) -> DataFrame:
        every = self.tables.feed_sources
        return every.filter(F.col("parser").isin(*self.parsers)) if self.parsers else every

    @cached_property
    def runs(self) -> DataFrame:
        return self._limit(self.tables.crawl_runs)

    @cached_property
    def completed_runs(self) -> DataFrame:
        return self.runs.filter(F.col("completed_at").isNotNull())

    @cached_property
    def payloads(self) -> DataFrame:
        """Distinct payloads of registered sources with their registry columns.

        Deduplicated and joined once, then written partitioned by format:
        every format's job reads only its own responses instead of scanning
        and shuffling all bodies again.
        """
        landed = self._limit(self.tables.crawl_payloads)
        if self.parsers:
            names = bounded_broadcast(self.sources.select("source_name"))
            return with_registry(distinct_payloads(landed.join(names, "source_name", "left_semi")), self.sources)
        joined = with_registry(distinct_payloads(landed), self.sources)
        return materialize_table(joined, partition_by="parser")

    @cached_property
    def envelopes(self) -> DataFrame:
        return unwrap_envelopes(self.payloads)

    @cached_property
    def validated(self) -> DataFrame:
        return validation(self.payloads)

    @cached_property
    def failures(self) -> DataFrame:
        """Per run and source: whether it failed.  Written once, as finding out reads all list pages."""
        return materialize(isolate_failures(self.validated))

    @cached_property
    def selected(self) -> DataFrame:
        return select_sources(self.runs, self.sources)

    # -- normalization ----------------------------------------------------------
    def normalized_by_format(self) -> dict[str, DataFrame]:
        """Each format's normalization job over this crawl's payloads.

        The ten plans are independent and wide, so they are built (analyzed)
        on a few driver threads at once; nothing runs until they are used.
        """
        builders = self._format_jobs(self.payloads, self.envelopes)
        with ThreadPoolExecutor(max_workers=4) as pool:
            futures = {name: pool.submit(build) for name, build in builders.items()}
            return {name: future.result() for name, future in futures.items()}

    def normalized_format(self, parser: str) -> DataFrame:
        """Listings of one of the plan's formats alone; no other format's job runs."""
        return split_dropped(self._format_jobs(self.payloads, self.envelopes)[parser]())[0]

    def _format_jobs(self, p: DataFrame, env: DataFrame) -> dict[str, Callable[[], DataFrame]]:
        runs = self.runs
        return {
            "revize_json": lambda: feeds_json.normalize_revize(p),
            "tribe_events_api": lambda: feeds_json.normalize_tribe(p),
            "calendar_25live": lambda: feeds_json.normalize_25live(p),
            "presence_events": lambda: feeds_json.normalize_presence(p, runs),
            "month_grid": lambda: feeds_json.normalize_month_grid(env),
            "librarymarket": lambda: feeds_html.normalize_library_cards(p),
            "civicengage_microdata": lambda: feeds_html.normalize_microdata(p),
            "venue_cards": lambda: feeds_html.normalize_venue_cards(env),
            "generic_jsonld": lambda: feeds_html.normalize_jsonld(p),
            "webtrac_reader": lambda: feeds_agenda.normalize_markdown_agenda(p, runs),
        }

    @cached_property
    def candidates(self) -> DataFrame:
        """Normalized rows of every format, including rows dropped for missing title or start.

        Written once to the checkpoint folder: health, merge and every report
        read these rows, and the normalization plan is wide.
        """
        return materialize(union_feeds(list(self.normalized_by_format().values())), rows_per_file=LISTINGS_PER_FILE)

    @cached_property
    def normalized(self) -> DataFrame:
        return split_dropped(self.candidates)[0]

    @cached_property
    def dropped(self) -> DataFrame:
        return split_dropped(self.candidates)[1]

    # -- listings -------------------------------------------------------------------
    def eligible(self, rows: DataFrame) -> DataFrame:
        """Rows of completed runs from selected sources that did not fail.

        The rows stay where they are: they meet the runs with their needles and the failed
        sources, which are far fewer than all pairs of runs and sources.
        """
        done = bounded_broadcast(self.completed_runs.select(F.col("run_id").alias("_run"), "source_needles"))
        failed = bounded_broadcast(self.failures.filter("failed").select("run_id", "source_name"))
        chosen = (F.col("run_id") == F.col("_run")) & selects(F.col("source_needles"), F.col("source_name"))
        return rows.join(done, chosen, "left_semi").join(failed, ["run_id", "source_name"], "left_anti")

    @cached_property
    def resolved(self) -> DataFrame:
        """Eligible rows with registry defaults and declared-over-inferred metadata."""
        rows = apply_source_defaults(self.eligible(self.normalized), self.sources)
        return materialize(resolve_metadata(rows), rows_per_file=LISTINGS_PER_FILE)

    @cached_property
    def detail_pages(self) -> DataFrame:
        return feeds_html.detail_pages(self.payloads)

    @cached_property
    def enriched_microdata(self) -> DataFrame:
        rows = self.resolved.filter(F.col("parser") == "civicengage_microdata")
        return enrich_from_details(rows, self.detail_pages)

    @cached_property
    def listings_with_lineage(self) -> DataFrame:
        """Keyed listings with the extra columns (``payload_id``, ``parser``, declared values).

        Written once: health, merges, replays and reports all read these rows.
        """
        others = self.resolved.filter(F.col("parser") != "civicengage_microdata").withColumn(
            "enriched", F.lit(False)
        )
        rows = others.unionByName(self.enriched_microdata)
        rows = assign_ids(rows).withColumn("is_spam", F.lit(False))
        return materialize(rows, rows_per_file=LISTINGS_PER_FILE)

    @cached_property
    def crawl_listings(self) -> DataFrame:
        return self.listings_with_lineage.select(*CRAWL_LISTING_COLUMNS)

    # -- health ---------------------------------------------------------------------
    def source_health(self, listings: DataFrame | None = None) -> DataFrame:
        """Per completed run and selected source: listings contributed, status and message."""
        listings = self.crawl_listings if listings is None else listings
        keys = ["run_id", "source_name"]
        counts = listings.groupBy("run_id", "source_name").agg(F.count(F.lit(1)).alias("n"))
        sel = self.selected.join(self.completed_runs.select("run_id", "started_at"), "run_id", "inner")
        h = sel.join(self.failures, keys, "left").join(counts, keys, "left")
        parser = F.col("parser")
        status = (
            F.when(parser.isin(*PENDING_PARSERS), F.lit("pending"))
            .when(~parser.isin(*ACTIVE_PARSERS), F.lit("error"))
            .when(F.coalesce(F.col("failed"), F.lit(False)), F.lit("error"))
            .otherwise(F.lit("ok"))
        )
        message = (
            F.when(parser.isin(*PENDING_PARSERS), F.concat(F.lit("adapter pending for "), parser))
            .when(~parser.isin(*ACTIVE_PARSERS), F.concat(F.lit("unknown parser "), parser))
            .when(F.coalesce(F.col("failed"), F.lit(False)), F.col("first_message"))
        )
        h = h.withColumn("status", status).withColumn("message", message)
        events = F.when(F.col("status") == "ok", F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
        return h.select(
            "run_id",
            "source_ord",
            F.col("source_name").alias("source"),
            "kind",
            "url",
            events.alias("events"),
            "status",
            "message",
            "parser",
            "started_at",
        )
