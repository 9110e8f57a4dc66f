"""Readers for the landed crawl tables, always with a fixed schema (never inferred)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import prepare

FEED_SOURCES_SCHEMA = (
    "source_name string, url string, kind string, parser string, notes string, source_ord int, "
    "time_zone string, interest_flags array<string>, link_host string, closed_weekday int, locality string"
)

CRAWL_RUNS_SCHEMA = (
    "run_id bigint, started_at timestamp_ntz, completed_at timestamp_ntz, source_needles array<string>, "
    "catalog_path string, triggered_by string"
)

CRAWL_PAYLOADS_SCHEMA = (
    "payload_id bigint, run_id bigint, source_name string, role string, url string, page_no int, "
    "fetched_at timestamp_ntz, landed_at timestamp_ntz, http_status int, content_type string, "
    "body string, fetch_error string"
)

# The 16 columns every stored catalog has, in the stored (flat) form.
LEGACY_LISTINGS_SCHEMA = (
    "id string, title string, start_datetime string, end_datetime string, location string, "
    "source_url string, source_name string, category string, description string, raw_title string, "
    "source_event_id string, interest_flags string, is_spam int, scraped_at string, "
    "first_seen_at string, last_seen_at string"
)

# The 24-column stored form: the 16 above plus the eight price and access columns.
STORED_LISTINGS_SCHEMA = (
    "id string, title string, start_datetime string, end_datetime string, location string, "
    "source_url string, source_name string, category string, description string, raw_title string, "
    "source_event_id string, interest_flags string, is_spam int, price_text string, "
    "price_amount_min double, price_amount_max double, price_currency string, payment_required int, "
    "registration_required int, access_type string, joinability string, scraped_at string, "
    "first_seen_at string, last_seen_at string"
)

SCHEMAS = {
    "feed_sources": FEED_SOURCES_SCHEMA,
    "crawl_runs": CRAWL_RUNS_SCHEMA,
    "crawl_payloads": CRAWL_PAYLOADS_SCHEMA,
    "stored_listings": STORED_LISTINGS_SCHEMA,
    "legacy_listings": LEGACY_LISTINGS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """The five input tables of one data folder, read lazily with fixed schemas."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        prepare(self.spark)

    @cached_property
    def feed_sources(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "feed_sources")

    @cached_property
    def crawl_runs(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "crawl_runs")

    @cached_property
    def crawl_payloads(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "crawl_payloads")

    @cached_property
    def stored_listings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "stored_listings")

    @cached_property
    def legacy_listings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "legacy_listings")
