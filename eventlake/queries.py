"""Named jobs over one data folder, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` holds the landed crawl tables (``feed_sources``, ``crawl_runs``,
``crawl_payloads``) and the stored catalogs (``stored_listings``,
``legacy_listings``) as Parquet.  Jobs that write (catalog snapshots, stream
state) put their output under the session's shared folders: catalogs under
``eventlake.warehouse.root`` (else ``spark.sql.warehouse.dir``), stream
checkpoints under ``spark.checkpoint.dir``.  Parameters such as a run id or an
``as_of`` date have data-derived defaults, documented per job.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.dates import first_start, to_local_text
from eventlake.functions.keys import listing_key
from eventlake.functions.links import digits_after, query_value
from eventlake.functions import jsonv
from eventlake.functions import text as txt
from eventlake.functions.text import clean
from eventlake.operators import catalog as cat
from eventlake.operators import classify as cls
from eventlake.operators import drift, feeds_agenda, feeds_json, identity, notices, places, publishing
from eventlake.operators import yield_breaks
from eventlake.operators import listings as lst
from eventlake.plans.crawl import CrawlPlan
from eventlake.session import checkpoint_dir, materialize, prepare
from eventlake.sources import payloads as pl, registry
from eventlake.sources.tables import Tables
from eventlake.streaming.late import LateResponses

log = logging.getLogger(__name__)

MAIN_CATALOG = "warehouse/catalog"


TABLE_NAMES = ("feed_sources", "crawl_runs", "crawl_payloads", "stored_listings", "legacy_listings")
_PLANS: dict[tuple[str, str, str], CrawlPlan] = {}


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """A digest of the input tables' files (names, sizes, modification times)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in TABLE_NAMES:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()


def _plan(spark: SparkSession, data_dir: str) -> CrawlPlan:
    """The crawl of a data folder, shared by the jobs of one application while its inputs are unchanged.

    The crawl writes its intermediate tables (payloads by format, normalized
    rows, resolved and keyed listings) once; later jobs over the same input
    files read them instead of crawling again.
    """
    prepare(spark)
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_fingerprint(spark, data_dir))
    plan = _PLANS.get(key)
    if plan is None:
        plan = _PLANS[key] = CrawlPlan(Tables(spark, data_dir))
    return plan


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(prepare(spark), data_dir)


def _formats(spark: SparkSession, data_dir: str, *parsers: str) -> CrawlPlan:
    """A plan that reads only the responses of these formats' sources."""
    return CrawlPlan(_tables(spark, data_dir), parsers=parsers)


# ---------------------------------------------------------------------------
# The crawl
# ---------------------------------------------------------------------------
def crawl_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified, enriched and keyed listings of every completed run, one row per listing item."""
    return _plan(spark, data_dir).crawl_listings


def export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl listings in the flat stored form (raw title fallback, flags JSON, 0/1 booleans)."""
    out = cat.export_records(_plan(spark, data_dir).crawl_listings)
    return out.select(
        "run_id", "source_ord", "page_no", "item_pos", "id", "title", "raw_title", "interest_flags", "is_spam",
        "payment_required", "registration_required", "access_type", "joinability",
    )


# ---------------------------------------------------------------------------
# Registry, payloads and routing
# ---------------------------------------------------------------------------
def source_registry(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = ()) -> DataFrame:
    """Tracked sources with format status and validity, optionally limited to some kinds."""
    return registry.source_registry(_tables(spark, data_dir).feed_sources, kinds)


def select_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each crawl run, the registry sources its needles select."""
    t = _tables(spark, data_dir)
    return registry.select_sources(t.crawl_runs, t.feed_sources).select("run_id", "source_name", "source_ord", "parser")


def scan_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed responses with their fetch outcome, size and lateness."""
    return pl.scan_payloads(_tables(spark, data_dir).crawl_payloads)


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner feeds of month-grid and venue-card wrappers."""
    return _formats(spark, data_dir, "month_grid", "venue_cards").envelopes.select("payload_id", "run_id", "source_name", "parser", "inner", "error")


def assemble_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged calendar-API pages per run and source with the feed's reported totals."""
    return pl.assemble_pages(_formats(spark, data_dir, "tribe_events_api").payloads)


def route_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct response with its registry entry and format route."""
    t = _tables(spark, data_dir)
    return registry.route_payloads(pl.distinct_payloads(t.crawl_payloads), t.feed_sources)


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and active source: whether any list response failed, and the first failure."""
    return _formats(spark, data_dir, *registry.ACTIVE_PARSERS).failures.select("run_id", "source_name", "failed", "first_error")


# ---------------------------------------------------------------------------
# Normalization
# ---------------------------------------------------------------------------
UNION_COLUMNS = [
    "parser", "payload_id", "item_pos", "run_id", "source_name", "title", "start_datetime", "end_datetime",
    "location", "source_url", "source_event_id",
]


def _normalized(spark: SparkSession, data_dir: str, parser: str, columns: list[str]) -> DataFrame:
    rows = _formats(spark, data_dir, parser).normalized_format(parser)
    declared = {c: F.col(f"decl_{c}").alias(c) for c in cls.DECLARED_FIELDS}
    return rows.select(*[declared.get(c, F.col(c)) for c in columns])


BASE = ["payload_id", "item_pos", "run_id"]


def normalize_revize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat JSON calendar arrays become listings."""
    return _normalized(spark, data_dir, "revize_json", BASE + [
        "source_name", "title", "raw_title", "start_datetime", "end_datetime", "location", "category",
        "description", "source_url", "source_event_id"])


def normalize_tribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paged calendar-API pages become listings with declared cost."""
    return _normalized(spark, data_dir, "tribe_events_api", BASE + [
        "source_name", "title", "raw_title", "start_datetime", "end_datetime", "location", "category",
        "description", "source_url", "source_event_id", "price_text"])


def normalize_25live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campus feed items become listings with cancellation prefix and declared payment and sign-up."""
    return _normalized(spark, data_dir, "calendar_25live", BASE + [
        "title", "raw_title", "start_datetime", "end_datetime", "location", "category", "description",
        "source_url", "source_event_id", "price_text", "payment_required", "registration_required",
        "access_type", "joinability"])


def normalize_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current campus-platform items become listings in local wall time."""
    return _normalized(spark, data_dir, "presence_events", BASE + [
        "title", "raw_title", "start_datetime", "end_datetime", "location", "category", "description",
        "source_url", "source_event_id", "registration_required", "access_type", "joinability"])


def normalize_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested month grids become one listing per grid item id."""
    return _normalized(spark, data_dir, "month_grid", BASE + [
        "title", "start_datetime", "location", "category", "description", "source_url", "source_event_id",
        "registration_required", "access_type", "joinability"])


def normalize_library_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Library event cards become listings."""
    return _normalized(spark, data_dir, "librarymarket", BASE + [
        "source_name", "title", "raw_title", "start_datetime", "location", "category", "description",
        "source_url", "source_event_id"])


def normalize_microdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """schema.org Event microdata blocks become listings."""
    return _normalized(spark, data_dir, "civicengage_microdata", BASE + [
        "title", "start_datetime", "location", "category", "description", "source_url", "source_event_id"])


def normalize_venue_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Venue event cards become listings with the ticket tier as declared price and access."""
    return _normalized(spark, data_dir, "venue_cards", BASE + [
        "title", "start_datetime", "location", "category", "description", "source_url", "source_event_id",
        "price_text", "payment_required", "registration_required", "access_type", "joinability"])


def normalize_jsonld(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON-LD Event objects become listings."""
    return _normalized(spark, data_dir, "generic_jsonld", BASE + [
        "source_name", "title", "start_datetime", "location", "category", "description", "source_url"])


def normalize_markdown_agenda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed markdown bullets become dated listings for the crawl's month."""
    return _normalized(spark, data_dir, "webtrac_reader", BASE + [
        "title", "raw_title", "start_datetime", "end_datetime", "category", "source_url", "source_event_id"])


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All formats' normalized listings in one table, duplicates kept."""
    return _plan(spark, data_dir).normalized.select(*UNION_COLUMNS)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of feed items dropped for an empty title or an unreadable start."""
    return _plan(spark, data_dir).dropped.select(
        "payload_id", "item_pos", "run_id", "source_name", F.col("drop_reason").alias("reason")
    )


def _defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = _plan(spark, data_dir)
    return lst.apply_source_defaults(plan.normalized, plan.sources)


def apply_source_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry defaults for source name and URL, and the source's interest flags."""
    return _defaulted(spark, data_dir).select("payload_id", "item_pos", "source_name", "source_url", "interest_flags")


def declared_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and access values that structured feed fields declare, before inference."""
    rows = _plan(spark, data_dir).normalized
    declared = [F.col(f"decl_{c}").alias(c) for c in cls.DECLARED_FIELDS]
    any_ = F.lit(False)
    for c in cls.DECLARED_FIELDS:
        any_ = any_ | F.col(f"decl_{c}").isNotNull()
    return rows.select("payload_id", "item_pos", "parser", *declared, any_.alias("declared_any"))


def resolve_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared values beat inferred ones, field by field."""
    return lst.resolve_metadata(_defaulted(spark, data_dir)).select("payload_id", "item_pos", *cls.METADATA_FIELDS)


def enrich_from_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microdata listings updated from their detail pages, then classified a second time."""
    plan = _formats(spark, data_dir, "civicengage_microdata")
    rows = lst.resolve_metadata(lst.apply_source_defaults(plan.normalized_format("civicengage_microdata"), plan.sources))
    out = lst.enrich_from_details(rows, plan.detail_pages)
    return out.select(
        "payload_id", "item_pos", "description", "location", "enriched", "price_text", "payment_required",
        "registration_required", "access_type", "joinability",
    )


# ---------------------------------------------------------------------------
# Column standardization
# ---------------------------------------------------------------------------
ITEM_PARSERS = ("revize_json", "calendar_25live", "presence_events", "tribe_events_api")


def _json_items(plan: CrawlPlan) -> DataFrame:
    """Object elements of the JSON array feeds and of the paged API's events arrays."""
    p = plan.payloads
    parts = []
    for parser in ("revize_json", "calendar_25live", "presence_events"):
        parts.append(feeds_json._array_items(feeds_json.list_payloads_of(p, parser)))
    t = feeds_json.list_payloads_of(p, "tribe_events_api").withColumn("_v", jsonv.parse(F.col("body")))
    _, is_obj = pl.top_level(F.col("_v"), F.col("body"))
    parts.append(feeds_json.explode_items(t, F.when(is_obj, jsonv.elements(jsonv.field(F.col("_v"), "events")))))
    out = parts[0].select(*feeds_json.PAYLOAD_COLUMNS, "item_pos", "item")
    for part in parts[1:]:
        out = out.unionByName(part.select(*feeds_json.PAYLOAD_COLUMNS, "item_pos", "item"))
    return out


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed titles and their cleaned form."""
    items = _json_items(_formats(spark, data_dir, *ITEM_PARSERS))
    raw = feeds_json.s("title")
    return items.select("payload_id", "item_pos", raw.alias("raw"), clean(raw).alias("cleaned"))


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """HTML descriptions, possibly percent-encoded, as plain cleaned text."""
    items = _json_items(_formats(spark, data_dir, *ITEM_PARSERS))
    field = F.when(F.col("parser") == "revize_json", F.lit("desc")).otherwise(F.lit("description"))
    raw = F.when(F.col("parser") == "revize_json", feeds_json.s("desc")).otherwise(feeds_json.s("description"))
    out = items.select("payload_id", "item_pos", field.alias("field"), raw.alias("raw"))
    return out.withColumn("plain", F.when(F.col("raw").isNotNull(), txt.strip_markup(F.col("raw"))))


def standardize_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written grid dates and time ranges read as the first start, to the minute."""
    items = feeds_json.grid_date_and_time(feeds_json.grid_items(_formats(spark, data_dir, "month_grid").envelopes))
    start = first_start(F.col("date_text"), F.col("time_text"))
    return items.select("payload_id", "item_pos", "date_text", "time_text", start.alias("start"))


def localize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campus-platform instants as local wall-clock text with seconds."""
    plan = _formats(spark, data_dir, "presence_events")
    p = feeds_json.list_payloads_of(plan.payloads, "presence_events")
    items = feeds_json._array_items(p, extra=["time_zone"])
    raw = feeds_json.first_nonempty_string("startDateTimeUtc", "start")
    return items.select(
        "payload_id", "item_pos", F.nullif(clean(raw), F.lit("")).alias("raw"), to_local_text(raw, F.col("time_zone")).alias("local")
    )


def infer_agenda_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates of timed agenda bullets: a new day whenever the start time goes backwards."""
    plan = _formats(spark, data_dir, "webtrac_reader")
    b = feeds_agenda.infer_agenda_dates(feeds_agenda.agenda_bullets(plan.payloads, plan.runs))
    return b.select("payload_id", "item_pos", feeds_agenda._hhmm(F.col("start_min")).alias("start_time"), "agenda_date")


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First grid item per item id within each payload, with how many copies it had."""
    items = feeds_json.grid_items(_formats(spark, data_dir, "month_grid").envelopes).filter("_eligible")
    return items.groupBy("payload_id", F.col("item_id")).agg(
        F.min("item_pos").alias("item_pos"), F.count(F.lit(1)).cast("int").alias("copies")
    )


def dedupe_last_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and id, the lineage of the row sequential writes would leave, and how many rows shared it."""
    return cat.dedupe_last_write(_plan(spark, data_dir).crawl_listings)


def filter_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campus-platform items with their comparison time and whether they are current at crawl time."""
    plan = _formats(spark, data_dir, "presence_events")
    return feeds_json.presence_items(plan.payloads, plan.runs).select("payload_id", "item_pos", "compare_at", "kept")


# ---------------------------------------------------------------------------
# Classification over the stored catalog
# ---------------------------------------------------------------------------
def _stored_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _tables(spark, data_dir).stored_listings.select("id", "title", "description", "category", "source_name")
    return cls.with_inference(stored, keep_signals=True)


def extract_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollar amounts near a fee word and not near a concession price."""
    stored = _tables(spark, data_dir).stored_listings
    text = cls.listing_text(F.col("title"), F.col("description"), F.col("category"), F.col("source_name"))
    return stored.select("id", cls.price_amounts(text).alias("amounts"))


def access_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The free, drop-in, registration, meeting, market and class-series signals of each listing."""
    out = _stored_inference(spark, data_dir)
    return out.select("id", *[F.col(f"_sig_{k}").alias(k) for k in ("free", "drop_in", "registration", "meeting", "market", "series")])


def summarize_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, display text, currency and payment flag from amounts and signals."""
    out = _stored_inference(spark, data_dir)
    return out.select("id", *[F.col("inferred")[c].alias(c) for c in cls.PRICE_FIELDS])


def classify_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight price and access fields inferred from the listing text alone."""
    out = _stored_inference(spark, data_dir)
    return out.select("id", *[F.col("inferred")[c].alias(c) for c in cls.METADATA_FIELDS])


def assign_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored listing's content key, and whether it equals the stored id."""
    s = _tables(spark, data_dir).stored_listings
    key = listing_key(F.col("title"), F.col("start_datetime"), F.col("location"), F.col("source_event_id"))
    return s.select("id", key.alias("key")).withColumn("matches", F.col("key") == F.col("id"))


# ---------------------------------------------------------------------------
# Catalog maintenance
# ---------------------------------------------------------------------------
def _typed_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.typed_catalog(_tables(spark, data_dir).stored_listings)


def backfill_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with gaps reclassified, filling only null and unknown values."""
    out = cat.backfill_metadata(_typed_stored(spark, data_dir))
    return out.select("id", "title", "source_name", *cls.METADATA_FIELDS, "last_seen_at")


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and legacy catalogs in one typed schema."""
    t = _tables(spark, data_dir)
    out = cat.evolve_schema(t.stored_listings, t.legacy_listings)
    return out.select(
        "origin", "id", "title", "interest_flags", "is_spam", "price_text", "payment_required",
        "registration_required", "access_type", "joinability", "first_seen_at", "last_seen_at",
    )


def first_completed_run(runs: DataFrame) -> DataFrame:
    """The earliest completed run (by start time, then id) as a one-row DataFrame."""
    return runs.filter(F.col("completed_at").isNotNull()).orderBy("started_at", "run_id").limit(1)


def _run_by_id(runs: DataFrame, run_id: int | None) -> DataFrame:
    if run_id is None:
        return first_completed_run(runs)
    return runs.filter((F.col("run_id") == run_id) & F.col("completed_at").isNotNull())


def _replay(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = _plan(spark, data_dir)
    return cat.replay_runs(plan.tables.stored_listings, plan.runs, plan.crawl_listings)


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per completed run in replay order: rows written, distinct, new and updated ids, catalog size."""
    plan = _plan(spark, data_dir)
    return cat.merge_outcomes(plan.tables.stored_listings, plan.runs, plan.crawl_listings)


# ---------------------------------------------------------------------------
# Run reports
# ---------------------------------------------------------------------------
def _health(plan: CrawlPlan) -> DataFrame:
    return plan.source_health(plan.crawl_listings)


def price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose declared price text disagrees with the price inferred from their own text."""
    rows = _plan(spark, data_dir).listings_with_lineage.filter(F.col("decl_price_text").isNotNull())
    rows = cls.with_inference(rows, out="_again")
    inferred = F.col("_again.price_text")
    return rows.filter(inferred.isNotNull() & (inferred != F.col("decl_price_text"))).select(
        "run_id", "source_ord", "page_no", "item_pos", "id",
        F.col("decl_price_text").alias("declared_price_text"), inferred.alias("inferred_price_text"),
        "price_amount_min", "price_amount_max",
    )


def _main_catalog(spark: SparkSession, data_dir: str) -> tuple[CrawlPlan, DataFrame, DataFrame]:
    plan = _plan(spark, data_dir)
    listings = plan.crawl_listings
    replayed = cat.replay_runs(plan.tables.stored_listings, plan.runs, listings)
    main = materialize(replayed.filter(F.col("catalog_path") == MAIN_CATALOG))
    return plan, listings, main


def listing_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the main catalog grouped into real listings by shared source ids and links."""
    plan, _, main = _main_catalog(spark, data_dir)
    return identity.identity_groups(main, plan.sources)


def class_series_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class series of the main catalog with first, next and last session."""
    _, _, main = _main_catalog(spark, data_dir)
    return publishing.class_series(main)


def class_recurrence_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly rule and its exceptions behind each class series of the main catalog."""
    _, _, main = _main_catalog(spark, data_dir)
    return publishing.class_recurrence_rules(main)


def locate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known places named in the text of the main catalog's listings without a location."""
    _, _, main = _main_catalog(spark, data_dir)
    return places.locate_listings(main)


def listing_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word index of the stored listings, written in order of its terms so that one can be looked up alone."""
    index = publishing.search_index(_tables(spark, data_dir).stored_listings)
    return materialize(index.repartitionByRange("term", "id").sortWithinPartitions("term", "id"))


def access_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access type that text rules infer next to the one that feeds declare."""
    rows = _plan(spark, data_dir).listings_with_lineage.filter("decl_access_type is not null")
    inferred = F.coalesce(F.col("_again.access_type"), F.lit("unknown"))
    return publishing.rule_accuracy(
        cls.with_inference(rows, out="_again").select("parser", "id", F.col("decl_access_type").alias("declared"), inferred.alias("inferred"))
    )


# ---------------------------------------------------------------------------
# Feeds and catalogs over time
# ---------------------------------------------------------------------------
def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that JSON feeds gained, lost or sent with another type since their previous crawl."""
    plan = _formats(spark, data_dir, *ITEM_PARSERS, "month_grid")
    columns = ["source_name", "run_id", "item"]
    items = _json_items(plan).select(*columns).unionByName(feeds_json.grid_items(plan.envelopes).select(*columns))
    return drift.feed_field_drift(items, plan.runs, plan.failures)


def schedule_change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events canceled, reinstated, renamed, moved or rescheduled since they were last seen."""
    plan = _plan(spark, data_dir)
    return notices.schedule_changes(plan.tables.stored_listings, plan.runs, plan.crawl_listings)
