"""Catalog maintenance: typed form, schema evolution, backfill, merge and replay of crawl runs.

A catalog holds one row per listing id: the 20 listing fields plus three
audit times (``scraped_at``, ``first_seen_at``, ``last_seen_at``).  Stored
catalogs keep flags as JSON text and booleans as 0/1 integers; every job here
works on the typed form (:func:`typed_catalog`) and :func:`export_records`
turns listings back into the stored form.

Merging is set-based.  Each batch row carries a *version*
``(run started_at, run_id, source_ord, page_no, item_pos)``; for every id the
row with the greatest version wins, first-seen time is the earliest run that
contained the id, and ids never in a batch keep their stored values.  Because
"greatest version" and "earliest run" are associative and commutative, the
same fold gives one run's merge, the replay of all runs, and the streaming
ingest, whatever order runs arrive in and however often they are replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions import jsonv
from eventlake.operators.classify import METADATA_FIELDS, METADATA_TYPES, fill_gaps, with_inference
from eventlake.operators.listings import LISTING_FIELDS

AUDIT_FIELDS = ["scraped_at", "first_seen_at", "last_seen_at"]
CATALOG_COLUMNS = ["id"] + LISTING_FIELDS + AUDIT_FIELDS
# Columns of the 16-column catalogs written before price and access metadata existed.
LEGACY_FIELDS = [c for c in CATALOG_COLUMNS if c not in METADATA_FIELDS]
LISTING_TYPES = {
    **{c: "string" for c in LISTING_FIELDS},
    **METADATA_TYPES,
    "interest_flags": "array<string>",
    "is_spam": "boolean",
}
CATALOG_TYPES = {"id": "string", **LISTING_TYPES, **{c: "timestamp_ntz" for c in AUDIT_FIELDS}}
# Lineage of a batch row inside its run; later rows overwrite earlier ones.
LINEAGE_ORDER = ["source_ord", "page_no", "item_pos"]


# ---------------------------------------------------------------------------
# Stored form <-> typed form
# ---------------------------------------------------------------------------
def _flags_from_json(text: Column) -> Column:
    """JSON text of a string list to ``array<string>``; null, invalid JSON or a non-list gives null."""
    return F.when(jsonv.is_array(jsonv.parse(text)), F.from_json(text, "array<string>"))


def _bool_from_int(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(c != 0)


def typed_catalog(stored: DataFrame) -> DataFrame:
    """Typed form of a stored catalog of either column set.

    0/1 integers become booleans, flag JSON text becomes a list and audit text
    ``yyyy-MM-dd HH:mm:ss`` becomes a wall-clock timestamp; null stays null.
    Columns already in typed form are left as they are, so the step is
    idempotent.  Missing price and access columns are added as nulls.
    """
    types = dict(stored.dtypes)
    cols = {}
    for c in ("is_spam", "payment_required", "registration_required"):
        if c in types and types[c] != "boolean":
            cols[c] = _bool_from_int(F.col(c))
    if types.get("interest_flags") == "string":
        cols["interest_flags"] = _flags_from_json(F.col("interest_flags"))
    for c in AUDIT_FIELDS:
        if c in types and types[c] == "string":
            cols[c] = F.col(c).try_cast("timestamp_ntz")
    out = stored.withColumns(cols) if cols else stored
    for c in METADATA_FIELDS:
        if c not in types:
            out = out.withColumn(c, F.lit(None).cast(METADATA_TYPES[c]))
    return out.select(*[F.col(c).cast(CATALOG_TYPES[c]).alias(c) for c in CATALOG_COLUMNS])


def evolve_schema(stored: DataFrame, legacy: DataFrame) -> DataFrame:
    """Catalogs of the current and the old column set in one typed schema, tagged by ``origin``."""
    return (
        typed_catalog(stored)
        .withColumn("origin", F.lit("stored"))
        .unionByName(typed_catalog(legacy).withColumn("origin", F.lit("legacy")))
    )


def _json_string(x: Column) -> Column:
    """A JSON string literal with non-ASCII characters escaped as ``\\uXXXX`` (surrogate pairs above U+FFFF)."""
    quoted = F.regexp_extract(F.to_json(F.array(x)), r"^\[(.*)\]$", 1)

    def escape(ch: Column) -> Column:
        cp = F.ascii(ch)
        high = F.lit(0xD800) + F.shiftright(cp - 0x10000, 10)
        low = F.lit(0xDC00) + ((cp - 0x10000) % 1024)
        return (
            F.when(cp < 128, ch)
            .when(cp <= 0xFFFF, F.format_string("\\u%04x", cp))
            .otherwise(F.format_string("\\u%04x\\u%04x", high, low))
        )

    return F.array_join(F.transform(F.split(quoted, ""), escape), "")


def flags_to_json(flags: Column) -> Column:
    """Flag list as JSON text with ``", "`` between elements (``["parks", "civic"]``; ``[]`` when empty)."""
    inner = F.array_join(F.transform(F.coalesce(flags, F.array().cast("array<string>")), _json_string), ", ")
    return F.concat(F.lit("["), inner, F.lit("]"))


def _int_from_bool(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c, F.lit(1)).otherwise(F.lit(0))


def export_records(listings: DataFrame) -> DataFrame:
    """Flat stored form: raw title fallback, flags as JSON text, booleans as 0/1/null integers."""
    return listings.withColumns(
        {
            "raw_title": F.when(F.coalesce(F.length("raw_title"), F.lit(0)) == 0, F.col("title")).otherwise(
                F.col("raw_title")
            ),
            "interest_flags": flags_to_json(F.col("interest_flags")),
            "is_spam": _int_from_bool(F.coalesce(F.col("is_spam"), F.lit(False))),
            "payment_required": _int_from_bool(F.col("payment_required")),
            "registration_required": _int_from_bool(F.col("registration_required")),
        }
    )


# ---------------------------------------------------------------------------
# Backfill
# ---------------------------------------------------------------------------
def has_gap() -> Column:
    """Rows whose access values are missing or unknown, or whose price text or flags are null."""
    unknown = F.lit("unknown")
    return (
        F.col("access_type").isNull()
        | (F.col("access_type") == unknown)
        | F.col("joinability").isNull()
        | (F.col("joinability") == unknown)
        | F.col("price_text").isNull()
        | F.col("payment_required").isNull()
        | F.col("registration_required").isNull()
    )


def backfill_metadata(catalog: DataFrame) -> DataFrame:
    """Reclassify rows with gaps, filling only null values and ``unknown`` access values.

    Rows without a gap pass through untouched; the classifier runs only on
    the gap rows, and no shuffle is needed.
    """
    cols = catalog.columns
    gap = catalog.withColumn("_gap", has_gap())
    todo = with_inference(gap.filter("_gap"), out="_inferred")
    filled = fill_gaps({f: F.col(f) for f in METADATA_FIELDS}, F.col("_inferred"), True, False)
    todo = todo.withColumns(filled).select(*cols)
    return gap.filter(~F.col("_gap")).select(*cols).unionByName(todo)


def upgrade_legacy_catalog(legacy: DataFrame) -> DataFrame:
    """Old 16-column catalog with the eight price and access columns added and backfilled."""
    return backfill_metadata(typed_catalog(legacy))


# ---------------------------------------------------------------------------
# Batches
# ---------------------------------------------------------------------------
def _lineage_key() -> Column:
    return F.struct(*[F.col(c) for c in LINEAGE_ORDER])


def dedupe_last_write(listings: DataFrame) -> DataFrame:
    """Per run and id: the lineage of the last row (as sequential writes would leave it) and the row count.

    ``max_by`` is a partial aggregate, so a hot id is combined map-side
    before the shuffle.
    """
    g = listings.groupBy("run_id", "id").agg(
        F.max(_lineage_key()).alias("_last"), F.count(F.lit(1)).alias("rows")
    )
    return g.select("run_id", "id", *[F.col("_last")[c].alias(c) for c in LINEAGE_ORDER], "rows")


def versioned_batch(listings: DataFrame, runs: DataFrame) -> DataFrame:
    """Crawl listings with their run's catalog path, start time and version, ready to fold."""
    r = runs.select("run_id", "catalog_path", F.col("started_at").alias("_run_at"))
    b = listings.join(r, "run_id", "inner")
    version = F.struct(F.col("_run_at"), F.col("run_id"), *[F.col(c) for c in LINEAGE_ORDER])
    return b.select("catalog_path", "id", *LISTING_FIELDS, version.alias("_version"), F.col("_run_at"))


def newest_per_id(batch: DataFrame) -> DataFrame:
    """Per catalog and id: the newest occurrence's fields, its run time, and the earliest run time."""
    fields = F.struct(*[F.col(c) for c in LISTING_FIELDS])
    g = batch.groupBy("catalog_path", "id").agg(
        F.max_by(fields, F.col("_version")).alias("_fields"),
        F.max("_version").alias("_version"),
        F.min("_run_at").alias("_first_run_at"),
    )
    return g.select(
        "catalog_path",
        "id",
        *[F.col("_fields")[c].alias(c) for c in LISTING_FIELDS],
        "_version",
        "_first_run_at",
    )


# ---------------------------------------------------------------------------
# Catalog state and the fold
# ---------------------------------------------------------------------------
STATE_EXTRA = ["_version", "_stored", "_backfilled"]
VERSION_TYPE = (
    "struct<_run_at:timestamp_ntz,run_id:bigint,source_ord:int,page_no:int,item_pos:int>"
)


def initial_state(stored_typed: DataFrame, catalogs: DataFrame | list[str]) -> DataFrame:
    """Starting state of each catalog in ``catalogs(catalog_path)``: the stored rows, not yet touched by any run."""
    if isinstance(catalogs, list):
        catalogs = stored_typed.sparkSession.createDataFrame([(p,) for p in catalogs], "catalog_path string")
    return stored_typed.crossJoin(catalogs.select("catalog_path").distinct()).select(
        "catalog_path",
        *CATALOG_COLUMNS,
        F.lit(None).cast(VERSION_TYPE).alias("_version"),
        F.lit(True).alias("_stored"),
        F.lit(False).alias("_backfilled"),
    )


def _fold_rows(state: DataFrame, newest: DataFrame) -> DataFrame:
    """The keyed part of a fold: full outer join on (catalog, id), greater version wins."""
    s = state.alias("s")
    n = newest.alias("n")
    j = s.join(n, (F.col("s.catalog_path") == F.col("n.catalog_path")) & (F.col("s.id") == F.col("n.id")), "full_outer")
    in_s, in_n = F.col("s.id").isNotNull(), F.col("n.id").isNotNull()
    take_new = in_n & (~in_s | F.col("s._version").isNull() | (F.col("n._version") >= F.col("s._version")))
    out = []
    out.append(F.coalesce(F.col("s.catalog_path"), F.col("n.catalog_path")).alias("catalog_path"))
    out.append(F.coalesce(F.col("s.id"), F.col("n.id")).alias("id"))
    for c in LISTING_FIELDS:
        out.append(F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    stored = F.coalesce(F.col("s._stored"), F.lit(False))
    earliest = F.least(F.col("s.first_seen_at"), F.col("n._first_run_at"))
    first_seen = F.when(stored, F.col("s.first_seen_at")).otherwise(F.coalesce(earliest, F.col("n._first_run_at")))
    scraped = F.when(stored, F.col("s.scraped_at")).otherwise(first_seen)
    last_seen = F.when(take_new, F.col("n._version._run_at")).otherwise(F.col("s.last_seen_at"))
    out += [scraped.alias("scraped_at"), first_seen.alias("first_seen_at"), last_seen.alias("last_seen_at")]
    out.append(F.when(take_new, F.col("n._version")).otherwise(F.col("s._version")).alias("_version"))
    out.append(stored.alias("_stored"))
    out.append(F.coalesce(F.col("s._backfilled"), F.lit(False)).alias("_backfilled"))
    out.append(take_new.alias("_changed"))
    return j.select(*out)


def _backfill_untouched(state: DataFrame, backfill_catalogs: DataFrame) -> DataFrame:
    """Stored rows that no run has replaced are backfilled once their catalog received rows (no shuffle)."""
    bf = backfill_catalogs.select("catalog_path").distinct().withColumn("_bf", F.lit(True))
    marked = state.join(bf, "catalog_path", "left")
    needs = F.col("_stored") & F.col("_version").isNull() & ~F.col("_backfilled") & F.coalesce(F.col("_bf"), F.lit(False))
    marked = marked.withColumn("_needs", needs).drop("_bf")
    cols = [c for c in marked.columns if c != "_needs"]
    values = F.struct(*METADATA_FIELDS)
    todo = backfill_metadata(marked.filter("_needs").select(*cols, values.alias("_before"))).withColumns(
        {"_backfilled": F.lit(True), "_changed": ~F.col("_before").eqNullSafe(values)}
    )
    return marked.filter(~F.col("_needs")).select(*cols).unionByName(todo.select(*cols))


def fold_batch(state: DataFrame, newest: DataFrame, backfill_catalogs: DataFrame, by_month: bool = False) -> DataFrame:
    """Fold the newest batch rows into a catalog state.

    ``newest`` comes from :func:`newest_per_id`; ``backfill_catalogs`` lists
    the catalog paths that received a non-empty batch (stored rows of those
    catalogs are backfilled once).  For an id in both, the greater version
    wins, first-seen and scraped times keep the stored or earliest value and
    last-seen time is the winning run's start.  Folding the same batch twice,
    or two batches in either order, gives the same state.  ``_changed`` marks the
    rows that the batch wrote or the backfill filled.

    With ``by_month``, only the state's rows in start months present in the
    batch take part in the join; an id contains its start day, so a row never
    changes month, and the other months pass through without a shuffle.
    """
    if by_month:
        month = F.substring(F.col("start_datetime"), 1, 7)
        months = newest.select(month.alias("_month")).distinct()
        same_month = month == F.col("_month")
        folded = _fold_rows(state.join(months, same_month, "left_semi"), newest)
        others = state.join(months, same_month, "left_anti").withColumn("_changed", F.lit(False))
        return _backfill_untouched(folded.unionByName(others), backfill_catalogs)
    return _backfill_untouched(_fold_rows(state, newest), backfill_catalogs)


def catalog_paths_of(runs: DataFrame) -> list[str]:
    """Distinct catalog paths of completed runs, each of which becomes a written snapshot of its own."""
    rows = runs.filter(F.col("completed_at").isNotNull()).select("catalog_path").distinct().collect()
    return sorted(r[0] for r in rows)


def replay_runs(stored: DataFrame, runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Every catalog named by completed runs, rebuilt from the stored catalog and all of its runs' listings."""
    completed = runs.filter(F.col("completed_at").isNotNull())
    state = initial_state(typed_catalog(stored), completed)
    batch = versioned_batch(listings, completed)
    return fold_batch(state, newest_per_id(batch), batch.select("catalog_path"))


def merge_one_run(catalog: DataFrame, listings: DataFrame, run: DataFrame, backfill: bool = True) -> DataFrame:
    """Fold one run's listings into one typed catalog (backfilled first when the batch is not empty).

    ``run`` is a one-row DataFrame of the run; the result keeps the state
    columns so callers can tell inserted from updated ids.
    """
    run = run.select("run_id", "catalog_path", "started_at", "completed_at")
    path = F.lit("_")
    state = catalog.select(
        path.alias("catalog_path"),
        *CATALOG_COLUMNS,
        F.lit(None).cast(VERSION_TYPE).alias("_version"),
        F.lit(True).alias("_stored"),
        F.lit(False).alias("_backfilled"),
    )
    batch = versioned_batch(listings.join(run.select("run_id"), "run_id", "left_semi"), run)
    batch = batch.withColumn("catalog_path", path)
    marks = batch.select("catalog_path") if backfill else batch.select("catalog_path").limit(0)
    return fold_batch(state, newest_per_id(batch), marks, by_month=True)


def merge_catalog(catalog: DataFrame, listings: DataFrame, run: DataFrame) -> DataFrame:
    """Upsert one run's batch into a catalog without backfill, flagging inserted and updated ids."""
    merged = merge_one_run(catalog, listings, run, backfill=False)
    return merged.select(
        *CATALOG_COLUMNS,
        "_changed",
        (~F.col("_stored") & F.col("_version").isNotNull()).alias("inserted"),
        (F.col("_stored") & F.col("_version").isNotNull()).alias("updated"),
    )


# ---------------------------------------------------------------------------
# Per-run merge outcomes of a replay
# ---------------------------------------------------------------------------
def merge_outcomes(stored: DataFrame, runs: DataFrame, listings: DataFrame) -> DataFrame:
    """Per completed run, in replay order per catalog: rows written, distinct, new and updated ids, catalog size."""
    completed = runs.filter(F.col("completed_at").isNotNull()).select("run_id", "catalog_path", "started_at")
    written = listings.groupBy("run_id").agg(F.count(F.lit(1)).alias("written"))
    per_run_ids = listings.select("run_id", "id").distinct().join(completed, "run_id", "inner")
    order = F.struct("started_at", "run_id")
    first_run = per_run_ids.groupBy("catalog_path", "id").agg(F.min(order)["run_id"].alias("first_run_id"))
    stored_ids = stored.select("id").distinct().withColumn("_stored", F.lit(True))
    new_ids = first_run.join(stored_ids, "id", "left_anti")
    inserted = new_ids.groupBy(F.col("first_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("inserted"))
    distinct_ids = per_run_ids.groupBy("run_id").agg(F.count(F.lit(1)).alias("distinct_ids"))
    base_rows = stored.count()
    out = (
        completed.join(written, "run_id", "left")
        .join(distinct_ids, "run_id", "left")
        .join(inserted, "run_id", "left")
        .fillna(0, ["written", "distinct_ids", "inserted"])
        .withColumn("base_rows", F.lit(base_rows).cast("bigint"))
    )
    w = Window.partitionBy("catalog_path").orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    out = out.withColumn("catalog_rows", F.col("base_rows") + F.sum("inserted").over(w))
    return out.select(
        "run_id",
        "catalog_path",
        F.col("written").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        F.col("inserted").cast("bigint"),
        (F.col("distinct_ids") - F.col("inserted")).cast("bigint").alias("updated"),
        F.col("catalog_rows").cast("bigint"),
    )
