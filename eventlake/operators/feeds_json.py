"""Normalization jobs for the JSON feed formats.

Each job takes the distinct list payloads of its format (with their registry
columns) and returns candidate listing rows in the common normalized form
(:data:`NORMALIZED_COLUMNS`).  Rows that lost their title or start carry a
``drop_reason`` and are kept apart by :func:`eventlake.operators.listings.split_dropped`.
Bodies are parsed once as VARIANT; array elements that are not objects are
skipped without affecting the rest of the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions import jsonv
from eventlake.functions.dates import first_start, iso_instant_utc, to_local_text
from eventlake.functions.links import origin
from eventlake.functions.text import (
    clean,
    clean_all,
    clean_or_null,
    join_non_empty,
    non_empty,
    strip_markup,
    strip_markup_all,
    title_case_words,
    unicode_strip,
)
from eventlake.operators.classify import NO_REGISTRATION_ACCESS, REGISTRATION_ACCESS
from eventlake.sources.payloads import top_level

PAYLOAD_COLUMNS = ["payload_id", "run_id", "source_name", "source_ord", "page_no", "parser", "source_url_default"]
LISTING_COLUMNS = [
    "title",
    "raw_title",
    "start_datetime",
    "end_datetime",
    "location",
    "category",
    "description",
    "source_url",
    "source_event_id",
]
DECLARED_COLUMNS = [
    "decl_price_text",
    "decl_payment_required",
    "decl_registration_required",
    "decl_access_type",
    "decl_joinability",
]
NORMALIZED_COLUMNS = PAYLOAD_COLUMNS + ["item_pos"] + LISTING_COLUMNS + DECLARED_COLUMNS + ["drop_reason"]
NORMALIZED_TYPES = {
    "payload_id": "bigint",
    "run_id": "bigint",
    "source_name": "string",
    "source_ord": "int",
    "page_no": "int",
    "parser": "string",
    "source_url_default": "string",
    "item_pos": "int",
    "decl_payment_required": "boolean",
    "decl_registration_required": "boolean",
    "drop_reason": "string",
}


def as_normalized(df: DataFrame) -> DataFrame:
    """Project to the common normalized columns, filling absent ones with typed nulls."""
    cols = []
    for c in NORMALIZED_COLUMNS:
        t = NORMALIZED_TYPES.get(c, "string")
        cols.append(F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def drop_reason(title: Column, start: Column) -> Column:
    return F.when(F.coalesce(F.length(title), F.lit(0)) == 0, F.lit("no_title")).when(
        F.coalesce(F.length(start), F.lit(0)) == 0, F.lit("no_start")
    )


def list_payloads_of(payloads: DataFrame, parser: str) -> DataFrame:
    return payloads.filter((F.col("role") == "list") & (F.col("http_status") == 200) & (F.col("parser") == parser))


def explode_items(p: DataFrame, items: Column, extra: list[str] = ()) -> DataFrame:
    """One row per object element of ``items`` with its 0-based position as ``item_pos``."""
    keep = PAYLOAD_COLUMNS + [c for c in extra if c not in PAYLOAD_COLUMNS]
    out = p.select(*keep, F.posexplode(items).alias("item_pos", "item"))
    return out.filter(jsonv.is_object(F.col("item")))


def f(name: str) -> Column:
    """A field of the current item."""
    return jsonv.field(F.col("item"), name)


def s(name: str) -> Column:
    """A string field of the current item (other JSON types read as null)."""
    return jsonv.as_string(f(name))


def first_truthy_text(*names: str) -> Column:
    """Text of the first truthy field among ``names`` (strings as is, numbers as digits)."""
    out = None
    for name in reversed(names):
        v = f(name)
        text = F.when(jsonv.is_boolean(v), F.lit("True")).otherwise(jsonv.as_text(v))
        pick = F.when(jsonv.truthy(v), text)
        out = pick if out is None else F.coalesce(pick, out)
    return out


def first_truthy_string(*names: str) -> Column:
    """The first field among ``names`` that is truthy, when it is a string."""
    out = None
    for name in reversed(names):
        v = f(name)
        pick = F.when(jsonv.truthy(v), jsonv.as_string(v))
        out = pick if out is None else F.when(jsonv.truthy(v), jsonv.as_string(v)).otherwise(out)
    return out


def read_fields(items: DataFrame, fields: dict[str, Column], keep: list[str] = ()) -> DataFrame:
    """Each of ``fields`` of the items in a column of its own, without the items themselves.

    Cleaning looks at a value several times and sends rows to Python and back.  Read here first,
    a field is searched for once, and no row carries its whole item along.
    """
    return items.select(*PAYLOAD_COLUMNS, "item_pos", *keep, *[value.alias(name) for name, value in fields.items()])


def _array_items(p: DataFrame, extra: list[str] = ()) -> DataFrame:
    p = p.withColumn("_v", jsonv.parse(F.col("body")))
    is_arr, _ = top_level(F.col("_v"), F.col("body"))
    return explode_items(p, F.when(is_arr, jsonv.elements(F.col("_v"))), extra)


# ---------------------------------------------------------------------------
# Flat calendar arrays (revize_json)
# ---------------------------------------------------------------------------
def normalize_revize(payloads: DataFrame) -> DataFrame:
    """Flat JSON arrays: percent-encoded HTML descriptions, id falling back to ``rid``."""
    items = _array_items(list_payloads_of(payloads, "revize_json"))
    names = ["title", "start", "end", "location", "primary_calendar_name", "desc", "url"]
    items = read_fields(items, {name: s(name) for name in names} | {"id": first_truthy_text("id", "rid")})
    out = items.select(
        *PAYLOAD_COLUMNS,
        "item_pos",
        clean(F.col("title")).alias("title"),
        clean(F.col("start")).alias("start_datetime"),
        clean_or_null(F.col("end")).alias("end_datetime"),
        clean_or_null(F.col("location")).alias("location"),
        clean_or_null(F.col("primary_calendar_name")).alias("category"),
        strip_markup(F.col("desc")).alias("description"),
        F.coalesce(clean_or_null(F.col("url")), F.col("source_url_default")).alias("source_url"),
        clean_or_null(F.col("id")).alias("source_event_id"),
    )
    out = out.withColumn("raw_title", F.col("title"))
    out = out.withColumn("drop_reason", drop_reason(F.col("title"), F.col("start_datetime")))
    return as_normalized(out)


# ---------------------------------------------------------------------------
# Paged calendar API (tribe_events_api)
# ---------------------------------------------------------------------------
def _first_space_to_t(c: Column) -> Column:
    return F.regexp_replace(c, r"^([^ ]*) ", "$1T")


def normalize_tribe(payloads: DataFrame) -> DataFrame:
    """Calendar-API pages: venue object or list, joined category names, declared cost."""
    p = list_payloads_of(payloads, "tribe_events_api").withColumn("_v", jsonv.parse(F.col("body")))
    _, is_obj = top_level(F.col("_v"), F.col("body"))
    items = explode_items(p, F.when(is_obj, jsonv.elements(jsonv.field(F.col("_v"), "events"))))
    venue = f("venue")
    venue_first = F.when(jsonv.is_array(venue), F.try_element_at(jsonv.elements(venue), F.lit(1))).otherwise(venue)
    items = items.withColumn("_venue", F.when(jsonv.truthy(venue), venue_first))
    items = items.withColumn("_venue", F.when(jsonv.is_object(F.col("_venue")), F.col("_venue")))

    def vfield(name):
        return jsonv.field(F.col("_venue"), name)

    venue_name = F.when(jsonv.truthy(vfield("venue")), jsonv.as_string(vfield("venue"))).otherwise(
        jsonv.as_string(vfield("name"))
    )
    cats = jsonv.elements(f("categories"))
    cat_names = F.transform(
        F.filter(cats, lambda c: jsonv.is_object(c)), lambda c: jsonv.as_string(jsonv.field(c, "name"))
    )
    names = ["title", "start_date", "end_date", "description", "url", "cost"]
    others = {
        "venue": venue_name,
        "city": jsonv.as_string(vfield("city")),
        "categories": cat_names,
        "id": first_truthy_text("id"),
    }
    items = read_fields(items, {name: s(name) for name in names} | others)
    out = items.select(
        *PAYLOAD_COLUMNS,
        "item_pos",
        clean(F.col("title")).alias("title"),
        _first_space_to_t(clean(F.col("start_date"))).alias("start_datetime"),
        non_empty(_first_space_to_t(clean(F.col("end_date")))).alias("end_datetime"),
        join_non_empty([clean(F.col("venue")), clean(F.col("city"))]).alias("location"),
        F.array_join(F.filter(clean_all(F.col("categories")), lambda x: x != ""), ", ").alias("_cats"),
        strip_markup(F.col("description")).alias("description"),
        F.coalesce(clean_or_null(F.col("url")), F.col("source_url_default")).alias("source_url"),
        clean_or_null(F.col("id")).alias("source_event_id"),
        clean_or_null(F.col("cost")).alias("decl_price_text"),
    )
    out = out.withColumn("category", non_empty(F.col("_cats"))).withColumn("raw_title", F.col("title"))
    out = out.withColumn("drop_reason", drop_reason(F.col("title"), F.col("start_datetime")))
    return as_normalized(out)


# ---------------------------------------------------------------------------
# Campus feed with custom fields (calendar_25live)
# ---------------------------------------------------------------------------
def _last_custom_value(fields: Column, label: str) -> Column:
    matches = F.filter(fields, lambda x: (F.lower(x["label"]) == label) & (x["label"] != "") & x["value"].isNotNull())
    return F.try_element_at(matches, F.lit(-1))["value"]


def normalize_25live(payloads: DataFrame) -> DataFrame:
    """Campus feed: cancellation prefix, custom fields, declared payment and sign-up."""
    items = _array_items(list_payloads_of(payloads, "calendar_25live"))
    cfs = F.filter(jsonv.elements(f("customFields")), lambda x: jsonv.is_object(x))
    labels = F.transform(cfs, lambda x: jsonv.as_string(jsonv.field(x, "label")))
    values = F.transform(cfs, lambda x: jsonv.as_string(jsonv.field(x, "value")))
    names = ["title", "description", "startDateTime", "endDateTime", "location", "categoryCalendar", "template"]
    others = {
        "labels": labels,
        "values": values,
        "canceled": jsonv.truthy(f("canceled")),
        "sign_up": jsonv.truthy(f("openSignUp")),
        "pays": jsonv.json_true(f("requiresPayment")),
        "link": first_truthy_string("permaLinkUrl", "webLink"),
        "id": first_truthy_text("eventID"),
    }
    items = read_fields(items, {name: s(name) for name in names} | others)
    items = items.withColumns(
        {
            "_labels": clean_all(F.col("labels")),
            "_stripped": strip_markup_all(F.col("values")),
            "_cleaned": clean_all(F.col("values")),
        }
    )
    fields = F.transform(
        F.arrays_zip(F.col("_labels"), F.col("_stripped"), F.col("_cleaned")),
        lambda z: F.struct(
            z["_labels"].alias("label"), F.coalesce(z["_stripped"], non_empty(z["_cleaned"])).alias("value")
        ),
    )
    items = items.withColumn("_fields", fields)
    items = items.withColumn("_reg", _last_custom_value(F.col("_fields"), "registration"))
    items = items.withColumn("_org", _last_custom_value(F.col("_fields"), "organization"))
    items = items.withColumn("raw_title", clean(F.col("title")))
    canceled = F.col("canceled") & ~F.lower(F.col("raw_title")).startswith("canceled")
    registers = F.col("sign_up") | F.col("_reg").isNotNull()
    pays = F.col("pays")
    desc = join_non_empty(
        [strip_markup(F.col("description")), F.when(F.col("_reg").isNotNull(), F.concat(F.lit("Registration: "), F.col("_reg")))],
        " ",
    )
    out = items.select(
        *PAYLOAD_COLUMNS,
        "item_pos",
        "raw_title",
        F.when(canceled, F.concat(F.lit("CANCELED - "), F.col("raw_title"))).otherwise(F.col("raw_title")).alias("title"),
        clean(F.col("startDateTime")).alias("start_datetime"),
        clean_or_null(F.col("endDateTime")).alias("end_datetime"),
        strip_markup(F.col("location")).alias("location"),
        join_non_empty(
            [
                F.coalesce(clean_or_null(F.col("categoryCalendar")), clean_or_null(F.col("template"))),
                title_case_words(F.col("_org")),
            ]
        ).alias("category"),
        desc.alias("description"),
        F.coalesce(clean_or_null(F.col("link")), F.col("source_url_default")).alias("source_url"),
        clean_or_null(F.col("id")).alias("source_event_id"),
        F.when(pays, F.lit("Payment required")).alias("decl_price_text"),
        F.when(pays, F.lit(True)).alias("decl_payment_required"),
        F.when(registers, F.lit(REGISTRATION_ACCESS[0])).alias("decl_registration_required"),
        F.when(registers, F.lit(REGISTRATION_ACCESS[1])).alias("decl_access_type"),
        F.when(registers, F.lit(REGISTRATION_ACCESS[2])).alias("decl_joinability"),
    )
    out = out.withColumn("drop_reason", drop_reason(F.col("raw_title"), F.col("start_datetime")))
    return as_normalized(out)


# ---------------------------------------------------------------------------
# Campus platform in UTC (presence_events)
# ---------------------------------------------------------------------------
def first_nonempty_string(*names: str) -> Column:
    return jsonv.first_present_string(*[f(n) for n in names])


def presence_items(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Object elements of campus-platform payloads with the crawl time and the current-window test.

    ``compare_at`` is the item's end, else its start, read as a UTC instant;
    ``kept`` is true when it is unreadable or at or after the run's start.
    """
    p = list_payloads_of(payloads, "presence_events")
    p = p.join(runs.select("run_id", F.col("started_at").alias("as_of")), "run_id", "inner")
    items = _array_items(p, extra=["as_of", "time_zone"])
    end = iso_instant_utc(unicode_strip(first_nonempty_string("endDateTimeUtc", "end")))
    start = iso_instant_utc(unicode_strip(first_nonempty_string("startDateTimeUtc", "start")))
    items = items.withColumn("compare_at", F.coalesce(end, start))
    return items.withColumn("kept", F.col("compare_at").isNull() | (F.col("compare_at") >= F.col("as_of")))


def normalize_presence(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Campus platform: current items only, UTC to local wall time, organizer and tags as category."""
    items = presence_items(payloads, runs).filter("kept")
    tags = F.transform(F.coalesce(jsonv.elements(f("tags")), F.expr(EMPTY_VARIANT_ARRAY)), jsonv.as_string)
    rsvp = f("rsvpStatus")
    rsvp_present = rsvp.isNotNull() & (jsonv.jtype(rsvp) != "VOID")
    rsvp_closed = jsonv.is_number(rsvp) & F.try_variant_get(rsvp, "$", "double").isin(-1.0, 2.0)
    registers = jsonv.truthy(f("isRsvpLimited")) | (rsvp_present & ~F.coalesce(rsvp_closed, F.lit(False)))
    fields = {
        "title": first_truthy_string("eventName", "title"),
        "start": first_nonempty_string("startDateTimeUtc", "start"),
        "end": first_nonempty_string("endDateTimeUtc", "end"),
        "location": s("location"),
        "organizer": s("organizationName"),
        "tags": tags,
        "description": s("description"),
        "has_uri": jsonv.truthy(f("uri")),
        "uri": jsonv.as_text(f("uri")),
        "id": first_truthy_text("eventNoSqlId", "uri"),
        "registers": registers,
    }
    items, registers = read_fields(items, fields, keep=["time_zone"]), F.col("registers")
    out = items.select(
        *PAYLOAD_COLUMNS,
        "item_pos",
        clean(F.col("title")).alias("title"),
        to_local_text(F.col("start"), F.col("time_zone")).alias("start_datetime"),
        to_local_text(F.col("end"), F.col("time_zone")).alias("end_datetime"),
        clean_or_null(F.col("location")).alias("location"),
        join_non_empty([clean(F.col("organizer")), F.array_join(F.filter(clean_all(F.col("tags")), lambda x: x != ""), ", ")]).alias("category"),
        strip_markup(F.col("description")).alias("description"),
        F.when(
            F.col("has_uri"),
            F.concat(origin(F.col("source_url_default")), F.lit("/event/"), clean(F.col("uri"))),
        )
        .otherwise(F.col("source_url_default"))
        .alias("source_url"),
        clean_or_null(F.col("id")).alias("source_event_id"),
        F.when(registers, F.lit(REGISTRATION_ACCESS[0])).alias("decl_registration_required"),
        F.when(registers, F.lit(REGISTRATION_ACCESS[1])).alias("decl_access_type"),
        F.when(registers, F.lit(REGISTRATION_ACCESS[2])).alias("decl_joinability"),
    )
    out = out.withColumn("raw_title", F.col("title"))
    out = out.withColumn("drop_reason", drop_reason(F.col("title"), F.col("start_datetime")))
    return as_normalized(out)


# ---------------------------------------------------------------------------
# Nested month grids (month_grid)
# ---------------------------------------------------------------------------
EMPTY_VARIANT_ARRAY = "cast(array() as array<variant>)"
AM_PM_OR_AT = r"(?iU)\b(?:am|pm)\b|@"


def grid_items(envelopes: DataFrame) -> DataFrame:
    """Every element of ``weeks[].days[].items[]`` of unwrapped month grids, flattened in order.

    ``title`` and ``item_id`` are cleaned; ``first`` marks the first item of
    each id within its payload among items that have both.
    """
    g = envelopes.filter(F.col("parser") == "month_grid").withColumn("_g", jsonv.parse(F.col("inner")))
    empty = F.expr(EMPTY_VARIANT_ARRAY)

    def days_items(week):
        days = F.coalesce(jsonv.elements(jsonv.field(week, "days")), empty)
        return F.flatten(F.transform(days, lambda d: F.coalesce(jsonv.elements(jsonv.field(d, "items")), empty)))

    weeks = F.coalesce(jsonv.elements(jsonv.field(F.col("_g"), "weeks")), empty)
    flat = F.flatten(F.transform(weeks, days_items))
    keep = PAYLOAD_COLUMNS
    items = g.select(*keep, F.posexplode(flat).alias("item_pos", "item")).filter(jsonv.is_object(F.col("item")))
    items = items.withColumns({"title": s("title"), "item_id": s("itemID")})
    items = items.withColumns({"title": clean(F.col("title")), "item_id": clean(F.col("item_id"))})
    eligible = (F.col("title") != "") & (F.col("item_id") != "")
    w = Window.partitionBy("payload_id", "item_id", "_eligible").orderBy("item_pos")
    items = items.withColumn("_eligible", eligible)
    items = items.withColumn(
        "first", F.when(F.col("_eligible"), F.row_number().over(w) == 1).otherwise(F.lit(False))
    )
    return items


def grid_date_and_time(items: DataFrame) -> DataFrame:
    """Date text cut before ``' - '`` and the time text, dropped when the date already has a time."""
    date_text = F.substring_index(clean(s("dateString")), " - ", 1)
    items = items.withColumn("date_text", date_text)
    time_text = F.when(F.col("date_text").rlike(AM_PM_OR_AT), F.lit(None)).otherwise(clean(s("time")))
    return items.withColumn("time_text", time_text)


def normalize_month_grid(envelopes: DataFrame) -> DataFrame:
    """Nested month grids: one listing per grid item id, dates from day text, declared registration."""
    items = grid_items(envelopes)
    items = grid_date_and_time(items.filter((F.col("title") == "") | F.col("first")))
    names = ["ldepartTag", "departTag", "Description", "itemID"]
    declared = {"required": jsonv.json_true(f("Registration")), "open": jsonv.json_false(f("Registration"))}
    items = read_fields(
        items, {name: s(name) for name in names} | declared, keep=["title", "item_id", "date_text", "time_text"]
    )
    is_true, is_false = F.col("required"), F.col("open")

    def access(i):
        return F.when(is_true, F.lit(REGISTRATION_ACCESS[i])).when(is_false, F.lit(NO_REGISTRATION_ACCESS[i]))

    out = items.select(
        *PAYLOAD_COLUMNS,
        "item_pos",
        "title",
        F.col("title").alias("raw_title"),
        F.when(F.col("title") != "", first_start(F.col("date_text"), F.col("time_text"))).alias("start_datetime"),
        clean_or_null(F.col("ldepartTag")).alias("location"),
        clean_or_null(F.col("departTag")).alias("category"),
        clean_or_null(F.col("Description")).alias("description"),
        F.concat(F.regexp_replace(F.col("source_url_default"), "/+$", ""), F.lit("/event?e="), F.col("itemID")).alias(
            "source_url"
        ),
        F.col("item_id").alias("source_event_id"),
        access(0).alias("decl_registration_required"),
        access(1).alias("decl_access_type"),
        access(2).alias("decl_joinability"),
    )
    out = out.withColumn("drop_reason", drop_reason(F.col("title"), F.col("start_datetime")))
    return as_normalized(out)
