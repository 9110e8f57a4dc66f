"""Markdown agenda calendars: ordered, timed bullets without dates (webtrac_reader).

A reader service renders the calendar as a flat list of ``* [label](link)``
bullets in calendar order, sorted by time within each day but without day
headers.  Day boundaries are recovered where the start time goes backwards;
the source's closed weekday never has listings, so a rollover onto it moves
one day further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.links import query_value
from eventlake.functions.text import WS, clean_all
from eventlake.operators.feeds_json import PAYLOAD_COLUMNS, as_normalized, list_payloads_of
from eventlake.sources.payloads import BLOCK_PAGE_MARKERS

# A bullet: "* [label](url)"; a label may span lines.
BULLET = r"(?sU)\*" + WS + r"+\[(.*?)\]\(([^)]*)\)"
# A cleaned label: "title h:mm am/pm - h:mm am/pm".
TIMED_LABEL = r"(?isU)^(.*?)" + WS + r"+(\d{1,2}:\d{2}" + WS + r"*[ap]m)" + WS + r"*-" + WS + r"*(\d{1,2}:\d{2}" + WS + r"*[ap]m)$"
CLOCK = r"(?i)^(\d{1,2}):(\d{2})\s*([ap])m$"
SESSION_TOKEN = "&_csrf_token="
AGENDA_CATEGORY = "Parks & Recreation"


def _minutes_of_day(clock: Column) -> Column:
    """Minutes after midnight of ``h:mm am/pm``; null for an impossible clock time."""
    h = F.regexp_extract(clock, CLOCK, 1).try_cast("int")
    m = F.regexp_extract(clock, CLOCK, 2).try_cast("int")
    pm = F.lower(F.regexp_extract(clock, CLOCK, 3)) == "p"
    hour = F.when(pm & (h < 12), h + 12).when(~pm & (h == 12), F.lit(0)).otherwise(h)
    return F.when((h <= 12) & (m < 60), hour * 60 + m)


def _hhmm(minutes: Column) -> Column:
    return F.format_string("%02d:%02d", F.floor(minutes / 60).cast("int"), (minutes % 60).cast("int"))


def agenda_bullets(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Bullets whose cleaned label has the time pattern, numbered in order (``item_pos``).

    Block pages yield nothing.  Adds the anchor date (first day of the run's
    month), the closed weekday and both times in minutes.
    """
    p = list_payloads_of(payloads, "webtrac_reader")
    blocked = F.lit(False)
    for marker in BLOCK_PAGE_MARKERS:
        blocked = blocked | F.coalesce(F.col("body").contains(marker), F.lit(False))
    p = p.filter(~blocked & F.col("link_host").isNotNull())
    p = p.join(runs.select("run_id", "started_at"), "run_id", "inner")
    p = p.withColumn("_labels", F.regexp_extract_all(F.col("body"), F.lit(BULLET), F.lit(1)))
    p = p.withColumn("_urls", F.regexp_extract_all(F.col("body"), F.lit(BULLET), F.lit(2)))
    own_host = lambda url: url.startswith(F.concat(F.lit("https://"), F.col("link_host"), F.lit("/"))) | url.startswith(
        F.concat(F.lit("http://"), F.col("link_host"), F.lit("/"))
    )
    p = p.withColumn("_clean", clean_all(F.col("_labels")))
    pairs = F.arrays_zip(F.col("_clean").alias("label"), F.col("_urls").alias("url"))
    timed = F.filter(
        pairs,
        lambda x: own_host(x["url"])
        & x["label"].rlike(TIMED_LABEL)
        & _minutes_of_day(F.regexp_extract(x["label"], TIMED_LABEL, 2)).isNotNull()
        & _minutes_of_day(F.regexp_extract(x["label"], TIMED_LABEL, 3)).isNotNull(),
    )
    keep = PAYLOAD_COLUMNS + ["started_at", "closed_weekday"]
    b = p.select(*keep, F.posexplode(timed).alias("item_pos", "bullet"))
    label = F.col("bullet.label")
    return b.select(
        *keep,
        F.col("item_pos").cast("int").alias("item_pos"),
        label.alias("label"),
        F.col("bullet.url").alias("raw_url"),
        F.regexp_extract(label, TIMED_LABEL, 1).alias("title_part"),
        _minutes_of_day(F.regexp_extract(label, TIMED_LABEL, 2)).alias("start_min"),
        _minutes_of_day(F.regexp_extract(label, TIMED_LABEL, 3)).alias("end_min"),
        F.trunc(F.col("started_at"), "month").cast("date").alias("anchor"),
    )


def infer_agenda_dates(bullets: DataFrame) -> DataFrame:
    """Date each timed bullet: a new day whenever the start time goes backwards.

    With ``k`` rollovers so far and the anchor's weekday shifted so the closed
    weekday is -1 (others 0..5), the date is ``anchor + k + (w + k) div 6``;
    without a closed weekday it is ``anchor + k``.
    """
    w = Window.partitionBy("payload_id").orderBy("item_pos")
    prev = F.lag("start_min").over(w)
    b = bullets.withColumn("_roll", F.when(F.col("start_min") < prev, F.lit(1)).otherwise(F.lit(0)))
    b = b.withColumn("_k", F.sum("_roll").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    weekday = (F.dayofweek("anchor") + 5) % 7  # Monday 0 .. Sunday 6
    shifted = (weekday - F.col("closed_weekday") - 1 + 14) % 7
    wk = F.when(shifted == 6, F.lit(-1)).otherwise(shifted)
    k = F.col("_k")
    skip = F.when(F.col("closed_weekday").isNull(), F.lit(0)).otherwise(((wk + k) / 6).cast("int"))
    b = b.withColumn("agenda_date", F.date_add(F.col("anchor"), (k + skip).cast("int")))
    return b.drop("_roll", "_k")


def normalize_markdown_agenda(payloads: DataFrame, runs: DataFrame) -> DataFrame:
    """Timed agenda bullets become dated listings for the crawl's month."""
    b = infer_agenda_dates(agenda_bullets(payloads, runs))
    b = b.withColumn("source_event_id", query_value(F.col("raw_url"), "FMID"))
    b = b.withColumn("source_url", F.substring_index(F.col("raw_url"), SESSION_TOKEN, 1))
    day = F.date_format("agenda_date", "yyyy-MM-dd")
    b = b.withColumn("start_datetime", F.concat(day, F.lit("T"), _hhmm(F.col("start_min"))))
    b = b.withColumn("end_datetime", F.concat(day, F.lit("T"), _hhmm(F.col("end_min"))))
    dedupe = Window.partitionBy(
        "payload_id", F.coalesce(F.col("source_event_id"), F.col("source_url")), "start_datetime"
    ).orderBy("item_pos")
    b = b.withColumn("_n", F.row_number().over(dedupe)).filter("_n = 1")
    out = b.select(
        *PAYLOAD_COLUMNS,
        "item_pos",
        F.col("title_part").alias("title"),
        F.col("label").alias("raw_title"),
        "start_datetime",
        "end_datetime",
        F.lit(AGENDA_CATEGORY).alias("category"),
        "source_url",
        "source_event_id",
    )
    out = out.withColumn("drop_reason", F.when(F.col("title") == "", F.lit("no_title")))
    return as_normalized(out)
