"""What readers of a catalog get: a public calendar, class series, calendar files and a search index."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.dates import start_date
from eventlake.functions.keys import normalized_title
from eventlake.functions.text import unicode_strip
from eventlake.session import bounded_broadcast, ship_to_workers

SERIES_GAP_DAYS = 14  # a longer pause begins a new series of classes
CLASS_KEYS = ["source_name", "class_title", "place"]
WEEKDAYS = ["MO", "TU", "WE", "TH", "FR", "SA", "SU"]
CALENDAR_HEAD = ["BEGIN:VCALENDAR", "VERSION:2.0", "PRODID:-//eventlake//catalog//EN"]


def _canceled() -> Column:
    return F.lower(F.coalesce("title", F.lit(""))).startswith("canceled")


def _place() -> Column:
    return unicode_strip(F.lower(F.coalesce("location", F.lit(""))))


def _latest_day(catalog: DataFrame) -> Column:
    """The day on which the catalog was last seen, as a literal."""
    return F.lit(catalog.agg(F.max("last_seen_at").cast("date")).first()[0]).cast("date")


def public_calendar(catalog: DataFrame) -> DataFrame:
    """Upcoming events once each, without canceled ones, old versions and other sources' copies.

    A row is an old version if its source later listed another row under the same source
    id.  Rows with the same title, start minute and place are one event; the copy seen
    last stands for it.  Rows without a title or place are events of their own.
    """
    versions = catalog.filter("source_event_id <> ''").groupBy("source_name", "source_event_id").agg(
        F.max("last_seen_at").alias("newest")
    )
    old = (
        (catalog["source_name"] == versions["source_name"])
        & (catalog["source_event_id"] == versions["source_event_id"])
        & (catalog["last_seen_at"] < versions["newest"])
    )
    upcoming = catalog.filter((start_date(F.col("start_datetime")) >= _latest_day(catalog)) & ~_canceled())
    title = normalized_title(F.coalesce("title", F.lit("")))
    shown = ["id", "title", "start_datetime", "end_datetime", "location", "source_url", "price_text", "access_type", "joinability"]
    best = F.struct(-F.unix_micros(F.col("last_seen_at").cast("timestamp")), F.col("id"))
    events = (
        upcoming.join(versions, old, "left_anti")
        .withColumns({"_title": title, "_minute": F.substring("start_datetime", 1, 16), "_place": _place()})
        .withColumn("_alone", F.when((F.col("_title") == "") | (F.col("_place") == ""), F.col("id")))
        .groupBy("_title", "_minute", "_place", "_alone")
        .agg(F.min_by(F.struct(*shown), best).alias("event"), F.sort_array(F.collect_set("source_name")).alias("sources"))
    )
    return events.select("event.*", "sources")


def terms(text: Column) -> Column:
    """The words of a text in lower case: runs of letters and digits of any script."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def _numbered_sessions(catalog: DataFrame) -> DataFrame:
    """``source_name, class_title, place, series, start, day``: sessions of each class with the number of their series."""
    sessions = (
        catalog.filter((F.col("access_type") == "class_series") & start_date(F.col("start_datetime")).isNotNull() & ~_canceled())
        .select(
            "source_name",
            normalized_title(F.coalesce("title", F.lit(""))).alias("class_title"),
            _place().alias("place"),
            F.substring("start_datetime", 1, 16).alias("start"),
        )
        .distinct()
        .withColumn("day", start_date(F.col("start")))
    )
    order = Window.partitionBy(*CLASS_KEYS).orderBy("start")
    begins = F.coalesce(F.date_diff("day", F.lag("day").over(order)) > SERIES_GAP_DAYS, F.lit(True))
    return sessions.withColumn("begins", begins.cast("int")).withColumn("series", F.sum("begins").over(order)).drop("begins")


def class_series(catalog: DataFrame) -> DataFrame:
    """Sessions of each class grouped into series, with how many are still to come.

    A class is a title at a place by one source; a pause of more than two weeks begins a
    new series.
    """
    left = F.col("day") >= _latest_day(catalog)
    return (
        _numbered_sessions(catalog)
        .groupBy(*CLASS_KEYS, "series")
        .agg(
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            F.count("*").alias("sessions"),
            F.min(F.when(left, F.col("start"))).alias("next_start"),
            F.count(F.when(left, True)).alias("sessions_left"),
        )
        .drop("series")
        .withColumn(
            "status",
            F.when(F.col("sessions_left") == F.col("sessions"), "not_started")
            .when(F.col("sessions_left") == 0, "finished")
            .otherwise("under_way"),
        )
    )


def _weekly_rule(days: Column, interval: Column) -> Column:
    """The set of weekdays that describes ascending ``days`` best when repeated every ``interval`` weeks.

    Each weekday counts for itself: to name it costs its covered days without a session, to
    leave it out costs its sessions in covered weeks.
    """
    monday = F.date_sub(days[0], F.weekday(days[0]))
    in_turn = F.filter(
        F.sequence(days[0], F.element_at(days, -1)), lambda d: F.pmod(F.floor(F.date_diff(d, monday) / 7), interval) == 0
    )
    held = F.array_intersect(in_turn, days)

    def on(dates: Column, weekday: Column) -> Column:
        return F.size(F.filter(dates, lambda d: F.weekday(d) == weekday))

    def chosen(possible: Column) -> Column:
        """The rule over its possible days; both lists are held so that they are computed once."""
        named = F.filter(F.sequence(F.lit(0), F.lit(6)), lambda w: 2 * on(possible["held"], w) > on(possible["days"], w))
        return F.transform(
            F.array(named), lambda w: F.struct(w.alias("weekdays"), F.filter(possible["days"], lambda d: F.array_contains(w, F.weekday(d))).alias("covered"))
        )[0]

    rule = F.transform(F.array(F.struct(in_turn.alias("days"), held.alias("held"))), chosen)
    return F.transform(
        rule,
        lambda r: F.struct(
            (F.size(F.array_except(r["covered"], days)) + F.size(F.array_except(days, r["covered"]))).alias("exceptions"),
            F.size(r["weekdays"]).alias("named"),
            interval.alias("interval_weeks"),
            r["weekdays"].alias("weekdays"),
            F.array_except(r["covered"], days).alias("skipped"),
            F.array_except(days, r["covered"]).alias("extra"),
        ),
    )[0]


def class_recurrence_rules(catalog: DataFrame) -> DataFrame:
    """The weekly rule behind each class series, with skipped and extra dates, as calendars publish repeating events.

    A rule names weekdays in every week or every second week, from the first date to the
    last.  The one with the fewest exceptions wins, then that with the fewest weekdays,
    then the weekly one.  No weekdays means that no rule fits; then all dates are extra.
    """
    series = _numbered_sessions(catalog).groupBy(*CLASS_KEYS, "series").agg(
        F.min("start").alias("first_start"), F.sort_array(F.collect_set("day")).alias("days")
    )
    rules = F.transform(F.array(F.lit(1), F.lit(2)), lambda interval: _weekly_rule(F.col("days"), interval))
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return series.withColumn("rule", F.array_min(rules)).select(
        *CLASS_KEYS,
        "first_start",
        "rule.interval_weeks",
        F.transform("rule.weekdays", lambda w: F.get(names, w)).alias("weekdays"),
        "rule.skipped",
        "rule.extra",
    )


def search_index(catalog: DataFrame) -> DataFrame:
    """``term, id, occurrences, weight`` for every word of every listing; weights are BM25 scores.

    Listings for a search rank by the sum of the weights of its words.
    """
    text = F.concat_ws(" ", "title", "description", "category", "location")
    listings = catalog.select("id", terms(text).alias("terms"))
    total, mean = listings.agg(F.count("*"), F.avg(F.size("terms"))).first()
    counted = listings.select("id", F.size("terms").alias("length"), F.explode("terms").alias("term")).groupBy("term", "id", "length").agg(
        F.count("*").alias("occurrences")
    )
    spread = counted.groupBy("term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    often = F.col("occurrences") * 2.2 / (F.col("occurrences") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean)))
    return counted.join(spread, "term").select("term", "id", "occurrences", (rarity * often).alias("weight"))


def fold_lines(text: str) -> str:
    """Break lines over 75 bytes of UTF-8; each further line begins with a space."""
    lines = []
    for line in text.split("\r\n"):
        rest, room = line.encode(), 75
        while len(rest) > room:
            cut = room
            while rest[cut] & 0xC0 == 0x80:  # inside a character
                cut -= 1
            lines.append(rest[:cut])
            rest, room = b" " + rest[cut:], 75
        lines.append(rest)
    return b"\r\n".join(lines).decode()


def calendar_events(catalog: DataFrame, sources: DataFrame) -> DataFrame:
    """``id, source_name, vevent``: each stored listing of a registered source as an iCalendar event.

    Listings without a readable start date and time are left out.  Local times become UTC.
    """
    ship_to_workers("eventlake.operators.publishing")

    @F.pandas_udf("string")
    def folded(texts: pd.Series) -> pd.Series:
        return texts.map(fold_lines)

    def utc(name: str) -> Column:
        wall = F.when(F.col(name).rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?$"), F.col(name)).try_cast("timestamp_ntz")
        return F.convert_timezone(F.col("time_zone"), F.lit("UTC"), wall)

    def line(name: str, value: Column) -> Column:
        return F.when(value != "", F.concat(F.lit(f"{name}:"), value))

    def time(name: str, value: Column) -> Column:
        return line(name, F.date_format(value, "yyyyMMdd'T'HHmmss'Z'"))

    def words(name: str, column: str) -> Column:
        escaped = F.regexp_replace(F.col(column), r"([\\,;])", r"\\$1")
        return line(name, F.regexp_replace(escaped, r"\r\n|\r|\n", r"\\n"))

    zones = bounded_broadcast(sources.select("source_name", "time_zone"))
    rows = catalog.join(zones, "source_name").withColumns({"_start": utc("start_datetime"), "_end": utc("end_datetime")})
    event = F.concat_ws(
        "\r\n",
        F.lit("BEGIN:VEVENT"),
        line("UID", F.col("id")),
        time("DTSTAMP", F.col("last_seen_at").cast("timestamp_ntz")),
        time("DTSTART", F.col("_start")),
        F.when(F.col("_end") > F.col("_start"), time("DTEND", F.col("_end"))),
        words("SUMMARY", "title"),
        words("LOCATION", "location"),
        words("DESCRIPTION", "description"),
        line("URL", F.col("source_url")),
        F.when(_canceled(), F.lit("STATUS:CANCELLED")),
        F.lit("END:VEVENT\r\n"),
    )
    return rows.filter("_start is not null").select("id", "source_name", folded(event).alias("vevent"))


def write_calendars(events: DataFrame, folder: str) -> None:
    """One calendar file per source, in ``folder/source_name=<name>``; a source's rows stream through one task."""
    parts = events.select("source_name", F.lit(1).alias("part"), "id", F.regexp_replace("vevent", r"\r\n$", "").alias("value"))
    frame = events.select("source_name").distinct()
    for part, text in ((0, "\r\n".join(CALENDAR_HEAD)), (2, "END:VCALENDAR")):
        parts = parts.unionByName(frame.withColumns({"part": F.lit(part), "id": F.lit(""), "value": F.lit(text)}))
    ordered = parts.repartition("source_name").sortWithinPartitions("source_name", "part", "id")
    ordered.select("source_name", "value").write.partitionBy("source_name").option("lineSep", "\r\n").text(folder)


def rule_accuracy(listings: DataFrame) -> DataFrame:
    """How often the text rules' access type (``inferred``) meets the one that feeds declare.

    Reads ``parser, id, declared, inferred``.  ``share`` is the part of a format's
    listings with this declared value.
    """
    counted = listings.groupBy("parser", "declared", "inferred").agg(
        F.count("*").alias("listings"), F.count_distinct("id").alias("ids")
    )
    same = Window.partitionBy("parser", "declared")
    return counted.withColumn("share", F.col("listings") / F.sum("listings").over(same))
