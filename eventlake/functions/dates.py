"""Reading written dates, times and ISO instants as column expressions.

Feeds write start times in many ways.  The grammar supported here is explicit:
month-name dates (short or long, optional comma, weekday and day range),
``M/d/yyyy`` and ISO ``yyyy-MM-dd`` dates; ``h[:mm] am/pm`` (any case,
optional space) and ``H:mm`` times; any other words ("from", "@", weekday
names) are ignored.  Anything without a full year, month and day gives null
instead of borrowing parts from today's date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.text import WS, clean

# Dashes that separate the start of a time range from its end: en dash, em dash, thin space, hyphen.
TIME_RANGE_DASH = r"(?U)" + WS + r"*[\u2013\u2014\u2009-]+(?s:.*)$"
# Three-letter weekday words that are dropped before reading a date.
WEEKDAY_WORDS = r"(?iU)\b(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\b"

MONTH_NAMES = (
    "january|february|march|april|may|june|july|august|september|october|november|december|"
    "jan|feb|mar|apr|jun|jul|aug|sept|sep|oct|nov|dec"
)
ISO_DATE = r"(?<!\d)(\d{4})-(\d{1,2})-(\d{1,2})(?!\d)"
US_DATE = r"(?<!\d)(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)"
NAMED_DATE = (
    r"(?iU)\b(" + MONTH_NAMES + r")\.?" + WS + r"+(\d{1,2})(?:st|nd|rd|th)?\b"
    r"(?:" + WS + r"*-" + WS + r"*\d{1,2})?,?" + WS + r"+(\d{4})(?!\d)"
)
CLOCK_12H = r"(?iU)(?<![\d:])(\d{1,2})(?::(\d{2}))?(?::\d{2})?" + WS + r"*([ap])\.?m\b"
CLOCK_24H = r"(?<![\d:])(\d{1,2}):(\d{2})(?::\d{2})?"

ISO_INSTANT = (
    r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2})(?::(\d{2})(?::(\d{2})(?:[.,]\d+)?)?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)
# The usual instants, which Spark reads by itself.
UTC_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2})?(?:Z|\+00:00)$"


def _int(c: Column) -> Column:
    return F.nullif(c, F.lit("")).try_cast("int")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (keeps expression trees small)."""
    return F.transform(F.array(value), body)[0]


def _month_number(name: Column) -> Column:
    n = F.lower(F.substring(name, 1, 3))
    out = None
    for i, abbr in enumerate(["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"], 1):
        out = F.when(n == abbr, F.lit(i)) if out is None else out.when(n == abbr, F.lit(i))
    return out


def _timestamp(y, mo, d, h, mi, s) -> Column:
    return F.call_function("try_make_timestamp_ntz", y, mo, d, h, mi, s)


def date_and_time_text(date_text: Column, time_text: Column | None) -> Column:
    """Date text with the first part of the time text (before a range dash) appended."""
    text = clean(date_text)
    if time_text is None:
        return text
    first = F.regexp_replace(clean(time_text), TIME_RANGE_DASH, "")
    return F.when(F.coalesce(F.length(time_text), F.lit(0)) > 0, F.concat(text, F.lit(" "), first)).otherwise(text)


def _date_parts(t: Column) -> Column:
    """Numbers of each kind of date, and the text around them; a date without its sign (``-``, ``/``) is not searched for."""
    iso, us = t.contains("-"), t.contains("/")

    def part(sign: Column, pattern: str, i: int) -> Column:
        return F.when(sign, _int(F.regexp_extract(t, pattern, i)))

    # The clock time is looked for outside the date itself.
    rest = F.when(iso | us, F.regexp_replace(F.regexp_replace(t, ISO_DATE, " "), US_DATE, " ")).otherwise(t)
    return F.struct(
        *[part(iso, ISO_DATE, i).alias(name) for i, name in enumerate(("iso_y", "iso_m", "iso_d"), 1)],
        *[part(us, US_DATE, i).alias(name) for i, name in enumerate(("us_m", "us_d", "us_y"), 1)],
        F.regexp_extract(t, NAMED_DATE, 1).alias("nm_name"),
        _int(F.regexp_extract(t, NAMED_DATE, 2)).alias("nm_d"),
        _int(F.regexp_extract(t, NAMED_DATE, 3)).alias("nm_y"),
        F.regexp_replace(rest, NAMED_DATE, " ").alias("rest"),
    )


def _clock_parts(rest: Column) -> Column:
    return F.struct(
        _int(F.regexp_extract(rest, CLOCK_12H, 1)).alias("h12"),
        F.coalesce(_int(F.regexp_extract(rest, CLOCK_12H, 2)), F.lit(0)).alias("m12"),
        (F.lower(F.regexp_extract(rest, CLOCK_12H, 3)) == "p").alias("pm"),
        _int(F.regexp_extract(rest, CLOCK_24H, 1)).alias("h24"),
        _int(F.regexp_extract(rest, CLOCK_24H, 2)).alias("m24"),
    )


def _assemble(p: Column, c: Column) -> Column:
    has_iso, has_us = p["iso_y"].isNotNull(), p["us_y"].isNotNull()
    year = F.when(has_iso, p["iso_y"]).when(has_us, p["us_y"]).otherwise(p["nm_y"])
    month = F.when(has_iso, p["iso_m"]).when(has_us, p["us_m"]).otherwise(_month_number(p["nm_name"]))
    day = F.when(has_iso, p["iso_d"]).when(has_us, p["us_d"]).otherwise(p["nm_d"])
    h12, pm = c["h12"], c["pm"]
    hour12 = (
        F.when(h12 > 12, h12).when(pm & (h12 < 12), h12 + 12).when(~pm & (h12 == 12), F.lit(0)).otherwise(h12)
    )
    hour = F.when(h12.isNotNull(), hour12).when(c["h24"].isNotNull(), c["h24"]).otherwise(F.lit(0))
    minute = F.when(h12.isNotNull(), c["m12"]).when(c["h24"].isNotNull(), c["m24"]).otherwise(F.lit(0))
    return _timestamp(year, month, day, hour, minute, F.lit(0))


def read_start(text: Column) -> Column:
    """Read one written date and optional time into a naive timestamp (null when unreadable)."""
    return let(
        F.regexp_replace(text, WEEKDAY_WORDS, ""),
        lambda t: let(_date_parts(t), lambda p: let(_clock_parts(p["rest"]), lambda c: _assemble(p, c))),
    )


def first_start(date_text: Column, time_text: Column | None = None) -> Column:
    """First start of a written date and time range as ``yyyy-MM-ddTHH:mm`` (null when unreadable)."""
    return F.date_format(read_start(date_and_time_text(date_text, time_text)), "yyyy-MM-dd'T'HH:mm")


def _instant_parts(t: Column) -> Column:
    return F.struct(
        t.rlike(ISO_INSTANT).alias("ok"),
        *[_int(F.regexp_extract(t, ISO_INSTANT, i)).alias(f"p{i}") for i in range(1, 7)],
        F.regexp_extract(t, ISO_INSTANT, 7).alias("zone"),
    )


def _instant_from_parts(p: Column) -> Column:
    zone = p["zone"]
    local = _timestamp(
        p["p1"], p["p2"], p["p3"], F.coalesce(p["p4"], F.lit(0)), F.coalesce(p["p5"], F.lit(0)), F.coalesce(p["p6"], F.lit(0))
    )
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    off_h = F.coalesce(_int(F.substring(zone, 2, 2)), F.lit(0))
    off_m = F.coalesce(_int(F.regexp_extract(zone, r"^[+-]\d{2}:?(\d{2})$", 1)), F.lit(0))
    offset_minutes = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(sign * (off_h * 60 + off_m))
    return F.when(p["ok"], F.timestamp_add("MINUTE", -offset_minutes, local))


def iso_instant_utc(text: Column) -> Column:
    """An ISO date-time read as a UTC instant (naive timestamp); no offset means UTC.

    Accepts a date alone, or a date with hours, minutes, optional seconds and
    fractions, and ``Z`` or an offset.  Other text gives null.
    """
    usual = F.when(text.rlike(UTC_INSTANT), F.substring_index(F.substring_index(text, "Z", 1), "+", 1).try_cast("timestamp_ntz"))
    whole = let(F.trim(text), lambda t: let(_instant_parts(t), _instant_from_parts))
    fraction = F.regexp_extract(text, r":\d{2}:\d{2}[.,](\d{1,6})", 1)
    seconds = F.concat(F.lit("0."), fraction).try_cast("decimal(18,6)")
    return F.coalesce(usual, F.when(fraction == "", whole).otherwise(whole + F.make_dt_interval(secs=seconds)))


def _local_text(t: Column, time_zone: Column) -> Column:
    utc = iso_instant_utc(F.regexp_replace(t, "Z", "+00:00"))
    iso_text = F.date_format(F.convert_timezone(F.lit("UTC"), time_zone, utc), "yyyy-MM-dd'T'HH:mm:ss")
    fallback = F.regexp_replace(F.date_format(read_start(t), "yyyy-MM-dd'T'HH:mm"), r"\+00:00", "")
    return F.when(F.length(t) == 0, F.lit(None)).otherwise(F.coalesce(iso_text, fallback))


def to_local_text(text: Column, time_zone: Column) -> Column:
    """Wall-clock text ``yyyy-MM-ddTHH:mm:ss`` in ``time_zone`` for an instant written as text.

    ISO date-times (``Z``, an offset, or none meaning UTC) are converted with
    daylight saving applied; other text is read as a written date without any
    shift; empty or unreadable text gives null.
    """
    return let(F.struct(clean(text).alias("t"), time_zone.alias("z")), lambda v: _local_text(v["t"], v["z"]))


def start_date(start_datetime: Column) -> Column:
    """The first ten characters of a start read as a date; null when not a valid date."""
    return F.try_to_date(F.substring(start_datetime, 1, 10), "yyyy-MM-dd")
