"""Column helpers: cleaning, markup, dates, times, keys, links and flags."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eventlake.functions.dates import first_start, iso_instant_utc, to_local_text
from eventlake.functions.keys import listing_key
from eventlake.functions.links import resolve
from eventlake.functions.text import clean, strip_markup
from eventlake.operators.catalog import flags_to_json


def one(spark, expr, *values, schema=None):
    cols = ", ".join(f"c{i} string" for i in range(len(values)))
    df = spark.createDataFrame([tuple(values)], schema or cols)
    return df.select(expr).first()[0]


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("  Free&nbsp;Yoga\t in  the park  ", "Free Yoga in the park"),
        ("Hello , world !", "Hello, world!"),
        ("Caf&eacute; &amp; books", "Café & books"),
        ("A\x1cB", "A B"),
        (None, ""),
    ],
)
def test_clean(spark, raw, cleaned):
    assert one(spark, clean(F.col("c0")), raw) == cleaned


def test_strip_markup(spark):
    assert one(spark, strip_markup(F.col("c0")), "%3Cp%3EFree%20concert%3C%2Fp%3E") == "Free concert"
    assert one(spark, strip_markup(F.col("c0")), "<p>A+B</p><script>x()</script><!-- c -->") == "A+B"
    assert one(spark, strip_markup(F.col("c0")), "<p> </p>") is None
    assert one(spark, strip_markup(F.col("c0")), "50% off <b>today</b>") == "50% off today"


@pytest.mark.parametrize(
    "date, time, start",
    [
        ("Saturday, June 6, 2026", "8:00 AM", "2026-06-06T08:00"),
        ("Wednesday, June 17, 2026 from 5:30 PM", None, "2026-06-17T17:30"),
        ("June 17, 2026", "5:30-6:30pm", "2026-06-17T05:30"),
        ("6/05/2026", "8pm", "2026-06-05T20:00"),
        ("2026-07-04", None, "2026-07-04T00:00"),
        ("Jun 2 2026 Tue", "5:30pm–6:30pm", "2026-06-02T17:30"),
        ("June 6", "8:00 AM", None),
        ("next week", None, None),
    ],
)
def test_first_start(spark, date, time, start):
    assert one(spark, first_start(F.col("c0"), F.col("c1")), date, time) == start


@pytest.mark.parametrize(
    "raw, local",
    [
        ("2026-08-26T13:00:00Z", "2026-08-26T09:00:00"),
        ("2026-01-10T15:00Z", "2026-01-10T10:00:00"),
        ("2026-01-10T15:00:00+00:00", "2026-01-10T10:00:00"),
        ("2026-01-10T15:00:00", "2026-01-10T10:00:00"),
        ("", None),
        ("whenever", None),
    ],
)
def test_local_time(spark, raw, local):
    assert one(spark, to_local_text(F.col("c0"), F.lit("America/New_York")), raw) == local


def test_instant_with_offset(spark):
    got = one(spark, iso_instant_utc(F.col("c0")).cast("string"), "2026-06-05T13:00:00-04:00")
    assert got == "2026-06-05 17:00:00"


def test_listing_key_matches_definition(spark):
    title, start, location, sid = "Café Night!", "2026-06-02T18:00", " Main Hall ", None
    basis = "caf night|2026-06-02|main hall|"
    expected = hashlib.sha256(basis.encode()).hexdigest()[:24]
    got = one(spark, listing_key(F.col("c0"), F.col("c1"), F.col("c2"), F.col("c3")), title, start, location, sid)
    assert got == expected


def test_resolve_links(spark):
    base = "https://city.example/calendar/list.aspx?x=1"
    assert one(spark, resolve(F.lit(base), F.col("c0")), "/Calendar.aspx?EID=12") == "https://city.example/Calendar.aspx?EID=12"
    assert one(spark, resolve(F.lit(base), F.col("c0")), "detail.aspx?EID=3") == "https://city.example/calendar/detail.aspx?EID=3"
    assert one(spark, resolve(F.lit(base), F.col("c0")), "https://other.example/a") == "https://other.example/a"


def test_flags_json(spark):
    df = spark.createDataFrame([(["parks", "civic"],), ([],), (["café", "\U0001F600"],)], "f array<string>")
    got = [r[0] for r in df.select(flags_to_json(F.col("f"))).collect()]
    assert got == ['["parks", "civic"]', "[]", '["caf\\u00e9", "\\ud83d\\ude00"]']
