"""Small cases of feed reading and numbering that are easy to get wrong."""

import datetime as dt

from pyspark.sql import functions as F

from eventlake.functions.dates import iso_instant_utc
from eventlake.functions.markup import parse_html, visible_text


def test_comments_part_words():
    assert visible_text("Free<!-- x -->Concert") == "Free Concert" == parse_html("Free<!-- x -->Concert").text()


def test_instants_keep_fractions(spark):
    row = spark.range(1).select(iso_instant_utc(F.lit("2026-03-01T10:00:00.5Z")).alias("a"), iso_instant_utc(F.lit("2026-03-01T10:00:00Z")).alias("b")).first()
    assert row.a - row.b == dt.timedelta(milliseconds=500)
