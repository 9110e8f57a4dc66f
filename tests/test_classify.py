"""Price and access inference from listing text."""

import pytest
from pyspark.sql import functions as F

from eventlake.operators.classify import METADATA_FIELDS, with_inference

# (title, description, category, source_name) -> expected (price_text, payment, registration, access_type)
CASES = [
    # no fee and no sign-up
    (("Chess at the pier", "A free workshop by the water. No registration required.", None, None), ("Free", False, False, "drop_in")),
    # a range of fees, with sign-up
    (("Kayak basics", "Registration required. Fee: $20 members, $35 guests.", None, None), ("$20-$35", True, True, "registration_required")),
    # one fee
    (("Origami evening", "Registration required. Cost $8.", None, None), ("$8", True, True, "registration_required")),
    # a category says that it is a public meeting
    (("Harbor Board", "Quarterly budget review.", "Public Meetings", None), ("Free", False, False, "public_meeting")),
    # an amount without a fee word is no price
    (("Bake table", "Muffins $3 each", None, None), (None, None, None, "unknown")),
    # half dollars keep one digit
    (("Planetarium night", "Fee $7.50 at the door", None, None), ("$7.5", True, None, "unknown")),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(i, *text) for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, title string, description string, category string, source_name string")
    out = with_inference(df).select("i", *[F.col("inferred")[f].alias(f) for f in METADATA_FIELDS])
    return {r["i"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cases(classified, i):
    expected = CASES[i][1]
    r = classified[i]
    got = (r["price_text"], r["payment_required"], r["registration_required"], r["access_type"])
    assert got == expected, CASES[i][0]


def test_hot_dog_price_is_not_admission(spark):
    df = spark.createDataFrame([("Cookout", "$2.50 hot dogs all day", None, None)], "title string, description string, category string, source_name string")
    r = with_inference(df).select("inferred.*").first()
    assert r["price_text"] is None and r["price_amount_min"] is None


def test_fee_word_far_from_amount_is_ignored(spark):
    far = "Fee details below. " + "x" * 100 + " $30"
    df = spark.createDataFrame([("Talk", far, None, None)], "title string, description string, category string, source_name string")
    r = with_inference(df).select("inferred.*").first()
    assert r["price_amount_min"] is None


def test_thousands_separator_reads_leading_digits(spark):
    df = spark.createDataFrame([("Gala", "Tickets $1,200", None, None)], "title string, description string, category string, source_name string")
    r = with_inference(df).select("inferred.*").first()
    assert r["price_text"] == "$1" and r["price_amount_min"] == 1.0


def test_same_text_same_answer(spark):
    df = spark.createDataFrame([("Yoga", "Register now", None, None)] * 3, "title string, description string, category string, source_name string")
    assert with_inference(df).select("inferred").distinct().count() == 1
