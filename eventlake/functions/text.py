"""Text cleaning as column expressions.

``clean`` is the standard treatment of every text value taken from a feed:
HTML character references decoded once, every run of Unicode white space
(no-break and thin spaces, tabs, line breaks and U+001C..U+001F included)
made one space, trimmed, and no space left before ``. , ; : ! ?``.

Decoding references needs the HTML5 entity table, which Spark lacks; only
values that contain ``&`` are sent to an Arrow-batched helper, so most rows
never leave the JVM.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions import markup
from eventlake.session import ship_to_workers

ship_to_workers(markup, __name__)

# Unicode white space as Python's str.isspace() sees it (Java's class lacks U+001C..U+001F).
WS = r"[\s\x1c-\x1f]"
WS_RUN = r"(?U)" + WS + "+"


@F.pandas_udf(T.StringType())
def _decode_entities_batch(values: pd.Series) -> pd.Series:
    return values.map(markup.decode_entities)


@F.pandas_udf(T.StringType())
def _markup_text_batch(values: pd.Series) -> pd.Series:
    return values.map(markup.markup_to_text)


def decode_entities(c: Column) -> Column:
    """Decode HTML character references; values without ``&`` pass through untouched."""
    has_ref = c.contains("&")
    return F.when(has_ref, _decode_entities_batch(F.when(has_ref, c))).otherwise(c)


def squash(c: Column) -> Column:
    """Collapse white space runs, trim, and close gaps before punctuation."""
    collapsed = F.trim(F.regexp_replace(c, WS_RUN, " "))
    return F.regexp_replace(collapsed, r" ([.,;:!?])", "$1")


def clean(c: Column) -> Column:
    """Cleaned text; null becomes ``''``."""
    return squash(decode_entities(F.coalesce(c, F.lit(""))))


def clean_or_null(c: Column) -> Column:
    """Cleaned text with an empty result as null."""
    return F.nullif(clean(c), F.lit(""))


def strip_markup(c: Column) -> Column:
    """Plain text of HTML that may be percent-encoded; empty results are null.

    Percent escapes are decoded (``+`` stays ``+``), the HTML is read with
    comments, scripts and styles contributing nothing, text pieces are joined
    by one space, and the result is cleaned (so references decode a second
    time).
    """
    return F.nullif(squash(_markup_text_batch(c)), F.lit(""))


def unicode_strip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (as Python's ``str.strip``)."""
    return F.regexp_replace(c, r"(?U)^" + WS + "+|" + WS + "+$", "")


def non_empty(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def join_non_empty(parts: list[Column], sep: str = ", ") -> Column:
    """Join the non-null, non-empty parts; null when none is left."""
    return F.nullif(F.concat_ws(sep, *[non_empty(p) for p in parts]), F.lit(""))


def title_case_words(c: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest."""
    runs = F.regexp_extract_all(c, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"), F.concat(F.upper(r.substr(F.lit(1), F.lit(1))), F.lower(r.substr(F.lit(2), F.length(r))))
        ).otherwise(r),
    )
    return F.array_join(fixed, "")


@F.pandas_udf(T.ArrayType(T.StringType()))
def _decode_entities_list(values: pd.Series) -> pd.Series:
    return values.map(lambda xs: None if xs is None else [markup.decode_entities(x) for x in xs])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _markup_text_list(values: pd.Series) -> pd.Series:
    return values.map(lambda xs: None if xs is None else [markup.markup_to_text(x) for x in xs])


def clean_all(values: Column) -> Column:
    """Clean every element of an array of strings (nulls become ``''``)."""
    return F.transform(_decode_entities_list(values), lambda x: squash(F.coalesce(x, F.lit(""))))


def strip_markup_all(values: Column) -> Column:
    """:func:`strip_markup` for every element of an array of strings."""
    return F.transform(_markup_text_list(values), lambda x: F.nullif(squash(x), F.lit("")))
