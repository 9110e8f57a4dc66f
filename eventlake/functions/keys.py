"""Content keys of listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.text import unicode_strip


def normalized_title(title: Column) -> Column:
    """Lower-cased title with each run outside ``a-z0-9`` made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(title), r"[^a-z0-9]+", " "))


def listing_key(title: Column, start_datetime: Column, location: Column, source_event_id: Column) -> Column:
    """First 24 hex digits of SHA-256 over ``title|day|location|source id``.

    The title is normalized as in :func:`normalized_title`, the day is the first
    ten characters of the start, the location is lower-cased and stripped (or
    ``''``), and the source id is taken as is (or ``''``).  Source name and
    time of day are not part of the key.
    """
    basis = F.concat_ws(
        "|",
        normalized_title(F.coalesce(title, F.lit(""))),
        F.substring(F.coalesce(start_datetime, F.lit("")), 1, 10),
        unicode_strip(F.lower(F.coalesce(location, F.lit("")))),
        F.coalesce(source_event_id, F.lit("")),
    )
    return F.substring(F.sha2(basis, 256), 1, 24)
