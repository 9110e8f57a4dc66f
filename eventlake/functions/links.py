"""Link handling: resolving relative links and reading listing ids out of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGIN = r"^([a-zA-Z][a-zA-Z0-9+.\-]*://[^/?#]*)"
HAS_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.\-]*:"


def origin(url: Column) -> Column:
    """``scheme://host[:port]`` of an absolute URL."""
    return F.regexp_extract(url, ORIGIN, 1)


def resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the absolute URL ``base``.

    Absolute links stay as they are, ``//host/x`` takes the base's scheme,
    ``/x`` joins the base's host, ``?q`` and ``#f`` replace the base's query or
    fragment, and other relative paths join the base's directory.
    """
    scheme = F.regexp_extract(base, r"^([a-zA-Z][a-zA-Z0-9+.\-]*):", 1)
    without_fragment = F.regexp_replace(base, r"#.*$", "")
    without_query = F.regexp_replace(without_fragment, r"\?.*$", "")
    path_part = F.substring(without_query, F.length(origin(base)) + 1, F.length(without_query))
    directory = F.when(path_part.contains("/"), F.regexp_replace(without_query, r"[^/]*$", "")).otherwise(
        F.concat(origin(base), F.lit("/"))
    )
    return (
        F.when(href.isNull() | (href == ""), base)
        .when(href.rlike(HAS_SCHEME), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin(base), href))
        .when(href.startswith("?"), F.concat(without_query, href))
        .when(href.startswith("#"), F.concat(without_fragment, href))
        .otherwise(F.concat(directory, F.regexp_replace(href, r"^(\./)+", "")))
    )


def digits_after(url: Column, marker: str) -> Column:
    """Digits right after ``marker`` (for example ``EID=``) in a link; null when absent."""
    return F.nullif(F.regexp_extract(url, marker + r"(\d+)", 1), F.lit(""))


def query_value(url: Column, name: str) -> Column:
    """Percent-decoded value of the first non-empty query parameter ``name``; null when absent."""
    raw = F.regexp_extract(url, r"[?&]" + name + r"=([^&#]+)", 1)
    decoded = F.coalesce(F.try_url_decode(raw), raw)
    return F.nullif(decoded, F.lit(""))
