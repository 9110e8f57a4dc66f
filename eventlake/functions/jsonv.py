"""Helpers over Spark's VARIANT type for reading loosely typed JSON feeds.

Feeds send the same field as a string, number, boolean, list or object.  The
jobs parse each body once with ``try_parse_json`` and read fields through
these helpers, which look at the JSON type of a value before converting it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse(body: Column) -> Column:
    """Parsed JSON as a variant; null when the text is not valid JSON."""
    return F.try_parse_json(body)


def field(v: Column, name: str) -> Column:
    """A top-level field of a JSON object as a variant (null when absent)."""
    path = "$." + name if name.replace("_", "").isalnum() else "$['" + name + "']"
    return F.try_variant_get(v, path, "variant")


def jtype(v: Column) -> Column:
    """JSON type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, BOOLEAN, VOID ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """Whether the value is a JSON object; only objects can be read as a struct, and its fields need not be looked at."""
    return F.try_variant_get(v, "$", "struct<_: variant>").isNotNull()


def is_array(v: Column) -> Column:
    return F.coalesce(jtype(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(jtype(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    t = jtype(v)
    return F.coalesce(t.isin(*NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(jtype(v) == "BOOLEAN", F.lit(False))


def elements(v: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; null when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def as_text(v: Column) -> Column:
    """Strings as they are and numbers as their digits; other types null."""
    return F.when(is_string(v) | is_number(v), F.try_variant_get(v, "$", "string"))


def json_true(v: Column) -> Column:
    """True only for the JSON literal ``true``."""
    return is_boolean(v) & F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(False))


def json_false(v: Column) -> Column:
    """True only for the JSON literal ``false``."""
    return is_boolean(v) & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(True))


def truthy(v: Column) -> Column:
    """JSON truthiness: true, a non-zero number, a non-empty string, list or object."""
    t = jtype(v)
    return F.coalesce(
        F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(is_number(v), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "STRING", F.length(F.try_variant_get(v, "$", "string")) > 0)
        .when(t.startswith("ARRAY"), F.size(elements(v)) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>")
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def first_present_string(*values: Column) -> Column:
    """The first value that is a non-empty JSON string (before any cleaning)."""
    out = None
    for v in reversed(values):
        s = as_string(v)
        pick = F.when(F.length(s) > 0, s)
        out = pick if out is None else F.coalesce(pick, out)
    return out
