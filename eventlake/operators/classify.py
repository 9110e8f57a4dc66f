"""Price and access classification of listing text, entirely in column expressions.

A listing's text is the non-empty values of title, description, category and
source name joined by single spaces.  From it the jobs infer eight fields:
price text, lowest and highest amount, currency, whether payment and
registration are required, an access type and a joinability.

The patterns below are the classification vocabulary.  They are written for
Java regular expressions with ``(?iUd)``: case-insensitive, Unicode word
edges, and ``.`` stopping only at a newline.  ``\\s`` is widened to also match
U+001C..U+001F so white space means the same as in the rest of the library.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.dates import let
from eventlake.functions.text import WS

# Characters around a dollar amount that are searched for fee words.
PRICE_CONTEXT_RADIUS = 80

# A dollar amount: "$", optional white space, digits, optional point and one or two digits.
PRICE = r"^\s*(\d+(?:\.\d{1,2})?)"
# Words that mark an amount as an admission price.
PRICE_CONTEXT = (
    r"\b(?:fee|cost|admission|ticket|tickets|registration|resident|non[-\s]?resident|per\s+class|entry|cover|vip)\b"
)
# An amount followed by a concession (food, drink, parking) cancels amounts nearby.
CONCESSION_PRICE = r"\$\s*\d+(?:\.\d{1,2})?\s+(?:hot\s+dogs?|food|drink|drinks|parking)"
FREE = (
    r"\b(?:free\s+(?:event|seminar|seminars|movie|street\s+festival|festival|concert|admission|class|workshop|program"
    r"|one-hour\s+talk)|admission\s+(?:is\s+)?free|no\s+cost)\b"
)
DROP_IN = (
    r"\bdrop[-\s]?in\b|\bwalk[-\s]?in\b|\bopen\s+(?:play|pickleball|gym)\b|\bopen\s+to\s+(?:everyone|the\s+public)\b"
    r"|\bno\s+registration\s+required\b"
)
REGISTRATION = (
    r"\bregistration\s+required\b|\bgiven\s+upon\s+registration\b|\bregistration\b.{0,60}\b(?:limited|spot|reserve|call)\b"
    r"|\bregister\b|\bsign\s*up\b|\benroll\b|\breserve\s+your\s+spot\b"
)
NO_REGISTRATION = r"\bno\s+registration\s+required\b"
VENDOR_REGISTRATION = (
    r"\b(?:sign\s*up|register|registration)\b.{0,40}\bvendor\b|\bvendor\b.{0,40}\b(?:sign\s*up|register|registration)\b"
)
PUBLIC_MEETING = (
    r"\b(?:public\s+meeting|council\s+meeting|city\s+council|board\s+meeting|committee\s+meeting|commission\s+meeting"
    r"|advisory\s+group\s+meeting|town\s+hall|public\s+workshop|public\s+hearing|bid\s+opening|negotiations\s+meeting"
    r"|information\s+session)\b"
)
PUBLIC_DROP_IN = r"\b(?:farmers\s+market|art\s+walk|music\s+walk)\b"
CLASS_SERIES = (
    r"\b(?:yoga|tai\s*chi|line\s*dance|pottery|glass|stained\s+glass|bead|beadmaking|raku|wheel\s+throwing"
    r"|silver\s+rings|polymer\s+clay|hula|circuit\s+training|cardio|camp\w*)\b"
)
# Every match of a pattern contains one of these words; other texts need no search for the pattern.
MARKERS = {
    FREE: ("free", "cost"),
    DROP_IN: ("drop", "walk", "open", "registration"),
    REGISTRATION: ("regist", "sign", "enroll", "reserve"),
    NO_REGISTRATION: ("registration",),
    VENDOR_REGISTRATION: ("vendor",),
    PUBLIC_MEETING: ("meeting", "council", "hall", "workshop", "hearing", "opening", "session"),
    PUBLIC_DROP_IN: ("market", "walk"),
    CLASS_SERIES: (
        "yoga", "chi", "dance", "pottery", "glass", "bead", "raku", "throwing", "rings", "clay", "hula", "training", "cardio", "camp"
    ),
}
# Lower-cased letters that the patterns take for "s" and "i": long s, dotless i, and the dot of a capital dotted I.
UNUSUAL_LETTERS = ("\u017f", "\u0131", "\u0307")
# A category with this lower-cased value always counts as a public meeting.
PUBLIC_MEETINGS_CATEGORY = "public meetings"

# Access outcomes: (registration_required, access_type, joinability).
PUBLIC_MEETING_ACCESS = (False, "public_meeting", "public_attendance_ok")
REGISTRATION_ACCESS = (True, "registration_required", "registration_needed")
DROP_IN_ACCESS = (False, "drop_in", "drop_in_ok")
CLASS_SERIES_ACCESS = (None, "class_series", "verify_mid_session_joinability")
UNKNOWN_ACCESS = (None, "unknown", "unknown")
# Declared only by feeds, never inferred.
NO_REGISTRATION_ACCESS = (False, "listed_event_no_registration", "registration_not_required")

PRICE_FIELDS = ["price_text", "price_amount_min", "price_amount_max", "price_currency", "payment_required"]
ACCESS_FIELDS = ["registration_required", "access_type", "joinability"]
METADATA_FIELDS = PRICE_FIELDS + ACCESS_FIELDS
METADATA_TYPES = {
    "price_text": "string",
    "price_amount_min": "double",
    "price_amount_max": "double",
    "price_currency": "string",
    "payment_required": "boolean",
    "registration_required": "boolean",
    "access_type": "string",
    "joinability": "string",
}


def java_pattern(pattern: str) -> str:
    """Flags and white-space class that give these patterns their intended meaning in Spark."""
    return "(?iUd)" + pattern.replace(r"\s", WS).replace("[-" + WS + "]", r"[\-\s\x1c-\x1f]")


def ascii_pattern(pattern: str) -> str:
    """These patterns for lower-cased ASCII text, where they need neither Unicode rules nor a search in both cases."""
    return java_pattern(pattern).replace("(?iUd)", "(?d)", 1)


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def listing_text(title: Column, description: Column, category: Column, source_name: Column) -> Column:
    """Non-empty values joined by single spaces."""
    return F.concat_ws(" ", *[F.nullif(c, F.lit("")) for c in (title, description, category, source_name)])


def price_amounts(text: Column, radius: int = PRICE_CONTEXT_RADIUS) -> Column:
    """Dollar amounts near a fee word and not near a concession price, in text order.

    The text is split on ``$``.  Piece ``i`` (``i >= 1``) follows the i-th dollar
    sign, whose 0-based position is the length of the first ``i`` pieces joined
    back with ``$``.  The amount at the head of the piece and its window of
    ``radius`` characters on both sides are checked against the word patterns.
    """
    amounts = F.when(is_ascii(text), let(F.lower(text), lambda t: _amounts_in(t, radius, ascii_pattern))).otherwise(
        _amounts_in(text, radius, java_pattern)
    )
    return F.when(text.isNull() | text.contains("$"), amounts).otherwise(F.array().cast("array<double>"))


def _amounts_in(text: Column, radius: int, compiled: Callable[[str], str]) -> Column:
    price, context, concession = compiled(PRICE), compiled(PRICE_CONTEXT), compiled(CONCESSION_PRICE)

    def candidate(pieces: Column, piece: Column, i: Column) -> Column:
        start = F.length(F.array_join(F.slice(pieces, 1, i), "$"))  # 0-based index of the "$"
        matched = F.regexp_extract(piece, price, 0)
        end = start + 1 + F.length(matched)
        lo = F.greatest(start - radius, F.lit(0))
        window = F.substring(text, lo + 1, end + radius - lo)
        keep = (F.length(matched) > 0) & ~window.rlike(concession) & window.rlike(context)
        return F.struct(keep.alias("keep"), F.regexp_extract(piece, price, 1).alias("amount"))

    found = let(
        F.split(text, r"\$", -1), lambda pieces: F.transform(pieces, lambda p, i: F.when(i > 0, candidate(pieces, p, i)))
    )
    kept = F.filter(found, lambda c: c.isNotNull() & c["keep"])
    return F.transform(kept, lambda c: c["amount"].try_cast("double"))


def _contains_any(text: Column, words: tuple[str, ...]) -> Column:
    return reduce(or_, [text.contains(word) for word in words])


def signals(text: Column, category: Column, lowered: Column | None = None) -> dict[str, Column]:
    """The six access signals of a listing text; ``lowered`` is the text in lower case, if at hand."""
    lowered = F.lower(text) if lowered is None else lowered

    def says(pattern: str) -> Column:
        plain = _contains_any(lowered, MARKERS[pattern]) & lowered.rlike(ascii_pattern(pattern))
        other = _contains_any(lowered, MARKERS[pattern] + UNUSUAL_LETTERS) & text.rlike(java_pattern(pattern))
        return F.when(is_ascii(text), plain).otherwise(other)

    asks = says(REGISTRATION)
    negated = says(NO_REGISTRATION)
    vendor = says(VENDOR_REGISTRATION)
    return {
        "free": says(FREE),
        "drop_in": says(DROP_IN),
        "registration": asks & ~negated & ~vendor,
        "meeting": (F.lower(F.coalesce(category, F.lit(""))) == PUBLIC_MEETINGS_CATEGORY)
        | says(PUBLIC_MEETING),
        "market": says(PUBLIC_DROP_IN),
        "series": says(CLASS_SERIES),
    }


def format_amount(x: Column) -> Column:
    """A number with six significant digits and no trailing zeros or point ("12.5", "40")."""
    g = F.format_string("%.6g", x)
    mantissa = F.regexp_extract(g, r"^([^e]*)", 1)
    exponent = F.regexp_extract(g, r"(e.*)$", 1)
    trimmed = F.when(mantissa.contains("."), F.regexp_replace(mantissa, r"\.?0+$", "")).otherwise(mantissa)
    return F.concat(trimmed, exponent)


def summarize_prices(amounts: Column, sig: dict[str, Column]) -> Column:
    """Struct of the five price fields from kept amounts and signals."""
    has_amounts = F.size(amounts) > 0
    lo, hi = F.array_min(amounts), F.array_max(amounts)
    free_or_meeting = sig["free"] | sig["meeting"]
    text = F.when(
        has_amounts,
        F.when(lo == hi, F.concat(F.lit("$"), format_amount(lo))).otherwise(
            F.concat(F.lit("$"), format_amount(lo), F.lit("-$"), format_amount(hi))
        ),
    ).when(free_or_meeting, F.lit("Free"))
    payment = F.when(has_amounts, F.lit(True)).when(free_or_meeting, F.lit(False))
    payment = F.when(~sig["registration"] & (sig["meeting"] | (sig["free"] & sig["drop_in"])), F.lit(False)).otherwise(
        payment
    )
    return F.struct(
        text.alias("price_text"),
        F.when(has_amounts, lo).alias("price_amount_min"),
        F.when(has_amounts, hi).alias("price_amount_max"),
        F.when(has_amounts | free_or_meeting, F.lit("USD")).alias("price_currency"),
        payment.alias("payment_required"),
    )


def _access(value: tuple) -> Column:
    reg, access, join = value
    return F.struct(
        F.lit(reg).cast("boolean").alias("registration_required"),
        F.lit(access).alias("access_type"),
        F.lit(join).alias("joinability"),
    )


def classify_access_rules(sig: dict[str, Column]) -> Column:
    """Struct of registration flag, access type and joinability; first rule wins."""
    return (
        F.when(sig["meeting"] & ~sig["registration"], _access(PUBLIC_MEETING_ACCESS))
        .when(sig["registration"], _access(REGISTRATION_ACCESS))
        .when(sig["free"] | sig["drop_in"] | sig["market"], _access(DROP_IN_ACCESS))
        .when(sig["series"], _access(CLASS_SERIES_ACCESS))
        .otherwise(_access(UNKNOWN_ACCESS))
    )


def with_inference(
    df: DataFrame,
    title: str = "title",
    description: str = "description",
    category: str = "category",
    source_name: str = "source_name",
    out: str = "inferred",
    keep_signals: bool = False,
) -> DataFrame:
    """Add a struct column ``out`` with the eight inferred price and access fields.

    Intermediate results (text, amounts, signals) are staged in their own
    projections so each pattern runs once per row.
    """
    staged = df.withColumn(
        "_cls_text", listing_text(F.col(title), F.col(description), F.col(category), F.col(source_name))
    )
    staged = staged.withColumns({"_cls_amounts": price_amounts(F.col("_cls_text")), "_cls_lower": F.lower("_cls_text")})
    sig = signals(F.col("_cls_text"), F.col(category), F.col("_cls_lower"))
    staged = staged.withColumns({f"_sig_{k}": v for k, v in sig.items()})
    sig_cols = {k: F.col(f"_sig_{k}") for k in sig}
    price = summarize_prices(F.col("_cls_amounts"), sig_cols)
    access = classify_access_rules(sig_cols)
    staged = staged.withColumn("_cls_price", price).withColumn("_cls_access", access)
    staged = staged.withColumn(
        out,
        F.struct(
            *[F.col("_cls_price")[f].alias(f) for f in PRICE_FIELDS],
            *[F.col("_cls_access")[f].alias(f) for f in ACCESS_FIELDS],
        ),
    )
    drop = ["_cls_text", "_cls_lower", "_cls_price", "_cls_access"]
    if not keep_signals:
        drop += ["_cls_amounts"] + [f"_sig_{k}" for k in sig]
    return staged.drop(*drop)


def resolve_declared(df: DataFrame, declared: str = "declared", inferred: str = "inferred") -> DataFrame:
    """Each of the eight fields: the declared value when not null, else the inferred one."""
    cols = {}
    for f in METADATA_FIELDS:
        d = F.col(declared)[f] if f in DECLARED_FIELDS else F.lit(None).cast(METADATA_TYPES[f])
        cols[f] = F.coalesce(d, F.col(inferred)[f])
    return df.withColumns(cols)


def fill_gaps(current: dict[str, Column], inferred: Column, replace_unknown: bool, keep_unknown_inference: bool) -> dict[str, Column]:
    """Fill null fields from an inference; optionally replace ``unknown`` access values too.

    With ``keep_unknown_inference`` an ``unknown`` value is replaced only when
    the new inference is not itself ``unknown``.
    """
    out = {}
    for f in METADATA_FIELDS:
        cur, new = current[f], inferred[f]
        value = F.coalesce(cur, new)
        if replace_unknown and f in ("access_type", "joinability"):
            cond = cur == "unknown"
            if keep_unknown_inference:
                cond = cond & (new != "unknown")
            value = F.when(cond, new).otherwise(value)
        out[f] = value
    return out


# Fields a feed can declare; amounts and currency are always inferred.
DECLARED_FIELDS = ["price_text", "payment_required", "registration_required", "access_type", "joinability"]
