"""Quality by likeness to a language: histograms of a document against those of its language.

Two histograms are compared with the Jensen-Shannon distance (0 equal, 1 disjoint):
the shares of character classes, and the shares of the language's most common words.
Word salad, tables of symbols and wrongly labelled text are far from both.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.session import bounded_broadcast, materialize

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
COMMON_WORDS = 24  # of each language
WINDOW = 5  # words


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+"), "")


def common_words(docs: DataFrame) -> DataFrame:
    """``lang, common``: the words that occur in most documents of each language, over all documents."""
    word = F.explode(F.array_distinct(_words(F.col("text")))).alias("word")
    return (
        docs.select("lang", word)
        .groupBy("lang")
        .agg(F.expr(f"approx_top_k(word, {COMMON_WORDS}, 10000)").alias("top"))
        .select("lang", F.sort_array(F.transform("top", lambda t: t["item"])).alias("common"))
    )


def _repeated_words(words: Column, size: Column) -> tuple[Column, Column, Column]:
    """Three steps to the number of words in windows that occur more than once (see ``measure``)."""
    hashes = F.when(
        size >= WINDOW,
        F.transform(
            F.slice(words, 1, size - (WINDOW - 1)),
            lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]),
        ),
    )
    places = F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    again = F.filter(
        "places",
        lambda p, k: F.coalesce(F.get("places", k - 1)["h"] == p["h"], F.lit(False))
        | F.coalesce(F.get("places", k + 1)["h"] == p["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(again, lambda p: p["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda s, i: F.struct((i + WINDOW).alias("end"), (s["n"] + i + WINDOW - F.greatest(i, s["end"])).alias("n")),
        lambda s: s["n"],
    )
    return hashes, places, F.coalesce(covered, F.lit(0))


def measure(docs: DataFrame, common: DataFrame) -> DataFrame:
    """Counts and histograms of every whole text: one narrow row a document."""
    rows = docs.join(bounded_broadcast(common, 10_000), F.col("lang").eqNullSafe(F.col("for_lang")), "left")
    rows = rows.select("doc_id", "lang", "text", "common", _words(F.col("text")).alias("words"))
    rows = rows.withColumn("n_words", F.size("words"))
    hashes, places, repeated = _repeated_words(F.col("words"), F.col("n_words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns(
        {
            "hashes": hashes,
            "lines": lines,
            # each step takes a class of characters away; what is missing afterwards is its count
            "no_lower": F.regexp_replace(F.regexp_replace("text", "[a-z]+", ""), r"[\p{Ll}\p{Lo}]+", ""),
            "usage": F.transform("common", lambda c: F.col("n_words") - F.size(F.array_remove("words", c))),
        }
    )
    rows = rows.withColumns({"places": places, "no_space": F.regexp_replace("no_lower", SPACE + "+", "")})
    rows = rows.withColumn("no_letter", F.regexp_replace("no_space", r"[\p{L}\p{M}]+", ""))
    rows = rows.withColumn("no_digit", F.regexp_replace("no_letter", r"\p{N}+", ""))
    rows = rows.withColumn("n_symbols", F.length("no_digit") - F.length(F.regexp_replace("no_digit", SYMBOLS + "+", "")))
    steps = ["text", "no_lower", "no_space", "no_letter", "no_digit"]
    classes = [F.length(a) - F.length(b) for a, b in zip(steps, steps[1:])] + [F.col("n_symbols"), F.length("no_digit") - F.col("n_symbols")]
    others = F.col("n_words") - F.aggregate("usage", F.lit(0), lambda a, n: a + n)
    return rows.select(
        "doc_id",
        "lang",
        F.col("n_words").cast("long").alias("n_words"),
        (F.length("text") - F.length("no_lower") + F.length("no_space")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.array(*[c.cast("double") for c in classes]).alias("classes"),
        F.concat("usage", F.array(others)).cast("array<double>").alias("usage"),
    )


def _shares(histogram: Column) -> Column:
    total = F.aggregate(histogram, F.lit(0.0), lambda a, x: a + x)
    return F.transform(histogram, lambda x: F.when(total > 0, x / total).otherwise(F.lit(0.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, base 2, of two arrays of shares."""

    def half(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    each = F.zip_with(p, q, lambda a, b: (half(a, b) + half(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(each, F.lit(0.0), lambda s, x: s + x), F.lit(0.0)))


def _word_limit(reference: Column, n_words: Column, share: float) -> Column:
    """Distance from which a text of ``n_words`` words is foreign to a language.

    Squared distances lie between two ends: what a random sample of that many words of the
    language has on average, and what a text without a single common word has.
    """
    size = F.size(reference)
    stranger = F.transform(reference, lambda x, i: F.when(i == size - 1, F.lit(1.0)).otherwise(F.lit(0.0)))
    sample = (size - 1) / (8 * math.log(2) * n_words)
    return F.sqrt(sample + share * F.greatest(F.pow(js_distance(stranger, reference), F.lit(2.0)) - sample, F.lit(0.0)))


def _reference(measured: DataFrame, least_words: int) -> DataFrame:
    """Summed histograms of each language with at least ``least_words`` words."""

    def total(name: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0.0)) for i in range(size)])

    return (
        measured.groupBy(F.col("lang").alias("for_lang"))
        .agg(total("classes", 6).alias("all_classes"), total("usage", COMMON_WORDS + 1).alias("all_usage"), F.sum("n_words").alias("n"))
        .filter(F.col("n") >= least_words)
        .select("for_lang", _shares(F.col("all_classes")).alias("ref_classes"), F.col("all_usage"))
    )


def compare_to_language(
    docs: DataFrame,
    class_limit: float = 0.35,
    word_share: float = 0.4,
    guard_words: int = 50,
    least_reference_words: int = 1_000,
) -> DataFrame:
    """Judge every whole text of ``docs(doc_id, text, lang)`` by its distance to its language.

    Returns, per row, ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words``, the distances ``class_distance`` and ``word_distance``, and
    ``diverges``: true if a text of at least ``guard_words`` words is farther than a
    limit.  That for words follows from the language's own histogram: it lies ``word_share``
    of the way from a sample of the language to a text without its common words.  The histograms of shorter texts are too rough to judge, and languages of
    under ``least_reference_words`` words in all are no measure: their distances are null.

    A null text counts as empty.  Rows without a language are compared with each other.
    Repeated rows are judged alike, each in its own row; other columns are left out.
    """
    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "lang")
    common = common_words(source).withColumnRenamed("lang", "for_lang")
    measured = materialize(measure(source, materialize(common)))
    rows = measured.join(bounded_broadcast(_reference(measured, least_reference_words), 10_000), F.col("lang").eqNullSafe(F.col("for_lang")), "left")
    judged = F.col("n_words") >= guard_words
    # a language with fewer common words has shorter histograms, padded in the reference
    ref_usage = _shares(F.slice("all_usage", 1, F.size("usage")))
    rows = rows.withColumn("ref_usage", F.when(judged, ref_usage)).withColumns(
        {
            "class_distance": F.when(judged, js_distance(_shares(F.col("classes")), F.col("ref_classes"))),
            "word_distance": F.when(judged, js_distance(_shares(F.col("usage")), F.col("ref_usage"))),
            "word_limit": F.when(judged, _word_limit(F.col("ref_usage"), F.col("n_words"), word_share)),
        }
    )
    diverges = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col("class_distance") > class_limit, F.lit(False)), F.coalesce(F.col("word_distance") > F.col("word_limit"), F.lit(False))],
    )
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance", diverges.alias("diverges")
    )
