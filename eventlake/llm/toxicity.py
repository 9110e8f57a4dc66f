"""Toxicity from two Kneser-Ney character models, one of toxic and one of ordinary text.

Both models predict the letters of each word from the four before.  What a class has
seen seldom or never comes from backoff counts that the classes share, so rare
expressions say little either way.  A text's evidence is the difference of the two
log-likelihoods per word, over the whole text and over its most toxic stretch.

Every n-gram keeps a row of its own in a written table, which grows with the corpus.
Tasks hold the most frequent n-grams; words with any other meet the table in a join.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.words import WordTable, grouped_rows, hashed_sample, send_small_batches
from eventlake.session import materialize, ship_to_workers

ORDER = 5  # letters of an n-gram: four of context and the one to predict
DISCOUNT = 0.75
HELD_GRAMS = 1 << 20  # n-grams that tasks hold: at most 24 MB
STRETCH = 25  # words
START, END, CONTEXT = "\x02", "\x03", "\x01"


class ClassModels(NamedTuple):
    """Log ratios of toxic to ordinary probability: ``table(key, ratio, n)`` has all of them,
    ``keys`` (sorted) and ``ratios`` the most frequent ones, which may be all (``complete``)."""

    table: DataFrame
    keys: np.ndarray
    ratios: np.ndarray
    complete: bool


_find_words = re.compile(r"[^\W\d_]+").findall


def _split(text: str) -> list[str]:
    return _find_words(text.lower())


def _grams(word: str) -> list[str]:
    marked = START + word + END
    return [marked[max(0, i - ORDER + 1) : i + 1] for i in range(1, len(marked))]


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of n-grams in toxic and ordinary texts, once per distinct word."""
    words: dict[int, Counter] = {0: Counter(), 1: Counter()}

    def flush() -> pd.DataFrame:
        grams: dict[str, list[int]] = {}
        for toxic, counts in words.items():
            for word, n in counts.items():
                for gram in _grams(word):
                    grams.setdefault(gram, [0, 0])[toxic] += n
            counts.clear()
        return pd.DataFrame([(g, n[1], n[0]) for g, n in grams.items()], columns=["gram", "toxic", "ordinary"])

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words[int(toxic)].update(_split(text or ""))
            if sum(map(len, words.values())) > 300_000:
                yield flush()
    yield flush()


def _shared_backoff(grams: DataFrame) -> DataFrame:
    """``suffix, shared``: Kneser-Ney probabilities of an n-gram's last letter given shorter contexts.

    They come from the number of different letters seen before each suffix, over both
    classes together.  These tables grow with the corpus, so they are never broadcast.
    """
    levels = []
    for size in range(1, ORDER):
        group = Window.partitionBy(F.expr(f"left(suffix, {size - 1})"))
        level = (
            grams.filter(F.char_length("gram") > size)
            .select(F.expr(f"right(gram, {size + 1})").alias("longer"))
            .distinct()
            .groupBy(F.expr(f"right(longer, {size})").alias("suffix"))
            .agg(F.count("*").alias("n"))
            .select("suffix", "n", F.sum("n").over(group).alias("total"), F.count("*").over(group).alias("kinds"))
        )
        if levels:
            lower = levels[-1].select(F.col("suffix").alias("lower"), F.col("shared").alias("below"))
            level = level.join(lower.hint("merge"), F.expr(f"right(suffix, {size - 1})") == F.col("lower"))
        else:
            level = level.withColumn("below", 1 / F.col("kinds"))
        shared = (F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col("kinds") * F.col("below")) / F.col("total")
        levels.append(materialize(level.select("suffix", shared.alias("shared"))))  # the next level reads it too
    out = levels[0]
    for level in levels[1:]:
        out = out.union(level)
    return out


def _class_ratios(grams: DataFrame) -> DataFrame:
    """``key, ratio, n``: log ratio of toxic to ordinary probability for n-grams that were seen,
    and for contexts followed by something new, whose key begins with a mark."""
    context = F.expr("left(gram, char_length(gram) - 1)")
    group = Window.partitionBy("context")
    known = grams.withColumn("context", context)
    for name in ("toxic", "ordinary"):
        known = known.withColumn(f"{name}_total", F.sum(name).over(group)).withColumn(
            f"{name}_kinds", F.sum((F.col(name) > 0).cast("long")).over(group)
        )

    def backoff(name: str):
        total = F.col(f"{name}_total")
        return F.when(total > 0, DISCOUNT * F.col(f"{name}_kinds") / total).otherwise(F.lit(1.0))

    def probability(name: str):
        total = F.col(f"{name}_total")
        own = F.when(total > 0, F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) / total).otherwise(F.lit(0.0))
        return own + backoff(name) * F.col("shared")

    shared = _shared_backoff(grams).hint("merge")
    seen = known.join(shared, F.expr("right(gram, char_length(gram) - 1)") == F.col("suffix")).select(
        F.col("gram").alias("key"),
        F.log(probability("toxic") / probability("ordinary")).alias("ratio"),
        (F.col("toxic") + F.col("ordinary")).alias("n"),
    )
    new = known.groupBy("context").agg(
        F.first(F.log(backoff("toxic") / backoff("ordinary"))).alias("ratio"),
        F.first(F.col("toxic_total") + F.col("ordinary_total")).alias("n"),
    )
    return seen.union(new.select(F.concat(F.lit(CONTEXT), "context"), "ratio", "n"))


def marked_texts(docs: DataFrame, labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts of documents that ``labelled(doc_id, toxic)`` marks, and one mark per document.

    A document marked more than once counts as toxic if any mark says so.  Texts meet their
    marks in a shuffle at any size, since marks grow with the documents.
    """
    marks = labelled.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(marks.hint("shuffle_hash"), "doc_id"), marks


def train_class_models(labelled: DataFrame, held_grams: int = HELD_GRAMS) -> ClassModels:
    """Count both classes of ``labelled(text, toxic)``; every labelled row counts.

    Tasks will hold at most ``held_grams`` n-grams.  The number changes the work, not the result.
    """
    ship_to_workers("eventlake.llm.words", "eventlake.llm.toxicity")
    send_small_batches(labelled.sparkSession)
    counted = labelled.select(F.col("text").cast("string").alias("text"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    grams = materialize(
        counted.filter("toxic is not null")
        .mapInPandas(_count_grams, "gram string, toxic long, ordinary long")
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    table = materialize(_class_ratios(grams))
    digits = F.length(F.bin("n"))
    sizes = sorted(((r["digits"], r["count"]) for r in table.groupBy(digits.alias("digits")).count().collect()), reverse=True)
    held = [d for (d, _), rows in zip(sizes, np.cumsum([n for _, n in sizes])) if rows <= held_grams]
    found = table.filter(digits >= min(held, default=64)).select("key", F.col("ratio").cast("float").alias("ratio")).toArrow()
    keys = np.concatenate([np.zeros(0, f"U{ORDER}"), *(np.array(part.to_pylist(), f"U{ORDER}") for part in found["key"].chunks)])
    order = np.argsort(keys)
    return ClassModels(table, keys[order], found["ratio"].to_numpy()[order], len(held) == len(sizes))


def _find(keys: np.ndarray, ratios: np.ndarray, wanted: list[str]) -> np.ndarray:
    """Ratios of the wanted keys, not a number for those that are not held."""
    if not len(keys):
        return np.full(len(wanted), np.nan)
    sought = np.array(wanted, keys.dtype)
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return np.where(keys[at] == sought, ratios[at], np.nan)


def _word_ratios(keys: np.ndarray, ratios: np.ndarray, joined: dict[str, float]):
    """Log ratios of words: from ``joined`` if there, else the sum over the word's n-grams."""

    def score(words: list[str]) -> np.ndarray:
        grams = [[] if w in joined else _grams(w) for w in words]
        flat = [g for gs in grams for g in gs]
        found = _find(keys, ratios, flat)
        new = np.flatnonzero(np.isnan(found))
        found[new] = np.nan_to_num(_find(keys, ratios, [CONTEXT + flat[i][:-1] for i in new]))
        sums = np.concatenate([[0.0], np.cumsum(found, dtype=np.float64)])
        ends = np.cumsum([0, *map(len, grams)])
        return (sums[ends[1:]] - sums[ends[:-1]] + [joined.get(w, 0.0) for w in words])[:, None]

    return score


def _join_rare_words(docs: DataFrame, model: ClassModels, held) -> DataFrame:
    """``text_key, rare``: log ratios of the words with an n-gram that tasks do not hold, for each text that has any."""

    @F.pandas_udf("array<string>")
    def rare_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        keys, ratios = held.value

        def missing(words: list[str]) -> np.ndarray:
            grams = [_grams(w) for w in words]
            absent = np.isnan(_find(keys, ratios, [g for gs in grams for g in gs]))
            return np.add.reduceat(absent, np.cumsum([0, *map(len, grams[:-1])]))[:, None] if words else np.zeros((0, 1), np.int64)

        table = WordTable(missing)
        for batch in batches:
            split = [sorted(set(_split(t or ""))) for t in batch]
            yield pd.Series([[w for w, n in zip(words, table.rows(words)[:, 0]) if n] for words in split])

    text = F.col("text").cast("string")
    met = materialize(docs.select(F.md5(text).alias("text_key"), F.explode(rare_words(text)).alias("word")).distinct())
    marked = F.concat(F.lit(START), "word", F.lit(END))
    grams = (
        met.select("word").distinct()
        .select("word", marked.alias("marked"), F.explode(F.sequence(F.lit(2), F.char_length(marked))).alias("end"))
        .selectExpr("word", f"substring(marked, greatest(1, end - {ORDER - 1}), least(end, {ORDER})) as gram")
        .withColumn("context", F.concat(F.lit(CONTEXT), F.expr("left(gram, char_length(gram) - 1)")))
    )
    table = model.table.hint("merge")
    words = (
        grams.join(table.select(F.col("key").alias("gram"), F.col("ratio").alias("seen")), "gram", "left")
        .join(table.select(F.col("key").alias("context"), F.col("ratio").alias("new")), "context", "left")
        .groupBy("word")
        .agg(F.sum(F.coalesce("seen", "new", F.lit(0.0))).alias("ratio"))
    )
    return met.join(words.hint("merge"), "word").groupBy("text_key").agg(F.collect_list(F.struct("word", "ratio")).alias("rare"))


def _evidence(ratios: np.ndarray) -> tuple[float, float]:
    """Log ratio per word, over the whole text and over its most toxic stretch."""
    sums = np.concatenate([[0.0], np.cumsum(ratios)])
    whole = sums[-1] / max(len(ratios), STRETCH)
    return whole, max(whole, float((sums[STRETCH:] - sums[:-STRETCH]).max()) / STRETCH) if len(ratios) > STRETCH else whole


def measure_texts(docs: DataFrame, model: ClassModels) -> DataFrame:
    """Adds ``whole`` and ``peak``, the evidence for toxicity in each whole text, to ``docs``.

    A null text, an empty one and one without words have evidence 0.
    """
    ship_to_workers("eventlake.llm.words", "eventlake.llm.toxicity")
    send_small_batches(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast((model.keys, model.ratios))
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("whole", "peak")]
    text = F.col("text").cast("string")

    @F.pandas_udf("whole double, peak double")
    def measure(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        joined: dict[str, float] = {}
        words = WordTable(_word_ratios(*held.value, joined))
        for texts, rare_words, rare_ratios in batches:
            joined.clear()
            for names, ratios in zip(rare_words, rare_ratios):
                if names is not None:
                    joined.update(zip(names, ratios))
            rows = grouped_rows([t or "" for t in texts], _split, words)
            yield pd.DataFrame([_evidence(r[:, 0]) for r in rows], columns=["whole", "peak"])

    if model.complete:
        met, rare = docs, [F.lit(None).cast("array<string>"), F.lit(None).cast("array<double>")]
    else:
        joined_words = _join_rare_words(docs, model, held).select(F.col("text_key").alias("_text_key"), F.col("rare").alias("_rare"))
        met, rare = docs.withColumn("_text_key", F.md5(text)).join(joined_words, "_text_key", "left"), [F.col("_rare.word"), F.col("_rare.ratio")]
    return met.select(*columns, measure(text, *rare).alias("_evidence")).select(*columns, "_evidence.*")


def fit_score(measured: DataFrame, sample_rows: int = 20_000) -> tuple[float, float, float]:
    """Logistic weights (constant, whole, peak) from at most ``sample_rows`` rows of
    ``measured(doc_id, whole, peak, toxic)``, chosen by a hash of the id.

    Toxic and ordinary rows are drawn apart, up to half the sample each, so that rare toxic
    rows are not missed; the constant is then set right for their true shares.  Without a toxic and an ordinary row every text scores 0.
    """
    known = measured.filter("toxic is not null").select("doc_id", "whole", "peak", (F.col("toxic") > 0).cast("double").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    drawn = {
        y: hashed_sample(known.filter(F.col("toxic") == y), "doc_id", sample_rows // 2, n)
        .select("whole", "peak", "toxic")
        .toPandas()
        .to_numpy(dtype=np.float64)
        for y, n in sizes.items()
    }
    if len(drawn) < 2 or not all(map(len, drawn.values())):
        return -50.0, 0.0, 0.0
    rows = np.concatenate([drawn[0.0], drawn[1.0]])
    x, y = np.column_stack([np.ones(len(rows)), rows[:, :2]]), rows[:, 2]
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 1e-2 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), slope)
    w[0] += np.log(sizes[1.0] / len(drawn[1.0])) - np.log(sizes[0.0] / len(drawn[0.0]))
    return tuple(float(v) for v in w)


def toxicity_score(weights: tuple[float, float, float]):
    """Score column (0 to 1, higher is more toxic) over ``whole`` and ``peak``."""
    constant, whole, peak = weights
    return 1 / (1 + F.exp(-(F.lit(constant) + whole * F.col("whole") + peak * F.col("peak"))))


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, toxicity`` for every row of ``docs(doc_id, text)``.

    ``labelled(doc_id, toxic)`` marks some documents 1 (toxic) or 0; rows without a
    mark, or for documents that ``docs`` lacks, teach nothing.  A document marked
    more than once counts as toxic if any mark says so.
    """
    texts, marks = marked_texts(docs, labelled)
    models = train_class_models(texts)
    measured = materialize(measure_texts(docs.select("doc_id", "text"), models).drop("text"))
    weights = fit_score(measured.join(marks, "doc_id"))
    return measured.select("doc_id", toxicity_score(weights).alias("toxicity"))
