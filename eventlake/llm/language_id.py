"""Language identification in two steps: the family first, then the language within it.

Texts are histograms of hashed character n-grams.  Linear support vector machines
tell families apart one against the rest, and the languages of a family one against
one.  A linear score of a histogram is a sum over its words, so whole texts are
scored with one table lookup a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.words import WordTable, grouped_rows, send_small_batches
from eventlake.session import ship_to_workers

# Families of closely related languages, by language code.  Others stand alone.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tk", "tr", "tt", "ug", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
DIMENSIONS = 2048
UNKNOWN = "und"


def family_of(lang: str) -> str:
    return next((family for family, members in FAMILIES.items() if lang in members), lang)


def _hashed_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all 1- to 3-character n-grams of the words, and the word each belongs to."""
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    word = np.cumsum(codes == 10) - 1
    mix = np.uint64(0x9E3779B97F4A7C15)
    single = codes * mix
    double = (single[:-1] ^ (single[:-1] >> np.uint64(29))) * mix + codes[1:]
    triple = (double[:-1] ^ (double[:-1] >> np.uint64(31))) * mix + codes[2:]
    inside = [np.flatnonzero(codes != 10), np.arange(len(double)), np.flatnonzero(codes[1:-1] != 10)]
    hashed = [((g[i] * mix) >> np.uint64(40)) % np.uint64(DIMENSIONS) for g, i in zip((single, double, triple), inside)]
    return np.concatenate(hashed).astype(np.int64), np.concatenate([word[i] for i in inside])


def _letters_only(text: str) -> list[str]:
    return regex.findall(r"\p{L}+", text.lower())


def _histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = _letters_only(text or "")
            if words:
                counts = np.bincount(_hashed_grams(words)[0], minlength=DIMENSIONS).astype(np.float32)
                yield pd.DataFrame({"lang": [lang], "histogram": [(counts / counts.sum()).tobytes()]})


def _train_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, classes weighted alike, by accelerated gradient steps."""
    y = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    x = np.hstack([x, np.ones((len(x), 1))])
    rate = 1 / (2 * (weight[:, None] * x**2).sum() + penalty)
    w = before = np.zeros(x.shape[1])
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - before)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        before, w = w, ahead - rate * (penalty * ahead - 2 * x.T @ (weight * slack * y))
    return w[:-1], w[-1]


class LanguageModel:
    """Weights of all machines side by side: ``families`` one against the rest, ``pairs`` one against one."""

    def __init__(self, langs: list[str], histograms: np.ndarray):
        labels = np.array(langs, dtype=object)
        self.langs = sorted(set(langs))
        families = np.array([family_of(x) for x in langs], dtype=object)
        self.families = sorted(set(families))
        self.members = {f: [x for x in self.langs if family_of(x) == f] for f in self.families}
        self.pairs = [pair for f in self.families for pair in combinations(self.members[f], 2)]
        columns = []
        if len(histograms):
            spread = histograms.std(axis=0) + 1e-4
            center = histograms.mean(axis=0)
            scaled = (histograms - center) / spread / np.sqrt(DIMENSIONS)
            tasks = [(scaled, families == f) for f in self.families if len(self.families) > 1]
            for a, b in self.pairs:
                rows = (labels == a) | (labels == b)
                tasks.append((scaled[rows], labels[rows] == a))
            for x, positive in tasks:
                w, bias = _train_svm(x, positive)
                w = w / spread / np.sqrt(DIMENSIONS)
                columns.append(np.append(w, bias - w @ center))
        self.weights = np.array(columns).reshape(-1, DIMENSIONS + 1)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word, the sums of all machines' weights over its n-grams, and the number of these."""
        if not words:
            return np.zeros((0, len(self.weights) + 1))
        grams, word = _hashed_grams(words)
        sums = [np.bincount(word, weights=w[grams], minlength=len(words))[: len(words)] for w in self.weights]
        return np.column_stack([*sums, np.bincount(word, minlength=len(words))[: len(words)]])

    def decide(self, sums: np.ndarray) -> tuple[str, float]:
        """The language for a text's summed word scores, and how sure the machines are of it."""
        if not self.langs or not sums[-1]:
            return UNKNOWN, 0.0
        margins = sums[:-1] / sums[-1] + self.weights[:, -1]
        sure, first = 1.0, 0
        family = self.families[0]
        if len(self.families) > 1:
            first = len(self.families)
            best = int(np.argmax(margins[:first]))
            family, sure = self.families[best], _confidence(margins[best])
        votes = {lang: [] for lang in self.members[family]}
        for (a, b), margin in zip(self.pairs, margins[first:]):
            if a in votes:
                votes[a].append(margin)
                votes[b].append(-margin)
        lang = max(sorted(votes), key=lambda x: (sum(m > 0 for m in votes[x]), sum(votes[x])))
        return lang, sure * min([1.0, *map(_confidence, votes[lang])])


def _confidence(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(5 * margin, -50, 50))))


def train_language_model(labelled: DataFrame, sample_rows: int = 2_000) -> LanguageModel:
    """Fit the machines on at most ``sample_rows`` rows of ``labelled(doc_id, text, lang)``.

    The sample takes equally many rows of each language, chosen by a hash of the id;
    a language whose share would be under five rows still gives five.  Rows without
    a language are not used.
    """
    ship_to_workers("eventlake.llm.words", "eventlake.llm.language_id")
    send_small_batches(labelled.sparkSession)
    known = labelled.filter("lang is not null")
    langs = known.select("lang").distinct().count()
    each = max(5, sample_rows // max(langs, 1))
    # rows without an id are drawn by their text, and rows that share one count once
    drawn = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")), F.xxhash64("text")).alias("drawn")
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn"))
    chosen = known.select("lang", drawn).withColumn("place", place).filter(F.col("place") <= each).select("lang", "drawn").distinct()
    rows = (
        known.select("lang", "text", drawn).join(F.broadcast(chosen), ["lang", "drawn"], "left_semi").dropDuplicates(["lang", "drawn"])
        .mapInPandas(_histograms, "lang string, histogram binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.lang, r.histogram))
    found = np.array([np.frombuffer(r.histogram, np.float32) for r in rows], np.float64).reshape(-1, DIMENSIONS)
    return LanguageModel([r.lang for r in rows], found)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` (0 to 1) to ``docs``, from the whole ``text`` alone.

    Null texts and texts without a letter give ``und`` with score 0, as does a model
    that was trained on no rows.  Each row is judged by itself, so repeated rows agree.
    """
    ship_to_workers("eventlake.llm.words", "eventlake.llm.language_id")
    send_small_batches(docs.sparkSession)
    found = "lang_pred string, lang_score double"

    @F.pandas_udf(found)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = WordTable(model.word_scores)
        for batch in batches:
            rows = grouped_rows([t or "" for t in batch], _letters_only, table)
            yield pd.DataFrame([model.decide(r.sum(axis=0)) for r in rows], columns=["lang_pred", "lang_score"])

    return docs.withColumn("_language", predict(F.col("text").cast("string"))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")], "_language.*"
    )
