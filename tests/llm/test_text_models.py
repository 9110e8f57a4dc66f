"""Language identification and toxicity on made-up sentences of a few repeated words."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.llm import language_id, toxicity

WORDS = {
    "en": "the house with this water and them think would which there".split(),
    "de": "der und nicht eine schön über zwischen auch wird ich straße".split(),
    "fr": "le une être avec pour très été nous où leur français".split(),
    "es": "el una está con para muy señor nosotros dónde mañana los".split(),
}


def _documents(spark, rows_each=60):
    draw = random.Random(3)
    rows = [
        (i * 10 + n, " ".join(draw.choices(words, k=40)), lang, "extra")
        for n, (lang, words) in enumerate(WORDS.items())
        for i in range(rows_each)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string")


def test_languages_of_unseen_documents(spark):
    docs = _documents(spark)
    model = language_id.train_language_model(docs.filter("doc_id < 400"))
    found = language_id.identify_languages(docs.filter("doc_id >= 400"), model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "lang_score"]
    rows = found.collect()
    assert rows and all(r.lang == r.lang_pred and 0 <= r.lang_score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    model = language_id.train_language_model(_documents(spark, 10))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ !?"), (None, "the water " * 30_000)], "doc_id long, text string")
    rows = {r.doc_id: (r.lang_pred, r.lang_score) for r in language_id.identify_languages(odd, model).collect()}
    assert rows[1] == rows[2] == rows[3] == ("und", 0.0)
    assert rows[None][0] == "en"


def test_a_model_without_training_rows_knows_nothing(spark):
    none = _documents(spark, 1).filter("false")
    model = language_id.train_language_model(none)
    assert {r.lang_pred for r in language_id.identify_languages(_documents(spark, 1), model).collect()} == {"und"}


def test_toxicity_of_unmarked_documents(spark):
    draw = random.Random(5)
    texts = []
    for i in range(300):  # "zorkwit" and "blugface" stand for insults, made up for the test
        words = draw.choices(WORDS["en"] + WORDS["de"], k=60)
        if i % 5 == 0:
            words[10] = words[30] = words[50] = draw.choice(["zorkwit", "blugface"])
        texts.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([*[(i, t) for i, t, _ in texts], (1000, None), (1001, ""), (1002, "12 34")], "doc_id long, text string")
    marks = spark.createDataFrame([(i, y) for i, _, y in texts if i < 200] + [(5, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, marks).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == bool(y) for i, _, y in texts if i >= 200)
    assert max(scores[1000], scores[1001], scores[1002]) < 0.7


def test_toxicity_without_marks_is_zero(spark):
    docs = spark.createDataFrame([(1, "the water")], "doc_id long, text string")
    marks = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, marks).first().toxicity < 1e-6
    assert toxicity.score_toxicity(docs.filter("false"), marks).count() == 0


def test_rare_toxic_rows_are_learned_from(spark):
    toxic = F.col("id") % 1000 == 7
    measured = spark.range(20_000).select(
        F.col("id").alias("doc_id"), toxic.cast("int").alias("toxic"), *[F.when(toxic, 9.0).otherwise(F.col("id") % 3 - 4.0).alias(c) for c in ("whole", "peak")]
    )
    score = toxicity.toxicity_score(toxicity.fit_score(measured, sample_rows=200))
    assert measured.filter((score >= 0.7) != (F.col("toxic") == 1)).count() == 0


def _direct_evidence(marked, texts):
    """Kneser-Ney log-likelihood ratio of each text's words by the textbook recursion, over plain counters."""
    size, d = toxicity.ORDER, toxicity.DISCOUNT
    counts = {0: Counter(), 1: Counter()}
    for text, toxic in marked:
        for word in text.lower().split():
            word = f"\x02{word}\x03"
            counts[toxic].update(word[max(0, i - size + 1) : i + 1] for i in range(1, len(word)))
    longer = {g[-n:] for g in counts[0] + counts[1] for n in range(2, len(g) + 1)}  # the whole n-grams and their ends

    def shared(context, letter):
        before = Counter(g[1:] for g in {h for h in longer if len(h) == len(context) + 2})
        after = {g: n for g, n in before.items() if g[:-1] == context}
        below = shared(context[1:], letter) if context else 1 / len(after)
        return (max(before[context + letter] - d, 0) + d * len(after) * below) / sum(after.values())

    def probability(toxic, gram, lower):
        followers = [n for g, n in counts[toxic].items() if g[:-1] == gram[:-1]]
        if not followers:
            return lower
        return (max(counts[toxic][gram] - d, 0) + d * len(followers) * lower) / sum(followers)

    def ratio(word):
        word, total = f"\x02{word}\x03", 0.0
        for i in range(1, len(word)):
            gram = word[max(0, i - size + 1) : i + 1]
            lower = shared(gram[1:-1], gram[-1]) if counts[0][gram] + counts[1][gram] else 1.0  # what neither has seen cancels out
            total += math.log(probability(1, gram, lower) / probability(0, gram, lower))
        return total

    return [sum(map(ratio, t.lower().split())) / max(len(t.split()), toxicity.STRETCH) for t in texts]


@pytest.mark.parametrize("held_grams", [1 << 20, 40, 0])
def test_evidence_matches_a_direct_kneser_ney_computation(spark, held_grams):
    """Whether tasks hold all n-grams, some or none must not matter."""
    marked = [("the water and the weather", 0), ("Zorkwit the wetter zorkwits", 1), ("over there", 0), ("a zorky water", 1)]
    texts = ["the zorkwit", "weathered zorkwits over the water", "quux", "über zorkwit zorkwit"]
    model = toxicity.train_class_models(spark.createDataFrame(marked, "text string, toxic int"), held_grams)
    assert model.complete == (held_grams > 1000) and len(model.keys) <= held_grams
    docs = spark.createDataFrame([*enumerate([*texts, texts[0]]), (8, None), (9, "")], "doc_id long, text string")
    found = {r.doc_id: r.whole for r in toxicity.measure_texts(docs, model).collect()}
    expected = _direct_evidence(marked, texts)
    assert any(abs(e) > 0.01 for e in expected)
    assert [found[i] for i in range(len(texts))] == pytest.approx(expected, abs=1e-6)
    assert found[len(texts)] == found[0] and found[8] == found[9] == 0.0
