"""Stages of the corpus pipeline on small made-up tables."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from eventlake.llm.vocabulary import library_encoder

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed):
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(500)], k=60))


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [
        (None, _text(1)), (None, _text(2)),  # without an id, and unique
        (7, _text(3)), (7, _text(3)),  # repeated as a whole
        (8, _text(4)), (8, _text(5)),  # one id for two texts
        (None, _text(6)), (10, _text(6) + " end"), (9, _text(6)),
        (11, None), (12, ""),
    ]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], COLUMNS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    wanted = [rows[i] for i in (0, 1, 2, 4, 5, 8, 9, 10)]
    assert sorted(kept, key=str) == sorted(wanted, key=str)


ENGLISH = "the house with this water and them think would which there"
GERMAN = "der und nicht eine schön über zwischen auch wird ich straße"


def _sentence(seed, words):
    return " ".join(random.Random(seed).choices(words.split(), k=40))


@pytest.mark.parametrize("named", [True, False])
def test_documents_with_a_language_stay(spark, named):
    rows = [(i if named else None, _sentence(i, (ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2], "a", 0) for i in range(30)]
    odd = [(90, None, "en", None, None), (91, "12 34", None, "a", 0), (92, _sentence(92, GERMAN), None, "a", 0)]
    found = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows + odd, COLUMNS), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([*rows, (92, _sentence(92, GERMAN), "de", "a", 0)], key=str)


def test_without_any_language_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, ENGLISH, None, "a", 0), (2, None, None, "a", 0)], COLUMNS)
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2
    assert corpus_pipeline.keep_known_languages(spark, docs.filter("false"), "").count() == 0


def test_toxic_documents_go_and_others_stay(spark, tmp_path):
    rows = []
    for i in range(200):  # "zorkwit" stands for an insult, made up for the test
        rows.append((i, _sentence(i, ENGLISH) + " zorkwit zorkwit" * (i % 5 == 0), "en", "a", 0))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([*rows, (None, ENGLISH, "en", "a", 0), (500, None, "en", "a", 0)], COLUMNS)
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i in range(200) if i % 5} | {None, 500}


def test_credentials_are_masked_and_rows_stay(spark):
    key = "AKIA" + "ABCDEFGH12345678"  # made up for the test
    docs = spark.createDataFrame([(1, f"my key {key} ends", "en", "a", 0), (None, f"{key}", "en", "a", 0), (3, None, None, None, None)], COLUMNS)
    rows = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.mask_secrets(spark, docs, "").collect()}
    assert rows == {1: ("my key [SECRET] ends", 20), None: ("[SECRET]", 8), 3: (None, None)}


def test_packed_documents_can_be_read_back(spark):
    texts = {1: _sentence(1, ENGLISH) * 40, 2: None, 3: "", 4: " " * 2_000_000}
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in texts.items()], COLUMNS)
    pieces = corpus_pipeline.pack(spark, docs, "").collect()
    encode = library_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        ids = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start))
        assert np.frombuffer(ids, "<u4").tolist() == [*encode(text or ""), 0]
