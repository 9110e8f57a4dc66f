"""From raw documents to packed training sequences, one written table a stage.

Each stage reads all rows that the one before kept.  ``run`` chains the stages over a
folder's ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import language_id, ngram_join, packing, secret_scan, toxicity
from eventlake.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognizable language and set ``lang`` to the one found.

    Null texts and texts without a letter have none.  If no document has a language to
    learn from, all stay as they are.
    """
    model = language_id.train_language_model(docs)
    if not model.langs:
        return docs.select(COLUMNS)
    found = language_id.identify_languages(docs, model).filter(F.col("lang_pred") != language_id.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity is 0.7 or more.

    Null and empty texts stay, as does everything if no label marks a toxic document.
    """
    texts, marks = toxicity.marked_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic"))
    table = toxicity.train_class_models(texts)
    measured = materialize(toxicity.measure_texts(docs, table))  # with its texts, which are costlier to score than to write
    weights = toxicity.fit_score(measured.select("doc_id", "whole", "peak").join(marks, "doc_id"))
    return measured.filter(toxicity.toxicity_score(weights) < 0.7).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, a null id coming last.

    Ids may be missing or repeat, so rows are told apart by a key of their own.  It is
    written with them, since it would not be the same if it were computed again.
    """
    keyed = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")))
    groups = ngram_join.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    first = (
        groups.select(F.col("doc_id").alias("row_key"), "class_id")
        .join(keyed.select("row_key", "doc_id"), "row_key")
        .groupBy("class_id")
        .agg(F.min(rank)["row_key"].alias("row_key"))
    )
    return keyed.join(first, "row_key", "left_semi").select(COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by a mark; every row stays, null texts as null."""
    masked = secret_scan.redact(secret_scan.scan_secrets(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 1024, one row a piece with its ids; a null text is just the end mark."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
