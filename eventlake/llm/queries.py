"""The package's operators applied to whole tables, each with a compact result per row.

Every function takes a session and a folder of Parquet tables.  Digests stand for
texts and token lists, which would be as large as the input.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import bpe, collocations, divergence, language_id, line_runs, merkle, neighbours, ngram_join, packing, secret_scan, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def kept_aside(folds: int, fold: int) -> Column:
    """True for the documents of one fold, by a checksum of the id; nothing is learned from them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near duplicates and its number of links."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials lie in each document."""
    scanned = secret_scan.scan_secrets(_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = [r.kind for r in secret_scan.RULES[:3]]
    return scanned.select(
        "doc_id",
        *map(count, base),
        F.sha2(written(F.filter("secrets", lambda s: s["kind"].isin(base))).cast("binary"), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts, and whether each document reads like its language."""
    judged = divergence.compare_to_language(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~F.col("diverges")).alias("kept"), "class_distance", "word_distance",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens, one row a piece."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from the labels of two thirds of the documents."""
    aside = kept_aside(3, 1)
    scored = toxicity.score_toxicity(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").filter(~aside).select("doc_id", "toxic")
    )
    return scored.select(
        "doc_id", aside.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.encode_texts(_table(spark, data_dir, "documents"), _vocabulary(), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    aside = kept_aside(4, 2)
    model = language_id.train_language_model(docs.filter(~aside))
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", aside.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases that occur together most."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of documents without the lines that at least three of them share."""
    return line_runs.drop_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in a hash tree, and whether a copy with some changed lengths passes its proof."""
    docs = _table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    copy = [F.col("n_chars") + 1 if c == "n_chars" else F.col(c) for c in fields]
    tree = merkle.build_manifest(docs.withColumn("copied", F.when(changed, merkle.row_digest(*copy))), fields, "lang", "doc_id", keep=["copied"])
    folded = merkle.fold_proof(F.coalesce("copied", "leaf"))
    return tree.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"), folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
