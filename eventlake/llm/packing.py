"""Packing tokenized documents into fixed windows: concatenate everything, then cut.

The position of a document in the endless token stream is a prefix sum over all
documents before it.  It takes two passes: each task numbers its own tokens while
it encodes, then the totals of all tasks are summed up, one row a task.  Every
window is full except the last one of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.vocabulary import is_settled, library_encoder, merging_encoder
from eventlake.llm.words import send_small_batches
from eventlake.session import materialize, ship_to_workers


def token_encoder(path: str) -> Callable[[str], np.ndarray]:
    """Ids as the ``tokenizers`` library gives them for the byte-level BPE file at ``path``."""
    fast, full = merging_encoder(path), library_encoder(path)

    def encode(text: str) -> np.ndarray:
        return np.array(fast.encode(text, allowed_special="all") if is_settled(text) else full(text), dtype="<u4")

    return encode


def _encode_partitions(tokenizer_path: str, end_id: int):
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = token_encoder(tokenizer_path)
        part, position = TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at : at + 500]
                ids = [ids_of(text or "").tobytes() + end for text in rows["text"]]
                counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                starts = position + np.cumsum(counts) - counts
                position += int(counts.sum())
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "tokens": counts, "part": part, "part_start": starts})

    return encode


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the concatenation of all ``docs(doc_id, text)`` into sequences of ``window`` tokens.

    Each document is its token ids followed by ``end_id``; a null or empty text is
    just that id.  One row per piece, a piece being what one document gives to one
    sequence:

    * ``doc_id``, ``doc_tokens``: the document and its token count,
    * ``start``, ``length``: the piece within the document,
    * ``sequence_id``, ``offset``: where the piece lies; offsets of a sequence have no gaps,
    * ``ids``: the piece's ids as little-endian unsigned 32-bit numbers.

    Only the last sequence can be shorter than ``window``.  Repeated rows and null
    ids are packed like any others; an empty table gives no rows; other columns of
    ``docs`` are left out.
    """
    ship_to_workers("eventlake.llm.vocabulary", "eventlake.llm.packing")
    send_small_batches(docs.sparkSession)
    encoded = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
            _encode_partitions(tokenizer_path, end_id), "doc_id long, ids binary, tokens long, part int, part_start long"
        ),
        compression="zstd",
    )
    # one row for each task of the first pass, whatever the tasks hold
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = encoded.groupBy("part").agg(F.sum("tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_offset")
    )
    placed = encoded.join(F.broadcast(parts), "part").withColumn("at", F.col("part_offset") + F.col("part_start"))
    begin = lambda s: F.greatest(F.col("at"), s * window)
    end = lambda s: F.least(F.col("at") + F.col("tokens"), (s + 1) * window)
    cut = F.transform(
        F.sequence(F.expr(f"at div {window}"), F.expr(f"(at + tokens - 1) div {window}")),
        lambda s: F.struct(
            (begin(s) - F.col("at")).alias("start"),
            (end(s) - begin(s)).alias("length"),
            s.alias("sequence_id"),
            (begin(s) - s * window).alias("offset"),
            F.substring(
                F.col("ids"), ((begin(s) - F.col("at")) * 4 + 1).cast("int"), ((end(s) - begin(s)) * 4).cast("int")
            ).alias("ids"),
        ),
    )
    return placed.select("doc_id", F.col("tokens").alias("doc_tokens"), F.inline(cut))
