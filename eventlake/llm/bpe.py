"""Byte-level BPE encoding and decoding of whole tables.

Most words of a corpus are among its frequent ones.  Those are encoded once and
compiled into a lexicon automaton; other words go through the vocabulary's merges.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlake.llm.lexicon import LONGEST, Lexicon, build_lexicon
from eventlake.llm.vocabulary import is_settled, library_encoder, merging_encoder, read_vocabulary
from eventlake.llm.words import send_small_batches
from eventlake.session import materialize, ship_to_workers

GROUP_CHARS = 1_000_000  # text handled at once in a task
_SPACE = re.compile(r" (?=\S)")


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(_SPACE.split(text or ""))
            if len(counts) > 500_000:
                yield pd.DataFrame(list(counts.items()), columns=["word", "n"])
                counts.clear()
    yield pd.DataFrame(list(counts.items()), columns=["word", "n"])


def frequent_words(docs: DataFrame, limit: int) -> list[str]:
    """Up to ``limit`` of the most frequent words of all texts that fit the lexicon.

    Words are taken in classes of nearly equal frequency while a class fits, so no task
    sends more than its share of the result.
    """
    counted = docs.select("text").mapInPandas(_count_words, "word string, n long")
    words = materialize(
        counted.filter(F.octet_length("word") < LONGEST)
        .groupBy("word")
        .agg(F.floor(100 * F.log(F.sum("n"))).alias("frequency"))
    )
    sizes = sorted(((r.frequency, r["count"]) for r in words.groupBy("frequency").count().collect()), reverse=True)
    taken, lowest = 0, None
    for frequency, size in sizes:
        taken += size
        if taken > limit:
            break
        lowest = frequency
    return [] if lowest is None else sorted(r.word for r in words.filter(F.col("frequency") >= lowest).select("word").collect())


class Encoder:
    """Encodes texts with a lexicon file, exactly as the ``tokenizers`` library does.

    A space before a letter, number or sign always begins a new piece of text, so what
    lies between such spaces can be encoded by itself and remembered.
    """

    def __init__(self, tokenizer_path: str, lexicon_path: str, remembered: int = 400_000):
        self.lexicon = Lexicon(lexicon_path)
        self.merging, self.library = merging_encoder(tokenizer_path), library_encoder(tokenizer_path)
        self.special = read_vocabulary(tokenizer_path)[1]
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}  # ids of a word after a space
        self.remembered = remembered

    def _learn(self, words: list[str]) -> None:
        spaced = [" " + w for w in words]
        unseen = []
        for word, text, rank in zip(words, spaced, self.lexicon.ranks([w.encode("utf-8", "replace") for w in spaced]).tolist()):
            if rank >= 0:
                self.known[word] = self.lexicon.tokens(rank).tobytes()
            else:
                unseen.append((word, text))
        self.known.update(zip([w for w, _ in unseen], self._merge([t for _, t in unseen])))

    def _merge(self, texts: list[str]) -> list[bytes]:
        """Ids of each text by the vocabulary's merges, in one call where a special token can part them."""
        if not self.special:
            return [np.array(self.merging.encode_ordinary(t), "<i4").tobytes() for t in texts]
        mark, mark_id = next(iter(self.special.items()))
        ids = np.array(self.merging.encode(mark.join([*texts, ""]), allowed_special={mark}), "<i4")
        ends, data = (4 * np.flatnonzero(ids == mark_id)).tolist(), ids.tobytes()
        return [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        settled = [is_settled(t) for t in texts]
        parts = [self.cut.split(t) if self.cut and self.cut.search(t) else [t] for t, usual in zip(texts, settled) if usual]
        words = [[_SPACE.split(p) for p in text[::2]] for text in parts]  # every other part is a special token
        if len(self.known) > self.remembered:
            self.known.clear()
        distinct = {w for text in words for part in text for w in set(part[1:])}
        self._learn([w for w in distinct if w not in self.known])
        firsts = iter(self._merge([part[0] for text in words for part in text]))
        coded = iter(zip(parts, words))
        return [np.frombuffer(self._join(*next(coded), firsts), "<i4") if usual else np.array(self.library(text), "<i4") for text, usual in zip(texts, settled)]

    def _join(self, parts: list[str], words: list[list[str]], firsts: Iterator[bytes]) -> bytes:
        out = []
        for i, part in enumerate(words):
            if i:
                out.append(np.array([self.special[parts[2 * i - 1]]], "<i4").tobytes())
            out.append(next(firsts))
            out.extend(map(self.known.__getitem__, part[1:]))
        return b"".join(out)


def _groups(texts: list[str]) -> Iterator[list[str]]:
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= GROUP_CHARS:
            yield group
            group, held = [], 0
    if group:
        yield group


def _decoder(tokenizer_path: str):
    tokens, special = read_vocabulary(tokenizer_path)
    data = {i: b for b, i in tokens.items()} | {i: s.encode() for s, i in special.items()}
    return lambda ids: b"".join(map(data.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_texts(docs: DataFrame, tokenizer_path: str, lexicon_words: int = 65_536, decode: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``, and ``decoded`` if asked for.

    ``decoded`` is what ``decode_ids`` makes of the ids, made in the same pass.

    ``ids`` are those of the ``tokenizers`` library without added special tokens;
    strings of special tokens inside a text become those tokens.  Null texts count
    as empty and give an empty list.  Rows are encoded one by one, so repeated rows
    and null ids come out as they went in; other columns are left out.

    The lexicon holds the ``lexicon_words`` most frequent words of all ``docs``, a few
    megabytes at most, and is sent to every executor as a file.
    """
    ship_to_workers("eventlake.llm.vocabulary", "eventlake.llm.lexicon", "eventlake.llm.bpe")
    send_small_batches(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    merging = merging_encoder(tokenizer_path)
    entries = {f" {w}".encode(): merging.encode_ordinary(f" {w}") for w in frequent_words(source, lexicon_words)}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    file = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(file, build_lexicon(entries))
    docs.sparkSession.sparkContext.addFile(file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path, SparkFiles.get(name))
        text_of = _decoder(tokenizer_path)
        for batch in batches:
            at = 0
            for group in _groups([t or "" for t in batch.column("text").to_pylist()]):
                ids = encoder.encode(group)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([len(i) for i in ids])]), pa.int32()), pa.array(np.concatenate(ids), pa.int32())
                )
                columns = {"doc_id": batch.column("doc_id").slice(at, len(group)), "ids": lists}
                if decode:
                    columns["decoded"] = pa.array(map(text_of, ids), pa.string())
                yield pa.RecordBatch.from_pydict(columns)
                at += len(group)

    return source.mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Adds ``decoded``, the text of the token ids in ``ids``; special tokens are written out.

    A null list gives a null text.  Byte sequences that are not UTF-8 become U+FFFD.
    """
    ship_to_workers("eventlake.llm.vocabulary", "eventlake.llm.bpe", "eventlake.llm.lexicon")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = _decoder(tokenizer_path)
        for batch in batches:
            lists = batch.column("ids")
            ids, starts = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy().tolist()
            texts = [
                text_of(ids[a:b]) if there else None
                for a, b, there in zip(starts, starts[1:], lists.is_valid().to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("decoded", StringType())]))
