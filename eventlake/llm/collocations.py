"""Phrases whose words occur together more often than chance, mined with stripes.

A *stripe* is a prefix of one or more words with a counter of the words that follow it.
Every task builds stripes of its texts in memory; stripes of the same prefix are then
merged element by element.  Everything a phrase is judged by lies in the merged stripes:

* its own count is an element, and how often its first words occur is the stripe's total;
* the phrases that continue it are the elements of its own stripe.

Stripes grow by one word at a time.  A phrase can only be frequent if the two phrases one
word shorter in it are, so longer prefixes are counted where a compact filter of the
frequent ones allows it.  The filter has a fixed size.  When it fills up, it lets more
phrases pass than needed, which costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.words import join_uneven
from eventlake.session import materialize, ship_to_workers

DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_SEPARATED = bytes.maketrans(DELIMITERS + b"\t", b"." * len(DELIMITERS) + b" ")
FLUSH_WORDS = 2_000_000  # words whose stripes a task merges in memory
FILTER_BITS = 27
SHARDS = 64  # parts of the stripes of very common words
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))
_STRIPE = "lang string, prefix string, shard int, next array<string>, n array<bigint>"


def _word_hash(word: bytes) -> int:
    return int.from_bytes(blake2b(word, digest_size=8).digest(), "little")


def _filter_places(hashes: list[np.ndarray]) -> np.ndarray:
    """Bits of the filter for phrases whose words, one array each, have these hashes."""
    mixed = np.zeros(len(hashes[0]), np.uint64)
    for h in hashes:
        mixed = ((mixed ^ (mixed >> np.uint64(31))) + h) * _MIX[0]
    return ((mixed ^ (mixed >> np.uint64(29))) * _MIX[1] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


class _Numbers(dict):
    """Numbers for words in order of appearance; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def read(self, text: bytes, chunk: int = 1 << 20) -> Iterator[np.ndarray]:
        """The numbers of a text's words, some at a time."""
        text, at = text.lower().translate(_SEPARATED) + b".", 0
        while at < len(text):
            end = text.find(b" ", at + chunk)
            end = len(text) if end < 0 else end
            words = text[at:end].replace(b".", b" . ").split()
            yield np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            at = end


def _count_phrases(words: np.ndarray, size: int, hashes: np.ndarray, allowed: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases of ``size`` words, one row each, and their counts.

    A phrase lies within a piece; one of two words may also end with its end (0).
    """
    columns = [words[i : max(len(words) - size + 1, 0) + i] for i in range(size)]
    keep = np.flatnonzero(np.logical_and.reduce([c != 0 for c in (columns[:1] if size == 2 else columns)]))
    if size > 2:
        for part in (columns[:-1], columns[1:]):
            place = _filter_places([hashes[c[keep]] for c in part])
            keep = keep[allowed[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1) == 1]
    codes = columns[0][keep]
    for column in columns[1:-1]:
        codes = np.unique(codes << 31 | column[keep], return_inverse=True)[1]
    _, first, counts = np.unique(codes << 31 | columns[-1][keep], return_index=True, return_counts=True)
    return np.column_stack([c[keep[first]] for c in columns]), counts


def _build_stripes(words: np.ndarray, names: pa.Array, size: int, hashes: np.ndarray, common: np.ndarray, allowed) -> pa.Table:
    """Stripes of one language's words.  ``common`` marks first words whose stripes are dealt to shards."""
    phrases, counts = _count_phrases(words, size, hashes, allowed)
    shard = np.where(common[phrases[:, 0]], hashes[phrases[:, -1]] % np.uint64(SHARDS), 0).astype(np.int32)
    if size == 2:  # the total of a stripe is its element without a word; the prefix without words has all words
        totals = np.bincount(phrases[:, 0], weights=counts, minlength=1).astype(np.int64)
        totals[0] = counts.sum()
        used = np.flatnonzero(totals)
        within = phrases[:, 1] != 0
        phrases = np.concatenate([phrases[within], np.column_stack([used, np.zeros_like(used)])])
        counts = np.concatenate([counts[within], totals[used]])
        shard = np.concatenate([shard[within], np.zeros(len(used), np.int32)])
    order = np.lexsort([shard, *phrases[:, :-1].T])
    phrases, counts, shard = phrases[order], counts[order], shard[order]
    new = np.ones(len(phrases), bool)
    new[1:] = (phrases[1:, :-1] != phrases[:-1, :-1]).any(axis=1) | (shard[1:] != shard[:-1])
    starts = np.flatnonzero(new)
    offsets = pa.array(np.append(starts, len(phrases)).astype(np.int32))
    prefix = [names.take(pa.array(c)) for c in phrases[starts, :-1].T]
    following = names.take(pa.array(phrases[:, -1], mask=phrases[:, -1] == 0))
    return pa.table(
        {
            "prefix": pc.binary_join_element_wise(*prefix, " "),
            "shard": pa.array(shard[starts]),
            "next": pa.ListArray.from_arrays(offsets, following),
            "n": pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int64))),
        }
    )


def _stripes(texts: DataFrame, size: int, common: set[str], allowed: np.ndarray | None) -> DataFrame:
    """Stripes with prefixes of ``size - 1`` words, merged within each task as far as its memory goes."""
    shipped = texts.sparkSession.sparkContext.broadcast(allowed)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, read, held = _Numbers(), {}, 0

        def flush() -> Iterator[pa.RecordBatch]:
            hashes = np.fromiter(map(_word_hash, numbers), np.uint64, len(numbers))
            names = pa.array([b"", *list(numbers)[1:]], pa.binary()).cast(pa.string())
            often = np.fromiter((w in common for w in names.to_pylist()), bool, len(names)) if common else np.zeros(len(names), bool)
            for lang, parts in read.items():
                table = _build_stripes(np.concatenate(parts), names, size, hashes, often, shipped.value)
                table = table.add_column(0, "lang", pa.array([lang] * len(table), pa.string()))
                yield from table.combine_chunks().to_batches(max_chunksize=20_000)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                for part in numbers.read(text):
                    read.setdefault(lang, []).append(part)
                    held += len(part)
                if held >= FLUSH_WORDS:
                    yield from flush()
                    numbers, read, held = _Numbers(), {}, 0
        if held:
            yield from flush()

    return texts.mapInArrow(build, _STRIPE)


def _merge(stripes: DataFrame, min_count: int) -> DataFrame:
    """Stripes merged element by element: ``lang, prefix, next, n`` of ``min_count`` or more, and all totals of languages."""
    dealt = stripes.repartition("lang", "prefix", "shard").select("lang", "prefix", "shard", F.inline(F.arrays_zip("next", "n")))
    merged = dealt.groupBy("lang", "prefix", "shard", "next").agg(F.sum("n").alias("n"))
    return materialize(merged.filter((F.col("n") >= min_count) | (F.col("prefix") == "")).drop("shard"))


def _common_words(texts: DataFrame, sample_rows: int = 2_000) -> set[str]:
    """Words that are over a thousandth of a sample.  They only decide how stripes are dealt to tasks."""
    sample = texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=1)
    words = sample.select(F.explode(F.split(F.lower("text"), r"[\s.,;:!?]+")).alias("word")).groupBy("word").count()
    top = words.orderBy(F.desc("count")).limit(1_000).collect()
    return {r["word"] for r in top if r["count"] * 1_000 >= sum(t["count"] for t in top)}


def _frequent_filter(phrases: DataFrame) -> np.ndarray:
    """A bit for each hashed phrase, 16 MB for any number of them."""

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = zip(*(phrase.split(" ") for phrase in batch["phrase"]))
            hashes = [np.fromiter((_word_hash(w.encode()) for w in column), np.uint64, len(batch)) for column in words]
            if hashes:
                place = _filter_places(hashes)
                yield pd.DataFrame({"at": place >> 6, "bit": place & 63})

    bits = phrases.select("phrase").mapInPandas(places, "at long, bit int").groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    found = bits.toArrow()
    allowed = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    allowed[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return allowed


def count_phrases(docs: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    The row of each language without a phrase (size 0) counts all its words.
    """
    ship_to_workers("eventlake.llm.collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).filter("text <> ''")
    common, allowed, found = _common_words(texts), None, None
    for size in range(2, max_words + 1):
        merged = _merge(_stripes(texts, size, common, allowed), min_count)
        counted = F.when(F.col("next").isNotNull(), size).when(F.col("prefix") == "", 0).otherwise(1)
        longer = merged.select("lang", F.concat_ws(" ", "prefix", "next").alias("phrase"), counted.alias("size"), "n")
        found = longer if found is None else found.unionByName(longer)
        if size < max_words:
            allowed = _frequent_filter(longer.filter(F.col("size") == size))
    return found


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2_000) -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than their parts suggest.

    Texts of ``docs(lang, text)`` are lower-cased (A to Z) and split into pieces at
    ``. , ; : ! ?`` and line ends, pieces into words at spaces and tabs.  Phrases have 2 to
    ``max_words`` words and occur ``a >= min_count`` times in their language.  Cut in two
    parts that occur ``l`` and ``r`` times, a phrase scores ``floor(1000000 a a / (l r))``;
    the cut with the lowest score counts, of equal ones that with the shorter first part.
    A phrase goes if a longer one that contains it occurs at least half as often.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by falling score, falling ``a`` and
    rising phrase; ``n`` is the number of all words of the language.  Documents without a
    language form the language ``und``.  Null and empty texts have no words; repeated rows
    count each.  Other columns of ``docs`` are left out.
    """
    counts = count_phrases(docs, max_words, min_count)
    words = F.split("phrase", " ")
    phrases = counts.filter("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"))
    inner = lambda start: F.array_join(F.slice(words, start, F.col("size") - 1), " ").alias("phrase")
    longer = phrases.filter("size > 2")
    within = longer.select("lang", inner(1), "a").unionByName(longer.select("lang", inner(2), "a"))
    most = within.groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    kept = phrases.join(most, ["lang", "phrase"], "left").filter("longest is null or 2 * longest < a").drop("longest")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cut = lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("size") - k).alias("right"))
    cuts = materialize(kept.select("lang", "phrase", "a", F.inline(F.transform(F.sequence(F.lit(1), F.col("size") - 1), cut))))
    parts = counts.filter("size >= 1")
    cuts = join_uneven(cuts, parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"], "l")
    cuts = join_uneven(materialize(cuts), parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"], "r")
    whole = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumns({f"_{c}": v for c, v in whole.items()}).withColumn("score", F.expr("(1000000BD * _a * _a) div (_l * _r)"))
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
