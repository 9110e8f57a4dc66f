"""Near duplicates by the Jaccard similarity of word n-grams, found with a forest of signature prefixes.

Every text becomes a set of hashed five-word shingles and, per tree, a MinHash
signature.  A tree is the trie of these signatures: texts that share a prefix
hang under one node.  Matching starts from the longest prefix and shortens it

* everywhere, until a pair exactly at the threshold shares a prefix in some tree
  with the target recall (``prefix_depth``), and
* below nodes with few texts, one step further, which finds more at no cost.

Texts under one node are then compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.words import WordMemo, send_small_batches
from eventlake.operators.components import connected_groups
from eventlake.session import bounded_broadcast, materialize, ship_to_workers

ROOMY_NODE = 8  # texts under a node that may match on a prefix one step shorter
BLOCK_SHINGLES = 400_000  # shingles compared at once: about 3 MB a block
BLOCK_TEXTS = 1_500  # texts compared at once: their pairs fill a matrix
HELD_BYTES = 4_000_000  # shingles that a task gathers before it hands them on
_MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def prefix_depth(threshold: float, trees: int, target_recall: float, deepest: int = 12) -> int:
    """Longest prefix with which a pair at ``threshold`` meets in some tree with ``target_recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < target_recall:
        depth -= 1
    return depth


def _word_hash(word: str) -> int:
    return int.from_bytes(hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def _shingles(text: str | None, size: int, memo: WordMemo) -> np.ndarray:
    """Sorted distinct 64-bit hashes of ``size``-word shingles; a shorter text is one shingle."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(memo.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(hashes))
    mixed = hashes[: len(hashes) - size + 1].copy()
    for step in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[1] + hashes[step : len(hashes) - size + 1 + step]
    return np.unique((mixed ^ (mixed >> np.uint64(32))) * _MIX[2])


def _text_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(texts: DataFrame, shingle_words: int, trees: int, depth: int) -> DataFrame:
    """``doc_id, written, text_key, shingles`` and, per tree, hashes of its signature's prefixes (short, full)."""
    factors = np.random.default_rng(20).integers(1, 2**63, trees * depth, dtype=np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo = WordMemo(_word_hash)
        for batch in batches:
            keys, sizes, shorts, fulls = [], [], [], []
            for text in batch["text"]:
                shingles = _shingles(text, shingle_words, memo)
                keys.append(_text_key(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
                if not len(shingles):
                    shorts.append(None)
                    fulls.append(None)
                    continue
                lowest = np.array([((shingles * f) >> np.uint64(20)).min() for f in factors]).reshape(trees, depth)
                prefix = np.zeros(trees, np.uint64)
                short = prefix
                for level in range(depth):
                    short = prefix
                    prefix = (prefix ^ (prefix >> np.uint64(31))) * _MIX[1] + lowest[:, level] * _MIX[0]
                shorts.append(short.view(np.int64))
                fulls.append(prefix.view(np.int64))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "written": batch["written"], "text_key": keys, "shingles": sizes, "short": shorts, "full": fulls})

    return texts.mapInPandas(
        sign, "doc_id long, written long, text_key binary, shingles long, short array<bigint>, full array<bigint>"
    )


def _meeting_places(texts: DataFrame) -> DataFrame:
    """Per distinct text, the nodes where it meets others: ``text_key, rep_id, copies, places``.

    Nodes of different trees that hold the same texts count as one place.
    """
    rows = texts.select(
        "text_key", "shingles", F.posexplode(F.arrays_zip("short", "full")).alias("tree", "prefix")
    ).select("text_key", "shingles", "tree", "prefix.short", "prefix.full")
    crowded = rows.groupBy("tree", "short").count().filter(F.col("count") > ROOMY_NODE).drop("count")
    rows = rows.join(crowded.withColumn("crowded", F.lit(True)), ["tree", "short"], "left").select(
        "text_key", "shingles", F.xxhash64("tree", "short", F.when(F.col("crowded"), F.col("full"))).alias("node")
    )
    nodes = (
        rows.groupBy("node")
        .agg(
            F.count("*").alias("n"),
            F.sum("shingles").alias("volume"),
            F.bit_xor(F.xxhash64("text_key")).alias("x"),
            F.bit_xor(F.hash("text_key")).alias("y"),
        )
        .filter("n > 1")
        .select("node", F.xxhash64("n", "x", "y").alias("place"), F.ceil(F.greatest(F.col("volume") / BLOCK_SHINGLES, F.col("n") / BLOCK_TEXTS)).alias("blocks"))
    )
    return (
        rows.join(nodes, "node")
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_set(F.struct("place", "blocks"))).alias("places"))
    )


def _spread(shingle_words: int):
    """Rows for the block comparisons a text takes part in.

    Equal texts without an id cannot be told apart beforehand; each task passes them on once.
    """

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, passed = WordMemo(_word_hash), set()
        for batch in batches:
            out: list[tuple] = []
            held = 0
            for text, key, copies, places in zip(batch["text"], batch["text_key"], batch["copies"], batch["places"]):
                if key in passed:
                    continue
                passed.add(key)
                shingles = _shingles(text, shingle_words, memo)
                data = shingles.tobytes()
                met = np.array([p["place"] for p in places], np.int64).tobytes()
                for p in places:
                    place, blocks = p["place"], int(p["blocks"])
                    own = int.from_bytes(key[:8], "little") % blocks
                    for other in range(blocks):
                        out.append((place, min(own, other), max(own, other), own, key, copies, met, data))
                        held += len(data)
                if held > HELD_BYTES:
                    yield pd.DataFrame(out, columns=_CELL)
                    out, held = [], 0
            if out:
                yield pd.DataFrame(out, columns=_CELL)

    return spread


_CELL = ["place", "low", "high", "block", "text_key", "copies", "met", "data"]
_CELL_TYPE = "place long, low int, high int, block int, text_key binary, copies long, met binary, data binary"


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the pairwise intersections of sorted distinct arrays."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    owner, column = owner[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(sets), len(sets)), np.float32), 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _compare(threshold: float):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("text_key")
        sets = [np.frombuffer(x, np.uint64) for x in cell["data"]]
        sizes = np.array([len(s) for s in sets], np.float32)
        common = _overlaps(sets)
        linked = common >= np.float64(threshold) * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        block = cell["block"].to_numpy()
        if cell["low"].iat[0] != cell["high"].iat[0]:
            linked &= block[:, None] != block[None, :]
        # a pair that meets in several places counts in the first of them
        place = cell["place"].iat[0]
        earlier = [x[x < place] for x in (np.frombuffer(m, np.int64) for m in cell["met"])]
        if linked.any() and any(map(len, earlier)):
            linked &= _overlaps(earlier) == 0
        copies = cell["copies"].to_numpy()
        links = linked @ copies
        rank = cell["text_key"].rank(method="first").to_numpy().astype(np.int64) - 1
        root = rank.copy()
        while True:
            best = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
            if (best == root).all():
                break
            root = best
        by_rank = cell["text_key"].to_numpy()[np.argsort(rank)]
        kept = links > 0
        return pd.DataFrame({"text_key": cell["text_key"][kept], "links": links[kept], "root_key": by_rank[root][kept]})

    return compare


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    trees: int = 14,
    target_recall: float = 0.998,
) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per row of ``docs(doc_id, text)``:

    * ``class_id``: smallest ``doc_id`` of the group connected by such links,
    * ``copy_of``: smallest ``doc_id`` with the same shingle set,
    * ``n_links``: number of other rows at or above the threshold, copies included.

    Words are runs of non-space characters, compared as written.  A text of fewer
    words than a shingle is one shingle, so equal short texts are duplicates.
    Null and blank texts have no shingles: they form their own class, without
    links.  Repeated rows count as copies of each other.  Rows with a null id are
    compared too; a class in which every id is null has a null ``class_id``.
    Other columns of ``docs`` are not looked at.
    """
    ship_to_workers("eventlake.llm.words", "eventlake.llm.ngram_join")
    send_small_batches(docs.sparkSession)
    text = F.col("text").cast("string")
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("written"))
    depth = prefix_depth(threshold, trees, target_recall)
    signed = materialize(_signatures(source, shingle_words, trees, depth))
    texts = (
        signed.filter("text_key is not null")
        .groupBy("text_key")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "written")).alias("rep"),
            F.count("*").alias("copies"),
            F.first("shingles").alias("shingles"),
            F.first("short").alias("short"),
            F.first("full").alias("full"),
        )
        .withColumns({"rep_id": F.col("rep.doc_id"), "rep_written": F.col("rep.written")})
    )
    meeting = materialize(_meeting_places(texts).join(texts.select("text_key", "rep_id", "rep_written", "copies"), "text_key"))
    found = materialize(
        source.join(bounded_broadcast(meeting), (F.col("written") == F.col("rep_written")) & F.col("doc_id").eqNullSafe(F.col("rep_id")))
        .select("text", "text_key", "copies", "places")
        .mapInPandas(_spread(shingle_words), _CELL_TYPE)
        .groupBy("place", "low", "high")
        .applyInPandas(_compare(threshold), "text_key binary, links long, root_key binary")
    )
    groups = connected_groups(found.select(F.col("text_key").alias("a"), F.col("root_key").alias("b")))
    members = texts.select("text_key", "rep_id", "copies").join(
        groups.select(F.col("node").alias("text_key"), "root"), "text_key", "left"
    ).join(found.groupBy("text_key").agg(F.sum("links").alias("links")), "text_key", "left").withColumn(
        "root", F.coalesce("root", "text_key")
    )
    classes = members.groupBy("root").agg(F.min("rep_id").alias("class_id"))
    members = members.join(classes, "root").select(
        "text_key", "class_id", F.col("rep_id").alias("copy_of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc_id", "text_key").join(members, "text_key", "left").select(
        "doc_id",
        F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("copy_of")).alias("copy_of"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
