"""Word-by-word text scoring inside tasks.

Words repeat, so anything that is a sum over words is computed once per
distinct word and looked up after that.  The tables here hold a bounded number
of words and start afresh when full, so a task's memory does not grow with the
corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_WORDS = 200_000  # words of several texts that are looked up at once


def send_small_batches(spark: SparkSession, rows: int = 1_000, size: int = 4_000_000) -> None:
    """Let tasks hold few texts at once, in rows and in bytes, since texts can be long.

    The session keeps the setting: it is read when a job runs, not when its plan is made.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", str(rows))


def hashed_sample(rows: DataFrame, key: str, size: int, n_rows: int | None = None) -> DataFrame:
    """At most ``size`` rows, those with the smallest hashes of ``key``; the same ones every time.

    The table is thinned out before it is ordered, so tasks do not each send ``size`` rows.
    ``n_rows`` is the table's number of rows, if known; else it is counted.
    """
    n_rows = rows.count() if n_rows is None else n_rows
    share = int(min(1.0, 1.2 * size / max(n_rows, 1)) * 2**32)
    hashed = F.pmod(F.xxhash64(key), F.lit(2**32))
    return rows.filter(hashed < share).orderBy(hashed, key).limit(size)


def join_uneven(rows: DataFrame, table: DataFrame, key: list[str], weight: str, parts: int = 10_000) -> DataFrame:
    """``rows`` joined with ``table``, which has one row for each ``key``, where a few keys may hold most rows.

    ``weight`` says at most how many rows a key has.  Keys with more than one part in ``parts`` of
    all weight are so few that they are broadcast; rows of the others are shuffled by their key.
    ``rows`` and ``table`` should be written tables, since both are read twice.
    """
    total = table.agg(F.sum(weight)).first()[0] or 0
    heavy = F.broadcast(table.filter(F.col(weight) * parts >= total))
    light = table.filter(F.col(weight) * parts < total)
    return rows.join(heavy, key).unionByName(rows.join(heavy, key, "left_anti").join(light, key))


class WordMemo(dict):
    """``memo[word]`` is ``compute(word)``, remembered for short words."""

    def __init__(self, compute: Callable, limit: int = 200_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value


class WordTable:
    """Rows of numbers per word; ``score`` computes those of many new words together."""

    def __init__(self, score: Callable[[list[str]], np.ndarray], limit: int = 250_000):
        self.score, self.limit = score, limit
        self.index: dict[str, int] = {}
        self.table: np.ndarray | None = None

    def rows(self, words: list[str]) -> np.ndarray:
        new = {w for w in set(words) if w not in self.index}
        if new and len(self.index) + len(new) > self.limit:
            self.index.clear()
            new = set(words)
        if new or self.table is None:
            found, used = self.score(list(new)), len(self.index)
            self.index.update(zip(new, range(used, used + len(new))))
            if self.table is None or len(self.table) < used + len(new):
                larger = np.zeros((max(2 * used, used + len(new)), found.shape[1]), found.dtype)
                if used:
                    larger[:used] = self.table[:used]
                self.table = larger
            self.table[used : used + len(new)] = found
        return self.table[np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]


def grouped_rows(texts: list[str], split: Callable[[str], list[str]], table: WordTable) -> Iterator[np.ndarray]:
    """The table's rows for each text's words, one array a text, looked up for several texts together."""
    group: list[str] = []
    ends: list[int] = []

    def flush() -> Iterator[np.ndarray]:
        rows = table.rows(group)
        for start, end in zip([0, *ends], ends):
            yield rows[start:end]

    for text in texts:
        group.extend(split(text))
        ends.append(len(group))
        if len(group) >= GROUP_WORDS:
            yield from flush()
            group, ends = [], []
    if ends:
        yield from flush()
