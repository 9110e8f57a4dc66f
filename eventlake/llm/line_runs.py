"""Removal of lines that many documents repeat, with levelled runs of line hashes.

What is known about lines lies in *runs*: written tables, sorted by the lines' hashes,
that hold in how many documents each line was found and the last of these.  A new
batch of documents is merged against all runs.  Lines about which nothing is left to
learn fall out there; the batch's others become a run of their own.  When a level has
enough runs, they are merged into one run on the next level, so the number of runs
follows the logarithm of the number of batches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.words import join_uneven
from eventlake.session import materialize

SPACE = " \t\n\x0b\x0c\r"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class LineRuns:
    """Runs of ``key, docs, last_doc``; ``levels[i]`` lists the runs on level ``i``.

    Pass ``levels`` to go on from runs written earlier.  Order and size of the batches
    make no difference to what :meth:`repeated` finds.
    """

    def __init__(self, min_docs: int = 3, fanout: int = 4, levels: list[list[DataFrame]] | None = None):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels = [list(runs) for runs in levels or []]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``lines(key, doc_id)``, one row for each document and line found in it."""
        entries = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            settled = self.repeated().select(F.col("key").alias("known"), F.col("last_doc").alias("known_last"))
            entries = entries.join(settled, (F.col("key") == F.col("known")) & (F.col("known_last") >= F.col("last_doc")), "left_anti")
        self._write(entries, 0)

    def repeated(self) -> DataFrame:
        """``key, docs, last_doc`` of the lines found in ``min_docs`` documents or more.

        ``docs`` may leave out documents that were added when the line was repeated already.
        """
        return self._merged([run for runs in self.levels for run in runs]).filter(F.col("docs") >= self.min_docs)

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        if len(runs) == 1:
            return runs[0]
        every = reduce(DataFrame.unionByName, runs)
        return every.groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, entries: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialize(entries.sortWithinPartitions("key")))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, text_key, keys``: a hash for each line of the text, null for lines under ``min_chars``.

    ``text_key`` tells texts under one id apart.  Texts without such a line are left out.
    """
    hashed = lambda line: F.when(F.length(line) >= min_chars, F.unhex(F.md5(line)))
    lines = F.transform(F.split(F.translate("text", CAPITALS, SMALL), "\n"), lambda line: hashed(F.btrim(line, F.lit(SPACE))))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("keys"))
    return keyed.filter(F.exists("keys", lambda key: key.isNotNull()))


def _add_in_batches(runs: LineRuns, keyed: DataFrame, batches: int) -> None:
    """Add all lines to the runs, the documents with the largest ids first."""
    lines = keyed.select("doc_id", F.explode(F.array_distinct(F.array_compact("keys"))).alias("key"))
    cuts = keyed.agg(F.percentile_approx("doc_id", [i / batches for i in range(batches)], 1000)).first()[0]
    above = F.lit(False)
    for cut in sorted(set((cuts or [])[1:]), reverse=True):
        runs.add(lines.filter((F.col("doc_id") >= cut) & ~above))
        above = F.col("doc_id") >= cut
    runs.add(lines.filter(~above | F.col("doc_id").isNull()))


def _dropped_places(keyed: DataFrame, repeated: DataFrame) -> DataFrame:
    """``doc_id, text_key, gone``: the places of each text's lines that another document keeps."""
    lines = keyed.select("doc_id", "text_key", F.posexplode("keys").alias("place", "key")).filter("key is not null")
    found = join_uneven(lines, repeated, ["key"], "docs")
    return found.filter(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("gone"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4, runs: LineRuns | None = None) -> DataFrame:
    """Remove lines found in ``min_docs`` or more documents from all of these but the one with the largest id.

    Lines are compared without white space at their ends and without regard to the case
    of A to Z; those under ``min_chars`` code points always stay.  Returns
    ``doc_id, text, n_lines, n_dropped`` for each row of ``docs(doc_id, text)``: the text
    that is left, the lines it had and how many of them went.

    ``runs`` may hold the lines of earlier documents, which then count, too; the new ones
    are added to it.  The table is added in ``batches`` by falling id, which settles
    frequent lines in the first of them.

    A null or empty text is one empty line.  Every row is a document: repeated rows count
    each, and rows that share the largest id all keep the line.  Rows without an id come
    before all others: they keep a repeated line only if no row with an id has it.  Other
    columns of ``docs`` are left out.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = materialize(line_keys(source, min_chars))
    runs = runs or LineRuns(min_docs)
    _add_in_batches(runs, keyed, batches)
    gone = _dropped_places(keyed, materialize(runs.repeated())).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "gone")
    texts = source.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")

    def kept(lines: Column) -> Column:
        places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
        return F.array_join(F.transform(places, lambda place: lines[place]), "\n")

    # the text is split once, as the only element of an array that is transformed
    rest = F.transform(F.array(F.split("text", "\n")), kept)[0]
    return texts.select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest).alias("text"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )
