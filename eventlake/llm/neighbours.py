"""Approximate nearest neighbours with learned partitions.

A bounded sample of vectors is linked into a neighbour graph, and the graph is cut
into partitions of equal size that separate few neighbours.  A small network then
learns which partitions hold a vector's neighbours.  It places every row in its
likeliest partition and sends each query to several, where all rows are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.words import hashed_sample
from eventlake.session import materialize, ship_to_workers

BLOCK_ROWS = 4096  # vectors of each side that one comparison holds
LARGEST_SAMPLE = 32_768
LINKS = 10


def _neighbour_graph(x: np.ndarray, links: int) -> np.ndarray:
    """The ``links`` nearest other rows of each row."""
    norms = (x**2).sum(axis=1)
    out = np.empty((len(x), links), np.int64)
    for at in range(0, len(x), 1024):
        far = norms[None, :] - 2 * x[at : at + 1024] @ x.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        out[at : at + 1024] = np.argpartition(far, links - 1, axis=1)[:, :links]
    return out


def partition_graph(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 8, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into ``parts`` groups of nearly equal size with few links between them.

    Starts from halves along directions of largest spread; then nodes move to the
    group of most of their neighbours while that group has room.
    """
    part = np.zeros(len(x), np.int64)
    for number in range(1, parts):  # split the largest group in two
        largest = np.argmax(np.bincount(part, minlength=number))
        rows = np.flatnonzero(part == largest)
        centered = x[rows] - x[rows].mean(axis=0)
        direction = np.linalg.eigh(centered.T @ centered)[1][:, -1]
        order = rows[np.argsort(centered @ direction, kind="stable")]
        part[order[len(order) // 2 :]] = number
    around = [[] for _ in range(len(x))]
    for a, near in enumerate(graph.tolist()):
        for b in near:
            around[a].append(b)
            around[b].append(a)
    sizes, room = np.bincount(part, minlength=parts), int(np.ceil(slack * len(x) / parts))
    for _ in range(rounds):
        moved = 0
        for node, near in enumerate(around):
            votes = np.bincount(part[near], minlength=parts)
            votes[sizes >= room] = -1
            best, now = int(np.argmax(votes)), part[node]
            if votes[best] > np.count_nonzero(part[near] == now):
                sizes[now] -= 1
                sizes[best] += 1
                part[node] = best
                moved += 1
        if moved < len(x) // 200:
            break
    return part


class Router:
    """A network with one hidden layer that gives a vector's partitions their probabilities."""

    def __init__(self, x: np.ndarray, wanted: np.ndarray, hidden: int = 128, epochs: int = 20):
        rng = np.random.default_rng(7)
        self.center, self.scale = x.mean(axis=0), x.std() + 1e-12
        shapes = [(x.shape[1], hidden), (hidden,), (hidden, wanted.shape[1]), (wanted.shape[1],)]
        self.layers = [rng.normal(0, (2 / s[0]) ** 0.5, s) if len(s) == 2 else np.zeros(s) for s in shapes]
        x = (x - self.center) / self.scale
        mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 256):
                rows = order[at : at + 256]
                inner, p = self._forward(x[rows])
                error = (p - wanted[rows]) / len(rows)
                back = (error @ self.layers[2].T) * (inner > 0)
                slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(axis=0)]
                step += 1
                for i, slope in enumerate(slopes):
                    mean[i] = 0.9 * mean[i] + 0.1 * slope
                    square[i] = 0.99 * square[i] + 0.01 * slope**2
                    rate = 0.005 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                    self.layers[i] -= rate * mean[i] / (np.sqrt(square[i]) + 1e-8)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum(0, x @ self.layers[0] + self.layers[1])
        out = inner @ self.layers[2] + self.layers[3]
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return inner, out / out.sum(axis=1, keepdims=True)

    def order(self, x: np.ndarray) -> np.ndarray:
        """Partitions of each vector, most probable first."""
        return np.argsort(-self._forward((x - self.center) / self.scale)[1], axis=1, kind="stable")


def usable(vector: Column) -> Column:
    """True for vectors that are not null, empty or zero and have only finite components."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def probes_for_recall(router: Router, x: np.ndarray, graph: np.ndarray, asked: np.ndarray, target_recall: float) -> int:
    """Fewest partitions in which the rows ``asked`` find ``target_recall`` of their neighbours."""
    order = router.order(x)
    place = np.argsort(order, axis=1)  # of each partition in each row's order
    depth = place[asked[:, None], order[graph[asked], 0]]
    reached = np.cumsum(np.bincount(depth.ravel(), minlength=order.shape[1])) / depth.size
    return int(np.searchsorted(reached, min(target_recall, reached[-1]))) + 1


def train_router(vectors: DataFrame, rows: int, target_recall: float) -> tuple[Router | None, int, int]:
    """A router for a table of ``rows`` vectors, its number of partitions and how many a query needs.

    There are about ``sqrt(rows) / 8`` partitions.  They are learned from 512 vectors
    each, ``LARGEST_SAMPLE`` at most, taken by a hash of the id.  A tenth of these is
    kept from the network and tells how many partitions reach ``target_recall``.
    """
    parts = int(min(max(round(rows**0.5 / 8), 1), LARGEST_SAMPLE // 128))
    if parts == 1:
        return None, 1, 1
    wanted = min(512 * parts, LARGEST_SAMPLE)
    sample = hashed_sample(vectors, "vec_id", wanted).select("embedding").toPandas()
    x = np.stack(sample["embedding"].to_list()).astype(np.float64)
    graph = _neighbour_graph(x, min(LINKS, len(x) - 1))
    part = partition_graph(x, graph, parts)
    target = np.zeros((len(x), parts))
    np.add.at(target, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1.0)
    kept = np.arange(len(x)) % 10 == 0
    router = Router(x[~kept], target[~kept] / target[~kept].sum(axis=1, keepdims=True))
    return router, parts, probes_for_recall(router, x, graph, np.flatnonzero(kept), target_recall)


def _route(router: Router | None, probes: int, counts: list[int] | None, least: int):
    """Adds ``parts``: the likeliest partitions, and more until they hold ``least`` rows."""

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            if router is None:
                chosen = [[0]] * len(batch)
            else:
                order = router.order(np.stack(batch["embedding"].to_list()).astype(np.float64))
                chosen = order[:, :probes].tolist()
                if counts is not None:
                    held = np.cumsum(np.array(counts)[order], axis=1)
                    needed = np.minimum((held < least).sum(axis=1) + 1, order.shape[1])
                    chosen = [o[: max(probes, n)].tolist() for o, n in zip(order, needed)]
            yield batch.assign(parts=chosen)

    return route


def _nearest(k: int):
    """The ``k`` nearest candidates of each query in one block, by exact distance."""

    def nearest(block: pd.DataFrame) -> pd.DataFrame:
        asked = block["is_query"].to_numpy(bool)
        query_ids, ids = block["vec_id"].to_numpy()[asked], block["vec_id"].to_numpy()[~asked]
        if not len(query_ids) or not len(ids):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors = np.stack(block["embedding"].to_list()).astype(np.float64)
        queries, rows = vectors[asked], vectors[~asked]
        norms, out = (rows**2).sum(axis=1), []
        for at in range(0, len(queries), 256):
            some = queries[at : at + 256]
            rough = norms[None, :] + (some**2).sum(axis=1)[:, None] - 2 * some @ rows.T
            rough[query_ids[at : at + 256, None] == ids[None, :]] = np.inf
            last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            margin = 1e-9 * (norms.max() + (some**2).sum(axis=1))  # far above the rounding of the rough values
            for query_id, query, far, limit in zip(query_ids[at : at + 256], some, rough, last + margin):
                close = np.flatnonzero((far <= limit) & np.isfinite(far))
                exact = np.sqrt(((rows[close] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[close], exact))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close][best], "score": exact[best]}))
        return pd.concat(out)

    return nearest


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, target_recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest rows of ``vectors(vec_id, embedding)`` for every row that ``is_query`` selects.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``: Euclidean distance in double
    precision, nearest first, ties to the smaller ``vec_id``.  All rows but the query's
    own are candidates; with fewer than ``k`` all come back.  Each query looks into as many
    of its likeliest partitions as reached ``target_recall`` in training, and further if
    these hold too few rows.  Vectors without structure need most partitions for that.

    Vectors that are null, empty or zero or have null or non-finite components take no
    part, nor do rows without an id or with another length than most.  Rows that share an id
    are one item, with the smallest of their vectors; it asks if any of them does.  Of equal vectors
    only the ``k + 1`` with the smallest ids are compared, since others cannot be among a
    query's nearest; so a vector that fills much of the table costs no more than any.
    """
    ship_to_workers("eventlake.llm.neighbours")
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query")
    ).filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = materialize(
        rows.filter(F.size("embedding") == common["size"])
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"), F.bool_or("is_query").alias("is_query"))
    )
    router, parts, probes = train_router(rows, rows.count(), target_recall)

    equal = Window.partitionBy("embedding").orderBy("vec_id")
    candidates = rows.withColumn("copy", F.row_number().over(equal)).filter(F.col("copy") <= k + 1)
    placed = materialize(
        candidates.select("vec_id", "embedding")
        .mapInPandas(_route(router, 1, None, 0), "vec_id long, embedding array<double>, parts array<int>")
        .select("vec_id", "embedding", F.col("parts")[0].alias("part"))
    )
    held = {r.part: r["count"] for r in placed.groupBy("part").count().collect()}  # one row a partition
    counts = [held.get(p, 0) for p in range(parts)]
    asked = materialize(
        rows.filter("is_query")
        .select("vec_id", "embedding")
        .mapInPandas(_route(router, probes, counts, k + 1), "vec_id long, embedding array<double>, parts array<int>")
    ).withColumn("part", F.explode("parts"))
    asking = {r.part: r["count"] for r in asked.groupBy("part").count().collect()}

    def blocks(of: dict[int, int]) -> Column:
        """Number of blocks of a row's partition."""
        return F.element_at(F.array(*[F.lit(-(-of.get(p, 0) // BLOCK_ROWS) or 1) for p in range(parts)]), F.col("part") + 1)

    def own(of: dict[int, int]) -> Column:
        return F.pmod(F.xxhash64("vec_id"), blocks(of)).cast("int")

    def every(of: dict[int, int]) -> Column:
        return F.explode(F.sequence(F.lit(0), (blocks(of) - 1).cast("int")))

    side = ["vec_id", "embedding", "part"]
    both = asked.select(*side, F.lit(True).alias("is_query"), own(asking).alias("query_block"), every(held).alias("row_block")).union(
        placed.select(*side, F.lit(False), every(asking), own(held))
    )
    found = both.groupBy("part", "query_block", "row_block").applyInPandas(_nearest(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
