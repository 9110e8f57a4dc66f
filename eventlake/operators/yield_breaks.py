"""Crawls at which a source's yield changed for good."""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.session import ship_to_workers

SHORTEST = 5  # crawls between two breaks
CUT_COST = 5.0  # what a break must save in summed differences of logarithms
SAME = 1e-9  # totals this close are equal
UNIT = 2**40  # totals are whole numbers of this fraction, so that long sums stay exact


class _Cuts:
    """The chosen cuts before each place, as links from one cut to the one before it."""

    def __init__(self) -> None:
        self.before, self.number = {0: 0}, {0: 0}

    def add(self, start: int, before: int) -> None:
        self.before[start], self.number[start] = before, self.number[before] + 1

    def upto(self, start: int) -> tuple[int, ...]:
        cuts = []
        while start:
            cuts.append(start)
            start = self.before[start]
        return tuple(reversed(cuts))

    def first(self, starts: list[int]) -> int:
        """The start with the fewest cuts, then with the earliest."""
        fewest = min(self.number[s] for s in starts)
        left = [s for s in starts if self.number[s] == fewest]
        return left[0] if len(left) == 1 else min(left, key=self.upto)


def best_cuts(values: list[float]) -> tuple[int, ...]:
    """Where to cut a sequence so that its segments spread least around their medians.

    Every cut costs ``CUT_COST`` and leaves ``SHORTEST`` values on both sides.  Of equal
    totals the one with the fewest cuts wins, then the one with the earliest.

    A median is one of the values (of an even number, either middle one gives the same total).
    So it is enough to know, for each distinct value, the best last segment around it.  Of two
    starts the one that is better for a value stays better, whatever follows.
    """
    if len(values) < 2 * SHORTEST:
        return ()
    scaled = np.rint(np.asarray(values) * UNIT).astype(np.int64)
    cost, same = int(CUT_COST * UNIT), int(SAME * UNIT)
    levels = np.unique(scaled)
    total = np.full(len(levels), np.iinfo(np.int64).max // 2)
    start = np.zeros(len(levels), dtype=np.int64)
    best, chosen, cuts = {0: -cost}, {}, _Cuts()
    recent, spread = deque(), np.zeros(len(levels), dtype=np.int64)  # of the last SHORTEST values
    for end, value in enumerate(scaled, 1):
        away = np.abs(levels - value)
        total += away
        spread += away
        recent.append(away)
        if len(recent) > SHORTEST:
            spread -= recent.popleft()
        new = end - SHORTEST
        if new < 0:
            continue
        if new in best:
            if new:
                cuts.add(new, chosen[new])
            gain = total - (spread + (best[new] + cost))
            better = gain > same
            for old in np.unique(start[(gain >= -same) & ~better]).tolist():
                if cuts.first([old, new]) == new:
                    better |= (gain >= -same) & (start == old)
            np.copyto(total, total - gain, where=better)
            start[better] = new
        best[end] = int(total.min())
        chosen[end] = cuts.first(np.unique(start[total <= best[end] + same]).tolist())
    return cuts.upto(chosen[len(values)])


def _breaks(crawls: pd.DataFrame) -> pd.DataFrame:
    """One row per break of one source."""
    crawls = crawls.sort_values(["started_at", "run_id"], ignore_index=True)
    cuts = best_cuts(crawls["value"].tolist())
    edges = [0, *cuts, len(crawls)]
    means = [float(crawls["events"].iloc[a:b].mean()) for a, b in zip(edges, edges[1:])]
    sizes = [b - a for a, b in zip(edges, edges[1:])]
    at = crawls.iloc[list(cuts)]
    return pd.DataFrame(
        {
            "source_name": at["source"], "run_id": at["run_id"], "started_at": at["started_at"],
            "mean_before": means[:-1], "mean_after": means[1:], "runs_before": sizes[:-1], "runs_after": sizes[1:],
        }
    )


def source_yield_breaks(trend: DataFrame) -> DataFrame:
    """Lasting changes in how many listings a source yields, to find adapters that lose part of them.

    ``trend`` has one row per source and crawl; failed crawls are left out.  Yields are compared
    as logarithms, less the usual one on that day of the week.  A source's crawls are three
    numbers each and are read by one task, sources apart from each other.
    """
    ship_to_workers("eventlake.operators.yield_breaks")
    crawls = trend.filter("status = 'ok'").select(
        "source", "run_id", "started_at", "events", F.log1p("events").alias("size"), F.weekday(F.col("started_at").cast("date")).alias("weekday")
    )
    usual = crawls.groupBy("source", "weekday").agg(F.median("size").alias("usual"))
    level = crawls.join(usual, ["source", "weekday"]).select("source", "run_id", "started_at", "events", (F.col("size") - F.col("usual")).alias("value"))
    return level.groupBy("source").applyInPandas(
        _breaks,
        "source_name string, run_id bigint, started_at timestamp_ntz, mean_before double, mean_after double, runs_before bigint, runs_after bigint",
    )
