"""Run-history and identity reports against brute-force Python over the same inputs (sf0.01)."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventlake import queries
from eventlake.operators import catalog as cat
from eventlake.operators import identity
from eventlake.plans.crawl import CrawlPlan
from eventlake.sources.tables import Tables


@pytest.fixture(scope="module")
def history(spark, sf001):
    plan = CrawlPlan(Tables(spark, sf001))
    listings = plan.crawl_listings
    health = plan.source_health(listings)
    replayed = cat.replay_runs(plan.tables.stored_listings, plan.runs, listings)
    main = replayed.filter(F.col("catalog_path") == queries.MAIN_CATALOG)
    return plan, listings, health, main


def test_identity_groups_match_union_find(history):
    plan, _, _, main = history
    rows = main.select("id", "source_name", "source_event_id", "source_url").collect()
    calendar = {r["source_name"]: r["url"] for r in plan.sources.collect()}
    parent = {r["id"]: r["id"] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(list)
    for r in rows:
        if r["source_event_id"]:
            by_key[(r["source_name"], "e", r["source_event_id"])].append(r["id"])
        if r["source_url"] and r["source_url"] != calendar.get(r["source_name"]):
            by_key[(r["source_name"], "u", r["source_url"])].append(r["id"])
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for r in rows:
        members[find(r["id"])].append(r["id"])
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in identity.identity_groups(main, plan.sources).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())
