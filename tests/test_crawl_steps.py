"""How the crawl's steps deal their rows out, on made-up rows."""

import crawlkit as ck
import pytest
from pyspark.sql import functions as F

from eventlake import session
from eventlake.operators import classify
from eventlake.plans import crawl
from eventlake.plans.crawl import CrawlPlan
from eventlake.sources.tables import Tables


def test_long_pages_reach_python_in_small_batches(spark):
    session.prepare(spark)
    pages = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 500_000).alias("body"))
    sizes = pages.mapInArrow(lambda batches: (b.select([]).from_pydict({"size": [b.nbytes]}) for b in batches), "size long")
    assert max(r.size for r in sizes.collect()) < 8_000_000


def test_scans_hold_few_pages_at_once(spark):
    session.prepare(spark)
    assert ck.scan_batches(spark, 4_000) >= 7


def _steps(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from _steps(plan.children().apply(i))


@pytest.mark.parametrize("parser", ["revize_json", "tribe_events_api", "calendar_25live", "presence_events"])
def test_items_are_read_before_their_texts_are_cleaned(spark, parser):
    folder = ck.write_folder(spark, [ck.source("Town Calendar", parser)], [ck.run(1)], [ck.payload(1, "Town Calendar", [])])
    rows = CrawlPlan(Tables(spark, folder), parsers=(parser,)).normalized_by_format()[parser]
    cleaning = [p for p in _steps(rows._jdf.queryExecution().optimizedPlan()) if p.nodeName() == "ArrowEvalPython"]
    assert cleaning
    for step in cleaning:
        assert "item" not in [step.output().apply(i).name() for i in range(step.output().size())]


def test_written_listings_are_read_in_shares(spark, monkeypatch):
    items = [{"id": i, "title": f"Made-up talk {i}", "start": "2026-06-10T10:00"} for i in range(30)]
    folder = ck.write_folder(spark, [ck.source("Town Calendar", "revize_json")], [ck.run(1)], [ck.payload(1, "Town Calendar", items)])
    monkeypatch.setattr(crawl, "LISTINGS_PER_FILE", 10)
    plan = CrawlPlan(Tables(spark, folder))
    for rows in (plan.candidates, plan.resolved, plan.listings_with_lineage):
        assert rows.count() == 30
        assert len([f for f in rows.inputFiles() if spark.read.parquet(f).count()]) == 3


def test_rows_of_chosen_sources_that_did_not_fail(spark):
    sources = [ck.source("Town Calendar", "revize_json"), ck.source("Library", "librarymarket", ord_=2)]
    runs = [ck.run(1), ck.run(2, needles=["TOWN"]), ck.run(3, completed=False), ck.run(4, needles=["nothing"])]
    payloads = [ck.payload(1, "Library", "", status=500), ck.payload(1, "Town Calendar", []), ck.payload(2, "Town Calendar", [])]
    plan = CrawlPlan(Tables(spark, ck.write_folder(spark, sources, runs, payloads)))
    rows = spark.createDataFrame([(r, s) for r in (1, 2, 3, 4) for s in ("Town Calendar", "Library")] * 2, "run_id long, source_name string")
    kept = plan.eligible(rows)
    assert sorted(map(tuple, kept.collect())) == [(1, "Town Calendar")] * 2 + [(2, "Town Calendar")] * 2
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()


PHRASES = {
    classify.FREE: ["free one-hour talk", "admission is free", "NO COST"],
    classify.DROP_IN: ["drop-in", "Walk in", "open gym", "open to everyone", "no registration required"],
    classify.REGISTRATION: ["given upon registration", "registration is limited", "Register", "sign up", "enroll", "reserve your spot", "reſerve your spot", "sıgn up", "REGİSTER"],
    classify.NO_REGISTRATION: ["no registration required"],
    classify.VENDOR_REGISTRATION: ["sign up as a vendor", "vendor registration"],
    classify.PUBLIC_MEETING: [
        "public meeting", "city council", "town hall", "public workshop", "public hearing", "bid opening", "negotiations meeting", "information session"
    ],
    classify.PUBLIC_DROP_IN: ["farmers market", "art walk", "music walk"],
    classify.CLASS_SERIES: [
        "yoga", "tai chi", "line dance", "pottery", "stained glass", "bead", "beadmaking", "raku", "wheel throwing", "silver rings", "polymer clay",
        "hula", "circuit training", "cardio", "camps",
    ],
}


@pytest.mark.parametrize("pattern", PHRASES)
def test_every_match_has_a_marker(spark, pattern):
    lowered = F.lower("text")
    texts = spark.createDataFrame([(t,) for t in PHRASES[pattern]], "text string")
    marked = classify._contains_any(lowered, classify.MARKERS[pattern] + classify.UNUSUAL_LETTERS)
    found = texts.select("text", F.col("text").rlike(classify.java_pattern(pattern)).alias("matches"), marked.alias("marked"))
    assert all(r.matches and r.marked for r in found.collect())
