"""Recurrence rules, places in texts, breaks in yields and late responses on made-up rows."""

import datetime as dt
import itertools
import random
import statistics
import tempfile
import time

import crawlkit as ck
from eventlake.operators import places, publishing, yield_breaks
from eventlake.operators.catalog import typed_catalog
from eventlake.sources.tables import SCHEMAS
from eventlake.streaming.late import LateResponses

DAYS = "MO TU WE TH FR SA SU".split()


def _catalog(spark, rows):
    cols = [c.split()[0] for c in SCHEMAS["stored_listings"].split(", ")]
    return typed_catalog(spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMAS["stored_listings"]))


def _rule_by_trial(dates):
    """The best of all sets of weekdays and both intervals."""
    first, last = min(dates), max(dates)
    monday = first - dt.timedelta(first.weekday())
    span = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    tried = []
    for interval in (1, 2):
        for n in range(8):
            for named in itertools.combinations(range(7), n):
                covered = {d for d in span if d.weekday() in named and (d - monday).days // 7 % interval == 0}
                tried.append((len(covered ^ dates), n, interval, named, sorted(covered - dates), sorted(dates - covered)))
    return min(tried)


def test_recurrence_rules_are_the_best_of_all(spark):
    draw, series = random.Random(4), {}
    for i in range(40):
        day, dates = dt.date(2026, 1, 1) + dt.timedelta(draw.randrange(7)), set()
        usual, interval = draw.sample(range(7), draw.choice([1, 2, 3])), draw.choice([1, 2])
        for k in range(draw.choice([1, 20, 60])):
            if ((k // 7) % interval == 0 and k % 7 in usual and draw.random() < 0.85) or draw.random() < 0.05 or k == 0:
                dates.add(day + dt.timedelta(k))
        series[f"class {i}"] = dates
    series = {t: d for t, d in series.items() if all((b - a).days <= 14 for a, b in itertools.pairwise(sorted(d)))}
    rows = [
        ck.stored_row(f"{title} {d} {hour}", title, f"{d}T{hour}:00", access_type="class_series")
        for title, dates in series.items() for d in dates for hour in ("09", "17")
    ]
    got = {r.class_title: r for r in publishing.class_recurrence_rules(_catalog(spark, rows)).collect()}
    assert len(got) == len(series) > 20
    for title, dates in series.items():
        _, _, interval, named, skipped, extra = _rule_by_trial(dates)
        r = got[title]
        assert (r.interval_weeks, r.weekdays, r.skipped, r.extra) == (interval, [DAYS[w] for w in named], skipped, extra)
        assert r.first_start == f"{min(dates)}T09:00"
    assert publishing.class_recurrence_rules(_catalog(spark, [])).count() == 0


def test_places_named_in_texts(spark):
    rows = [
        ck.stored_row("1", "x", "2026-01-01", location="Town Hall"),
        ck.stored_row("2", "x", "2026-01-01", location="Old  TOWN-hall annex"),
        ck.stored_row("3", "x", "2026-01-01", location="Café"),
        ck.stored_row("4", "x", "2026-01-01", location="Hall Street"),
        ck.stored_row("a", "Tea at the town hall!", "2026-01-01", description="Then café, then TOWN HALL."),
        ck.stored_row("b", "Old town", "2026-01-01", location=" - ", description="hall. The old town hall annex; cafe"),
        ck.stored_row("c", "Town", "2026-01-01", location="", description="Hall"),  # not across two texts
        ck.stored_row("d", "Café", "2026-01-01", description="Town hall street " + "word " * 5_000),
        ck.stored_row("e", "", "2026-01-01"),
    ]
    got = {r.id: (r.place, r.places) for r in places.locate_listings(_catalog(spark, rows)).collect()}
    assert got == {
        "a": ("town hall", ["café", "town hall"]),
        "b": ("old town hall annex", ["old town hall annex"]),
        "c": (None, []),
        "d": ("café", ["café", "hall street", "town hall"]),
        "e": (None, []),
    }
    unknown = places.locate_listings(_catalog(spark, rows[4:5])).collect()
    assert [(r.id, r.place, r.places) for r in unknown] == [("a", None, [])]


def _cuts_by_trial(values):
    n, tried = len(values), []
    for k in range(n // 5):
        for cuts in itertools.combinations(range(5, n - 4), k):
            edges = [0, *cuts, n]
            parts = [values[a:b] for a, b in itertools.pairwise(edges)]
            if min(map(len, parts)) >= 5:
                total = sum(abs(v - statistics.median(p)) for p in parts for v in p) + 5 * k
                tried.append((round(total, 8), k, cuts))
    return min(tried)[2] if tried else ()


def test_cuts_are_the_best_of_all():
    draw = random.Random(8)
    found = set()
    for _ in range(150):
        values = []
        while len(values) < draw.randrange(28):
            level = draw.choice([0.0, 1.0, 3.0])
            values += [level + draw.choice([0.0, 0.0, 0.5, -0.25]) for _ in range(draw.randrange(3, 12))]
        cuts = yield_breaks.best_cuts(values)
        assert cuts == _cuts_by_trial(values)
        found.add(len(cuts))
    assert {0, 1, 2} <= found


def test_cuts_of_a_long_steady_history():
    draw = random.Random(4)
    values = [draw.choice([2.0, 2.5, 3.0]) + (2.0 if i >= 30_000 else 0.0) for i in range(40_000)]
    begun = time.process_time()
    (cut,) = yield_breaks.best_cuts(values)
    assert abs(cut - 30_000) < 5
    assert time.process_time() - begun < 60  # comparing every pair of crawls takes many minutes


def test_breaks_of_a_source(spark):
    start = dt.datetime(2026, 1, 5, 9)
    rows = [("Town", i, start + dt.timedelta(i), "ok", (80 if i < 14 else 8) * (3 if i % 7 == 5 else 1)) for i in range(28)]
    rows += [("Town", 99, start + dt.timedelta(3, 60), "error", 0)]
    rows += [("Steady", i, start + dt.timedelta(i), "ok", 20) for i in range(28)] + [("New", 1, start, "ok", 3)]
    trend = spark.createDataFrame(rows, "source string, run_id long, started_at timestamp_ntz, status string, events long")
    (found,) = yield_breaks.source_yield_breaks(trend).collect()
    assert tuple(found) == ("Town", 14, start + dt.timedelta(14), 80 * 18 / 14, 8 * 18 / 14, 14, 14)


def _land(spark, folder, name, rows):
    cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
    spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_late_responses_in_any_order(spark):
    done = ck.T0 + dt.timedelta(minutes=30)
    landing = lambda run_id, payload_id, landed: ck.payload(run_id, "Town", "[]", payload_id=payload_id) | {"landed_at": landed}
    runs = [ck.run(1), ck.run(2, completed=False), ck.run(3, ck.T0 + dt.timedelta(40)), ck.run(4, ck.T0 + dt.timedelta(45))]
    payloads = [
        landing(1, 11, done), landing(1, 12, done + dt.timedelta(days=2, microseconds=999_999)),
        landing(2, 21, ck.T0), landing(2, 22, ck.T0 + dt.timedelta(20)),  # the second may still be waited for
        landing(3, 31, ck.T0), landing(3, 32, ck.T0 + dt.timedelta(39)), landing(4, 41, ck.T0 + dt.timedelta(45)),
    ]
    folder, state = (tempfile.mkdtemp(prefix="run-late-", dir="/tmp") for _ in range(2))
    late = LateResponses(spark, state)
    _land(spark, folder, "crawl_payloads", payloads[3:])
    _land(spark, folder, "crawl_runs", runs[1:])
    late.run(folder)
    assert [(r.payload_id, r.status) for r in late.read().collect()] == [(31, "abandoned")]
    _land(spark, folder, "crawl_payloads", payloads[:4])
    _land(spark, folder, "crawl_runs", runs[:2])
    LateResponses(spark, state).run(folder)
    late.run(folder)  # nothing new
    got = {r.payload_id: (r.status, r.completed_at, r.delay_seconds) for r in late.read().collect()}
    assert got == {12: ("late", done, 172_800), 21: ("abandoned", None, None), 31: ("abandoned", None, None)}
    assert [tuple(r) for r in late.runs_to_merge_again().collect()] == [(1, 1)]
