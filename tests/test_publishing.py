"""Calendar, series, search index and calendar files on a few made-up listings."""

import glob
import math
import tempfile

import crawlkit as ck
from eventlake.operators import publishing
from eventlake.operators.catalog import typed_catalog
from eventlake.sources.tables import SCHEMAS


def _stored(spark, rows):
    cols = [c.split()[0] for c in SCHEMAS["stored_listings"].split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMAS["stored_listings"])


def test_public_calendar(spark):
    new, old = "2026-03-01 10:00:00", "2026-02-01 10:00:00"
    rows = [
        ck.stored_row("a", "Art Walk", "2026-03-05T18:00", "One", location="Pier ", last_seen_at=old),
        ck.stored_row("b", "ART walk!", "2026-03-05T18:00:00", "Two", location="pier", last_seen_at=new),
        ck.stored_row("c", "Art Walk", "2026-03-05T18:00", "Two", last_seen_at=new),  # no place
        ck.stored_row("d", "Canceled - Art Walk", "2026-03-05T18:00", "Two", last_seen_at=new),
        ck.stored_row("e", "Talk", "2026-03-06T18:00", "One", source_event_id="9", last_seen_at=old),
        ck.stored_row("f", "Talk, moved", "2026-03-07T18:00", "One", source_event_id="9", last_seen_at=new),
        ck.stored_row("g", "Past", "2026-02-28T18:00", "One", last_seen_at=new),
        ck.stored_row("h", "Unreadable", "soon", "One", last_seen_at=new),
    ]
    out = publishing.public_calendar(typed_catalog(_stored(spark, rows))).collect()
    assert {r["id"]: r["sources"] for r in out} == {"b": ["One", "Two"], "c": ["Two"], "f": ["One"]}
    assert publishing.public_calendar(typed_catalog(_stored(spark, []))).count() == 0


def test_class_series(spark):
    days = ["2026-01-01", "2026-01-15", "2026-01-30", "2026-03-10"]
    rows = [ck.stored_row(str(i), "Yoga", f"{d}T08:00", access_type="class_series", last_seen_at="2026-01-10 09:00:00") for i, d in enumerate(days)]
    rows.append(dict(rows[0], id="copy", start_datetime="2026-01-01T08:00:00"))
    out = publishing.class_series(typed_catalog(_stored(spark, rows))).orderBy("first_start").collect()
    assert [(r["first_start"][:10], r["last_start"][:10], r["sessions"], r["sessions_left"], r["status"]) for r in out] == [
        ("2026-01-01", "2026-01-15", 2, 1, "under_way"),
        ("2026-01-30", "2026-01-30", 1, 1, "not_started"),
        ("2026-03-10", "2026-03-10", 1, 1, "not_started"),
    ]


def test_search_index(spark):
    rows = [ck.stored_row("a", "Café café 7", "x", description="Night"), ck.stored_row("b", "night_owl", "x"), ck.stored_row("c", "--", "x")]
    got = {(r["term"], r["id"]): (r["occurrences"], r["weight"]) for r in publishing.search_index(_stored(spark, rows)).collect()}
    assert {k: v[0] for k, v in got.items()} == {("café", "a"): 2, ("7", "a"): 1, ("night", "a"): 1, ("night", "b"): 1, ("owl", "b"): 1}
    want = math.log(1 + 2.5 / 1.5) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 4 / 2))
    assert math.isclose(got["café", "a"][1], want)


def test_calendar_files(spark):
    zone = spark.createDataFrame([("One", "America/New_York")], "source_name string, time_zone string")
    rows = [
        ck.stored_row("a", "Tea, cake; \\", "2026-11-01T01:30", "One", end_datetime="2026-11-01T03:00:00", description="é" * 80 + "\nend"),
        ck.stored_row("b", "CANCELED - Talk", "2026-03-08T02:30", "One", end_datetime="2026-03-08T01:00"),
        ck.stored_row("c", "All day", "2026-03-08", "One"),
        ck.stored_row("d", "Unregistered", "2026-03-08T10:00", "Two"),
    ]
    events = publishing.calendar_events(_stored(spark, rows), zone)
    got = {r["id"]: r["vevent"] for r in events.collect()}
    assert set(got) == {"a", "b"}
    assert "DTSTART:20261101T053000Z\r\nDTEND:20261101T080000Z\r\nSUMMARY:Tea\\, cake\\; \\\\\r\n" in got["a"]
    assert "DTSTART:20260308T073000Z\r\nSUMMARY" in got["b"] and "STATUS:CANCELLED\r\nEND:VEVENT\r\n" in got["b"]
    lines = got["a"].split("\r\n")
    assert max(len(line.encode()) for line in lines) in (74, 75)
    assert "DESCRIPTION:" + "é" * 80 + "\\nend\r\n" in got["a"].replace("\r\n ", "")
    folder = tempfile.mkdtemp(prefix="run-ics-", dir="/tmp") + "/calendars"
    publishing.write_calendars(events, folder)
    (file,) = glob.glob(f"{folder}/source_name=One/*.txt")
    with open(file, newline="") as f:
        text = f.read()
    assert text == "\r\n".join(publishing.CALENDAR_HEAD) + "\r\n" + got["a"] + got["b"] + "END:VCALENDAR\r\n"


def test_rule_accuracy(spark):
    rows = [("p", "1", "drop_in", "drop_in"), ("p", "1", "drop_in", "drop_in"), ("p", "2", "drop_in", "unknown"), ("p", "3", "ticketed", "unknown")]
    out = publishing.rule_accuracy(spark.createDataFrame(rows, "parser string, id string, declared string, inferred string")).collect()
    assert {(r["declared"], r["inferred"]): (r["listings"], r["ids"], round(r["share"], 3)) for r in out} == {
        ("drop_in", "drop_in"): (2, 1, 0.667), ("drop_in", "unknown"): (1, 1, 0.333), ("ticketed", "unknown"): (1, 1, 1.0)}
