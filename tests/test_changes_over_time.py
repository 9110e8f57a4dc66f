"""Reports on how feeds, catalogs and events change, worked out by hand on small made-up crawls."""

import datetime as dt
import math

import crawlkit as ck
from eventlake import queries

DAYS = [dt.datetime(2026, 3, 1, 9), dt.datetime(2026, 3, 5, 9), dt.datetime(2026, 3, 11, 9), dt.datetime(2026, 3, 12, 9)]


def _item(title, start="2026-05-01T18:00:00", **more):
    return {"title": title, "start": start, **more}


def test_fields_gained_lost_and_retyped(spark):
    sources = [ck.source("City", "revize_json", ord_=1), ck.source("Grid", "month_grid", ord_=2), ck.source("Paged", "tribe_events_api", ord_=3)]
    runs = [ck.run(7, DAYS[0]), ck.run(3, DAYS[1]), ck.run(5, DAYS[2]), ck.run(6, DAYS[2], completed=False), ck.run(9, DAYS[3])]
    grid = lambda *items: {"d": '{"weeks": [{"days": [{"items": %s}]}]}' % str(list(items)).replace("'", '"')}
    first = [{"title": "A", "cost": 5, "tags": ["x"], "old": None}, {"title": "B", "cost": 5.5, "Tags": None}, "not an object"]
    payloads = [
        ck.payload(7, "City", first, payload_id=1), ck.payload(7, "City", first, payload_id=1),
        ck.payload(3, "City", "[broken", payload_id=2),  # a failed crawl is passed over
        ck.payload(3, "City", [{"title": 1}], page_no=2, payload_id=3),
        ck.payload(6, "City", [{"new": 1}], payload_id=4),  # so is one that never completed
        ck.payload(5, "City", [{"title": "A", "cost": "free", "tags": [], "Tags": {"a": 1}}, {"title": None, "cost": 5}], payload_id=5),
        ck.payload(9, "City", [{"title": "A", "cost": "free", "tags": None, "Tags": None}], payload_id=6),
        ck.payload(7, "Grid", grid({"title": "A"}), payload_id=7), ck.payload(5, "Grid", grid({"title": "A", "time": ""}, {"title": "B"}), payload_id=8),
        ck.payload(7, "Paged", {"events": [{"id": 1}]}, payload_id=9), ck.payload(5, "Paged", {"events": []}, payload_id=10),
        ck.payload(9, "Paged", {"events": [{"id": "1"}]}, payload_id=11),
    ]
    found = queries.feed_field_drift(spark, ck.write_folder(spark, sources=sources, runs=runs, payloads=payloads))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("City", 5, "cost", 7, "retyped", ["number", "string"], ["number"], 2, 2),
        ("City", 5, "old", 7, "removed", [], [], 2, 0),
        ("City", 9, "cost", 5, "retyped", ["string"], ["number", "string"], 1, 1),
        ("Grid", 5, "time", 7, "added", ["string"], [], 2, 1),
        ("Paged", 9, "id", 7, "retyped", ["string"], ["number"], 1, 1),
    ]


def _catalog_folder(spark):
    sources = [ck.source("City", "revize_json", ord_=1), ck.source("Town", "revize_json", ord_=2), ck.source("Later", "static_links", ord_=3)]
    runs = [ck.run(1, DAYS[0]), ck.run(2, DAYS[1]), ck.run(4, DAYS[2]), ck.run(3, DAYS[2]), ck.run(5, DAYS[3], catalog_path="warehouse/empty"), ck.run(6, DAYS[3])]
    walk = lambda **more: _item("Art Walk", id="A1", **more)
    payloads = [
        ck.payload(1, "City", []),
        ck.payload(2, "City", [walk(desc="one"), walk(desc="two"), _item("Talk", "2026-06-02T10:00:00", id="B")]),
        ck.payload(3, "City", [walk(desc="three")]), ck.payload(4, "City", [walk(desc="four")]),
        ck.payload(6, "City", [walk(desc="four"), _item("Talk", "2026-06-02T11:30:00", id="B"), _item("CANCELED - Show", "2026-04-01T10:00:00", id="C", location="Hall")]),
    ]
    full = dict(price_text="Free", payment_required=0, registration_required=0, access_type="drop_in", joinability="drop_in_ok")
    stored = [
        ck.stored_row("1" * 24, "Open Pickleball Play", "2026-02-10T10:00", source_name="City"),  # has gaps to fill
        ck.stored_row("2" * 24, "Show", "2026-04-01T10:00", source_name="City", source_event_id="C", location="hall ", **full),
    ]
    return ck.write_folder(spark, sources=sources, runs=runs, payloads=payloads, stored=stored)


def test_notices_of_changed_events(spark):
    rows = queries.schedule_change_notices(spark, _catalog_folder(spark)).orderBy("source_event_id").collect()
    assert [(r.source_event_id, r.run_id, r.changes, r.previous_start, r.start) for r in rows] == [
        ("B", 6, ["rescheduled"], "2026-06-02T10:00", "2026-06-02T11:30"),
        ("C", 6, ["canceled"], "2026-04-01T10:00", "2026-04-01T10:00"),
    ]
    assert rows[1].title == "CANCELED - Show" and rows[1].previous_title == "Show"
