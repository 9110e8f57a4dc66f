"""Links, repeated grid items and disagreeing prices on small made-up responses."""

import json

import crawlkit as ck
from eventlake import queries


def test_first_of_repeated_grid_items(spark):
    def month(*days):
        items = [{"items": [{"itemID": i, "title": t, "dateString": "Saturday, June 6, 2026"} for i, t in day]} for day in days]
        return {"d": json.dumps({"weeks": [{"days": items}]})}

    first = month([("A", " "), ("a", "Walk"), ("A", "Walk")], [("A", "Walk again"), (" A ", "Walk"), ("", "No id")])
    folder = ck.write_folder(
        spark,
        sources=[ck.source("County Parks", "month_grid")],
        runs=[ck.run(1)],
        payloads=[ck.payload(1, "County Parks", first, payload_id=1)] * 2 + [ck.payload(1, "County Parks", month([("A", "Walk")]), page_no=2, payload_id=2)],
    )
    rows = queries.dedupe_first_seen(spark, folder).collect()
    assert {(r.payload_id, r.item_id): (r.item_pos, r.copies) for r in rows} == {(1, "a"): (1, 1), (1, "A"): (2, 3), (2, "A"): (0, 1)}


def test_declared_price_against_the_text(spark):
    def event(i, cost, text):
        return {"id": i, "title": f"Show {i}", "start_date": "2026-06-04 19:00:00", "cost": cost, "description": text}

    events = [event(1, "$15", "Tickets $15 at the door"), event(2, "$10", "Tickets $15 at the door"), event(3, "$10", "Songs"), event(4, "", "Tickets $15")]
    folder = ck.write_folder(
        spark, sources=[ck.source("Village API", "tribe_events_api")], runs=[ck.run(1)],
        payloads=[ck.payload(1, "Village API", {"events": events, "total": 4, "total_pages": 1})],
    )
    rows = queries.price_conflicts(spark, folder).collect()
    assert [(r.item_pos, r.declared_price_text, r.inferred_price_text, r.price_amount_min) for r in rows] == [(1, "$10", "$15", 15.0)]
