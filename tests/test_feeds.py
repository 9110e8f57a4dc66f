"""Feed normalization end to end on small made-up crawls, one format at a time."""

import datetime as dt

import crawlkit as ck
from eventlake.plans.crawl import CrawlPlan
from eventlake.sources.tables import Tables


def crawl(spark, sources, payloads, runs=None, stored=()):
    folder = ck.write_folder(spark, sources=sources, runs=runs or [ck.run(1)], payloads=payloads, stored=stored)
    return CrawlPlan(Tables(spark, folder))


def listings(plan):
    return [r.asDict() for r in plan.crawl_listings.orderBy("source_ord", "page_no", "item_pos").collect()]


def test_flat_json_calendar(spark):
    body = [
        {"title": "Fourth&nbsp;of July  Fireworks", "start": "2026-07-04T17:00:00", "end": "2026-07-04T22:00:00",
         "url": "https://city.example/e/1", "location": "Riverside Park", "desc": "%3Cp%3EFree%20concert%3C%2Fp%3E",
         "primary_calendar_name": "Special Events", "id": "", "rid": "r55"},
        "not an object",
        {"title": "  ", "start": "2026-07-05T10:00:00"},
        {"title": "No calendar", "start": "2026-07-06T10:00:00", "id": 77},
    ]
    plan = crawl(spark, [ck.source("City Calendar", "revize_json")], [ck.payload(1, "City Calendar", body)])
    rows = listings(plan)
    assert [r["item_pos"] for r in rows] == [0, 3]
    first, second = rows
    assert first["title"] == "Fourth of July Fireworks"
    assert first["start_datetime"] == "2026-07-04T17:00:00"
    assert first["category"] == "Special Events" and first["description"] == "Free concert"
    assert first["source_event_id"] == "r55" and first["interest_flags"] == ["civic"]
    assert first["price_text"] == "Free" and first["access_type"] == "drop_in"
    assert second["source_event_id"] == "77" and second["interest_flags"] == []
    assert second["source_url"] == "https://revize_json.example/calendar"
    dropped = plan.dropped.select("item_pos", "drop_reason").collect()
    assert [(r[0], r[1]) for r in dropped] == [(2, "no_title")]


def test_paged_api_with_venue_shapes(spark):
    page1 = {"events": [
        {"id": 30383, "title": "Council Meeting", "start_date": "2026-06-03 09:30:00", "end_date": "2026-06-03 11:00:00",
         "venue": [], "categories": [{"name": "Government"}, {"name": " "}], "cost": ""},
        {"id": 2, "title": "Jazz Night", "start_date": "2026-06-04 19:00:00", "venue": {"venue": "The Pier", "city": "Bayside"},
         "cost": "$15", "description": "Tickets $15 at the door"},
    ], "total": 3, "total_pages": 2}
    page2 = {"events": [{"id": 3, "title": "Swap meet", "start_date": "2026-06-05 08:00:00",
                         "venue": [{"name": "Lot B", "city": ""}]}], "total": 0, "total_pages": 0}
    src = ck.source("Village API", "tribe_events_api")
    plan = crawl(spark, [src], [ck.payload(1, "Village API", page1, page_no=1), ck.payload(1, "Village API", page2, page_no=2)])
    rows = listings(plan)
    assert len(rows) == 3
    council, jazz, swap = rows
    assert council["source_event_id"] == "30383" and council["start_datetime"] == "2026-06-03T09:30:00"
    assert council["location"] is None and council["category"] == "Government"
    assert council["access_type"] == "public_meeting"
    assert jazz["location"] == "The Pier, Bayside" and jazz["price_text"] == "$15" and jazz["price_amount_min"] == 15.0
    assert swap["location"] == "Lot B"
    from eventlake.sources.payloads import assemble_pages

    pages = assemble_pages(plan.payloads).collect()
    assert [(p["pages"], p["item_count"], p["total"], p["total_pages"]) for p in pages] == [(2, 3, 3, 2)]


def test_failed_page_fails_the_whole_source(spark):
    ok_page = {"events": [{"id": 1, "title": "A", "start_date": "2026-06-03 09:30:00"}], "total": 1, "total_pages": 2}
    src = ck.source("Village API", "tribe_events_api")
    other = ck.source("City Calendar", "revize_json", ord_=2)
    plan = crawl(spark, [src, other], [
        ck.payload(1, "Village API", ok_page, page_no=1),
        ck.payload(1, "Village API", '{"events": [', page_no=2),
        ck.payload(1, "City Calendar", []),
    ])
    assert listings(plan) == []
    health = {r["source"]: r for r in plan.source_health().collect()}
    assert health["Village API"]["status"] == "error" and health["Village API"]["events"] == 0
    assert health["City Calendar"]["status"] == "ok" and health["City Calendar"]["message"] is None


def test_campus_feed_custom_fields(spark):
    body = [{
        "eventID": "E1", "title": "Career Fair", "template": "Student Event", "description": "<p>Meet employers</p>",
        "location": '<a href="/map">Student Union</a>', "startDateTime": "2026-09-10T10:00:00",
        "canceled": True, "requiresPayment": False, "openSignUp": 0, "categoryCalendar": "",
        "customFields": [{"label": "Organization", "value": "CAREER SERVICES"}, {"label": "Registration", "value": "Register"}],
        "permaLinkUrl": "", "webLink": "https://campus.example/e/1",
    }]
    plan = crawl(spark, [ck.source("Campus", "calendar_25live", flags=("college",))], [ck.payload(1, "Campus", body)])
    (r,) = listings(plan)
    assert r["title"] == "CANCELED - Career Fair" and r["raw_title"] == "Career Fair"
    assert r["location"] == "Student Union"
    assert r["category"] == "Student Event, Career Services"
    assert r["description"] == "Meet employers Registration: Register"
    assert r["access_type"] == "registration_required" and r["registration_required"] is True
    assert r["source_url"] == "https://campus.example/e/1" and r["source_event_id"] == "E1"


def test_presence_feed_time_zone_and_window(spark):
    started = dt.datetime(2026, 6, 5, 15, 0, 0)
    body = [
        {"eventNoSqlId": "a1", "uri": "u1", "eventName": "Club Fair", "startDateTimeUtc": "2026-08-26T13:00:00Z",
         "endDateTimeUtc": "2026-08-26T15:00:00Z", "rsvpStatus": 1, "tags": ["Social"], "organizationName": "Student Life"},
        {"uri": "u2", "title": "Old Event", "startDateTimeUtc": "2026-05-01T13:00:00Z", "endDateTimeUtc": "2026-05-01T14:00:00Z"},
        {"uri": "u3", "title": "Ends Now", "start": "2026-06-05T12:00:00Z", "end": "2026-06-05T15:00:00Z", "rsvpStatus": 2},
    ]
    src = ck.source("Campus Orgs", "presence_events", url="https://orgs.campus.example/events")
    plan = crawl(spark, [src], [ck.payload(1, "Campus Orgs", body)], runs=[ck.run(1, started_at=started)])
    rows = listings(plan)
    assert [r["title"] for r in rows] == ["Club Fair", "Ends Now"]
    fair, now = rows
    assert fair["start_datetime"] == "2026-08-26T09:00:00" and fair["end_datetime"] == "2026-08-26T11:00:00"
    assert fair["category"] == "Student Life, Social" and fair["source_url"] == "https://orgs.campus.example/event/u1"
    assert fair["registration_required"] is True and fair["source_event_id"] == "a1"
    assert now["registration_required"] is not True and now["source_event_id"] == "u3"


def test_month_grid(spark):
    grid = {"weeks": [{"days": [
        {"items": [{"itemID": "P%201", "title": "Nature Walk", "dateString": "Saturday, June 6, 2026", "time": "8:00 AM",
                    "ldepartTag": "Lakes Park", "departTag": "Parks", "Description": "Bring water", "Registration": False}]},
        {"items": [{"itemID": "P%201", "title": "Nature Walk", "dateString": "Sunday, June 7, 2026", "time": "8:00 AM"},
                   {"itemID": "P2", "title": "Evening Class", "dateString": "Wednesday, June 17, 2026 from 5:30 PM - 6:30 PM",
                    "time": "9:00 AM", "Registration": "true"},
                   {"itemID": "P3", "title": "Mystery", "dateString": "Someday"}]},
    ]}]}
    import json

    body = {"d": json.dumps(grid)}
    src = ck.source("County Parks", "month_grid", url="https://county.example/parks/")
    plan = crawl(spark, [src], [ck.payload(1, "County Parks", body)])
    rows = listings(plan)
    assert [r["title"] for r in rows] == ["Nature Walk", "Evening Class"]
    walk, evening = rows
    assert walk["start_datetime"] == "2026-06-06T08:00" and walk["access_type"] == "listed_event_no_registration"
    assert walk["source_url"] == "https://county.example/parks/event?e=P%201"
    assert walk["registration_required"] is False and walk["location"] == "Lakes Park"
    assert evening["start_datetime"] == "2026-06-17T17:30" and evening["access_type"] != "listed_event_no_registration"
    assert [(r["item_pos"], r["drop_reason"]) for r in plan.dropped.collect()] == [(3, "no_start")]


def test_presence_category_has_no_loose_separator(spark):
    when = {"startDateTimeUtc": "2026-08-26T13:00:00Z", "endDateTimeUtc": "2026-08-26T15:00:00Z"}
    body = [{"uri": "a", "eventName": "A", "organizationName": "Chess Club", **when}, {"uri": "b", "eventName": "B", "tags": ["Games", ""], **when}]
    src = ck.source("Campus Orgs", "presence_events", url="https://orgs.campus.example/events")
    rows = listings(crawl(spark, [src], [ck.payload(1, "Campus Orgs", body)]))
    assert [r["category"] for r in rows] == ["Chess Club", "Games"]


def test_untitled_grid_copy_does_not_hide_the_titled_one(spark):
    import json

    items = [{"itemID": "7", "title": " ", "dateString": "Saturday, June 6, 2026"}, {"itemID": "7", "title": "Kite Day", "dateString": "Sunday, June 7, 2026"}]
    body = {"d": json.dumps({"weeks": [{"days": [{"items": items}]}]})}
    rows = listings(crawl(spark, [ck.source("County Parks", "month_grid")], [ck.payload(1, "County Parks", body)]))
    assert [r["title"] for r in rows] == ["Kite Day"]


def test_agenda_link_to_another_host_stays_apart(spark):
    md = "* [Swap Meet 8:00 am - 9:00 am](https://other.example/x)\n* [Lap Swim 9:00 am - 10:00 am](https://rec.example/a?FMID=1)\n"
    src = ck.source("Rec Center", "webtrac_reader", link_host="rec.example", closed_weekday=6)
    rows = listings(crawl(spark, [src], [ck.payload(1, "Rec Center", md)]))
    assert [r["title"] for r in rows] == ["Lap Swim"]


LIBRARY_PAGE = """
<html><body>
<article class="event-card lc-event">
  <h2 class="lc-event__title"><a href="/event/story-time-4411">Story &amp; Time</a></h2>
  <div class="lc-event__date">Jun 2 2026 Tue</div>
  <div class="lc-event__time">5:30pm–6:30pm</div>
  <div>Library Branch: Main Library Room: A</div>
  <div>Program Type: Kids Details: fun</div>
  <div class="lc-event__body">Songs and stories.</div>
</article>
<article class="lc-event">
  <h3><a href="/event/lego-club-4412">Lego Club</a></h3>
  <div class="lc-event__date">6:00pm–7:30pm</div>
  <div class="lc-event-info-item--time">6:00pm–7:30pm</div>
  <div>June 2 2026</div>
</article>
</body></html>
"""


def test_library_cards(spark):
    src = ck.source("County Library", "librarymarket", url="https://lib.example/events/upcoming", kind="library")
    plan = crawl(spark, [src], [ck.payload(1, "County Library", LIBRARY_PAGE)])
    rows = listings(plan)
    assert [r["title"] for r in rows] == ["Story & Time", "Lego Club"]
    story, lego = rows
    assert story["start_datetime"] == "2026-06-02T17:30"
    assert story["location"] == "Main Library" and story["category"] == "Kids"
    assert story["description"] == "Songs and stories."
    assert story["source_url"] == "https://lib.example/event/story-time-4411" and story["source_event_id"] == "4411"
    assert lego["start_datetime"] == "2026-06-02T18:00"


MICRODATA_PAGE = """
<ul>
<li><a href="/Calendar.aspx?EID=812">More</a>
  <div itemscope itemtype="http://schema.org/Event">
    <span itemprop="name">Street Fest</span>
    <span itemprop="startDate" content="2026-06-12">June 12, 2026</span>
  </div></li>
<li><a href="/Calendar.aspx?EID=813">More</a>
  <div itemscope itemtype="https://schema.org/Event">
    <span itemprop="name">Public Hearing on the Budget</span><span itemprop="startDate">June 13, 2026 6:00 PM</span>
    <div itemprop="location" itemscope itemtype="https://schema.org/Place"><span itemprop="name">City Hall</span></div>
  </div></li>
</ul>
"""
DETAIL_PAGE = """
<div itemscope itemtype="https://schema.org/Event"><div itemprop="description">A free street festival downtown.</div>
<div itemprop="location">Main Street</div></div>
"""


def test_microdata_with_detail_pages(spark):
    src = ck.source("Osprey City", "civicengage_microdata", url="https://osprey.example/calendar.aspx")
    plan = crawl(spark, [src], [
        ck.payload(1, "Osprey City", MICRODATA_PAGE),
        ck.payload(1, "Osprey City", DETAIL_PAGE, role="detail", url="https://osprey.example/Calendar.aspx?EID=812"),
        ck.payload(1, "Osprey City", None, role="detail", url="https://osprey.example/Calendar.aspx?EID=813", status=500),
    ])
    rows = listings(plan)
    assert [r["title"] for r in rows] == ["Street Fest", "Public Hearing on the Budget"]
    fest, hearing = rows
    assert fest["start_datetime"] == "June 12, 2026" and fest["source_event_id"] == "812"
    assert fest["description"] == "A free street festival downtown." and fest["location"] == "Main Street"
    assert fest["price_text"] == "Free" and fest["access_type"] == "drop_in"
    assert hearing["location"] == "City Hall" and hearing["description"] is None
    assert hearing["access_type"] == "public_meeting"


VENUE_HTML = """
<div class="single-event" id="event-71" data-date="6/05/2026" data-type="ticketed_event">
  <h3 class="single-event__title">Glow Swim (8pm - 10pm)</h3><p>Neon night.</p><p></p><p>Bring towels.</p></div>
<div class="single-event" id="event-72" data-date="6/01/2026" data-type="event_included_with_day_ticket">
  <h3 class="single-event__title">Dive-in Movie (6pm)</h3></div>
<div class="single-event" id="event-73" data-date="" data-type="member_event">
  <h3 class="single-event__title">No date</h3></div>
"""


def test_venue_cards(spark):
    src = ck.source("Tidewater Lagoon", "venue_cards", kind="venue", locality="Bayside")
    plan = crawl(spark, [src], [ck.payload(1, "Tidewater Lagoon", {"html": VENUE_HTML, "count": 3})])
    rows = listings(plan)
    assert [r["title"] for r in rows] == ["Glow Swim (8pm - 10pm)", "Dive-in Movie (6pm)"]
    glow, movie = rows
    assert glow["start_datetime"] == "2026-06-05T20:00" and glow["price_text"] == "Ticketed event"
    assert glow["payment_required"] is True and glow["registration_required"] is True
    assert glow["description"] == "Neon night. Bring towels." and glow["source_event_id"] == "71"
    assert glow["location"] == "Tidewater Lagoon, Bayside" and glow["category"] == "ticketed event"
    assert movie["start_datetime"] == "2026-06-01T18:00" and movie["payment_required"] is True
    assert movie["price_text"] == "Included with day ticket" and movie["access_type"] == "unknown"


JSONLD_PAGE = """
<script type="application/ld+json">{"@type": "Event", "name": "Symphony Night",
 "startDate": "2026-10-01T19:30", "url": "https://sym.example/e/1", "location": {"name": "Hall"}}</script>
<script type="application/ld+json">{not json</script>
<script type="application/ld+json">[{"@type": "MusicEvent", "name": "Sub"}, {"@type": "Event", "name": "Matinee",
 "startDate": "2026-10-02T14:00", "description": "<b>Family</b> show", "location": "Main stage"}]</script>
<script>var s = "</p>";</script>
"""


def test_jsonld(spark):
    src = ck.source("Symphony", "generic_jsonld", kind="ticketed")
    plan = crawl(spark, [src], [ck.payload(1, "Symphony", JSONLD_PAGE)])
    rows = listings(plan)
    assert [(r["item_pos"], r["title"]) for r in rows] == [(0, "Symphony Night"), (1, "Matinee")]
    night, matinee = rows
    assert night["location"] == "Hall" and night["source_url"] == "https://sym.example/e/1"
    assert matinee["location"] is None and matinee["description"] == "<b>Family</b> show"
    assert night["category"] == "Event" and night["source_event_id"] is None


AGENDA_MD = """Calendar
* [Lap Swim 6:30 am - 7:30 am](https://rec.example/wbwsc/x.wsc/search.html?FMID=11&_csrf_token=abc)
* [Aqua
Fit 9:00 am - 10:00 am](https://rec.example/wbwsc/x.wsc/search.html?FMID=12)
* [Open Gym 6:00 pm - 8:00 pm](https://rec.example/wbwsc/x.wsc/search.html?FMID=13)
* [Lap Swim 6:30 am - 7:30 am](https://rec.example/wbwsc/x.wsc/search.html?FMID=11&_csrf_token=def)
* [Pickleball 12:00 pm - 2:00 pm](https://rec.example/wbwsc/x.wsc/search.html?FMID=14)
* [Not timed](https://rec.example/wbwsc/x.wsc/search.html?FMID=15)
* [Elsewhere 1:00 pm - 2:00 pm](https://other.example/x?FMID=16)
"""


def test_markdown_agenda(spark):
    src = ck.source("Rec Center", "webtrac_reader", link_host="rec.example", closed_weekday=6, flags=("parks", "civic"))
    started = dt.datetime(2026, 6, 10, 8, 0, 0)
    plan = crawl(spark, [src], [ck.payload(1, "Rec Center", AGENDA_MD)], runs=[ck.run(1, started_at=started)])
    rows = listings(plan)
    assert [r["start_datetime"] for r in rows] == [
        "2026-06-01T06:30", "2026-06-01T09:00", "2026-06-01T18:00", "2026-06-02T06:30", "2026-06-02T12:00"
    ]
    assert rows[1]["title"] == "Aqua Fit" and rows[1]["raw_title"] == "Aqua Fit 9:00 am - 10:00 am"
    assert rows[0]["source_event_id"] == "11"
    assert rows[0]["source_url"] == "https://rec.example/wbwsc/x.wsc/search.html?FMID=11"
    assert rows[0]["end_datetime"] == "2026-06-01T07:30" and rows[0]["category"] == "Parks & Recreation"


def test_agenda_skips_closed_weekday(spark):
    md = """* [Early 9:00 am - 10:00 am](https://rec.example/a?FMID=1)
* [Earlier 6:30 am - 7:00 am](https://rec.example/a?FMID=2)
* [Same 6:30 am - 7:00 am](https://rec.example/a?FMID=3)
"""
    src = ck.source("Rec Center", "webtrac_reader", link_host="rec.example", closed_weekday=6)
    # June 2026 starts on a Monday; a Saturday anchor needs a run in a month starting on Saturday (August 2026).
    started = dt.datetime(2026, 8, 20, 8, 0, 0)
    plan = crawl(spark, [src], [ck.payload(1, "Rec Center", md)], runs=[ck.run(1, started_at=started)])
    rows = listings(plan)
    assert [r["start_datetime"][:10] for r in rows] == ["2026-08-01", "2026-08-03", "2026-08-03"]


def test_block_page_fails_agenda_source(spark):
    src = ck.source("Rec Center", "webtrac_reader", link_host="rec.example", closed_weekday=6)
    plan = crawl(spark, [src], [ck.payload(1, "Rec Center", "Attention Required! | Cloudflare")])
    (h,) = plan.source_health().collect()
    assert h["status"] == "error" and h["message"] == "reader fallback reached Cloudflare block"


def test_pending_unknown_and_unselected_sources(spark):
    sources = [
        ck.source("City Calendar", "revize_json", ord_=1),
        ck.source("Tickets", "eventbrite_optional", ord_=2),
        ck.source("Legacy Export", "ical_export", ord_=3),
    ]
    runs = [ck.run(1), ck.run(2, needles=["city"]), ck.run(3, completed=False)]
    plan = crawl(spark, sources, [ck.payload(1, "City Calendar", [])], runs=runs)
    health = {(r["run_id"], r["source"]): r for r in plan.source_health().collect()}
    assert set(health) == {(1, "City Calendar"), (1, "Tickets"), (1, "Legacy Export"), (2, "City Calendar")}
    assert health[(1, "Tickets")]["message"] == "adapter pending for eventbrite_optional"
    assert health[(1, "Legacy Export")]["message"] == "unknown parser ical_export"
    assert health[(1, "City Calendar")]["status"] == "ok" and health[(1, "City Calendar")]["events"] == 0
