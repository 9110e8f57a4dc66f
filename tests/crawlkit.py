"""Building small crawl folders (registry, runs, payloads, catalogs) for tests.

All calendars, hosts and listings here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from eventlake.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 6, 5, 15, 0, 0)


def source(name, parser, url=None, kind="civic_gov", ord_=1, flags=("civic",), tz="America/New_York",
           link_host=None, closed_weekday=None, locality=None, notes=None):
    return {
        "source_name": name, "url": url or f"https://{parser}.example/calendar", "kind": kind, "parser": parser,
        "notes": notes, "source_ord": ord_, "time_zone": tz, "interest_flags": list(flags),
        "link_host": link_host, "closed_weekday": closed_weekday, "locality": locality,
    }


def run(run_id, started_at=T0, completed=True, needles=(), catalog_path="warehouse/catalog"):
    return {
        "run_id": run_id, "started_at": started_at,
        "completed_at": started_at + dt.timedelta(minutes=30) if completed else None,
        "source_needles": list(needles), "catalog_path": catalog_path, "triggered_by": "schedule",
    }


_ids = iter(range(1_000_000, 2_000_000))


def payload(run_id, source_name, body, role="list", url=None, page_no=1, status=200, fetched_at=T0,
            fetch_error=None, payload_id=None):
    if not isinstance(body, str) and body is not None:
        body = json.dumps(body)
    return {
        "payload_id": payload_id if payload_id is not None else next(_ids), "run_id": run_id,
        "source_name": source_name, "role": role, "url": url or "https://x.example/list",
        "page_no": page_no if role == "list" else None, "fetched_at": fetched_at,
        "landed_at": fetched_at + dt.timedelta(minutes=5), "http_status": status, "content_type": None,
        "body": body, "fetch_error": fetch_error,
    }


def stored_row(id_, title, start, source_name="Made-up Calendar", **kw):
    row = {c.split()[0]: None for c in SCHEMAS["stored_listings"].split(", ")}
    row.update(
        id=id_, title=title, start_datetime=start, source_name=source_name, source_url="https://x.example/",
        is_spam=0, interest_flags="[]", scraped_at="2025-12-01 10:00:00", first_seen_at="2025-12-01 10:00:00",
        last_seen_at="2026-01-02 10:00:00",
    )
    row.update(kw)
    return row


def write_folder(spark, sources=(), runs=(), payloads=(), stored=(), legacy=()) -> str:
    """Write the five tables as Parquet into a fresh folder and return it."""
    folder = tempfile.mkdtemp(prefix="run-crawl-", dir="/tmp")
    tables = {
        "feed_sources": sources, "crawl_runs": runs, "crawl_payloads": payloads,
        "stored_listings": stored, "legacy_listings": legacy,
    }
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        cols = [c.split()[0] for c in schema.split(", ")]
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def scan_batches(spark, rows):
    """Number of batches in which a scan passes on ``rows`` rows of one file."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.range(0, rows, 1, 1).write.mode("overwrite").parquet(folder)
    scan = spark.read.parquet(folder)
    scan._jdf.collectToPython()
    return scan._jdf.queryExecution().executedPlan().child().metrics().apply("numInputBatches").value()
