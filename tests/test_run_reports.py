"""Run reports on a few made-up health rows, with answers worked out by hand."""

import datetime as dt

from eventlake.operators import catalog as cat

HEALTH = (
    "run_id long, source_ord int, source string, kind string, url string, events long, status string, "
    "message string, parser string, started_at timestamp_ntz"
)


def _health(spark, rows):
    """Rows of (run, source, events, status); run 3 started before run 2."""
    day = {1: 1, 3: 2, 2: 3, 4: 4}
    return spark.createDataFrame(
        [(r, 1, s, "k", "u", n, status, None, "revize_json", dt.datetime(2026, 1, day[r])) for r, s, n, status in rows], HEALTH
    )


def test_last_row_of_a_run_wins(spark):
    rows = [(1, "x", 2, 1, 0), (1, "x", 1, 9, 9), (1, "x", 2, 1, 3), (2, "x", 1, 1, 1)]
    got = {tuple(r) for r in cat.dedupe_last_write(spark.createDataFrame(rows, "run_id long, id string, source_ord int, page_no int, item_pos int")).collect()}
    assert got == {(1, "x", 2, 1, 3, 3), (2, "x", 1, 1, 1, 1)}
