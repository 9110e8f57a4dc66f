"""eventlake: Spark jobs that turn landed crawls of public event calendars into one catalog.

The package reads a registry of calendar sources, the crawl runs and the raw
responses each run landed (JSON feeds, HTML pages, markdown), normalizes every
feed format to one listing schema, infers price and attendance rules from the
listing text, enriches listings from their detail pages, keys them by content,
and merges them into Parquet catalog snapshots.  Reports (agenda, triage,
source health, churn, ...) run over those tables.

Layout:

* ``sources``   - table readers with fixed schemas, the registry and payload checks
* ``functions`` - column expressions: text cleaning, markup, dates, links, keys, JSON
* ``operators`` - DataFrame-to-DataFrame steps: feed normalizers, classification,
                  deduplication, catalog maintenance, reports
* ``plans``     - whole jobs composed from operators (crawl, merge, replay)
* ``streaming`` - Structured Streaming ingest of completion markers and payloads
* ``queries``   - one function per named query, taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
