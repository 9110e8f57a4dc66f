"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state, used to test them.

Each entry computes a job's result from the base tables registered as views
under their own names (``feed_sources``, ``crawl_runs``, ``crawl_payloads``,
``stored_listings``, ``legacy_listings``).  Jobs with a date parameter use
their default: the date of the catalog's latest ``last_seen_at``.
"""

ACTIVE_PARSERS_SQL = (
    "('revize_json', 'tribe_events_api', 'calendar_25live', 'presence_events', 'month_grid', "
    "'librarymarket', 'civicengage_microdata', 'venue_cards', 'generic_jsonld', 'webtrac_reader')"
)
PENDING_PARSERS_SQL = "('unsupported_webtrac', 'static_links', 'eventbrite_optional', 'civiclive_calendar_pending')"

ACCESS_BREAKDOWN = """
SELECT access_type, joinability, count(*) AS listings
FROM stored_listings GROUP BY access_type, joinability
"""

AGENDA = """
SELECT row_number() OVER (ORDER BY start_datetime COLLATE "C", id COLLATE "C")::INTEGER AS position,
       title, start_datetime, location, source_name
FROM stored_listings ORDER BY start_datetime COLLATE "C", id COLLATE "C" LIMIT 20
"""

TRIAGE_AGENDA = """
SELECT row_number() OVER (ORDER BY start_datetime COLLATE "C", id COLLATE "C")::INTEGER AS position,
       title, start_datetime, price_text, access_type, joinability
FROM stored_listings ORDER BY start_datetime COLLATE "C", id COLLATE "C" LIMIT 20
"""

LISTINGS_PER_SOURCE_MONTH = """
SELECT source_name, substr(start_datetime, 1, 7) AS start_month, count(*) AS listings,
       count(*) FILTER (WHERE access_type IS NULL OR access_type = 'unknown') AS unknown_access,
       count(price_amount_min) AS priced
FROM stored_listings GROUP BY 1, 2
"""

PRICE_SUMMARY_BY_ACCESS = """
SELECT access_type, count(*) AS listings, count(price_amount_min) AS priced,
       count(*) FILTER (WHERE price_text = 'Free') AS free,
       min(price_amount_min) AS lowest, max(price_amount_max) AS highest, avg(price_amount_min) AS mean_min
FROM stored_listings GROUP BY access_type
"""

ASSIGN_LISTING_IDS = """
SELECT id, key, key = id AS matches FROM (
  SELECT id, substr(sha256(
      trim(regexp_replace(lower(title), '[^a-z0-9]+', ' ', 'g')) || '|' ||
      substr(start_datetime, 1, 10) || '|' ||
      coalesce(trim(lower(location)), '') || '|' ||
      coalesce(source_event_id, '')), 1, 24) AS key
  FROM stored_listings)
"""

SOURCE_REGISTRY = f"""
SELECT source_ord, source_name, url, kind, parser, notes,
       CASE WHEN parser IN {ACTIVE_PARSERS_SQL} THEN 'active'
            WHEN parser IN {PENDING_PARSERS_SQL} THEN 'pending' ELSE 'unknown' END AS format_status,
       coalesce(kind IN ('civic_gov', 'library', 'venue', 'college', 'aggregator', 'ticketed')
                AND starts_with(url, 'https://'), false) AS valid
FROM feed_sources
"""

SELECT_SOURCES = """
SELECT r.run_id, s.source_name, s.source_ord, s.parser
FROM crawl_runs r, feed_sources s
WHERE r.source_needles IS NULL OR len(r.source_needles) = 0
   OR len(list_filter(r.source_needles, lambda n: contains(lower(s.source_name), lower(n)))) > 0
"""

SCAN_PAYLOADS = """
SELECT payload_id, run_id, source_name, role, page_no, fetched_at, landed_at,
       CASE WHEN http_status IS NULL THEN 'transport_error'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR NOT regexp_matches(body, '[^\\s\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]') THEN 'empty'
            ELSE 'ok' END AS outcome,
       length(body)::BIGINT AS body_chars,
       landed_at > fetched_at + INTERVAL 24 HOUR AS late
FROM (SELECT DISTINCT * FROM crawl_payloads)
"""

ROUTE_PAYLOADS = f"""
SELECT p.payload_id, p.run_id, p.source_name, p.role, s.source_ord, s.parser,
       CASE WHEN s.source_name IS NULL THEN 'unregistered'
            WHEN s.parser IN {ACTIVE_PARSERS_SQL} THEN s.parser
            WHEN s.parser IN {PENDING_PARSERS_SQL} THEN 'pending' ELSE 'unknown' END AS route
FROM (SELECT DISTINCT payload_id, run_id, source_name, role FROM crawl_payloads) p
LEFT JOIN feed_sources s ON s.source_name = p.source_name
"""

LATE_LANDINGS = """
SELECT r.run_id, r.completed_at, count(DISTINCT p.payload_id) AS late_payloads,
       count(DISTINCT p.source_name) AS late_sources,
       max(epoch(p.landed_at) - epoch(r.completed_at))::BIGINT AS max_delay_seconds
FROM crawl_runs r JOIN crawl_payloads p ON p.run_id = r.run_id
WHERE r.completed_at IS NOT NULL AND p.landed_at > r.completed_at
GROUP BY r.run_id, r.completed_at
"""

REPEAT_LANDINGS = """
SELECT payload_id, count(*) AS copies, count(DISTINCT to_json(p)) = 1 AS identical
FROM crawl_payloads p GROUP BY payload_id HAVING count(*) > 1
"""

INTERRUPTED_RUNS = f"""
WITH sel AS (
  SELECT r.run_id, count(*) AS selected
  FROM crawl_runs r, feed_sources s
  WHERE (r.source_needles IS NULL OR len(r.source_needles) = 0
         OR len(list_filter(r.source_needles, lambda n: contains(lower(s.source_name), lower(n)))) > 0)
    AND s.parser IN {ACTIVE_PARSERS_SQL}
  GROUP BY r.run_id),
p AS (
  SELECT run_id, count(DISTINCT source_name) AS fetched, count(DISTINCT payload_id) AS payloads,
         max(fetched_at) AS last_fetched_at
  FROM crawl_payloads GROUP BY run_id)
SELECT r.run_id, r.started_at, coalesce(sel.selected, 0) AS selected, coalesce(p.fetched, 0) AS fetched,
       coalesce(p.payloads, 0) AS payloads, p.last_fetched_at
FROM crawl_runs r LEFT JOIN sel USING (run_id) LEFT JOIN p USING (run_id)
WHERE r.completed_at IS NULL
"""

CROSS_SOURCE_DUPLICATES = """
WITH c AS (
  SELECT trim(regexp_replace(lower(title), '[^a-z0-9]+', ' ', 'g')) AS norm_title,
         substr(start_datetime, 1, 10) AS start_day, source_name, id
  FROM stored_listings)
SELECT norm_title, start_day, count(DISTINCT source_name) AS sources, list_sort(list(id)) AS ids
FROM c WHERE norm_title <> '' GROUP BY 1, 2 HAVING count(DISTINCT source_name) >= 2
"""

INTEREST_FLAG_COUNTS = """
WITH f AS (
  SELECT DISTINCT id, source_name, unnest(flags) AS flag FROM (
    SELECT id, source_name,
           CASE WHEN json_valid(interest_flags) AND json_type(interest_flags) = 'ARRAY'
                THEN list_transform(list_filter(json_extract(interest_flags, '$[*]'), lambda x: json_type(x) = 'VARCHAR'),
                                    lambda x: json_extract_string(x, '$'))
                ELSE [] END AS flags
    FROM stored_listings))
SELECT flag, count(*) AS listings, count(DISTINCT source_name) AS sources FROM f GROUP BY flag
"""

_AS_OF = "(SELECT CAST(max(CAST(last_seen_at AS TIMESTAMP)) AS DATE) FROM stored_listings)"
_START_DATE = "TRY_CAST(substr(start_datetime, 1, 10) AS DATE)"
_VALID_START = "regexp_matches(substr(start_datetime, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')"

FILTER_HORIZON = f"""
SELECT id, {_START_DATE} AS start_date, title FROM stored_listings
WHERE {_VALID_START} AND {_START_DATE} BETWEEN {_AS_OF} AND make_date(year({_AS_OF}) + 1, 12, 31)
"""

UPCOMING_OPEN_LISTINGS = f"""
SELECT id, {_START_DATE} AS start_date, start_datetime, title, location, access_type, price_text
FROM stored_listings
WHERE {_VALID_START} AND {_START_DATE} >= {_AS_OF} AND {_START_DATE} < {_AS_OF} + 7
  AND (access_type IN ('drop_in', 'public_meeting') OR price_text = 'Free')
  AND coalesce(registration_required, 0) <> 1
"""

VERIFICATION_QUEUE = f"""
SELECT row_number() OVER (ORDER BY start_datetime COLLATE "C", id COLLATE "C") AS position,
       id, start_datetime, title, source_name, reason FROM (
  SELECT *, CASE WHEN access_type = 'class_series' OR joinability = 'verify_mid_session_joinability' THEN 'class_series'
                 WHEN access_type IS NULL OR access_type = 'unknown' THEN 'unknown_access' END AS reason
  FROM stored_listings WHERE {_VALID_START} AND {_START_DATE} >= {_AS_OF})
WHERE reason IS NOT NULL
"""

DAILY_AGENDA_DENSITY = f"""
SELECT {_START_DATE} AS day, access_type, count(*) AS listings FROM stored_listings
WHERE {_VALID_START} AND {_START_DATE} >= {_AS_OF} AND {_START_DATE} < {_AS_OF} + 14
GROUP BY 1, 2
"""

_TYPED_COMMON = """
       CASE WHEN json_valid(interest_flags) AND json_type(interest_flags) = 'ARRAY'
            THEN from_json(interest_flags, '["VARCHAR"]') END AS interest_flags,
       is_spam <> 0 AS is_spam"""

EVOLVE_SCHEMA = f"""
SELECT 'stored' AS origin, id, title, {_TYPED_COMMON},
       price_text, payment_required <> 0 AS payment_required, registration_required <> 0 AS registration_required,
       access_type, joinability,
       CAST(first_seen_at AS TIMESTAMP) AS first_seen_at, CAST(last_seen_at AS TIMESTAMP) AS last_seen_at
FROM stored_listings
UNION ALL
SELECT 'legacy' AS origin, id, title, {_TYPED_COMMON},
       NULL::VARCHAR, NULL::BOOLEAN, NULL::BOOLEAN, NULL::VARCHAR, NULL::VARCHAR,
       CAST(first_seen_at AS TIMESTAMP), CAST(last_seen_at AS TIMESTAMP)
FROM legacy_listings
"""

ORACLE_SQL: dict[str, str] = {
    "assign_listing_ids": ASSIGN_LISTING_IDS,
    "source_registry": SOURCE_REGISTRY,
    "select_sources": SELECT_SOURCES,
    "scan_payloads": SCAN_PAYLOADS,
    "route_payloads": ROUTE_PAYLOADS,
    "evolve_schema": EVOLVE_SCHEMA,
}
