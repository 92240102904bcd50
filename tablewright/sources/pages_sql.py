"""The page-snapshot scans written as plain SQL over ``page_snapshots``.

They restate what :mod:`tablewright.sources.pages` returns in the simplest
form, as a cross-check.  The dialect is DuckDB's, with the table registered
under its own name.
"""

SCAN_PAGES_SQL = """SELECT snapshot_id, url, fetched_at, html
FROM page_snapshots WHERE http_status = 200 AND html IS NOT NULL"""

LATEST_SNAPSHOTS_SQL = """SELECT url, snapshot_id, fetched_at, n_snapshots FROM (
  SELECT url, snapshot_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS n_snapshots
  FROM page_snapshots WHERE http_status = 200 AND html IS NOT NULL)
WHERE rn = 1"""

FETCH_FAILURES_SQL = """WITH f AS (
  SELECT *, (http_status IS DISTINCT FROM 200 OR html IS NULL) AS failed FROM page_snapshots),
counts AS (
  SELECT url, count(*) FILTER (WHERE failed) AS n_failures, count(*) AS n_fetches
  FROM f GROUP BY url HAVING count(*) FILTER (WHERE failed) > 0),
last_failure AS (
  SELECT url, fetched_at AS last_failure_at, http_status AS last_status FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
    FROM f WHERE failed)
  WHERE rn = 1)
SELECT url, n_failures, n_fetches, last_failure_at, last_status FROM counts JOIN last_failure USING (url)"""

LATE_SNAPSHOTS_SQL = """SELECT s.snapshot_id, s.url, s.fetched_at, s.ingested_at,
       (SELECT max(o.fetched_at) FROM page_snapshots o
        WHERE o.url = s.url AND o.ingested_at < s.ingested_at) AS newest_before
FROM page_snapshots s
WHERE EXISTS (SELECT 1 FROM page_snapshots o
              WHERE o.url = s.url AND o.fetched_at > s.fetched_at AND o.ingested_at < s.ingested_at)"""

PAGE_SQL = {
    "scan_pages": SCAN_PAGES_SQL,
    "latest_snapshots": LATEST_SNAPSHOTS_SQL,
    "fetch_failures": FETCH_FAILURES_SQL,
    "late_snapshots": LATE_SNAPSHOTS_SQL,
}
