"""SQL (DuckDB dialect) stating the results of the crawl steps that need no HTML parsing.

Views: `crawl_plan`, `responses`, `prior_catalog`, `skip_ledgers`.
"""

CRAWL_FRONTIER_SQL = """
SELECT base_url, level, CAST(page AS INTEGER) AS page,
       base_url || '/encyclopedia?type=ips&risk=' || CAST(level AS VARCHAR) || '&page=' || CAST(page AS VARCHAR) AS url,
       CAST((page - 1) // 10 AS INTEGER) AS batch
FROM (SELECT DISTINCT base_url, level, max_page FROM crawl_plan WHERE max_page >= 1) p,
     range(1, p.max_page + 1) r(page)"""

PENDING_PAGES_SQL = f"""
WITH frontier AS ({CRAWL_FRONTIER_SQL})
SELECT f.* FROM frontier f
WHERE NOT EXISTS (SELECT 1 FROM prior_catalog c WHERE c.base_url = f.base_url AND c.level = f.level)"""

LATEST_RESPONSES_SQL = """
SELECT url, fetched_at, status, html FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY url ORDER BY fetched_at DESC) AS rn FROM responses)
WHERE rn = 1"""

RESPONSE_OUTCOMES_SQL = f"""
SELECT url, status,
  CASE WHEN status IS NULL OR status NOT BETWEEN 200 AND 299 THEN 'fetch_error'
       WHEN contains(COALESCE(html, ''), 'Access Denied') OR contains(COALESCE(html, ''), 'Robot or Virus Scan')
       THEN 'blocked' ELSE 'ok' END AS outcome
FROM ({LATEST_RESPONSES_SQL})"""

SKIP_LEDGER_ROWS_SQL = """
SELECT DISTINCT l.base_url, CAST(k.key AS INTEGER) AS level, CAST(p.value AS INTEGER) AS page
FROM skip_ledgers l,
     json_each(CASE WHEN json_valid(l.ledger_json) AND json_type(l.ledger_json) = 'OBJECT'
                    THEN l.ledger_json END) k,
     json_each(k.value) p"""

CATALOG_CSV_ROUNDTRIP_SQL = "SELECT base_url, level, title, link FROM prior_catalog"
