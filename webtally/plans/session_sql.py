"""SQL (DuckDB dialect) stating what the session jobs return.

Each constant is a complete query over the raw export registered as the view
`web_sessions`; tests run it in DuckDB and compare with the Spark job. The
typing and cleaning steps are spelled out once as common table expressions.
"""

from webtally.functions.missing import MISSING_TOKENS
from webtally.operators.cleaning import COUNTRY_REPLACEMENTS, PRODUCT_REPLACEMENTS, ZERO_FILL_COLUMNS
from webtally.sources.sessions import SESSION_SCHEMA


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_quote(t) for t in MISSING_TOKENS)


def _typed_column(name: str, kind: str) -> str:
    text = f'CASE WHEN "{name}" IN ({_TOKENS}) THEN NULL ELSE "{name}" END'
    return f'CAST({text} AS DOUBLE) AS "{name}"' if kind == "double" else f'{text} AS "{name}"'


def _replace(name: str, mapping: dict) -> str:
    whens = " ".join(f"WHEN {_quote(k)} THEN {_quote(v)}" for k, v in mapping.items())
    return f'CASE "{name}" {whens} ELSE "{name}" END AS "{name}"'


def _clean_column(name: str, kind: str) -> str:
    if name in ZERO_FILL_COLUMNS:
        return f'COALESCE("{name}", 0) AS "{name}"'
    if name == "country":
        return _replace(name, COUNTRY_REPLACEMENTS)
    if name == "v2ProductName":
        return _replace(name, PRODUCT_REPLACEMENTS)
    return f'"{name}"'


TYPED_CTE = "typed AS (SELECT " + ", ".join(_typed_column(n, k) for n, k in SESSION_SCHEMA) + " FROM web_sessions)"
CLEAN_CTE = (
    TYPED_CTE
    + ", clean AS (SELECT "
    + ", ".join(_clean_column(n, k) for n, k in SESSION_SCHEMA)
    + " FROM typed WHERE productPrice IS DISTINCT FROM 0)"
)

SESSIONS_TYPED_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"
SESSIONS_CLEAN_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

_LITERAL_TYPED = (
    TYPED_CTE.replace("typed AS (", "typed0 AS (")
    + ", typed AS (SELECT "
    + ", ".join(
        f"""COALESCE("{n}", 'nan') AS "{n}\"""" if k == "string" else f'"{n}"' for n, k in SESSION_SCHEMA
    )
    + " FROM typed0)"
)
SESSIONS_CLEAN_LITERAL_SQL = "WITH " + CLEAN_CTE.replace(TYPED_CTE, _LITERAL_TYPED) + " SELECT * FROM clean"

SESSIONS_IMPUTED_SQL = f"""WITH {CLEAN_CTE},
means AS (SELECT AVG(NULLIF(timeOnSite, 0)) AS mt, AVG(NULLIF(pageviews, 0)) AS mv,
                 AVG(NULLIF(sessionQualityDim, 0)) AS mq FROM clean)
SELECT clean.* REPLACE (
  CASE WHEN timeOnSite = 0 THEN mt ELSE timeOnSite END AS timeOnSite,
  CASE WHEN pageviews = 0 THEN mv ELSE pageviews END AS pageviews,
  CASE WHEN sessionQualityDim = 0 THEN mq ELSE sessionQualityDim END AS sessionQualityDim)
FROM clean, means"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {CLEAN_CTE}
SELECT country, SUM(totalTransactionRevenue) AS total_revenue FROM clean GROUP BY country"""

REVENUE_BY_CHANNEL_COUNTRY_SQL = f"""WITH {CLEAN_CTE}
SELECT channelGrouping, country, SUM(totalTransactionRevenue) AS total_revenue
FROM clean GROUP BY channelGrouping, country"""

TOP_COUNTRY_SQL = f"""WITH {CLEAN_CTE}
SELECT country, SUM(totalTransactionRevenue) AS total_revenue FROM clean GROUP BY country
ORDER BY total_revenue DESC, country ASC NULLS LAST LIMIT 1"""

TOP_CHANNELS_IN_TOP_COUNTRY_SQL = f"""WITH {CLEAN_CTE},
top AS (SELECT country, SUM(totalTransactionRevenue) AS r FROM clean GROUP BY country
        ORDER BY r DESC, country ASC NULLS LAST LIMIT 1),
pairs AS (SELECT channelGrouping, country, SUM(totalTransactionRevenue) AS r FROM clean
          WHERE country = (SELECT country FROM top) GROUP BY channelGrouping, country
          ORDER BY r DESC, channelGrouping ASC NULLS LAST LIMIT 5)
SELECT channelGrouping, country, format('{{:,.0f}}', r) AS total_revenue FROM pairs"""

TOP_CHANNELS_PER_COUNTRY_SQL = f"""WITH {CLEAN_CTE},
pairs AS (SELECT channelGrouping, country, SUM(totalTransactionRevenue) AS total_revenue
          FROM clean GROUP BY channelGrouping, country),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY country
             ORDER BY total_revenue DESC, channelGrouping ASC NULLS LAST) AS INTEGER) AS rank FROM pairs)
SELECT country, rank, channelGrouping, total_revenue FROM ranked WHERE rank <= 5"""

DAILY_CHANNEL_REVENUE_SQL = f"""WITH {CLEAN_CTE}
SELECT date, channelGrouping, SUM(totalTransactionRevenue) AS total_revenue, COUNT(*) AS rows
FROM clean GROUP BY date, channelGrouping"""

# Per-visitor parts of the imputed means, exact: sums of non-zero values as
# decimals, their counts, and the zero counts; N and S over all rows.
_VISITOR_PARTS = f"""{CLEAN_CTE},
parts AS (SELECT fullVisitorId,
  SUM(CAST(NULLIF(timeOnSite, 0) AS DECIMAL(38,6))) AS ta, COUNT(NULLIF(timeOnSite, 0)) AS tn,
  COUNT(*) FILTER (WHERE timeOnSite = 0) AS tz,
  SUM(CAST(NULLIF(pageviews, 0) AS DECIMAL(38,6))) AS va, COUNT(NULLIF(pageviews, 0)) AS vn,
  COUNT(*) FILTER (WHERE pageviews = 0) AS vz,
  SUM(CAST(NULLIF(sessionQualityDim, 0) AS DECIMAL(38,6))) AS qa, COUNT(NULLIF(sessionQualityDim, 0)) AS qn,
  COUNT(*) FILTER (WHERE sessionQualityDim = 0) AS qz
  FROM clean GROUP BY fullVisitorId),
totals AS (SELECT SUM(ta) AS ts, SUM(tn) AS tc, SUM(va) AS vs, SUM(vn) AS vc, SUM(qa) AS qs, SUM(qn) AS qc FROM parts),
avgs AS (SELECT fullVisitorId, ta, tn, va, vn,
  CASE WHEN tc > 0 AND tn + tz > 0 THEN CAST(COALESCE(ta, 0) * tc + tz * ts AS DOUBLE) / CAST(tc * (tn + tz) AS DOUBLE) END AS avg_time,
  CASE WHEN vc > 0 AND vn + vz > 0 THEN CAST(COALESCE(va, 0) * vc + vz * vs AS DOUBLE) / CAST(vc * (vn + vz) AS DOUBLE) END AS avg_views,
  CASE WHEN qc > 0 AND qn + qz > 0 THEN CAST(COALESCE(qa, 0) * qc + qz * qs AS DOUBLE) / CAST(qc * (qn + qz) AS DOUBLE) END AS avg_quality
  FROM parts, totals)"""

VISITOR_AVERAGES_SQL = f"""WITH {_VISITOR_PARTS}
SELECT fullVisitorId, avg_time, avg_views, avg_quality FROM avgs"""

OVERALL_SESSION_AVERAGES_SQL = f"""WITH {CLEAN_CTE}
SELECT AVG(NULLIF(timeOnSite, 0)) AS mean_time, AVG(NULLIF(pageviews, 0)) AS mean_views FROM clean"""

LINGERING_VISITORS_SQL = f"""WITH {_VISITOR_PARTS}
SELECT fullVisitorId, avg_time, avg_views, avg_quality FROM avgs, totals
WHERE tn > 0 AND vn > 0 AND ta * tc > ts * tn AND va * vc < vs * vn"""

VISITOR_TIME_RANKING_SQL = f"""WITH {_VISITOR_PARTS}
SELECT fullVisitorId, avg_time,
  ROW_NUMBER() OVER (ORDER BY avg_time DESC NULLS LAST, fullVisitorId ASC) AS position FROM avgs"""

_PRODUCT_TOTALS = f"""{CLEAN_CTE},
totals AS (SELECT v2ProductName, SUM(productRevenue) AS total_revenue, SUM(productQuantity) AS total_qty,
                  SUM(productRefundAmount) AS total_refund FROM clean
           WHERE v2ProductName IS NOT NULL GROUP BY v2ProductName),
products AS (SELECT *, total_revenue - total_refund AS net_revenue,
  CASE WHEN CAST(total_refund AS DECIMAL(38,6)) * 10 > CAST(total_revenue AS DECIMAL(38,6))
       THEN 'FLAGGED' ELSE 'OK' END AS refund_flag FROM totals)"""

PRODUCT_TOTALS_SQL = f"WITH {_PRODUCT_TOTALS} SELECT * FROM products"

TOP_PRODUCTS_BY_NET_REVENUE_SQL = f"""WITH {_PRODUCT_TOTALS}
SELECT * FROM products ORDER BY net_revenue DESC, v2ProductName ASC LIMIT 10"""

PRODUCT_CATEGORY_REFUNDS_SQL = f"""WITH {CLEAN_CTE},
totals AS (SELECT v2ProductCategory, SUM(productRevenue) AS total_revenue,
                  SUM(productRefundAmount) AS total_refund FROM clean GROUP BY v2ProductCategory)
SELECT *, total_revenue - total_refund AS net_revenue,
  CASE WHEN CAST(total_refund AS DECIMAL(38,6)) * 10 > CAST(total_revenue AS DECIMAL(38,6))
       THEN 'FLAGGED' ELSE 'OK' END AS refund_flag FROM totals"""

CHANNEL_VISITOR_COUNTS_SQL = f"""WITH {CLEAN_CTE}
SELECT channelGrouping, COUNT(DISTINCT fullVisitorId) AS visitors,
       COUNT(DISTINCT (fullVisitorId, visitId)) AS sessions, COUNT(*) AS rows
FROM clean GROUP BY channelGrouping"""

DISTINCT_COUNTRIES_SQL = f"WITH {CLEAN_CTE} SELECT DISTINCT country FROM clean"
DISTINCT_PRODUCT_NAMES_SQL = f"WITH {CLEAN_CTE} SELECT DISTINCT v2ProductName FROM clean"

_SOURCES = " UNION ALL ".join(
    f"SELECT {_quote(k)} AS country_from, {_quote(v)} AS country_to" for k, v in COUNTRY_REPLACEMENTS.items()
)
COUNTRY_NORMALIZATION_COUNTS_SQL = f"""WITH {TYPED_CTE}, sources AS ({_SOURCES})
SELECT s.country_from, s.country_to, COUNT(*) AS rows
FROM typed t JOIN sources s ON t.country = s.country_from
WHERE t.productPrice IS DISTINCT FROM 0
GROUP BY s.country_from, s.country_to"""

SESSION_MISSING_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{n}' AS column_name, COUNT(*) FILTER (WHERE "{n}" IS NULL OR "{n}" IN ({_TOKENS})) AS missing_rows,
    COUNT(*) AS total_rows FROM web_sessions"""
    for n, _ in SESSION_SCHEMA
)

CURRENCY_CODE_VARIANTS_SQL = f"""WITH {CLEAN_CTE}
SELECT currencyCode, upper(trim(currencyCode)) AS normalized_code, COUNT(*) AS rows,
       SUM(productRevenue) AS product_revenue
FROM clean GROUP BY currencyCode"""
