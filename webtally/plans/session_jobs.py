"""Session jobs over a folder of input tables: read the export, clean it, answer.

Each job takes a SparkSession and the folder holding `web_sessions.parquet`
(the raw export, every column text) and returns a DataFrame. Jobs whose
result is a deliverable write it under the work root and return it read back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators.batches import union_batches
from webtally.operators.cleaning import clean_sessions, clean_sessions_literal, fill_text, impute_zero_with_mean, slice_columns
from webtally.plans import baskets, purchases, spelling, visits
from webtally.plans import sessions as S
from webtally.sources.sessions import SESSION_SCHEMA, read_sessions_csv, type_sessions
from webtally.sources.tables import read_table
from webtally.sources.workspace import run_folder, write_parquet

SESSIONS_TABLE = "web_sessions"


def raw_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, SESSIONS_TABLE)


def typed_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_sessions(raw_sessions(spark, source_dir))


def cleaned_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_sessions(typed_sessions(spark, source_dir))


def sessions_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw export typed: missing tokens to NULL, numeric text to double, text kept exactly."""
    return typed_sessions(spark, source_dir)


def sessions_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned session table, written as Parquet and returned read back."""
    clean = clean_sessions(type_sessions(raw_sessions(spark, source_dir)))
    return write_parquet(clean, run_folder(spark, "sessions_clean"))


def sessions_clean_literal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaning in which missing text becomes the string 'nan' first."""
    return clean_sessions_literal(typed_sessions(spark, source_dir))


def sessions_imputed(spark: SparkSession, source_dir: str) -> DataFrame:
    return impute_zero_with_mean(cleaned_sessions(spark, source_dir))


#: What missing text of merged exports becomes; other columns keep it missing.
TEXT_DEFAULTS = {"channelGrouping": "(Other)", "country": "Unknown", "productVariant": "(not set)"}


def merged_session_exports(spark: SparkSession, path: str | list[str], defaults: dict[str, str] = TEXT_DEFAULTS) -> DataFrame:
    """All session columns of CSV exports whose files order their columns differently or lack some.

    A column that a file lacks is NULL for its rows. Then missing text takes its column's default, if `defaults` has one.
    """
    merged = read_sessions_csv(spark, path)
    columns = [F.col(c) if c in merged.columns else F.lit(None).cast(kind).alias(c) for c, kind in SESSION_SCHEMA]
    return fill_text(merged.select(*columns), defaults)


def session_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.session_missing_profile(raw_sessions(spark, source_dir))


def session_column_preview(spark: SparkSession, source_dir: str, start: int = 0, stop: int = 10) -> DataFrame:
    return slice_columns(raw_sessions(spark, source_dir), start, stop, 5)


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.distinct_countries(cleaned_sessions(spark, source_dir))


def distinct_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.distinct_product_names(cleaned_sessions(spark, source_dir))


def country_normalization_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.country_normalization_counts(typed_sessions(spark, source_dir))


def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.revenue_by_country(cleaned_sessions(spark, source_dir))


def revenue_by_channel_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.revenue_by_channel_country(cleaned_sessions(spark, source_dir))


def top_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_country(cleaned_sessions(spark, source_dir))


def top_channels_in_top_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five channels of the top country, written as a result table."""
    result = S.top_channels_in_top_country(cleaned_sessions(spark, source_dir), keep_amount=True)
    order = [F.col("amount").desc(), F.col("channelGrouping").asc_nulls_last()]
    written = write_parquet(result, run_folder(spark, "top_channels_in_top_country"), order, bounded_rows=5)
    return written.drop("amount")


def top_channels_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.top_channels_per_country(cleaned_sessions(spark, source_dir))


def daily_channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.daily_channel_revenue(cleaned_sessions(spark, source_dir))


def visitor_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.visitor_averages(cleaned_sessions(spark, source_dir))


def overall_session_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.overall_session_averages(cleaned_sessions(spark, source_dir))


def lingering_visitors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-stay, few-page visitors, written as a result table (sorted by avg_time)."""
    result = S.lingering_visitor_rows(cleaned_sessions(spark, source_dir))
    return write_parquet(result, run_folder(spark, "lingering_visitors"), S.lingering_order())


def visitor_time_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.visitor_time_ranking(cleaned_sessions(spark, source_dir))


def product_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.product_totals(cleaned_sessions(spark, source_dir))


def top_products_by_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten products by net revenue with refund flags, written as a result table."""
    result = S.top_products_by_net_revenue(cleaned_sessions(spark, source_dir))
    order = [F.col("net_revenue").desc(), F.col("v2ProductName").asc_nulls_last()]
    return write_parquet(result, run_folder(spark, "top_products_by_net_revenue"), order, bounded_rows=10)


def product_category_refunds(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.product_category_refunds(cleaned_sessions(spark, source_dir))


def channel_visitor_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.channel_visitor_counts(cleaned_sessions(spark, source_dir))


def currency_code_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.currency_code_variants(cleaned_sessions(spark, source_dir))


def approx_visitors_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.approx_visitors_per_country(cleaned_sessions(spark, source_dir))


def approx_time_on_site_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return S.approx_time_on_site_quantiles(cleaned_sessions(spark, source_dir))


def session_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per session, with its first channel, country and page and its totals."""
    return visits.session_rollup(cleaned_sessions(spark, source_dir))


def last_touch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and revenue by the channel that last brought the visitor in; sessions are written once."""
    sessions = write_parquet(session_rollup(spark, source_dir), run_folder(spark, "sessions"))
    return visits.last_touch_revenue(sessions)


def visitor_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.visitor_funnel(cleaned_sessions(spark, source_dir))


def visitor_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.visitor_retention(cleaned_sessions(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.products_bought_together(cleaned_sessions(spark, source_dir))


def spelling_replacements(spark: SparkSession, source_dir: str) -> DataFrame:
    return spelling.spelling_replacements(cleaned_sessions(spark, source_dir))


#: First and last day of the export's main period.
MAIN_PERIOD = ("20250101", "20251231")


def late_session_share(spark: SparkSession, source_dir: str, period: tuple[str, str] = MAIN_PERIOD) -> DataFrame:
    """Sessions on each date outside the main period, as a share of all sessions."""
    return visits.late_session_share(typed_sessions(spark, source_dir), *period)


def page_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return visits.page_flow(cleaned_sessions(spark, source_dir))


def revenue_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.revenue_by_currency(cleaned_sessions(spark, source_dir))


def order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.order_reconciliation(typed_sessions(spark, source_dir))


def visitor_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchases.visitor_value_scores(session_rollup(spark, source_dir))


def search_term_results(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = cleaned_sessions(spark, source_dir)
    return purchases.search_term_results(clean, visits.session_rollup(clean))


# An ad-hoc question in SQL over the cleaned table registered as `sessions`:
# per channel, the share of the top country's revenue it brings.
ADHOC_CHANNEL_SHARE_SQL = """
WITH by_country AS (
  SELECT country, SUM(totalTransactionRevenue) AS revenue
  FROM sessions GROUP BY country
), best AS (
  SELECT country FROM by_country
  ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 1
)
SELECT s.channelGrouping,
       SUM(s.totalTransactionRevenue) AS revenue,
       SUM(s.totalTransactionRevenue) / NULLIF(MAX(b.revenue), 0) AS share
FROM sessions s
JOIN best USING (country)
JOIN by_country b USING (country)
GROUP BY s.channelGrouping
"""


def session_sql_adhoc(spark: SparkSession, source_dir: str, query: str = ADHOC_CHANNEL_SHARE_SQL) -> DataFrame:
    """Run a caller's SQL over the cleaned session table registered as `sessions`."""
    return S.run_sql(spark, query, sessions=cleaned_sessions(spark, source_dir))


def session_case_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole session analysis: read, clean, and answer the three questions.

    Writes each answer as its own table and returns all answer rows in one
    long table: the question and the answer row as JSON.
    """
    clean = cleaned_sessions(spark, source_dir)
    answers = {
        "top_channels_in_top_country": S.top_channels_in_top_country(clean),
        "lingering_visitors": S.lingering_visitors(clean),
        "top_products_by_net_revenue": S.top_products_by_net_revenue(clean),
    }
    base = run_folder(spark, "session_case_run")
    parts = []
    for question, df in answers.items():
        written = write_parquet(df, f"{base}/{question}")
        parts.append(
            written.select(
                F.lit(question).alias("question"),
                F.to_json(F.struct(*written.columns)).alias("answer"),
            )
        )
    return union_batches(*parts)
