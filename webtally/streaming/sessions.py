"""Running session revenue reports over the export read as a stream.

Typing and cleaning act row by row, so they apply to each micro-batch as is.
The per-group sums are the query's state, kept in the checkpoint, and each
micro-batch appends the groups it changed to a changelog (see `common`).

`start_*` functions start a query and return it (pass `processing_time` to
keep it running); the plain functions run until the input present now is
consumed and return the current report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from webtally.operators.cleaning import clean_sessions
from webtally.plans import sessions as S
from webtally.sources.sessions import type_sessions
from webtally.streaming.common import current_rows, run_until_caught_up, start_changelog

def _revenue_by_country(raw_stream: DataFrame) -> DataFrame:
    return S.revenue_by_country(clean_sessions(type_sessions(raw_stream)))


def _product_sums(raw_stream: DataFrame) -> DataFrame:
    return S.product_sums(clean_sessions(type_sessions(raw_stream)))


def start_country_revenue(raw_stream: DataFrame, checkpoint: str, changelog: str,
                          processing_time: str | None = None) -> StreamingQuery:
    return start_changelog(_revenue_by_country(raw_stream), changelog, checkpoint, processing_time)


def country_revenue(spark: SparkSession, raw_stream: DataFrame, checkpoint: str, changelog: str) -> DataFrame:
    """Running total transaction revenue per cleaned country, as of the input consumed."""
    run_until_caught_up(start_country_revenue(raw_stream, checkpoint, changelog))
    return current_rows(spark, changelog, ["country"])


def start_top_products(raw_stream: DataFrame, checkpoint: str, changelog: str,
                       processing_time: str | None = None) -> StreamingQuery:
    return start_changelog(_product_sums(raw_stream), changelog, checkpoint, processing_time)


def top_products(spark: SparkSession, raw_stream: DataFrame, checkpoint: str, changelog: str,
                 k: int = 10) -> DataFrame:
    """Top-k products by net revenue over the input consumed; per-product sums are the state."""
    run_until_caught_up(start_top_products(raw_stream, checkpoint, changelog))
    return S.top_products_of(current_rows(spark, changelog, ["v2ProductName"]), k)
