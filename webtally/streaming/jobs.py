"""Streaming jobs over a folder of input tables, each table read as an append-only stream.

Checkpoints and outputs go to a new run folder under the work root; the
returned DataFrame is the result once every file present has been consumed.
"""

from pyspark.sql import DataFrame, SparkSession

from webtally.sources.tables import read_table
from webtally.sources.workspace import run_folder
from webtally.streaming import catalog as SC
from webtally.streaming import sessions as SS
from webtally.streaming import texts as ST
from webtally.streaming.common import parquet_stream


def _stream(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Table `table` as a stream, whether it is one file or a folder of files."""
    schema = read_table(spark, source_dir, table).schema
    # A stream takes a plain path for a folder only, but a pattern for both.
    return parquet_stream(spark, f"{source_dir.rstrip('/')}/{{{table}.parquet}}", schema)


def streaming_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_folder(spark, "streaming_country_revenue")
    return SS.country_revenue(spark, _stream(spark, source_dir, "web_sessions"), f"{base}/checkpoint", f"{base}/changes")


def streaming_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_folder(spark, "streaming_top_products")
    return SS.top_products(spark, _stream(spark, source_dir, "web_sessions"), f"{base}/checkpoint", f"{base}/changes")


def streaming_text_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_folder(spark, "streaming_text_classes")
    return ST.text_classes(spark, _stream(spark, source_dir, "sentences"), f"{base}/checkpoint", f"{base}/changes")


def streaming_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_folder(spark, "streaming_catalog")
    return SC.streaming_catalog(
        spark, read_table(spark, source_dir, "crawl_plan"), _stream(spark, source_dir, "responses"),
        f"{base}/checkpoint", f"{base}/attempts",
    )


def streaming_skip_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    base = run_folder(spark, "streaming_skip_ledger")
    return SC.streaming_skips(
        spark, read_table(spark, source_dir, "crawl_plan"), _stream(spark, source_dir, "responses"),
        f"{base}/checkpoint", f"{base}/attempts",
    )
