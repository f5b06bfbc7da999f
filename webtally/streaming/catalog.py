"""Keep the crawl catalog and skip list current while fetch results stream in.

Each arriving attempt is classified and parsed in its micro-batch and
appended, compact, to an attempts table through the exactly-once Parquet
sink. The catalog and skipped pages are then derived from the latest attempt
per URL in that table, so arrival order, batching and retries do not change
the result, and a restart resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from webtally.functions.urls import is_listing_url
from webtally.plans import catalog as C
from webtally.streaming.common import run_until_caught_up


def start_attempts(response_stream: DataFrame, checkpoint: str, attempts_path: str,
                   processing_time: str | None = None) -> StreamingQuery:
    """Start appending every arriving fetch attempt, parsed and compact, to `attempts_path`.

    Without `processing_time` the query consumes the input present now and stops.
    """
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        C.parse_attempts(response_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(attempts_path)
    )


def collect_attempts(response_stream: DataFrame, checkpoint: str, attempts_path: str) -> None:
    """Append the attempts present now to `attempts_path` and wait until they are committed."""
    run_until_caught_up(start_attempts(response_stream, checkpoint, attempts_path))


def current_run(spark: SparkSession, plan: DataFrame, attempts_path: str) -> C.CrawlRun:
    """The catalog build over the attempts received so far."""
    return C.CrawlRun(plan, C.latest_attempts(spark.read.parquet(attempts_path)))


def streaming_catalog(spark: SparkSession, plan: DataFrame, response_stream: DataFrame,
                      checkpoint: str, attempts_path: str) -> DataFrame:
    collect_attempts(response_stream, checkpoint, attempts_path)
    return current_run(spark, plan, attempts_path).catalog


def streaming_skips(spark: SparkSession, plan: DataFrame, response_stream: DataFrame,
                    checkpoint: str, attempts_path: str) -> DataFrame:
    """Skipped listing pages as of the input consumed; only listing pages are parsed."""
    collect_attempts(response_stream.where(is_listing_url(response_stream["url"])), checkpoint, attempts_path)
    return current_run(spark, plan, attempts_path).skips
