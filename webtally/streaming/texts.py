"""Classify texts as they arrive, once per submission id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from webtally.plans.texts import label_texts
from webtally.streaming.common import current_rows, run_until_caught_up, start_changelog


def start_text_classes(sentence_stream: DataFrame, checkpoint: str, changelog: str,
                       processing_time: str | None = None) -> StreamingQuery:
    """Label each arriving submission and keep one label per sentence_id.

    Labels are computed row by row, then grouped by id: repeated deliveries
    of an id are combined before the shuffle (partial aggregation), so even
    an id delivered very many times moves once per task. The state is the
    small (id, label, error) row per id; there is no watermark, because a
    late id must still be labelled once (use the RocksDB state store for
    large id sets).
    """
    per_id = label_texts(sentence_stream).groupBy("sentence_id").agg(
        F.first("label").alias("label"), F.first("error").alias("error")
    )
    return start_changelog(per_id, changelog, checkpoint, processing_time)


def text_classes(spark: SparkSession, sentence_stream: DataFrame, checkpoint: str, changelog: str) -> DataFrame:
    """One row per sentence_id seen so far: its hash class, or the missing-text error."""
    run_until_caught_up(start_text_classes(sentence_stream, checkpoint, changelog))
    return current_rows(spark, changelog, ["sentence_id"])
