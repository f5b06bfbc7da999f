"""Stream sources, changelog sinks and run helpers shared by the streaming jobs.

Aggregating streams write to a changelog: after each micro-batch the groups
it changed are appended, tagged with the batch id, and the current result is
the latest row per key. Nothing is rewritten or deleted, and a micro-batch
replayed after a failure appends rows identical to the ones it wrote before,
which the read collapses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_ID = "batch_id"


def parquet_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append-only stream of the Parquet files arriving in `folder` (optionally filtered by name)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_changelog(groups: DataFrame, changelog: str, checkpoint: str,
                    processing_time: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode, appending changed groups to `changelog`.

    Without `processing_time` the query consumes the input present now and stops.
    """

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).write.mode("append").parquet(changelog)

    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        groups.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(append_changes)
        .trigger(**trigger)
        .start()
    )


def current_rows(spark: SparkSession, changelog: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key in a changelog table (the running result as of now)."""
    changes = spark.read.parquet(changelog)
    values = [c for c in changes.columns if c not in (*keys, BATCH_ID)]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_ID).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
