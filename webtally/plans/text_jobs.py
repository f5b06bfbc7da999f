"""Text classification jobs over a folder holding `sentences.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from webtally.plans import texts as X
from webtally.sources.tables import read_table
from webtally.sources.workspace import run_folder, write_parquet


def _sentences(spark, source_dir):
    return read_table(spark, source_dir, "sentences")


def text_hash_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every submission and write the labels table; one bad row never stops the rest."""
    return write_parquet(X.text_hash_classes(_sentences(spark, source_dir)), run_folder(spark, "text_hash_classes"))


def text_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.text_class_counts(_sentences(spark, source_dir))
