"""Access to the input tables kept as Parquet under one folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `{source_dir}/{name}.parquet`."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
