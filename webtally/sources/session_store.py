"""A store of session exports kept by date, in which a new delivery replaces the dates that it holds.

Every delivery is written beside the earlier ones, by date; nothing is overwritten or removed. A list of
deliveries says which dates each one holds, and readers take every date from its latest delivery. The list is
extended last, in one file, so a load that stops half-way leaves the store as it was. One load may run at a time.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.sources.sessions import SESSION_SCHEMA

DELIVERIES = "number long, delivery string, day string"
#: The date as a folder name that is never empty nor taken for a number.
DAY = "coalesce(concat('d', date), 'missing') AS day"


def create_store(spark: SparkSession, folder: str) -> None:
    """Start an empty store in `folder`, which must be new."""
    spark.createDataFrame([], DELIVERIES).write.mode("errorifexists").parquet(f"{folder}/deliveries")


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(DELIVERIES).parquet(f"{folder}/deliveries")


def load_delivery(typed: DataFrame, folder: str) -> None:
    """Load typed session rows: they replace all stored rows of their dates and leave other dates as they are.

    Rows are spread by date and content, so a date with very many rows is written by several tasks.
    """
    spark, name = typed.sparkSession, f"load-{uuid.uuid4().hex}"
    rows = typed.selectExpr("*", DAY)
    path = f"{folder}/rows/delivery={name}"
    rows.repartitionByRange("day", F.xxhash64(*typed.columns)).write.partitionBy("day").parquet(path)
    last = _deliveries(spark, folder).agg(F.max("number")).first()[0]
    days = spark.read.schema(rows.schema).parquet(path).select("day").distinct()
    listed = days.select(F.lit((last or 0) + 1).cast("long").alias("number"), F.lit(name).alias("delivery"), "day")
    listed.coalesce(1).write.mode("append").parquet(f"{folder}/deliveries")


def stored_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the store, each date from its latest delivery; replaced rows are not read."""
    columns = ", ".join(f"{c} {kind}" for c, kind in SESSION_SCHEMA)
    current = _deliveries(spark, folder).groupBy("day").agg(F.max_by("delivery", "number").alias("delivery"))
    if current.isEmpty():
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(f"{columns}, delivery string, day string").parquet(f"{folder}/rows")
    return rows.join(current, ["delivery", "day"], "left_semi").drop("delivery", "day")
