"""Top-k and global ranking without funnelling rows into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webtally.sources.workspace import run_folder, write_parquet


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in `order`; planned as a per-partition top-k plus a small merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Up to k rows per group with a consecutive 1-based rank; Spark plans a group limit."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_position(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Consecutive 1-based positions over the whole table in `order`.

    Rows are range-partitioned on the sort key once, sorted, numbered inside
    each range, and written. Positions are these numbers plus the row counts of
    the ranges before, both taken from the written table, so they always agree.
    The counts have one row per range and are broadcast. Ties must be fully
    broken by `order` for the positions to be deterministic.
    """
    numbered = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_id", F.monotonically_increasing_id())
    written = write_parquet(numbered, run_folder(df.sparkSession, "global_position"))
    # The id holds the number of the range above its lowest 33 bits, and the row's number in it below.
    local = written.withColumn("_range", F.shiftright("_id", 33))
    counts = local.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    number = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(position_col, F.col("_offset") + number + 1)
        .drop("_range", "_id", "_offset")
    )


def quantile_scores(df: DataFrame, columns: Sequence[str], groups: int) -> dict[str, Column]:
    """Per column, an expression that scores its values from 1 (lowest) to `groups`.

    The score is 1 plus the whole part of groups x lower / n, with n rows of which `lower` have a strictly
    lower value; NULL is the lowest value. Equal values get equal scores. Distinct values are counted and
    range-partitioned, so no task sees them all. Only the lowest value of each score reaches the Spark driver.
    `df` is read several times and should be a written table.
    """
    n, scores = df.count(), {}
    for column in columns:
        counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        ranges = counts.repartitionByRange(F.col("value").asc_nulls_first()).withColumn("range", F.spark_partition_id())
        written = write_parquet(ranges, run_folder(df.sparkSession, "value_counts"))
        sizes = written.groupBy("range").agg(F.sum("n").alias("size"))
        # One row per range.
        before = sizes.select("range", (F.sum("size").over(Window.orderBy("range")) - F.col("size")).alias("before"))
        within = F.sum("n").over(Window.partitionBy("range").orderBy(F.col("value").asc_nulls_first())) - F.col("n")
        lower = written.withColumn("within", within).join(F.broadcast(before), "range")
        score = F.floor(groups * (F.col("before") + F.col("within")) / n).cast("int") + 1
        bounds = lower.groupBy(score.alias("score")).agg(F.min("value").alias("value")).where("score > 1").collect()
        expression = F.lit(1)
        for bound in sorted(bounds, key=lambda b: b["score"]):
            expression = F.when(F.col(column) >= F.lit(bound["value"]), bound["score"]).otherwise(expression)
        scores[column] = expression
    return scores
