"""Where jobs write their results and streaming checkpoints.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`,
else under the session's SQL warehouse folder. Both are shared by all executors
of a cluster; nothing lands in one machine's temporary folder, and no session
setting is changed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder: `spark.checkpoint.dir`, else `spark.sql.warehouse.dir`."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job` under the work root."""
    return f"{work_root(spark)}/webtally/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, order=None, bounded_rows: int | None = None) -> DataFrame:
    """Write `df` as Parquet at a new path and return the table read back.

    Reading files back does not keep row order, so a listing order is
    re-applied to the read-back table when `order` (sort columns) is given:
    a global sort, or, for a result known to hold at most `bounded_rows`
    rows (a top-k answer), a sort inside one partition.
    """
    df.write.mode("errorifexists").parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    if not order:
        return written
    if bounded_rows is not None:
        return written.coalesce(1).sortWithinPartitions(*order)
    return written.orderBy(*order)
