"""Skip ledgers: one JSON object per site mapping level text to skipped page numbers."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_ROWS_SCHEMA = "base_url string, written_at timestamp, ledger_json string"


def write_ledgers(documents: DataFrame, path: str) -> DataFrame:
    """Write `base_url, ledger_json` rows (stamped with `written_at`) as a new Parquet table."""
    out = documents.select("base_url", F.current_timestamp().alias("written_at"), "ledger_json")
    out.write.mode("errorifexists").parquet(path)
    return out.sparkSession.read.parquet(path)


def write_ledger_files(documents: DataFrame, root: str) -> None:
    """Write each site's ledger as a JSON text file under `root/base_url=<escaped>/`."""
    (
        documents.select("base_url", "ledger_json")
        .repartition("base_url")
        .write.mode("errorifexists")
        .partitionBy("base_url")
        .text(root)
    )


def read_ledgers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_ledger_file(spark: SparkSession, path: str, base_url: str) -> DataFrame:
    """One site's ledger from a JSON file (may span lines) as a `skip_ledgers` row.

    A missing file gives no row, i.e. an empty ledger; malformed text is kept
    as is and yields no pages when the ledger is expanded.
    """
    try:
        text = spark.read.option("wholetext", "true").text(path)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_ROWS_SCHEMA)
    return text.select(
        F.lit(base_url).alias("base_url"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("ledger_json"),
    )
