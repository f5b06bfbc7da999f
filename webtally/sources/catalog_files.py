"""Catalog files: headed `title,link` CSV, one folder per site and level.

Folders are `base_url=<escaped>/level=<n>/`, so readers prune sites and levels
from the path. Catalog folders are written once and never changed: a resumed
crawl writes its new levels under a new root and reads the old root as it is.
Values keep leading and trailing spaces, quotes are escaped by doubling and
quoted values may hold newlines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CATALOG_FILE_SCHEMA = "title string, link string, base_url string, level int"


def write_catalog(catalog: DataFrame, root: str) -> None:
    """Write `base_url, level, title, link` rows as CSV per site and level under a new `root`.

    A level with no rows writes nothing. Rows are range-partitioned on
    (site, level, link): each task writes one or two folders, and a level
    holding a large share of the catalog is split over many tasks.
    """
    (
        catalog.select("title", "link", "base_url", "level")
        .repartitionByRange("base_url", "level", "link")
        .write.options(**CSV_OPTIONS)
        .option("quoteAll", "true")
        .partitionBy("base_url", "level")
        .mode("errorifexists")
        .csv(root)
    )


def read_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every site's and level's catalog under `root`; level and site come from the path.

    'N/A' stays text; an empty title reads back as '' (CSV cannot tell an
    empty quoted value from a missing one, and catalog titles are never NULL).
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("basePath", root)
        .schema(CATALOG_FILE_SCHEMA)
        .csv(root)
    )
    return df.select(
        "base_url", "level", F.coalesce(F.col("title"), F.lit("")).alias("title"), "link"
    )


def read_flat_catalog(spark: SparkSession, path: str, base_url: str,
                      level_pattern: str = r"(\d+)\.csv$") -> DataFrame:
    """Catalog files kept flat, one headed `title,link` CSV per level with the level in the name.

    `path` may be a folder or a glob; the level is the first group of
    `level_pattern` matched against each file's name (by default the digits
    before `.csv`, as in `list3.csv`), and every row gets `base_url`.
    """
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .schema("title string, link string")
        .csv(path)
    )
    level = F.regexp_extract(F.col("_metadata.file_name"), level_pattern, 1).try_cast("int")
    return df.select(
        F.lit(base_url).alias("base_url"), level.alias("level"),
        F.coalesce(F.col("title"), F.lit("")).alias("title"), "link",
    )
