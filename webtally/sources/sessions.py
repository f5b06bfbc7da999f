"""Session export schema, typing of raw text columns, and the CSV reader."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.functions.missing import null_if_missing, parse_double_strict, sql_column
from webtally.sources.csv_records import large_file_records

# The 32 columns of the session export in their canonical order, with the type
# each is read as. Identifiers stay text so leading zeros survive.
SESSION_SCHEMA = (
    ("fullVisitorId", "string"), ("channelGrouping", "string"), ("time", "double"),
    ("country", "string"), ("city", "string"), ("totalTransactionRevenue", "double"),
    ("transactions", "double"), ("timeOnSite", "double"), ("pageviews", "double"),
    ("sessionQualityDim", "double"), ("date", "string"), ("visitId", "double"),
    ("type", "string"), ("productRefundAmount", "double"), ("productQuantity", "double"),
    ("productPrice", "double"), ("productRevenue", "double"), ("productSKU", "string"),
    ("v2ProductName", "string"), ("v2ProductCategory", "string"), ("productVariant", "string"),
    ("currencyCode", "string"), ("itemQuantity", "double"), ("itemRevenue", "double"),
    ("transactionRevenue", "double"), ("transactionId", "string"), ("pageTitle", "string"),
    ("searchKeyword", "string"), ("pagePathLevel1", "string"), ("eCommerceAction_type", "string"),
    ("eCommerceAction_step", "double"), ("eCommerceAction_option", "string"),
)
SESSION_COLUMNS = tuple(name for name, _ in SESSION_SCHEMA)
STRING_COLUMNS = tuple(name for name, kind in SESSION_SCHEMA if kind == "string")
DOUBLE_COLUMNS = tuple(name for name, kind in SESSION_SCHEMA if kind == "double")


def type_sessions(raw: DataFrame) -> DataFrame:
    """Typed session table from raw text columns, one output row per input row.

    Missing tokens become NULL in every column; the double columns parse
    decimal text and fail the job on any other text; string columns keep
    their text exactly. Columns absent from the input are skipped and
    unknown columns are passed through after the known ones.
    """
    present = set(raw.columns)
    kinds = dict(SESSION_SCHEMA)
    typed = []
    for name in SESSION_COLUMNS:
        if name not in present:
            continue
        expr = parse_double_strict(name) if kinds[name] == "double" else null_if_missing(name)
        typed.append(expr.alias(name))
    others = [F.col(c) for c in raw.columns if c not in kinds]
    return raw.select(*typed, *others)


def _files_by_header(spark: SparkSession, path: str | list[str], options: dict[str, str]) -> dict[tuple[str, ...], dict[str, int]]:
    """The CSV files under `path` and their bytes, grouped by the column names of their own header."""
    files = {row.path: row.length for row in spark.read.format("binaryFile").load(path).select("path", "length").collect()}
    with ThreadPoolExecutor(16) as pool:  # each header takes one small job that reads the file's first line
        headers = pool.map(lambda file: tuple(spark.read.options(**options).csv(file).columns), files)
        groups: dict[tuple[str, ...], dict[str, int]] = {}
        for file, header in zip(files, headers, strict=True):
            groups.setdefault(header, {})[file] = files[file]
    groups.pop((), None)  # files without any text
    return groups


def read_sessions_csv(spark: SparkSession, path: str | list[str], multi_line: bool = True, split_bytes: int = 128 << 20) -> DataFrame:
    """Typed session table from headed CSV files (a file, folder, or list of them), matched by header name.

    Files may order their columns differently or lack some: those with one header are read together, and
    the groups are united by name, with NULL where a group lacks a column. Quotes are escaped by doubling;
    values keep leading and trailing spaces. With `multi_line` (the default) quoted values may hold newlines;
    files of more than `split_bytes` are then split at the ends of records.
    """
    options = {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "inferSchema": "false",
    }
    exports = []
    for header, files in _files_by_header(spark, path, options).items():
        schema = ", ".join(f"{sql_column(name)} string" for name in header)
        large = [file for file, size in files.items() if multi_line and size > split_bytes]
        records = large_file_records(spark, large, split_bytes) if large else None
        if whole := [file for file in files if records is None or file not in large]:
            raw = spark.read.options(**options).option("enforceSchema", "false").schema(schema).csv(whole)
            exports.append(type_sessions(raw))
        if records is not None:
            raw = spark.read.options(**options | {"header": "false", "lineSep": "\n"}).schema(schema).csv(records)
            exports.append(type_sessions(raw))
    if not exports:
        raise ValueError(f"no CSV export with a header under {path}")
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)
    return merged.select(*[c for c in SESSION_COLUMNS if c in merged.columns], *[c for c in merged.columns if c not in SESSION_COLUMNS])
