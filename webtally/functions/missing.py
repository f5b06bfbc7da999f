"""Missing-value tokens of CSV session exports.

The per-column expressions are written as Spark SQL expression text: a wide
export needs one expression per column, and text is handed to the JVM in one
call per column, where `IN (...)` becomes a hash-set lookup.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that pandas' CSV reader treats as missing by default; an export
# produced that way uses these tokens for absent values.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


#: Sign, digits with or without a point, exponent.
DECIMAL_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def sql_string(text: str) -> str:
    """A Spark SQL string literal for `text`."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_column(name: str) -> str:
    """A Spark SQL reference to column `name`, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


_TOKENS_SQL = ", ".join(sql_string(t) for t in MISSING_TOKENS)


def missing_test_sql(name: str) -> str:
    """SQL condition: the column's text is NULL or exactly (whole value, same case) a token."""
    c = f"CAST({sql_column(name)} AS STRING)"
    return f"({c} IS NULL OR {c} IN ({_TOKENS_SQL}))"


def is_missing(name: str) -> Column:
    return F.expr(missing_test_sql(name))


def null_if_missing(name: str) -> Column:
    """The column's text, or NULL when it is a missing token."""
    return F.expr(f"CASE WHEN NOT {missing_test_sql(name)} THEN CAST({sql_column(name)} AS STRING) END")


def parse_double_strict(name: str) -> Column:
    """Decimal text to double; missing tokens give NULL and any other text fails the job.

    Tokens are tested before casting, so the cast never sees them (failed
    casts are far slower than a set lookup).
    """
    c = f"CAST({sql_column(name)} AS STRING)"
    failure = f"CAST(raise_error(concat({sql_string(f'unparseable number in column {name}: ')}, {c})) AS DOUBLE)"
    return F.expr(
        f"CASE WHEN NOT {missing_test_sql(name)} THEN "
        f"COALESCE(CASE WHEN TRIM({c}) RLIKE '{DECIMAL_NUMBER}' THEN TRY_CAST({c} AS DOUBLE) END, {failure}) END"
    )
