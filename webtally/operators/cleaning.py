"""Session cleaning: zero fills, the zero-price filter, spelling normalization, imputation.

All steps act row by row (imputation adds one global mean per column), so
they run as narrow projections and filters next to the Parquet scan.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtally.sources.sessions import STRING_COLUMNS

# Measures whose missing values mean "nothing happened" and become 0.
ZERO_FILL_COLUMNS = (
    "totalTransactionRevenue", "transactions", "timeOnSite", "pageviews",
    "sessionQualityDim", "productRefundAmount", "productQuantity", "itemQuantity",
    "itemRevenue", "productRevenue", "transactionRevenue",
)

# Whole-value country replacements (case-sensitive, exact code points).
COUNTRY_REPLACEMENTS = {
    "(not set)": "Unknown",
    "U.S. Virgin Islands": "United States",
    "Aruba": "United States",
    "Macedonia (FYROM)": "North Macedonia",
    "Bosnia & Herzegovina": "Bosnia and Herzegovina",
    "Curaçao": "Netherlands",
}

# Two spellings of one product name, merged into the plain form.
PRODUCT_REPLACEMENTS = {
    "7&quot; Dog Frisbee": "7 Dog Frisbee",
    '7" Dog Frisbee': "7 Dog Frisbee",
}

# Columns whose zeros mean "not measured" and are replaced by the non-zero mean.
IMPUTED_COLUMNS = ("timeOnSite", "pageviews", "sessionQualityDim")


def fill_zero(df: DataFrame, columns: Iterable[str] = ZERO_FILL_COLUMNS) -> DataFrame:
    """NULL (and NaN) become 0 in the given columns that exist."""
    subset = [c for c in columns if c in df.columns]
    return df.fillna(0.0, subset=subset) if subset else df


def fill_text(df: DataFrame, value: str | dict[str, str] = "nan", columns: Iterable[str] = STRING_COLUMNS) -> DataFrame:
    """NULL becomes `value` in the given text columns that exist.

    A dict gives each column its own default; columns that it does not name keep their NULLs.
    """
    if isinstance(value, dict):
        present = {c: text for c, text in value.items() if c in df.columns}
        return df.fillna(present) if present else df
    subset = [c for c in columns if c in df.columns]
    return df.fillna(value, subset=subset) if subset else df


def drop_zero_price(df: DataFrame, column: str = "productPrice") -> DataFrame:
    """Drop rows priced exactly 0; rows with no price or a negative price stay."""
    return df.where(~F.col(column).eqNullSafe(F.lit(0.0)))


def replace_values(c: Column, mapping: Mapping[str, str]) -> Column:
    """Whole-value replacement; values not in the mapping (and NULL) pass unchanged."""
    out = c
    for source, target in mapping.items():
        out = F.when(c == F.lit(source), F.lit(target)).otherwise(out)
    return out


def normalize_countries(df: DataFrame, mapping: Mapping[str, str] = COUNTRY_REPLACEMENTS) -> DataFrame:
    return df.withColumn("country", replace_values(F.col("country"), mapping))


def normalize_products(df: DataFrame, mapping: Mapping[str, str] = PRODUCT_REPLACEMENTS) -> DataFrame:
    return df.withColumn("v2ProductName", replace_values(F.col("v2ProductName"), mapping))


def clean_sessions(typed: DataFrame) -> DataFrame:
    """Zero-fill measures, drop zero-price rows, normalize country and product spellings.

    Same columns out; repeated rows kept. Cleaning twice equals cleaning once.
    """
    return (
        typed.transform(fill_zero)
        .transform(drop_zero_price)
        .transform(normalize_countries)
        .transform(normalize_products)
    )


def clean_sessions_literal(typed: DataFrame) -> DataFrame:
    """Cleaning that first turns missing text into the string 'nan', as older reports did."""
    return clean_sessions(fill_text(typed, "nan"))


def nonzero_mean(df: DataFrame, column: str) -> Column:
    """Scalar subquery: mean of the column's non-zero values over all rows (NULL if none)."""
    return df.agg(F.avg(F.nullif(F.col(column), F.lit(0.0)))).scalar()


def impute_zero_with_mean(df: DataFrame, columns: Iterable[str] = IMPUTED_COLUMNS) -> DataFrame:
    """Replace 0 with the column's non-zero mean; an all-zero column's zeros become NULL.

    The means are scalar subqueries over the same rows, which Catalyst merges
    into one aggregate; no cross join and no collect.
    """
    out = df
    for c in columns:
        mean = nonzero_mean(df, c)
        out = out.withColumn(c, F.when(F.col(c) == 0.0, mean).otherwise(F.col(c)))
    return out


def slice_columns(df: DataFrame, start: int, stop: int, n: int = 5, order_by=None) -> DataFrame:
    """Positional column range [start, stop) of n rows, for a first look at an export.

    Without `order_by` the rows are the first ones read; with it (sort
    columns), the first n in that order.
    """
    rows = df.orderBy(*order_by) if order_by else df
    return rows.select(*df.columns[start:stop]).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a column once (NULL included), compared by exact code points."""
    return df.select(column).distinct()


def replacement_counts(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Rows per source value of a replacement mapping, before it is applied."""
    pairs = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return (
        df.where(F.col(column).isin(list(mapping)))
        .groupBy(F.col(column).alias(f"{column}_from"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            f"{column}_from",
            F.element_at(pairs, F.col(f"{column}_from")).alias(f"{column}_to"),
            "rows",
        )
    )


def drop_unnamed_products(df: DataFrame, column: str = "v2ProductName") -> DataFrame:
    """Keep rows whose product name is present."""
    return df.where(F.col(column).isNotNull())
