"""Revenue arithmetic, refund flag and display formatting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact decimal used for threshold tests: money and session measures are
# whole numbers or short decimal text, which this type holds without error.
EXACT = "decimal(38,6)"


def exact_sum(column: str) -> Column:
    """Sum as a decimal, so that totals of any size are exact and do not depend on the order of rows."""
    c = F.col(column)
    return F.sum(F.when(c == 0.0, F.lit(0).cast(EXACT)).otherwise(c.cast(EXACT)))


def as_doubles(exact: DataFrame) -> DataFrame:
    """Exact sums shown as doubles; rankings and flags are decided before."""
    return exact.select(*[F.col(c).cast("double").alias(c) if kind.startswith("decimal") else c for c, kind in exact.dtypes])


def net_revenue(revenue: Column, refund: Column) -> Column:
    return revenue - refund


def refund_flag(revenue: Column, refund: Column, ratio: str = "0.1") -> Column:
    """'FLAGGED' when refund > ratio x revenue, compared in exact decimals, else 'OK'.

    Exactly the ratio is 'OK', zero against zero is 'OK' and any refund
    against zero revenue is 'FLAGGED'.
    """
    exceeds = refund.cast(EXACT) > revenue.cast(EXACT) * F.lit(ratio).cast("decimal(10,6)")
    return F.when(exceeds, F.lit("FLAGGED")).otherwise(F.lit("OK"))


def format_amount(x: Column) -> Column:
    """Thousands separators and no decimals, halves to even: 1234567.5 -> '1,234,568'."""
    return F.format_number(x, 0)


def format_percent(x: Column) -> Column:
    """A percentage shown with two decimals and thousands separators, halves to even."""
    return F.format_number(x, 2)


def percentage(part: Column, total: Column) -> Column:
    """part / total x 100, or 0 when the total is 0."""
    return F.coalesce(F.try_divide(part.cast("double"), total.cast("double")) * 100.0, F.lit(0.0))
