"""Comparing fractions exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from webtally.functions.money import EXACT

#: Digits found by each step of the division, and steps after the whole part. Two different fractions
#: with bigint denominators and six decimals in their numerators differ within these digits.
DIGITS, STEPS = 12, 4


def fraction_order(numerator: Column, denominator: Column) -> Column:
    """A sort key for numerator / denominator (a bigint): equal for equal fractions only, and in their order.

    Long division gives the whole part and then `DIGITS` decimal digits a step, each exact. The key is a
    struct of these parts; it is NULL for a denominator of zero or below.
    """
    divisor = denominator.cast("decimal(19,0)")
    rest, parts = numerator.cast(EXACT), []
    for step in range(STEPS + 1):
        left = rest % divisor
        whole = (rest - left) / divisor
        parts.append((whole if step == 0 else whole.cast("bigint")).alias(f"d{step}"))
        rest = left * F.lit(10**DIGITS).cast("decimal(13,0)")
    return F.when(denominator > 0, F.struct(*parts))
