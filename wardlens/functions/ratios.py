"""Ratios of counts with exact half-up rounding. Floating-point division would round 201 / 200 to 1.00."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullif


def scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return `scale * numerator / denominator` rounded to the nearest integer, or null if the denominator is 0."""
    dividend = numerator.cast("decimal(28,0)")
    divisor = nullif(denominator, lit(0)).cast("decimal(28,0)")
    return call_function("div", dividend * (2 * scale) + divisor, divisor * 2)


def ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two non-negative integers, rounding to `decimals` places."""
    return scaled_ratio(numerator, denominator, 10**decimals) / 10**decimals


def percentage(part: Column, total: Column, decimals: int = 1) -> Column:
    """Return `part` as a percentage of `total`, rounded to `decimals` places."""
    return scaled_ratio(part, total, 100 * 10**decimals) / 10**decimals
