"""Exact sums, averages and ratios of amounts. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from cardmart.schema import MONEY, MONEY_TOTAL


def money_sum(amount: str) -> Column:
    """Sum amounts and cast to ``MONEY_TOTAL``, so that re-aggregation does not widen the type."""
    return expr(f"CAST(sum({amount}) AS {MONEY_TOTAL})")


def rounded_ratio(
    numerator: str, denominator: str, decimal_type: str = MONEY
) -> Column:
    """Divide and round half away from zero to two places; null unless the denominator is positive.

    Spark's decimal division and ``avg`` keep six decimal places, so rounding their result would
    turn 0.0049999 into 0.01. Integer division in cents avoids this double rounding.
    """
    num, denom = f"({numerator})", f"({denominator})"
    cents = f"(200 * {num} + if({num} < 0, -{denom}, {denom})) div (2 * {denom})"
    return expr(f"CAST(if({denom} > 0, {cents}, NULL) * 0.01 AS {decimal_type})")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles without rounding, returning null when the denominator is zero."""
    return expr(
        f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"
    )
