"""Exact decimal sums and floating-point ratios of monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

AMOUNT_TYPE = "decimal(28,2)"
WIDE_AMOUNT_TYPE = "decimal(38,2)"


def total(price: Column | str = "price") -> Column:
    """Sum the non-null prices, returning null if there are none."""
    return F.sum(price).cast(AMOUNT_TYPE)


def sum_or_zero(price: Column | str = "price") -> Column:
    """Sum the non-null prices, returning zero if there are none."""
    return zero_if_null(total(price))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with zero."""
    return coalesce(amount, lit(0).cast(AMOUNT_TYPE))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null where the denominator is zero."""
    numerator_col, denominator_col = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(numerator_col.cast("double"), denominator_col.cast("double"))


def mean_price(price: str = "price") -> Column:
    """Compute the mean price as a double, avoiding the six-decimal limit of ``avg`` on decimals."""
    return safe_divide(F.sum(price), count(price))
