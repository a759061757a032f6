"""Ratios and predicates on doubles that behave the same with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities, and null for null. Uses a range check to allow predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def relative_change(first: ColumnOrName, last: ColumnOrName) -> Column:
    """Return the change from `first` to `last` as a fraction of `first`, or null if `first` is zero.

    Subtracts before dividing: with `last / first - 1`, rounding error puts a move from 100 to 102 just above 2%.
    """
    first = as_column(first)
    return F.try_divide(as_column(last) - first, first)


def exceeds_threshold(change: ColumnOrName, threshold: Column | float) -> Column:
    """Return true if the absolute change is strictly greater than `threshold`."""
    return F.abs(change) > threshold


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return `dividend / divisor` if the divisor is positive, otherwise 0."""
    return F.when(as_column(divisor) > 0, F.try_divide(dividend, divisor)).otherwise(
        0.0
    )
