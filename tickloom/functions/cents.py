"""Exact arithmetic on cents.

Mean prices often fall on half a cent, where the last bit of a floating-point sum would determine the rounding.
Means are therefore computed with integers, so they don't depend on how rows are partitioned or batched.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, integer_divide

# Below this limit, the double nearest to a whole number of cents also formats as that number.
_EXACT_FORMAT_LIMIT = 1e13
# At or above this limit, adjacent doubles are more than a cent apart.
_CENT_PRECISION_LIMIT = 2.0**46
# Veltkamp's constant for splitting a double into high and low parts whose products with 100 are exact.
_VELTKAMP_FACTOR = 2.0**27 + 1
# Cents are summed as three limbs in this base, so that totals over billions of rows cannot overflow.
_LIMB_BASE = 10**9
_LIMB_COLUMNS = ("_low_cents", "_middle_cents", "_high_cents")
# Prices at or above this threshold overflow the limbs. They are summed as doubles, scaled down to stay finite.
_OVERFLOW_THRESHOLD = 1e25
_OVERFLOW_SCALE = 2.0**64


def whole_cents(price: ColumnOrName) -> Column:
    """Convert a price to whole cents with decimal HALF_UP rounding. Return 0 for prices handled by `overflow_term`."""
    price = as_column(price)
    in_range_price = F.when(F.abs(price) >= _OVERFLOW_THRESHOLD, 0.0).otherwise(price)
    return (in_range_price.cast("decimal(28,2)") * 100).cast("decimal(28,0)")


def overflow_term(price: ColumnOrName) -> Column:
    """Return the scaled-down price if it is too large to represent in cents, otherwise 0.

    Sum this over exactly the prices being averaged. Subtracting running totals would retain earlier rounding errors.
    """
    price = as_column(price)
    return F.when(
        F.abs(price) >= _OVERFLOW_THRESHOLD, price / _OVERFLOW_SCALE
    ).otherwise(0.0)


def nearest_cent(value: ColumnOrName) -> Column:
    """Round the exact binary value to the nearest cent with ties to even, matching Python's `round(value, 2)`."""
    value = as_column(value)
    scaled = value * 100
    high = value * _VELTKAMP_FACTOR - (value * _VELTKAMP_FACTOR - value)
    scaling_error = (high * 100 - scaled) + (value - high) * 100
    is_apparent_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    corrected = F.when(
        is_apparent_tie, scaled + F.signum(scaling_error) * 0.5
    ).otherwise(scaled)
    return F.when(
        F.abs(value) < _CENT_PRECISION_LIMIT, F.rint(corrected) / 100
    ).otherwise(value)


def cent_terms(price: ColumnOrName) -> dict[str, Column]:
    """Split a price into the integer limb columns to sum and pass to `mean_of_cents`."""
    price = as_column(price)
    scaled = F.rint(price * 100)
    is_whole_cents = (F.abs(price) < _EXACT_FORMAT_LIMIT) & (scaled / 100 == price)

    def extract_limb(cents: Column, index: int) -> Column:
        return integer_divide(
            cents % _LIMB_BASE ** (index + 1) if index < 2 else cents, _LIMB_BASE**index
        )

    return {
        name: F.when(
            is_whole_cents, extract_limb(scaled.cast("long"), index)
        ).otherwise(extract_limb(whole_cents(price), index))
        for index, name in enumerate(_LIMB_COLUMNS)
    }


def mean_of_cents(
    limb_sums: Mapping[str, Column], overflow_sum: Column, count: Column
) -> Column:
    """Compute the mean of `count` prices from their summed `cent_terms` and `overflow_term`, with HALF_UP rounding."""
    low, middle, high = (limb_sums[name] for name in _LIMB_COLUMNS)
    long_total = middle * _LIMB_BASE + low
    decimal_total = (
        high.cast("decimal(20,0)") * _LIMB_BASE + middle
    ) * _LIMB_BASE + low
    long_mean_cents = integer_divide(long_total, count) + integer_divide(
        long_total % count * 2, count
    )
    decimal_mean_cents = (
        decimal_total - decimal_total % count
    ) / count + integer_divide(decimal_total % count * 2, count)
    return (
        F.when(
            overflow_sum != 0,
            overflow_sum / count * _OVERFLOW_SCALE
            + decimal_total.cast("double") / count / 100,
        )
        .when(
            (high == 0) & (F.abs(middle) < 2**53 // _LIMB_BASE), long_mean_cents / 100
        )
        .otherwise((decimal_mean_cents / 100).cast("double"))
    )
