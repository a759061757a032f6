"""Column helpers shared by the expression builders."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. The result is exact over the full 64-bit range."""
    return F.call_function("div", dividend, F.lit(divisor))


def all_not_null(*names: str) -> Column:
    """Return true if all the named columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in names))
