"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row for `body`. Inlined in a lambda, it would be recomputed or copied per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
