"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    audits,
    averages,
    evaluation,
    learning,
    live_detectors,
    live_feeds,
    messages,
    momentum,
    offsets,
    performance,
    prices,
    stores,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    momentum,
    averages,
    prices,
    evaluation,
    learning,
    stores,
    messages,
    audits,
    offsets,
    performance,
    live_detectors,
    live_feeds,
)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a plan's DuckDB reference query, or None for estimates, models and measurements."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
