"""Tick helpers. A tick has `symbol`, `price`, `event_ts` and `seq`, the arrival order used as a tiebreaker."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import defaults
from tickloom.functions.cents import nearest_cent
from tickloom.functions.columns import all_not_null
from tickloom.functions.numbers import finite_or_null, is_finite

EVENT_ORDER = ("event_ts", "seq")
# Deduplication key: rows that match on all of these columns are the same tick.
TICK_IDENTITY = ("symbol", "event_ts", "price", "volume")


def is_usable(value_column: str = "price") -> Column:
    """Check that a row has a symbol, an event time and a finite `value_column`. The result is never null."""
    return all_not_null("symbol", "event_ts", value_column) & is_finite(value_column)


def usable(ticks: DataFrame) -> DataFrame:
    """Filter to ticks that are valid for price calculations. Every price operator applies this first."""
    return ticks.filter(is_usable())


def core_columns(ticks: DataFrame) -> list[str]:
    """Return the tick columns to include in detector output, with the timestamp text if it was decoded."""
    return [
        name
        for name in ("seq", "symbol", "event_ts", "ts_text", "price")
        if name in ticks.columns
    ]


def as_ticks(
    df: DataFrame,
    key_column: str,
    time_column: str,
    value_column: str,
    order: Sequence[str],
) -> DataFrame:
    """Map a keyed time series to the tick schema. `order` breaks timestamp ties; windows break the rest by value."""
    return df.select(
        (F.col(order[0]) if len(order) == 1 else F.struct(*order)).alias("seq"),
        F.col(key_column).alias("symbol"),
        F.col(time_column).alias("event_ts"),
        F.col(value_column).cast("double").alias("price"),
    )


def with_quotes(prices: DataFrame, spread: float = defaults.QUOTE_SPREAD) -> DataFrame:
    """Add `bid` and `ask`, offset from each finite `price` by the fraction `spread` and rounded to the nearest cent."""
    price = finite_or_null("price")
    unrounded = prices.withColumns(
        {"bid": price * (1 - spread), "ask": price * (1 + spread)}
    )
    return unrounded.withColumns(
        {"bid": nearest_cent("bid"), "ask": nearest_cent("ask")}
    )
