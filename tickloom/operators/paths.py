"""Price paths built from per-step returns (`seq`, `symbol`, `event_ts`, `step_return`) and start prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.operators.rules import Record, StepRule, carry_forward
from tickloom.operators.series import (
    Series,
    running_count,
    running_max,
    running_product,
)
from tickloom.operators.skew import join_lookup
from tickloom.operators.ticks import EVENT_ORDER, is_usable


def filter_usable_steps(returns: DataFrame) -> DataFrame:
    return returns.filter(is_usable("step_return"))


def compounded_prices(returns: DataFrame, start_prices: DataFrame) -> DataFrame:
    """Compute each step's `step_no` and unrounded `price`. Symbols without a finite start price are dropped."""
    factor = 1 + F.col("step_return")
    cumulative_growth = Series.of(
        filter_usable_steps(returns), ["symbol"], EVENT_ORDER
    ).running(
        step_no=running_count(),
        growth=running_product(factor),
        wiped_out=running_max(factor == 0),
    )
    # Handle zero explicitly: if growth has overflowed to infinity, multiplying it by zero would give NaN.
    is_zero_price = F.col("wiped_out") | (F.col("start_price") == 0)
    price = F.when(is_zero_price, 0.0).otherwise(F.col("start_price") * F.col("growth"))
    with_start_price = join_lookup(
        cumulative_growth.result(), _filter_finite_prices(start_prices), "symbol"
    )
    return with_start_price.select(
        "seq", "symbol", "event_ts", "step_no", price.alias("price")
    )


def compound_to_cents(price: float, step: Record) -> float:
    """Apply one step's return and round to whole cents, so a change of less than half a cent is lost."""
    return round(price * (1 + step["step_return"]), 2)


def apply_price_steps(
    returns: DataFrame, start_prices: DataFrame, step: StepRule = compound_to_cents
) -> DataFrame:
    """Compute each step's `price` as `step(prev_price, record)`, starting from the symbol's start price."""
    steps = join_lookup(
        filter_usable_steps(returns), _filter_finite_prices(start_prices), "symbol"
    )
    prices = carry_forward(
        steps,
        ["symbol"],
        EVENT_ORDER,
        step,
        F.col("start_price"),
        "price",
        returns.columns,
    )
    return prices.select("seq", "symbol", "event_ts", "price")


def _filter_finite_prices(start_prices: DataFrame) -> DataFrame:
    return start_prices.filter(is_finite("start_price")).select("symbol", "start_price")
