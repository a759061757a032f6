"""Evaluate momentum signals by forward returns, backtested profit and agreement with another detector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LONG_AVERAGE_TICKS, MOMENTUM_SECONDS, MOMENTUM_THRESHOLD
from tickloom.functions.cents import overflow_term, whole_cents
from tickloom.functions.numbers import exceeds_threshold, relative_change
from tickloom.operators.averages import relative_deviation, moving_averages
from tickloom.operators.momentum import filter_signals
from tickloom.operators.series import Series, running_max, running_sum
from tickloom.operators.windows import (
    first_tick,
    last_tick,
    summarize_windows,
    window_change,
    window_edges,
    with_neighbours,
)
from tickloom.sources.storage import checkpoint_dataframe


def compute_forward_returns(
    ticks: DataFrame,
    horizons: Sequence[int],
    seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Compute the return from each signal's end price to the last price within each horizon (in seconds)."""
    if any(horizon < 1 or horizon % seconds for horizon in horizons):
        raise ValueError(
            f"horizons must be whole multiples of the {seconds}-second window"
        )
    windows = with_neighbours(
        window_edges(ticks, seconds),
        seconds,
        lambda neighbours: {
            f"after_{h}": neighbours.last_in(F.col("last.price"), 1, h // seconds)
            for h in horizons
        },
    )
    horizon_prices = [
        F.struct(
            F.lit(h).alias("horizon_seconds"), F.col(f"after_{h}").alias("later_price")
        )
        for h in horizons
    ]
    forward_return = relative_change("end_price", "later_price")
    return (
        filter_signals(windows, threshold)
        .select("*", F.inline(F.array(*horizon_prices)))
        .select(
            "symbol",
            "window_start",
            "horizon_seconds",
            "price_change_pct",
            "end_price",
            "later_price",
            forward_return.alias("forward_return"),
            (F.signum(forward_return) == F.signum("price_change_pct")).alias(
                "continued"
            ),
        )
    )


def compute_profit_curves(
    ticks: DataFrame,
    seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Backtest holding one unit in each signal's direction over the next window.

    Profit, cumulative profit and drawdown are exact 64-bit integer cents, or null if not computable in that type.
    """
    gain = F.when(
        overflow_term("last.price") == overflow_term("first.price"),
        whole_cents("last.price") - whole_cents("first.price"),
    )
    windows = with_neighbours(
        window_edges(ticks, seconds).withColumn("gain", gain),
        seconds,
        lambda neighbours: {
            "held_from": neighbours.at(F.col("window_start"), 1),
            "held_gain": neighbours.at(F.col("gain"), 1),
        },
    )
    side = F.when(F.col("price_change_pct") > 0, 1).otherwise(-1)
    positions = (
        filter_signals(windows, threshold)
        .filter(F.col("held_from").isNotNull())
        .select(
            "symbol",
            F.col("held_from").alias("window_start"),
            side.alias("side"),
            (side * F.col("held_gain")).alias("profit"),
        )
    )
    total_profit = F.when(~F.col("unknown"), F.col("total"))
    metrics = {
        "profit_cents": F.col("profit"),
        "total_cents": total_profit,
        "drawdown_cents": F.greatest("peak", F.lit(0)) - total_profit,
    }
    return (
        Series.of(checkpoint_dataframe(positions), ["symbol"], ["window_start"])
        .running(
            total=running_sum("profit"), unknown=running_max(F.col("profit").isNull())
        )
        .running(peak=running_max("total"))
        .result()
        .withColumns({name: cents.try_cast("long") for name, cents in metrics.items()})
        .select("symbol", "window_start", "side", *metrics)
    )


def compute_detector_agreement(
    ticks: DataFrame,
    seconds: int = MOMENTUM_SECONDS,
    sma_size: int = LONG_AVERAGE_TICKS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Count windows per symbol by whether momentum fired and whether any tick deviated from its moving average."""
    has_deviation = F.bool_or(exceeds_threshold(relative_deviation(), threshold)).alias(
        "strayed"
    )
    windows = summarize_windows(
        moving_averages(ticks, sma_size),
        seconds,
        first_tick(),
        last_tick(),
        has_deviation,
    )
    momentum_fired = exceeds_threshold(window_change(), threshold).eqNullSafe(True)
    average_fired = F.col("strayed").eqNullSafe(True)
    return windows.groupBy("symbol").agg(
        F.count_if(momentum_fired & average_fired).alias("both_fired"),
        F.count_if(momentum_fired & ~average_fired).alias("momentum_only"),
        F.count_if(~momentum_fired & average_fired).alias("average_only"),
        F.count_if(~momentum_fired & ~average_fired).alias("neither_fired"),
    )
