"""Multi-resolution OHLCV bars computed in a single pass over the ticks, and daily profiles."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import MOMENTUM_SECONDS, MOMENTUM_THRESHOLD
from tickloom.functions.numbers import exceeds_threshold, relative_change
from tickloom.functions.times import floor_time, add_seconds, utc_date
from tickloom.operators.series import Series, previous_non_null, running_max
from tickloom.operators.ticks import EVENT_ORDER, usable
from tickloom.operators.windows import (
    first_tick,
    last_tick,
    summarize_windows,
    tick_count,
    window_change,
)


def _roll_up(
    windows: DataFrame, lengths: Sequence[int], *aggregates: Column
) -> DataFrame:
    """Roll base windows up to each of `lengths`, which must be multiples of the base window length."""
    return (
        windows.withColumn("seconds", F.explode(F.lit(sorted(set(lengths)))))
        .groupBy(
            floor_time("window_start", F.col("seconds")).alias("window_start"),
            "symbol",
            "seconds",
        )
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggregates)
    )


def compute_edges_by_length(ticks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return the `first` and `last` tick per window for each length, with the length in the `seconds` column."""
    return _roll_up(
        summarize_windows(ticks, math.gcd(*lengths), first_tick(), last_tick()), lengths
    )


def build_bars(ticks: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Build OHLCV bars for each length in seconds. Non-positive volumes are ignored."""
    positive_volume = F.when(F.col("volume") > 0, F.col("volume"))
    base_windows = summarize_windows(
        ticks,
        math.gcd(*lengths),
        first_tick(),
        last_tick(),
        tick_count(),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum(positive_volume).alias("volume"),
        F.sum(F.col("price") * positive_volume).alias("turnover"),
    )
    rolled_up = _roll_up(
        base_windows,
        lengths,
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        *(F.sum(name).alias(name) for name in ("tick_count", "volume", "turnover")),
    )
    return rolled_up.select(
        F.col("seconds").alias("bar_seconds"),
        "symbol",
        F.col("window_start").alias("bar_start"),
        F.col("first.price").alias("open_price"),
        "high_price",
        "low_price",
        F.col("last.price").alias("close_price"),
        "tick_count",
        F.coalesce("volume", F.lit(0)).alias("total_volume"),
        F.try_divide("turnover", "volume").alias("vwap"),
    )


def edges_from_bars(bars: DataFrame, bar_seconds: int, seconds: int) -> DataFrame:
    """Derive the `first` and `last` price of each window of `seconds` from stored bars of `bar_seconds`."""
    if seconds < 1 or seconds % bar_seconds:
        raise ValueError(
            f"windows of {seconds} seconds cannot be made of bars of {bar_seconds} seconds"
        )
    return (
        bars.filter(F.col("bar_seconds") == bar_seconds)
        .groupBy(floor_time("bar_start", seconds).alias("window_start"), "symbol")
        .agg(
            F.struct(F.min_by("open_price", "bar_start").alias("price")).alias("first"),
            F.struct(F.max_by("close_price", "bar_start").alias("price")).alias("last"),
        )
        .withColumn("window_end", add_seconds("window_start", seconds))
    )


def build_daily_profiles(
    ticks: DataFrame,
    seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Summarize positive prices per symbol and UTC day: range, signal count, realized volatility and max drawdown."""
    daily_keys = ["symbol", "event_date"]
    positive_ticks = (
        usable(ticks)
        .filter(F.col("price") > 0)
        .withColumn("event_date", utc_date("event_ts"))
    )
    price_series = Series.of(positive_ticks, daily_keys, EVENT_ORDER).running(
        before=previous_non_null("price"), peak=running_max("price")
    )
    tick_return = relative_change("before", "price")
    windows = (
        price_series.result()
        .groupBy(floor_time("event_ts", seconds).alias("window_start"), *daily_keys)
        .agg(
            first_tick(),
            last_tick(),
            tick_count(),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
            F.sum(tick_return * tick_return).alias("squared_steps"),
            F.max((F.col("peak") - F.col("price")) / F.col("peak")).alias("drawdown"),
        )
    )
    return windows.groupBy(*daily_keys).agg(
        F.sum("tick_count").alias("tick_count"),
        F.min("low_price").alias("low_price"),
        F.max("high_price").alias("high_price"),
        F.count_if(exceeds_threshold(window_change(), threshold)).alias("signals"),
        F.sqrt(F.coalesce(F.sum("squared_steps"), F.lit(0.0))).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )
