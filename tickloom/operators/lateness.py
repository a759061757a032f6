"""Measure the impact of late and out-of-order ticks on momentum detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import MOMENTUM_SECONDS, MOMENTUM_THRESHOLD
from tickloom.functions.numbers import relative_change
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    add_seconds,
)
from tickloom.operators.series import Series, running_max
from tickloom.operators.ticks import usable
from tickloom.operators.windows import (
    first_tick,
    last_tick,
    summarize_windows,
    window_change,
)


def window_end(seconds: int) -> Column:
    """Return the end timestamp of the tumbling window that contains each tick."""
    return add_seconds(floor_time("event_ts", seconds), seconds)


def estimate_late_drops(
    ticks: DataFrame, delays: Sequence[int], seconds: int = MOMENTUM_SECONDS
) -> DataFrame:
    """Count a stream's worst-case dropped ticks and affected windows for each watermark delay in seconds.

    The worst case is a watermark that advances after every tick, trailing the maximum event time by the delay.
    """
    if min(delays) < 0:
        raise ValueError("a delay cannot be negative")
    arrivals = usable(ticks).select("seq", "symbol", "event_ts")
    arrivals_with_max_ts = (
        Series.of(arrivals, [], ["seq"]).running(front=running_max("event_ts")).result()
    )
    event_lag_us = micros_between("event_ts", "front")
    window_lag_us = micros_between("window_end", "front")
    counts = [F.count("*").alias("ticks")]
    delay_metrics = []

    def sum_or_zero(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    for delay in delays:
        counts.append(
            F.count_if(event_lag_us > delay * MICROS_PER_SECOND).alias(
                f"behind_{delay}"
            )
        )
        counts.append(
            F.count_if(window_lag_us >= delay * MICROS_PER_SECOND).alias(
                f"dropped_{delay}"
            )
        )
        delay_metrics.append(
            F.struct(
                F.lit(delay).alias("delay_seconds"),
                sum_or_zero("ticks").alias("tick_count"),
                sum_or_zero(f"behind_{delay}").alias("behind"),
                sum_or_zero(f"dropped_{delay}").alias("dropped"),
                F.count_if(F.col(f"dropped_{delay}") > 0).alias("windows_hit"),
            )
        )
    # Ticks that no delay would drop share a null grouping key, so only windows with late ticks are shuffled.
    late_window_keys = [
        F.when(window_lag_us >= 0, F.col(name)) for name in ("window_end", "symbol")
    ]
    return (
        arrivals_with_max_ts.withColumn("window_end", window_end(seconds))
        .groupBy(*late_window_keys)
        .agg(*counts)
        .agg(F.array(*delay_metrics).alias("losses"))
        .select(F.inline("losses"))
    )


def find_order_dependent_windows(
    ticks: DataFrame,
    seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Return windows whose signal direction (up, down or none) differs between event-time and arrival order."""

    def classify_change(column: str) -> Column:
        return (
            F.when(F.col(column) > threshold, "up")
            .when(F.col(column) < -threshold, "down")
            .otherwise("none")
        )

    arrival_change = relative_change(
        F.min_by("price", "seq"), F.max_by("price", "seq")
    ).alias("arrival_change")
    return (
        summarize_windows(ticks, seconds, first_tick(), last_tick(), arrival_change)
        .select(
            "symbol",
            "window_start",
            window_change().alias("event_change"),
            "arrival_change",
        )
        .withColumns(
            {
                "event_verdict": classify_change("event_change"),
                "arrival_verdict": classify_change("arrival_change"),
            }
        )
        .filter(F.col("event_verdict") != F.col("arrival_verdict"))
    )
