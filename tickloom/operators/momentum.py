"""Momentum signals (price changes that exceed a threshold) and reports derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import MOMENTUM_SECONDS, MOMENTUM_THRESHOLD
from tickloom.functions.numbers import exceeds_threshold, relative_change
from tickloom.functions.times import HOUR, MICROS_PER_SECOND, floor_time, period_number
from tickloom.operators.series import Series, previous_non_null, running_count
from tickloom.operators.ticks import usable
from tickloom.operators.windows import (
    first_tick,
    last_tick,
    summarize_windows,
    window_change,
)
from tickloom.sources.storage import checkpoint_dataframe

SIGNAL_COLUMNS = (
    "symbol",
    "window_start",
    "window_end",
    "start_price",
    "end_price",
    "price_change_pct",
)


def filter_signals(
    windows: DataFrame, threshold: Column | float = MOMENTUM_THRESHOLD
) -> DataFrame:
    """Keep windows whose relative price change from the `first` to the `last` tick exceeds `threshold`."""
    return windows.withColumns(
        {
            "start_price": F.col("first.price"),
            "end_price": F.col("last.price"),
            "price_change_pct": window_change(),
        }
    ).filter(exceeds_threshold("price_change_pct", threshold))


def signals(
    ticks: DataFrame,
    window_seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Return windows in which a symbol's price rose or fell by more than the fraction `threshold`.

    Only the first and last prices are compared, and a window that opens at zero produces no signal.
    """
    windows = summarize_windows(
        ticks, window_seconds, first_tick(), last_tick(), slide_seconds=slide_seconds
    )
    return filter_signals(windows, threshold).select(*SIGNAL_COLUMNS)


def rolling_signals(
    ticks: DataFrame,
    lookback_seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Return ticks that moved more than `threshold` from their symbol's first tick in the inclusive lookback window.

    Each tick gets a marker row `lookback_seconds` earlier. In reverse time order, the last price before the marker
    is that tick's base price. This needs one sort, whereas a range frame would rescan the window for every tick.
    """
    negated_ts = -F.unix_micros("event_ts")
    is_marker = F.col("is_marker")
    timeline = (
        usable(ticks)
        .select(
            "seq",
            "symbol",
            "event_ts",
            "price",
            F.explode(F.lit([False, True])).alias("is_marker"),
        )
        .withColumns(
            {
                "_time": F.when(
                    is_marker, negated_ts + lookback_seconds * MICROS_PER_SECOND
                ).otherwise(negated_ts),
                "_seq": F.bitwise_not("seq"),
            }
        )
    )
    with_base_price = Series.of(
        timeline, ["symbol"], ["_time", "is_marker", "_seq"]
    ).running(base_price=previous_non_null(F.when(~is_marker, F.col("price"))))
    change = relative_change("base_price", "price")
    return (
        with_base_price.result()
        .filter(is_marker & exceeds_threshold(change, threshold))
        .select(
            "seq",
            "symbol",
            "event_ts",
            "base_price",
            "price",
            change.alias("price_change_pct"),
        )
    )


def detect_reverted_spikes(
    ticks: DataFrame,
    window_seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Return windows in which the price moved more than `threshold` and then reverted, with their peak tick.

    The peak is the window's earliest high or earliest low, so it is found without a second pass over the ticks.
    """

    def build_sort_key(rank: Column, prefix: str = "") -> Column:
        return F.struct(
            rank.alias("rank"), f"{prefix}event_ts", f"{prefix}seq", f"{prefix}price"
        )

    def build_deviation_key(tick_col: str) -> Column:
        return build_sort_key(
            -F.abs(relative_change("first.price", f"{tick_col}.price")), f"{tick_col}."
        )

    high = F.min(build_sort_key(-F.col("price"))).alias("high")
    low = F.min(build_sort_key(F.col("price"))).alias("low")
    peak_move = relative_change("first.price", "peak.price")
    return (
        summarize_windows(ticks, window_seconds, first_tick(), last_tick(), high, low)
        .withColumn(
            "peak", F.least(build_deviation_key("high"), build_deviation_key("low"))
        )
        .filter(
            exceeds_threshold(peak_move, threshold)
            & ~exceeds_threshold(window_change(), threshold)
        )
        .select(
            "symbol",
            "window_start",
            F.col("first.price").alias("start_price"),
            F.col("last.price").alias("end_price"),
            F.col("peak.seq").alias("peak_seq"),
            F.col("peak.price").alias("peak_price"),
            peak_move.alias("peak_move"),
        )
    )


def find_streaks(
    signals: DataFrame, window_seconds: int = MOMENTUM_SECONDS, min_signals: int = 2
) -> DataFrame:
    """Group each symbol's same-direction signals in consecutive windows into streaks.

    Uses gaps and islands: the window number minus the rank per symbol and direction is constant within a streak.
    """
    direction = F.when(F.col("price_change_pct") > 0, "up").otherwise("down")
    with_direction = checkpoint_dataframe(signals.withColumn("direction", direction))
    ranked = Series.of(
        with_direction, ["symbol", "direction"], ["window_start"]
    ).running(rank=running_count())
    return (
        ranked.result()
        .groupBy(
            "symbol",
            "direction",
            (period_number("window_start", window_seconds) - F.col("rank")).alias(
                "streak"
            ),
        )
        .agg(
            F.min("window_start").alias("streak_start"),
            F.max("window_end").alias("streak_end"),
            F.count("*").alias("signals"),
            F.min_by("start_price", "window_start").alias("start_price"),
            F.max_by("end_price", "window_start").alias("end_price"),
        )
        .filter(F.col("signals") >= min_signals)
        .select(
            "symbol",
            "streak_start",
            "streak_end",
            "direction",
            "signals",
            "start_price",
            "end_price",
        )
    )


def rank_hourly_leaders(signals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` symbols per UTC hour by strongest signal, using the earliest if a symbol's signals tie."""
    sort_key = F.struct(
        (-F.abs("price_change_pct")).alias("weakness"),
        "window_start",
        "price_change_pct",
    )
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy("best.weakness", "symbol")
    )
    return (
        signals.groupBy(floor_time("window_start", HOUR).alias("hour_start"), "symbol")
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("signals"))
        .withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .select(
            "hour_start",
            "place",
            "symbol",
            "best.window_start",
            "best.price_change_pct",
            "signals",
        )
    )


def count_signals(
    windows: DataFrame, window_lengths: Sequence[int], thresholds_bp: Sequence[int]
) -> DataFrame:
    """Count the rises, falls and symbols with signals for every window length and threshold in basis points.

    `windows` must hold the `first` and `last` ticks for all `window_lengths`, with the length in column `seconds`.
    """
    changes = windows.select("seconds", "symbol", window_change().alias("change"))
    # Add a placeholder row with a null symbol per window length, so that lengths without ticks are still reported.
    one_row = windows.sparkSession.range(1, numPartitions=1)
    placeholders = one_row.select(
        F.explode(F.lit(list(window_lengths))).alias("seconds")
    )
    symbol_aggs = [F.count("symbol").alias("windows")]
    threshold_aggs = []
    for threshold_bp in thresholds_bp:
        rises_col = f"rises_{threshold_bp}"
        falls_col = f"falls_{threshold_bp}"
        symbol_aggs.append(
            F.count_if(F.col("change") > threshold_bp / 10_000).alias(rises_col)
        )
        symbol_aggs.append(
            F.count_if(F.col("change") < -threshold_bp / 10_000).alias(falls_col)
        )
        threshold_aggs.append(
            F.struct(
                F.lit(threshold_bp).alias("threshold_bp"),
                F.sum("windows").alias("window_count"),
                F.sum(rises_col).alias("rises"),
                F.sum(falls_col).alias("falls"),
                F.count_if(F.col(rises_col) + F.col(falls_col) > 0).alias(
                    "symbol_count"
                ),
            )
        )
    return (
        changes.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("seconds", "symbol")
        .agg(*symbol_aggs)
        .groupBy("seconds")
        .agg(F.array(*threshold_aggs).alias("counts"))
        .select(F.col("seconds").alias("window_seconds"), F.inline("counts"))
    )
