"""Per-symbol moving averages, with one row per tick."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.defaults import AVERAGE_TICKS, LONG_AVERAGE_TICKS, MOMENTUM_THRESHOLD
from tickloom.functions.cents import cent_terms, mean_of_cents, overflow_term
from tickloom.functions.frames import with_column_groups
from tickloom.functions.numbers import exceeds_threshold, relative_change
from tickloom.operators.rules import linear_recurrence
from tickloom.operators.series import BLOCK_COLUMN, Series, previous_non_null
from tickloom.operators.ticks import EVENT_ORDER, core_columns, usable

# Spark recomputes a sliding frame for every row, so long frames are summed from chunks whose size grows by this factor.
_RUN_FACTOR = 32


def _price_series(ticks: DataFrame, order_cols: Sequence[str] = EVENT_ORDER) -> Series:
    columns = dict.fromkeys([*core_columns(ticks), *order_cols])
    return Series.of(usable(ticks).select(*columns), ["symbol"], order_cols)


def with_moving_averages(series: Series, window_sizes: Mapping[str, int]) -> Series:
    """Add a moving average column, rounded to cents, per entry in `window_sizes`. Partial windows use all prices so far.

    Also adds `ticks_seen`, capped at the largest window size. Cents are summed as the difference of two running
    totals, so the cost is nearly independent of the window size. All finite prices are included.
    """
    steps = build_averaging_steps(series.window, window_sizes)

    def add_averages(df: DataFrame, _window: WindowSpec) -> DataFrame:
        return with_column_groups(df, steps).select(
            *df.columns, "ticks_seen", *window_sizes
        )

    return series.looking_back(max(window_sizes.values()) - 1, add_averages)


def build_averaging_steps(
    window: WindowSpec, window_sizes: Mapping[str, int]
) -> list[dict[str, Column]]:
    """Build the column groups that, applied in order, compute the named moving averages."""
    if min(window_sizes.values()) < 1:
        raise ValueError("a moving average needs at least one price")
    max_size = max(window_sizes.values())
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {
        part: F.sum(term).over(running_window)
        for part, term in cent_terms("price").items()
    }
    steps = [
        {
            **totals,
            "ticks_seen": F.least(F.count("*").over(running_window), F.lit(max_size)),
            "_run_1": overflow_term("price"),
        }
    ]
    chunk_size = _RUN_FACTOR
    while chunk_size <= max_size:
        steps.append(
            {
                f"_run_{chunk_size}": _sum_of_runs(
                    window, chunk_size // _RUN_FACTOR, _RUN_FACTOR, 0
                )
            }
        )
        chunk_size *= _RUN_FACTOR
    rolling_sums, means = {}, {}
    for name, window_size in window_sizes.items():
        rolling_sums |= {
            f"_{name}{part}": F.col(part) - F.lag(part, window_size, 0).over(window)
            for part in totals
        }
        rolling_sums[f"_{name}_uncounted"] = _rolling_sum(window, window_size)
        sums = {part: F.col(f"_{name}{part}") for part in totals}
        means[name] = mean_of_cents(
            sums, F.col(f"_{name}_uncounted"), F.least("ticks_seen", F.lit(window_size))
        )
    return [*steps, rolling_sums, means]


def _rolling_sum(window: WindowSpec, window_size: int) -> Column:
    """Sum `_run_1` over the last `window_size` rows by combining a few precomputed chunks of each size."""
    partial_sums, chunk_size = [], 1
    while chunk_size <= window_size:
        if num_chunks := window_size // chunk_size % _RUN_FACTOR:
            partial_sums.append(
                _sum_of_runs(window, chunk_size, num_chunks, window_size % chunk_size)
            )
        chunk_size *= _RUN_FACTOR
    return reduce(add, partial_sums)


def _sum_of_runs(
    window: WindowSpec, chunk_size: int, num_chunks: int, offset: int
) -> Column:
    """Sum `num_chunks` consecutive chunks of `chunk_size` rows, ending `offset` rows before the current row."""
    if chunk_size == 1:
        return F.zeroifnull(
            F.sum("_run_1").over(window.rowsBetween(1 - num_chunks - offset, -offset))
        )
    return reduce(
        add,
        (
            F.lag(f"_run_{chunk_size}", offset + chunk_size * i, 0.0).over(window)
            for i in range(num_chunks)
        ),
    )


def moving_averages(
    ticks: DataFrame,
    window_size: int = AVERAGE_TICKS,
    order_cols: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return every usable tick with `sma`, the mean of its symbol's last `window_size` prices, including its own.

    Each price is rounded to cents, and so is the exact mean. Ties round away from zero.
    """
    return (
        with_moving_averages(_price_series(ticks, order_cols), {"sma": window_size})
        .result()
        .drop("ticks_seen")
    )


def relative_deviation() -> Column:
    """Return the deviation of a tick's price from its `sma`, as a fraction of `sma`."""
    return relative_change("sma", "price")


def detect_deviations(
    ticks: DataFrame,
    window_size: int = LONG_AVERAGE_TICKS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Return the ticks whose relative price deviation from their moving average exceeds `threshold`."""
    return (
        moving_averages(ticks, window_size)
        .withColumn("deviation", relative_deviation())
        .filter(exceeds_threshold("deviation", threshold))
    )


def detect_crossovers(
    ticks: DataFrame,
    fast_size: int = AVERAGE_TICKS,
    slow_size: int = LONG_AVERAGE_TICKS,
) -> DataFrame:
    """Return the ticks where the fast moving average crosses the slow one, once both windows are full."""
    fast_sma = F.col("fast_sma")
    slow_sma = F.col("slow_sma")

    def with_direction(df: DataFrame) -> DataFrame:
        candidates = df.filter(
            (F.col("ticks_seen") == max(fast_size, slow_size)) & (fast_sma != slow_sma)
        )
        return candidates.withColumn(
            "direction", F.when(fast_sma > slow_sma, "up").otherwise("down")
        )

    return (
        with_moving_averages(
            _price_series(ticks), {"fast_sma": fast_size, "slow_sma": slow_size}
        )
        .transform(with_direction)
        .running(earlier_direction=previous_non_null("direction"))
        .result()
        .filter(F.col("direction") != F.col("earlier_direction"))
        .select("seq", "symbol", "event_ts", "direction", "fast_sma", "slow_sma")
    )


def exponential_averages(ticks: DataFrame, span: int = AVERAGE_TICKS) -> DataFrame:
    """Return every usable tick with `ema`, seeded with the first price and using smoothing factor 2 / (span + 1)."""
    if span < 1:
        raise ValueError("the span must be at least one tick")
    alpha = 2 / (span + 1)
    decay = (span - 1) / (span + 1)
    series = _price_series(ticks)
    df = series.rows
    weighted_price = F.col("price") * alpha
    initial_ema = F.col("price")
    if series.is_split:
        df = series.join_blocks(df, _compute_block_initial_ema(series, alpha, decay))
        initial_ema = F.coalesce(F.col("_before") * decay + weighted_price, initial_ema)
    smoothed = linear_recurrence(
        df, series.group, series.order, F.lit(decay), weighted_price, initial_ema, "ema"
    )
    return smoothed.drop(BLOCK_COLUMN, "_before")


def _compute_block_initial_ema(series: Series, alpha: float, decay: float) -> DataFrame:
    """Compute the EMA carried into each block, reducing every block to a single linear recurrence step."""
    blocks = (
        series.heavy_rows_from_end("age")
        .groupBy(*series.group)
        .agg(
            F.pow(F.lit(decay), F.count("*")).alias("kept"),
            F.sum(F.col("price") * alpha * F.pow(F.lit(decay), F.col("age") - 1)).alias(
                "added"
            ),
            F.max_by("price", "age").alias("opening"),
        )
    )
    block_decay = F.col("kept")
    weighted_sum = F.col("added")
    closing_emas = linear_recurrence(
        blocks,
        series.keys,
        [BLOCK_COLUMN],
        block_decay,
        weighted_sum,
        block_decay * F.col("opening") + weighted_sum,
        "ema",
    )
    previous_ema = F.lag("ema").over(
        Window.partitionBy(*series.keys).orderBy(BLOCK_COLUMN)
    )
    return closing_emas.select(*series.group, previous_ema.alias("_before"))
