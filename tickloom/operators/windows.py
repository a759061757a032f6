"""Per-symbol event-time windows over batch data or a watermarked stream.

Windows are epoch-aligned and end-exclusive. A window's first and last tick are the min and max of a struct that
starts with the tick's event time and seq. These aggregates merge in any order, so each task partially aggregates
its ticks before the shuffle, even for skewed symbols.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom import defaults
from tickloom.functions.columns import ColumnOrName
from tickloom.functions.numbers import relative_change
from tickloom.functions.times import DAY, period_number, add_seconds
from tickloom.operators.ticks import core_columns, usable

# Neighbour lookups are partitioned into pages of 2**12 consecutive windows per symbol.
_PAGE_BITS = 12

# Spark's watermark starts in 1970 and would drop all earlier windows. Streams therefore use this column as their
# event time. It is `event_ts` shifted forward by 2,000 years.
CLOCK_COLUMN = "_clock"
CLOCK_LEAD_SECONDS = 730_485 * DAY


def first_tick() -> Column:
    return F.min(F.struct("event_ts", "seq", "price")).alias("first")


def last_tick(*extra_columns: str) -> Column:
    return F.max(F.struct("event_ts", "seq", "price", *extra_columns)).alias("last")


def tick_count() -> Column:
    return F.count("*").alias("tick_count")


def window_change() -> Column:
    """Return the relative price change from a window's `first` tick to its `last`."""
    return relative_change("first.price", "last.price")


def clock_window(seconds: int, slide_seconds: int | None = None) -> Column:
    """Build a time window on the shifted clock column, offset so that it is epoch-aligned in event time."""
    slide = slide_seconds or seconds
    return F.window(
        CLOCK_COLUMN,
        f"{seconds} seconds",
        f"{slide} seconds",
        f"{CLOCK_LEAD_SECONDS % slide} seconds",
    )


def event_time(clock: ColumnOrName) -> Column:
    return add_seconds(clock, -CLOCK_LEAD_SECONDS)


def summarize_windows(
    ticks: DataFrame,
    seconds: int,
    *aggregates: Column,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Aggregate usable ticks into one row per symbol and non-empty window, including the window bounds."""
    if seconds < 1:
        raise ValueError("a window must last at least one second")
    if CLOCK_COLUMN in ticks.columns:
        # A stream must group by the window column itself for the watermark to close it.
        window = clock_window(seconds, slide_seconds)
        get_bound = event_time
        extra_keys = ["window"]
    else:
        window = F.window(
            "event_ts", f"{seconds} seconds", f"{slide_seconds or seconds} seconds"
        )
        get_bound, extra_keys = F.col, []
    start = get_bound("window.start").alias("window_start")
    end = get_bound("window.end").alias("window_end")
    return (
        usable(ticks)
        .withColumn("window", window)
        .groupBy(start, "symbol", end, *extra_keys)
        .agg(*aggregates)
        .drop("window")
    )


def window_edges(
    ticks: DataFrame, seconds: int = defaults.MOMENTUM_SECONDS
) -> DataFrame:
    """Return each window's `first` and `last` tick and its `tick_count`."""
    return summarize_windows(ticks, seconds, first_tick(), last_tick(), tick_count())


def window_averages(
    ticks: DataFrame, seconds: int = defaults.AVERAGE_SECONDS
) -> DataFrame:
    """Return each window's unrounded mean price `sma`, its `tick_count` and the columns of its last tick."""
    tick_columns = [name for name in core_columns(ticks) if name != "symbol"]
    last = last_tick(*({"ts_text"} & set(tick_columns)))
    windows = summarize_windows(
        ticks, seconds, last, tick_count(), F.avg("price").alias("sma")
    )
    return windows.select(
        "symbol",
        "window_start",
        "tick_count",
        *(f"last.{name}" for name in tick_columns),
        "sma",
    )


def window_price_lists(
    ticks: DataFrame, seconds: int = defaults.MOMENTUM_SECONDS
) -> DataFrame:
    """Collect each window's prices in order. The array must fit in a row, so choose `seconds` to suit the tick rate."""
    ordered_prices = F.sort_array(
        F.collect_list(F.struct("event_ts", "seq", "price"))
    ).getField("price")
    return summarize_windows(ticks, seconds, ordered_prices.alias("prices")).select(
        "symbol",
        "window_start",
        F.size("prices").cast("long").alias("tick_count"),
        F.element_at("prices", 1).alias("start_price"),
        F.element_at("prices", -1).alias("end_price"),
        "prices",
    )


class NeighbourLookup:
    """Looks up values in other windows of the same symbol by their offset, in windows, from the current one."""

    def __init__(self, window_spec: WindowSpec):
        self._by_number = window_spec
        self.before = 0
        self.after = 0

    def last_in(self, value: Column, start_offset: int, end_offset: int) -> Column:
        """Return `value` from the latest non-empty window in the offset range, or null if there is none."""
        self.before, self.after = max(self.before, -start_offset), max(
            self.after, end_offset
        )
        return F.last(value).over(
            self._by_number.rangeBetween(start_offset, end_offset)
        )

    def at(self, value: Column, offset: int) -> Column:
        return self.last_in(value, offset, offset)


def with_neighbours(
    windows: DataFrame,
    seconds: int,
    build_columns: Callable[[NeighbourLookup], Mapping[str, Column]],
) -> DataFrame:
    """Add columns looked up from neighbouring windows.

    Each symbol's windows are partitioned into fixed-size pages. Those near a boundary are copied to the adjacent page.
    """
    neighbours = NeighbourLookup(
        Window.partitionBy("_page", "symbol").orderBy("_number")
    )
    lookup_columns = dict(build_columns(neighbours))
    window_number = F.col("_number")

    def get_page(offset: int) -> Column:
        return F.shiftright(window_number + offset, _PAGE_BITS)

    return (
        windows.withColumn("_number", period_number("window_start", seconds))
        .withColumn(
            "_page",
            F.explode(
                F.sequence(get_page(-neighbours.after), get_page(neighbours.before))
            ),
        )
        .withColumns(lookup_columns)
        .filter(F.col("_page") == get_page(0))
        .drop("_page", "_number")
    )
