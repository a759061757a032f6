"""A momentum signal table that is incrementally updated from new and late-arriving ticks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import MOMENTUM_SECONDS, MOMENTUM_THRESHOLD
from tickloom.functions.columns import ColumnOrName
from tickloom.functions.numbers import exceeds_threshold
from tickloom.functions.times import HOUR, floor_time, format_iso
from tickloom.operators.momentum import SIGNAL_COLUMNS, filter_signals
from tickloom.operators.ticks import usable
from tickloom.operators.windows import (
    first_tick,
    last_tick,
    summarize_windows,
    window_change,
)
from tickloom.sources.snapshots import SnapshotTable

_WINDOW_KEYS = ["window_start", "symbol", "window_end"]


class SignalStore:
    """Stores the first and last tick of every window, partitioned by hour and by whether the window is a signal.

    An incoming tick can only replace one of those two, so merges are idempotent and never rescan historical
    ticks. Only the affected hourly partitions are read and rewritten. A store must always be opened with the
    same window length and threshold.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int = MOMENTUM_SECONDS,
        threshold: float = MOMENTUM_THRESHOLD,
    ):
        self.table = SnapshotTable(
            spark, path, partition_by=["window_hour", "is_signal"]
        )
        self.seconds = seconds
        self.threshold = threshold

    def signals(self) -> DataFrame:
        """Return a snapshot of the current signals, unaffected by later merges."""
        return filter_signals(
            self.table.read().filter("is_signal"), self.threshold
        ).select(*SIGNAL_COLUMNS)

    def merge(self, ticks: DataFrame) -> None:
        """Upsert the windows containing these ticks, which may insert, update or delete signals."""
        windows = summarize_windows(ticks, self.seconds, first_tick(), last_tick())
        hours_df = (
            usable(ticks)
            .select(_format_utc_hour(floor_time("event_ts", self.seconds)))
            .distinct()
        )
        affected_hours = {hour for (hour,) in hours_df.collect()}
        if self.table.version():
            union_df = (
                self.table.read(affected_hours).select(windows.columns).union(windows)
            )
            windows = union_df.groupBy(*_WINDOW_KEYS).agg(
                F.min("first").alias("first"), F.max("last").alias("last")
            )
        is_signal = exceeds_threshold(window_change(), self.threshold).eqNullSafe(True)
        updated_df = windows.withColumns(
            {"window_hour": _format_utc_hour("window_start"), "is_signal": is_signal}
        )
        self.table.write(updated_df, days=affected_hours)


def _format_utc_hour(time: ColumnOrName) -> Column:
    """Format a timestamp as its UTC hour, such as 2026-03-02T09."""
    return F.substring_index(format_iso(floor_time(time, HOUR)), ":", 1)


def diff_signals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two snapshots of a signal table, labeling each signal as inserted, deleted, updated or unchanged."""

    def select_diff_columns(signals: DataFrame, side: str) -> DataFrame:
        prices = F.struct("start_price", "end_price").alias(side)
        return signals.select(
            "symbol",
            "window_start",
            prices,
            F.col("price_change_pct").alias(f"{side}_change"),
        )

    outcome = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "deleted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("unchanged")
    )
    return (
        select_diff_columns(old_df, "old")
        .join(select_diff_columns(new_df, "new"), ["symbol", "window_start"], "full")
        .select(
            "symbol",
            "window_start",
            outcome.alias("outcome"),
            "old_change",
            "new_change",
        )
    )
