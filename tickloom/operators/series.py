"""Ordered per-key calculations that stay parallel under key skew.

A window partitioned by symbol sorts all of a symbol's rows in one task. `Series` first counts the rows per key.
A key with more rows than the average shuffle partition is split into blocks of consecutive rows, using sampled
range boundaries, and each block is processed independently. A block needs little data from earlier blocks: one
partial aggregate per block, or a few overlap rows. Sampling affects only the boundaries, never the results.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.operators.skew import HeavyKeys
from tickloom.sources.storage import checkpoint_dataframe

BLOCK_COLUMN = "_block"

_SAMPLES_PER_BLOCK = 16
_OVERLAP_COLUMN = "_borrowed"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that can be computed by merging per-block partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[
        [Column, Column], Column
    ]  # Merges the result from other blocks with the within-block result
    frame_end: int = Window.currentRow
    picks_last: bool = False


def running_sum(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.sum, operator.add)


def running_count() -> RunningAggregate:
    return running_sum(F.lit(1))


def running_product(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.product, operator.mul)


def running_max(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(as_column(value), F.max, F.greatest)


def previous_non_null(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        as_column(value),
        lambda v: F.last(v, True),
        lambda _, local: local,
        -1,
        picks_last=True,
    )


def overall_sum(value: ColumnOrName) -> RunningAggregate:
    """Build an aggregate for the sum over all of a key's rows."""
    return RunningAggregate(
        as_column(value),
        F.sum,
        lambda all_blocks, _: all_blocks,
        Window.unboundedFollowing,
    )


@dataclass(frozen=True)
class Series:
    """A DataFrame treated as one ordered series per key. Without keys, all rows form a single series."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_heavy: Column | None = None
    clustered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
        row_count: int | None = None,
    ) -> Series:
        """Build a series, splitting heavy keys into blocks. Eagerly scans the key and order columns.

        Pass `like` to profile a cheaper DataFrame instead of `df`; it must have a similar distribution of these columns.
        A series without keys skips the count if `row_count` is given.
        """
        profile_df = df if like is None else like
        heavy_keys = HeavyKeys.of(profile_df, keys, row_count)
        if not heavy_keys:
            return cls(df, tuple(keys), tuple(order))
        is_heavy = heavy_keys.holds_row()
        sort_key = F.struct(heavy_keys.key_hash.alias("_key"), *order)
        bounds, max_bounds = _compute_block_boundaries(
            profile_df.filter(is_heavy), sort_key, heavy_keys
        )
        return cls(
            _with_block(df, is_heavy, sort_key, bounds, max_bounds),
            tuple(keys),
            tuple(order),
            is_heavy,
        )

    @property
    def is_split(self) -> bool:
        return self.is_heavy is not None

    @property
    def group(self) -> tuple[str, ...]:
        """The window partition columns: the keys, plus the block column if the series is split."""
        return (*self.keys, BLOCK_COLUMN) if self.is_split else self.keys

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add a column for each named running aggregate, computed per key."""
        local_columns = {
            name: agg.aggregate(agg.value).over(
                _cumulative_frame(self.window, agg.frame_end)
            )
            for name, agg in aggregates.items()
        }
        df = (self.rows if self.clustered else self._by_block(self.rows)).withColumns(
            local_columns
        )
        if self.is_split:
            carry_names = {name: f"_carried_{name}" for name in aggregates}
            merged_columns = {
                name: F.coalesce(
                    agg.combine(F.col(carry_names[name]), F.col(name)),
                    name,
                    carry_names[name],
                )
                for name, agg in aggregates.items()
            }
            carry_df = self._carries(aggregates).withColumnsRenamed(carry_names)
            df = (
                self.join_blocks(df, carry_df)
                .withColumns(merged_columns)
                .drop(*carry_names.values())
            )
        return replace(self, rows=df, clustered=True)

    def looking_back(
        self,
        lookback: int,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        lookahead: int = 0,
    ) -> Series:
        """Apply `func(df, window)`, which may read up to `lookback` preceding and `lookahead` following rows."""
        if not self.is_split or lookback == lookahead == 0:
            return replace(
                self, rows=func(self._by_block(self.rows), self.window), clustered=True
            )
        padded = self.rows.withColumn(_OVERLAP_COLUMN, F.lit(False))
        for count, direction in ((lookback, 1), (lookahead, -1)):
            if count:
                padded = padded.unionByName(
                    self._lent(count, direction).withColumn(
                        _OVERLAP_COLUMN, F.lit(True)
                    )
                )
        df = (
            func(self._by_block(padded), self.window)
            .filter(~F.col(_OVERLAP_COLUMN))
            .drop(_OVERLAP_COLUMN)
        )
        return replace(self, rows=df, clustered=True)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply `func` to filter rows or add columns. It must preserve the key and order columns."""
        return replace(self, rows=func(self.rows))

    def result(self) -> DataFrame:
        return self.rows.drop(BLOCK_COLUMN)

    def heavy_rows_from_end(self, column_name: str) -> DataFrame:
        """Return the heavy-key rows with a row number in `column_name`, starting from 1 at each block's last row."""
        descending_window = Window.partitionBy(*self.group).orderBy(
            *map(F.desc, self.order)
        )
        return self.rows.filter(self.is_heavy).withColumn(
            column_name, F.row_number().over(descending_window)
        )

    def join_blocks(self, df: DataFrame, block_df: DataFrame) -> DataFrame:
        """Left join a table with one row per block. It is safe to broadcast because the block count is bounded."""
        right_names = {name: f"_of_block_{name}" for name in self.group}
        join_condition = [
            F.col(name).eqNullSafe(F.col(right_name))
            for name, right_name in right_names.items()
        ]
        block_df = F.broadcast(block_df.withColumnsRenamed(right_names))
        return df.join(block_df, join_condition, "left").drop(*right_names.values())

    def _by_block(self, df: DataFrame) -> DataFrame:
        # Force a shuffle: input already partitioned by key would satisfy the window and leave a heavy key in one task.
        return df.repartition(*self.group) if self.is_split else df

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each block's carry-in values by aggregating the other blocks within its rows' window frame."""
        # This window spans an entire key, but has only one row per block.
        key_window = Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)
        partial_aggs, carry_columns = [], {}
        for name, agg in aggregates.items():
            last_non_null = F.max_by(
                agg.value, F.when(agg.value.isNotNull(), F.struct(*self.order))
            )
            partial_aggs.append(
                (last_non_null if agg.picks_last else agg.aggregate(agg.value)).alias(
                    name
                )
            )
            frame = _cumulative_frame(
                key_window, agg.frame_end if agg.frame_end > 0 else -1
            )
            carry_columns[name] = agg.aggregate(F.col(name)).over(frame)
        return (
            self.rows.filter(self.is_heavy)
            .groupBy(*self.group)
            .agg(*partial_aggs)
            .withColumns(carry_columns)
        )

    def _lent(self, count: int, direction: int) -> DataFrame:
        """Replicate the `count` rows before (1) or after (-1) each block into it. They may span several short blocks."""
        forward_sort, reverse_sort = (F.asc, F.desc)[::direction]
        edge_rank = F.row_number().over(
            Window.partitionBy(*self.group).orderBy(*map(reverse_sort, self.order))
        )
        edges = (
            self.rows.filter(self.is_heavy)
            .withColumn("_from_edge", edge_rank)
            .filter(F.col("_from_edge") <= count)
        )
        key_window = Window.partitionBy(*self.keys)
        signed_block = F.col(BLOCK_COLUMN) * direction
        furthest_block = F.lead(signed_block, count).over(
            key_window.orderBy(*map(forward_sort, self.order))
        )
        return (
            edges.withColumn(
                "_furthest",
                F.coalesce(furthest_block, F.max(signed_block).over(key_window)),
            )
            .filter(F.col("_furthest") > signed_block)
            .withColumn(
                BLOCK_COLUMN,
                F.explode(
                    F.sequence(
                        F.col(BLOCK_COLUMN) + direction, F.col("_furthest") * direction
                    )
                ),
            )
            .drop("_from_edge", "_furthest")
        )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _compute_block_boundaries(
    heavy_df: DataFrame, sort_key: Column, heavy_keys: HeavyKeys
) -> tuple[Column, int]:
    """Return a sorted array of range boundaries about one block apart, and an upper bound on its length.

    The array is checkpointed so that every use sees the same boundaries. A scalar subquery sends it to the tasks as
    plain bytes, whereas a literal of this size would slow down query planning and task startup.
    """
    stride = min(_SAMPLES_PER_BLOCK, int(heavy_keys.piece_rows))
    max_bounds = math.ceil(
        1.5 * sum(heavy_keys.row_counts.values()) / heavy_keys.piece_rows
    )
    sample = heavy_df.select(sort_key.alias("position")).sample(
        stride / heavy_keys.piece_rows, seed=0
    )
    bounds = F.filter(
        F.sort_array(F.collect_list("position")),
        lambda _, index: index % stride == stride - 1,
    )
    return (
        checkpoint_dataframe(sample.agg(F.slice(bounds, 1, max_bounds))).scalar(),
        max_bounds,
    )


def _with_block(
    df: DataFrame, is_heavy: Column, sort_key: Column, bounds: Column, max_bounds: int
) -> DataFrame:
    """Add a block ID by binary search: the number of boundaries at or before a heavy-key row, or null for other rows."""
    block = F.col(BLOCK_COLUMN)
    df = df.withColumns(
        {BLOCK_COLUMN: F.when(is_heavy, 0), "_position": F.when(is_heavy, sort_key)}
    )
    for step in (2**power for power in reversed(range(max_bounds.bit_length()))):
        is_at_or_past_bound = F.get(bounds, block + (step - 1)) <= F.col("_position")
        df = df.withColumn(
            BLOCK_COLUMN, block + F.when(is_at_or_past_bound, step).otherwise(0)
        )
    return df.drop("_position")
