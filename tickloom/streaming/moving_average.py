"""Streaming moving average, computed in arrival order.

Keyed state would route all of a symbol's ticks through a single task. Instead, each batch writes the latest prices of
its symbols to a journal. These are prepended to later batches with the same symbols, which then use the same operator
as historical data, including its skew handling when one symbol dominates.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import AVERAGE_TICKS, TRIGGER_SECONDS
from tickloom.functions.frames import with_column_groups
from tickloom.operators.averages import build_averaging_steps, with_moving_averages
from tickloom.operators.series import Series
from tickloom.operators.skew import min_split_rows
from tickloom.operators.ticks import core_columns, usable
from tickloom.sources.replay import cluster_batch_size
from tickloom.sources.topics import Topic
from tickloom.streaming.journal import LATEST_BATCH_ID, ChangeJournal
from tickloom.streaming.polls import PollBatch, start_polling
from tickloom.streaming.queries import format_delivery_name

_ORDER_COLUMNS = ("came_in", "seq")


def start_moving_averages(
    rows: DataFrame,
    output: Topic,
    checkpoint: str,
    size: int = AVERAGE_TICKS,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
    batch_size: int | None = None,
    on_progress: Callable[
        [PollBatch, float], None
    ] = lambda batch, duration_seconds: None,
    to_ticks: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Publish every usable tick with `sma`, the mean of its symbol's last `size` prices, formatted by `shape`.

    Rows are processed in batches of at most `batch_size`, which defaults to a value based on the cluster size.
    `on_progress` is called with each batch and its duration. `to_ticks` decodes the input if it holds raw messages.
    Ticks are never treated as late, and the stored prices persist across restarts.
    """
    spark, ticks = rows.sparkSession, to_ticks(rows)
    output.create(spark)
    seq_type = ticks.schema["seq"].dataType.simpleString()
    schema = f"symbol string, came_in bigint, seq {seq_type}, price double"
    journal = ChangeJournal(spark, f"{checkpoint}/recent_prices", schema)
    # Build these expressions once, since doing so takes as long as processing a small batch.
    unsplit_steps = build_averaging_steps(
        Window.partitionBy("symbol").orderBy(*_ORDER_COLUMNS), {"sma": size}
    )

    def compute_averages(
        new_ticks: DataFrame, previous_prices: DataFrame, is_small: bool
    ) -> DataFrame:
        combined = new_ticks.unionByName(previous_prices, allowMissingColumns=True)
        if is_small:
            averaged = with_column_groups(combined, unsplit_steps)
        else:
            averaged = with_moving_averages(
                Series.of(combined, ["symbol"], _ORDER_COLUMNS, like=new_ticks),
                {"sma": size},
            ).result()
        return averaged.filter("event_ts IS NOT NULL").select(
            *core_columns(ticks), "sma"
        )

    def compact(prices: DataFrame) -> DataFrame:
        return _get_latest_per_symbol(_with_arrival_batch(prices), size - 1)

    def process_batch(batch: PollBatch) -> None:
        """Publish averages and update state. Small batches skip profiling: they can be broadcast and need no split."""
        start_time = time.perf_counter()
        batch_id = batch.change.number
        previous_state = _with_arrival_batch(journal.before(batch_id))
        is_small = batch.size <= min_split_rows(spark)
        new_ticks = usable(
            batch.rows.coalesce(1) if is_small else batch.rows
        ).withColumn("came_in", F.lit(LATEST_BATCH_ID))
        prices = new_ticks.select(previous_state.columns)

        def publish(symbols: DataFrame) -> None:
            previous_prices = previous_state.join(symbols, "symbol", "left_semi")
            output.publish(
                shape(compute_averages(new_ticks, previous_prices, is_small)),
                format_delivery_name(batch.change),
            )

        # Publish the output first: the batch counts as complete once its journal entry is committed.
        if is_small:
            publish(F.broadcast(new_ticks))
            journal.note(batch_id, prices, compact)
        else:
            journal.note(
                batch_id,
                prices,
                compact,
                lambda staged_df: publish(_get_batch_symbols(staged_df)),
            )
        on_progress(batch, time.perf_counter() - start_time)

    last_batch_id = journal.latest()
    max_rows = batch_size or cluster_batch_size(spark)
    return start_polling(
        rows,
        process_batch,
        lambda change: change.number <= last_batch_id,
        checkpoint,
        max_rows,
        trigger_seconds,
        prepare=to_ticks,
    )


def _with_arrival_batch(state: DataFrame) -> DataFrame:
    """Set `came_in` to the batch that wrote each price. Prices compacted from earlier batches keep their value."""
    return state.withColumn("came_in", F.least("came_in", "batch_no")).drop("batch_no")


def _get_batch_symbols(journal_entry: DataFrame) -> DataFrame:
    """Return the symbols with new prices in a batch. Reading its journal entry avoids rescanning the batch."""
    return (
        journal_entry.filter(F.col("came_in") == LATEST_BATCH_ID)
        .select("symbol")
        .distinct()
    )


def _get_latest_per_symbol(ticks: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows per symbol. Spark also applies this limit in each task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("symbol").orderBy(*map(F.desc, _ORDER_COLUMNS))
    )
    return ticks.withColumn("age", row_number).filter(F.col("age") <= limit).drop("age")
