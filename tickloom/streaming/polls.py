"""Read any stream in fixed-size batches, regardless of its file or partition layout.

Each source micro-batch is counted, numbered if it spans multiple batches, and staged once with one folder per batch.
The batches are then processed sequentially. Nothing is cached, and progress is tracked per batch, so a restart can
resume partway through a backlog.
"""

import itertools
import json
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import BATCH_MESSAGES, TRIGGER_SECONDS
from tickloom.functions.columns import integer_divide
from tickloom.operators.series import Series, running_count
from tickloom.operators.skew import min_split_rows
from tickloom.session import core_count
from tickloom.sources.snapshots import ChangeId
from tickloom.sources.storage import StoragePath
from tickloom.sources.topics import Topic
from tickloom.streaming.journal import Journal
from tickloom.streaming.queries import start_foreach_batch

log = logging.getLogger(__name__)

_BATCH_PLAN_FILE = "_arrivals.json"


class PollBatch(NamedTuple):
    """A batch of rows. `change.number` starts at 0 and keeps increasing across restarts."""

    rows: DataFrame
    change: ChangeId
    size: int


class _BatchPlan(NamedTuple):
    """How a source micro-batch is split into batches. Persisted before processing so a restart uses the same split."""

    first_batch: int = 0
    rows: int = 0
    batch_size: int = 1
    last_seq: int | None = None

    @property
    def batches(self) -> int:
        return math.ceil(self.rows / self.batch_size)


def start_polling(
    rows: DataFrame,
    process_batch: Callable[[PollBatch], None],
    is_committed: Callable[[ChangeId], bool],
    checkpoint: str,
    batch_size: int,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    in_order: bool = True,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Call `process_batch` for each uncommitted batch of a stateless stream.

    Each batch holds the next `batch_size` available rows by `seq`. If `in_order` is false, rows are assigned to batches
    arbitrarily, which avoids a sort. A row that arrives after a higher `seq` was processed goes into the next batch,
    with a warning. `prepare` can transform columns before rows are staged, so each batch is decoded only once.
    """
    if batch_size < 1:
        raise ValueError("a batch must hold at least one message")
    spark = rows.sparkSession
    schema = prepare(rows).schema
    polls_dir = StoragePath(spark, f"{checkpoint}/polls")

    def load_plan(epoch_id: int) -> _BatchPlan:
        return (
            _BatchPlan(*json.loads((polls_dir / f"{epoch_id}.json").read_text()))
            if epoch_id >= 0
            else _BatchPlan()
        )

    def stage_batches(df: DataFrame, prev_plan: _BatchPlan, path: str) -> None:
        """Write one folder per batch, along with the batch plan."""
        partition_sizes, min_seq, max_seq = _collect_source_stats(df)
        row_count = sum(partition_sizes.values())
        if row_count > batch_size:
            prepare(
                _with_part_no(df, partition_sizes, batch_size, in_order)
            ).write.partitionBy("part_no").parquet(path)
        else:
            # Limit the file size so all cores can read the batch in parallel, even if the source has few partitions.
            rows_per_file = max(
                math.ceil(row_count / core_count(spark)), min_split_rows(spark)
            )
            prepare(df).write.option("maxRecordsPerFile", rows_per_file).parquet(
                f"{path}/part_no=0"
            )
        seqs = [seq for seq in (prev_plan.last_seq, max_seq) if seq is not None]
        if in_order and len(seqs) == 2 and min_seq < prev_plan.last_seq:
            log.warning(
                "seq went back from %d to %d; messages are taken as they arrive",
                prev_plan.last_seq,
                min_seq,
            )
        plan = _BatchPlan(
            prev_plan.first_batch + prev_plan.batches,
            row_count,
            batch_size,
            max(seqs, default=None),
        )
        (StoragePath(spark, path) / _BATCH_PLAN_FILE).write_text(json.dumps(plan))

    def process_micro_batch(df: DataFrame, epoch: ChangeId) -> None:
        plan_file = polls_dir / f"{epoch.number}.json"
        staging_dir = polls_dir / str(epoch.number)
        created_dir = None
        if not plan_file.exists():
            created_dir = staging_dir.write_once(
                lambda path: stage_batches(df, load_plan(epoch.number - 1), path)
            )
            plan_file.write_text((staging_dir / _BATCH_PLAN_FILE).read_text())
        plan = load_plan(epoch.number)
        for part_no in range(plan.batches):
            change = ChangeId(epoch.writer, plan.first_batch + part_no)
            if not is_committed(change):
                batch_df = spark.read.schema(schema).parquet(
                    f"{staging_dir.path}/part_no={part_no}"
                )
                process_batch(
                    PollBatch(
                        batch_df,
                        change,
                        min(plan.batch_size, plan.rows - part_no * plan.batch_size),
                    )
                )
        if created_dir:
            created_dir.remove()

    return start_foreach_batch(
        rows, process_micro_batch, lambda epoch: False, checkpoint, trigger_seconds
    )


@dataclass(frozen=True)
class Consumer:
    """A running `query` that passes batches to a processor, together with its committed offsets."""

    query: StreamingQuery
    positions: Journal

    def commits(self) -> DataFrame:
        """Return the message count and next offset for each partition of each committed batch."""
        cumulative_window = Window.partitionBy("run_id", "partition_no").orderBy(
            "batch_no"
        )
        offsets = self.positions.read().withColumn(
            "next_offset", F.max("next_offset").over(cumulative_window)
        )
        return offsets.select("batch_no", *offsets.columns[:-1])


def start_consumer(
    spark: SparkSession,
    topic: Topic,
    processor: Callable[[DataFrame, int], None],
    checkpoint: str,
    batch_size: int = BATCH_MESSAGES,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> Consumer:
    """Call `processor(messages, batch_id)` on a topic's batches in order, committing each after the call returns.

    If the processor is interrupted, the batch is redelivered with the same ID and messages.
    """
    messages = topic.stream(spark, batch_size)
    journal = Journal(
        spark, f"{checkpoint}/positions", _aggregate_offsets(messages).schema.toDDL()
    )

    def process_batch(batch: PollBatch) -> None:
        processor(batch.rows, batch.change.number)
        journal.write(batch.change.number, _aggregate_offsets(batch.rows))

    def is_committed(change: ChangeId) -> bool:
        return journal.has(change.number)

    return Consumer(
        start_polling(
            messages,
            process_batch,
            is_committed,
            checkpoint,
            batch_size,
            trigger_seconds,
        ),
        journal,
    )


def numbered(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Add a 1-based row number ordered by `order_by`. Ties get distinct numbers. Passing `row_count` saves a scan."""
    return (
        Series.of(df, [], order_by, row_count=row_count)
        .running(**{output_col: running_count()})
        .result()
    )


def _aggregate_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy("run_id", "partition_no").agg(
        F.count("*").alias("messages"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        (F.max("offset_no") + 1).alias("next_offset"),
    )


def _collect_source_stats(
    df: DataFrame,
) -> tuple[dict[int, int], int | None, int | None]:
    """Collect the row count per partition and the overall minimum and maximum `seq` in a single pass."""
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.min("seq"), F.max("seq"))
        .collect()
    )
    partition_sizes = {
        partition_id: size for partition_id, size, _, _ in partition_stats
    }
    seqs = [
        int(seq)
        for _, _, *seq_bounds in partition_stats
        for seq in seq_bounds
        if seq is not None
    ]
    return partition_sizes, min(seqs, default=None), max(seqs, default=None)


def _with_part_no(
    df: DataFrame, partition_sizes: dict[int, int], batch_size: int, in_order: bool
) -> DataFrame:
    if in_order:
        numbered_df = numbered(df, ["seq"], "part_no", sum(partition_sizes.values()))
    else:
        numbered_df = df.withColumn(
            "part_no", _row_number_in_read_order(partition_sizes)
        )
    return numbered_df.withColumn(
        "part_no", integer_divide(F.col("part_no") - 1, batch_size)
    )


def _row_number_in_read_order(partition_sizes: dict[int, int]) -> Column:
    """Return a 1-based row number in read order, using the partition sizes to avoid a shuffle."""
    offsets = list(
        itertools.accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes))), initial=1
        )
    )
    # The lower 33 bits of `monotonically_increasing_id` hold the row index within the partition.
    return (
        F.get(F.lit(offsets), F.spark_partition_id())
        + F.monotonically_increasing_id() % 2**33
    )
