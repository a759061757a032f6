"""Helpers for starting streaming queries with exactly-once output semantics."""

import json
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.defaults import DELAY_SECONDS, TRIGGER_SECONDS
from tickloom.functions.times import add_seconds
from tickloom.operators.ticks import usable
from tickloom.operators.windows import CLOCK_COLUMN, CLOCK_LEAD_SECONDS
from tickloom.session import core_count, is_local
from tickloom.sources.snapshots import ChangeId
from tickloom.sources.storage import StoragePath
from tickloom.sources.topics import Topic

# Number of versions to retain when a stream rewrites a table, since readers may still be using older ones.
RETAINED_VERSIONS = 100

# Defaults that the session config can override. RocksDB keeps state on disk, since it can outgrow the heap, and
# changelog checkpointing uploads only the changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Also merge session windows before the shuffle, to reduce skew from high-volume symbols.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# Tracking the state row count costs a RocksDB lookup before every write or delete, and is only needed for metrics.
_NO_STATE_ROW_COUNT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
_query_start_lock = threading.Lock()


def with_watermark(ticks: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Filter to usable ticks, then add an event-time watermark, so that unusable rows cannot advance it."""
    ticks_with_clock = usable(ticks).withColumn(
        CLOCK_COLUMN, add_seconds("event_ts", CLOCK_LEAD_SECONDS)
    )
    return ticks_with_clock.withWatermark(CLOCK_COLUMN, f"{delay_seconds} seconds")


def start_parquet_sink(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    count_state_rows: bool = True,
) -> StreamingQuery:
    """Append a stream to a Parquet table. Spark readers see each row exactly once, even if a batch is retried.

    Disabling `count_state_rows` makes state updates cheaper, but progress reports lose the state row count.
    """
    writer = rows.writeStream.format("parquet").option("path", path)
    return _start_query(
        rows.sparkSession, writer, checkpoint, trigger_seconds, count_state_rows
    )


def write_available_to_table(rows: DataFrame, base_path: str) -> DataFrame:
    """Append all available data to `<base_path>/table`, resuming from `<base_path>/checkpoint`, and return the table.

    Callers cannot monitor the query, so state rows are counted only if the session config enables it.
    """
    table_path = f"{base_path}/table"
    finish(
        start_parquet_sink(
            rows, table_path, f"{base_path}/checkpoint", None, count_state_rows=False
        )
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(table_path)


def start_foreach_batch(
    rows: DataFrame,
    apply_batch: Callable[[DataFrame, ChangeId], None],
    is_applied: Callable[[ChangeId], bool],
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `apply_batch` for each micro-batch not yet applied. The batch is committed only after the call returns.

    A batch is identified by its query ID and batch ID. Both are stable across restarts, while a query started from
    a new checkpoint gets a new ID.
    """
    metadata_path = StoragePath(rows.sparkSession, f"{checkpoint}/metadata")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        change_id = ChangeId(json.loads(metadata_path.read_text())["id"], batch_id)
        if is_applied(change_id):
            # The batch must still be evaluated so that Spark updates the query's state store.
            batch.write.format("noop").mode("append").save()
        else:
            apply_batch(batch, change_id)

    writer = rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(rows.sparkSession, writer, checkpoint, trigger_seconds)


def start_topic_sink(
    messages: DataFrame,
    topic: Topic,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    output_mode: str = "append",
) -> StreamingQuery:
    """Publish a stream of messages to a topic. Other streams may publish to the same topic."""
    topic.create(messages.sparkSession)
    return start_foreach_batch(
        messages,
        lambda batch, change_id: topic.publish(batch, format_delivery_name(change_id)),
        lambda change_id: topic.holds(
            messages.sparkSession, format_delivery_name(change_id)
        ),
        checkpoint,
        trigger_seconds,
        output_mode,
    )


def format_delivery_name(change_id: ChangeId) -> str:
    return f"{change_id.writer}-{change_id.number:012d}"


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield the query and stop it on exit, even if the block raises."""
    try:
        yield query
    finally:
        query.stop()


def finish(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    with running(query):
        query.awaitTermination()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse within the block, so that its source rows are read and counted only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_seconds: float | None,
    count_state_rows: bool = True,
) -> StreamingQuery:
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        )
    settings = _LOCAL_SESSION_MERGE_CONF | _ROCKSDB_STATE_CONF
    if not count_state_rows:
        settings |= _NO_STATE_ROW_COUNT_CONF
    if is_local(spark):
        # Each batch opens and commits a state store per shuffle partition. The default of 200 is too many locally.
        settings["spark.sql.shuffle.partitions"] = str(core_count(spark))
    with _query_start_lock, _temporary_conf_defaults(spark, settings):
        return writer.option("checkpointLocation", checkpoint).start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query started in the block keeps its own copy."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
