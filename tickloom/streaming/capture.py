"""Ingest a topic's raw messages into a Parquet table with exactly-once semantics."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import TRIGGER_SECONDS
from tickloom.operators.decoding import with_stamp
from tickloom.sources.replay import cluster_batch_size
from tickloom.sources.topics import FolderTopic, Topic
from tickloom.streaming.polls import start_polling
from tickloom.streaming.queries import format_delivery_name, start_parquet_sink


def start_ingest(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    batch_size: int | None = None,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Ingest a topic from its earliest message, in batches of at most `batch_size`.

    Each batch is written atomically and exactly once as a `batch` partition, after which progress is committed.
    The default batch size scales with the cluster's core count.
    """
    sink = FolderTopic(path)
    max_batch_size = batch_size or cluster_batch_size(spark)
    sink.create(spark)
    return start_polling(
        topic.stream(spark, max_batch_size),
        lambda poll: sink.publish(
            poll.rows, f"batch={format_delivery_name(poll.change)}"
        ),
        lambda change_id: sink.holds(spark, f"batch={format_delivery_name(change_id)}"),
        checkpoint,
        max_batch_size,
        trigger_seconds,
        in_order=False,
    )


def start_tail(
    spark: SparkSession,
    topic: Topic,
    path: str,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Ingest only new messages, adding a `stamp` column. A restart resumes the original subscription."""
    return start_parquet_sink(
        with_stamp(topic.tail(spark, checkpoint)), path, checkpoint, trigger_seconds
    )
