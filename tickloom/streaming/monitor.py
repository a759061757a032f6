"""Streaming metrics for any topic: exact counts, message rate, and the first and latest message."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import TRIGGER_SECONDS
from tickloom.functions.numbers import ratio_or_zero
from tickloom.functions.times import seconds_between
from tickloom.operators.decoding import with_stamp
from tickloom.sources.snapshots import ChangeId
from tickloom.sources.topics import FolderTopic, Topic
from tickloom.streaming.duplicates import aggregate_with_new_key_flag
from tickloom.streaming.journal import Journal
from tickloom.streaming.polls import numbered
from tickloom.streaming.queries import (
    format_delivery_name,
    finish,
    running,
    start_foreach_batch,
)

BROKER_ORDER = ("arrived_at", "partition_no", "offset_no", "seq")

_METRICS_SCHEMA = (
    "topic string, last_arrival timestamp, messages bigint, unique_messages bigint, duplicates bigint, "
    "messages_per_second double, first_stamp string, latest_stamp string, latest_payload string"
)


def get_metrics_journal(spark: SparkSession, checkpoint: str) -> Journal:
    """Return the metrics journal for this checkpoint. Each batch holds one row of cumulative metrics per topic."""
    return Journal(spark, f"{checkpoint}/readings", _METRICS_SCHEMA)


def get_latest_metrics(journal: Journal) -> DataFrame:
    return journal.read([journal.latest()]).drop("batch_no")


def start_topic_metrics(
    messages: DataFrame,
    checkpoint: str,
    order_by: Sequence[str] = BROKER_ORDER,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Write metrics per `topic` after every batch. Messages with the same `stamp` (including null) are duplicates."""
    journal = get_metrics_journal(messages.sparkSession, checkpoint)
    is_topic_total = F.col("whole_topic")
    # Count each message twice: once under its `stamp` and once under a topic-level rollup key.
    exploded = (
        with_stamp(messages)
        .withColumn("whole_topic", F.explode(F.lit([False, True])))
        .withColumn("identity", F.when(~is_topic_total, F.col("stamp")))
    )
    arrival_time = F.when(is_topic_total, F.col("arrived_at"))
    first_message = F.min(
        F.when(is_topic_total & (F.col("stamp") != ""), F.struct(*order_by, "stamp"))
    )
    latest_message = F.max(
        F.when(is_topic_total, F.struct(*order_by, "stamp", "payload"))
    )
    metrics = {
        "messages": F.count("*"),
        "last_arrival": F.max(arrival_time),
        "messages_per_second": ratio_or_zero(
            F.count("*"), seconds_between(F.min(arrival_time), F.max(arrival_time))
        ),
        "first_stamp": first_message["stamp"],
        "latest_stamp": latest_message["stamp"],
        "latest_payload": latest_message["payload"],
    }
    totals = F.when(
        is_topic_total,
        F.struct(*(metric.alias(name) for name, metric in metrics.items())),
    )
    agg_df = aggregate_with_new_key_flag(
        exploded, ["topic", "whole_topic", "identity"], totals.alias("totals")
    )
    updates = agg_df.select(
        "topic",
        (~is_topic_total & F.col("is_new")).cast("long").alias("unique_messages"),
        "totals",
    )

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        previous_metrics = journal.read([change.number - 1]).select(
            "topic", "unique_messages", F.struct(*metrics)
        )
        merged = (
            batch_df.union(previous_metrics)
            .groupBy("topic")
            .agg(
                F.sum("unique_messages").alias("unique_messages"),
                F.max("totals").alias("totals"),
            )
        )
        duplicate_count = (F.col("totals.messages") - F.col("unique_messages")).alias(
            "duplicates"
        )
        journal.write(
            change.number,
            merged.select("topic", "unique_messages", duplicate_count, "totals.*"),
        )

    return start_foreach_batch(
        updates,
        process_batch,
        lambda change: journal.has(change.number),
        checkpoint,
        trigger_seconds,
        "update",
    )


class Monitor:
    """Monitors one topic, either from the beginning or for new messages only. Exiting the `with` block stops it.

    With a nonzero `limit`, it consumes exactly that many messages in arrival order, counted across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        topic: Topic,
        checkpoint: str,
        limit: int | None = None,
        from_start: bool = True,
        trigger_seconds: float | None = TRIGGER_SECONDS,
        name: str | None = None,
    ):
        self.readings = get_metrics_journal(spark, checkpoint)
        self._limit = limit
        self._queries: list[StreamingQuery] = []
        messages = topic.stream(spark) if from_start else topic.tail(spark, checkpoint)
        with ExitStack() as stack:
            if limit:
                staging = FolderTopic(
                    f"{checkpoint}/head/messages", messages.schema.toDDL()
                )
                copy_query = _start_limited_copy(
                    messages,
                    staging,
                    f"{checkpoint}/head/checkpoint",
                    limit,
                    trigger_seconds,
                )
                self._queries.append(stack.enter_context(running(copy_query)))
                if trigger_seconds is None:
                    finish(copy_query)
                messages = staging.stream(spark)
            tagged_messages = messages.withColumn("topic", F.lit(name or str(topic)))
            metrics_query = start_topic_metrics(
                tagged_messages, checkpoint, BROKER_ORDER, trigger_seconds
            )
            self._queries.append(stack.enter_context(running(metrics_query)))
            self._running = stack.pop_all()

    def __enter__(self) -> Monitor:
        return self

    def __exit__(self, *exc_info) -> None:
        self._running.close()

    def catch_up(self) -> None:
        """Block until the metrics reflect all available messages."""
        for query in self._queries:
            query.processAllAvailable()

    def wait(self, timeout_seconds: float) -> bool:
        """Wait about `timeout_seconds` and return whether the monitor has ended, stopping it if it hit its limit."""
        if all(
            [
                query.awaitTermination(timeout_seconds / len(self._queries))
                for query in self._queries
            ]
        ):
            return True
        if (
            not self._limit
            or get_latest_metrics(self.readings)
            .filter(F.col("messages") >= self._limit)
            .isEmpty()
        ):
            return False
        self._running.close()
        return True


def _start_limited_copy(
    messages: DataFrame,
    output: FolderTopic,
    checkpoint: str,
    limit: int,
    trigger_seconds: float | None,
) -> StreamingQuery:
    """Copy the first `limit` messages to `output`."""
    spark = messages.sparkSession

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        remaining = limit - (output.read(spark).count() if change.number else 0)
        if remaining > 0:
            limited_df = numbered(batch_df, BROKER_ORDER, "message_no").filter(
                F.col("message_no") <= remaining
            )
            output.publish(limited_df.drop("message_no"), format_delivery_name(change))

    return start_foreach_batch(
        messages,
        process_batch,
        lambda change: output.holds(spark, format_delivery_name(change)),
        checkpoint,
        trigger_seconds,
    )
