"""Exact streaming deduplication. Keys are retained either indefinitely or for a configured TTL."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import DELAY_SECONDS, TRIGGER_SECONDS
from tickloom.functions.times import period_number, add_seconds
from tickloom.operators.decoding import with_fields
from tickloom.sources.snapshots import ChangeId
from tickloom.sources.topics import Topic
from tickloom.streaming.journal import Journal
from tickloom.streaming.queries import (
    cached,
    format_delivery_name,
    start_foreach_batch,
    start_topic_sink,
)

# Maps each deduplication key column to its source field in the payload.
SYMBOL_AND_STAMP = {"symbol": "symbol", "stamp": "timestamp"}


def aggregate_with_new_key_flag(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running aggregates per key in update mode, setting `is_new` for keys not seen in an earlier batch.

    `dropDuplicates` keeps an arbitrary row within a batch and shuffles all duplicates to one task. An aggregation
    avoids both problems. In a stream, `current_timestamp` is the batch timestamp and is stable across retries.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_new.alias("is_new"), *aggregates)
    )


def start_deduplication(
    messages: DataFrame,
    output: Topic,
    checkpoint: str,
    identity: Mapping[str, str] = SYMBOL_AND_STAMP,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Publish the first message for each `identity` key. Missing and null fields are treated as equal."""
    first_message = F.min(F.struct("seq", "payload")).alias("first")
    deduped = (
        aggregate_with_new_key_flag(
            with_fields(messages, identity), list(identity), first_message
        )
        .filter("is_new")
        .select(
            "first.seq",
            *identity,
            F.col(next(iter(identity))).alias("message_key"),
            "first.payload",
        )
    )
    return start_topic_sink(
        deduped, output, checkpoint, trigger_seconds, output_mode="update"
    )


def start_expiring_deduplication(
    messages: DataFrame,
    output: Topic,
    checkpoint: str,
    identity: Mapping[str, str] = SYMBOL_AND_STAMP,
    ttl_seconds: int = DELAY_SECONDS,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Publish each message unless another with the same `identity` key arrived at most `ttl_seconds` earlier.

    Batches must be ordered by `arrived_at`. Only keys seen in the last `ttl_seconds` are kept in state.
    """
    output.create(messages.sparkSession)
    keys = list(identity)
    schema = ", ".join([*(f"{key} string" for key in keys), "seen_at timestamp"])
    journal = Journal(messages.sparkSession, f"{checkpoint}/last_seen", schema)

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        # Within a TTL-sized bucket, all but a key's first message are duplicates, so each task shuffles only the first.
        buckets = batch_df.groupBy(
            *keys, period_number("arrived_at", ttl_seconds).alias("period")
        ).agg(
            F.min(F.struct("arrived_at", "seq", "payload")).alias("first"),
            F.max("arrived_at").alias("seen_at"),
        )
        with cached(buckets):
            previous_state = journal.read([change.number - 1]).drop("batch_no")
            seen_keys = previous_state.union(buckets.select(previous_state.columns))
            period = period_number("seen_at", ttl_seconds)
            lookback = seen_keys.withColumn("period", period + 1).union(
                previous_state.withColumn("period", period)
            )
            grouped = (
                buckets.drop("seen_at")
                .unionByName(lookback, allowMissingColumns=True)
                .groupBy(*keys, "period")
            )
            candidates = grouped.agg(
                F.min("first").alias("first"), F.max("seen_at").alias("seen_at")
            ).dropna(subset="first")
            is_duplicate = F.col("first.arrived_at") <= add_seconds(
                "seen_at", ttl_seconds
            )
            deduped = candidates.filter(~is_duplicate.eqNullSafe(True)).select(
                "first.*", *keys, F.col(keys[0]).alias("message_key")
            )
            output.publish(deduped, format_delivery_name(change))
            expiry_cutoff = seen_keys.agg(
                add_seconds(F.max("seen_at"), -ttl_seconds)
            ).scalar()
            unexpired = seen_keys.filter(F.col("seen_at") >= expiry_cutoff)
            journal.write(
                change.number,
                unexpired.groupBy(*keys).agg(F.max("seen_at").alias("seen_at")),
            )
        journal.forget_before(change.number - 1)

    keyed_df = with_fields(messages, identity).select(
        "seq", "arrived_at", "payload", *keys
    )
    return start_foreach_batch(
        keyed_df,
        process_batch,
        lambda change: journal.has(change.number),
        checkpoint,
        trigger_seconds,
    )
