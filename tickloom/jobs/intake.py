"""Jobs that move records between topics and typed tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.operators.cleaning import with_spike_status
from tickloom.operators.decoding import (
    STATUS_OK,
    OTHER_SHAPE,
    SHAPES,
    classify_output,
    decode,
    encode,
)
from tickloom.operators.ticks import usable
from tickloom.sources.routing import write_routed
from tickloom.sources.topics import Topic

log = logging.getLogger(__name__)

TICK_COLUMNS = ("seq", "symbol", "price", "volume", "ts_text", "event_ts", "bid", "ask")


class DecodedFeed(NamedTuple):
    ticks: DataFrame
    quarantine: DataFrame


class SplitOutput(NamedTuple):
    averages: DataFrame
    signals: DataFrame
    quarantine: DataFrame


def store_decoded(messages: DataFrame, path: str) -> DecodedFeed:
    """Write valid ticks to a typed table, and quarantine other messages with their rejection reason and payload."""
    target_table = F.when(F.col("status") == STATUS_OK, "ticks").otherwise("quarantine")
    columns_by_table = {
        "ticks": TICK_COLUMNS,
        "quarantine": ("seq", "status", "payload"),
    }
    return DecodedFeed(
        **write_routed(decode(messages), target_table, columns_by_table, path)
    )


def store_cleaned(ticks: DataFrame, path: str) -> DecodedFeed:
    """Write clean ticks to a table for the detectors, and quarantine the rest with their `status`."""
    df = with_spike_status(ticks)
    target_table = F.when(F.col("status") == STATUS_OK, "ticks").otherwise("quarantine")
    return DecodedFeed(
        **write_routed(
            df, target_table, dict.fromkeys(DecodedFeed._fields, df.columns), path
        )
    )


def store_by_record_type(messages: DataFrame, path: str) -> SplitOutput:
    """Write an output topic's averages and signals to typed tables, and quarantine all other messages."""
    shape = F.col("shape")
    target_table = (
        F.when(shape == OTHER_SHAPE, "quarantine")
        .when(shape == "signal", "signals")
        .otherwise("averages")
    )
    columns_by_table = {
        "averages": ("seq", *SHAPES["average"]),
        "signals": ("seq", *SHAPES["signal"]),
        "quarantine": ("seq", "payload"),
    }
    return SplitOutput(
        **write_routed(classify_output(messages), target_table, columns_by_table, path)
    )


def publish(ticks: DataFrame, topic: Topic) -> int:
    """Publish the usable ticks in `seq` order as JSON messages keyed by symbol, and return the message count."""
    observation = Observation()
    topic.publish(
        encode(topic.in_order(usable(ticks))).observe(
            observation, F.count("*").alias("messages")
        )
    )
    log.info("published %d ticks to %s", observation.get["messages"], topic)
    return observation.get["messages"]
