"""Streaming execution of user-defined rules with per-symbol state.

Spark sorts each micro-batch, spilling to disk if needed, and feeds it to the rule one Arrow batch at a time, so worker
memory does not depend on the number of ticks per symbol. State is rewritten only for symbols in the micro-batch.
"""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import MOMENTUM_THRESHOLD, TRIGGER_SECONDS
from tickloom.operators.detectors import RuleDetector
from tickloom.operators.rules import (
    Record,
    StatefulRule,
    as_struct_type,
    map_records_with_state,
    resume_with_state,
)
from tickloom.operators.ticks import usable
from tickloom.sources.replay import cluster_batch_size
from tickloom.sources.topics import Topic
from tickloom.streaming.journal import ChangeJournal
from tickloom.streaming.polls import PollBatch, start_polling
from tickloom.streaming.queries import cached, format_delivery_name

ANCHOR_STATE_SCHEMA = "anchor_price double"
ANCHOR_ALERT_SCHEMA = "seq bigint, symbol string, event_ts timestamp, anchor_price double, price double, price_change_pct double"


@dataclass(frozen=True)
class StatefulRuleDetector(RuleDetector):
    """Calls `state, record = rule(state, tick)` on each symbol's usable ticks in arrival order, streaming or batch.

    The state is a tuple matching `state_schema`. It starts as None, and returning None clears it. Each tick is a dict,
    with nulls as None and timestamps as naive UTC datetimes. The output consists of all records that are not None.
    """

    rule: StatefulRule
    state_schema: str

    def __call__(self, ticks: DataFrame) -> DataFrame:
        return map_records_with_state(
            usable(ticks), ["symbol"], ["seq"], self.rule, self.schema_for(ticks)
        )


def start_stateful_rule(
    rows: DataFrame,
    output: Topic,
    checkpoint: str,
    detector: StatefulRuleDetector,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    shape: Callable[[DataFrame], DataFrame] = lambda records: records,
    batch_size: int | None = None,
    on_batch_complete: Callable[
        [PollBatch, float], None
    ] = lambda batch, elapsed_seconds: None,
    decode_ticks: Callable[[DataFrame], DataFrame] = lambda ticks: ticks,
) -> StreamingQuery:
    """Publish the detector's records, transformed by `shape`. State persists across restarts and never expires.

    Batches hold at most `batch_size` rows, with a default based on cluster size. `on_batch_complete` receives each
    batch and its processing time in seconds. If the input rows are raw messages, pass `decode_ticks` to decode them.
    """
    spark = rows.sparkSession
    output.create(spark)
    state_type = as_struct_type(detector.state_schema).simpleString()
    states = ChangeJournal(
        spark, f"{checkpoint}/states", f"symbol string, state {state_type}"
    )

    def apply_batch(batch: PollBatch) -> None:
        start_time = time.perf_counter()
        ticks = usable(batch.rows)
        prior_states = states.before(batch.change.number).join(
            ticks.select("symbol").distinct(), "symbol", "left_semi"
        )
        with cached(
            resume_with_state(
                ticks,
                _get_latest_states(prior_states),
                detector.rule,
                detector.schema_for(ticks),
            )
        ) as results:
            # Publish the output first, because writing the state marks the batch as committed.
            output.publish(
                shape(results.filter("symbol IS NULL").select("record.*")),
                format_delivery_name(batch.change),
            )
            states.note(
                batch.change.number,
                results.filter("symbol IS NOT NULL").drop("record"),
                _get_latest_states,
            )
        on_batch_complete(batch, time.perf_counter() - start_time)

    last_committed_id = states.latest()
    max_batch_size = batch_size or cluster_batch_size(spark)
    return start_polling(
        rows,
        apply_batch,
        lambda change_id: change_id.number <= last_committed_id,
        checkpoint,
        max_batch_size,
        trigger_seconds,
        prepare=decode_ticks,
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    return states.groupBy("symbol").agg(F.max_by("state", "batch_no").alias("state"))


def make_anchor_rule(threshold: float = MOMENTUM_THRESHOLD) -> StatefulRule:
    """Return a rule that alerts when the relative price move since the last alert exceeds `threshold`."""

    def rule(state: tuple | None, tick: Record) -> tuple[tuple, Record | None]:
        price = tick["price"]
        if state is None or state[0] == 0:
            return (price,), None
        (anchor_price,) = state
        relative_change = (price - anchor_price) / anchor_price
        if abs(relative_change) > threshold:
            return (price,), {
                **tick,
                "anchor_price": anchor_price,
                "price_change_pct": relative_change,
            }
        return state, None

    return rule
