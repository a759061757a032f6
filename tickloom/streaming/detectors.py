"""Run detectors on a streaming topic of raw tick messages."""

from __future__ import annotations

import time
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import (
    AVERAGE_SECONDS,
    AVERAGE_TICKS,
    DELAY_SECONDS,
    MOMENTUM_SECONDS,
    MOMENTUM_THRESHOLD,
    TRIGGER_SECONDS,
)
from tickloom.operators.decoding import decode_candidate_ticks
from tickloom.operators.detectors import (
    Detector,
    Momentum,
    MovingAverage,
    WindowAverage,
    to_messages,
)
from tickloom.sources.topics import Topic
from tickloom.streaming.moving_average import start_moving_averages
from tickloom.streaming.polls import PollBatch
from tickloom.streaming.progress_log import ProgressLog
from tickloom.streaming.queries import start_topic_sink, with_watermark
from tickloom.streaming.stateful_rules import StatefulRuleDetector, start_stateful_rule

_POLL_SECONDS = 0.02


class LiveDetectors:
    """Running detectors, one streaming query each. Exiting the `with` block stops all queries, even on error."""

    def __init__(self, progress: ProgressLog):
        self.queries: dict[str, StreamingQuery] = {}
        self.progress = progress

    def __enter__(self) -> LiveDetectors:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()

    def wait(self, timeout_seconds: float | None = None) -> bool:
        """Wait up to `timeout_seconds` and return whether all queries terminated. Failures are raised immediately."""
        deadline = (
            None if timeout_seconds is None else time.monotonic() + timeout_seconds
        )
        active_queries = list(self.queries.values())
        while active_queries and (deadline is None or time.monotonic() < deadline):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
        return not active_queries

    def finish(self) -> None:
        """Wait for all queries to terminate. If one fails or the wait is interrupted, stop the others."""
        with self:
            self.wait()

    def catch_up(self) -> None:
        """Block until every detector has processed all available data."""
        for query in self.queries.values():
            query.processAllAvailable()

    def stop(self) -> None:
        with ExitStack() as stack:
            stack.callback(self.progress.close)
            for query in self.queries.values():
                stack.callback(query.stop)


def start_detectors(
    spark: SparkSession,
    source: Topic,
    output: Topic,
    checkpoint: str,
    detectors: Mapping[str, Detector],
    batch_size: int | None = None,
    trigger_seconds: float | None = TRIGGER_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    tagged: bool = False,
) -> LiveDetectors:
    """Run the named detectors on `source`, starting at the earliest message, and publish their records as JSON.

    Each detector reads the full feed and resumes from its own checkpoint under `checkpoint`. Invalid payloads are
    counted and skipped. A window is published once, when the latest tick is `delay_seconds` past the window end.
    If `tagged` is set, each record includes its detector name in `processor`. The size and duration of every batch
    are logged to the returned object's `progress`.

    Moving averages and stateful rules process at most `batch_size` messages per batch from any topic. Other
    detectors do not stage batches, so they apply this limit only to Kafka and read all available data from a folder.
    """
    live_detectors = LiveDetectors(ProgressLog(spark, f"{checkpoint}/progress"))

    def start_detector(name: str, detector: Detector) -> StreamingQuery:
        def to_ticks(messages: DataFrame) -> DataFrame:
            return decode_candidate_ticks(messages, detector.optional_fields)

        def serialize_records(records: DataFrame) -> DataFrame:
            return to_messages(records, detector, name if tagged else None)

        def record_progress(batch: PollBatch, duration_seconds: float) -> None:
            live_detectors.progress.record(
                name, batch.change.number, batch.size, duration_seconds, time.time()
            )

        messages = source.stream(spark, batch_size)
        query_checkpoint = f"{checkpoint}/detectors/{name}"
        batch_args = (
            trigger_seconds,
            serialize_records,
            batch_size,
            record_progress,
            to_ticks,
        )
        if isinstance(detector, MovingAverage):
            return start_moving_averages(
                messages, output, query_checkpoint, detector.window_size, *batch_args
            )
        if isinstance(detector, StatefulRuleDetector):
            return start_stateful_rule(
                messages, output, query_checkpoint, detector, *batch_args
            )
        records = detector(with_watermark(to_ticks(messages), delay_seconds))
        with live_detectors.progress.following(name) as track_query:
            return track_query(
                start_topic_sink(
                    serialize_records(records),
                    output,
                    query_checkpoint,
                    trigger_seconds,
                )
            )

    with ExitStack() as on_failure:
        on_failure.callback(live_detectors.stop)
        for name, detector in detectors.items():
            live_detectors.queries[name] = start_detector(name, detector)
        on_failure.pop_all()
    return live_detectors


def start_momentum(
    spark: SparkSession,
    source: Topic,
    output: Topic,
    checkpoint: str,
    window_seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> LiveDetectors:
    """Publish a signal for each closed window in which a symbol's price change exceeds `threshold`."""
    detectors = {Momentum.kind: Momentum(window_seconds, threshold)}
    return start_detectors(
        spark, source, output, checkpoint, detectors, trigger_seconds=trigger_seconds
    )


def start_window_average(
    spark: SparkSession,
    source: Topic,
    output: Topic,
    checkpoint: str,
    window_seconds: int = AVERAGE_SECONDS,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> LiveDetectors:
    """Publish the mean and last price per symbol for each closed window."""
    detectors = {WindowAverage.kind: WindowAverage(window_seconds)}
    return start_detectors(
        spark, source, output, checkpoint, detectors, trigger_seconds=trigger_seconds
    )


def start_moving_average(
    spark: SparkSession,
    source: Topic,
    output: Topic,
    checkpoint: str,
    window_size: int = AVERAGE_TICKS,
    batch_size: int | None = None,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> LiveDetectors:
    """For each tick, publish the mean of its symbol's last `window_size` prices in arrival order."""
    detectors = {MovingAverage.kind: MovingAverage(window_size)}
    return start_detectors(
        spark, source, output, checkpoint, detectors, batch_size, trigger_seconds
    )
