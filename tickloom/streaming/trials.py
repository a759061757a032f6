"""Detector trials that replay a recorded feed as a stream, one `arrived_at` period per trigger."""

import time
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import DELAY_SECONDS, TRIGGER_SECONDS
from tickloom.functions.times import DAY, period_number, seconds_between
from tickloom.operators.configured_runs import filter_valid_processors
from tickloom.operators.decoding import valid_ticks
from tickloom.operators.detectors import (
    DETECTORS_BY_KIND,
    Detector,
    Momentum,
    create_detector,
    from_messages,
    to_messages,
)
from tickloom.operators.lateness import window_end
from tickloom.sources.replay import Replay
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.detectors import start_detectors
from tickloom.streaming.lateness import LATENESS_SCHEMA, start_late_marking
from tickloom.streaming.queries import running, start_topic_sink, with_watermark

# Maximum latency, from a message's release to the publication of its batch, for it to count as captured.
DEADLINE_SECONDS = 3.0


class LateDataTrialResult(NamedTuple):
    dropped_ticks: DataFrame
    signals: DataFrame


def run_late_data_trial(
    messages: DataFrame,
    base_path: str,
    detector: Momentum = Momentum(),
    period_seconds: int = DAY,
    trigger_seconds: float = TRIGGER_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> LateDataTrialResult:
    """Replay a feed through a streaming momentum detector and return the dropped late ticks and the signals.

    A tick is late if it arrives after its window has closed. Windows close based on `arrived_at` at one-second
    granularity, as they would have in real time, so `period_seconds` affects only the replay speed, not the results.
    """
    spark = messages.sparkSession
    period = period_number("arrived_at", period_seconds)
    replay = Replay(
        messages.select("seq", "arrived_at", "payload"), f"{base_path}/input", period
    )
    ticks = valid_ticks(replay.topic.stream(spark))
    marked_topic = FolderTopic(
        f"{base_path}/marked", f"{ticks.schema.toDDL()}, {LATENESS_SCHEMA}"
    )
    output_topic = FolderTopic(f"{base_path}/output")
    signals = to_messages(
        detector(
            with_watermark(
                marked_topic.stream(spark).filter("NOT is_late"), delay_seconds
            )
        ),
        detector,
    )
    marking_query = start_late_marking(
        ticks,
        marked_topic,
        f"{base_path}/marking",
        detector.window_size,
        delay_seconds,
        trigger_seconds,
    )
    with running(marking_query), running(
        start_topic_sink(
            signals, output_topic, f"{base_path}/detector", trigger_seconds
        )
    ) as detector_query:
        for _ in replay.deliveries(trigger_seconds):
            marking_query.processAllAvailable()
        detector_query.processAllAvailable()
    dropped_ticks = (
        marked_topic.read(spark)
        .filter("is_late")
        .select(
            "seq",
            "symbol",
            "event_ts",
            "price",
            "arrived_at",
            window_end(detector.window_size).alias("window_end"),
            "closed_until",
            seconds_between("event_ts", "arrived_at").alias("delay_seconds"),
        )
    )
    return LateDataTrialResult(dropped_ticks, from_messages(output_topic.read(spark)))


def benchmark_detectors(
    messages: DataFrame,
    base_path: str,
    detectors: Mapping[str, Detector],
    period_seconds: int = DAY // 2,
    trigger_seconds: float = TRIGGER_SECONDS,
    deadline_seconds: float = DEADLINE_SECONDS,
) -> DataFrame:
    """Replay a feed through several detectors concurrently, wait for all to finish, and return metrics for each.

    Latency is measured from a message's release to the end of the batch that published its result. `capture_rate` is
    the percentage of messages that meet `deadline_seconds`, and `throughput` is messages per second of processing time.
    """
    spark = messages.sparkSession
    period = period_number("arrived_at", period_seconds)
    replay = Replay(
        messages.select("seq", "arrived_at", "payload"), f"{base_path}/input", period
    )
    counts_by_period = dict(messages.groupBy(period).count().collect())
    releases, produced_count = [], 0
    output_topic = FolderTopic(f"{base_path}/output")
    with start_detectors(
        spark,
        replay.topic,
        output_topic,
        f"{base_path}/checkpoint",
        detectors,
        None,
        trigger_seconds,
    ) as running_detectors:
        for period_id in replay.deliveries(trigger_seconds):
            releases.append(
                F.struct(
                    F.lit(produced_count),
                    F.lit(produced_count + counts_by_period[period_id]),
                    F.lit(time.time()),
                )
            )
            produced_count += counts_by_period[period_id]
        running_detectors.catch_up()

    # Releases and batches are both contiguous offset ranges, so their overlaps give each message's release and batch.
    end_offset = F.sum("messages_processed").over(
        Window.partitionBy("processor").orderBy("batch_id")
    )
    batches = (
        running_detectors.progress.batches()
        .filter("messages_processed > 0")
        .withColumn("reached", end_offset)
    )
    overlap_count = F.least("reached", "high") - F.greatest(
        F.col("reached") - F.col("messages_processed"), "low"
    )
    latency = F.col("finished_at") - F.col("released_at")
    release_ranges = F.array(*releases).cast(
        "array<struct<low: long, high: long, released_at: double>>"
    )
    processing_seconds = F.sum(
        overlap_count * F.col("total_time") / F.col("messages_processed")
    )
    captured_count = F.sum(
        F.when(latency <= deadline_seconds, overlap_count).otherwise(0)
    )
    metrics = (
        batches.select("*", F.inline(release_ranges))
        .filter(overlap_count > 0)
        .groupBy("processor")
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.sum(overlap_count).alias("processed"),
            (1000 * F.sum(overlap_count * latency) / F.sum(overlap_count)).alias(
                "avg_latency_ms"
            ),
            (1000 * F.max(latency)).alias("max_latency_ms"),
            F.try_divide(F.sum(overlap_count), processing_seconds).alias("throughput"),
            (100 * captured_count / F.sum(overlap_count)).alias("capture_rate"),
        )
    )
    detector_configs = spark.createDataFrame(
        [
            (name, repr(detector), float(deadline_seconds), produced_count)
            for name, detector in detectors.items()
        ],
        "processor string, settings string, deadline_seconds double, produced long",
    )
    return detector_configs.join(metrics, "processor", "left").fillna(
        0, ["batches", "processed"]
    )


def build_default_detectors(processors: DataFrame) -> dict[str, Detector]:
    """Build one detector per built-in kind, using its most common configuration or the defaults if it has none."""
    most_common_configs = (
        filter_valid_processors(processors)
        .groupBy("kind", "size", "threshold")
        .count()
        .groupBy("kind")
        .agg(F.max(F.struct("count", "size", "threshold")).alias("usual"))
        .select("kind", "usual.size", "usual.threshold")
    )
    return {kind: create_detector(kind) for kind in DETECTORS_BY_KIND} | {
        row.kind: create_detector(*row) for row in most_common_configs.collect()
    }
