"""Tests for streaming trials. Timings vary between runs, so only timing-independent invariants are checked."""

import time

import pytest

from tests.builders import at, utc_timestamp, messages, table, tick_payload
from tests.comparison import collect_sorted_rows
from tickloom.operators.detectors import (
    Momentum,
    MovingAverage,
    RuleDetector,
    WindowAverage,
    from_messages,
)
from tickloom.plans.live_detectors import live_processor_benchmark
from tickloom.sources.tables import CAPTURED_MESSAGE_SCHEMA, INPUT_TOPIC, read_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming import trials
from tickloom.streaming.detectors import start_momentum

pytestmark = pytest.mark.usefixtures("few_state_stores")

# Ticks grouped by arrival second, and the signals expected from the on-time ticks.
SECONDS = [
    [("A", 0, 100), ("A", 20, 110), ("A", 31, 100), ("A", 45, 100)],
    [("A", 25, 1), ("A", 26, 2), ("A", 30, 50), ("A", 70, 100)],
    [("B", 59, 3), ("A", 61, 25), ("A", 1, 4), ("A", 200, 100)],
]
SIGNALS = [(at(0), 100, 110), (at(30), 50, 100), (at(60), 25, 100)]


@pytest.fixture
def feed(spark):
    return messages(
        spark, [None, *(tick_payload("A", 7 * i, 100 + i) for i in range(11))]
    )


@pytest.fixture
def late_feed(spark):
    rows = [
        (4 * second + n, 1, 0, 0, utc_timestamp(second + n / 4), tick_payload(*tick))
        for second, arrivals in enumerate(SECONDS)
        for n, tick in enumerate(arrivals)
    ]
    return table(spark, rows, CAPTURED_MESSAGE_SCHEMA)


@pytest.mark.parametrize("period_seconds", [1, 3_600])
def test_dropped_ticks_are_independent_of_replay_speed(
    late_feed, tmp_path, period_seconds
):
    trial = trials.run_late_data_trial(
        late_feed, str(tmp_path), period_seconds=period_seconds, trigger_seconds=0.1
    )
    dropped = collect_sorted_rows(trial.dropped_ticks, "seq", "price", "closed_until")
    assert dropped == [(4, 1, at(35)), (5, 2, at(35)), (8, 3, at(60)), (10, 4, at(60))]
    assert (
        collect_sorted_rows(trial.signals, "window_start", "start_price", "end_price")
        == SIGNALS
    )


def test_detector_with_one_batch_per_arrival_second_drops_same_late_ticks(
    spark, late_feed, tmp_path
):
    source = FolderTopic(str(tmp_path / "input"))
    output = FolderTopic(str(tmp_path / "output"))
    with start_momentum(
        spark, source, output, str(tmp_path / "checkpoint"), trigger_seconds=0.05
    ) as pipeline:
        for second in range(len(SECONDS)):
            source.publish(late_feed.filter(f"seq div 4 = {second}"))
            pipeline.catch_up()
    assert (
        collect_sorted_rows(
            from_messages(output.read(spark)),
            "window_start",
            "start_price",
            "end_price",
        )
        == SIGNALS
    )


def test_every_detector_captures_full_feed_with_long_deadline(feed, tmp_path):
    detectors = {"per tick": MovingAverage(), "windowed": Momentum()}
    results = trials.benchmark_detectors(
        feed, str(tmp_path), detectors, 6, trigger_seconds=0.1, deadline_seconds=600
    ).collect()
    assert {(row.processor, row.settings) for row in results} == {
        (name, repr(d)) for name, d in detectors.items()
    }
    for row in results:
        assert (row.produced, row.processed, row.capture_rate) == (12, 12, 100)
        assert row.batches in (1, 2) and row.max_latency_ms > 0 and row.throughput > 0


def test_slow_detector_misses_deadline_but_processes_all_messages(feed, tmp_path):
    slow_detector = RuleDetector(
        lambda tick: time.sleep(2 * (tick["seq"] == 11)), "seq bigint, symbol string"
    )
    (row,) = trials.benchmark_detectors(
        feed,
        str(tmp_path),
        {"slow": slow_detector},
        trigger_seconds=0.1,
        deadline_seconds=1,
    ).collect()
    assert (row.produced, row.processed, row.capture_rate) == (
        12,
        12,
        0,
    ) and row.avg_latency_ms > 2_000


def test_benchmark_processes_all_messages_with_each_detector_type(spark, sample_dir):
    count = read_table(spark, sample_dir, INPUT_TOPIC).count()
    assert (
        collect_sorted_rows(
            live_processor_benchmark(spark, sample_dir), "produced", "processed"
        )
        == [(count, count)] * 3
    )


def test_default_detectors_use_most_frequent_valid_settings(spark):
    settings = (
        [("momentum", 15, 0.01)] * 2
        + [("momentum", 0, None)] * 3
        + [("momentum", 60, None), ("other", 1, None)]
    )
    settings += [
        ("moving_average", 5, 0.01),
        ("moving_average", 5, 0.02),
        ("moving_average", 100, None),
    ]
    processors_df = table(
        spark, [(i, i, "p", *row) for i, row in enumerate(settings)], "run_processors"
    )
    assert list(trials.build_default_detectors(processors_df).values()) == [
        MovingAverage(5),
        WindowAverage(),
        Momentum(15, 0.01),
    ]
