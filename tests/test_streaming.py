"""Streaming tests covering multiple batches, restarts, and crashes between writing output and committing progress."""

import json
import math
import os
from dataclasses import dataclass
from pathlib import Path
from typing import ClassVar
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    START,
    at,
    utc_timestamp,
    messages,
    price_series,
    table,
    tick_messages,
    tick_payload,
    ticks,
)
from tests.comparison import collect_sorted_rows
from tickloom.operators import momentum
from tickloom.operators.detectors import (
    Detector,
    Momentum,
    MovingAverage,
    from_messages,
)
from tickloom.operators.ticks import usable
from tickloom.sources.replay import Replay, seq_bucket
from tickloom.sources.snapshots import SnapshotTable
from tickloom.sources.storage import StoragePath
from tickloom.sources.tables import CAPTURED_MESSAGE_SCHEMA, SCHEMAS
from tickloom.sources.topics import (
    KAFKA_MESSAGE_SCHEMA,
    FolderTopic,
    from_kafka_records,
)
from tickloom.streaming.capture import start_ingest, start_tail
from tickloom.streaming.detectors import (
    start_detectors,
    start_momentum,
    start_moving_average,
    start_window_average,
)
from tickloom.streaming.duplicates import (
    start_deduplication,
    start_expiring_deduplication,
)
from tickloom.streaming.journal import Journal
from tickloom.streaming.live_tables import (
    start_latest_prices,
    start_traffic_metrics,
    get_traffic_table,
)
from tickloom.streaming.monitor import Monitor, get_latest_metrics
from tickloom.streaming.moving_average import start_moving_averages
from tickloom.streaming.polls import start_consumer, start_polling
from tickloom.streaming.queries import (
    write_available_to_table,
    finish,
    running,
    start_parquet_sink,
    with_watermark,
)
from tickloom.streaming.stateful_rules import StatefulRuleDetector, start_stateful_rule
from tickloom.streaming.windows import (
    compute_response_latencies,
    distinct_tick_averages,
    finished_stretches,
)

pytestmark = pytest.mark.usefixtures("few_state_stores")

TRIGGER_ONCE = {"trigger_seconds": None}


@pytest.fixture
def source(tmp_path):
    return FolderTopic(str(tmp_path / "input"))


@pytest.fixture
def tick_source(tmp_path):
    return FolderTopic(str(tmp_path / "input"), SCHEMAS["ticks"])


@pytest.fixture
def output(tmp_path):
    return FolderTopic(str(tmp_path / "output"))


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def delete_last_commit(checkpoint: str) -> None:
    """Simulate a crash after a batch wrote its output but before it was committed to the checkpoint."""
    last_commit = max(
        Path(checkpoint).glob("**/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    for path in [last_commit, *last_commit.parent.glob(f".{last_commit.name}.*")]:
        path.unlink()


def state_row_counts(query) -> list[int]:
    return [operator.numRowsTotal for operator in query.lastProgress.stateOperators]


def test_momentum_accepts_late_ticks_until_window_closes(
    spark, source, output, checkpoint
):
    batches = [
        [(0, 100), (20, 103)],
        [(35, 200)],
        [
            (22, 104),
            (55, 210),
        ],  # 22 is behind the watermark, but its window is still open
        [(56, 211)],
        [(25, 999)],  # Dropped: its window has closed
        [(120, 1), (125, 2)],  # Not emitted: their window never closes
    ]
    with start_momentum(
        spark, source, output, checkpoint, trigger_seconds=0.05
    ) as pipeline:
        for batch_no, batch in enumerate(batches):
            source.publish(
                tick_messages(spark, [("A", *tick) for tick in batch], 10 * batch_no)
            )
            pipeline.catch_up()

    assert not spark.streams.active
    first, second = (
        json.loads(payload)
        for (payload,) in collect_sorted_rows(output.read(spark), "payload")
    )
    assert list(first.items()) == [
        ("symbol", "A"),
        ("start", "2026-03-02T00:00:00.000Z"),
        ("end", "2026-03-02T00:00:30.000Z"),
        ("start_price", 100),
        ("end_price", 104),
        ("price_change_pct", 0.04),
    ]
    assert (second["start_price"], second["end_price"]) == (200, 211)
    assert collect_sorted_rows(
        pipeline.progress.batches().agg(F.sum("messages_processed"), F.sum("late_rows"))
    ) == [(9, 1)]


def test_window_average_recovers_open_windows_without_duplicate_output(
    spark, source, output, checkpoint
):
    source.publish(tick_messages(spark, [("A", 1, 1), ("A", 2, 2), ("A", 21, 10)]))
    start_window_average(spark, source, output, checkpoint, **TRIGGER_ONCE).finish()
    delete_last_commit(checkpoint)
    start_window_average(spark, source, output, checkpoint, **TRIGGER_ONCE).finish()
    source.publish(
        tick_messages(spark, [("A", 22, 20), ("A", 3, 99), ("B", 40, 0)], 10)
    )
    for _ in range(2):
        start_window_average(spark, source, output, checkpoint, **TRIGGER_ONCE).finish()
    assert collect_sorted_rows(
        from_messages(output.read(spark)), "ts_text", "price", "sma"
    ) == [
        (at(2).isoformat(), 2, 1.5),
        (at(22).isoformat(), 20, 15),
    ]


@pytest.mark.parametrize("prices_were_saved", [True, False])
def test_moving_average_keeps_state_across_capped_batches_and_crashes(
    spark, source, output, checkpoint, monkeypatch, prices_were_saved
):
    # The malformed payload is synthetic.
    payloads = [
        tick_payload(*tick)
        for tick in [("A", 9, 10), ("B", 0, 7), ("A", 0, 11), ("A", 5, 13)]
    ]
    payloads.insert(1, "{broken")
    source.publish(messages(spark, payloads))
    if not prices_were_saved:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            original_write = Journal.write
            patch.setattr(
                Journal,
                "write",
                lambda self, batch_no, rows: original_write(
                    self, batch_no, rows if batch_no < 2 else None
                ),
            )
            start_moving_average(
                spark,
                source,
                output,
                checkpoint,
                window_size=3,
                batch_size=2,
                **TRIGGER_ONCE,
            ).finish()
    pipeline = start_moving_average(
        spark, source, output, checkpoint, window_size=3, batch_size=2, **TRIGGER_ONCE
    )
    pipeline.finish()
    assert collect_sorted_rows(
        pipeline.progress.batch_log(), "batch_no", "messages_processed"
    ) == [(0, 2), (1, 2), (2, 1)]

    delete_last_commit(checkpoint)
    source.publish(tick_messages(spark, [("A", 6, 20), ("A", 7, 5)], 10))
    start_moving_average(
        spark, source, output, checkpoint, window_size=3, batch_size=2, **TRIGGER_ONCE
    ).finish()
    published = collect_sorted_rows(
        from_messages(output.read(spark)), "seq", "symbol", "sma"
    )
    assert published == [
        (0, "A", 10),
        (2, "B", 7),
        (3, "A", 10.5),
        (4, "A", 11.33),
        (10, "A", 14.67),
        (11, "A", 12.67),
    ]
    assert set(collect_sorted_rows(output.read(spark), "message_key")) == {
        ("A",),
        ("B",),
    }


@pytest.mark.parametrize("batch_size", [None, 1, 3])
def test_moving_average_is_independent_of_batch_size_and_file_mtimes(
    spark, source, output, checkpoint, batch_size
):
    source.publish(tick_messages(spark, [("A", 2, 30), ("A", 3, 40)], 2).coalesce(1))
    source.publish(tick_messages(spark, [("A", 0, 10), ("A", 1, 20)]).coalesce(1))
    pipeline = start_moving_average(
        spark, source, output, checkpoint, batch_size=batch_size, **TRIGGER_ONCE
    )
    pipeline.finish()
    assert collect_sorted_rows(from_messages(output.read(spark)), "seq", "sma") == [
        (0, 10),
        (1, 15),
        (2, 20),
        (3, 25),
    ]
    assert max(
        collect_sorted_rows(pipeline.progress.batch_log(), "messages_processed")
    ) == (batch_size or 4,)


def test_idle_symbol_state_is_retained_without_being_rewritten(
    spark, source, output, checkpoint, monkeypatch
):
    monkeypatch.setattr("tickloom.streaming.journal._FOLD_EVERY", 3)
    source.publish(
        tick_messages(
            spark,
            [("quiet", 0, 10), *[("busy", 0, n) for n in range(6)], ("quiet", 0, 20)],
        )
    )
    start_moving_average(
        spark, source, output, checkpoint, window_size=3, batch_size=1, **TRIGGER_ONCE
    ).finish()
    averages = [
        sma
        for _, sma in collect_sorted_rows(
            from_messages(output.read(spark)), "seq", "sma"
        )
    ]
    assert averages == [10, 0, 0.5, 1, 2, 3, 4, 15]
    journal_df = spark.read.parquet(
        f"{checkpoint}/detectors/moving_average/recent_prices"
    )
    assert collect_sorted_rows(journal_df, "batch_no", "symbol") == [
        (6, "busy"),
        (6, "busy"),
        (6, "quiet"),
        (7, "quiet"),
    ]


@pytest.mark.parametrize(("batch_size", "source_passes"), [(600, 2), (300, 4)])
def test_moving_average_limits_input_scans(
    spark,
    tick_source,
    output,
    checkpoint,
    at_scale,
    monkeypatch,
    batch_size,
    source_passes,
):
    tick_count = 600
    rows_read = spark.sparkContext.accumulator(0)
    count_read = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        "tickloom.streaming.moving_average.usable",
        lambda rows: usable(rows.filter(count_read())),
    )
    tick_source.publish(price_series(spark, range(tick_count)))
    query = start_moving_averages(
        tick_source.stream(spark),
        output,
        checkpoint,
        2,
        batch_size=batch_size,
        **TRIGGER_ONCE,
    )
    finish(query)
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == source_passes * tick_count
    )
    # Five scans per batch: journal prices, count by symbol, split the skewed symbol, link its blocks, compute averages.
    assert rows_read.value == 5 * tick_count


@pytest.mark.parametrize("was_published", [True, False])
def test_large_batch_is_not_journaled_until_publish_succeeds(
    spark, tmp_path, tick_source, checkpoint, at_scale, monkeypatch, was_published
):
    class FailingTopic(FolderTopic):
        def publish(self, rows, delivery=None):
            if was_published:
                super().publish(rows, delivery)
            raise OSError("lost")

    def run_query(topic):
        finish(
            start_moving_averages(
                tick_source.stream(spark),
                topic,
                checkpoint,
                2,
                batch_size=2,
                **TRIGGER_ONCE,
            )
        )

    monkeypatch.setattr("tickloom.streaming.journal._FOLD_EVERY", 2)
    sink = FolderTopic(str(tmp_path / "means"), "seq bigint, sma double")
    tick_source.publish(
        ticks(
            spark,
            [("quiet", 0, 10), *[("busy", 0, n) for n in range(6)], ("quiet", 0, 20)],
        )
    )
    with pytest.raises(StreamingQueryException, match="lost"):
        run_query(FailingTopic(sink.path, sink.schema))
    assert StoragePath(spark, f"{checkpoint}/recent_prices").names() == []
    run_query(sink)
    assert [sma for _, sma in collect_sorted_rows(sink.read(spark))] == [
        10,
        0,
        0.5,
        1.5,
        2.5,
        3.5,
        4.5,
        15,
    ]


@pytest.mark.parametrize(("size", "batch_size"), [(3, None), (3, 4), (1, None)])
def test_large_batch_averages_handle_invalid_ticks_duplicates_and_empty_input(
    spark, tmp_path, tick_source, checkpoint, at_scale, size, batch_size
):
    sink = FolderTopic(str(tmp_path / "means"), "seq bigint, price double, sma double")
    mixed_df = ticks(
        spark,
        [
            ("A", 0, 10),
            (None, 0, 1),
            ("", 0, 4),
            ("A", None, 1),
            ("A", 0, 20),
            ("a", 0, 7),
        ],
    )
    batches = [
        mixed_df.union(mixed_df.filter("seq = 4")).orderBy(F.desc("seq")),
        ticks(spark, []),
        ticks(spark, [("A", 0, None), ("", 0, math.nan)], 10),
        ticks(spark, [("A", 0, 50), ("", 0, 6)], 20),
    ]
    for batch_df in batches:
        tick_source.publish(batch_df)
        finish(
            start_moving_averages(
                tick_source.stream(spark),
                sink,
                checkpoint,
                size,
                batch_size=batch_size,
                **TRIGGER_ONCE,
            )
        )
    expected = [
        (0, 10, 10),
        (2, 4, 4),
        (4, 20, 15),
        (4, 20, 16.67),
        (5, 7, 7),
        (20, 50, 30),
        (21, 6, 5),
    ]
    assert collect_sorted_rows(sink.read(spark)) == [
        (seq, price, sma if size > 1 else price) for seq, price, sma in expected
    ]


def test_single_file_batch_is_repartitioned_to_default_parallelism(
    spark, source, checkpoint, at_scale
):
    parallelism = spark.sparkContext.defaultParallelism
    input_files = []
    source.publish(messages(spark, [None] * 2 * parallelism).coalesce(1))

    def process_batch(batch_df, batch_no):
        input_files.extend(batch_df.inputFiles())

    finish(
        start_consumer(
            spark, source, process_batch, checkpoint, 2 * parallelism, **TRIGGER_ONCE
        ).query
    )
    assert len(input_files) == parallelism


@pytest.mark.parametrize("in_order", [True, False])
def test_polling_includes_rows_with_null_duplicate_or_out_of_order_seq(
    spark, source, checkpoint, caplog, in_order
):
    polled = []

    def record_poll(poll):
        polled.append((poll.change.number, poll.size, poll.rows.count()))

    for seqs in ([5, 5, None], [None], [3, 9]):
        source.publish(
            table(
                spark,
                [(seq, 1, 0, 0, utc_timestamp(0), None) for seq in seqs],
                CAPTURED_MESSAGE_SCHEMA,
            )
        )
        finish(
            start_polling(
                source.stream(spark),
                record_poll,
                lambda _: False,
                checkpoint,
                2,
                in_order=in_order,
                **TRIGGER_ONCE,
            )
        )
    assert polled == [(0, 2, 2), (1, 1, 1), (2, 1, 1), (3, 2, 2)]
    assert caplog.text.count("seq went back from 5 to 3") == in_order


def test_consumer_resumes_from_failed_batch(spark, source, checkpoint):
    offsets = [(5, 0, 7), (1, 0, 9), (4, 1, 0), (2, 1, 3), (3, 0, 2)]
    rows = [
        (seq, 1, partition, offset, utc_timestamp(0), None)
        for seq, partition, offset in offsets
    ]
    source.publish(table(spark, rows, CAPTURED_MESSAGE_SCHEMA))
    received_batches = []

    def process_batch(batch_df, batch_no):
        received_batches.append(
            (batch_no, [seq for (seq,) in collect_sorted_rows(batch_df, "seq")])
        )
        if len(received_batches) == 2:
            raise OSError("lost")

    failing_consumer = start_consumer(
        spark, source, process_batch, checkpoint, 2, **TRIGGER_ONCE
    )
    with pytest.raises(StreamingQueryException):
        finish(failing_consumer.query)
    assert set(collect_sorted_rows(failing_consumer.commits(), "batch_no")) == {(0,)}
    resumed_consumer = start_consumer(
        spark, source, process_batch, checkpoint, 2, **TRIGGER_ONCE
    )
    finish(resumed_consumer.query)
    assert received_batches == [(0, [1, 2]), (1, [3, 4]), (1, [3, 4]), (2, [5])]
    committed_offsets = collect_sorted_rows(
        resumed_consumer.commits(), "batch_no", "partition_no", "next_offset"
    )
    assert committed_offsets == [
        (0, 0, 10),
        (0, 1, 4),
        (1, 0, 10),
        (1, 1, 4),
        (2, 0, 10),
    ]


def test_messages_from_uneven_kafka_partitions_are_ordered_by_broker_timestamp(
    spark, tmp_path, checkpoint
):
    partition_offsets = [(0, 900), (0, 901), (1, 5)]
    rows = [
        (None, tick_payload("A", n, 10 * n).encode(), *position, utc_timestamp(n))
        for n, position in enumerate(partition_offsets)
    ]
    records_df = table(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    source, output = (
        FolderTopic(str(tmp_path / name), KAFKA_MESSAGE_SCHEMA)
        for name in ("input", "output")
    )
    source.publish(from_kafka_records(records_df))
    previous_price_detector = StatefulRuleDetector(
        lambda state, tick: ((tick["price"],), {**tick, "sma": state and state[0]}),
        "seq bigint, symbol string, sma double",
        "last double",
    )
    detectors = {"mean": MovingAverage(2), "last": previous_price_detector}
    start_detectors(
        spark, source, output, checkpoint, detectors, tagged=True, **TRIGGER_ONCE
    ).finish()
    published = from_messages(output.read(spark)).orderBy("processor", "seq").collect()
    assert [row.sma for row in published] == [None, 0, 10, 0, 5, 15]


@pytest.mark.parametrize("slide", [None, 10, 7])
def test_streaming_momentum_matches_batch_for_pre_epoch_timestamps(
    spark, tmp_path, tick_source, slide
):
    pre_epoch_offset = -START.timestamp() - 86_400 * 200
    history_df = ticks(
        spark,
        [("A", pre_epoch_offset, 100), ("A", pre_epoch_offset + 1, 110), ("B", 0, 1)],
    )
    tick_source.publish(history_df)
    streamed_df = write_available_to_table(
        momentum.signals(
            with_watermark(tick_source.stream(spark)), slide_seconds=slide
        ),
        str(tmp_path),
    )
    assert (
        collect_sorted_rows(streamed_df)
        == collect_sorted_rows(momentum.signals(history_df, slide_seconds=slide))
        != []
    )


def test_new_checkpoint_republishes_output(spark, tmp_path, source, output):
    source.publish(tick_messages(spark, [("A", 0, 1)]))
    for name in ("one", "two"):
        start_moving_average(
            spark, source, output, str(tmp_path / name), window_size=1, **TRIGGER_ONCE
        ).finish()
    assert output.read(spark).count() == 2


@dataclass(frozen=True)
class FailingTransform(Detector):
    at_start: bool
    message_fields: ClassVar = {"symbol": "symbol"}

    def __call__(self, rows):
        if self.at_start:
            raise KeyError("bad setting")
        return rows.withColumn("symbol", F.raise_error("symbol").cast("string"))


@pytest.mark.parametrize(
    ("at_start", "error"), [(True, KeyError), (False, StreamingQueryException)]
)
def test_detector_failure_stops_all_queries(
    spark, source, output, checkpoint, at_start, error
):
    source.publish(tick_messages(spark, [("A", 0, 1)]))
    with pytest.raises(error):
        start_detectors(
            spark,
            source,
            output,
            checkpoint,
            {"fine": Momentum(), "faulty": FailingTransform(at_start)},
        ).finish()
    assert not spark.streams.active


def test_each_detector_reads_full_feed_and_logs_its_own_batches(
    spark, source, output, checkpoint
):
    source.publish(tick_messages(spark, [("A", 0, 100), ("A", 1, 110), ("A", 60, 120)]))
    detectors = {"mean": MovingAverage(2), "swing": Momentum()}
    pipeline = start_detectors(
        spark, source, output, checkpoint, detectors, tagged=True, **TRIGGER_ONCE
    )
    pipeline.finish()
    metrics_df = (
        pipeline.progress.batches()
        .groupBy("processor")
        .agg(F.sum("messages_processed"), F.min("total_time") > 0)
    )
    assert collect_sorted_rows(metrics_df) == [("mean", 3, True), ("swing", 3, True)]
    assert collect_sorted_rows(
        from_messages(output.read(spark)).groupBy("processor").count()
    ) == [("mean", 3), ("swing", 1)]


def test_replay_is_ingested_in_order_exactly_once_in_capped_batches(
    spark, tmp_path, checkpoint
):
    feed_df = messages(spark, [None, "same", "same"] * 8).orderBy(F.rand(0))
    replay = Replay(feed_df, str(tmp_path / "input"), seq_bucket(feed_df, 2))
    table_path = str(tmp_path / "table")
    for delivery_no in replay.deliveries():
        finish(
            start_ingest(spark, replay.topic, table_path, checkpoint, 5, **TRIGGER_ONCE)
        )
        assert collect_sorted_rows(spark.read.parquet(table_path), "seq") == [
            (seq,) for seq in range(12 * (delivery_no + 1))
        ]
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(
        spark.read.parquet(table_path), *feed_df.columns
    ) == collect_sorted_rows(feed_df)
    assert [
        size
        for _, size in collect_sorted_rows(
            spark.read.parquet(table_path).groupBy("batch").count()
        )
    ] == [5, 5, 2] * 2


@pytest.fixture
def frozen_file_times(monkeypatch):
    """Simulate worst-case storage where every file has the same modification time."""
    original_move_to = StoragePath.move_to

    def move_to(location, target):
        for path in Path(location.path.removeprefix("file:")).glob("*"):
            os.utime(path, (1, 1))
        original_move_to(location, target)

    monkeypatch.setattr(StoragePath, "move_to", move_to)


@pytest.mark.parametrize("storage", ["tmp_path", "frozen_file_times"])
def test_tail_skips_existing_messages_and_catches_up_after_restart(
    spark, request, source, checkpoint, storage
):
    request.getfixturevalue(storage)
    output_path = f"{checkpoint}-seen"
    source.publish(messages(spark, ["before"], 9))
    with running(start_tail(spark, source, output_path, checkpoint, 0.05)) as query:
        source.publish(messages(spark, ["while running"], 1))
        query.processAllAvailable()
    source.publish(messages(spark, ["while stopped"], 2))
    finish(start_tail(spark, source, output_path, checkpoint, **TRIGGER_ONCE))
    assert collect_sorted_rows(spark.read.parquet(output_path), "payload") == [
        ("while running",),
        ("while stopped",),
    ]


def test_deduplication_keeps_first_occurrence_across_batches_and_crashes(
    spark, source, output, checkpoint
):
    for first_seq, ids in (
        (0, [1, 1, None, 2]),
        (10, [2, None, 3, 3, 1]),
        (20, [3, 4]),
    ):
        source.publish(
            messages(spark, [json.dumps({"id": value}) for value in ids], first_seq)
        )
        finish(
            start_deduplication(
                source.stream(spark), output, checkpoint, {"id": "id"}, **TRIGGER_ONCE
            )
        )
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(output.read(spark), "seq") == [
        (0,),
        (2,),
        (3,),
        (12,),
        (21,),
    ]


def test_duplicates_are_dropped_until_key_expires(spark, source, output, checkpoint):
    batches = [
        [("a", 0), ("old", 1), ("a", 10), ("a", 12), ("b", 12)],
        [("a", 15), ("b", 22), ("a", 25.000001), ("old", 26)],
    ]
    for batch_no, batch in enumerate(batches):
        rows = [
            (
                10 * batch_no + n,
                1,
                0,
                0,
                utc_timestamp(seconds),
                json.dumps({"id": key}),
            )
            for n, (key, seconds) in enumerate(batch)
        ]
        source.publish(table(spark, rows, CAPTURED_MESSAGE_SCHEMA))
        finish(
            start_expiring_deduplication(
                source.stream(spark), output, checkpoint, {"id": "id"}, **TRIGGER_ONCE
            )
        )
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(output.read(spark), "seq") == [
        (0,),
        (1,),
        (4,),
        (12,),
        (13,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{checkpoint}/last_seen/batch_no=0")
    ) == [("a", at(12)), ("b", at(12))]


def test_monitor_metrics_are_exact_after_every_batch(spark, source, checkpoint):
    steps = [
        (
            10,
            [None, "", "b", "b"],
            (at(13), 4, 3, 1, 4 / 3, "b", "b", '{"timestamp": "b"}'),
        ),
        (
            20,
            ["c", "b", None],
            (at(22), 7, 4, 3, 7 / 12, "b", None, '{"timestamp": null}'),
        ),
        (0, ["c"], (at(22), 8, 4, 4, 8 / 22, "c", None, '{"timestamp": null}')),
    ]
    for first_seq, timestamps, expected in steps:
        source.publish(
            messages(
                spark, [json.dumps({"timestamp": ts}) for ts in timestamps], first_seq
            )
        )
        with Monitor(spark, source, checkpoint, name="t", **TRIGGER_ONCE) as monitor:
            assert monitor.wait(120)
        assert collect_sorted_rows(get_latest_metrics(monitor.readings)) == [
            ("t", *expected)
        ]
        delete_last_commit(checkpoint)
    assert monitor.readings.read().count() == 3


def test_monitor_stops_exactly_at_message_limit(spark, source, checkpoint):
    with Monitor(spark, source, checkpoint, limit=3, trigger_seconds=0.05) as monitor:
        for first_seq, payloads in ((0, "ab"), (2, "cde")):
            assert not monitor.wait(0.1)
            source.publish(messages(spark, payloads, first_seq))
            monitor.catch_up()
        assert monitor.wait(0.1) and not spark.streams.active
    assert collect_sorted_rows(
        monitor.readings.read(), "messages", "latest_payload"
    ) == [(2, "b"), (3, "c")]


def test_peak_second_count_accumulates_across_batches(
    spark, tmp_path, source, checkpoint
):
    path = str(tmp_path / "minutes")
    for seconds in ([1, 1, 2, 86_400], [2.1, 2.9, 61]):
        source.publish(
            table(
                spark,
                [(0, 1, 0, 0, utc_timestamp(second), "é") for second in seconds],
                CAPTURED_MESSAGE_SCHEMA,
            )
        )
        finish(
            start_traffic_metrics(
                source.stream(spark).withColumn("topic", F.lit("t")),
                path,
                checkpoint,
                **TRIGGER_ONCE,
            )
        )
        delete_last_commit(checkpoint)
    metric_columns = (
        "minute_start",
        "messages",
        "peak_second_messages",
        "payload_bytes",
    )
    minute_metrics = collect_sorted_rows(
        get_traffic_table(spark, path).read(), *metric_columns
    )
    assert minute_metrics == [
        (at(0), 5, 3, 10),
        (at(60), 1, 1, 2),
        (at(86_400), 1, 1, 2),
    ]


def test_late_tick_is_counted_but_does_not_overwrite_newer_price(
    spark, tmp_path, tick_source, checkpoint
):
    path = str(tmp_path / "board")
    start_prices_df = table(spark, [("A", 1.0), ("idle", None)], "start_prices")
    batches = {
        0: [("A", 50, 5), ("new", 0, 7)],
        10: [("A", 10, 9), ("new", 0, 6), ("A", 99, math.nan)],
    }
    for first_seq, rows in batches.items():
        tick_source.publish(ticks(spark, rows, first_seq))
        finish(
            start_latest_prices(
                tick_source.stream(spark),
                start_prices_df,
                path,
                checkpoint,
                **TRIGGER_ONCE,
            )
        )
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(SnapshotTable(spark, path).read()) == [
        ("A", 5, at(50), 0, 2),
        ("idle", None, None, None, 0),
        ("new", 6, at(0), 11, 2),
    ]


def test_stateful_rule_persists_and_clears_state_across_restarts(
    spark, tmp_path, tick_source, checkpoint, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})

    def sum_every_three_ticks(state, tick):
        prices = [*(state[0] if state else []), tick["price"]]
        if len(prices) < 3:
            return (prices,), None
        event_ts = tick["event_ts"] if tick["seq"] > 2 else None
        return None, {"seq": tick["seq"] + 2**60, "total": sum(prices), "at": event_ts}

    detector = StatefulRuleDetector(
        sum_every_three_ticks,
        "seq bigint, total double, at timestamp",
        "prices array<double>",
    )
    alerts = FolderTopic(str(tmp_path / "alerts"), detector.schema)
    for first_seq, prices in ((0, [1, 2, 3, 4, 5, 6, 7]), (7, [8, 9])):
        tick_source.publish(
            price_series(spark, prices, first_seq).orderBy(F.desc("seq"))
        )
        finish(
            start_stateful_rule(
                tick_source.stream(spark),
                alerts,
                checkpoint,
                detector,
                batch_size=2,
                **TRIGGER_ONCE,
            )
        )
        delete_last_commit(checkpoint)
    assert collect_sorted_rows(alerts.read(spark)) == [
        (2**60 + 2, 6, None),
        (2**60 + 5, 15, at(5)),
        (2**60 + 8, 24, at(8)),
    ]


def test_stateful_rule_runs_end_to_end_and_receives_optional_fields(
    spark, source, output, checkpoint
):
    def accumulate_volumes(state, tick):
        seen = f"{state[0] if state else ''}{tick['volume']!r} "
        return (seen,), {**tick, "seen": seen}

    payload_without_volume = json.dumps(
        {"symbol": "A", "price": 1, "timestamp": at(1).isoformat()}
    )
    source.publish(messages(spark, [tick_payload("A", 0, 1), payload_without_volume]))
    detector = StatefulRuleDetector(
        accumulate_volumes, "seq bigint, symbol string, seen string", "seen string"
    )
    start_detectors(
        spark, source, output, checkpoint, {"volumes": detector}, **TRIGGER_ONCE
    ).finish()
    assert collect_sorted_rows(output.read(spark), "seq", "payload") == [
        (0, '{"symbol":"A","seen":"100 "}'),
        (1, '{"symbol":"A","seen":"100 None "}'),
    ]


def test_distinct_average_deduplicates_across_batches_and_evicts_closed_windows(
    spark, tmp_path, tick_source, checkpoint
):
    path = str(tmp_path / "means")
    for rows in (
        [("A", 1, 10), ("A", 1, 10), ("B", 19, 1)],
        [("A", 1, 10), ("A", 2, 20), ("C", 100, 1)],
    ):
        tick_source.publish(ticks(spark, rows))
        query = start_parquet_sink(
            distinct_tick_averages(tick_source.stream(spark)),
            path,
            checkpoint,
            **TRIGGER_ONCE,
        )
        finish(query)
    assert collect_sorted_rows(spark.read.parquet(path)) == [
        ("A", at(0), 2, 15),
        ("B", at(10), 1, 1),
    ]
    assert sum(state_row_counts(query)) == 1


def test_distinct_average_partially_aggregates_before_each_shuffle_and_shuffles_narrow_rows(
    spark, tmp_path, tick_source, checkpoint, configure
):
    configure({"spark.sql.codegen.wholeStage": "false"})
    tick_source.publish(price_series(spark, [1, 2]))
    query = start_parquet_sink(
        distinct_tick_averages(tick_source.stream(spark)),
        str(tmp_path / "means"),
        checkpoint,
        **TRIGGER_ONCE,
    )
    finish(query)
    node, shuffle_schemas = (
        query._jsq.streamingQuery().lastExecution().executedPlan(),
        [],
    )
    while not node.children().isEmpty():
        parent, node = node, node.children().head()
        if parent.nodeName() == "Exchange":
            assert node.nodeName() == "HashAggregate"
            shuffle_schemas.append(
                [field.dataType().simpleString() for field in node.schema().fields()]
            )
    partial_sum_schema, _ = shuffle_schemas
    assert partial_sum_schema == ["string", "timestamp", "bigint", "double"]


@pytest.mark.parametrize("start", [0, -60 * 365 * 86_400])
def test_distinct_average_drops_duplicate_and_invalid_ticks_but_keeps_near_duplicates(
    spark, tmp_path, tick_source, start
):
    distinct_ticks = [
        ("A", 1.0, 5, 0),
        ("A", 1.0, None, 0),
        ("A", 1.0, 5, 0.000001),
        ("A", 9.0, 5, 0),
        ("a", 2.0, 5, 0),
    ]
    boundary_ticks = [
        ("", 0.0, 5, 9.999999),
        ("", -0.0, 5, 9.999999),
        ("", 4.0, 5, 10),
        ("open", 1.0, 5, 30),
    ]
    invalid_ticks = [
        (None, 1.0, 5, 0),
        ("A", None, 5, 0),
        ("A", math.nan, 5, 0),
        ("A", math.inf, 5, 99),
    ]
    rows = [
        (0, *tick, utc_timestamp(start + seconds), utc_timestamp(0))
        for *tick, seconds in distinct_ticks + boundary_ticks + invalid_ticks
    ]
    for batch in ([], [*rows, *rows, (0, "A", 1.0, 5, None, utc_timestamp(0))]):
        tick_source.publish(table(spark, batch, "ticks"))
        averages_df = write_available_to_table(
            distinct_tick_averages(tick_source.stream(spark)), str(tmp_path)
        )
    first_window = at(start)
    second_window = at(start + 10)
    assert collect_sorted_rows(averages_df) == [
        ("", first_window, 1, 0),
        ("", second_window, 1, 4),
        ("A", first_window, 4, 3),
        ("a", first_window, 1, 2),
    ]


@pytest.mark.parametrize("seconds", [10, 7])
def test_distinct_average_accepts_ticks_until_watermark_reaches_window_end(
    spark, tmp_path, tick_source, seconds
):
    start = -utc_timestamp(0).timestamp() % seconds
    close_time = start + seconds + 10
    steps = [
        ([("A", start, 10), ("B", close_time - 0.000001, 1)], []),
        ([("A", start + 1, 20), ("B", close_time, 1)], [("A", at(start), 2, 15)]),
        ([("A", start + 2, 99)], [("A", at(start), 2, 15)]),
    ]
    for rows, expected in steps:
        tick_source.publish(ticks(spark, rows))
        averages_df = write_available_to_table(
            distinct_tick_averages(tick_source.stream(spark), seconds), str(tmp_path)
        )
        assert collect_sorted_rows(averages_df) == expected


def test_session_window_spans_batches_and_gaps_equal_to_limit(
    spark, tmp_path, tick_source
):
    for first_seq, rows in (
        (0, [("A", 0, 1), ("B", 39, 1)]),
        (10, [("A", 30, 2), ("A", 60.000001, 3), ("B", 70, 1)]),
    ):
        tick_source.publish(ticks(spark, rows, first_seq))
        sessions_df = write_available_to_table(
            finished_stretches(tick_source.stream(spark)), str(tmp_path)
        )
    assert collect_sorted_rows(sessions_df) == [("A", at(0), at(30), 2, 2)]


def test_latency_join_matches_tick_from_earlier_batch_and_evicts_expired_state(
    spark, tmp_path, source, output, checkpoint
):
    def build_message(seq, seconds, **extra_fields):
        payload = json.dumps({"symbol": "A", "timestamp": "t", **extra_fields})
        return table(
            spark,
            [(seq, 1, 0, seq, utc_timestamp(seconds), payload)],
            CAPTURED_MESSAGE_SCHEMA,
        )

    path = str(tmp_path / "pairs")
    latencies_df = compute_response_latencies(
        source.stream(spark), output.stream(spark)
    )
    with running(start_parquet_sink(latencies_df, path, checkpoint, 0.05)) as query:
        source.publish(build_message(1, 230))
        query.processAllAvailable()
        output.publish(
            build_message(2, 290, sma=1)
            .union(build_message(3, 290.000001, sma=1))
            .union(build_message(4, 9_100, sma=1))
        )
        source.publish(build_message(5, 9_101))
        query.processAllAvailable()
        assert state_row_counts(query) == [2]
    assert collect_sorted_rows(spark.read.parquet(path)) == [(1, 2, 1, "A", 60_000)]


def test_disabling_row_count_tracking_reduces_join_state_lookups_with_same_output_and_eviction(
    spark, tmp_path, source, output, monkeypatch, configure
):
    def build_feed(rows):
        message_rows = [
            (seq, run_id, 0, seq, utc_timestamp(seconds), payload)
            for seq, (run_id, seconds, payload) in enumerate(rows)
        ]
        return table(spark, message_rows, CAPTURED_MESSAGE_SCHEMA)

    def run_join_and_count_lookups(name):
        latencies_df = write_available_to_table(
            compute_response_latencies(source.stream(spark), output.stream(spark)),
            str(tmp_path / name),
        )
        join_metrics = [
            progress.stateOperators[0]
            for progress in finish_spy.call_args.args[0].recentProgress
        ]
        assert collect_sorted_rows(latencies_df) == [
            (0, 0, 1, "A", 2_000),
            (1, 0, 1, "A", 1_000),
            (1, 1, 1, "A", 60_000),
        ]
        assert (
            sum(
                metrics.numRowsUpdated - metrics.numRowsRemoved
                for metrics in join_metrics
            )
            == 2
        )
        return sum(metrics.customMetrics["rocksdbGetCount"] for metrics in join_metrics)

    finish_spy = Mock(wraps=finish)
    monkeypatch.setattr("tickloom.streaming.queries.finish", finish_spy)
    tick, response = (
        json.dumps({"symbol": "A", "timestamp": "t", "sma": sma}) for sma in (None, 1.5)
    )
    # The empty and malformed payloads are synthetic.
    invalid_rows = [
        (None, 1, response),
        (1, 1, None),
        (1, 1, ""),
        (1, 1, "{broken"),
        (1, 1, '{"symbol": "A", "sma": 1}'),
    ]
    source.publish(
        build_feed([(1, 0, tick), (1, 1, tick), *invalid_rows, (1, 9_101, tick)])
    )
    output.publish(
        build_feed(
            [
                (1, 2, response),
                (1, 61, response),
                (1, 3, tick),
                *invalid_rows,
                (1, 9_100, response),
            ]
        )
    )
    default_lookups = run_join_and_count_lookups("by_default")
    configure({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"})
    assert default_lookups < run_join_and_count_lookups("with_totals")


def test_starting_stream_leaves_session_config_unchanged(spark, tmp_path, source):
    source.publish(messages(spark, ["a"]))
    original_conf = spark.conf.getAll
    write_available_to_table(source.stream(spark), str(tmp_path))
    assert spark.conf.getAll == original_conf
