"""Test the stored output and idempotency of batch jobs."""

import json
import math

from tests.builders import at, messages, table, tick_messages, tick_payload, ticks
from tests.comparison import collect_sorted_rows
from tickloom.jobs import intake
from tickloom.jobs.archive import TickArchive
from tickloom.jobs.backtest import run_backtest
from tickloom.jobs.history import bar_table, store_bars
from tickloom.jobs.signal_store import SignalStore, diff_signals
from tickloom.operators.decoding import valid_ticks
from tickloom.sources.topics import FolderTopic

DAY = 86_400


def test_archive_load_deduplicates_merges_late_ticks_and_is_idempotent(spark, tmp_path):
    first_batch_df = ticks(
        spark, [("A", 0, 1), ("A", DAY, 2), ("A", DAY, 2), (None, 0, 3)], first_seq=10
    )
    second_batch_df = ticks(
        spark, [("A", DAY, 2), ("A", DAY + 1, 4), ("A", 2 * DAY, 5), ("A", 0, math.nan)]
    )
    archive = TickArchive(spark, tmp_path)
    archive.load(first_batch_df)
    original_partition = archive.table.folders()["2026-03-02"]
    for batch_df in (second_batch_df, second_batch_df, first_batch_df.repartition(3)):
        TickArchive(spark, tmp_path).load(batch_df)

    assert collect_sorted_rows(archive.read(), "seq", "event_date", "copies") == [
        (0, at(DAY).date(), 3),
        (1, at(DAY).date(), 1),
        (2, at(2 * DAY).date(), 1),
        (10, at(0).date(), 1),
    ]
    assert archive.table.folders()["2026-03-02"] == original_partition
    assert archive.table.version() == 2
    assert collect_sorted_rows(archive.quarantined(), "seq") == [(3,), (13,)]


def test_late_ticks_insert_update_and_delete_signals(spark, tmp_path):
    store = SignalStore(spark, tmp_path)
    opening_ticks = [
        (symbol, 5, 100) for symbol in ("inserted", "deleted", "updated", "unchanged")
    ]
    upticks = [(symbol, 9, 110) for symbol in ("deleted", "updated", "unchanged")]
    store.merge(ticks(spark, [*opening_ticks, *upticks, ("same day", 3_600, 1)]))
    before_df = store.signals()
    original_partition = store.table.folders()["2026-03-02T01"]
    late_df = ticks(
        spark,
        [
            ("inserted", 6, 90),
            ("deleted", 20, 100),
            ("updated", 0, 50),
            ("unchanged", 7, 1),
        ],
        50,
    )
    store.merge(late_df)
    after_df = store.signals()
    store.merge(late_df)

    outcomes = collect_sorted_rows(
        diff_signals(before_df, after_df), "symbol", "outcome"
    )
    assert outcomes == [
        (symbol, symbol) for symbol in ("deleted", "inserted", "unchanged", "updated")
    ]
    assert collect_sorted_rows(store.signals()) == collect_sorted_rows(after_df)
    assert store.table.folders()["2026-03-02T01"] == original_partition


def test_filtering_bars_by_date_and_interval_prunes_partitions(spark, tmp_path):
    for _ in range(2):
        store_bars(ticks(spark, [("A", 0, 1), ("A", 40, 3), ("A", DAY, 5)]), tmp_path)
    filtered_df = (
        bar_table(spark, tmp_path)
        .read()
        .filter("bar_date = '2026-03-02' AND bar_seconds = 300")
    )
    assert collect_sorted_rows(
        filtered_df, "open_price", "close_price", "total_volume", "vwap"
    ) == [(1, 3, 200, 2)]
    assert (
        "PartitionFilters: [isnotnull(bar_date"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_backtest_writes_tagged_json_and_overwrites_on_rerun(spark, tmp_path):
    feed_df = tick_messages(spark, [("A", 0, 100), ("A", 1, 110)])
    settings = [
        (1, 1, "fast", "moving_average", 2, None),
        (2, 1, "swing", "momentum", None, None),
    ]
    first_run = run_backtest(
        feed_df, table(spark, settings, "run_processors"), tmp_path
    )
    assert collect_sorted_rows(first_run.report) == [
        (1, 1, "fast", 2, 2, 205.0),
        (2, 1, "swing", 2, 1, 0.1),
    ]
    assert first_run.messages == 2 and first_run.throughput == 2 / first_run.seconds

    second_run = run_backtest(
        feed_df, table(spark, settings[1:], "run_processors"), tmp_path
    )
    (line,) = spark.read.text(str(tmp_path), recursiveFileLookup=True).collect()
    assert second_run.outputs.count() == 1
    assert json.loads(line.value) == {
        "processor_id": 2,
        "run_id": 1,
        "processor_name": "swing",
        "symbol": "A",
        "start": "2026-03-02T00:00:00.000Z",
        "end": "2026-03-02T00:00:30.000Z",
        "start_price": 100,
        "end_price": 110,
        "price_change_pct": 0.1,
    }


def test_rejected_messages_are_quarantined_unchanged(spark, tmp_path):
    # The invalid payloads are synthetic.
    average_payload = json.dumps(
        {"symbol": "A", "timestamp": at(0).isoformat(), "price": 1, "sma": 2}
    )
    feed_df = messages(
        spark, [average_payload, '{"symbol": "A"}', " cut {", tick_payload("A", 0, 5)]
    )
    decoded = intake.store_decoded(feed_df, str(tmp_path / "decoded"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "decoded/table=ticks")), "seq", "price"
    ) == [(0, 1), (3, 5)]
    assert collect_sorted_rows(decoded.quarantine) == [
        (1, "bad_price", '{"symbol": "A"}'),
        (2, "malformed", " cut {"),
    ]
    split = intake.store_by_record_type(feed_df, str(tmp_path / "split"))
    assert (
        collect_sorted_rows(split.averages),
        collect_sorted_rows(split.signals),
    ) == ([(0, "A", at(0), 1, 2)], [])
    assert collect_sorted_rows(split.quarantine) == collect_sorted_rows(
        feed_df.filter("seq > 0"), "seq", "payload"
    )


def test_publish_returns_valid_tick_count(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    assert intake.publish(ticks(spark, []), topic) == 0
    assert (
        intake.publish(
            ticks(spark, [("A", 0.5, 1.25), (None, 0, 1), ("B", 1, 2)]), topic
        )
        == 2
    )
    valid_df = valid_ticks(topic.read(spark))
    assert collect_sorted_rows(valid_df, "symbol", "event_ts", "price") == [
        ("A", at(0.5), 1.25),
        ("B", at(1), 2),
    ]
    assert collect_sorted_rows(valid_df, "message_key") == collect_sorted_rows(
        valid_df, "symbol"
    )
