"""Tests for topics, snapshot tables and workspaces."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import at, utc_timestamp, messages, table
from tests.comparison import collect_sorted_rows
from tickloom.operators.audit import summarize_feed
from tickloom.sources.snapshots import ChangeId, SnapshotTable
from tickloom.sources.storage import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    create_workspace,
)
from tickloom.sources.topics import (
    KAFKA_MESSAGE_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tickloom.streaming.queries import write_available_to_table


def make_daily_df(spark, values_by_day: dict[int, int]):
    return table(
        spark,
        [(at(86_400 * day).date(), value) for day, value in values_by_day.items()],
        "day date, value int",
    )


def with_injected_failure(df, column):
    return df.withColumn(
        column,
        F.when(F.col(column) > 0, F.raise_error(F.lit("lost"))).otherwise(
            F.col(column)
        ),
    )


def test_write_overwrites_only_affected_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    snapshot_table = SnapshotTable(spark, tmp_path, partition_by=["day"])
    snapshot_table.write(make_daily_df(spark, {0: 1, 1: 1}))
    original_df = snapshot_table.read()
    original_folders = snapshot_table.folders()
    snapshot_table.write(make_daily_df(spark, {1: 2, 2: 2}))
    assert collect_sorted_rows(
        SnapshotTable(spark, tmp_path).read()
    ) == collect_sorted_rows(make_daily_df(spark, {0: 1, 1: 2, 2: 2}))
    assert snapshot_table.folders()["2026-03-02"] == original_folders["2026-03-02"]
    assert snapshot_table.unused_folders() == [original_folders["2026-03-03"]]
    assert collect_sorted_rows(original_df, "value") == [(1,), (1,)]
    assert collect_sorted_rows(
        snapshot_table.read({"2026-03-04", "2030-01-01"}), "value"
    ) == [(2,)]
    assert snapshot_table.read(set()).isEmpty()


def test_write_is_idempotent_per_change_id(spark, tmp_path):
    for value, change_id in enumerate(
        [
            ChangeId("a", 0),
            ChangeId("a", 1),
            ChangeId("b", 0),
            ChangeId("a", 1),
            ChangeId("a", 0),
        ]
    ):
        SnapshotTable(spark, tmp_path).write(
            make_daily_df(spark, {0: value}), change_id
        )
    assert collect_sorted_rows(SnapshotTable(spark, tmp_path).read(), "value") == [(2,)]


def test_failed_write_is_not_committed(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, tmp_path)
    snapshot_table.write(make_daily_df(spark, {0: 7}))
    with pytest.raises(PySparkException):
        snapshot_table.write(
            with_injected_failure(make_daily_df(spark, {0: 0, 1: 1}), "value"),
            ChangeId("a"),
        )
    assert collect_sorted_rows(snapshot_table.read(), "value") == [(7,)]
    assert not snapshot_table.has(ChangeId("a"))


def test_retention_removes_only_versions_written_by_same_instance(spark, tmp_path):
    SnapshotTable(spark, tmp_path).write(make_daily_df(spark, {0: 0}))
    snapshot_table = SnapshotTable(spark, tmp_path, keep_versions=2)
    for value in (1, 2, 3, 4):
        snapshot_table.write(make_daily_df(spark, {0: value}))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "data")), "value") == [
        (0,),
        (3,),
        (4,),
    ]


def test_publish_is_atomic_and_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    messages_df = messages(spark, ["a", "b", "c"])
    with pytest.raises(PySparkException):
        topic.publish(with_injected_failure(messages_df, "seq"), "first")
    assert topic.read(spark).isEmpty()
    topic.publish(messages_df, "first")
    topic.publish(messages_df, "first")
    assert collect_sorted_rows(
        topic.read(spark), *messages_df.columns
    ) == collect_sorted_rows(messages_df)


def test_partitioned_table_can_be_read_as_topic(spark, tmp_path):
    messages_df = messages(spark, ["a", "b"])
    topic = FolderTopic(str(tmp_path / "table"))
    messages_df.write.partitionBy("run_id").parquet(topic.path)
    assert collect_sorted_rows(
        topic.read(spark), *messages_df.columns
    ) == collect_sorted_rows(messages_df)
    assert collect_sorted_rows(
        write_available_to_table(topic.stream(spark), str(tmp_path / "copy")),
        *messages_df.columns,
    ) == collect_sorted_rows(messages_df)


def make_fake_session(master: str, settings: dict):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_workspace_is_on_shared_storage(spark):
    assert (
        get_shared_folder(
            make_fake_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_fake_session("yarn", {}))
    first = create_workspace(spark, "test")
    second = create_workspace(spark, "test")
    assert first != second and Path(first).parent == Path(get_shared_folder(spark))


def test_kafka_topic_builds_connector_options():
    topic = open_topic("kafka://one:9092,two:9092/market_data")
    servers = {"kafka.bootstrap.servers": "one:9092,two:9092"}
    assert topic == KafkaTopic("market_data", "one:9092,two:9092")
    assert topic.write_options() == {**servers, "topic": "market_data"}
    assert topic.read_options("latest") == {
        **servers,
        "subscribe": "market_data",
        "startingOffsets": "latest",
    }
    assert topic.read_options()["startingOffsets"] == "earliest"
    assert topic.read_options(fetch_size=1000)["maxOffsetsPerTrigger"] == "1000"
    assert open_topic("hdfs:///feeds/market_data") == FolderTopic(
        "hdfs:///feeds/market_data"
    )


def test_open_topic_parses_options_from_query_string():
    assert open_topic("feed?origin=kafka") == FolderTopic("feed", KAFKA_MESSAGE_SCHEMA)
    ssl_topic = open_topic("kafka://host:9093/feed?kafka.security.protocol=SSL")
    assert ssl_topic.read_options()["kafka.security.protocol"] == "SSL"


def test_kafka_records_round_trip(spark):
    rows = [
        ("é".encode(), b"{}", 2, 5, utc_timestamp(0)),
        (None, None, 0, 6, utc_timestamp(1)),
        (b"A", b"x", 2, 6, utc_timestamp(2)),
    ]
    records = table(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = from_kafka_records(records)
    ordered_messages = [
        row[1:]
        for row in collect_sorted_rows(messages_df, "seq", "message_key", "payload")
    ]
    assert ordered_messages == [("é", "{}"), (None, None), ("A", "x")]
    assert collect_sorted_rows(to_kafka_records(messages_df)) == collect_sorted_rows(
        records, "key", "value"
    )


def test_feed_summary_orders_by_broker_timestamp_across_skewed_kafka_partitions(spark):
    record_metadata = [(0, 2**62, 0), (0, 2**62 + 1, 1), (1, 5, 1)]
    rows = [
        (
            None,
            b'{"timestamp": "t%d"}' % n,
            *partition_and_offset,
            utc_timestamp(second),
        )
        for n, (*partition_and_offset, second) in enumerate(record_metadata)
    ]
    records = table(
        spark,
        rows,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    assert collect_sorted_rows(
        summarize_feed(from_kafka_records(records)), "first_stamp", "latest_stamp"
    ) == [("t0", "t2")]
