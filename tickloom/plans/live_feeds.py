"""Streaming ingestion, deduplication and monitoring plans, run over all available data in the stored feeds."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.defaults import BATCH_MESSAGES
from tickloom.functions.times import DAY, period_number, utc_date
from tickloom.operators.offsets import partition_totals
from tickloom.plans import sql
from tickloom.plans.inputs import (
    CUTOVER,
    TOPICS,
    read_both_topic_streams,
    materialize_tick_stream,
    split_by_arrival,
    read_tick_stream,
)
from tickloom.session import shuffle_parallelism
from tickloom.sources.replay import Replay, even_batch_size, seq_bucket
from tickloom.sources.snapshots import SnapshotTable
from tickloom.sources.storage import create_workspace
from tickloom.sources.tables import INPUT_TOPIC, OUTPUT_TOPIC, read_table
from tickloom.sources.topics import FolderTopic, stored_topic
from tickloom.streaming.capture import start_ingest, start_tail
from tickloom.streaming.duplicates import (
    start_deduplication,
    start_expiring_deduplication,
)
from tickloom.streaming.live_tables import (
    start_latest_prices,
    start_traffic_metrics,
    get_traffic_table,
)
from tickloom.streaming.monitor import (
    Monitor,
    get_latest_metrics,
    get_metrics_journal,
    start_topic_metrics,
)
from tickloom.streaming.polls import start_consumer
from tickloom.streaming.queries import write_available_to_table, finish, running
from tickloom.streaming.windows import compute_response_latencies, finished_stretches

# Use a short trigger interval because a replay blocks until the stream has processed each delivery.
_REPLAY_TRIGGER_SECONDS = 0.1


def resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the input topic into a table in size-limited batches, restarting halfway, and return partition totals."""
    workspace = create_workspace(spark, "ingest")
    messages = read_table(spark, data_dir, INPUT_TOPIC)
    replay = Replay(messages, f"{workspace}/input", seq_bucket(messages, 2))
    table_path = create_workspace(spark, "messages")
    checkpoint = f"{workspace}/checkpoint"
    batch_size = even_batch_size(messages, 4)
    for _ in replay.deliveries():
        finish(
            start_ingest(
                spark,
                replay.topic,
                table_path,
                checkpoint,
                batch_size,
                trigger_seconds=None,
            )
        )
    return partition_totals(spark.read.schema(messages.schema).parquet(table_path))


RESUMABLE_INGEST_SQL = """
    SELECT run_id, partition_no, count(*) AS messages, min(offset_no) AS first_offset,
           max(offset_no) + 1 AS next_offset, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM market_data GROUP BY ALL"""


def capped_poll_commits(
    spark: SparkSession, data_dir: str, most_batches: int = 20
) -> DataFrame:
    """Forward the input topic and return the consumer's committed offsets. The batch size is a multiple of 1,000."""
    workspace = create_workspace(spark, "consumer")
    source = stored_topic(data_dir, INPUT_TOPIC)
    output = FolderTopic(f"{workspace}/forwarded")
    batch_size = BATCH_MESSAGES * max(
        1, math.ceil(source.read(spark).count() / (BATCH_MESSAGES * most_batches))
    )

    def forward_batch(messages: DataFrame, batch_no: int) -> None:
        output.publish(messages, f"batch-{batch_no}")

    consumer = start_consumer(
        spark,
        source,
        forward_batch,
        f"{workspace}/checkpoint",
        batch_size,
        trigger_seconds=None,
    )
    finish(consumer.query)
    return consumer.commits()


CAPPED_POLL_COMMITS_SQL = """
    WITH polled AS (
        SELECT *, (row_number() OVER (ORDER BY seq) - 1) // (1000 * ((count(*) OVER () + 19999) // 20000)) AS batch_no
        FROM market_data)
    SELECT batch_no, run_id, partition_no, count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq,
           1 + max(max(offset_no)) OVER (PARTITION BY run_id, partition_no ORDER BY batch_no) AS next_offset
    FROM polled GROUP BY batch_no, run_id, partition_no"""


def feed_tail(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Tail the output topic from `cutover`, skipping the backlog, and return the messages received."""
    workspace = create_workspace(spark, "tail")
    backlog, new_messages = split_by_arrival(
        read_table(spark, data_dir, OUTPUT_TOPIC), cutover
    )
    topic = FolderTopic(f"{workspace}/input")
    topic.publish(backlog)
    with running(
        start_tail(
            spark,
            topic,
            f"{workspace}/seen",
            f"{workspace}/checkpoint",
            _REPLAY_TRIGGER_SECONDS,
        )
    ) as query:
        topic.publish(new_messages)
        query.processAllAvailable()
    return spark.read.parquet(f"{workspace}/seen").select(
        "seq", "run_id", "stamp", "payload"
    )


FEED_TAIL_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT seq, run_id, stamp, payload FROM messages
    WHERE topic = 'momentum_events' AND arrived_us >= {sql.CUTOVER_US}"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the input topic by symbol and timestamp, keeping the first message. State never expires."""
    workspace = create_workspace(spark, "deduplication")
    messages = read_table(spark, data_dir, INPUT_TOPIC).select("seq", "payload")
    replay = Replay(messages, f"{workspace}/input", seq_bucket(messages, 2))
    output = FolderTopic(
        create_workspace(spark, "output"),
        "seq bigint, symbol string, stamp string, payload string",
    )
    stream = replay.topic.stream(spark)
    for _ in replay.deliveries():
        finish(
            start_deduplication(
                stream, output, f"{workspace}/checkpoint", trigger_seconds=None
            )
        )
    return output.read(spark)


STREAM_DEDUPLICATE_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT seq, symbol, stamp, payload FROM messages WHERE topic = 'market_data'
    QUALIFY row_number() OVER (PARTITION BY symbol, stamp ORDER BY seq) = 1"""


def stream_expiring_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the input topic with a 10-second state TTL, measured from each key's latest arrival."""
    workspace = create_workspace(spark, "deduplication")
    messages = read_table(spark, data_dir, INPUT_TOPIC).select(
        "seq", "arrived_at", "payload"
    )
    replay = Replay(messages, f"{workspace}/input", period_number("arrived_at", DAY))
    output_schema = (
        "seq bigint, symbol string, stamp string, arrived_at timestamp, payload string"
    )
    output = FolderTopic(create_workspace(spark, "output"), output_schema)
    stream = replay.topic.stream(spark)
    for _ in replay.deliveries():
        finish(
            start_expiring_deduplication(
                stream, output, f"{workspace}/checkpoint", trigger_seconds=None
            )
        )
    return output.read(spark)


STREAM_EXPIRING_DEDUPLICATE_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT seq, symbol, stamp, arrived_at, payload FROM messages WHERE topic = 'market_data'
    QUALIFY coalesce(
        arrived_us - lag(arrived_us) OVER (PARTITION BY symbol, stamp ORDER BY arrived_us, seq) > 10000000, true)"""


def live_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each topic one day at a time and return the metrics published by its monitor."""

    def monitor_topic(name: str) -> DataFrame:
        workspace = create_workspace(spark, "monitor")
        replay = Replay(
            read_table(spark, data_dir, name),
            f"{workspace}/input",
            period_number("arrived_at", DAY),
        )
        checkpoint = f"{workspace}/checkpoint"
        with Monitor(
            spark,
            replay.topic,
            checkpoint,
            trigger_seconds=_REPLAY_TRIGGER_SECONDS,
            name=name,
        ) as monitor:
            for _ in replay.deliveries():
                monitor.catch_up()
        return monitor.readings.read().drop("batch_no")

    metrics = DataFrame.union(*map(monitor_topic, TOPICS))
    return metrics.select(
        "topic", utc_date("last_arrival").alias("arrival_date"), *metrics.columns[2:]
    )


LIVE_MONITOR_JOB_SQL = f"""
    WITH {sql.MESSAGES_CTE},
    dated AS (
        SELECT *, make_timestamp(arrived_us)::DATE AS day,
               row_number() OVER (ORDER BY arrived_us, partition_no, offset_no, seq) AS place
        FROM messages)
    SELECT topic, arrival_date, count(*) AS messages, count(DISTINCT [stamp]) AS unique_messages,
           count(*) - count(DISTINCT [stamp]) AS duplicates,
           coalesce(count(*) / (nullif(max(arrived_us) - min(arrived_us), 0) / 1000000), 0) AS messages_per_second,
           first(stamp ORDER BY place) FILTER (stamp <> '') AS first_stamp, last(stamp ORDER BY place) AS latest_stamp,
           last(payload ORDER BY place) AS latest_payload
    FROM dated JOIN (SELECT DISTINCT topic, day AS arrival_date FROM dated) USING (topic)
    WHERE day <= arrival_date GROUP BY topic, arrival_date"""


def stream_feed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming monitor on both topics and return the final exact message and duplicate counts."""
    checkpoint = create_workspace(spark, "monitor")
    finish(
        start_topic_metrics(
            read_both_topic_streams(spark, data_dir),
            checkpoint,
            ["seq"],
            trigger_seconds=None,
        )
    )
    return get_latest_metrics(get_metrics_journal(spark, checkpoint)).drop(
        "last_arrival", "messages_per_second", "latest_payload"
    )


STREAM_FEED_MONITOR_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT topic, count(*) AS messages, count(DISTINCT [stamp]) AS unique_messages,
           count(*) - count(DISTINCT [stamp]) AS duplicates,
           first(stamp ORDER BY seq) FILTER (stamp <> '') AS first_stamp, last(stamp ORDER BY seq) AS latest_stamp
    FROM messages GROUP BY topic"""


def stream_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics into a table of per-minute message counts, byte totals and peak per-second rates."""
    workspace = create_workspace(spark, "traffic")
    messages = read_both_topic_streams(spark, data_dir)
    table_path = f"{workspace}/minutes"
    finish(
        start_traffic_metrics(
            messages, table_path, f"{workspace}/checkpoint", trigger_seconds=None
        )
    )
    return get_traffic_table(spark, table_path).read().drop("seconds", "arrival_date")


STREAM_MESSAGE_RATE_SQL = f"""
    WITH {sql.MESSAGES_CTE},
    seconds AS (
        SELECT topic, date_trunc('second', make_timestamp(arrived_us)) AS instant, count(*) AS n,
               sum(strlen(payload)) AS bytes
        FROM messages GROUP BY ALL)
    SELECT topic, date_trunc('minute', instant) AS minute_start, sum(n)::BIGINT AS messages,
           sum(n) / 60 AS messages_per_second, max(n) AS peak_second_messages,
           coalesce(sum(bytes), 0)::BIGINT AS payload_bytes
    FROM seconds GROUP BY ALL"""


def stream_output_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure end-to-end latency with a stream-stream join of each average to matching ticks in the prior minute."""
    inputs, outputs = (stored_topic(data_dir, name).stream(spark) for name in TOPICS)
    return write_available_to_table(
        compute_response_latencies(inputs, outputs), create_workspace(spark, "latency")
    )


STREAM_OUTPUT_LATENCY_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT i.seq AS input_seq, o.seq AS output_seq, run_id, symbol, (o.arrived_us - i.arrived_us) / 1000 AS latency_ms
    FROM messages i JOIN messages o USING (run_id, symbol, stamp)
    WHERE i.topic = 'market_data' AND o.topic = 'momentum_events' AND o.sma IS NOT NULL
      AND o.arrived_us - i.arrived_us BETWEEN 0 AND 60000000"""


def stream_symbol_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the tick stream by symbol with a 30-second inactivity gap and summarize each closed session."""
    return materialize_tick_stream(spark, data_dir, finished_stretches)


STREAM_SYMBOL_SILENCE_SQL = f"""
    WITH {sql.USABLE_CTE},
    marked AS (
        SELECT *, coalesce(us - lag(us) OVER (PARTITION BY symbol ORDER BY us, seq) > 30000000, true) AS begins
        FROM usable),
    numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY symbol ORDER BY us, seq) AS stretch FROM marked)
    SELECT symbol, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS tick_count,
           last(price ORDER BY us, seq) AS last_price
    FROM numbered GROUP BY symbol, stretch
    HAVING max(us) + 40000000 <= (SELECT max(us) // 1000 * 1000 FROM usable)"""


def latest_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the tick stream into a latest-price table seeded with the start prices, and return the table."""
    workspace = create_workspace(spark, "prices")
    start_prices = read_table(spark, data_dir, "start_prices")
    ticks = read_tick_stream(spark, data_dir, shuffle_parallelism(spark))
    table_path = f"{workspace}/board"
    finish(
        start_latest_prices(
            ticks,
            start_prices,
            table_path,
            f"{workspace}/checkpoint",
            trigger_seconds=None,
        )
    )
    return SnapshotTable(spark, table_path).read()


LATEST_PRICE_UPSERT_SQL = f"""
    WITH {sql.USABLE_CTE}
    SELECT symbol, last(price ORDER BY us, seq) AS price, max(event_ts) AS event_ts,
           last(seq ORDER BY us, seq) AS last_seq, count(*) AS tick_count
    FROM usable GROUP BY symbol
    UNION ALL SELECT symbol, start_price, NULL, NULL, 0 FROM start_prices ANTI JOIN usable USING (symbol)"""
