"""Streaming detector plans. Each processes all available data in the stored feeds and returns the published output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import LONG_AVERAGE_TICKS
from tickloom.operators import momentum
from tickloom.operators.decoding import Field, with_fields
from tickloom.operators.detectors import (
    Momentum,
    MovingAverage,
    RuleDetector,
    from_messages,
    high_value_rule,
)
from tickloom.plans import sql
from tickloom.plans.inputs import (
    CUTOVER,
    materialize_tick_stream,
    split_by_arrival,
    read_tick_history,
    read_tick_stream,
)
from tickloom.sources.replay import even_batch_size
from tickloom.sources.storage import create_workspace
from tickloom.sources.tables import INPUT_TOPIC, read_table, read_tables
from tickloom.sources.topics import FolderTopic, stored_topic
from tickloom.streaming import trials
from tickloom.streaming.detectors import (
    start_detectors,
    start_momentum,
    start_moving_average,
    start_window_average,
)
from tickloom.streaming.moving_average import start_moving_averages
from tickloom.streaming.queries import finish, with_watermark
from tickloom.streaming.stateful_rules import (
    ANCHOR_ALERT_SCHEMA,
    ANCHOR_STATE_SCHEMA,
    StatefulRuleDetector,
    make_anchor_rule,
    start_stateful_rule,
)
from tickloom.streaming.windows import distinct_tick_averages

_CLOSED_SIGNALS = f"""closed_signals AS (
    SELECT * FROM {sql.windows_sql("valid", 30)}
    WHERE abs(price_change_pct) > 0.02 AND end_us <= (SELECT max(us) - 10000000 FROM valid))"""


def _create_output_and_checkpoint(
    spark: SparkSession, purpose: str
) -> tuple[FolderTopic, str]:
    workspace = create_workspace(spark, purpose)
    return FolderTopic(f"{workspace}/output"), f"{workspace}/checkpoint"


def momentum_signal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the momentum stream on the input topic and decode the JSON signals it publishes as windows close."""
    output, checkpoint = _create_output_and_checkpoint(spark, "momentum")
    start_momentum(
        spark,
        stored_topic(data_dir, INPUT_TOPIC),
        output,
        checkpoint,
        trigger_seconds=None,
    ).finish()
    return from_messages(output.read(spark)).select(*momentum.SIGNAL_COLUMNS)


MOMENTUM_SIGNAL_JOB_SQL = f"WITH {sql.DECODED_CTE}, {_CLOSED_SIGNALS} SELECT {sql.SIGNAL_COLUMNS} FROM closed_signals"


def window_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the window-average stream and return the mean and last price of each closed 10-second window."""
    output, checkpoint = _create_output_and_checkpoint(spark, "window-average")
    start_window_average(
        spark,
        stored_topic(data_dir, INPUT_TOPIC),
        output,
        checkpoint,
        trigger_seconds=None,
    ).finish()
    return from_messages(output.read(spark)).select("symbol", "ts_text", "price", "sma")


WINDOW_AVERAGE_JOB_SQL = f"""
    WITH {sql.DECODED_CTE}
    SELECT w.symbol, ts_text, price, mean_price AS sma
    FROM {sql.windows_sql("valid", 10)} w JOIN valid ON seq = last_seq
    WHERE end_us <= (SELECT max(us) - 10000000 FROM valid)"""


def moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input in size-limited batches and return the 30-tick moving average for every valid message."""
    source = stored_topic(data_dir, INPUT_TOPIC)
    output, checkpoint = _create_output_and_checkpoint(spark, "moving-average")
    batch_size = even_batch_size(source.read(spark), batches=2)
    start_moving_average(
        spark, source, output, checkpoint, LONG_AVERAGE_TICKS, batch_size, None
    ).finish()
    return from_messages(output.read(spark)).select(
        "seq", "symbol", "ts_text", "price", "sma"
    )


MOVING_AVERAGE_JOB_SQL = f"""
    WITH {sql.DECODED_CTE} SELECT seq, symbol, ts_text, price, {sql.cent_mean(30, "seq")} AS sma FROM valid"""


def live_detectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moving-average and momentum streams and aggregate their shared output by processor and symbol."""
    detectors = {
        MovingAverage.kind: MovingAverage(LONG_AVERAGE_TICKS),
        Momentum.kind: Momentum(),
    }
    source = stored_topic(data_dir, INPUT_TOPIC)
    output, checkpoint = _create_output_and_checkpoint(spark, "detectors")
    start_detectors(
        spark, source, output, checkpoint, detectors, trigger_seconds=None, tagged=True
    ).finish()
    records = from_messages(output.read(spark))
    metric = F.coalesce("sma", "price_change_pct")
    return records.groupBy("processor", "symbol").agg(
        F.count("*").alias("records"),
        F.min(metric).alias("low_figure"),
        F.max(metric).alias("high_figure"),
    )


LIVE_DETECTORS_JOB_SQL = f"""
    WITH {sql.DECODED_CTE}, {_CLOSED_SIGNALS},
    figures AS (
        SELECT 'moving_average' AS processor, symbol, {sql.cent_mean(30, "seq")} AS figure FROM valid
        UNION ALL SELECT 'momentum', symbol, price_change_pct FROM closed_signals)
    SELECT processor, symbol, count(*) AS records, min(figure) AS low_figure, max(figure) AS high_figure
    FROM figures GROUP BY ALL"""


def live_rule_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Python rule as a topic-to-topic stream and return ticks with a notional value above 100,000."""
    detector = RuleDetector(
        high_value_rule(100_000),
        "seq bigint, symbol string, ts_text string, notional double",
    )
    source = stored_topic(data_dir, INPUT_TOPIC)
    output, checkpoint = _create_output_and_checkpoint(spark, "rule")
    start_detectors(
        spark,
        source,
        output,
        checkpoint,
        {"high_value": detector},
        trigger_seconds=None,
    ).finish()
    fields = {
        "symbol": "symbol",
        "ts_text": "ts_text",
        "notional": Field("notional", "double"),
    }
    return with_fields(output.read(spark), fields).select("seq", *fields)


LIVE_RULE_DETECTOR_SQL = f"""
    WITH {sql.DECODED_CTE}
    SELECT seq, symbol, ts_text, price * {sql.integer_field("volume", "INT")} AS notional
    FROM valid WHERE notional > 100000"""


def momentum_restart(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Restart a momentum stream at `cutover` and return its signals, tagged with the query run that emitted them.

    Open windows are restored from the checkpoint. Late ticks for closed windows are dropped, which the stream
    logs as a warning and records in its batch log.
    """
    source = FolderTopic(create_workspace(spark, "replay"))
    output, checkpoint = _create_output_and_checkpoint(spark, "momentum")
    output_snapshots = []
    for delivery in split_by_arrival(read_table(spark, data_dir, INPUT_TOPIC), cutover):
        source.publish(delivery)
        start_momentum(spark, source, output, checkpoint, trigger_seconds=None).finish()
        output_snapshots.append(from_messages(output.read(spark)))
    first_run_signals, all_signals = output_snapshots
    return all_signals.join(
        first_run_signals.select("seq", F.lit(1).alias("delivery")), "seq", "left"
    ).select(
        *momentum.SIGNAL_COLUMNS, F.coalesce("delivery", F.lit(2)).alias("delivery")
    )


MOMENTUM_RESTART_SQL = f"""
    WITH {sql.DECODED_CTE},
    first_close AS (SELECT max(us) - 10000000 FROM valid WHERE arrived_us < {sql.CUTOVER_US}),
    accepted AS (
        SELECT * FROM valid
        WHERE arrived_us < {sql.CUTOVER_US}
           OR coalesce({sql.floor_us("us", 30)} + 30000000 > (FROM first_close), true))
    SELECT {sql.SIGNAL_COLUMNS}, if(end_us <= (FROM first_close), 1, 2) AS delivery
    FROM {sql.windows_sql("accepted", 30)}
    WHERE abs(price_change_pct) > 0.02 AND end_us <= (SELECT max(us) - 10000000 FROM valid)"""


def moving_average_restart(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Return 10-tick moving averages from a stream restarted at `cutover`. State persists across the restart."""
    workspace = create_workspace(spark, "moving-average")
    ticks = read_tick_history(spark, data_dir)
    source = FolderTopic(f"{workspace}/input", ticks.schema.toDDL())
    output = FolderTopic(
        f"{workspace}/output",
        "seq bigint, symbol string, price double, sma double, delivery int",
    )
    for delivery_no, delivery in enumerate(split_by_arrival(ticks, cutover), start=1):

        def with_delivery_no(
            averages: DataFrame, delivery_no: int = delivery_no
        ) -> DataFrame:
            return averages.withColumn("delivery", F.lit(delivery_no))

        source.publish(delivery)
        stream = source.stream(spark)
        checkpoint = f"{workspace}/checkpoint"
        finish(
            start_moving_averages(
                stream, output, checkpoint, trigger_seconds=None, shape=with_delivery_no
            )
        )
    return output.read(spark)


MOVING_AVERAGE_RESTART_SQL = f"""
    WITH {sql.USABLE_CTE}
    SELECT seq, symbol, price, {sql.cent_mean(10, "delivery, seq")} AS sma, delivery
    FROM (SELECT *, if(arrived_us < {sql.CUTOVER_US}, 1, 2) AS delivery FROM usable)"""


def stream_sliding_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect momentum in 30-second windows sliding every 10 seconds, to miss fewer moves at window boundaries."""
    return materialize_tick_stream(
        spark,
        data_dir,
        lambda ticks: momentum.signals(with_watermark(ticks), slide_seconds=10),
    )


STREAM_SLIDING_MOMENTUM_SQL = f"""
    WITH {sql.USABLE_CTE},
    placed AS (SELECT *, {sql.floor_us("us", 10)} - unnest([0, 10000000, 20000000]) AS start_us FROM usable)
    SELECT symbol, make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end,
           first(price ORDER BY us, seq) AS start_price, last(price ORDER BY us, seq) AS end_price,
           (end_price - start_price) / nullif(start_price, 0) AS price_change_pct
    FROM placed WHERE start_us + 30000000 <= (SELECT max(us) - 10000000 FROM usable)
    GROUP BY symbol, start_us HAVING abs(price_change_pct) > 0.02"""


def stream_clean_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream and compute mean prices over 10-second windows."""
    return materialize_tick_stream(spark, data_dir, distinct_tick_averages)


STREAM_CLEAN_AVERAGE_SQL = f"""
    WITH {sql.USABLE_CTE},
    once AS (SELECT symbol, us, price, volume, min(seq) AS seq FROM usable GROUP BY ALL)
    SELECT symbol, window_start, tick_count, mean_price AS sma
    FROM {sql.windows_sql("once", 10)} WHERE end_us <= (SELECT max(us) - 10000000 FROM usable)"""


def stream_stateful_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stateful Python rule that alerts when a price has moved more than 2% since the previous alert."""
    workspace = create_workspace(spark, "alerts")
    alerts = FolderTopic(f"{workspace}/alerts", ANCHOR_ALERT_SCHEMA)
    detector = StatefulRuleDetector(
        make_anchor_rule(), ANCHOR_ALERT_SCHEMA, ANCHOR_STATE_SCHEMA
    )
    ticks = read_tick_stream(spark, data_dir).drop("volume", "arrived_at")
    batch_size = even_batch_size(read_tick_history(spark, data_dir), batches=2)
    finish(
        start_stateful_rule(
            ticks,
            alerts,
            f"{workspace}/checkpoint",
            detector,
            None,
            batch_size=batch_size,
        )
    )
    return alerts.read(spark)


STREAM_STATEFUL_DETECTOR_SQL = f"""
    WITH RECURSIVE {sql.USABLE_CTE},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY seq) AS n FROM usable),
    walk AS (
        SELECT n, seq, symbol, event_ts, 0::DOUBLE AS anchor_price, price FROM numbered WHERE n = 1
        UNION ALL
        SELECT t.n, t.seq, t.symbol, t.event_ts,
               if(anchor_price = 0 OR abs((w.price - anchor_price) / anchor_price) > 0.02, w.price, anchor_price),
               t.price
        FROM walk w JOIN numbered t ON t.symbol = w.symbol AND t.n = w.n + 1)
    SELECT seq, symbol, event_ts, anchor_price, price,
           (price - anchor_price) / nullif(anchor_price, 0) AS price_change_pct
    FROM walk WHERE abs(price_change_pct) > 0.02"""


def live_late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late ticks dropped by a momentum stream with a 1-second trigger and a 10-second watermark delay."""
    return trials.run_late_data_trial(
        read_table(spark, data_dir, INPUT_TOPIC), create_workspace(spark, "late-trial")
    ).dropped_ticks


LIVE_LATE_DROPS_SQL = f"""
    WITH {sql.DECODED_CTE},
    met AS (
        SELECT *, {sql.floor_us("us", 30)} + 30000000 AS end_us,
               max(us) OVER (ORDER BY {sql.floor_us("arrived_us", 1)}
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000000 AS closed_us
        FROM valid)
    SELECT seq, symbol, make_timestamp(us) AS event_ts, price, make_timestamp(arrived_us) AS arrived_at,
           make_timestamp(end_us) AS window_end, make_timestamp(closed_us) AS closed_until,
           (arrived_us - us) / 1000000 AS delay_seconds
    FROM met WHERE end_us <= closed_us"""


def live_processor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark latency, throughput and capture rate of the three default detectors on the same live feed."""
    messages, processors = read_tables(spark, data_dir, INPUT_TOPIC, "run_processors")
    return trials.benchmark_detectors(
        messages,
        create_workspace(spark, "race"),
        trials.build_default_detectors(processors),
    )
