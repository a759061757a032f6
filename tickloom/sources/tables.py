"""Schemas and readers for the standard tables, each stored as a `<name>.parquet` file or folder in a data folder."""

from pyspark.sql import DataFrame, SparkSession

CAPTURED_MESSAGE_SCHEMA = "seq bigint, run_id bigint, partition_no int, offset_no bigint, arrived_at timestamp, payload string"

SCHEMAS = {
    "ticks": "seq bigint, symbol string, price double, volume int, event_ts timestamp, arrived_at timestamp",
    "market_data": CAPTURED_MESSAGE_SCHEMA,
    "momentum_events": CAPTURED_MESSAGE_SCHEMA,
    "tick_returns": "seq bigint, symbol string, event_ts timestamp, step_return double",
    "start_prices": "symbol string, start_price double",
    "backtest_runs": (
        "run_id bigint, started_at timestamp, ended_at timestamp, duration_seconds int, warmup_seconds int, "
        "ticks_per_second int, symbols array<string>"
    ),
    "run_processors": (
        "processor_id bigint, run_id bigint, processor_name string, kind string, window_size int, "
        "momentum_threshold double"
    ),
    "batch_log": (
        "processor_id bigint, batch_no bigint, polled_at timestamp, messages_processed bigint, "
        "total_time double"
    ),
    "offset_commits": "processor_id bigint, partition_no int, next_offset bigint, committed_at timestamp",
    "progress_reports": "report_id bigint, processor_id bigint, sampled_at timestamp, report string",
}

INPUT_TOPIC = "market_data"
OUTPUT_TOPIC = "momentum_events"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, using the predefined schema for standard tables and inferring it for all others."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
