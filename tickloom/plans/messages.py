"""Publishing, decoding and inspecting JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.frames import tagged_union
from tickloom.jobs import intake
from tickloom.operators.audit import get_first_messages
from tickloom.operators.decoding import STATUS_OK, OTHER_SHAPE, Field, with_fields
from tickloom.operators.ticks import with_quotes
from tickloom.plans import sql
from tickloom.plans.inputs import (
    read_input_messages,
    read_output_messages,
    read_tick_history,
)
from tickloom.plans.prices import ROUNDED_PRICE_PATH_SQL, rounded_price_path
from tickloom.sources.storage import checkpoint_dataframe, create_workspace
from tickloom.sources.tables import INPUT_TOPIC, read_table
from tickloom.sources.topics import FolderTopic


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tick history in the detectors' wire format, and return the messages with their decoded values."""
    topic = FolderTopic(create_workspace(spark, "ticks"))
    intake.publish(read_tick_history(spark, data_dir), topic)
    return with_fields(
        topic.read(spark).select("seq", "message_key", "payload"),
        {
            "price": Field("price", "double"),
            "volume": Field("volume", "int"),
            "ts_text": "timestamp",
        },
    )


def publish_quoted_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cent-rounded prices with bid and ask from returns and start prices, then publish and read them back."""
    topic = FolderTopic(create_workspace(spark, "quotes"))
    intake.publish(
        with_quotes(checkpoint_dataframe(rounded_price_path(spark, data_dir))), topic
    )
    price_fields = {name: Field(name, "double") for name in ("price", "bid", "ask")}
    messages = topic.read(spark).select("seq", "message_key", "payload")
    return with_fields(messages, {"ts_text": "timestamp", **price_fields}).drop(
        "payload"
    )


PUBLISH_QUOTED_PATHS_SQL = f"""
    SELECT seq, symbol AS message_key, replace(strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS ts_text,
           price, printf('%.2f', price * 0.999::DOUBLE)::DOUBLE AS bid,
           printf('%.2f', price * 1.001::DOUBLE)::DOUBLE AS ask
    FROM ({ROUNDED_PRICE_PATH_SQL}) WHERE isfinite(price)"""


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the input topic into typed tick and quarantine tables, and return every message with its status."""
    tables = intake.store_decoded(
        read_input_messages(spark, data_dir),
        f"{create_workspace(spark, 'decoding')}/tables",
    )
    valid_ticks = tables.ticks.select(
        "seq", F.lit(STATUS_OK).alias("status"), *tables.ticks.columns[1:]
    )
    return valid_ticks.unionByName(
        tables.quarantine.drop("payload"), allowMissingColumns=True
    )


DECODE_TICKS_SQL = f"""
    WITH {sql.DECODED_CTE}
    SELECT seq, 'ok' AS status, symbol, price, {sql.integer_field("volume", "INT")} AS volume, ts_text,
           make_timestamp(us) AS event_ts, {sql.number_field("bid")} AS bid, {sql.number_field("ask")} AS ask
    FROM valid
    UNION ALL BY NAME
    SELECT seq, CASE WHEN doc IS NULL THEN 'malformed' WHEN symbol IS NULL THEN 'no_symbol'
                     WHEN price IS NULL THEN 'bad_price' ELSE 'bad_timestamp' END AS status
    FROM decoded ANTI JOIN valid USING (seq)"""


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract four JSON fields by name from the output topic, regardless of record type."""
    fields = {
        "symbol": "symbol",
        "ts_text": "timestamp",
        "start_text": "start",
        "sma": Field("sma", "double"),
    }
    return with_fields(read_output_messages(spark, data_dir), fields).select(
        "seq", *fields
    )


EXTRACT_FIELDS_SQL = f"""
    SELECT seq, {sql.text_field("symbol")} AS symbol, {sql.text_field("timestamp")} AS ts_text,
           {sql.text_field("start")} AS start_text, {sql.number_field("sma")} AS sma
    FROM {sql.json_objects_sql("momentum_events")}"""


def split_output_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the output topic into average, signal and quarantine tables, and return all rows tagged by record type."""
    tables = intake.store_by_record_type(
        read_output_messages(spark, data_dir),
        f"{create_workspace(spark, 'shapes')}/tables",
    )
    by_type = {
        "average": tables.averages,
        "signal": tables.signals,
        OTHER_SHAPE: tables.quarantine.drop("payload"),
    }
    records = tagged_union(by_type, "shape")
    return records.select("seq", *records.drop("seq").columns)


SPLIT_OUTPUT_TOPIC_SQL = f"""
    WITH fields AS (
        SELECT seq, {sql.string_field("symbol")} AS symbol,
               make_timestamp({sql.time_field_us("timestamp")}) AS event_ts,
               {sql.number_field("price")} AS price, {sql.number_field("sma")} AS sma,
               make_timestamp({sql.time_field_us("start")}) AS window_start,
               make_timestamp({sql.time_field_us("end")}) AS window_end,
               {sql.number_field("start_price")} AS start_price, {sql.number_field("end_price")} AS end_price,
               {sql.number_field("price_change_pct")} AS price_change_pct
        FROM {sql.json_objects_sql("momentum_events")}),
    signals AS (SELECT * FROM (SELECT seq, {sql.SIGNAL_COLUMNS} FROM fields) WHERE COLUMNS(*) IS NOT NULL),
    averages AS (
        SELECT * FROM (SELECT seq, symbol, event_ts, price, sma FROM fields ANTI JOIN signals USING (seq))
        WHERE COLUMNS(*) IS NOT NULL)
    SELECT seq, 'average' AS shape, * EXCLUDE (seq) FROM averages
    UNION ALL BY NAME SELECT 'signal' AS shape, * FROM signals
    UNION ALL BY NAME
    SELECT seq, 'other' AS shape FROM fields ANTI JOIN signals USING (seq) ANTI JOIN averages USING (seq)"""


def feed_head(spark: SparkSession, data_dir: str, limit: int | None = 500) -> DataFrame:
    """Return the input topic's first `limit` messages in arrival order, or all of them if `limit` is None or 0."""
    messages = read_table(spark, data_dir, INPUT_TOPIC)
    return get_first_messages(messages, limit).select(
        "message_no", "seq", "run_id", "payload"
    )


FEED_HEAD_SQL = """
    SELECT row_number() OVER (ORDER BY seq) AS message_no, seq, run_id, payload
    FROM market_data QUALIFY message_no <= 500"""
