"""Input helpers shared across plans."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.frames import tagged_union
from tickloom.session import shuffle_parallelism
from tickloom.sources.storage import create_workspace
from tickloom.sources.tables import INPUT_TOPIC, OUTPUT_TOPIC, read_table
from tickloom.sources.topics import stored_topic
from tickloom.streaming.queries import write_available_to_table

# Default time at which to split the history, for plans that stop and resume or train on earlier data.
CUTOVER = datetime(2026, 3, 5, tzinfo=UTC)

TOPICS = (INPUT_TOPIC, OUTPUT_TOPIC)


def read_tick_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def read_tick_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the tick history as a stream. Defaults to a single micro-batch, so no tick is late."""
    return stored_topic(data_dir, "ticks", files_per_batch).stream(spark)


def materialize_tick_stream(
    spark: SparkSession, data_dir: str, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Stream the tick history through `operator` into a new table and return that table's contents."""
    return write_available_to_table(
        operator(read_tick_stream(spark, data_dir)), create_workspace(spark, "stream")
    )


def read_input_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_topic(data_dir, INPUT_TOPIC).read(spark)


def read_output_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_topic(data_dir, OUTPUT_TOPIC).read(spark)


def read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the input and output topics, with a `topic` column identifying each message's source."""
    return tagged_union(
        {name: stored_topic(data_dir, name).read(spark) for name in TOPICS}, "topic"
    )


def read_both_topic_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both topics as one stream, with a limit on files per micro-batch and no ordering guarantee."""
    streams = {
        name: stored_topic(data_dir, name, shuffle_parallelism(spark)).stream(spark)
        for name in TOPICS
    }
    return tagged_union(streams, "topic")


def split_by_arrival(df: DataFrame, cutover: datetime) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that arrived before `cutover` and rows that arrived at or after it."""
    is_before_cutover = F.col("arrived_at") < cutover
    return df.filter(is_before_cutover), df.filter(~is_before_cutover)
