"""Offset gaps, committed offsets and consumer lag for the captured topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.frames import tagged_union
from tickloom.operators import offsets
from tickloom.operators.detectors import MovingAverage
from tickloom.plans import sql
from tickloom.plans.inputs import TOPICS
from tickloom.sources.tables import INPUT_TOPIC, read_table, read_tables


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from the captured messages for each topic, run and partition."""
    messages = tagged_union(
        {name: read_table(spark, data_dir, name) for name in TOPICS}, "topic"
    )
    return offsets.find_offset_gaps(messages, ["topic", *offsets.PARTITION_KEYS])


OFFSET_GAPS_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT topic, run_id, partition_no,
           lag(offset_no, 1, -1) OVER (PARTITION BY topic, run_id, partition_no ORDER BY offset_no) + 1
               AS first_missing,
           offset_no - 1 AS last_missing, offset_no - first_missing AS missing
    FROM messages WHERE offset_no >= 0 QUALIFY missing > 0"""


def resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages each moving-average processor would read if it resumed from its committed offsets."""
    processors, commits, messages = read_tables(
        spark, data_dir, "run_processors", "offset_commits", INPUT_TOPIC
    )
    return offsets.unread_messages(
        processors.filter(F.col("kind") == MovingAverage.kind), commits, messages
    )


RESUME_FROM_COMMITS_SQL = """
    WITH positions AS (
        SELECT processor_id, partition_no, last(next_offset ORDER BY committed_at, next_offset) AS next_offset
        FROM offset_commits GROUP BY ALL)
    SELECT processor_id, seq, partition_no, offset_no
    FROM run_processors JOIN market_data USING (run_id) LEFT JOIN positions USING (processor_id, partition_no)
    WHERE kind = 'moving_average' AND (next_offset IS NULL OR offset_no >= next_offset)"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each processor's consumer lag, in messages, at every offset commit."""
    return offsets.lag_at_commits(
        *read_tables(spark, data_dir, "run_processors", "offset_commits", INPUT_TOPIC)
    )


CONSUMER_LAG_SQL = """
    SELECT c.processor_id, c.partition_no, make_timestamp(epoch_us(c.committed_at)) AS committed_at, next_offset,
           coalesce(max(offset_no) + 1, 0) AS end_offset, end_offset - next_offset AS lag_messages
    FROM offset_commits c JOIN run_processors p USING (processor_id)
    LEFT JOIN market_data m
           ON m.run_id = p.run_id AND m.partition_no = c.partition_no AND m.arrived_at <= c.committed_at
    GROUP BY c.processor_id, c.partition_no, c.committed_at, next_offset"""
