"""Jobs that run detectors and build bars over historical ticks, and store the results."""

import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import utc_date
from tickloom.operators.bars import build_bars
from tickloom.operators.detectors import combine
from tickloom.operators.rules import RecordRule, map_records
from tickloom.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

BAR_SECONDS = (30, 300, 3600)


class RuleResult(NamedTuple):
    records: DataFrame
    inputs: int


def run_rule(
    df: DataFrame, rule: RecordRule, schema: StructType | str, path: str
) -> RuleResult:
    """Store a per-record rule's output and count its input rows in the same pass, including those with no output."""
    observation = Observation()
    table = SnapshotTable(df.sparkSession, path)
    table.write(
        map_records(df.observe(observation, F.count("*").alias("inputs")), rule, schema)
    )
    log.info("the rule was given %d records", observation.get["inputs"])
    return RuleResult(table.read(), observation.get["inputs"])


def run_detectors(
    ticks: DataFrame,
    detectors: Mapping[str, Callable[[DataFrame], DataFrame]],
    path: str,
) -> DataFrame:
    """Write all detector output to one table, with the detector name in `processor`, and return its contents."""
    table = SnapshotTable(ticks.sparkSession, path)
    table.write(combine(ticks, detectors))
    return table.read()


def bar_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the bar table. Filters on `bar_date` or `bar_seconds` benefit from partition pruning."""
    return SnapshotTable(spark, path, partition_by=["bar_date", "bar_seconds"])


def store_bars(
    ticks: DataFrame, path: str, lengths: Sequence[int] = BAR_SECONDS
) -> SnapshotTable:
    """Build bars from complete UTC days of ticks and overwrite the matching date partitions."""
    table = bar_table(ticks.sparkSession, path)
    table.write(
        build_bars(ticks, lengths).withColumn("bar_date", utc_date("bar_start"))
    )
    return table
