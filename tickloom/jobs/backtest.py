"""Backtest job that replays recorded feeds through their configured detectors."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.configured_runs import (
    PROCESSOR_COLUMNS,
    compute_detector_records,
)
from tickloom.operators.decoding import valid_ticks
from tickloom.operators.detectors import AVERAGE_FIELDS, SIGNAL_FIELDS, message_columns
from tickloom.sources.storage import StoragePath, checkpoint_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Result of a backtest: a `report` with one row per processor, the stored `outputs`, and the elapsed time."""

    report: DataFrame
    outputs: DataFrame
    messages: int
    seconds: float

    @property
    def throughput(self) -> float:
        """Messages replayed per second."""
        return self.messages / self.seconds


def run_backtest(
    messages: DataFrame, processors: DataFrame, output_path: str
) -> BacktestResult:
    """Replay each run's messages through its processors and write all output records as tagged JSON lines.

    `processors` must have the columns `processor_id`, `run_id`, `processor_name`, `kind`, `window_size` and
    `momentum_threshold`. The latest results are written to `<output_path>/records`, readable by any JSON reader.
    Previous results are moved under `<output_path>/_replaced`, which Spark's readers ignore.
    """
    start_time = time.perf_counter()
    spark = messages.sparkSession
    ticks = checkpoint_dataframe(
        valid_ticks(messages).select(
            "run_id", "seq", "symbol", "price", "ts_text", "event_ts"
        )
    )
    records = compute_detector_records(ticks, processors).select(
        *PROCESSOR_COLUMNS, *message_columns(AVERAGE_FIELDS | SIGNAL_FIELDS)
    )
    records_dir = StoragePath(spark, f"{output_path}/records")
    staging_dir = records_dir.draft()
    records.write.json(staging_dir.path)
    if records_dir.exists():
        records_dir.move_to(
            StoragePath(spark, f"{output_path}/_replaced/{time.time_ns()}")
        )
    staging_dir.move_to(records_dir)
    elapsed_seconds = time.perf_counter() - start_time

    outputs = spark.read.schema(records.schema).json(records_dir.path)
    result = BacktestResult(
        _report(messages, processors, outputs),
        outputs,
        messages.count(),
        elapsed_seconds,
    )
    log.info(
        "replayed %d messages in %.2f s, %.0f per second",
        result.messages,
        elapsed_seconds,
        result.throughput,
    )
    return result


def _report(
    messages: DataFrame, processors: DataFrame, outputs: DataFrame
) -> DataFrame:
    message_counts = messages.groupBy("run_id").agg(F.count("*").alias("messages"))
    output_stats = outputs.groupBy("processor_id").agg(
        F.count("*").alias("outputs"),
        F.sum(F.abs(F.coalesce("sma", "price_change_pct"))).alias("output_total"),
    )
    return (
        processors.join(message_counts, "run_id", "left")
        .join(output_stats, "processor_id", "left")
        .select(
            *PROCESSOR_COLUMNS,
            *(
                F.zeroifnull(name).alias(name)
                for name in ("messages", "outputs", "output_total")
            ),
        )
    )
