"""Parse streaming query progress reports into tables.

The input has one row per sample of a query's latest progress: `report_id`, `processor_id`, `sampled_at` and
the JSON `report`. A batch may be sampled multiple times or missed entirely.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.payloads import (
    json_integer_or_null,
    json_string_or_null,
    with_parsed_record,
)

_REPORT_SCHEMA = (
    "struct<runId: variant, batchId: bigint, numInputRows: bigint, processedRowsPerSecond: double, "
    "durationMs: struct<triggerExecution: double>, stateOperators: array<variant>>"
)


def _aggregate_batch_samples(reports: DataFrame) -> DataFrame:
    """Return one row per sampled batch, with its `first` sample and totals over all its samples."""
    late_rows = F.aggregate(
        "record.stateOperators",
        F.lit(0).cast("long"),
        lambda acc, operator: acc
        + F.zeroifnull(
            json_integer_or_null(
                F.try_variant_get(operator, "$.numRowsDroppedByWatermark", "variant")
            )
        ),
    )
    sample = F.struct(
        "sampled_at",
        "report_id",
        F.col("record.numInputRows").alias("messages_processed"),
        F.zeroifnull(F.col("record.durationMs.triggerExecution") / 1000).alias(
            "total_time"
        ),
        F.zeroifnull("record.processedRowsPerSecond").alias("throughput"),
        F.zeroifnull(late_rows).alias("late_rows"),
    )
    return (
        with_parsed_record(reports, _REPORT_SCHEMA, "report")
        .select(
            "processor_id",
            json_string_or_null("record.runId").alias("query_run"),
            F.col("record.batchId").alias("batch_id"),
            F.col("record.numInputRows").alias("rows"),
            sample.alias("sample"),
        )
        .dropna(subset=["query_run", "batch_id", "rows"])
        .groupBy("processor_id", "query_run", "batch_id")
        .agg(
            F.min("sample").alias("first"),
            F.count("*").alias("samples"),
            F.sum("rows").alias("rows_sampled"),
        )
    )


def deduplicate_batches(reports: DataFrame) -> DataFrame:
    """Return one row per batch, with the size, duration in seconds and throughput from its earliest sample."""
    return _aggregate_batch_samples(reports).select(
        "processor_id",
        "query_run",
        "batch_id",
        "first.messages_processed",
        "first.total_time",
        "first.throughput",
    )


def sampling_errors(reports: DataFrame) -> DataFrame:
    """Compare raw sample totals with deduplicated batch totals for each query run."""
    batch_count = F.count("*")
    return (
        _aggregate_batch_samples(reports)
        .groupBy("processor_id", "query_run")
        .agg(
            F.sum("samples").alias("samples"),
            batch_count.alias("batches"),
            (F.max("batch_id") - F.min("batch_id") + 1 - batch_count).alias(
                "skipped_batches"
            ),
            F.sum("rows_sampled").alias("rows_sampled"),
            F.sum("first.messages_processed").alias("rows_once"),
            F.sum("first.late_rows").alias("late_rows"),
        )
    )
