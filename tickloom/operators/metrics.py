"""Latency, throughput and capture rate, from a log with one row per processor and polled batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import TEST_BATCHES
from tickloom.functions.numbers import finite_or_null, ratio_or_zero
from tickloom.functions.times import seconds_between
from tickloom.operators.quantiles import exact_percentiles
from tickloom.operators.skew import join_lookup
from tickloom.sources.storage import checkpoint_dataframe


def _rate_columns() -> dict[str, Column]:
    return {
        "avg_processing_time": ratio_or_zero("total_time", "messages_processed"),
        "throughput": ratio_or_zero("messages_processed", "total_time"),
    }


def deduplicate_polls(batch_log: DataFrame) -> DataFrame:
    """Deduplicate polls after replacing a null or non-finite `total_time` with 0."""
    seconds = F.coalesce(finite_or_null("total_time"), F.lit(0.0))
    return batch_log.select(
        "processor_id", "batch_no", "messages_processed", seconds.alias("total_time")
    ).distinct()


def compute_batch_metrics(batch_log: DataFrame) -> DataFrame:
    """Compute each poll's seconds per message and messages per second, using 0 if the denominator is not positive."""
    return deduplicate_polls(batch_log).withColumns(_rate_columns())


def totals_until_idle(
    batch_log: DataFrame, max_batches: int = TEST_BATCHES
) -> DataFrame:
    """Sum each processor's first `max_batches` polls up to the first empty one. Rates are ratios of the sums."""
    row_number = F.row_number().over(
        Window.partitionBy("processor_id").orderBy("batch_no")
    )
    sorted_polls = F.sort_array(
        F.collect_list(F.struct("batch_no", "messages_processed", "total_time"))
    )
    first_empty_position = F.array_position(
        F.array_append("polls.messages_processed", 0), 0
    )
    batch_sizes = F.col("kept.messages_processed")
    batch_durations = F.col("kept.total_time")
    return (
        deduplicate_polls(batch_log)
        .withColumn("number", row_number)
        .filter(F.col("number") <= max_batches)
        .groupBy("processor_id")
        .agg(sorted_polls.alias("polls"))
        .withColumn("kept", F.slice("polls", 1, (first_empty_position - 1).cast("int")))
        .withColumns(
            {
                "messages_processed": F.aggregate(
                    batch_sizes, F.lit(0).cast("long"), lambda acc, x: acc + x
                ),
                "total_time": F.aggregate(
                    batch_durations, F.lit(0.0), lambda acc, x: acc + x
                ),
            }
        )
        .select(
            "processor_id",
            F.size("kept").cast("long").alias("batches"),
            "messages_processed",
            "total_time",
            *(rate.alias(name) for name, rate in _rate_columns().items()),
            batch_sizes.alias("batch_sizes"),
            batch_durations.alias("batch_processing_times"),
        )
    )


def with_performance(processors: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Add poll count, messages processed, mean rates and capture rate to each processor.

    `processors` must have a `produced` column. Rates are averaged over all polls, with empty polls counted as zero.
    """
    poll_stats = (
        compute_batch_metrics(batch_log)
        .groupBy("processor_id")
        .agg(
            F.count("*").alias("polls"),
            F.sum("messages_processed").alias("processed"),
            (F.avg("avg_processing_time") * 1000).alias("avg_latency_ms"),
            F.avg("throughput").alias("avg_throughput"),
        )
    )
    return processors.join(poll_stats, "processor_id", "left").withColumns(
        {
            "polls": F.coalesce("polls", F.lit(0)),
            "capture_rate": F.try_divide(F.col("processed") * 100.0, "produced"),
        }
    )


def summarize_runs(
    processors: DataFrame, runs: DataFrame, batch_log: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return every configured processor with its run's duration and message count, and its performance metrics."""
    durations = runs.select(
        "run_id", seconds_between("started_at", "ended_at").alias("run_seconds")
    )
    message_counts = messages.groupBy("run_id").count()
    enriched_processors = (
        processors.join(durations, "run_id", "left")
        .join(message_counts, "run_id", "left")
        .select(
            "processor_id",
            "run_id",
            "processor_name",
            "run_seconds",
            F.coalesce("count", F.lit(0)).alias("produced"),
        )
    )
    return with_performance(enriched_processors, batch_log)


def compare_detector_kinds(
    processors: DataFrame, runs: DataFrame, batch_log: DataFrame
) -> DataFrame:
    """Compute throughput and exact p50 and p95 durations of non-empty polls, per detector kind and feed rate."""
    keys = ["kind", "ticks_per_second"]
    settings = processors.join(runs, "run_id").select("processor_id", *keys)
    non_empty_polls = deduplicate_polls(batch_log).filter(
        F.col("messages_processed") > 0
    )
    polls = checkpoint_dataframe(join_lookup(non_empty_polls, settings, "processor_id"))
    totals = polls.groupBy(*keys).agg(
        F.count_distinct("processor_id").alias("processors"),
        F.count("*").alias("polls"),
        F.sum("messages_processed").alias("messages"),
        ratio_or_zero(F.sum("messages_processed"), F.sum("total_time")).alias(
            "throughput"
        ),
    )
    return totals.join(
        exact_percentiles(polls, keys, "total_time", {"p50_time": 50, "p95_time": 95}),
        keys,
    )
