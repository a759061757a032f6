"""Backtests and processor performance metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backtest import run_backtest
from tickloom.operators import metrics, progress
from tickloom.plans import sql
from tickloom.plans.inputs import read_input_messages
from tickloom.sources.storage import create_workspace
from tickloom.sources.tables import INPUT_TOPIC, read_table, read_tables

_POLLS = """polls AS (
    SELECT *, if(messages_processed > 0, total_time / messages_processed, 0) AS avg_processing_time,
           if(total_time > 0, messages_processed / total_time, 0) AS throughput
    FROM (SELECT DISTINCT processor_id, batch_no, messages_processed,
                 if(isfinite(total_time), total_time, 0) AS total_time
          FROM batch_log))"""

_SAMPLES = f"""samples AS (
    SELECT *, row_number() OVER (PARTITION BY processor_id, query_run, batch_id ORDER BY sampled_at, report_id) = 1
              AS is_first
    FROM (SELECT *, {sql.string_field("runId")} AS query_run, {sql.integer_field("batchId")} AS batch_id,
                 {sql.integer_field("numInputRows")} AS messages_processed
          FROM {sql.json_objects_sql("progress_reports", "report")})
    WHERE query_run IS NOT NULL AND batch_id IS NOT NULL AND messages_processed IS NOT NULL)"""


def backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every run through its configured detectors, store their records, and count them per processor."""
    processors = read_table(spark, data_dir, "run_processors")
    return run_backtest(
        read_input_messages(spark, data_dir),
        processors,
        create_workspace(spark, "backtest"),
    ).report


BACKTEST_JOB_SQL = f"""
    WITH {sql.DECODED_CTE},
    fed AS (
        SELECT *, coalesce(window_size, if(kind = 'momentum', 30, 10)) AS size,
               coalesce(momentum_threshold, 0.02) AS threshold
        FROM run_processors JOIN valid USING (run_id) WHERE size >= 1),
    windows AS {sql.windows_sql("fed", "size", "processor_id, kind, threshold, symbol")},
    figures AS (
        SELECT processor_id, {sql.cent_mean("size", "seq", "processor_id, symbol")} AS figure
        FROM fed WHERE kind = 'moving_average'
        UNION ALL SELECT processor_id, mean_price FROM windows WHERE kind = 'window_average'
        UNION ALL SELECT processor_id, price_change_pct FROM windows
                  WHERE kind = 'momentum' AND abs(price_change_pct) > threshold),
    fed_counts AS (SELECT run_id, count(*) AS n FROM market_data GROUP BY run_id)
    SELECT processor_id, run_id, processor_name, coalesce(n, 0) AS messages, count(figure) AS outputs,
           coalesce(sum(abs(figure)), 0) AS output_total
    FROM run_processors LEFT JOIN fed_counts USING (run_id) LEFT JOIN figures USING (processor_id) GROUP BY ALL"""


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mean latency, mean throughput and capture rate for each processor in each run."""
    tables = read_tables(
        spark, data_dir, "run_processors", "backtest_runs", "batch_log", INPUT_TOPIC
    )
    return metrics.summarize_runs(*tables)


BACKTEST_SUMMARY_SQL = f"""
    WITH {_POLLS}, fed AS (SELECT run_id, count(*) AS n FROM market_data GROUP BY run_id)
    SELECT processor_id, run_id, processor_name, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS run_seconds,
           coalesce(n, 0) AS produced, count(batch_no) AS polls, sum(messages_processed)::BIGINT AS processed,
           avg(1000 * avg_processing_time) AS avg_latency_ms, avg(throughput) AS avg_throughput,
           100 * sum(messages_processed) / min(n) AS capture_rate
    FROM run_processors LEFT JOIN backtest_runs USING (run_id) LEFT JOIN fed USING (run_id)
    LEFT JOIN polls USING (processor_id) GROUP BY ALL"""


def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the batch size, latency (seconds per message) and throughput (messages per second) of every poll."""
    return metrics.compute_batch_metrics(read_table(spark, data_dir, "batch_log"))


BATCH_METRICS_SQL = f"WITH {_POLLS} SELECT * FROM polls"


def performance_test_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each processor's latency and throughput over its first ten polls, stopping at the first empty poll."""
    return metrics.totals_until_idle(read_table(spark, data_dir, "batch_log"))


PERFORMANCE_TEST_TOTALS_SQL = f"""
    WITH {_POLLS},
    marked AS (
        SELECT *, row_number() OVER w <= 10 AND bool_and(messages_processed <> 0) OVER w AS kept
        FROM polls WINDOW w AS (PARTITION BY processor_id ORDER BY batch_no)),
    totals AS (
        SELECT processor_id, count(*) FILTER (kept) AS batches,
               coalesce(sum(messages_processed) FILTER (kept), 0)::BIGINT AS n,
               coalesce(sum(total_time ORDER BY batch_no) FILTER (kept), 0) AS seconds,
               coalesce(list(messages_processed ORDER BY batch_no) FILTER (kept), []) AS batch_sizes,
               coalesce(list(total_time ORDER BY batch_no) FILTER (kept), []) AS batch_processing_times
        FROM marked GROUP BY processor_id)
    SELECT processor_id, batches, n AS messages_processed, seconds AS total_time,
           if(n > 0, seconds / n, 0) AS avg_processing_time, if(seconds > 0, n / seconds, 0) AS throughput,
           batch_sizes, batch_processing_times
    FROM totals"""


def processor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare throughput and p50/p95 poll duration across detector kinds at each feed rate."""
    return metrics.compare_detector_kinds(
        *read_tables(spark, data_dir, "run_processors", "backtest_runs", "batch_log")
    )


PROCESSOR_COMPARISON_SQL = f"""
    WITH {_POLLS},
    ranked AS (
        SELECT *, count(*) OVER (PARTITION BY kind, ticks_per_second ORDER BY total_time) AS not_above,
               count(*) OVER (PARTITION BY kind, ticks_per_second) AS n
        FROM polls JOIN run_processors USING (processor_id) JOIN backtest_runs USING (run_id)
        WHERE messages_processed > 0)
    SELECT kind, ticks_per_second, count(DISTINCT processor_id) AS processors, count(*) AS polls,
           sum(messages_processed)::BIGINT AS messages,
           if(sum(total_time) > 0, sum(messages_processed) / sum(total_time), 0) AS throughput,
           min(total_time) FILTER (100 * not_above >= 50 * n) AS p50_time,
           min(total_time) FILTER (100 * not_above >= 95 * n) AS p95_time
    FROM ranked GROUP BY kind, ticks_per_second"""


def progress_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct a batch log by deduplicating the streaming detectors' sampled progress reports."""
    return progress.deduplicate_batches(read_table(spark, data_dir, "progress_reports"))


PROGRESS_BATCHES_SQL = f"""
    WITH {_SAMPLES}
    SELECT processor_id, query_run, batch_id, messages_processed,
           coalesce({sql.number_field("durationMs.triggerExecution")} / 1000, 0) AS total_time,
           coalesce({sql.number_field("processedRowsPerSecond")}, 0) AS throughput
    FROM samples WHERE is_first"""


def progress_sampling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much progress sampling overcounts and undercounts each query's input, and sum reported late rows."""
    return progress.sampling_errors(read_table(spark, data_dir, "progress_reports"))


PROGRESS_SAMPLING_AUDIT_SQL = f"""
    WITH {_SAMPLES},
    drops AS (
        SELECT report_id, sum({sql.integer_field("numRowsDroppedByWatermark")}) AS late
        FROM (SELECT report_id, unnest(json_extract(doc, '$.stateOperators[*]')) AS doc FROM samples)
        GROUP BY report_id)
    SELECT processor_id, query_run, count(*) AS samples, count(DISTINCT batch_id) AS batches,
           max(batch_id) - min(batch_id) + 1 - batches AS skipped_batches,
           sum(messages_processed)::BIGINT AS rows_sampled,
           (sum(messages_processed) FILTER (is_first))::BIGINT AS rows_once,
           coalesce(sum(late) FILTER (is_first), 0)::BIGINT AS late_rows
    FROM samples LEFT JOIN drops USING (report_id) GROUP BY processor_id, query_run"""
