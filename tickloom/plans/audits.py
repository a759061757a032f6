"""Data quality audits of the captured topics and tick delivery."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audit, sketches
from tickloom.plans import sql
from tickloom.plans.inputs import (
    read_both_topics,
    read_input_messages,
    read_output_messages,
    read_tick_history,
)
from tickloom.sources.tables import read_table


def feed_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize message count, duplicate timestamps, throughput, and first and latest message per run and topic."""
    return audit.summarize_feed(
        read_both_topics(spark, data_dir), by=["topic", "run_id"]
    )


FEED_MONITOR_JOB_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT topic, run_id, count(*) AS messages, count(DISTINCT [stamp]) AS unique_messages,
           count(*) - count(DISTINCT [stamp]) AS duplicates,
           coalesce(count(*) / nullif((max(arrived_us) - min(arrived_us)) / 1e6, 0), 0) AS messages_per_second,
           first(stamp ORDER BY seq) FILTER (stamp <> '') AS first_stamp,
           last(stamp ORDER BY seq) AS latest_stamp, last(payload ORDER BY seq) AS latest_payload
    FROM messages GROUP BY topic, run_id"""


def duplicate_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag input messages with duplicate timestamps and add running total, unique and duplicate counts."""
    return audit.flag_duplicates(read_input_messages(spark, data_dir))


DUPLICATE_FLAGS_SQL = f"""
    WITH {sql.MESSAGES_CTE},
    flagged AS (
        SELECT seq, stamp, row_number() OVER (PARTITION BY stamp ORDER BY seq) > 1 AS is_duplicate
        FROM messages WHERE topic = 'market_data')
    SELECT *, count(*) OVER w AS messages_so_far, count(*) FILTER (NOT is_duplicate) OVER w AS unique_so_far,
           count(*) FILTER (is_duplicate) OVER w AS duplicates_so_far
    FROM flagged WINDOW w AS (ORDER BY seq)"""


def run_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run's input feed against its configuration for volume, validity and symbol coverage."""
    return audit.compute_feed_coverage(
        read_table(spark, data_dir, "backtest_runs"),
        read_input_messages(spark, data_dir),
    )


RUN_FEED_COVERAGE_SQL = f"""
    WITH {sql.DECODED_CTE},
    configured AS (SELECT run_id, unnest(list_distinct(symbols)) AS symbol FROM backtest_runs),
    strays AS (SELECT run_id FROM valid ANTI JOIN configured USING (run_id, symbol)),
    silent AS (SELECT run_id FROM configured ANTI JOIN valid USING (run_id, symbol))
    SELECT run_id,
           len(list_distinct(symbols)) * ticks_per_second * (warmup_seconds::BIGINT + duration_seconds) AS planned,
           (SELECT count(*) FROM decoded WHERE run_id = r.run_id) AS messages,
           (SELECT count(*) FROM decoded d ANTI JOIN valid USING (seq) WHERE d.run_id = r.run_id) AS invalid,
           (SELECT count(*) FROM strays WHERE run_id = r.run_id) AS stray,
           (SELECT count(*) FROM silent WHERE run_id = r.run_id) AS silent_symbols
    FROM backtest_runs r"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each topic's payload fields and JSON types to detect schema drift."""
    return audit.profile_fields(read_both_topics(spark, data_dir), by=["topic"])


PAYLOAD_FIELD_PROFILE_SQL = f"""
    WITH {sql.MESSAGES_CTE},
    fields AS (
        SELECT topic, seq, field.key AS field_name, arg_max(field.type, field.id) AS kind
        FROM messages, json_each(doc) field GROUP BY ALL)
    SELECT topic, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS messages, min(seq) AS first_seq, max(seq) AS last_seq
    FROM fields GROUP BY ALL"""


def quote_spread_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's published quotes that are crossed, locked or not the expected 0.1% from their price."""
    return audit.audit_quotes(read_input_messages(spark, data_dir))


QUOTE_SPREAD_AUDIT_SQL = f"""
    WITH {sql.DECODED_CTE},
    quotes AS (SELECT symbol, price, {sql.number_field("bid")} AS bid, {sql.number_field("ask")} AS ask FROM valid)
    SELECT symbol, count(*) AS quotes, count(*) FILTER (bid > ask) AS crossed, count(*) FILTER (bid = ask) AS locked,
           count(*) FILTER (abs(bid - price * 0.999::DOUBLE) > 0.011 OR abs(ask - price * 1.001::DOUBLE) > 0.011)
               AS off_rule,
           max(ask - bid) AS max_spread
    FROM quotes WHERE bid IS NOT NULL AND ask IS NOT NULL GROUP BY symbol"""


def output_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's input ticks whose average was never published, published once or published more than once."""
    return audit.reconcile(
        read_input_messages(spark, data_dir), read_output_messages(spark, data_dir)
    )


OUTPUT_RECONCILIATION_SQL = f"""
    WITH {sql.MESSAGES_CTE},
    identified AS (SELECT * FROM messages WHERE symbol IS NOT NULL AND stamp IS NOT NULL),
    asked AS (SELECT DISTINCT run_id, symbol, stamp, true AS known FROM identified WHERE topic = 'market_data'),
    answered AS (
        SELECT run_id, symbol, stamp, count(*) AS answers
        FROM identified WHERE topic = 'momentum_events' AND sma IS NOT NULL GROUP BY ALL)
    SELECT run_id, count(known) AS inputs, count(known) FILTER (answers IS NULL) AS unanswered,
           count(known) FILTER (answers = 1) AS answered_once, count(known) FILTER (answers > 1) AS answered_more,
           count(answers) FILTER (known IS NULL) AS orphans
    FROM (SELECT DISTINCT run_id FROM messages)
    LEFT JOIN (SELECT * FROM asked FULL JOIN answered USING (run_id, symbol, stamp)) USING (run_id)
    GROUP BY run_id"""


def approx_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's daily and overall unique and duplicate timestamp counts in constant memory."""
    return sketches.estimate_duplicates(read_both_topics(spark, data_dir), by=["topic"])


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 delivery latency per hour."""
    return sketches.estimate_delay_percentiles(read_tick_history(spark, data_dir))


def approx_busy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that account for at least 1% of a day's ticks, with their estimated counts."""
    return sketches.estimate_heavy_hitters(read_tick_history(spark, data_dir))
