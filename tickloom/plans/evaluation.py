"""Plans that evaluate the reliability of momentum signals."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import evaluation, lateness
from tickloom.plans import sql
from tickloom.plans.inputs import read_tick_history

HORIZON_SECONDS = (30, 60, 300)
CANDIDATE_DELAYS = (0, 10, 30, 60, 300)


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's 30-, 60- and 300-second forward returns and whether they match its direction."""
    return evaluation.compute_forward_returns(
        read_tick_history(spark, data_dir), HORIZON_SECONDS
    )


SIGNAL_FORWARD_RETURNS_SQL = f"""
    WITH {sql.SIGNALS_CTE},
    asked AS (SELECT *, unnest([30, 60, 300]) AS horizon_seconds FROM signals),
    found AS (
        SELECT s.symbol, window_start, horizon_seconds, price_change_pct, end_price,
               last(price ORDER BY us, seq) AS later_price
        FROM asked s
        LEFT JOIN usable t ON t.symbol = s.symbol AND us >= end_us AND us < end_us + horizon_seconds * 1000000
        GROUP BY ALL)
    SELECT *, (later_price - end_price) / nullif(end_price, 0) AS forward_return,
           sign(forward_return) = sign(price_change_pct) AS continued
    FROM found"""


def signal_profit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading one unit per signal for one window, returning profit, cumulative profit and drawdown."""
    return evaluation.compute_profit_curves(read_tick_history(spark, data_dir))


SIGNAL_PROFIT_CURVE_SQL = f"""
    WITH {sql.SIGNALS_CTE},
    positions AS (
        SELECT s.symbol, n.window_start, if(s.price_change_pct > 0, 1, -1) AS side,
               (side * ({sql.cents("n.end_price")} - {sql.cents("n.start_price")}))::BIGINT AS profit_cents
        FROM signals s JOIN windows n ON n.symbol = s.symbol AND n.start_us = s.end_us),
    totals AS (
        SELECT *, (sum(profit_cents) OVER (PARTITION BY symbol ORDER BY window_start))::BIGINT AS total_cents
        FROM positions)
    SELECT *, greatest(max(total_cents) OVER (PARTITION BY symbol ORDER BY window_start), 0) - total_cents
              AS drawdown_cents
    FROM totals"""


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the momentum and moving average deviation detectors flag the same windows, per symbol."""
    return evaluation.compute_detector_agreement(read_tick_history(spark, data_dir))


DETECTOR_AGREEMENT_SQL = f"""
    WITH {sql.WINDOWS_CTE},
    averaged AS (SELECT *, {sql.cent_mean(30)} AS sma FROM usable),
    deviating AS (
        SELECT DISTINCT symbol, {sql.floor_us("us", 30)} AS start_us, true AS deviates
        FROM averaged WHERE abs((price - sma) / nullif(sma, 0)) > 0.02),
    verdicts AS (
        SELECT symbol, coalesce(abs(price_change_pct) > 0.02, false) AS m, coalesce(deviates, false) AS a
        FROM windows LEFT JOIN deviating USING (symbol, start_us))
    SELECT symbol, count(*) FILTER (m AND a) AS both_fired, count(*) FILTER (m AND NOT a) AS momentum_only,
           count(*) FILTER (a AND NOT m) AS average_only, count(*) FILTER (NOT m AND NOT a) AS neither_fired
    FROM verdicts GROUP BY symbol"""


def lateness_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dropped late ticks and affected windows for five candidate watermark delays, to help choose one."""
    return lateness.estimate_late_drops(
        read_tick_history(spark, data_dir), CANDIDATE_DELAYS
    )


LATENESS_SWEEP_SQL = f"""
    WITH {sql.USABLE_CTE},
    fronted AS (
        SELECT *, {sql.floor_us("us", 30)} + 30000000 AS end_us,
               max(us) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
        FROM usable)
    SELECT delay_seconds, count(seq) AS tick_count,
           count(*) FILTER (us < front - delay_seconds * 1000000) AS behind,
           count(*) FILTER (end_us <= front - delay_seconds * 1000000) AS dropped,
           count(DISTINCT (symbol, end_us)) FILTER (end_us <= front - delay_seconds * 1000000) AS windows_hit
    FROM unnest([0, 10, 30, 60, 300]) d(delay_seconds)
    LEFT JOIN (SELECT *, unnest([0, 10, 30, 60, 300]) AS delay_seconds FROM fronted) USING (delay_seconds)
    GROUP BY delay_seconds"""


def arrival_order_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows that a detector would misclassify if it used arrival order instead of event-time order."""
    return lateness.find_order_dependent_windows(read_tick_history(spark, data_dir))


ARRIVAL_ORDER_EFFECT_SQL = f"""
    WITH {sql.WINDOWS_CTE},
    arrivals AS (
        SELECT symbol, {sql.floor_us("us", 30)} AS start_us,
               (arg_max(price, seq) - arg_min(price, seq)) / nullif(arg_min(price, seq), 0) AS arrival_change
        FROM usable GROUP BY ALL)
    SELECT symbol, window_start, price_change_pct AS event_change, arrival_change,
           CASE WHEN event_change > 0.02 THEN 'up' WHEN event_change < -0.02 THEN 'down' ELSE 'none' END
               AS event_verdict,
           CASE WHEN arrival_change > 0.02 THEN 'up' WHEN arrival_change < -0.02 THEN 'down' ELSE 'none' END
               AS arrival_verdict
    FROM windows JOIN arrivals USING (symbol, start_us) WHERE event_verdict <> arrival_verdict"""
