"""Models trained on the tick history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import learning, tuning
from tickloom.plans import sql
from tickloom.plans.inputs import CUTOVER, read_tick_history
from tickloom.sources.tables import read_table


def trend_strength_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's returns on a 100-second sine wave. The coefficient is near zero for a random walk."""
    return learning.fit_trend_strengths(read_table(spark, data_dir, "tick_returns"))


TREND_STRENGTH_FIT_SQL = f"""
    WITH {sql.STEPS_CTE},
    waved AS (
        SELECT *, (us - {sql.floor_us("us", 100)}) // 1000000 AS s, sin(2 * pi() * s / 100) AS wave FROM steps),
    fitted AS (
        SELECT symbol, sum(wave * step_return) / sum(wave * wave) AS strength
        FROM waved GROUP BY symbol HAVING count(*) FILTER (s NOT IN (0, 50)) >= 20)
    SELECT symbol, count(*) AS step_count, strength, sqrt(avg(pow(step_return - strength * wave, 2))) AS rmse
    FROM waved JOIN fitted USING (symbol) GROUP BY ALL"""


def threshold_calibration(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Calibrate per-symbol thresholds on data before `cutover` and compare later signal counts against a fixed 2%."""
    return learning.calibrate_thresholds(
        learning.window_moves(read_tick_history(spark, data_dir)), cutover
    )


THRESHOLD_CALIBRATION_SQL = f"""
    WITH {sql.WINDOWS_CTE},
    moves AS (
        SELECT symbol, abs(price_change_pct) AS size, start_us < {sql.CUTOVER_US} AS past
        FROM windows WHERE tick_count > 1 AND start_price <> 0),
    learned AS (
        SELECT symbol, count(*) FILTER (past) AS train_windows,
               if(train_windows < 20, 0.02, (list(size ORDER BY size) FILTER (past))[(95 * train_windows + 99) // 100])
                   AS threshold
        FROM moves GROUP BY symbol)
    SELECT symbol, train_windows, threshold, count(*) FILTER (NOT past) AS test_windows,
           count(*) FILTER (NOT past AND size > threshold) AS learned_signals,
           count(*) FILTER (NOT past AND size > 0.02) AS fixed_signals
    FROM moves JOIN learned USING (symbol) GROUP BY ALL"""


def next_window_direction(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Train on ticks before `cutover` and predict the probability of a next-window price rise from `cutover` on."""
    return learning.forecast_directions(read_tick_history(spark, data_dir), cutover)


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into three clusters by signal and flat-window rates, so each can share detector settings."""
    return learning.cluster_by_behaviour(
        learning.window_moves(read_tick_history(spark, data_dir))
    )


def walk_forward_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each symbol's momentum parameters daily on prior days and compare wins and losses with the defaults."""
    return tuning.walk_forward(read_tick_history(spark, data_dir))


WALK_FORWARD_TUNING_SQL = f"""
    WITH {sql.USABLE_CTE},
    sized AS (SELECT *, unnest([10, 30, 60]) AS length FROM usable),
    windows AS {sql.windows_sql("sized", "length", "symbol, length")},
    outcomes AS (
        SELECT n.symbol, n.window_start::DATE AS event_date, n.length AS window_seconds,
               unnest([50, 100, 200, 500]) AS threshold_bp, abs(s.price_change_pct) AS move,
               sign(s.price_change_pct) * sign(n.price_change_pct) AS result
        FROM windows n LEFT JOIN windows s ON s.symbol = n.symbol AND s.length = n.length AND s.end_us = n.start_us),
    days AS (
        SELECT symbol, event_date, window_seconds, threshold_bp,
               (window_seconds, threshold_bp) = (30, 200) AS is_default,
               count(*) FILTER (move > threshold_bp / 10000 AND result > 0) AS wins,
               count(*) FILTER (move > threshold_bp / 10000 AND result < 0) AS losses
        FROM outcomes GROUP BY ALL),
    scored AS (
        SELECT *, sum(wins - losses) OVER (PARTITION BY symbol, window_seconds, threshold_bp ORDER BY event_date)
                  - (wins - losses) AS past
        FROM days)
    SELECT symbol, event_date, window_seconds, threshold_bp, wins, losses,
           max(wins) FILTER (is_default) OVER day AS default_wins,
           max(losses) FILTER (is_default) OVER day AS default_losses
    FROM scored WHERE past > 0 OR is_default
    WINDOW day AS (PARTITION BY symbol, event_date)
    QUALIFY row_number() OVER (day ORDER BY past DESC, window_seconds, threshold_bp) = 1"""
