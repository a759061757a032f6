"""Windowed and moving averages over the tick history."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import averages, windows
from tickloom.plans import sql
from tickloom.plans.inputs import read_tick_history


def window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price and last tick per symbol and 10-second window."""
    return windows.window_averages(read_tick_history(spark, data_dir)).drop("seq")


WINDOW_AVERAGE_SQL = f"""
    WITH {sql.USABLE_CTE}
    SELECT w.symbol, window_start, tick_count, event_ts, price, mean_price AS sma
    FROM {sql.windows_sql("usable", 10)} w JOIN usable ON seq = last_seq"""


def window_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the ordered prices in each 30-second window, for inspecting what triggered a signal."""
    return windows.window_price_lists(read_tick_history(spark, data_dir))


WINDOW_PRICES_SQL = f"""
    WITH {sql.USABLE_CTE}
    SELECT symbol, make_timestamp({sql.floor_us("us", 30)}) AS window_start, count(*) AS tick_count,
           first(price ORDER BY us, seq) AS start_price, last(price ORDER BY us, seq) AS end_price,
           list(price ORDER BY us, seq) AS prices
    FROM usable GROUP BY ALL"""


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its symbol's 10-tick simple moving average, rounded to the nearest cent."""
    return averages.moving_averages(read_tick_history(spark, data_dir))


MOVING_AVERAGE_SQL = f"""
    WITH {sql.USABLE_CTE} SELECT seq, symbol, event_ts, price, {sql.cent_mean(10)} AS sma FROM usable"""


def average_deviation_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ticks whose price deviates by more than 2% from their symbol's 30-tick moving average."""
    return averages.detect_deviations(read_tick_history(spark, data_dir))


AVERAGE_DEVIATION_SIGNALS_SQL = f"""
    WITH {sql.USABLE_CTE},
    averaged AS (SELECT seq, symbol, event_ts, price, {sql.cent_mean(30)} AS sma FROM usable)
    SELECT *, (price - sma) / nullif(sma, 0) AS deviation FROM averaged WHERE abs(deviation) > 0.02"""


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend changes: ticks where the 10-tick moving average crosses the 30-tick moving average."""
    return averages.detect_crossovers(read_tick_history(spark, data_dir))


AVERAGE_CROSSOVERS_SQL = f"""
    WITH {sql.USABLE_CTE},
    averaged AS (
        SELECT *, {sql.cent_mean(10)} AS fast_sma, {sql.cent_mean(30)} AS slow_sma
        FROM usable QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY us, seq) >= 30)
    SELECT seq, symbol, event_ts, if(fast_sma > slow_sma, 'up', 'down') AS direction, fast_sma, slow_sma
    FROM averaged WHERE fast_sma <> slow_sma
    QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY us, seq)"""


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its symbol's exponential moving average, using a span of 10 ticks."""
    return averages.exponential_averages(read_tick_history(spark, data_dir))


EXPONENTIAL_AVERAGE_SQL = f"""
    WITH RECURSIVE {sql.USABLE_CTE},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY us, seq) AS n FROM usable),
    smoothed AS (
        SELECT n, seq, symbol, event_ts, price, price AS ema FROM numbered WHERE n = 1
        UNION ALL
        SELECT t.n, t.seq, t.symbol, t.event_ts, t.price, (2 * t.price + 9 * s.ema) / 11
        FROM smoothed s JOIN numbered t ON t.symbol = s.symbol AND t.n = s.n + 1)
    SELECT seq, symbol, event_ts, price, ema FROM smoothed"""
