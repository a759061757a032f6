"""Plans for quotes, price paths and daily profiles."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import paths
from tickloom.operators.bars import build_daily_profiles
from tickloom.operators.decoding import valid_ticks
from tickloom.operators.grids import build_price_grid
from tickloom.operators.ticks import with_quotes
from tickloom.plans import sql
from tickloom.plans.inputs import read_tick_history
from tickloom.sources.tables import INPUT_TOPIC, read_tables


def add_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a bid 0.1% below and an ask 0.1% above each tick's price, rounded to cents."""
    return with_quotes(
        read_tick_history(spark, data_dir).select("seq", "symbol", "price")
    )


ADD_QUOTES_SQL = """
    SELECT seq, symbol, price,
           CASE WHEN isfinite(price) THEN printf('%.2f', price * 0.999::DOUBLE)::DOUBLE END AS bid,
           CASE WHEN isfinite(price) THEN printf('%.2f', price * 1.001::DOUBLE)::DOUBLE END AS ask
    FROM ticks"""


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each symbol's returns from its start price and return the unrounded price at each step."""
    returns, start_prices = read_tables(spark, data_dir, "tick_returns", "start_prices")
    return paths.compounded_prices(returns, start_prices)


COMPOUND_RETURNS_SQL = f"""
    WITH {sql.STEPS_CTE}
    SELECT seq, symbol, event_ts, row_number() OVER w AS step_no,
           start_price * product(1 + step_return) OVER w AS price
    FROM steps JOIN start_prices USING (symbol) WHERE isfinite(start_price)
    WINDOW w AS (PARTITION BY symbol ORDER BY us, seq)"""


def rounded_price_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each symbol's returns, rounding at every step to simulate a feed that quotes whole cents."""
    returns, start_prices = read_tables(spark, data_dir, "tick_returns", "start_prices")
    return paths.apply_price_steps(returns, start_prices, paths.compound_to_cents)


ROUNDED_PRICE_PATH_SQL = f"""
    WITH RECURSIVE {sql.STEPS_CTE},
    numbered AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY us, seq) AS n FROM steps),
    path AS (
        SELECT 0::BIGINT AS n, NULL::BIGINT AS seq, symbol, NULL::TIMESTAMP AS event_ts, start_price AS price
        FROM start_prices WHERE isfinite(start_price)
        UNION ALL
        SELECT t.n, t.seq, t.symbol, t.event_ts, printf('%.2f', p.price * (1 + t.step_return))::DOUBLE
        FROM path p JOIN numbered t ON t.symbol = p.symbol AND t.n = p.n + 1)
    SELECT seq, symbol, event_ts, price FROM path WHERE n > 0"""


def symbol_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price range, signal count, volatility and maximum drawdown per symbol and day."""
    return build_daily_profiles(read_tick_history(spark, data_dir))


SYMBOL_DAILY_PROFILE_SQL = f"""
    WITH {sql.USABLE_CTE},
    positive AS (SELECT *, event_ts::DATE AS event_date FROM usable WHERE price > 0),
    walked AS (
        SELECT *, (price - lag(price) OVER w) / lag(price) OVER w AS step, max(price) OVER w AS peak
        FROM positive WINDOW w AS (PARTITION BY symbol, event_date ORDER BY us, seq)),
    signalled AS (
        SELECT symbol, event_date, count(*) FILTER (abs(price_change_pct) > 0.02) AS signals
        FROM {sql.windows_sql("positive", 30, "symbol, event_date")} GROUP BY ALL)
    SELECT symbol, event_date, count(*) AS tick_count, min(price) AS low_price, max(price) AS high_price, signals,
           sqrt(coalesce(sum(step * step), 0)) AS volatility, max((peak - price) / peak) AS max_drawdown
    FROM walked JOIN signalled USING (symbol, event_date) GROUP BY ALL"""


def run_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices for each run's configured symbols to a one-second grid, forward-filling gaps."""
    runs, messages, start_prices = read_tables(
        spark, data_dir, "backtest_runs", INPUT_TOPIC, "start_prices"
    )
    return build_price_grid(runs, valid_ticks(messages), start_prices)


RUN_PRICE_GRID_SQL = f"""
    WITH {sql.DECODED_CTE},
    series AS (SELECT *, unnest(list_distinct(symbols)) AS symbol FROM backtest_runs),
    points AS (
        SELECT run_id, symbol, started_at, unnest(range(1, warmup_seconds::BIGINT + duration_seconds + 1)) AS second_no
        FROM series),
    grid AS (SELECT *, epoch_us(started_at) + second_no * 1000000 AS grid_us FROM points),
    latest AS (SELECT run_id, symbol, us, max(seq) AS seq, arg_max(price, seq) AS price FROM valid GROUP BY ALL)
    SELECT g.run_id, g.symbol, second_no, make_timestamp(grid_us) AS grid_ts,
           coalesce(t.price, if(isfinite(start_price), start_price, NULL)) AS price, seq AS tick_seq,
           grid_us - us AS age_us
    FROM grid g ASOF LEFT JOIN latest t ON t.run_id = g.run_id AND t.symbol = g.symbol AND us <= grid_us
    LEFT JOIN start_prices s ON s.symbol = g.symbol"""
