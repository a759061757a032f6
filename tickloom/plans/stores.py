"""Plans that persist the tick history to tables. Each runs a job in a new workspace and reads back its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.archive import TickArchive
from tickloom.jobs.history import run_detectors, run_rule, store_bars
from tickloom.jobs.intake import store_cleaned
from tickloom.jobs.signal_store import SignalStore, diff_signals
from tickloom.operators.bars import edges_from_bars
from tickloom.operators.detectors import (
    HIGH_VALUE_SCHEMA,
    DETECTORS_BY_KIND,
    high_value_rule,
)
from tickloom.operators.momentum import SIGNAL_COLUMNS, filter_signals
from tickloom.plans import sql
from tickloom.plans.inputs import CUTOVER, split_by_arrival, read_tick_history
from tickloom.sources.storage import create_workspace


def custom_record_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks with a notional value above 100,000 by applying a Python rule to each row."""
    ticks = read_tick_history(spark, data_dir).drop("arrived_at")
    return run_rule(
        ticks,
        high_value_rule(100_000),
        HIGH_VALUE_SCHEMA,
        create_workspace(spark, "rule"),
    ).records


CUSTOM_RECORD_DETECTOR_SQL = """
    SELECT seq, symbol, make_timestamp(epoch_us(event_ts)) AS event_ts, price * volume AS notional
    FROM ticks WHERE symbol IS NOT NULL AND isfinite(price) AND notional > 100000"""


def combined_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three built-in detectors with default settings and combine their records, tagged by detector."""
    detectors = {
        kind: detector_cls() for kind, detector_cls in DETECTORS_BY_KIND.items()
    }
    records = run_detectors(
        read_tick_history(spark, data_dir),
        detectors,
        create_workspace(spark, "detectors"),
    )
    return records.select(
        "processor", "seq", "symbol", "event_ts", "price", "sma", "price_change_pct"
    )


COMBINED_DETECTORS_SQL = f"""
    WITH {sql.SIGNALS_CTE},
    figures AS (
        SELECT 'moving_average' AS processor, seq, {sql.cent_mean(10)} AS sma, NULL AS price_change_pct FROM usable
        UNION ALL SELECT 'window_average', last_seq, mean_price, NULL FROM {sql.windows_sql("usable", 10)}
        UNION ALL SELECT 'momentum', last_seq, NULL, price_change_pct FROM signals)
    SELECT processor, seq, symbol, event_ts, price, sma, price_change_pct FROM figures JOIN usable USING (seq)"""


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return 30-second, five-minute and hourly OHLC bars, partitioned by date and bar length."""
    return (
        store_bars(read_tick_history(spark, data_dir), create_workspace(spark, "bars"))
        .read()
        .drop("bar_date")
    )


PRICE_BARS_SQL = f"""
    WITH {sql.USABLE_CTE}
    SELECT bar_seconds, symbol, make_timestamp({sql.floor_us("us", "bar_seconds")}) AS bar_start,
           first(price ORDER BY us, seq) AS open_price, max(price) AS high_price, min(price) AS low_price,
           last(price ORDER BY us, seq) AS close_price, count(*) AS tick_count,
           coalesce(sum(volume) FILTER (volume > 0), 0)::BIGINT AS total_volume,
           sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
    FROM (SELECT *, unnest([30, 300, 3600]) AS bar_seconds FROM usable) GROUP BY ALL"""


def signals_from_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one-minute momentum signals from stored 30-second bars without rescanning the ticks."""
    bars = store_bars(
        read_tick_history(spark, data_dir),
        create_workspace(spark, "bars"),
        lengths=[30],
    ).read()
    return filter_signals(edges_from_bars(bars, bar_seconds=30, seconds=60)).select(
        *SIGNAL_COLUMNS
    )


SIGNALS_FROM_BARS_SQL = f"""
    WITH {sql.USABLE_CTE}
    SELECT {sql.SIGNAL_COLUMNS} FROM {sql.windows_sql("usable", 60)} WHERE abs(price_change_pct) > 0.02"""


def signal_backfill_merge(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Diff the signals stored at `cutover` against the result of merging in later-arriving ticks."""
    store = SignalStore(spark, create_workspace(spark, "signals"))
    initial_ticks, backfill_ticks = split_by_arrival(
        read_tick_history(spark, data_dir), cutover
    )
    store.merge(initial_ticks)
    initial_signals = store.signals()
    store.merge(backfill_ticks)
    return diff_signals(initial_signals, store.signals())


SIGNAL_BACKFILL_MERGE_SQL = f"""
    WITH {sql.SIGNALS_CTE},
    earlier AS (SELECT * FROM usable WHERE arrived_us < {sql.CUTOVER_US}),
    stored AS (SELECT * FROM {sql.windows_sql("earlier", 30)} WHERE abs(price_change_pct) > 0.02)
    SELECT symbol, window_start,
           CASE WHEN o.start_us IS NULL THEN 'inserted' WHEN n.start_us IS NULL THEN 'deleted'
                WHEN o.start_price <> n.start_price OR o.end_price <> n.end_price THEN 'updated'
                ELSE 'unchanged' END AS outcome,
           o.price_change_pct AS old_change, n.price_change_pct AS new_change
    FROM stored o FULL JOIN signals n USING (symbol, window_start)"""


def tick_archive_merge(
    spark: SparkSession, data_dir: str, cutover: datetime = CUTOVER
) -> DataFrame:
    """Load the ticks in two batches, split at `cutover`, and return the deduplicated archive."""
    archive = TickArchive(spark, create_workspace(spark, "archive"))
    for batch in split_by_arrival(read_tick_history(spark, data_dir), cutover):
        archive.load(batch)
    return archive.read()


TICK_ARCHIVE_MERGE_SQL = f"""
    WITH {sql.USABLE_CTE}
    SELECT min(seq) AS seq, event_ts::DATE AS event_date, symbol, event_ts, price, volume, count(*) AS copies
    FROM usable GROUP BY ALL"""


def bad_tick_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine price spikes and unusable rows, and return every tick with its validation status."""
    cleaned = store_cleaned(
        read_tick_history(spark, data_dir),
        f"{create_workspace(spark, 'cleaning')}/ticks",
    )
    classified_ticks = cleaned.ticks.union(cleaned.quarantine)
    return classified_ticks.select(
        "seq", "symbol", "event_ts", "price", "local_median", "status"
    )


BAD_TICK_CLEANING_SQL = f"""
    WITH {sql.USABLE_CTE},
    around AS (
        SELECT seq, us, list({{'us': us, 'price': price}})
               OVER (PARTITION BY symbol ORDER BY us, seq ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS others
        FROM usable WHERE price > 0),
    near AS (SELECT seq, list_sort([o.price FOR o IN others IF abs(o.us - us) <= 30000000]) AS prices FROM around)
    SELECT seq, symbol, event_ts, price, if(len(prices) >= 3, prices[(len(prices) + 1) // 2], NULL) AS local_median,
           CASE WHEN prices IS NULL THEN 'unusable' WHEN abs((price - local_median) / local_median) > 0.02 THEN 'spike'
                ELSE 'ok' END AS status
    FROM ticks LEFT JOIN near USING (seq)"""
