"""Test that sketch estimates stay within their stated error bounds of the exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import utc_timestamp
from tests.comparison import create_duckdb_connection, collect_sorted_rows
from tickloom.operators import sketches
from tickloom.plans import audits, sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_grouped_values(data_dir, query) -> dict:
    """Run a DuckDB query and group the last column's values by the preceding columns."""
    groups = defaultdict(list)
    with create_duckdb_connection(data_dir) as connection:
        for *key, value in connection.sql(query).fetchall():
            groups[*key].append(value)
    return groups


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    label_expr = "unnest([arrived_at::DATE::VARCHAR, 'all'])"
    timestamps = query_grouped_values(
        data_dir,
        f"WITH {sql.MESSAGES_CTE} SELECT topic, {label_expr}, stamp FROM messages",
    )
    estimates = collect_sorted_rows(audits.approx_feed_audit(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(timestamps)
    for topic, label, count, approx_distinct, duplicates in estimates:
        exact_distinct = len(set(timestamps[topic, label]))
        assert count == len(timestamps[topic, label]) == approx_distinct + duplicates
        assert 1 <= approx_distinct <= count and abs(
            approx_distinct - exact_distinct
        ) <= max(2, 0.05 * exact_distinct)


def test_delay_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    hour_expr = "date_trunc('hour', arrived_at::TIMESTAMP)"
    delay_expr = "epoch_us(arrived_at) - epoch_us(event_ts)"
    delays = query_grouped_values(
        data_dir,
        f"SELECT {hour_expr}, {delay_expr} FROM ticks WHERE event_ts IS NOT NULL",
    )
    estimates = collect_sorted_rows(audits.approx_delay_quantiles(spark, data_dir))
    assert [row[:1] for row in estimates] == sorted(delays)
    for hour_start, count, *values in estimates:
        sorted_delays = sorted(delays[hour_start,])
        assert count == len(sorted_delays) and values == sorted(values)
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            ranks = [
                rank for rank, delay in enumerate(sorted_delays, 1) if delay == value
            ]
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def assert_heavy_hitters(heavy_hitters: list[tuple], symbols: list[str]) -> None:
    counts = Counter(symbols)
    estimates = {symbol: estimate for _, symbol, _, estimate in heavy_hitters}
    assert {day_ticks for _, _, day_ticks, _ in heavy_hitters} == {len(symbols)}
    assert {
        symbol for symbol, count in counts.items() if count >= 0.01 * len(symbols)
    } <= set(estimates)
    for symbol, estimate in estimates.items():
        assert counts[symbol] >= 0.005 * len(symbols) and abs(
            estimate - counts[symbol]
        ) <= 0.0025 * len(symbols)


def test_finds_all_heavy_hitters(spark, data_dir):
    symbols_by_day = query_grouped_values(
        data_dir, "SELECT arrived_at::DATE, symbol FROM ticks WHERE symbol IS NOT NULL"
    )
    heavy_hitters = collect_sorted_rows(audits.approx_busy_symbols(spark, data_dir))
    for (day,), symbols in symbols_by_day.items():
        assert_heavy_hitters([row for row in heavy_hitters if row[0] == day], symbols)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    symbol = (
        F.when(bucket < 10, "just busy")
        .when(bucket < 14, "not busy")
        .otherwise(F.col("id").cast("string"))
    )
    feed_df = spark.range(200_000).select(
        symbol.alias("symbol"), F.lit(utc_timestamp(0)).alias("arrived_at")
    )
    assert_heavy_hitters(
        collect_sorted_rows(sketches.estimate_heavy_hitters(feed_df)),
        feed_df.toArrow()["symbol"].to_pylist(),
    )
