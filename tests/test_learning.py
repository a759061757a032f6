"""Tests for models using synthetic patterns and held-out data."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.builders import at, utc_timestamp, table, ticks_from_window_closes
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
)
from tickloom.operators import comovement, learning
from tickloom.plans import sql
from tickloom.plans.learning import next_window_direction, symbol_behaviour_clusters

EXAMPLES = f"""
    WITH {sql.WINDOWS_CTE}
    SELECT a.symbol, a.window_start, b.end_price > b.start_price AS went_up
    FROM windows a JOIN windows b ON a.symbol = b.symbol AND b.start_us = a.end_us
    WHERE a.tick_count > 1 AND b.tick_count > 1"""
LATER_EXAMPLES = f"{EXAMPLES} AND a.start_us >= {sql.CUTOVER_US}"


def test_fit_recovers_synthetic_trend(spark):
    returns = [
        (i, "wave", utc_timestamp(i), 0.002 * math.sin(2 * math.pi * i / 100))
        for i in range(300)
    ]
    returns += [
        (1_000 + i, "only at the nodes", utc_timestamp(50 * i), 0.01) for i in range(30)
    ]
    ((symbol, count, strength, error),) = collect_sorted_rows(
        learning.fit_trend_strengths(table(spark, returns, "tick_returns"))
    )
    assert (symbol, count, strength, error) == (
        "wave",
        300,
        pytest.approx(0.002),
        pytest.approx(0, abs=1e-9),
    )


def test_forecasts_beat_the_base_rate_on_held_out_days(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    with create_duckdb_connection(data_dir) as connection:
        base_rate = fmean(
            row[2]
            for row in connection.sql(
                f"{EXAMPLES} AND b.end_us <= {sql.CUTOVER_US}"
            ).fetchall()
        )
    forecasts = next_window_direction(spark, data_dir)
    assert_matches_sql(forecasts.drop("p_up"), LATER_EXAMPLES, data_dir)
    predictions = collect_sorted_rows(forecasts, "went_up", "p_up")
    assert fmean((label - p) ** 2 for label, p in predictions) <= 0.98 * fmean(
        (label - base_rate) ** 2 for label, _ in predictions
    )


def test_forecasts_are_valid_probabilities_on_edge_case_data(spark, awkward_dir):
    forecasts = next_window_direction(spark, awkward_dir)
    assert_matches_sql(forecasts.drop("p_up"), LATER_EXAMPLES, awkward_dir)
    assert all(0 <= p <= 1 for (p,) in collect_sorted_rows(forecasts, "p_up"))


def test_forecasts_have_no_lookahead_bias(spark):
    rng = random.Random(0)
    history_df = ticks_from_window_closes(
        spark, [rng.choice([99, 100.1, 103]) for _ in range(60)]
    )
    is_past = F.col("event_ts") < utc_timestamp(1_500)
    altered_df = history_df.withColumn(
        "price", F.when(is_past, F.col("price")).otherwise(F.col("seq"))
    )

    def collect_past_forecasts(df):
        result = learning.forecast_directions(df, utc_timestamp(1_200))
        return [
            row
            for row in collect_sorted_rows(result, "window_start", "p_up")
            if row[0] < at(1_500)
        ]

    assert len(collect_past_forecasts(history_df)) == 10
    assert_same_rows(
        collect_past_forecasts(altered_df), collect_past_forecasts(history_df)
    )


@pytest.mark.parametrize(("train_until", "chance"), [(30, 0.5), (90, 1.0)])
def test_forecasts_with_empty_or_single_class_training_set(spark, train_until, chance):
    result = learning.forecast_directions(
        ticks_from_window_closes(spark, [101] * 6), utc_timestamp(train_until)
    )
    assert set(collect_sorted_rows(result, "p_up")) == {(chance,)}


def test_symbols_are_assigned_to_nearest_centroid(spark, sample_dir):
    result = symbol_behaviour_clusters(spark, sample_dir)
    shares_sql = f"""
        WITH {sql.WINDOWS_CTE}
        SELECT symbol, avg((abs(price_change_pct) > 0.02)::INT) AS signal_share,
               avg((abs(price_change_pct) < 0.005)::INT) AS flat_share
        FROM windows WHERE tick_count > 1 AND start_price <> 0 GROUP BY symbol HAVING count(*) >= 5"""
    assert_matches_sql(result.drop("cluster_no"), shares_sql, sample_dir)
    points_by_cluster = defaultdict(list)
    for _, *point, cluster in collect_sorted_rows(result):
        points_by_cluster[cluster].append(point)
    centroids = {
        cluster: [fmean(axis) for axis in zip(*points)]
        for cluster, points in points_by_cluster.items()
    }
    assert set(points_by_cluster) == {0, 1, 2}
    for cluster, points in points_by_cluster.items():
        for point in points:
            assert (
                math.dist(point, centroids[cluster])
                <= min(math.dist(point, centroid) for centroid in centroids.values())
                + 1e-12
            )


@pytest.mark.parametrize(
    "moves", [[], [0.0, 0.0], [0.0, 0.5, 0.5], [0.0, 0.01, 0.5, 0.5]]
)
def test_cluster_count_is_capped_by_distinct_points(spark, moves):
    df = table(
        spark,
        [(str(i), move) for i, move in enumerate(moves)] * 5,
        "symbol string, move double",
    )
    assignments = set(
        collect_sorted_rows(learning.cluster_by_behaviour(df).drop("symbol"))
    )
    assert sorted(cluster for *_, cluster in assignments) == list(
        range(len(set(moves)))
    )


def test_best_partners_match_brute_force_with_market_wide_move(spark, at_scale):
    rng = random.Random(0)
    symbols = [f"S{i}" for i in range(80)]
    comoving_groups = [symbols[:70]] + [
        rng.sample(symbols, rng.choice([1, 2, 5])) for _ in range(60)
    ]
    pair_counts = Counter(
        pair for group in comoving_groups for pair in permutations(group, 2)
    )
    expected = {symbol: None for group in comoving_groups for symbol in group}
    for (symbol, partner), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0]), reverse=True
    ):
        expected[symbol] = partner if count >= 2 else None
    rows = [
        (symbol, utc_timestamp(30 * (i // 2)), (-1.0) ** i)
        for i, group in enumerate(comoving_groups)
        for symbol in group
    ]
    signals = table(
        spark, rows, "symbol string, window_start timestamp, price_change_pct double"
    )
    assert dict(collect_sorted_rows(comovement.find_best_partners(signals))) == expected


def test_partner_groups_are_transitive_across_long_chains(spark):
    chain = [(f"C{i:02}", f"C{i + 1:02}") for i in range(40)] + [("C40", "C39")]
    partners = table(
        spark,
        [*chain, ("X", "Y"), ("Y", "X"), ("alone", None)],
        "symbol string, partner string",
    )
    groups = Counter(
        collect_sorted_rows(
            comovement.assign_partner_groups(partners), "group_symbol", "group_size"
        )
    )
    assert groups == {("C00", 41): 41, ("X", 2): 2, ("alone", 1): 1}


def test_partner_groups_reject_three_node_cycle(spark):
    with pytest.raises(ValueError):
        comovement.assign_partner_groups(
            table(
                spark,
                [("A", "B"), ("B", "C"), ("C", "A")],
                "symbol string, partner string",
            )
        )
