"""Example-based tests for windows, momentum, averages and price paths."""

import math
import random

import pytest

from tests.builders import (
    at,
    utc_timestamp,
    price_series,
    table,
    ticks,
    ticks_from_window_closes,
)
from tests.comparison import collect_sorted_rows
from tickloom.operators import averages, evaluation, lateness, momentum, paths
from tickloom.operators.bars import build_bars, compute_edges_by_length, edges_from_bars
from tickloom.operators.ticks import as_ticks, with_quotes
from tickloom.operators.windows import window_averages

# Case name (also used as the symbol) -> (ticks as (seconds, price), first window's signal, first window's mean).
WINDOW_CASES = {
    "rise": ([(0, 100), (10, 101), (29, 105)], 0.05, 102),
    "fall": ([(0, 100), (20, 97)], -0.03, 98.5),
    "at the threshold": ([(0, 100), (20, 102)], None, 101),
    "one tick": ([(5, 100)], None, 100),
    "spike that reverts": ([(0, 100), (10, 160), (20, 100)], None, 120),
    "end is exclusive": ([(29, 100), (30, 200)], None, 100),
    "zero start": ([(0, 0), (10, 5)], None, 2.5),
    "out of order": ([(20, 110), (0, 100)], 0.1, 105),
    "equal times": ([(0, 104), (0, 78)], -0.25, 91),
    "unusable ticks": (
        [(0, math.nan), (1, 100), (2, None), (None, 7), (3, 110), (4, math.inf)],
        0.1,
        105,
    ),
}


@pytest.fixture(scope="module")
def cases(spark):
    return ticks(
        spark,
        [
            (name, *tick)
            for name, (case_ticks, _, _) in WINDOW_CASES.items()
            for tick in case_ticks
        ],
    )


def collect_column(df, column, order_by="seq"):
    return [value for _, value in collect_sorted_rows(df, order_by, column)]


def test_signals_compare_only_the_first_and_last_price(cases):
    expected = {name: change for name, (_, change, _) in WINDOW_CASES.items() if change}
    assert (
        dict(collect_sorted_rows(momentum.signals(cases), "symbol", "price_change_pct"))
        == expected
    )


def test_window_means_are_unrounded(cases):
    means = collect_sorted_rows(
        window_averages(cases, 30), "window_start", "symbol", "sma"
    )
    assert {name: mean for start, name, mean in means if start == at(0)} == {
        n: c[2] for n, c in WINDOW_CASES.items()
    }


def test_as_ticks_adapts_generic_keyed_time_series(spark):
    rows = [
        (7, utc_timestamp(0), 10, 1, "b"),
        (7, utc_timestamp(0), 20, 1, "a"),
        (7, utc_timestamp(0), 30, 2, "a"),
    ]
    readings = table(
        spark, rows, "sensor int, taken timestamp, level int, major int, minor string"
    )
    signals = momentum.signals(
        as_ticks(readings, "sensor", "taken", "level", ["major", "minor"]),
        7 * 86_400,
        0.4,
    )
    assert collect_sorted_rows(signals) == [
        (7, at(-4 * 86_400), at(3 * 86_400), 20.0, 30.0, 0.5)
    ]


def test_spike_peak_is_first_tick_with_max_deviation(spark):
    spikes = momentum.detect_reverted_spikes(
        price_series(spark, [100, 104, 90, 110, 90, 101])
    )
    assert collect_sorted_rows(spikes, "peak_seq", "peak_price", "peak_move") == [
        (2, 90.0, -0.1)
    ]


def test_rolling_window_lower_bound_is_inclusive(spark):
    rows = [("A", 0, 100), ("A", 0, 101), ("A", 30, 110), ("A", 30.000001, 110)]
    signals = momentum.rolling_signals(ticks(spark, rows))
    assert collect_sorted_rows(signals, "seq", "base_price") == [(2, 100.0)]


def test_streak_ends_on_gap_or_reversal(spark):
    streaks = momentum.find_streaks(
        momentum.signals(
            ticks_from_window_closes(spark, [110, 110, 110, 90, 90, None, 90, 100, 90])
        )
    )
    assert collect_sorted_rows(
        streaks, "streak_start", "streak_end", "direction", "signals"
    ) == [
        (at(0), at(90), "up", 3),
        (at(90), at(150), "down", 2),
    ]


def test_parameter_sweeps_report_every_setting_on_empty_input(spark):
    empty_df = ticks(spark, [])
    counts = momentum.count_signals(
        compute_edges_by_length(empty_df, [10, 25]), [10, 25], [50]
    )
    assert collect_sorted_rows(counts) == [(10, 50, 0, 0, 0, 0), (25, 50, 0, 0, 0, 0)]
    assert collect_sorted_rows(lateness.estimate_late_drops(empty_df, [0, 10])) == [
        (0, 0, 0, 0, 0),
        (10, 0, 0, 0, 0),
    ]


def test_forward_returns_cross_bucket_boundaries(spark):
    # Use two days of windows so that some lookups cross a bucket boundary. Each opens at 100 and has a unique close.
    window_count = 5_760
    history_df = ticks_from_window_closes(spark, range(200, 200 + window_count))
    later_prices = collect_column(
        evaluation.compute_forward_returns(history_df, [300]),
        "later_price",
        "window_start",
    )
    assert later_prices == [
        200 + min(window + 10, window_count - 1) for window in range(window_count - 1)
    ] + [None]


def test_signals_from_bars_match_signals_from_ticks(cases):
    bar_signals = momentum.filter_signals(
        edges_from_bars(build_bars(cases, [10, 60]), 10, 30)
    )
    assert collect_sorted_rows(
        bar_signals, *momentum.SIGNAL_COLUMNS
    ) == collect_sorted_rows(momentum.signals(cases))


@pytest.mark.parametrize(
    ("size", "prices", "means"),
    [
        (3, [10, 11, 13, 20, 5], [10, 10.5, 11.33, 14.67, 12.67]),
        (1, [4.25, 7.10, 2.675], [4.25, 7.10, 2.68]),
        (30, [1, 2, 6], [1, 1.5, 3]),
        (2, [2.67, 2.68, -2.67, -2.68], [2.67, 2.68, 0.01, -2.68]),
        (2, [1, 1e300, 2.67, 2.68], [1, 5e299, 5e299, 2.68]),
        (2, [100, 1e16, 2.67, 2.68], [100, 5e15 + 50, 5e15 + 1, 2.68]),
        (30, [4e15] * 40, [4e15] * 40),
        (
            3,
            [1.5e308, 1.5e308, -1.5e308, 0.05, 1.5e308],
            [1.5e308, 1.5e308, 5e307, 0.02, 0.02],
        ),
        (
            70,
            [70 * 2.0**90] + [0] * 71,
            [70 * 2.0**90 / n for n in range(1, 71)] + [0, 0],
        ),
        (2, [9e15] * 20 + [1, 2], [9e15] * 20 + [4.5e15 + 0.5, 1.5]),
    ],
)
def test_moving_averages_are_exact_to_the_cent(spark, size, prices, means):
    assert (
        collect_column(
            averages.moving_averages(price_series(spark, prices), size), "sma"
        )
        == means
    )


@pytest.mark.parametrize("span", [1, 10, 500])
def test_exponential_average_matches_recurrence_with_split_keys(spark, at_scale, span):
    rng = random.Random(span)
    prices = [rng.uniform(50, 150) for _ in range(400)]
    expected = prices[:1]
    for price in prices[1:]:
        expected.append((2 * price + (span - 1) * expected[-1]) / (span + 1))
    ema_df = averages.exponential_averages(price_series(spark, prices), span)
    assert collect_column(ema_df, "ema") == pytest.approx(expected, rel=1e-12)


def test_quotes_require_finite_price(spark):
    quotes = with_quotes(price_series(spark, [100, -100, 0, math.nan, None]))
    assert [row[1:] for row in collect_sorted_rows(quotes, "seq", "bid", "ask")] == [
        (99.9, 100.1),
        (-99.9, -100.1),
        (0, 0),
        (None, None),
        (None, None),
    ]


def make_tick_returns(spark, returns):
    return table(
        spark,
        [
            (i, "A", utc_timestamp(i), tick_return)
            for i, tick_return in enumerate(returns)
        ],
        "tick_returns",
    )


def test_total_loss_keeps_price_at_zero_even_after_overflow(spark):
    start_prices = table(spark, [("A", 10.0)], "start_prices")
    prices = paths.compounded_prices(
        make_tick_returns(spark, [-3.0, 1e200, 1e200, -1.0, 0.5]), start_prices
    )
    assert collect_column(prices, "price") == pytest.approx(
        [-20, -2e201, -math.inf, 0, 0]
    )


def test_price_steps_round_off_small_moves_and_accept_custom_rule(spark):
    start_prices = table(spark, [("A", 1.0)], "start_prices")
    returns = make_tick_returns(spark, [0.004, 0.004, 0.006])
    assert collect_column(paths.apply_price_steps(returns, start_prices), "price") == [
        1.0,
        1.0,
        1.01,
    ]
    custom_prices = paths.apply_price_steps(
        returns,
        start_prices,
        lambda prev_price, row: prev_price * 2 + row["event_ts"].second,
    )
    assert collect_column(custom_prices, "price") == [2.0, 5.0, 12.0]


@pytest.mark.parametrize(
    "call",
    [
        lambda df: momentum.signals(df, 0),
        lambda df: averages.moving_averages(df, 0),
        lambda df: averages.exponential_averages(df, 0),
        lambda df: evaluation.compute_forward_returns(df, [45]),
        lambda df: lateness.estimate_late_drops(df, [-1]),
        lambda df: edges_from_bars(df, 30, 45),
    ],
)
def test_invalid_parameters_raise_value_error(cases, call):
    with pytest.raises(ValueError):
        call(cases)
