"""Test column expressions against Python's arithmetic and parsing."""

import json
import math
import random
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparison import collect_sorted_rows
from tickloom.functions.cents import nearest_cent, whole_cents
from tickloom.functions.numbers import exceeds_threshold, ratio_or_zero, relative_change
from tickloom.functions.payloads import (
    explode_field_types,
    to_payload,
    with_parsed_record,
)
from tickloom.functions.times import floor_time, format_iso, parse_iso, utc_date


def evaluate_expression(spark, expression_fn, values, data_type):
    result_df = table(spark, enumerate(values), f"i int, x {data_type}").select(
        "i", expression_fn("x")
    )
    return [value for _, value in collect_sorted_rows(result_df)]


def near_half_cents() -> list[float]:
    rng = random.Random(0)
    midpoints = [
        (rng.randrange(-(10**digits), 10**digits) + 0.5) / 100
        for digits in range(17)
        for _ in range(150)
    ]
    return [
        math.nextafter(midpoint, towards)
        for midpoint in midpoints
        for towards in (-math.inf, midpoint, math.inf)
    ]


def test_nearest_cent_matches_python_round_near_ties(spark):
    values = [*near_half_cents(), 0.125, 0.375, 2.675, 0.005, 1e300, 5e-324]
    assert evaluate_expression(spark, nearest_cent, values, "double") == [
        round(value, 2) for value in values
    ]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(allow_nan=False), min_size=100, max_size=200))
def test_nearest_cent_matches_python_round_on_arbitrary_doubles(spark, values):
    assert evaluate_expression(spark, nearest_cent, values, "double") == [
        round(value, 2) for value in values
    ]


def test_whole_cents_rounds_decimal_representation_half_up(spark):
    values = [*near_half_cents(), 2.675, -2.675, 1.005, 141.07, 0.0, 1e-7]
    expected = [
        int((Decimal(repr(value)) * 100).quantize(1, ROUND_HALF_UP)) for value in values
    ]
    assert evaluate_expression(spark, whole_cents, values, "double") == expected
    assert evaluate_expression(spark, whole_cents, [1e16, -4e24, None], "double") == [
        10**18,
        -4 * 10**26,
        None,
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_division_by_zero_does_not_raise(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert evaluate_expression(
        spark, lambda x: relative_change(x, F.lit(5.0)), [0.0, -0.0, 4.0], "double"
    ) == [None, None, 0.25]
    assert evaluate_expression(
        spark, lambda x: ratio_or_zero(F.lit(1), x), [0.0, -1.0, None, 4.0], "double"
    ) == [0, 0, 0, 0.25]


def test_exceeds_threshold_is_false_at_boundary(spark):
    exceeded = evaluate_expression(
        spark,
        lambda x: exceeds_threshold(relative_change(F.lit(100.0), x), 0.02),
        [102.0, 98.0, 102.01],
        "double",
    )
    assert exceeded == [False, False, True]


def test_parse_iso_is_strict_and_uses_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    valid = {
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-03-02T09:15:04.250113Z": datetime(2026, 3, 2, 9, 15, 4, 250113),
        "2026-03-02T09:15:04.123456789": datetime(2026, 3, 2, 9, 15, 4, 123456),
        "2026-03-02T09:15:04+02:00": datetime(2026, 3, 2, 7, 15, 4),
        "2026-03-02T09:15:04-0330": datetime(2026, 3, 2, 12, 45, 4),
        "2026-03-02T09:15": datetime(2026, 3, 2, 9, 15),
        "2026-03-02T09:15+01": datetime(2026, 3, 2, 8, 15),
        "2026-03-02": datetime(2026, 3, 2),
        "20260302T091504Z": datetime(2026, 3, 2, 9, 15, 4),
        "20260302T09-0130": datetime(2026, 3, 2, 10, 30),
        "2026-03-02T09:15:04,25": datetime(2026, 3, 2, 9, 15, 4, 250000),
    }
    invalid = [
        None,
        "",
        "now",
        "2026",
        "09:15:04",
        "03/04/2026 09:15",
        "2026-02-30T00:00:00",
        "2026-03-02T25:00:00",
    ]
    invalid += [
        " 2026-03-02T09:15:04",
        "2026-03-02T09:15:04\n",
        "2026-03-02T09:15:04+99:00",
    ]
    assert evaluate_expression(spark, parse_iso, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_timestamps_are_formatted_and_truncated_in_utc(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    dst_overlap_time = datetime(2026, 11, 1, 5, 30, 45, 250100)
    times = [dst_gap_time, dst_overlap_time, datetime(1969, 12, 31, 23, 59, 59, 1)]
    utc_times = [time.replace(tzinfo=UTC) for time in times]
    assert evaluate_expression(spark, format_iso, utc_times, "timestamp") == [
        time.isoformat() for time in times
    ]
    assert evaluate_expression(spark, utc_date, utc_times, "timestamp") == [
        time.date() for time in times
    ]
    floored_times = [
        time.replace(second=time.second // 30 * 30, microsecond=0) for time in times
    ]
    assert (
        evaluate_expression(spark, lambda x: floor_time(x, 30), utc_times, "timestamp")
        == floored_times
    )


def test_record_parsing_requires_single_complete_json_object(spark):
    # Synthetic invalid payloads that lenient parsers accept.
    invalid = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '[{"a": 1}]',
        "{'a': 1}",
    ]
    invalid += ['{"a": NaN}', '{"a": 1,}', '{"a": 1', "null", "", None]
    invalid += ['{"a": 1},null]', '{"a": 1},{}] junk', '{"a": 1},{"_end": "guess"}]']
    valid = [' {"a": 1}\n', '{"a": 0, "a": 2}', '{"A": 1}', '{"a": "1"}']
    payloads_df = table(spark, enumerate([*valid, *invalid]), "i int, payload string")
    parsed_df = with_parsed_record(payloads_df, "struct<a: int>").select(
        "i", F.col("record").isNotNull(), "record.a"
    )
    expected_valid = [(True, 1), (True, 2), (True, None), (True, None)]
    assert [row[1:] for row in collect_sorted_rows(parsed_df)] == expected_valid + [
        (False, None)
    ] * len(invalid)


def test_infers_json_field_types_regardless_of_string_contents(spark):
    payload = r"""{"n": 1e999, "q": "12", "": "", "a\"b": "{\\", "o": {"x": 1, "x": 2}, "l": ["]"],
                "t": true, "d": 1, "d": null}"""
    fields_df = explode_field_types(
        table(spark, [(payload,), ("[1]",), ('{"cut": "of',)], "payload string")
    )
    assert dict(collect_sorted_rows(fields_df, "field_name", "json_type")) == {
        "n": "number",
        "q": "string",
        "": "string",
        'a"b': "string",
        "o": "object",
        "l": "array",
        "t": "boolean",
        "d": "null",
    }
    assert fields_df.count() == 8


def test_payloads_preserve_nulls_and_full_precision(spark):
    values = [0.1 + 0.2, 1e22, -1e-300, None]
    assert [
        json.loads(payload)
        for payload in evaluate_expression(spark, to_payload, values, "double")
    ] == [{"x": x} for x in values]
