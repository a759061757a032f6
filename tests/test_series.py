"""Tests that splitting hot keys balances partitions without changing results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tickloom.operators.quantiles import exact_percentiles
from tickloom.operators.series import (
    Series,
    overall_sum,
    previous_non_null,
    running_count,
    running_max,
    running_product,
    running_sum,
)
from tickloom.operators.skew import HeavyKeys, join_lookup

SCHEMA = "key string, position bigint, value bigint"


def make_skewed_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    keys = ["hot"] * 10 + [None] * 8 + ["a", "b"]
    # Generate long runs of nulls so that some blocks contain only null values.
    rows = [
        (rng.choice(keys), i, rng.choice([-2, 1, 1, 3]) if i // 40 % 2 else None)
        for i in range(count)
    ]
    return rng.sample(rows, count)


def series_histories(rows: list[tuple], partition_by_key: bool = True):
    """Yield each row's position, all values in its series, and the values up to and including that row."""
    for key, position, _ in rows:
        series = sorted(
            (p, value) for k, p, value in rows if k == key or not partition_by_key
        )
        yield position, [value for _, value in series], [
            value for p, value in series if p <= position
        ]


def drop_nulls(values: list) -> list:
    return [value for value in values if value is not None]


def make_hot_key_df(spark, count=120_000):
    return spark.range(count).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500).alias("key"), "id"
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(("count", "keys"), [(5, ["key"]), (300, ["key"]), (300, [])])
def test_running_aggregates_match_python_reference(spark, at_scale, count, keys):
    rows = make_skewed_rows(count)
    result = Series.of(table(spark, rows, SCHEMA), keys, ["position"]).running(
        n=running_count(),
        total=running_sum("value"),
        top=running_max("value"),
        product=running_product("value"),
        before=previous_non_null("value"),
        overall=overall_sum("value"),
    )
    expected = [
        (
            position,
            len(prefix),
            sum(drop_nulls(prefix)) if drop_nulls(prefix) else None,
            max(drop_nulls(prefix), default=None),
            float(math.prod(drop_nulls(prefix))) if drop_nulls(prefix) else None,
            [None, *drop_nulls(prefix[:-1])][-1],
            sum(drop_nulls(all_values)) if drop_nulls(all_values) else None,
        )
        for position, all_values, prefix in series_histories(rows, bool(keys))
    ]
    assert result.is_split
    assert_same_rows(
        collect_sorted_rows(result.result().drop("key", "value")), expected
    )


@pytest.mark.parametrize("reach", [0, 1, 7, 45, 1000])
def test_lookback_window_spans_any_number_of_blocks(spark, at_scale, reach):
    rows = make_skewed_rows(300)
    result = Series.of(table(spark, rows, SCHEMA), ["key"], ["position"]).looking_back(
        reach,
        lambda df, window: df.withColumn(
            "seen", F.collect_list("value").over(window.rowsBetween(-reach, 0))
        ),
    )
    expected = [
        (position, drop_nulls(prefix[-reach - 1 :]))
        for position, _, prefix in series_histories(rows)
    ]
    assert collect_sorted_rows(result.result(), "position", "seen") == sorted(expected)


def test_unrepresentative_skew_sample_does_not_change_results(spark, at_scale):
    rows = make_skewed_rows(100)
    sample_df = table(
        spark,
        [(key, i, 0) for key in ("a", "hot", "absent") for i in range(-500, 500, 7)],
        SCHEMA,
    )
    result = Series.of(
        table(spark, rows, SCHEMA), ["key"], ["position"], like=sample_df
    ).running(n=running_count())
    assert collect_sorted_rows(result.result(), "position", "n") == sorted(
        (p, len(prefix)) for p, _, prefix in series_histories(rows)
    )


def test_only_keys_above_skew_threshold_are_hot(spark):
    assert list(HeavyKeys.of(make_hot_key_df(spark), ["key"]).row_counts.values()) == [
        40_000
    ]
    assert not HeavyKeys.of(make_hot_key_df(spark), ["id"])
    assert not HeavyKeys.of(make_hot_key_df(spark, 0), [])


def test_hot_key_is_redistributed_even_if_input_is_partitioned_by_key(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    df = make_hot_key_df(spark).repartition("key")
    assert (
        largest_task_share(
            Series.of(df, ["key"], ["id"]).running(n=running_count()).result()
        )
        < 0.1
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_lookup_join_is_balanced_and_matches_standard_join(
    spark, at_scale, configure, how
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10_000})
    df = make_hot_key_df(spark, 30_000)
    lookup_df = table(
        spark,
        [(-1, "x"), (-1, "y"), *((key, "z") for key in range(400))],
        "key bigint, label string",
    )
    joined_df = join_lookup(df, lookup_df, "key", how)
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    assert largest_task_share(joined_df) < 0.1


def test_exact_percentiles_use_nearest_rank(spark, at_scale):
    rng = random.Random(0)
    groups = {
        "ties": [1.0] * 95 + [2.0] * 5,
        "one": [7.0],
        "spread": [rng.random() for _ in range(333)],
    }
    df = table(
        spark,
        [(key, x) for key, values in groups.items() for x in [*values, None]],
        "key string, x double",
    )
    percentiles = {"low": 1, "median": 50, "tail": 95, "top": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[-(-percentile * len(values) // 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert collect_sorted_rows(
        exact_percentiles(df, ["key"], "x", percentiles)
    ) == sorted(expected)
