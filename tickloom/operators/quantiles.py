"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import Series, overall_sum, running_sum


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles of `value_col` per key. `percentiles` maps output columns to percentages.

    Spark's built-in exact percentile holds a group's values in one task's memory. This ranks a histogram instead.
    """
    non_null_df = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    histogram = non_null_df.groupBy(*keys, value_col).agg(F.count("*").alias("_count"))
    ranked = Series.of(histogram, keys, [value_col], like=non_null_df).running(
        _rank=running_sum("_count"), _total=overall_sum("_count")
    )
    percentile_aggs = [
        F.min(
            F.when(
                F.col("_rank") * 100 >= F.col("_total") * percentile, F.col(value_col)
            )
        ).alias(name)
        for name, percentile in percentiles.items()
    ]
    return ranked.result().groupBy(*keys).agg(*percentile_aggs)
