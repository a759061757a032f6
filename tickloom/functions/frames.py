"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if it is filtered on afterwards.

    Predicate pushdown normally duplicates the expression when it moves a filter below the projection.
    Wrapping the expression in a generator blocks the pushdown.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def with_column_groups(
    df: DataFrame, column_groups: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Add groups of columns in order, so each group can reference columns from earlier groups."""
    return reduce(lambda acc, group: acc.withColumns(group), column_groups, df)


def tagged_union(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames by column name, with each source's name in `tag_column` and nulls for missing columns."""
    tagged_dfs = (
        df.select(F.lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)
