"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.blocks import materialize
from tickloom.operators.skew import join_lookup


def smallest_reachable(pairs_df: DataFrame) -> DataFrame:
    """Return each `node` and its `component_id` (smallest reachable node), given undirected edges as two id columns.

    The smallest node of each component is omitted. Alternates the small-star and large-star steps of Kiveris et al.
    (2014) until the graph is a forest of stars, which takes few iterations even for long chains. No step collects a
    node's neighbours: minima are partially aggregated before the shuffle, and joins on high-degree nodes are salted.
    """
    src_column, dst_column = pairs_df.columns
    edges_df = _orient_edges(pairs_df, src_column, dst_column)
    while True:
        parents_df = materialize(
            edges_df.groupBy("high").agg(
                F.min("low").alias("parent"), F.max("low").alias("last")
            )
        )
        components_df = parents_df.select(
            F.col("high").alias("node"), F.col("parent").alias("component_id")
        )
        multi_parent_df = parents_df.filter(F.col("parent") != F.col("last")).select(
            "high"
        )
        non_root_parents_df = (
            parents_df.select(F.col("parent").alias("high"))
            .distinct()
            .join(parents_df, "high", "left_semi")
        )
        if not multi_parent_df.union(non_root_parents_df).count():
            return components_df
        reparented_df = join_lookup(
            edges_df, parents_df.select("high", "parent"), "high"
        ).select("low", "parent")
        small_star_df = materialize(
            _orient_edges(
                reparented_df.union(parents_df.select("high", "parent")),
                "low",
                "parent",
            ).distinct()
        )
        hub_parents_df = materialize(
            small_star_df.groupBy(F.col("high").alias("hub")).agg(
                F.min("low").alias("parent")
            )
        )
        large_star_df = join_lookup(
            small_star_df.withColumnRenamed("low", "hub"), hub_parents_df, "hub", "left"
        )
        edges_df = materialize(
            large_star_df.select("high", F.coalesce("parent", "hub").alias("low"))
        )


def with_component_id(
    df: DataFrame, id_column: str, components_df: DataFrame
) -> DataFrame:
    """Add `component_id` from the result of `smallest_reachable`."""
    joined_df = df.join(
        components_df.withColumnRenamed("node", id_column), id_column, "left"
    )
    return joined_df.withColumn("component_id", F.coalesce("component_id", id_column))


def _orient_edges(edges_df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    no_self_loops_df = edges_df.filter(F.col(src_column) != F.col(dst_column))
    return no_self_loops_df.select(
        F.greatest(src_column, dst_column).alias("high"),
        F.least(src_column, dst_column).alias("low"),
    )
