"""Helpers to partition rows into bounded-size groups and materialize intermediate results on shared storage."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.skew import join_lookup
from tickloom.sources.storage import create_workspace

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups limit the buffer memory used by Parquet writers and readers.
_ROW_GROUP_BYTES = 16 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet on shared storage and read it back, so it is computed once and survives executor loss.

    The shuffle files are not needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = f"{create_workspace(spark, 'corpus')}/rows"
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)


def sanitize_utf8(name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode the column."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def compute_block_count(df: DataFrame, weight: Column, block_weight: float) -> int:
    """Return the number of blocks needed for an average weight of `block_weight`. Triggers a Spark action."""
    (total_weight,) = df.agg(F.zeroifnull(F.sum(weight))).first()
    return max(1, math.ceil(total_weight / block_weight))


def hash_bucket(num_buckets: int | Column, *keys: str | Column) -> Column:
    """Hash the keys to a deterministic bucket index in `[0, num_buckets)`."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def is_sampled(fraction: float | Column, *keys: str | Column) -> Column:
    """Return true for a deterministic, hash-based sample of approximately `fraction` of all keys."""
    return hash_bucket(2**30, *keys) < fraction * 2**30


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by the integer `keys` and apply `func` to each group. Small groups are sent to Python in shared batches.

    Each group is held in memory, so the caller must bound its size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_batches, current_key, results = [], None, []
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            starts = np.flatnonzero(
                np.r_[True, (key_values[1:] != key_values[:-1]).any(axis=1)]
            )
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                key = tuple(key_values[start])
                if group_batches and key != current_key:
                    results += func(pa.Table.from_batches(group_batches))
                    group_batches = []
                group_batches.append(batch.slice(start, end - start))
                current_key = key
            if results:
                yield pa.concat_batches(results)
                results = []
        if group_batches:
            yield from func(pa.Table.from_batches(group_batches))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def split_into_tiles(
    df: DataFrame, key: str, id_column: str, weight: Column, tile_weight: int
) -> DataFrame:
    """Split each key's cross join of `is_probe` rows and non-probe rows into tiles of bounded weight.

    Both sides are hash-bucketed by ID and replicated so that each probe/non-probe pair with the same key appears
    in exactly one `tile`. Keys missing either side are dropped. `df` is read more than once.
    """
    is_probe = F.col("is_probe")
    grid_sizes = df.groupBy(key).agg(
        F.ceil(F.sum(F.when(is_probe, weight)) / tile_weight).alias("_height"),
        F.ceil(F.sum(F.when(~is_probe, weight)) / tile_weight).alias("_width"),
    )
    height, width = F.col("_height"), F.col("_width")
    row_start = hash_bucket(height, id_column) * width
    grid_column = hash_bucket(width, id_column).cast("long")
    tile_ids = F.when(is_probe, F.sequence(row_start, row_start + width - 1)).otherwise(
        F.sequence(grid_column, grid_column + (height - 1) * width, width)
    )
    joined_df = join_lookup(df, materialize(grid_sizes.dropna()), key)
    return joined_df.withColumn("tile", F.explode(tile_ids)).drop("_height", "_width")


@contextmanager
def _temporary_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
