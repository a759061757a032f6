"""Key skew detection and skew-tolerant joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import shuffle_parallelism

# Keys with at most this many rows are never split.
MIN_SPLIT_ROWS_SETTING = "spark.tickloom.minSplitRows"
_MIN_SPLIT_ROWS = 5_000
# Lookup tables whose JSON-serialized size exceeds this are never broadcast.
MAX_BROADCAST_BYTES_SETTING = "spark.tickloom.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 32 * 2**20

# Splits of heavy keys are hash partitioned, so each partition needs several to balance the load.
_SPLITS_PER_PARTITION = 8
# Capping the number of heavy keys and splits also bounds all the metadata collected about them.
_MAX_HEAVY_KEYS = 8_192
_MAX_SPLITS = 32_768


def min_split_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(_MIN_SPLIT_ROWS)))


@dataclass(frozen=True)
class HeavyKeys:
    """Skewed keys with more rows than the average shuffle partition, identified by hash."""

    key_hash: Column
    row_counts: dict[int, int]
    piece_rows: float

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ) -> HeavyKeys:
        """Eagerly count rows per key. Without keys, all rows form one group and passing `row_count` skips the count."""
        spark = df.sparkSession
        num_partitions = min(shuffle_parallelism(spark), _MAX_HEAVY_KEYS)
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        if keys or row_count is None:
            counts = df.select(key_hash.alias("key")).rollup("key").count()
            top_counts = dict(
                counts.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
            )
            total_rows = top_counts.pop(None, 0)
        else:
            top_counts, total_rows = {0: row_count}, row_count
        skew_threshold = max(total_rows / num_partitions, min_split_rows(spark))
        heavy_counts = {
            key: count for key, count in top_counts.items() if count > skew_threshold
        }
        return cls(
            key_hash,
            heavy_counts,
            max(1.0, skew_threshold / _SPLITS_PER_PARTITION, total_rows / _MAX_SPLITS),
        )

    def __bool__(self) -> bool:
        return bool(self.row_counts)

    def holds_row(self) -> Column:
        """Return a predicate that is true for rows with a heavy key."""
        return self.key_hash.isin(list(self.row_counts))


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join a large, possibly skewed DataFrame to a lookup table with a few rows per key.

    Eagerly measures the lookup table and broadcasts it if it is small enough. Otherwise falls back to `salted_join`.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES))
    )
    (lookup_bytes,) = lookup.agg(
        F.zeroifnull(F.sum(F.octet_length(F.to_json(F.struct("*")))))
    ).first()
    if lookup_bytes <= max_bytes:
        return df.join(F.broadcast(lookup), key, how)
    return salted_join(df, lookup, key, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with heavy keys salted across several tasks, replicating their lookup rows for each salt value."""
    heavy = HeavyKeys.of(df, [key])
    if not heavy:
        return df.join(lookup, key, how)
    num_salts = F.when(
        heavy.holds_row(), math.ceil(max(heavy.row_counts.values()) / heavy.piece_rows)
    ).otherwise(1)
    salted_df = df.withColumn("_piece", F.pmod(F.hash(*df.columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [key, "_piece"], how).drop("_piece")
