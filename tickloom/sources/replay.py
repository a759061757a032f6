"""Replay historical data through a topic so that streaming jobs can process it."""

import math
import time
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import core_count
from tickloom.sources.storage import StoragePath
from tickloom.sources.topics import FolderTopic

_BATCH_ROWS_PER_CORE = 500_000


def cluster_batch_size(spark: SparkSession) -> int:
    """Return the maximum rows per batch, sized to give each core a few seconds of work."""
    return core_count(spark) * _BATCH_ROWS_PER_CORE


def even_batch_size(history: DataFrame, batches: int) -> int:
    """Return the batch size that splits `history` into the given number of batches, capped at `cluster_batch_size`."""
    return min(
        max(1, math.ceil(history.count() / batches)),
        cluster_batch_size(history.sparkSession),
    )


def seq_bucket(history: DataFrame, num_buckets: int) -> Column:
    """Return each row's bucket index among `num_buckets` approximate quantiles of `seq`. Scans `seq` eagerly."""
    quantiles = [i / num_buckets for i in range(1, num_buckets + 1)]
    (upper_bounds,) = history.agg(
        F.percentile_approx("seq", quantiles, max(10_000, 100 * num_buckets))
    ).first()
    return F.size(
        F.filter(F.lit(upper_bounds or [0]), lambda bound: bound < F.col("seq"))
    )


class Replay:
    """Stages historical data for publishing to `topic`, in one hidden folder per integer `delivery_no`."""

    def __init__(self, history: DataFrame, path: str, delivery_no: Column):
        self.topic = FolderTopic(path, history.schema.toDDL())
        self._folder = StoragePath(history.sparkSession, path)
        self._unreleased = (self._folder / "history").draft()
        history.withColumn("delivery_no", delivery_no).write.partitionBy(
            "delivery_no"
        ).parquet(self._unreleased.path)

    def deliveries(self, interval_seconds: float = 0) -> Iterator[int]:
        """Publish staged deliveries in ascending order, at least `interval_seconds` apart, yielding each number."""
        next_publish_time = time.monotonic()
        for delivery_no in sorted(
            int(name.partition("=")[2]) for name in self._unreleased.names()
        ):
            time.sleep(max(0.0, next_publish_time - time.monotonic()))
            next_publish_time = time.monotonic() + interval_seconds
            (self._unreleased / f"delivery_no={delivery_no}").move_to(
                self._folder / f"delivery{delivery_no:+}"
            )
            yield delivery_no
