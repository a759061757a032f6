"""Tables maintained by streaming queries. Writes are idempotent, so replaying a batch after a restart is a no-op."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import TRIGGER_SECONDS
from tickloom.functions.times import MINUTE, floor_time, utc_date
from tickloom.operators.ticks import usable
from tickloom.operators.windows import last_tick
from tickloom.sources.snapshots import ChangeId, SnapshotTable, collect_distinct_days
from tickloom.streaming.queries import RETAINED_VERSIONS, cached, start_foreach_batch


def start_latest_prices(
    ticks: DataFrame,
    start_prices: DataFrame,
    path: str,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Upsert each symbol's latest price (by event time) and tick count into the `SnapshotTable` at `path`.

    The table is seeded with `start_prices`. These have no event time, so any tick overwrites them.
    """
    table = SnapshotTable(ticks.sparkSession, path, keep_versions=RETAINED_VERSIONS)
    if not table.version():
        table.write(
            start_prices.select(
                "symbol",
                F.col("start_price").alias("price"),
                F.lit(None).cast("timestamp").alias("event_ts"),
                F.lit(None).cast("long").alias("last_seq"),
                F.lit(0).cast("long").alias("tick_count"),
            )
        )

    def upsert_prices(batch_df: DataFrame, change: ChangeId) -> None:
        merged = (
            batch_df.unionByName(table.read().withColumnRenamed("last_seq", "seq"))
            .groupBy("symbol")
            .agg(last_tick(), F.sum("tick_count").alias("tick_count"))
            .select(
                "symbol",
                "last.price",
                "last.event_ts",
                F.col("last.seq").alias("last_seq"),
                "tick_count",
            )
        )
        table.write(merged, change)

    updates = usable(ticks).select(
        "symbol", "price", "event_ts", "seq", F.lit(1).alias("tick_count")
    )
    return start_foreach_batch(
        updates, upsert_prices, table.has, checkpoint, trigger_seconds
    )


def get_traffic_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the table maintained by `start_traffic_metrics`."""
    return SnapshotTable(
        spark, path, partition_by=["arrival_date"], keep_versions=RETAINED_VERSIONS
    )


def start_traffic_metrics(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Maintain the message count, payload bytes and peak per-second count for each `topic` and UTC arrival minute.

    Each row also stores its per-second counts, so arbitrarily late messages can still be merged in.
    """
    table = get_traffic_table(messages.sparkSession, path)

    def upsert_counts(batch_df: DataFrame, change: ChangeId) -> None:
        with cached(_aggregate_per_second(batch_df)) as per_second:
            if table.version():
                existing = table.read(
                    collect_distinct_days(per_second, "second")
                ).select("topic", F.inline("seconds"))
                per_second = _aggregate_per_second(per_second.unionByName(existing))
            table.write(_aggregate_per_minute(per_second), change)

    arrivals = messages.select(
        "topic",
        floor_time("arrived_at", 1).alias("second"),
        F.lit(1).alias("messages"),
        F.zeroifnull(F.octet_length("payload")).alias("payload_bytes"),
    )
    return start_foreach_batch(
        arrivals, upsert_counts, table.has, checkpoint, trigger_seconds
    )


def _aggregate_per_second(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("messages", "payload_bytes"))
    return counts.groupBy("topic", "second").agg(*sums)


def _aggregate_per_minute(per_second: DataFrame) -> DataFrame:
    return (
        per_second.groupBy("topic", floor_time("second", MINUTE).alias("minute_start"))
        .agg(
            F.sum("messages").alias("messages"),
            (F.sum("messages") / MINUTE).alias("messages_per_second"),
            F.max("messages").alias("peak_second_messages"),
            F.sum("payload_bytes").alias("payload_bytes"),
            F.collect_list(F.struct("second", "messages", "payload_bytes")).alias(
                "seconds"
            ),
        )
        .withColumn("arrival_date", utc_date("minute_start"))
    )
