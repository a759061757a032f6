"""Flag late ticks in a stream. Spark's built-in watermark drops late rows without identifying them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import DELAY_SECONDS, MOMENTUM_SECONDS, TRIGGER_SECONDS
from tickloom.functions.times import floor_time, add_seconds
from tickloom.operators.lateness import window_end
from tickloom.operators.series import Series, previous_non_null, running_max
from tickloom.operators.skew import join_lookup
from tickloom.operators.ticks import usable
from tickloom.sources.snapshots import ChangeId
from tickloom.sources.topics import Topic
from tickloom.streaming.journal import Journal
from tickloom.streaming.queries import cached, format_delivery_name, start_foreach_batch

LATENESS_SCHEMA = "closed_until timestamp, is_late boolean"


def start_late_marking(
    ticks: DataFrame,
    output: Topic,
    checkpoint: str,
    window_seconds: int = MOMENTUM_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    trigger_seconds: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Publish every usable tick with the watermark at its arrival (`closed_until`) and an `is_late` flag.

    At the end of each second of `arrived_at`, the watermark advances to the maximum event time so far minus
    `delay_seconds`. A tick is late if its window ends at or before the watermark. This matches a detector with a
    one-second trigger and no lag. Using the feed's arrival times gives the same results when a backlog is processed
    in large batches.
    """
    output.create(ticks.sparkSession)
    journal = Journal(
        ticks.sparkSession, f"{checkpoint}/fronts", "second timestamp, front timestamp"
    )

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        with cached(
            batch_df.withColumn("second", floor_time("arrived_at", 1))
        ) as new_ticks:
            event_times = (
                journal.read([change.number - 1])
                .drop("batch_no")
                .union(new_ticks.select("second", "event_ts"))
            )
            max_per_second = Series.of(
                event_times.groupBy("second").agg(F.max("front").alias("latest")),
                [],
                ["second"],
            )
            cumulative_max = max_per_second.running(
                front=running_max("latest")
            ).running(before=previous_non_null("front"))
            with cached(cumulative_max.result()) as max_times:
                watermarks = max_times.select(
                    "second",
                    add_seconds("before", -delay_seconds).alias("closed_until"),
                )
                is_late = (
                    window_end(window_seconds) <= F.col("closed_until")
                ).eqNullSafe(True)
                flagged_ticks = join_lookup(new_ticks, watermarks, "second").withColumn(
                    "is_late", is_late
                )
                output.publish(
                    flagged_ticks.drop("second"), format_delivery_name(change)
                )
                # Keep two rows: the last second may continue into the next batch, which then needs the previous one.
                journal.write(
                    change.number,
                    max_times.select("second", "front")
                    .orderBy(F.desc("second"))
                    .limit(2),
                )
        journal.forget_before(change.number - 1)

    return start_foreach_batch(
        usable(ticks),
        process_batch,
        lambda change: journal.has(change.number),
        checkpoint,
        trigger_seconds,
    )
