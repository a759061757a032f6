"""Event-time streaming operators. Each emits a row once, when it is final, and then evicts its state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import AVERAGE_SECONDS, DELAY_SECONDS
from tickloom.functions.times import (
    floor_time,
    micros_between,
    period_number,
    add_seconds,
)
from tickloom.operators.audit import with_tick_identity
from tickloom.operators.windows import (
    CLOCK_COLUMN,
    CLOCK_LEAD_SECONDS,
    clock_window,
    event_time,
    last_tick,
    tick_count,
)
from tickloom.streaming.queries import with_watermark

# Width of the join's time buckets as a multiple of the latency limit, so that few messages need a second bucket.
_TIME_BUCKET_MULTIPLIER = 4


def distinct_tick_averages(
    ticks: DataFrame, seconds: int = AVERAGE_SECONDS, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Return the mean price of the deduplicated ticks in each closed window.

    Deduplication uses an aggregation. Unlike `dropDuplicates`, it also merges duplicates before the shuffle, and
    accepts a tick that is behind the watermark as long as its window is still open.

    This distributes a window's ticks across all tasks, so most are shuffled again to compute the mean. Those rows are
    kept narrow: a count, a sum and the window's last instant, which the watermark passes exactly as the window closes.
    """
    window_start = floor_time(event_time("last_instant"), seconds).alias("window_start")
    return (
        with_watermark(ticks, delay_seconds)
        .groupBy(clock_window(seconds), "symbol", "event_ts", "price", "volume")
        .count()
        .groupBy("symbol", F.window_time("window").alias("last_instant"))
        .agg(tick_count(), F.sum("price").alias("total"))
        .select(
            "symbol",
            window_start,
            "tick_count",
            (F.col("total") / F.col("tick_count")).alias("sma"),
        )
    )


def finished_stretches(
    ticks: DataFrame, gap_seconds: int = 30, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Emit each session window for a symbol once the symbol has been inactive for more than `gap_seconds`."""
    return (
        with_watermark(ticks, delay_seconds)
        .groupBy("symbol", F.session_window(CLOCK_COLUMN, f"{gap_seconds} seconds"))
        .agg(tick_count(), last_tick())
        .select(
            "symbol",
            event_time("session_window.start").alias("first_ts"),
            F.col("last.event_ts").alias("last_ts"),
            "tick_count",
            F.col("last.price").alias("last_price"),
        )
    )


def compute_response_latencies(
    inputs: DataFrame,
    outputs: DataFrame,
    limit_seconds: int = 60,
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Join each published average to the input messages for the same tick that arrived up to `limit_seconds` earlier.

    The join key includes a time bucket, so a message that is resent for days is compared only with responses close
    in time, and the comparisons are distributed across tasks.
    """
    bucket_seconds = limit_seconds * _TIME_BUCKET_MULTIPLIER
    shifted_arrival = add_seconds("arrived_at", CLOCK_LEAD_SECONDS)

    def prepare_join_side(messages: DataFrame, side: str) -> DataFrame:
        return (
            with_tick_identity(messages, answers=side == "output")
            .filter("identified")
            .select(
                "run_id",
                "symbol",
                "stamp",
                F.col("seq").alias(f"{side}_seq"),
                shifted_arrival.alias(side),
            )
            .withWatermark(side, f"{delay_seconds} seconds")
        )

    requests = prepare_join_side(inputs, "input").withColumn(
        "stretch", period_number("input", bucket_seconds)
    )
    candidate_buckets = F.sequence(
        period_number(add_seconds("output", -limit_seconds), bucket_seconds),
        period_number("output", bucket_seconds),
    )
    responses = prepare_join_side(outputs, "output").withColumn(
        "stretch", F.explode(candidate_buckets)
    )
    key_conditions = [
        F.col(f"asked.{key}") == F.col(f"answered.{key}")
        for key in ("run_id", "symbol", "stamp", "stretch")
    ]
    time_condition = F.col("output").between(
        F.col("input"), F.col("input") + F.expr(f"INTERVAL {limit_seconds} SECONDS")
    )
    return (
        requests.alias("asked")
        .join(responses.alias("answered"), [*key_conditions, time_condition])
        .select(
            "input_seq",
            "output_seq",
            "asked.run_id",
            "asked.symbol",
            (micros_between("input", "output") / 1000).alias("latency_ms"),
        )
    )
