"""Approximate aggregations using fixed-size sketches. Each task emits one sketch per group regardless of input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, floor_time, micros_between, utc_date
from tickloom.operators.decoding import with_stamp

ALL_DAYS = "all"
# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# A frequent-items sketch that tracks n items has a count error of at most 2.7 / n of the rows.
_TRACKED_PER_REPORTABLE = 40


def estimate_duplicates(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate distinct and duplicate timestamp counts per UTC arrival date, and overall by merging daily sketches."""
    # Hash the timestamps first because the sketch ignores null and empty values.
    daily_sketches = (
        with_stamp(messages)
        .groupBy(*by, utc_date("arrived_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg(F.xxhash64("stamp"), _REGISTER_BITS).alias("sketch"),
        )
    )
    return (
        daily_sketches.withColumn(
            "day_label",
            F.explode(F.array(F.col("day").cast("string"), F.lit(ALL_DAYS))),
        )
        .groupBy(*by, "day_label")
        .agg(
            F.sum("messages").alias("messages"),
            F.least(
                F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("messages")
            ).alias("unique_estimate"),
        )
        .withColumn("duplicate_estimate", F.col("messages") - F.col("unique_estimate"))
    )


def estimate_delay_percentiles(
    ticks: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of event-to-arrival latency, in microseconds, per UTC arrival hour."""
    delay = micros_between("event_ts", "arrived_at")
    estimates = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        ticks.filter(F.col("event_ts").isNotNull())
        .groupBy(floor_time("arrived_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("tick_count"),
            *(
                estimates[i].alias(f"p{percentile}_us")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_heavy_hitters(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find symbols with at least `min_share` of a UTC day's arrivals. Symbols below half of that are never reported."""
    max_heavy_hitters = math.ceil(1 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        "symbol",
        F.lit(2 * max_heavy_hitters),
        F.lit(_TRACKED_PER_REPORTABLE * max_heavy_hitters),
    )
    return (
        ticks.filter(F.col("symbol").isNotNull())
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(F.count("*").alias("day_ticks"), top_k.alias("top"))
        .select(
            "arrival_date",
            "day_ticks",
            F.inline("top").alias("symbol", "tick_estimate"),
        )
        .filter(F.col("tick_estimate") >= F.col("day_ticks") * min_share * 0.75)
        .select("arrival_date", "symbol", "day_ticks", "tick_estimate")
    )
