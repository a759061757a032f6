"""Daily walk-forward optimization of momentum parameters, without look-ahead bias."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import MOMENTUM_SECONDS, MOMENTUM_THRESHOLD
from tickloom.functions.numbers import exceeds_threshold
from tickloom.functions.times import floor_time, utc_date
from tickloom.operators.windows import window_change, window_edges, with_neighbours

BASIS_POINTS = 10_000

_PARAMETER_COLUMNS = ("window_seconds", "threshold_bp")
_DEFAULT_BP = round(MOMENTUM_THRESHOLD * BASIS_POINTS)


def walk_forward(
    ticks: DataFrame,
    window_seconds: Sequence[int] = (10, 30, 60),
    thresholds_bp: Sequence[int] = (50, 100, 200, 500),
) -> DataFrame:
    """For each symbol and UTC day, select and evaluate the parameters with the most net wins on earlier days.

    A signal wins if the immediately following window moves in the same direction and loses if it reverses; the outcome
    is dated by that window. Ties go to the shorter window, then the lower threshold. The defaults are always a
    candidate, are used when no candidate has positive net wins, and have their wins and losses reported as a baseline.
    """
    durations = sorted({*window_seconds, MOMENTUM_SECONDS})
    thresholds = sorted({*thresholds_bp, _DEFAULT_BP})
    base_windows = window_edges(ticks, math.gcd(*durations))
    daily_df = reduce(
        DataFrame.union,
        (_daily_results(base_windows, seconds, thresholds) for seconds in durations),
    )

    score = F.col("wins") - F.col("losses")
    prior_score = (
        F.sum(score).over(
            Window.partitionBy("symbol", *_PARAMETER_COLUMNS).orderBy("event_date")
        )
        - score
    )
    is_default = (F.col("window_seconds") == MOMENTUM_SECONDS) & (
        F.col("threshold_bp") == _DEFAULT_BP
    )
    return (
        daily_df.withColumn("past", prior_score)
        .filter((F.col("past") > 0) | is_default)
        .groupBy("symbol", "event_date")
        .agg(
            F.min(
                F.struct(
                    (-F.col("past")).alias("behind"),
                    *_PARAMETER_COLUMNS,
                    "wins",
                    "losses",
                )
            ).alias("chosen"),
            *(
                F.max(F.when(is_default, F.col(name))).alias(f"default_{name}")
                for name in ("wins", "losses")
            ),
        )
        .select("symbol", "event_date", "chosen.*", "default_wins", "default_losses")
        .drop("behind")
    )


def _daily_results(
    base_windows: DataFrame, seconds: int, thresholds_bp: Sequence[int]
) -> DataFrame:
    """Roll up `base_windows` into windows of `seconds`, then count wins and losses per symbol, day and threshold."""
    windows = base_windows.groupBy(
        "symbol", floor_time("window_start", seconds).alias("window_start")
    ).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    changes = windows.select("symbol", "window_start", window_change().alias("change"))
    is_signal = exceeds_threshold("before", F.col("threshold_bp") / BASIS_POINTS)
    outcome = F.signum("before") * F.signum("change")
    return (
        with_neighbours(
            changes,
            seconds,
            lambda neighbours: {"before": neighbours.at(F.col("change"), -1)},
        )
        .withColumn("threshold_bp", F.explode(F.lit(list(thresholds_bp))))
        .groupBy(
            "symbol",
            utc_date("window_start").alias("event_date"),
            F.lit(seconds).alias("window_seconds"),
            "threshold_bp",
        )
        .agg(
            F.count_if(is_signal & (outcome > 0)).alias("wins"),
            F.count_if(is_signal & (outcome < 0)).alias("losses"),
        )
    )
