"""Detector calibration and forecasting models fitted on historical data."""

import math
from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import MOMENTUM_SECONDS, MOMENTUM_THRESHOLD, TREND_PERIOD_SECONDS
from tickloom.functions.numbers import relative_change
from tickloom.functions.times import period_number, add_seconds
from tickloom.operators.paths import filter_usable_steps
from tickloom.operators.quantiles import exact_percentiles
from tickloom.operators.skew import join_lookup
from tickloom.operators.windows import (
    NeighbourLookup,
    first_tick,
    last_tick,
    summarize_windows,
    tick_count,
    window_change,
    window_edges,
    with_neighbours,
)
from tickloom.sources.storage import checkpoint_dataframe

MIN_OBSERVATIONS = 20
FLAT_MOVE = 0.005
# The direction model uses tanh(move / scale) at each of these scales as features, so outliers cannot dominate.
_MOVE_SCALES = (0.002, 0.02)
_CLUSTERING_ATTEMPTS = 20


def fit_trend_strengths(
    returns: DataFrame,
    period_seconds: int = TREND_PERIOD_SECONDS,
    min_steps: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Fit a sine wave of the given period to each symbol's returns, using least squares without an intercept.

    Symbols with fewer than `min_steps` steps at which the wave is nonzero are dropped.
    """
    phase = F.pmod(period_number("event_ts", 1), F.lit(period_seconds))
    wave = F.sin(2 * math.pi * phase / period_seconds)
    step_return = F.col("step_return")
    strength = F.col("cross") / F.col("wave_squares")
    residual_ss = F.greatest(
        F.col("step_squares") - strength * F.col("cross"), F.lit(0.0)
    )
    return (
        filter_usable_steps(returns)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("step_count"),
            F.count_if(phase * 2 % period_seconds != 0).alias("informative"),
            F.sum(wave * step_return).alias("cross"),
            F.sum(wave * wave).alias("wave_squares"),
            F.sum(step_return * step_return).alias("step_squares"),
        )
        .filter(F.col("informative") >= max(1, min_steps))
        .select(
            "symbol",
            "step_count",
            strength.alias("strength"),
            F.sqrt(residual_ss / F.col("step_count")).alias("rmse"),
        )
    )


def window_moves(ticks: DataFrame, window_seconds: int = MOMENTUM_SECONDS) -> DataFrame:
    """Return the absolute relative price change (`move`) of each window with multiple ticks and a nonzero open."""
    return (
        window_edges(ticks, window_seconds)
        .filter((F.col("tick_count") > 1) & (F.col("first.price") != 0))
        .select("symbol", "window_start", F.abs(window_change()).alias("move"))
    )


def calibrate_thresholds(
    moves: DataFrame,
    train_until: datetime,
    percentile: int = 95,
    fixed_threshold: float = MOMENTUM_THRESHOLD,
    min_windows: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Set each symbol's threshold to a percentile of its training moves, and count the test moves above it.

    Symbols with fewer than `min_windows` training moves fall back to `fixed_threshold`.
    """
    moves = checkpoint_dataframe(
        moves.select(
            "symbol", "move", (F.col("window_start") < train_until).alias("is_past")
        )
    )
    is_train, move = F.col("is_past"), F.col("move")
    learned_thresholds = exact_percentiles(
        moves.filter(is_train), ["symbol"], "move", {"learned": percentile}
    )
    has_enough_history = F.col("train_windows") >= min_windows
    return (
        join_lookup(moves, checkpoint_dataframe(learned_thresholds), "symbol", "left")
        .groupBy("symbol")
        .agg(
            F.count_if(is_train).alias("train_windows"),
            F.max("learned").alias("learned"),
            F.count_if(~is_train).alias("test_windows"),
            F.count_if(~is_train & (move > F.col("learned"))).alias("above_learned"),
            F.count_if(~is_train & (move > fixed_threshold)).alias("fixed_signals"),
        )
        .select(
            "symbol",
            "train_windows",
            F.when(has_enough_history, F.col("learned"))
            .otherwise(fixed_threshold)
            .alias("threshold"),
            "test_windows",
            F.when(has_enough_history, F.col("above_learned"))
            .otherwise(F.col("fixed_signals"))
            .alias("learned_signals"),
            "fixed_signals",
        )
    )


def build_direction_examples(
    ticks: DataFrame, seconds: int = MOMENTUM_SECONDS
) -> DataFrame:
    """Build `features` from each window and its predecessor, labelled by whether the adjacent next one `went_up`.

    Both the current and the next window must contain multiple ticks.
    """
    has_multiple_ticks = F.col("tick_count") > 1
    price_increased = F.when(
        has_multiple_ticks, F.col("last.price") > F.col("first.price")
    )

    def build_neighbour_columns(neighbours: NeighbourLookup) -> Mapping[str, Column]:
        return {
            "went_up": neighbours.at(price_increased, 1),
            "change_before": neighbours.at(window_change(), -1),
        }

    windows = summarize_windows(
        ticks,
        seconds,
        first_tick(),
        last_tick(),
        tick_count(),
        F.avg("price").alias("mean"),
    )
    moves = (
        window_change(),
        relative_change("mean", "last.price"),
        F.col("change_before"),
    )
    scaled_moves = [
        F.nanvl(F.tanh(F.zeroifnull(move) / scale), F.lit(0.0))
        for move in moves
        for scale in _MOVE_SCALES
    ]
    is_flat = (F.col("first.price") == F.col("last.price")).cast("double")
    return (
        with_neighbours(windows, seconds, build_neighbour_columns)
        .filter(has_multiple_ticks & F.col("went_up").isNotNull())
        .select(
            "symbol",
            "window_start",
            "went_up",
            F.array(*scaled_moves, is_flat).alias("features"),
        )
    )


def forecast_directions(
    ticks: DataFrame, train_until: datetime, window_seconds: int = MOMENTUM_SECONDS
) -> DataFrame:
    """Fit a logistic regression on ticks before `train_until`, and predict the probability `p_up` for later windows."""
    examples = checkpoint_dataframe(build_direction_examples(ticks, window_seconds))
    p_up = _fit_probability_expr(
        examples.filter(add_seconds("window_start", 2 * window_seconds) <= train_until)
    )
    test_examples = examples.filter(F.col("window_start") >= train_until)
    return test_examples.select("symbol", "window_start", "went_up", p_up.alias("p_up"))


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit the model and return it as a column expression on `features`, or 0.5 if there are no training examples.

    `model.transform` is avoided because it would serialize the training summary, and with it the session, to each task.
    """
    if examples.isEmpty():
        return F.lit(0.5)
    train_df = examples.select(
        array_to_vector("features").alias("features"), F.col("went_up").cast("double")
    )
    model = LogisticRegression(
        labelCol="went_up", family="binomial", regParam=0.01, tol=1e-4
    ).fit(train_df)
    terms = (
        F.col("features")[i] * weight
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def cluster_by_behaviour(
    moves: DataFrame,
    num_clusters: int = 3,
    signal_threshold: float = MOMENTUM_THRESHOLD,
    flat_threshold: float = FLAT_MOVE,
    min_windows: int = 5,
) -> DataFrame:
    """Cluster symbols with k-means on their fractions of moves above `signal_threshold` and below `flat_threshold`."""
    feature_cols = ["signal_share", "flat_share"]
    symbol_stats = checkpoint_dataframe(
        moves.groupBy("symbol")
        .agg(
            F.count("*").alias("windows"),
            (F.count_if(F.col("move") > signal_threshold) / F.count("*")).alias(
                "signal_share"
            ),
            (F.count_if(F.col("move") < flat_threshold) / F.count("*")).alias(
                "flat_share"
            ),
        )
        .filter(F.col("windows") >= min_windows)
        .drop("windows")
    )
    features = array_to_vector(F.array(*feature_cols))
    points = (
        symbol_stats.groupBy(*feature_cols).count().withColumn("features", features)
    )
    effective_k = points.limit(num_clusters).count()
    if effective_k < 2:
        return symbol_stats.withColumn("cluster_no", F.lit(0))
    model = _fit_without_empty_clusters(points, effective_k)
    return model.transform(symbol_stats.withColumn("features", features)).drop(
        "features"
    )


def _fit_without_empty_clusters(points: DataFrame, k: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    for seed in range(_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            tol=1e-12,
            maxIter=300,
            weightCol="count",
            predictionCol="cluster_no",
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means found fewer than {k} clusters in {_CLUSTERING_ATTEMPTS} attempts"
    )
