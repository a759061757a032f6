"""Quality filtering by robust multivariate outlier detection, using only DataFrame operations.

Each text is mapped to a feature vector of transformed statistics. A minimum covariance determinant (MCD) estimate
(Rousseeuw and Van Driessen, 1999) is fitted per language and source, and texts far from it are rejected. Since some
statistics are zero for most texts, a fixed diagonal is added to each covariance, as in the regularized estimator of
Boudt et al. (2020). Estimates are stored as DataFrame rows, so any number of sources is supported.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.blocks import materialize
from tickloom.llm.text_statistics import compute_text_statistics
from tickloom.operators.skew import join_lookup

# Each statistic's variance-stabilizing transform, and a minimum standard deviation that allows for ordinary prose.
_STATISTICS = (
    ("ln(word_chars / n_words)", 0.08),
    ("asin(sqrt(n_symbols / word_chars))", 0.03),
    ("asin(sqrt(1 - n_letters / word_chars))", 0.08),
    ("asin(sqrt(n_capitals / word_chars))", 0.08),
    ("asin(sqrt(n_dup_lines / n_words))", 0.06),
    ("asin(sqrt(n_repeat_words / n_words))", 0.15),
    ("asin(sqrt(n_stutters / n_words))", 0.12),
)
_AXES = range(len(_STATISTICS))
_PAIRS = [(i, j) for i in _AXES for j in range(i + 1)]
_MOMENTS = (
    {"n": "1"}
    | {f"s{i}": f"x{i}" for i in _AXES}
    | {f"s{i}{j}": f"x{i} * x{j}" for i, j in _PAIRS}
)
# Features are quantized to this many integer steps per minimum standard deviation, so sums are exact in any order.
_STEPS = 16
# Points are ranked by log-scale bins of their squared distance, with this many bins per factor of e.
_BINS = 64
_MAX_CONCENTRATION_STEPS = 20
_CONVERGENCE_TOLERANCE = 0.01


def evaluate_quality(
    documents: DataFrame,
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-5,
    min_group_size: int = 50,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each row's `doc_id`, five base counts, `base_failed`, `kept` and Mahalanobis `distance`.

    A text fails the base rules if it has fewer than `min_words` words, or more than `max_repeat_percent` of them are
    repeated. For each `lang` and `source`, an estimate is fitted to the most concentrated `support_fraction` of the
    remaining texts. A text is rejected if its tail probability under the fitted normal distribution is below
    `false_positive_rate`.

    A source with fewer than `min_group_size` such texts falls back to the estimate for its language. If the language
    also has too few, the distance is null and only the base rules apply. A null language or source is an ordinary
    grouping value, and a null or empty text fails the base rules. Every row is scored and counted, including duplicate
    rows and rows with a null id.
    """
    if not 0.5 <= support_fraction < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    counts = compute_text_statistics(
        documents.select("doc_id", "lang", "source", "text"), "doc_id", "lang", "source"
    )
    n_words = F.col("n_words")
    base_failed = (n_words < max(min_words, 1)) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    feature_columns = {
        f"x{i}": F.when(
            ~base_failed,
            F.round(F.expr(statistic) * (_STEPS / min_stddev)).cast("long"),
        )
        for i, (statistic, min_stddev) in enumerate(_STATISTICS)
    }
    features = materialize(counts).withColumns(
        {
            "base_failed": base_failed,
            "scope": _scope_key(pooled=False),
            **feature_columns,
        }
    )

    passed = features.filter(~F.col("base_failed"))
    scopes = F.explode(
        F.array(_scope_key(pooled=False), _scope_key(pooled=True))
    ).alias("scope")
    estimates = fit_robust_estimates(
        passed.select(scopes, *feature_columns), support_fraction, min_group_size
    )
    flagged = join_lookup(
        features,
        estimates.select("scope", F.lit(True).alias("has_estimate")),
        "scope",
        "left",
    )
    scoped = flagged.withColumn(
        "scope",
        F.when(F.col("has_estimate"), F.col("scope")).otherwise(
            _scope_key(pooled=True)
        ),
    )
    scored = join_lookup(scoped, estimates, "scope", "left").withColumn(
        "distance", F.sqrt(_squared_distance())
    )
    is_outlier = F.col("distance") > math.sqrt(
        chi_square_quantile(1 - false_positive_rate, len(_AXES))
    )
    is_kept = ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return scored.select("doc_id", *base_columns, is_kept.alias("kept"), "distance")


def fit_robust_estimates(
    points: DataFrame, support_fraction: float, min_group_size: int
) -> DataFrame:
    """Fit a centre `m<i>` and a whitening matrix `w<i><j>` for each `scope` with at least `min_group_size` points.

    Points have the features `x0`, `x1`, ... Concentration steps run from two initial estimates, the classical estimate
    and the median ball, until all determinants converge. Each step is one aggregation with map-side partial sums,
    regardless of scope size. The result with the smaller determinant is selected, but the classical one is discarded if
    its centre is more than a distance of 1 from the other: a tight cluster of outliers, such as duplicates of one junk
    text, can have the smallest determinant of all (Olive and Hawkins, 2010).
    """
    scope_moments = materialize(
        points.groupBy("scope")
        .agg(*_moment_aggregates())
        .filter(F.col("n") >= min_group_size)
    )
    isotropic_whitening = [
        F.lit(float(i == j) / _STEPS).alias(f"w{i}{j}") for i, j in _PAIRS
    ]
    median_ball = (
        _medians(points)
        .join(scope_moments, "scope", "left_semi")
        .select("*", *isotropic_whitening)
    )
    classical = _estimate_from_moments(
        scope_moments.withColumn("start", F.lit(0)), consistency=1.0
    )
    estimates = materialize(
        classical.unionByName(
            median_ball.withColumns({"start": F.lit(1), "log_det": F.lit(math.inf)})
        )
    )
    consistency = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, len(_AXES)), len(_AXES) + 2
    )
    for _ in range(_MAX_CONCENTRATION_STEPS):
        estimates = materialize(
            _estimate_from_moments(
                _trimmed_moments(points, estimates.drop("before"), support_fraction),
                consistency,
                "before",
            )
        )
        if estimates.filter(
            F.abs(F.col("log_det") - F.col("before")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    classical_centres = estimates.filter("start = 0").selectExpr(
        "scope", "log_det AS rival", *(f"m{i} AS x{i}" for i in _AXES)
    )
    prefer_classical = (F.col("rival") < F.col("log_det")) & (_squared_distance() <= 1)
    best_starts = (
        estimates.filter("start = 1")
        .join(classical_centres, "scope")
        .select("scope", (~prefer_classical).cast("int").alias("start"))
    )
    return materialize(
        estimates.join(best_starts, ["scope", "start"], "left_semi").drop(
            "start", "before"
        )
    )


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, degrees_of_freedom / 2
    return sum(
        math.exp((shape + k) * math.log(x) - x - math.lgamma(shape + k + 1))
        for k in range(400)
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 200.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _scope_key(pooled: bool) -> Column:
    source = F.lit(None) if pooled else F.col("source")
    return F.struct(
        F.col("lang").cast("string").alias("lang"),
        source.cast("string").alias("source"),
        F.lit(pooled).alias("pooled"),
    )


def _moment_aggregates() -> list[Column]:
    return [F.expr(f"sum({term}) AS {name}") for name, term in _MOMENTS.items()]


def _medians(points: DataFrame) -> DataFrame:
    """Compute exact medians from per-axis histograms, which are small because the features have low cardinality."""
    values = points.select(
        "scope", F.posexplode(F.array(*(f"x{i}" for i in _AXES))).alias("axis", "value")
    )
    axis_window = Window.partitionBy("scope", "axis")
    reaches_median = 2 * F.sum("count").over(axis_window.orderBy("value")) >= F.sum(
        "count"
    ).over(axis_window)
    histogram = values.groupBy("scope", "axis", "value").count().repartition("scope")
    upper_half = histogram.withColumn("past_half", reaches_median).filter("past_half")
    return upper_half.groupBy("scope").agg(
        *(
            F.expr(f"double(min(value) FILTER (WHERE axis = {i})) AS m{i}")
            for i in _AXES
        )
    )


def _squared_distance() -> Column:
    whitened = (
        " + ".join(f"w{i}{j} * (x{j} - m{j})" for j in range(i + 1)) for i in _AXES
    )
    return reduce(add, (F.expr(f"pow({coordinate}, 2)") for coordinate in whitened))


def _trimmed_moments(
    points: DataFrame, estimates: DataFrame, support_fraction: float
) -> DataFrame:
    """Compute moments of the `support_fraction` of points nearest each estimate. Cutoff ties get fractional weight."""
    binned = join_lookup(points, estimates, "scope").withColumn(
        "bin", F.floor(F.log1p(_squared_distance()) * _BINS)
    )
    bin_moments = binned.groupBy(
        "scope", "start", F.col("log_det").alias("before"), "bin"
    ).agg(*_moment_aggregates())
    window = Window.partitionBy("scope", "start")
    remaining_support = (
        support_fraction * F.sum("n").over(window)
        - F.sum("n").over(window.orderBy("bin"))
        + F.col("n")
    )
    weighted = bin_moments.withColumn(
        "share", F.least(remaining_support / F.col("n"), F.lit(1.0))
    ).filter(F.col("share") > 0)
    sums = (F.expr(f"sum(share * {name}) AS {name}") for name in _MOMENTS)
    return weighted.groupBy("scope", "start", "before").agg(*sums)


def _estimate_from_moments(
    moments: DataFrame, consistency: float, *passthrough_columns: str
) -> DataFrame:
    """Compute the centre, and the inverse Cholesky factor and log determinant of the regularized covariance."""
    covariances = (
        f"{consistency}D * (s{i}{j} / n - (s{i} / n) * (s{j} / n)) + {_STEPS**2 * (i == j)} AS c{i}{j}"
        for i, j in _PAIRS
    )
    df = moments.selectExpr(
        "scope",
        "start",
        *passthrough_columns,
        *(f"s{i} / n AS m{i}" for i in _AXES),
        *covariances,
    )
    # Step j adds column j of the Cholesky factor `l` of the covariance `c`, and row j of the factor's inverse `w`.
    for j in _AXES:
        residuals = [
            f"(c{i}{j}{''.join(f' - l{i}{k} * l{j}{k}' for k in range(j))})"
            for i in _AXES
        ]
        factor_column = (
            f"{residuals[i]} / sqrt{residuals[j]} AS l{i}{j}" for i in _AXES[j:]
        )
        inverse_row = (
            f"-({' + '.join(f'l{j}{k} * w{k}{i}' for k in range(i, j))}) / sqrt{residuals[j]} AS w{j}{i}"
            for i in range(j)
        )
        df = df.selectExpr(
            "*", *factor_column, *inverse_row, f"1 / sqrt{residuals[j]} AS w{j}{j}"
        )
    log_det = " + ".join(f"2 * ln(l{i}{i})" for i in _AXES)
    whitening = (f"w{i}{j}" for i, j in _PAIRS)
    return df.selectExpr(
        "scope",
        "start",
        *passthrough_columns,
        *(f"m{i}" for i in _AXES),
        *whitening,
        f"{log_det} AS log_det",
    )
