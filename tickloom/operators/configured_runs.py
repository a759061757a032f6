"""Replay multiple runs at once, each with its own detector configuration.

Detector kinds and settings are columns of a `processors` table, so one query plan handles any number of configurations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import MOMENTUM_THRESHOLD
from tickloom.functions.numbers import exceeds_threshold
from tickloom.functions.times import floor_time, add_seconds
from tickloom.operators.averages import with_moving_averages
from tickloom.operators.detectors import DETECTORS_BY_KIND, Momentum, MovingAverage
from tickloom.operators.series import Series
from tickloom.operators.skew import join_lookup
from tickloom.operators.windows import first_tick, last_tick, window_change

PROCESSOR_COLUMNS = ("processor_id", "run_id", "processor_name")

_SERIES_KEYS = ("run_id", "symbol")


def filter_valid_processors(processors: DataFrame) -> DataFrame:
    """Fill null settings with defaults and keep processors with a known kind and a window size of at least 1."""
    default_size = F.coalesce(
        *(
            F.when(F.col("kind") == kind, detector_cls.window_size)
            for kind, detector_cls in DETECTORS_BY_KIND.items()
        )
    )
    threshold = F.coalesce("momentum_threshold", F.lit(MOMENTUM_THRESHOLD))
    return processors.select(
        *PROCESSOR_COLUMNS,
        "kind",
        F.coalesce("window_size", default_size).alias("size"),
        F.when(F.col("kind") == Momentum.kind, threshold).alias("threshold"),
    ).filter(F.col("kind").isin(list(DETECTORS_BY_KIND)) & (F.col("size") >= 1))


def compute_detector_records(ticks: DataFrame, processors: DataFrame) -> DataFrame:
    """Compute each processor's output from the decoded ticks of its run. `ticks` is scanned multiple times."""
    processors = filter_valid_processors(processors)
    is_per_tick = F.col("kind") == MovingAverage.kind
    return _per_tick_records(ticks, processors.filter(is_per_tick)).unionByName(
        _window_records(ticks, processors.filter(~is_per_tick)),
        allowMissingColumns=True,
    )


def _per_tick_records(ticks: DataFrame, processors: DataFrame) -> DataFrame:
    """Compute moving averages for all configured sizes in one sort, then select the one matching each processor."""
    sizes = sorted(
        size for (size,) in processors.select("size").distinct().collect()
    ) or [1]
    sizes_by_column = {f"sma_{size}": size for size in sizes}
    ticks_with_sma = with_moving_averages(
        Series.of(ticks, _SERIES_KEYS, ["seq"]), sizes_by_column
    ).result()
    processor_sma = F.coalesce(
        *(
            F.when(F.col("size") == size, F.col(name))
            for name, size in sizes_by_column.items()
        )
    )
    return join_lookup(ticks_with_sma, processors, "run_id").select(
        *PROCESSOR_COLUMNS, "symbol", "ts_text", "price", processor_sma.alias("sma")
    )


def _window_records(ticks: DataFrame, processors: DataFrame) -> DataFrame:
    is_momentum = F.col("kind") == Momentum.kind
    average_columns = {
        "ts_text": F.col("last.ts_text"),
        "price": F.col("last.price"),
        "sma": F.col("sma"),
    }
    signal_columns = {
        "window_start": F.col("window_start"),
        "window_end": add_seconds("window_start", F.col("size")),
        "start_price": F.col("first.price"),
        "end_price": F.col("last.price"),
        "price_change_pct": window_change(),
    }
    return (
        join_lookup(ticks, processors, "run_id")
        .groupBy(
            floor_time("event_ts", F.col("size")).alias("window_start"),
            "symbol",
            *processors.columns,
        )
        .agg(first_tick(), last_tick("ts_text"), F.avg("price").alias("sma"))
        .filter(~is_momentum | exceeds_threshold(window_change(), F.col("threshold")))
        .select(
            *PROCESSOR_COLUMNS,
            "symbol",
            *(
                F.when(~is_momentum, value).alias(name)
                for name, value in average_columns.items()
            ),
            *(
                F.when(is_momentum, value).alias(name)
                for name, value in signal_columns.items()
            ),
        )
    )
