"""Resample irregular ticks onto a regular one-second grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import integer_divide
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import MICROS_PER_SECOND, micros_between, add_seconds
from tickloom.operators.series import Series, running_max
from tickloom.operators.skew import join_lookup
from tickloom.operators.windows import last_tick
from tickloom.session import shuffle_parallelism

_SERIES_KEYS = ["run_id", "symbol"]
# Generate the grid in pages of this many seconds so that very long runs are distributed across tasks.
_PAGE_SECONDS = 4_096


def build_price_grid(
    runs: DataFrame, ticks: DataFrame, start_prices: DataFrame
) -> DataFrame:
    """Build one row per run, configured symbol and planned second, forward-filling the latest tick price.

    `tick_seq` and `age_us` give the source tick and its age. Before the first tick both are null, and the price falls
    back to the symbol's start price, if finite. Ticks are pre-aggregated to one per second before the shuffle.
    """
    planned_runs = runs.withColumn(
        "seconds", F.col("warmup_seconds").cast("long") + F.col("duration_seconds")
    )
    total_seconds = F.col("seconds")
    page_start = F.col("page")
    symbols = F.array_distinct(F.array_compact("symbols"))
    seconds_in_page = F.sequence(
        page_start, F.least(page_start + _PAGE_SECONDS - 1, total_seconds)
    )
    grid = (
        planned_runs.filter(total_seconds > 0)
        .select(
            "run_id", "started_at", total_seconds, F.explode(symbols).alias("symbol")
        )
        .withColumn(
            "page", F.explode(F.sequence(F.lit(1), total_seconds, F.lit(_PAGE_SECONDS)))
        )
        .repartition(shuffle_parallelism(runs.sparkSession), *_SERIES_KEYS, page_start)
        .select(
            *_SERIES_KEYS, "started_at", F.explode(seconds_in_page).alias("second_no")
        )
    )
    second_bucket = F.greatest(
        integer_divide(micros_between("started_at", "event_ts") - 1, MICROS_PER_SECOND)
        + 1,
        F.lit(1),
    )
    latest_ticks = (
        join_lookup(ticks, planned_runs.select("run_id", "started_at"), "run_id")
        .groupBy(*_SERIES_KEYS, second_bucket.alias("second_no"))
        .agg(last_tick())
    )
    sparse_grid = grid.join(latest_ticks, [*_SERIES_KEYS, "second_no"], "left")
    filled_grid = (
        Series.of(sparse_grid, _SERIES_KEYS, ["second_no"], like=grid)
        .running(known=running_max("last"))
        .result()
    )
    grid_ts = add_seconds("started_at", F.col("second_no"))
    return join_lookup(
        filled_grid, start_prices.select("symbol", "start_price"), "symbol", "left"
    ).select(
        *_SERIES_KEYS,
        "second_no",
        grid_ts.alias("grid_ts"),
        F.coalesce("known.price", finite_or_null("start_price")).alias("price"),
        F.col("known.seq").alias("tick_seq"),
        micros_between("known.event_ts", grid_ts).alias("age_us"),
    )
