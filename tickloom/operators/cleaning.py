"""Detect isolated price spikes, which would trigger false momentum signals."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickloom.defaults import MOMENTUM_SECONDS, MOMENTUM_THRESHOLD
from tickloom.functions.numbers import exceeds_threshold, relative_change
from tickloom.functions.times import MICROS_PER_SECOND, micros_between
from tickloom.operators.decoding import STATUS_OK
from tickloom.operators.series import Series
from tickloom.operators.ticks import EVENT_ORDER, is_usable

_MIN_NEIGHBOURHOOD = 3


def with_spike_status(
    ticks: DataFrame,
    radius: int = 3,
    seconds: int = MOMENTUM_SECONDS,
    threshold: float = MOMENTUM_THRESHOLD,
) -> DataFrame:
    """Add `local_median` and a `status` of `ok`, `spike` or `unusable` to every row.

    A tick's neighbourhood is the tick itself plus up to `radius` same-symbol ticks on each side, within `seconds`.
    A spike deviates from the neighbourhood median by more than `threshold`. The median requires at least three ticks
    and is the lower middle value for even counts. Rows without a symbol, a timestamp or a finite positive price are
    marked unusable and excluded from all neighbourhoods.
    """
    is_valid = is_usable() & (F.col("price") > 0)

    def price_if_in_time_range(neighbour: str) -> Column:
        in_time_range = (
            F.abs(micros_between("event_ts", f"{neighbour}.event_ts"))
            <= seconds * MICROS_PER_SECOND
        )
        return F.when(in_time_range, F.col(f"{neighbour}.price"))

    def with_local_median(df: DataFrame, window: WindowSpec) -> DataFrame:
        neighbours = {
            f"_other_{radius + offset}": F.lead("_point", offset).over(window)
            for offset in range(-radius, radius + 1)
        }
        price_count = F.size("_prices")
        median = F.when(
            price_count >= _MIN_NEIGHBOURHOOD,
            F.get("_prices", F.shiftright(price_count - 1, 1)),
        )
        return (
            df.withColumn("_point", F.struct("event_ts", "price"))
            .withColumns(neighbours)
            .withColumn(
                "_prices",
                F.sort_array(
                    F.array_compact(F.array(*map(price_if_in_time_range, neighbours)))
                ),
            )
            .select(*df.columns, median.alias("local_median"))
        )

    ticks_with_median = (
        Series.of(ticks.filter(is_valid), ["symbol"], EVENT_ORDER)
        .looking_back(radius, with_local_median, radius)
        .result()
    )
    status = F.when(
        exceeds_threshold(relative_change("local_median", "price"), threshold), "spike"
    ).otherwise(STATUS_OK)
    unusable_ticks = ticks.filter(~is_valid).withColumn("status", F.lit("unusable"))
    return ticks_with_median.withColumn("status", status).unionByName(
        unusable_ticks, allowMissingColumns=True
    )
