"""Configurable detectors that can be named and run together on historical data or a live topic.

Each record from a built-in detector contains the columns of its last tick plus the detector's metrics.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickloom import defaults
from tickloom.functions.frames import tagged_union
from tickloom.operators.averages import moving_averages
from tickloom.operators.decoding import OPTIONAL_FIELDS, encode_messages
from tickloom.operators.momentum import SIGNAL_COLUMNS, filter_signals
from tickloom.operators.rules import Record, RecordRule, as_struct_type, map_records
from tickloom.operators.windows import (
    CLOCK_COLUMN,
    first_tick,
    last_tick,
    summarize_windows,
    window_averages,
)

# Published record layouts: JSON field names in output order, mapped to their source columns.
AVERAGE_FIELDS = {
    "symbol": "symbol",
    "timestamp": "ts_text",
    "price": "price",
    "sma": "sma",
}
SIGNAL_FIELDS = {
    "symbol": "symbol",
    "start": "window_start",
    "end": "window_end",
    "start_price": "start_price",
    "end_price": "end_price",
    "price_change_pct": "price_change_pct",
}
HIGH_VALUE_SCHEMA = "seq bigint, symbol string, event_ts timestamp, notional double"
_PUBLISHED_RECORD_SCHEMA = (
    "processor string, symbol string, timestamp string, price double, sma double, "
    "start timestamp, end timestamp, start_price double, end_price double, price_change_pct double"
)


class Detector(ABC):
    """Base class for transforming ticks into records. Records need a `seq` and a `symbol` to be published."""

    # The optional fields of a tick message that must be decoded for this detector.
    optional_fields: ClassVar[Sequence[str]] = ()

    @property
    @abstractmethod
    def message_fields(self) -> Mapping[str, str]:
        """Ordered mapping from published message fields to their source columns."""

    @abstractmethod
    def __call__(self, ticks: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class MovingAverage(Detector):
    """Emits one record per tick, with the mean of its symbol's last `window_size` prices."""

    window_size: int = defaults.AVERAGE_TICKS
    kind: ClassVar = "moving_average"
    message_fields: ClassVar = AVERAGE_FIELDS

    def __call__(self, ticks: DataFrame) -> DataFrame:
        return moving_averages(ticks, self.window_size)


@dataclass(frozen=True)
class WindowAverage(Detector):
    """Emits the mean price per symbol and window of `window_size` seconds."""

    window_size: int = defaults.AVERAGE_SECONDS
    kind: ClassVar = "window_average"
    message_fields: ClassVar = AVERAGE_FIELDS

    def __call__(self, ticks: DataFrame) -> DataFrame:
        return window_averages(ticks, self.window_size)


@dataclass(frozen=True)
class Momentum(Detector):
    """Emits one record per symbol and window of `window_size` seconds where the price move exceeds `threshold`."""

    window_size: int = defaults.MOMENTUM_SECONDS
    threshold: float = defaults.MOMENTUM_THRESHOLD
    kind: ClassVar = "momentum"
    message_fields: ClassVar = SIGNAL_FIELDS

    def __call__(self, ticks: DataFrame) -> DataFrame:
        windows = summarize_windows(ticks, self.window_size, first_tick(), last_tick())
        return filter_signals(windows, self.threshold).select(*SIGNAL_COLUMNS, "last.*")


@dataclass(frozen=True)
class RuleDetector(Detector):
    """Applies a per-record rule with the given output `schema`. All fields except `seq` are published."""

    rule: RecordRule
    schema: str
    optional_fields: ClassVar = tuple(OPTIONAL_FIELDS)

    @property
    def message_fields(self) -> Mapping[str, str]:
        return {
            name: name for name in as_struct_type(self.schema).names if name != "seq"
        }

    def __call__(self, ticks: DataFrame) -> DataFrame:
        return map_records(ticks.drop(CLOCK_COLUMN), self.rule, self.schema_for(ticks))

    def schema_for(self, ticks: DataFrame) -> StructType:
        """Return the output schema, with the data type of `seq` taken from `ticks`."""
        fields = as_struct_type(self.schema)
        return StructType(
            [
                (
                    StructField("seq", ticks.schema["seq"].dataType)
                    if f.name == "seq"
                    else f
                )
                for f in fields
            ]
        )


DETECTORS_BY_KIND = {
    detector_cls.kind: detector_cls
    for detector_cls in (MovingAverage, WindowAverage, Momentum)
}


def create_detector(
    kind: str, window_size: int | None = None, threshold: float | None = None
) -> Detector:
    """Create a built-in detector by kind. Settings left as None use defaults; `threshold` applies only to momentum."""
    if kind not in DETECTORS_BY_KIND:
        raise ValueError(
            f"unknown detector kind {kind!r}; choose from {', '.join(DETECTORS_BY_KIND)}"
        )
    settings = {
        "window_size": window_size,
        "threshold": threshold if kind == Momentum.kind else None,
    }
    return DETECTORS_BY_KIND[kind](
        **{name: value for name, value in settings.items() if value is not None}
    )


def high_value_rule(threshold: float) -> RecordRule:
    """Build an example rule that emits a `HIGH_VALUE_SCHEMA` record for each tick with notional above `threshold`."""

    def rule(tick: Record) -> Record | None:
        if None in (tick["symbol"], tick["price"], tick["volume"]) or not math.isfinite(
            tick["price"]
        ):
            return None
        notional = tick["price"] * tick["volume"]
        return {**tick, "notional": notional} if notional > threshold else None

    return rule


def combine(
    ticks: DataFrame, detectors: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run each detector on all ticks and union the results, with the detector name in the `processor` column."""
    return tagged_union(
        {name: detect(ticks) for name, detect in detectors.items()}, "processor"
    )


def message_columns(fields: Mapping[str, str]) -> list[Column]:
    return [F.col(column).alias(name) for name, column in fields.items()]


def to_messages(
    records: DataFrame, detector: Detector, processor: str | None = None
) -> DataFrame:
    """Serialize a detector's records as JSON messages, optionally tagged with `processor` for shared sinks."""
    tag_columns = [] if processor is None else [F.lit(processor).alias("processor")]
    return encode_messages(
        records, *tag_columns, *message_columns(detector.message_fields)
    )


def from_messages(messages: DataFrame) -> DataFrame:
    """Parse messages published by the built-in detectors into records. Missing fields are null."""
    fields = {"processor": "processor", **AVERAGE_FIELDS, **SIGNAL_FIELDS}
    return messages.withColumn(
        "record", F.from_json("payload", _PUBLISHED_RECORD_SCHEMA)
    ).select(
        "seq",
        *(F.col(f"record.{name}").alias(column) for name, column in fields.items()),
    )
