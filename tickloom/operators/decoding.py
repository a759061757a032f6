"""Convert between JSON messages and typed rows. All functions support both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import all_not_null
from tickloom.functions.frames import with_column_evaluated_once
from tickloom.functions.numbers import finite_or_null
from tickloom.functions.payloads import (
    json_string_or_null,
    to_payload,
    quote_json_numbers,
    with_parsed_record,
)
from tickloom.functions.times import format_iso, parse_iso

STATUS_OK = "ok"
# Required and optional fields of a tick message, mapped to their data types.
REQUIRED_FIELDS = {"symbol": "string", "price": "double", "timestamp": "string"}
OPTIONAL_FIELDS = {"volume": "int", "bid": "double", "ask": "double"}

# Columns of the two record shapes that detectors publish, in order of matching precedence.
SHAPES = {
    "signal": (
        "symbol",
        "window_start",
        "window_end",
        "start_price",
        "end_price",
        "price_change_pct",
    ),
    "average": ("symbol", "event_ts", "price", "sma"),
}
OTHER_SHAPE = "other"


class Field(NamedTuple):
    """A top-level JSON field and its target type. Reading any value as a string returns its text."""

    name: str
    type: str = "string"


def with_fields(messages: DataFrame, fields: Mapping[str, Field | str]) -> DataFrame:
    """Add one column per entry of `fields`, which maps column names to JSON fields. No record schema is needed.

    A column is null if the field is missing, null or of the wrong type, or if the payload is not a JSON object.
    """
    fields_by_column = {
        column: Field(field) if isinstance(field, str) else field
        for column, field in fields.items()
    }
    distinct_fields = list(dict.fromkeys(fields_by_column.values()))
    if len(dict(distinct_fields)) < len(distinct_fields):
        raise ValueError("a field can be read as only one type at a time")
    # JSON field names are case-sensitive and Spark's are not, so select the fields by position.
    positional_record = F.col("record").cast(
        _struct_type({f"f{i}": field.type for i, field in enumerate(distinct_fields)})
    )
    columns = {
        column: positional_record[f"f{distinct_fields.index(field)}"]
        for column, field in fields_by_column.items()
    }
    return (
        _with_record(messages, dict(distinct_fields))
        .withColumns(columns)
        .drop("record")
    )


def with_stamp(messages: DataFrame) -> DataFrame:
    """Add `stamp`, the payload's timestamp field as an unparsed string."""
    return with_fields(messages, {"stamp": "timestamp"})


def decode(messages: DataFrame) -> DataFrame:
    """Add the tick columns to every message, plus a `status` that is `ok` or the reason they are null."""
    status = (
        F.when(F.col("record").isNull(), "malformed")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("event_ts").isNull(), "bad_timestamp")
        .otherwise(STATUS_OK)
    )
    tick_columns = ("symbol", "price", "ts_text", "event_ts", *OPTIONAL_FIELDS)
    return (
        _with_tick_fields(messages, OPTIONAL_FIELDS)
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(F.col("status") == STATUS_OK, F.col(name))
                for name in tick_columns
            }
        )
        .drop("record")
    )


def valid_ticks(messages: DataFrame, optional_fields: Sequence[str] = ()) -> DataFrame:
    """Return valid ticks with `symbol`, `price`, `ts_text`, `event_ts` and the requested optional fields."""
    return decode_candidate_ticks(messages, optional_fields).filter(
        all_not_null("symbol", "price", "event_ts")
    )


def decode_candidate_ticks(
    messages: DataFrame, optional_fields: Sequence[str] = ()
) -> DataFrame:
    """Decode like `valid_ticks`, but keep invalid messages as unusable rows so they can be counted."""
    return _with_tick_fields(messages, optional_fields).drop("record", "payload")


def encode(ticks: DataFrame) -> DataFrame:
    """Serialize ticks as messages keyed by symbol. Volume, bid and ask are included if those columns exist."""
    formatted_ticks = ticks.withColumn("timestamp", format_iso("event_ts"))
    field_names = [
        name
        for name in ("symbol", "price", "volume", "timestamp", "bid", "ask")
        if name in formatted_ticks.columns
    ]
    return encode_messages(formatted_ticks, *map(F.col, field_names))


def encode_messages(records: DataFrame, *fields: Column) -> DataFrame:
    """Serialize records as messages with `fields` in the payload. Requires `seq` and `symbol` columns."""
    return records.select(
        "seq",
        F.col("symbol").alias("message_key"),
        to_payload(*fields).alias("payload"),
    )


def classify_output(messages: DataFrame) -> DataFrame:
    """Add each detector message's `shape`, one of `SHAPES` or `other`, and the columns of that shape."""
    timestamp_fields = {
        "event_ts": "timestamp",
        "window_start": "start",
        "window_end": "end",
    }
    numeric_fields = ("price", "sma", "start_price", "end_price", "price_change_pct")
    field_types = (
        {"symbol": "variant"}
        | dict.fromkeys(timestamp_fields.values(), "string")
        | dict.fromkeys(numeric_fields, "double")
    )
    columns = (
        {"symbol": json_string_or_null("record.symbol")}
        | {
            column: parse_iso(f"record.{name}")
            for column, name in timestamp_fields.items()
        }
        | {name: finite_or_null(f"record.{name}") for name in numeric_fields}
    )
    shape = F.coalesce(
        *(
            F.when(all_not_null(*shape_columns), name)
            for name, shape_columns in SHAPES.items()
        ),
        F.lit(OTHER_SHAPE),
    )

    def null_unless_in_shape(column: str) -> Column:
        return F.when(
            F.col("shape").isin(
                [
                    name
                    for name, shape_columns in SHAPES.items()
                    if column in shape_columns
                ]
            ),
            F.col(column),
        )

    return (
        with_parsed_record(messages, _struct_type(field_types))
        .withColumns(columns)
        .withColumn("shape", shape)
        .withColumns({column: null_unless_in_shape(column) for column in columns})
        .drop("record")
    )


def _with_tick_fields(messages: DataFrame, optional_fields: Sequence[str]) -> DataFrame:
    field_types = REQUIRED_FIELDS | {
        name: OPTIONAL_FIELDS[name] for name in optional_fields
    }
    columns = {
        name: (
            finite_or_null(f"record.{name}")
            if data_type == "double"
            else F.col(f"record.{name}")
        )
        for name, data_type in field_types.items()
    }
    columns["ts_text"] = columns.pop("timestamp")
    parsed_messages = _with_record(messages, field_types).withColumns(columns)
    return with_column_evaluated_once(parsed_messages, "event_ts", parse_iso("ts_text"))


def _with_record(messages: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    string_fields = [
        name for name, data_type in field_types.items() if data_type == "string"
    ]
    return with_parsed_record(
        messages,
        _struct_type(field_types),
        quote_json_numbers("payload", string_fields),
    )


def _struct_type(field_types: Mapping[str, str]) -> str:
    fields = (
        f"`{name.replace('`', '``')}`: {data_type}"
        for name, data_type in field_types.items()
    )
    return f"struct<{', '.join(fields)}>"
