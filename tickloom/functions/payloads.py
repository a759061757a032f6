"""Strict parsing and lossless serialization of JSON payloads."""

import re
import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

_JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRITE_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC"}
# Sentinel appended to each payload before parsing. It is random so a payload cannot forge it to hide trailing content.
_END_FIELD = "_end"
_END_MARK = uuid.uuid4().hex[:16]
_INEXACT_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'


def with_parsed_record(
    df: DataFrame, record_type: str, text: ColumnOrName = "payload"
) -> DataFrame:
    """Parse `text` into a `record` column of the given struct or map type, null unless it is exactly one JSON object.

    A field with the wrong JSON type becomes null without affecting other fields. A `string` field accepts any value,
    storing non-strings as compact JSON. Each payload is parsed once, regardless of how `record` is used downstream.
    """
    # from_json ignores content after the first value, so wrap the payload in an array that must end with the sentinel.
    is_struct = record_type.lstrip().startswith("struct<")
    element_type = (
        record_type.replace("<", f"<{_END_FIELD}: string, ", 1)
        if is_struct
        else record_type
    )
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{_END_FIELD}":"{_END_MARK}"}}]')
    )
    first = F.get("_listed", 0)
    second = F.get("_listed", 1)
    validated = F.when(
        second[_END_FIELD] == _END_MARK,
        F.array(first.dropFields(_END_FIELD) if is_struct else first),
    )
    parsed_df = df.withColumn(
        "_listed",
        F.from_json(wrapped_json, f"array<{element_type}>", _JSON_READ_OPTIONS),
    )
    return parsed_df.withColumn("record", F.explode_outer(validated)).drop("_listed")


def quote_json_numbers(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Quote floating-point literals in the given JSON fields so the parser does not normalize `1.50` to `1.5`."""
    text, fields = as_column(text), [re.escape(name) for name in field_names]
    if not fields:
        return text
    # Patterns with a literal prefix are fast to search for, so this pre-check skips most payloads cheaply.
    has_number = reduce(
        or_, (text.rlike(rf'"{field}"\s*+:\s*+[-\d]') for field in fields)
    )
    number_pattern = (
        rf'("(?:{"|".join(fields)})"\s*+:\s*+)({_INEXACT_NUMBER})(?=\s*+[,}}])'
    )
    return F.when(
        has_number, F.regexp_replace(text, number_pattern, '$1"$2"')
    ).otherwise(text)


def json_string_or_null(value: ColumnOrName) -> Column:
    """Return the value of a `variant` field if it is a JSON string, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "STRING", as_column(value).cast("string")
    )


def json_integer_or_null(value: ColumnOrName) -> Column:
    """Return the value of a `variant` field if it is a 64-bit JSON integer, otherwise null."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", as_column(value).try_cast("long")
    )


def explode_field_types(df: DataFrame, text: ColumnOrName = "payload") -> DataFrame:
    """Explode each JSON object into one row per top-level field, adding `field_name` and `json_type`.

    If an object has duplicate keys, the last value is used.
    """
    # Prefix every string with "s" so that a value's first character identifies its JSON type.
    prefixed_json = F.regexp_replace(text, _STRING_TOKEN, '"s$1"')
    keys = F.map_keys("record")
    later_keys = F.slice(keys, F.col("_index") + 2, F.size(keys))
    first_char = F.substring("_value", 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "s", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return (
        with_parsed_record(df, "map<string,string>", prefixed_json)
        .withColumn("_no_repeats", F.size(F.array_distinct(keys)) == F.size(keys))
        .select("*", F.posexplode("record").alias("_index", "_name", "_value"))
        .filter(F.col("_no_repeats") | ~F.array_contains(later_keys, F.col("_name")))
        .select(
            *df.columns,
            F.substr("_name", F.lit(2)).alias("field_name"),
            json_type.alias("json_type"),
        )
    )


def to_payload(*fields: ColumnOrName) -> Column:
    """Serialize the fields to a JSON object in the given order, with explicit nulls and timestamps in UTC."""
    return F.to_json(F.struct(*fields), _JSON_WRITE_OPTIONS)
