"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, integer_divide

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTES = r"T\d\d:\d\d"
_SECONDS = r":\d\d(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Matches a calendar date in basic or extended format, with an optional time of any precision and optional zone offset.
_ISO_8601_PATTERN = rf"\A(\d{{4}})(-?)(\d\d)\2(\d\d)(?:T(\d\d)(?:(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?)?({_ZONE})?)?\z"


def _floor_micros(time: ColumnOrName, seconds: Column | int) -> Column:
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(seconds).cast("long") * MICROS_PER_SECOND)


def floor_time(time: ColumnOrName, seconds: Column | int) -> Column:
    """Round `time` down to the start of its epoch-aligned period. The period length may vary by row."""
    return F.timestamp_micros(_floor_micros(time, seconds))


def period_number(time: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the epoch and `time`."""
    return integer_divide(_floor_micros(time, seconds), seconds * MICROS_PER_SECOND)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def add_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string with a calendar date as a timestamp, defaulting to UTC. Return null for other input.

    A plain cast would also accept year-only, time-only and padded strings, and would use the session time zone.
    """
    text = as_column(text)
    extended_iso = F.regexp_replace(
        text, _ISO_8601_PATTERN, "$1-$3-$4T$5:$7:$8.$9\\0$10"
    )
    full_iso = F.regexp_replace(
        F.regexp_replace(extended_iso, "(?<=[T:])(?=[:.])", "00"), r"\.\d+\z", "$0Z"
    )
    is_wire_format = text.rlike(rf"\A{_DATE}{_MINUTES}{_SECONDS}\z")
    return (
        F.when(is_wire_format, F.concat(text, F.lit("Z")))
        .when(text.rlike(_ISO_8601_PATTERN), full_iso)
        .try_cast("timestamp")
    )


def format_iso(time: ColumnOrName) -> Column:
    """Format a timestamp in the tick wire format: UTC, no zone suffix, six fractional digits (omitted if all zero)."""
    timestamp_ntz = F.timestamp_add(
        "MICROSECOND", F.unix_micros(time), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    text = F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))
    dot_position = F.instr(text, ".")
    return F.when(dot_position > 0, F.rpad(text, dot_position + 6, "0")).otherwise(text)
