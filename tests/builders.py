"""Builders for small test inputs. Times are offsets in seconds from `START`, which aligns with every window size."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import CAPTURED_MESSAGE_SCHEMA, SCHEMAS

START = datetime(2026, 3, 2)


def at(seconds: float) -> datetime:
    """Return `START` plus `seconds` as a naive UTC timestamp, the format used in collected results."""
    return START + timedelta(seconds=seconds)


def utc_timestamp(seconds: float | None) -> datetime | None:
    return None if seconds is None else at(seconds).replace(tzinfo=UTC)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or the name of a standard table."""
    return spark.createDataFrame(list(rows), SCHEMAS.get(schema, schema))


def ticks(spark: SparkSession, rows: Iterable[tuple], first_seq: int = 0) -> DataFrame:
    """Create ticks from (symbol, seconds, price) tuples given in arrival order."""
    tick_rows = [
        (
            seq,
            symbol,
            None if price is None else float(price),
            100,
            utc_timestamp(seconds),
            utc_timestamp(seq),
        )
        for seq, (symbol, seconds, price) in enumerate(rows, first_seq)
    ]
    return table(spark, tick_rows, "ticks")


def price_series(
    spark: SparkSession, prices: Iterable[float], first_seq: int = 0
) -> DataFrame:
    """Create ticks for a single symbol at one-second intervals."""
    return ticks(
        spark,
        [("A", second, price) for second, price in enumerate(prices, first_seq)],
        first_seq,
    )


def ticks_from_window_closes(
    spark: SparkSession, closes: Iterable[float | None]
) -> DataFrame:
    """Create ticks for one symbol in consecutive 30-second windows that open at 100. None leaves a window empty."""
    prices_by_window = {
        30 * window: [100, close]
        for window, close in enumerate(closes)
        if close is not None
    }
    return ticks(
        spark,
        [
            ("A", *tick)
            for start, prices in prices_by_window.items()
            for tick in enumerate(prices, start)
        ],
    )


def messages(
    spark: SparkSession, payloads: Iterable[str | None], first_seq: int = 0
) -> DataFrame:
    """Create messages for a single run and partition at one-second intervals."""
    rows = [
        (seq, 1, 0, seq, utc_timestamp(seq), payload)
        for seq, payload in enumerate(payloads, first_seq)
    ]
    return table(spark, rows, CAPTURED_MESSAGE_SCHEMA)


def tick_payload(symbol: str, seconds: float, price: float) -> str:
    return json.dumps(
        {
            "symbol": symbol,
            "price": price,
            "volume": 100,
            "timestamp": at(seconds).isoformat(),
        }
    )


def tick_messages(
    spark: SparkSession, rows: Iterable[tuple], first_seq: int = 0
) -> DataFrame:
    return messages(spark, [tick_payload(*row) for row in rows], first_seq)
