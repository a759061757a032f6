"""Generate small versions of the standard tables with a high rate of edge cases.

All data is synthetic, including the deliberately malformed payloads. Rows are skewed toward one symbol and one run,
timestamps have ties and span the midnight cutover, and `seq` is uncorrelated with `arrived_at`.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tickloom.plans.inputs import CUTOVER
from tickloom.sources.tables import SCHEMAS

SYMBOLS = ["HOT"] * 6 + ["hot", " HOT", "", "Ünï", "Ａ", "\U0001d400", 'q"\\', "B"]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -2.675,
    2.675,
    1e-7,
    123456789.125,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "[1, 2]",
    "{}",
    "retrying",
    '{"symbol": "HO',
    '{"symbol": "B"} and more',
    "7",
]
EDGE_CASE_VALUES = [
    None,
    "",
    "12.5",
    "NaN",
    7,
    -3.5,
    0,
    3_000_000_000,
    True,
    [1],
    {"price": 1},
    "2026-02-30T00:00:00",
]
EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, event_type string, value double"
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


class _TableGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.05):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def time(self) -> datetime:
        seconds = self.mostly(self.randrange(-300, 300), range(-300, 301, 30), 0.2)
        timestamp = CUTOVER + timedelta(
            seconds=seconds, microseconds=self.choice([0, 0, 1, 250_000, 999_999])
        )
        return self.mostly(
            timestamp,
            [timestamp - timedelta(days=1), timestamp - timedelta(days=21_000)],
            0.02,
        )

    def symbol(self) -> str | None:
        return self.mostly(self.choice(SYMBOLS), [None], 0.03)

    def price(self) -> float:
        return self.mostly(
            self.randrange(9_700, 10_300) / 100, [100.0, 102.0, 98.0], 0.3
        )

    def run_id(self) -> int:
        return self.choice([1, 1, 1, 1, 2, 3, 99])

    def repeated(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 10)
        )
        return self.sample(rows, len(rows))

    def numbered(self, rows: list) -> list:
        return [
            (seq, *row)
            for seq, row in zip(self.sample(range(-(10**15), 10**15), len(rows)), rows)
        ]

    def text(self, record: dict) -> str | None:
        corrupted = {
            key: self.mostly(value, EDGE_CASE_VALUES, 0.03)
            for key, value in record.items()
            if self.random() > 0.02
        }
        return self.mostly(
            json.dumps(corrupted, ensure_ascii=self.random() < 0.5), MALFORMED_PAYLOADS
        )

    def stamp(self) -> str:
        timestamp = self.time()
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        return self.mostly(
            naive_iso,
            [
                f"{naive_iso}Z",
                timestamp.astimezone(timezone(timedelta(hours=-3.5))).isoformat(),
            ],
            0.1,
        )

    def topic(self, records: list[tuple[int, datetime, dict]]) -> list:
        messages = self.repeated(
            [
                (run_id, timestamp, self.text(record))
                for run_id, timestamp, record in records
            ]
        )
        return self.numbered(
            [
                (run_id, self.randrange(2), self.randrange(-3, 200), *rest)
                for run_id, *rest in messages
            ]
        )

    def topics(self) -> dict[str, list]:
        inputs, outputs = [], []
        for _ in range(500):
            run_id = self.run_id()
            timestamp = self.time()
            price = self.price()
            tick = {"symbol": self.symbol(), "price": price, "timestamp": self.stamp()}
            quote = {
                "bid": self.mostly(round(price * 0.999, 2), [price + 1], 0.2),
                "ask": round(price * 1.001, 2),
            }
            inputs.append(
                (run_id, timestamp, {**tick, "volume": 100, **self.choice([quote, {}])})
            )
            signal = {
                "symbol": self.symbol(),
                "start": self.stamp(),
                "end": self.stamp(),
            }
            signal |= {"start_price": price, "end_price": 1, "price_change_pct": -0.5}
            output_record = self.mostly(
                {**tick, "sma": price}, [signal, {**tick, "sma": 1, **signal}], 0.2
            )
            outputs.append(
                (
                    run_id,
                    timestamp
                    + timedelta(seconds=self.choice([-1, 0, 0.25, 60, 60.000001])),
                    output_record,
                )
            )
        return {
            "market_data": self.topic(inputs),
            "momentum_events": self.topic(outputs[:400]),
        }

    def report(self) -> str | None:
        operators = [
            self.mostly(
                {"numRowsDroppedByWatermark": self.mostly(2, EDGE_CASE_VALUES, 0.3)},
                [4, {}],
                0.2,
            )
        ] * 2
        return self.text(
            {
                "runId": self.choice("ab"),
                "batchId": self.randrange(25),
                "numInputRows": self.randrange(50),
                "processedRowsPerSecond": self.random(),
                "durationMs": {
                    "triggerExecution": self.mostly(
                        self.randrange(900), EDGE_CASE_VALUES, 0.2
                    )
                },
                "stateOperators": operators + [{"numRowsDroppedByWatermark": 1}],
            }
        )

    def tables(self, run_seconds: int) -> dict[str, list]:
        def sample_dirty_price():
            return self.mostly(self.price(), EDGE_CASE_NUMBERS)

        def sample_nullable_time():
            return self.mostly(self.time(), [None], 0.02)

        volumes = [None, 0, -5, 999, 2**31 - 1]
        sizes = [None, -1, 1, 7, 10**6]
        ticks = [
            (
                self.symbol(),
                sample_dirty_price(),
                self.choice(volumes),
                sample_nullable_time(),
            )
            for _ in range(700)
        ]
        returns = [
            (
                self.symbol(),
                sample_nullable_time(),
                self.mostly(self.gauss(0, 0.002), EDGE_CASE_NUMBERS[:6]),
            )
            for _ in range(400)
        ]
        polls = [
            (
                processor_id,
                3 * poll_index,
                self.time(),
                self.mostly(self.randrange(1, 9), [0, -1], 0.1),
                sample_dirty_price(),
            )
            for processor_id in range(14)
            for poll_index in range(self.choice([1, 12, 40]))
        ]
        processor_types = [
            "moving_average",
            "moving_average",
            "momentum",
            "window_average",
            "Momentum",
        ]
        return self.topics() | {
            "ticks": self.numbered(
                [(*row, self.time()) for row in self.repeated(ticks)]
            ),
            "tick_returns": self.numbered(
                self.repeated([*returns, ("B", CUTOVER, -1.0)])
            ),
            "start_prices": [
                ("HOT", 141.075),
                ("hot", None),
                ("", 0.0),
                ("Ünï", math.nan),
                ("B", -5.0),
                ("idle", 1.0),
            ],
            "backtest_runs": [
                (
                    run_id,
                    self.time(),
                    self.choice([None, self.time()]),
                    run_seconds,
                    5,
                    run_id % 2,
                    symbols,
                )
                for run_id, symbols in enumerate(
                    [[], ["HOT", "HOT", None, "idle"], ["B", ""], [None], ["HOT"]]
                )
            ],
            "run_processors": [
                (
                    n,
                    self.run_id(),
                    f"p{n}",
                    processor_types[n % 5],
                    self.choice(sizes),
                    self.choice([None, 0.01]),
                )
                for n in range(2, 30)
            ],
            "batch_log": self.repeated(polls),
            "offset_commits": self.repeated(
                [
                    (
                        self.randrange(12),
                        self.randrange(3),
                        self.randrange(200),
                        self.time(),
                    )
                    for _ in range(80)
                ]
            ),
            "progress_reports": self.numbered(
                [(self.randrange(3), self.time(), self.report()) for _ in range(200)]
            ),
            "events": self.repeated(
                [
                    (
                        self.randrange(3),
                        sample_nullable_time(),
                        self.symbol(),
                        sample_dirty_price(),
                    )
                    for _ in range(300)
                ]
            ),
        }


def write_table(output_dir: Path, name: str, rows: list[tuple]) -> None:
    fields = (field.split() for field in SCHEMAS.get(name, EVENTS_SCHEMA).split(", "))
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(
        pa.table(list(zip(*rows)), schema=schema), output_dir / f"{name}.parquet"
    )


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, run_seconds: int = 2**31 - 1
) -> str:
    for name, rows in _TableGenerator(seed).tables(run_seconds).items():
        write_table(output_dir, name, rows)
    return str(output_dir)
