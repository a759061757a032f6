"""Tests for message decoding, publishing and auditing. The invalid payloads are synthetic."""

import json

import pytest

from tests.builders import at, utc_timestamp, messages, table
from tests.comparison import create_duckdb_connection, collect_sorted_rows
from tickloom.operators import audit, metrics, offsets
from tickloom.operators.decoding import Field, decode, with_fields
from tickloom.plans import sql
from tickloom.plans.messages import publish_ticks

TIMESTAMP_FIELD = '"timestamp": "2026-03-02T00:00:01"'


def messages_with_timestamps(spark, timestamps):
    return messages(
        spark, [json.dumps({"timestamp": timestamp}) for timestamp in timestamps]
    )


def test_status_reports_first_validation_error(spark):
    expected_statuses = {
        '{"symbol": "A", "price": 1, ' + TIMESTAMP_FIELD: "malformed",
        "[1]": "malformed",
        '{"Symbol": "A", "price": "x"}': "no_symbol",
        '{"symbol": "A", "price": "1.5", ' + TIMESTAMP_FIELD + "}": "bad_price",
        '{"symbol": "A", "price": "NaN"}': "bad_price",
        '{"symbol": "A", "price": 1e999}': "bad_price",
        '{"symbol": "A", "price": 1, "inner": {'
        + TIMESTAMP_FIELD
        + "}}": "bad_timestamp",
        '{"symbol": "A", "price": 1, "timestamp": 1772409601}': "bad_timestamp",
    }
    decoded = collect_sorted_rows(
        decode(messages(spark, expected_statuses)),
        "payload",
        "status",
        "symbol",
        "price",
    )
    assert {payload: rest for payload, *rest in decoded} == {
        p: [s, None, None] for p, s in expected_statuses.items()
    }


def test_invalid_optional_fields_do_not_invalidate_tick(spark):
    payload = (
        '{"volume": 3000000000, "bid": "1", "ask": 2, "symbol": 7, "price": -1, '
        + TIMESTAMP_FIELD
        + "}"
    )
    decoded = decode(messages(spark, [payload]))
    assert collect_sorted_rows(
        decoded, "status", "symbol", "price", "event_ts", "volume", "bid", "ask"
    ) == [("ok", "7", -1.0, at(1), None, None, 2.0)]


def test_with_fields_supports_arbitrary_names_and_values(spark):
    messages_df = messages(
        spark,
        ['{"a.b": {"z": [1, true], "a": null}, "x": " \\u00e9", "X": 2, "`": false}'],
    )
    fields = {
        "dotted": "a.b",
        "lower": "x",
        "upper": Field("X", "double"),
        "quoted": "`",
        "again": "x",
        "absent": "y",
    }
    assert collect_sorted_rows(with_fields(messages_df, fields), *fields) == [
        ('{"z":[1,true],"a":null}', " é", 2.0, "false", " é", None)
    ]
    with pytest.raises(ValueError):
        with_fields(messages_df, {"text": "X", "number": Field("X", "double")})


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_published_ticks_round_trip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with create_duckdb_connection(data_dir) as connection:
        source_rows = connection.sql(
            f"WITH {sql.USABLE_CTE} SELECT seq, symbol, price, volume, event_ts FROM usable"
        ).fetchall()
    published_rows = collect_sorted_rows(publish_ticks(spark, data_dir))
    assert len(published_rows) == len(source_rows) > 0
    for (seq, key, payload, *decoded), (
        tick_seq,
        symbol,
        price,
        volume,
        event_ts,
    ) in zip(published_rows, sorted(source_rows)):
        fields = {
            "symbol": symbol,
            "price": price,
            "volume": volume,
            "timestamp": event_ts.isoformat(),
        }
        assert list(json.loads(payload).items()) == list(fields.items())
        assert [seq, key, *decoded] == [tick_seq, *fields.values()]


@pytest.mark.parametrize(
    ("stamps", "summary"),
    [
        (["a", "a", "b", None, None, "a"], (6, 3, 3, 1.2, "a", "a")),
        ([None, "", "b", "a", None], (5, 4, 1, 1.25, "b", None)),
        ([None], (1, 1, 0, 0.0, None, None)),
        ([], (0, 0, 0, 0.0, None, None)),
    ],
)
def test_feed_summary_uses_arrival_order_and_counts_null_as_distinct_timestamp(
    spark, stamps, summary
):
    assert collect_sorted_rows(
        audit.summarize_feed(messages_with_timestamps(spark, stamps)).drop(
            "latest_payload"
        )
    ) == [summary]


def test_feed_summary_accepts_deduplication_key_and_limit(spark):
    messages_df = messages(
        spark, [json.dumps({"id": i % 2, "timestamp": f"t{i}"}) for i in range(9)]
    )
    summary = audit.summarize_feed(messages_df, identity=["id"], limit=5)
    assert collect_sorted_rows(
        summary, "messages", "unique_messages", "first_stamp", "latest_stamp"
    ) == [(5, 2, "t0", "t4")]


@pytest.mark.parametrize(("limit", "kept"), [(2, 2), (None, 4), (0, 4), (1_000_000, 4)])
def test_get_first_messages_treats_none_and_zero_as_unlimited(
    spark, at_scale, limit, kept
):
    first_messages = audit.get_first_messages(
        messages(spark, [None] * 4, first_seq=10), limit
    )
    assert collect_sorted_rows(first_messages, "message_no", "seq") == [
        (i + 1, i + 10) for i in range(kept)
    ]


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    present_offsets = [-4, 2, 2, *range(3, 63), 64, *range(65, 192), 2**62]
    offsets_df = table(
        spark,
        [(1, 0, offset) for offset in present_offsets],
        "run_id bigint, partition_no int, offset_no bigint",
    )
    gaps = collect_sorted_rows(
        offsets.find_offset_gaps(offsets_df), "first_missing", "last_missing"
    )
    assert gaps == [(0, 1), (63, 63), (192, 2**62 - 1)]


def test_totals_use_ratio_of_sums_and_summaries_use_mean_of_ratios(spark):
    polls = [(100, 1.0), (300, 2.0), (0, 0.0), (100, 0.5)]
    batch_log = table(
        spark,
        [
            (1, batch_no, utc_timestamp(batch_no), *poll)
            for batch_no, poll in enumerate(polls)
        ]
        * 2,
        "batch_log",
    )
    (totals,) = collect_sorted_rows(metrics.totals_until_idle(batch_log))
    assert totals == (1, 2, 400, 3.0, 0.0075, 400 / 3, [100, 300], [1.0, 2.0])
    processors = table(
        spark, [(1, 1000), (2, 0)], "processor_id bigint, produced bigint"
    )
    polled, unpolled = collect_sorted_rows(
        metrics.with_performance(processors, batch_log)
    )
    assert polled == pytest.approx((1, 1000, 4, 500, (10 + 20 / 3 + 5) / 4, 112.5, 50))
    assert unpolled == (2, 0, 0, None, None, None, None)


def test_numeric_symbol_preserves_original_text(spark):
    symbols = ["12345678.5", "1.50", "1e3", "-0", "70", "1.", "01.5"]
    payloads = [
        f'{{"symbol" : {symbol} , "price": 1.50, "timestamp": "2026-03-02"}}'
        for symbol in symbols
    ]
    decoded = collect_sorted_rows(
        decode(messages(spark, payloads)), "seq", "symbol", "status"
    )
    assert [row[1:] for row in decoded] == [
        (symbol, "ok") for symbol in symbols[:5]
    ] + [(None, "malformed")] * 2
