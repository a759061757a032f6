"""Tests for applying Python rules to historical data."""

import math

from pyspark.sql import functions as F

from tests.builders import at, table, ticks
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tickloom.jobs.history import run_detectors, run_rule
from tickloom.operators.detectors import Momentum
from tickloom.operators.rules import carry_forward, map_records
from tickloom.plans.inputs import read_tick_history
from tickloom.plans.live_detectors import STREAM_STATEFUL_DETECTOR_SQL
from tickloom.streaming.stateful_rules import (
    ANCHOR_ALERT_SCHEMA,
    ANCHOR_STATE_SCHEMA,
    StatefulRuleDetector,
    make_anchor_rule,
)


def test_rule_receives_python_values_with_null_distinct_from_nan(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    df = ticks(spark, [("A", 1.5, 7), (None, None, None), ("B", 0, math.nan)]).coalesce(
        1
    )

    def describe_tick(tick):
        values_repr = repr((tick["symbol"], tick["price"], tick["volume"]))
        return {"seq": tick["seq"], "seen": values_repr, "at": tick["event_ts"]}

    assert collect_sorted_rows(
        map_records(df, describe_tick, "seq bigint, seen string, at timestamp")
    ) == [
        (0, "('A', 7.0, 100)", at(1.5)),
        (1, "(None, None, 100)", None),
        (2, "('B', nan, 100)", at(0)),
    ]


def test_run_rule_drops_empty_results_and_counts_all_inputs(spark, tmp_path):
    rule_outputs = [None, {}, {"id": 2}]
    run = run_rule(
        spark.range(3), lambda row: rule_outputs[row["id"]], "id bigint", str(tmp_path)
    )
    assert (collect_sorted_rows(run.records), run.inputs) == ([(2,)], 3)


def test_carry_forward_keeps_state_across_arrow_batches_and_resets_per_key(
    spark, at_scale
):
    row_counts = {None: 7, "a": 14, "b": 1, "c": 20}
    df = table(
        spark,
        [(key, i) for key, n in row_counts.items() for i in reversed(range(n))],
        "key string, i int",
    )
    result = carry_forward(
        df, ["key"], ["i"], lambda acc, row: f"{acc}{row['i']}", F.lit(">"), "text"
    )
    expected = {
        (key, i): ">" + "".join(map(str, range(i + 1)))
        for key, n in row_counts.items()
        for i in range(n)
    }
    assert {(key, i): text for key, i, text in collect_sorted_rows(result)} == expected


def test_stateful_rule_emits_same_alerts_in_batch_and_streaming(
    spark, awkward_dir, at_scale
):
    detector = StatefulRuleDetector(
        make_anchor_rule(), ANCHOR_ALERT_SCHEMA, ANCHOR_STATE_SCHEMA
    )
    assert_matches_sql(
        detector(read_tick_history(spark, awkward_dir)),
        STREAM_STATEFUL_DETECTOR_SQL,
        awkward_dir,
    )


def test_detectors_with_different_schemas_can_share_output(spark, tmp_path):
    detectors = {
        "swing": Momentum(10, 0.5),
        "cheap": lambda df: df.filter("price < 150").select("seq", "volume"),
    }
    records = run_detectors(
        ticks(spark, [("A", 0, 100), ("A", 1, 200)]), detectors, str(tmp_path)
    )
    assert collect_sorted_rows(
        records, "processor", "seq", "volume", "price_change_pct"
    ) == [
        ("cheap", 0, 100, None),
        ("swing", 1, None, 1.0),
    ]
