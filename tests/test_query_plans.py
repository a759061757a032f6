"""Tests for physical plan properties that matter at scale but have no visible effect on small inputs."""

import re

import pytest

from tickloom.operators.decoding import decode, valid_ticks
from tickloom.operators.skew import MIN_SPLIT_ROWS_SETTING
from tickloom.plans.catalog import PLANS
from tickloom.sources.tables import INPUT_TOPIC, read_table


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})

    def get_physical_plan(query) -> str:
        df = PLANS[query](spark, sample_dir) if isinstance(query, str) else query
        return df._jdf.queryExecution().executedPlan().toString()

    return get_physical_plan


@pytest.mark.parametrize(
    ("name", "shuffles"), [("moving_average", 3), ("compound_returns", 3)]
)
def test_hot_symbol_is_sorted_in_blocks(plan_of, configure, name, shuffles):
    configure({"spark.sql.shuffle.partitions": 16, MIN_SPLIT_ROWS_SETTING: 1})
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert re.search(r"Exchange hashpartitioning\(symbol#\d+, _block#", plan)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )


@pytest.mark.parametrize("name", ["performance_test_totals"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "read", [valid_ticks, lambda df: decode(df).where("status = 'ok'")]
)
def test_payload_and_timestamp_are_parsed_once(spark, sample_dir, plan_of, read):
    plan = plan_of(read(read_table(spark, sample_dir, INPUT_TOPIC)))
    assert (plan.count("from_json"), plan.count("try_cast")) == (1, 1)


@pytest.mark.parametrize(
    "name", ["offset_gaps", "consumer_lag", "resume_from_commits", "backtest_summary"]
)
def test_unused_payload_column_is_pruned(plan_of, name):
    assert "payload" not in plan_of(name)
