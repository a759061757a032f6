"""Tests comparing each plan with its reference SQL, where one exists."""

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.comparison import assert_matches_sql
from tickloom.plans.catalog import PLANS, get_reference_sql

QUERIES_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plan_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        PLANS[name](spark, sample_dir), get_reference_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plan_matches_reference_sql_on_edge_case_data_with_split_keys(
    spark, awkward_dir, tmp_path, at_scale, configure, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": 3,
        }
    )
    # Use shorter runs for the price grid: it has one row per second, and the default edge-case runs span 68 years.
    data_dir = (
        write_edge_case_tables(tmp_path, run_seconds=400)
        if name == "run_price_grid"
        else awkward_dir
    )
    assert_matches_sql(PLANS[name](spark, data_dir), get_reference_sql(name), data_dir)
