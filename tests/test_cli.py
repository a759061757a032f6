"""Test the CLI end to end, from stored ticks to published records and their audit."""

import pytest

from tests.builders import table, tick_messages, ticks
from tests.comparison import collect_sorted_rows
from tickloom.cli import main
from tickloom.jobs.archive import TickArchive
from tickloom.operators.detectors import from_messages
from tickloom.plans.catalog import PLANS

pytestmark = pytest.mark.usefixtures("few_state_stores")


@pytest.fixture
def run(tmp_path, capsys):
    def run_command(command_line: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_tick_pipeline_commands_run_end_to_end(spark, tmp_path, run):
    ticks(
        spark, [("A", 0, 100), ("A", 5, 101), ("A", 5, 101), ("A", 50, 1)]
    ).write.parquet(str(tmp_path / "ticks"))
    assert "published4messages" in run("publish ~/ticks ~/in")
    assert "|4|3|1|" in run("audit ~/in")
    assert "|2|1|1|" in run("audit ~/in --identity symbol --max 2")
    assert "|4|3|1|" in run("monitor ~/in --from-start --once --checkpoint ~/monitor")
    assert "|2|2|0|" in run(
        "monitor ~/in --from-start --once --max 2 --checkpoint ~/first-two"
    )

    run(
        "detect ~/in ~/out --once --checkpoint ~/detect --tag --detector momentum:10:0.005 --detector moving_average:2"
    )
    run("ingest ~/out ~/copy --once --checkpoint ~/ingest")
    records_df = from_messages(spark.read.parquet(str(tmp_path / "copy")))
    assert collect_sorted_rows(records_df.groupBy("processor").count()) == [
        ("momentum-10-0.005", 1),
        ("moving_average-2", 4),
    ]

    run("archive ~/ticks ~/archive")
    assert TickArchive(spark, tmp_path / "archive").read().count() == 3


def test_backtest_prints_report_and_throughput(spark, tmp_path, run):
    tick_messages(spark, [("A", 0, 100), ("A", 1, 110)]).write.parquet(
        str(tmp_path / "feed")
    )
    settings_df = table(
        spark, [(1, 1, "mean", "window_average", None, None)], "run_processors"
    )
    settings_df.write.parquet(str(tmp_path / "settings"))
    output = run("backtest ~/feed ~/settings ~/records")
    assert "|mean|2|1|105.0|" in output and "2messagesin" in output


def test_plans_can_be_listed_and_run(spark, tmp_path, sample_dir, run):
    assert len(run("plans").splitlines()) == len(PLANS)
    run(f"run feed_head {sample_dir} --output ~/head")
    assert spark.read.parquet(str(tmp_path / "head")).count() == 500


def test_unknown_detector_exits_with_usage_error(run):
    with pytest.raises(SystemExit):
        run("detect ~/in ~/out --checkpoint ~/c --detector astrology")
