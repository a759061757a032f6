"""The command line. A TOPIC is `kafka://host:port/name` or a Parquet folder or file."""

import argparse
import inspect
import logging
import math
import signal
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import DELAY_SECONDS, TRIGGER_SECONDS
from tickloom.jobs import intake
from tickloom.jobs.archive import TickArchive
from tickloom.jobs.backtest import run_backtest
from tickloom.operators.audit import DEFAULT_IDENTITY, summarize_feed
from tickloom.operators.detectors import Detector, create_detector
from tickloom.operators.metrics import compute_batch_metrics
from tickloom.plans.catalog import PLANS
from tickloom.session import get_session
from tickloom.sources.topics import KAFKA_CONNECTOR, KafkaTopic, open_topic
from tickloom.streaming.capture import start_ingest
from tickloom.streaming.detectors import start_detectors
from tickloom.streaming.monitor import Monitor, get_latest_metrics
from tickloom.streaming.queries import running

Command = Callable[[SparkSession, argparse.Namespace], None]

_POLL_SECONDS = 0.5


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "plans":
        for name, plan in PLANS.items():
            print(f"{name:27}{inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    uses_kafka = any(isinstance(value, KafkaTopic) for value in vars(args).values())
    args.run(
        get_session(
            args.master,
            {"spark.jars.packages": KAFKA_CONNECTOR} if uses_kafka else None,
        ),
        args,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made plan on a folder of standard tables."""
    result = PLANS[args.plan](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a table of ticks to a topic as JSON messages."""
    print(
        f"published {intake.publish(spark.read.parquet(args.ticks), args.topic)} messages"
    )


def detect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run detectors on a live topic and publish their records."""
    detectors = dict(args.detector or [_named_detector("momentum")])
    with start_detectors(
        spark,
        args.source,
        args.output,
        args.checkpoint,
        detectors,
        args.batch_size,
        args.trigger,
        args.delay,
        args.tag,
    ) as live:
        _await_termination(live.wait, args.duration)
    _show(
        compute_batch_metrics(live.progress.batch_log()).orderBy(
            F.desc("batch_no"), "processor_id"
        ),
        args,
    )


def backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay captured runs through the detectors in a table of settings."""
    result = run_backtest(
        args.feed.read(spark), spark.read.parquet(args.settings), args.output
    )
    _show(result.report.orderBy("processor_id"), args)
    print(
        f"{result.messages} messages in {result.seconds:.2f} s, {result.throughput:.0f} per second"
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the messages and duplicates that a topic holds."""
    _show(
        summarize_feed(args.topic.read(spark), args.by, args.identity, args.max), args
    )


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow a topic and show its totals, message rate and latest message as they change."""
    shown = -1

    def wait_and_show(seconds: float) -> bool:
        nonlocal shown
        ended = watching.wait(seconds)
        if watching.readings.latest() > shown:
            shown = watching.readings.latest()
            _show(get_latest_metrics(watching.readings), args)
        return ended

    with Monitor(
        spark, args.topic, args.checkpoint, args.max, args.from_start, args.trigger
    ) as watching:
        _await_termination(wait_and_show, args.duration)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a topic into a Parquet table, resuming where the last run stopped."""
    with running(
        start_ingest(
            spark,
            args.topic,
            args.table,
            args.checkpoint,
            args.batch_size,
            args.trigger,
        )
    ) as query:
        _await_termination(query.awaitTermination, args.duration)


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a table of received ticks into an archive."""
    TickArchive(spark, args.archive).load(spark.read.parquet(args.ticks))


def _await_termination(
    has_ended_within: Callable[[float], bool], seconds: float | None
) -> None:
    """Wait for a stream to end, for `seconds` to pass or for Ctrl-C.

    PySpark's own handler for Ctrl-C calls the JVM in the middle of another call, so it is replaced meanwhile.
    """
    interrupts = []
    deadline = time.monotonic() + (math.inf if seconds is None else seconds)
    usual_handler = signal.signal(
        signal.SIGINT, lambda number, frame: interrupts.append(number)
    )
    try:
        while not interrupts and time.monotonic() < deadline:
            if has_ended_within(_POLL_SECONDS):
                return
    finally:
        signal.signal(signal.SIGINT, usual_handler)


def _show(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.rows, truncate=False)


def _named_detector(text: str) -> tuple[str, Detector]:
    kind, size, threshold = (text.split(":") + ["", ""])[:3]
    detector = create_detector(
        kind, int(size) if size else None, float(threshold) if threshold else None
    )
    return text.replace(":", "-"), detector


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument("--rows", type=int, default=20, help="rows of a result to show")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("plans", help="List the ready-made plans.")

    def add(
        command: Command, streams: bool = False, **positionals: Callable
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(run=command)
        for name, convert in positionals.items():
            sub.add_argument(
                name,
                type=convert,
                help="a TOPIC" if convert is open_topic else "a path",
            )
        if streams:
            sub.add_argument(
                "--checkpoint",
                required=True,
                help="folder that keeps the stream's progress",
            )
            sub.add_argument(
                "--trigger",
                type=float,
                default=TRIGGER_SECONDS,
                help="seconds between batches",
            )
            sub.add_argument(
                "--once",
                dest="trigger",
                action="store_const",
                const=None,
                help="end when caught up",
            )
            sub.add_argument(
                "--duration", type=float, help="stop after this many seconds"
            )
        return sub

    sub = add(run)
    sub.add_argument("plan", choices=PLANS, metavar="plan")
    sub.add_argument("data_dir")
    sub.add_argument("--output", help="new Parquet folder for the result")

    add(publish, ticks=str, topic=open_topic)

    sub = add(detect, streams=True, source=open_topic, output=open_topic)
    sub.add_argument(
        "--detector",
        action="append",
        type=_named_detector,
        metavar="KIND[:SIZE[:THRESHOLD]]",
    )
    sub.add_argument("--batch-size", type=int, help="most messages in a batch")
    sub.add_argument(
        "--tag", action="store_true", help="name the detector in each record"
    )
    sub.add_argument(
        "--delay",
        type=int,
        default=DELAY_SECONDS,
        help="seconds that a window waits for late ticks",
    )

    add(backtest, feed=open_topic, settings=str, output=str)

    sub = add(audit, topic=open_topic)
    sub.add_argument(
        "--identity",
        nargs="+",
        default=DEFAULT_IDENTITY,
        help="fields in which duplicates agree",
    )
    sub.add_argument(
        "--by",
        nargs="+",
        default=(),
        help="message columns to report by, such as run_id",
    )
    sub.add_argument("--max", type=int, help="audit only this many first messages")

    sub = add(monitor, streams=True, topic=open_topic)
    sub.add_argument(
        "--from-start",
        action="store_true",
        help="include the messages that are already there",
    )
    sub.add_argument("--max", type=int, help="stop after this many messages")

    sub = add(ingest, streams=True, topic=open_topic, table=str)
    sub.add_argument("--batch-size", type=int, help="most messages in a batch")

    add(archive, ticks=str, archive=str)
    return parser
