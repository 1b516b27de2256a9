"""Command-line interface: run a plan to completion, or a producer or consumer until stopped."""

import argparse
import inspect
import logging
import signal
import threading
import typing
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators.gates import DataQualityError
from clickledger.plans.catalog import PLANS
from clickledger.schema import JOB
from clickledger.session import build_session
from clickledger.sinks.database_tables import read_jobs
from clickledger.sources.database import Database
from clickledger.sources.tables import read_parquet
from clickledger.sources.topics import START_POSITIONS, open_topic
from clickledger.streaming.catalog import CONSUMERS
from clickledger.streaming.job import DEFAULT_INTERVAL, Consumer, StreamJob
from clickledger.streaming.producers import Producer

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50
TOPIC_HELP = "kafka://host:port/name, or a folder that stands in for a topic"


def _get_docstring_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _add_plan_commands(parent: argparse.ArgumentParser) -> None:
    """Add a subcommand for each plan, with an option for each of its keyword parameters."""
    subparsers = parent.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        parser = subparsers.add_parser(
            name, help=_get_docstring_summary(plan), description=inspect.getdoc(plan)
        )
        parser.add_argument("--data", required=True, help="folder of the input tables")
        parser.add_argument("--result", help="new Parquet folder for the returned rows")
        for option in _get_plan_options(plan):
            option_types = typing.get_args(option.annotation) or (option.annotation,)
            parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=option_types[0],
                default=option.default,
                help="default: %(default)s",
            )


def _get_plan_options(plan: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(plan).parameters.values())[2:]


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--topic", required=True, help=TOPIC_HELP)
    parser.add_argument(
        "--output", required=True, help="folder for the tables and the journal"
    )
    parser.add_argument("--checkpoint", help="default: inside the output folder")
    parser.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="default: %(default)s"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when nothing is waiting"
    )


def _add_consumer_commands(parent: argparse.ArgumentParser) -> None:
    subparsers = parent.add_subparsers(
        dest="consumer", required=True, metavar="CONSUMER"
    )
    for name, consumer_cls in CONSUMERS.items():
        parser = subparsers.add_parser(name, help=_get_docstring_summary(consumer_cls))
        _add_stream_options(parser)
        parser.add_argument(
            "--start",
            choices=START_POSITIONS,
            default="earliest",
            help="where to begin if there is no checkpoint yet; default: %(default)s",
        )
        if "read_jobs" in inspect.signature(consumer_cls).parameters:
            parser.add_argument(
                "--jobs", help="Parquet job table; default: the database's"
            )
        if "table" in inspect.signature(consumer_cls).parameters:
            default_help = f"default: {consumer_cls.default_table}"
            parser.add_argument(
                "--table", help=f"fact table in the database; {default_help}"
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickledger", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run a job or report over a data folder"
    )
    run_parser.set_defaults(action=_run_plan)
    _add_plan_commands(run_parser)

    consume_parser = subparsers.add_parser(
        "consume", help="consume a topic until stopped"
    )
    consume_parser.set_defaults(action=_consume)
    _add_consumer_commands(consume_parser)

    publish_parser = subparsers.add_parser(
        "publish", help="publish stored events until stopped"
    )
    publish_parser.set_defaults(action=_publish)
    publish_parser.add_argument(
        "--events", required=True, help="where Parquet files of events appear"
    )
    _add_stream_options(publish_parser)
    return parser


def _run_plan(spark: SparkSession, arguments: argparse.Namespace) -> None:
    plan = PLANS[arguments.plan]
    options = {
        option.name: getattr(arguments, option.name)
        for option in _get_plan_options(plan)
    }
    result_df = plan(spark, arguments.data, **options)
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_consumer(spark: SparkSession, arguments: argparse.Namespace) -> Consumer:
    consumer_cls = CONSUMERS[arguments.consumer]
    database = Database.from_settings(spark)
    params = inspect.signature(consumer_cls).parameters
    kwargs = {}
    if "read_jobs" in params:
        if arguments.jobs:
            kwargs["read_jobs"] = lambda: read_parquet(spark, arguments.jobs, JOB)
        elif database:
            kwargs["read_jobs"] = lambda: read_jobs(database)
        else:
            raise SystemExit(
                "this consumer needs --jobs or a database with a job table"
            )
    if "database" in params:
        kwargs |= {"database": database, "table": arguments.table}
    return consumer_cls(
        spark, output=arguments.output, checkpoint=arguments.checkpoint, **kwargs
    )


def _consume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    consumer = _build_consumer(spark, arguments)
    messages_df = consumer.subscribe(
        open_topic(spark, arguments.topic), arguments.start
    )
    _run_stream(consumer, messages_df, arguments)


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> None:
    topic = open_topic(spark, arguments.topic)
    producer = Producer(spark, topic, arguments.output, arguments.checkpoint)
    _run_stream(producer, producer.events_at(arguments.events), arguments)
    log.info("%d messages sent in all", producer.messages_sent())


def _run_stream(
    job: StreamJob, stream_df: DataFrame, arguments: argparse.Namespace
) -> None:
    if arguments.once:
        job.drain(stream_df)
        return
    with _stop_on_signal() as stop_event:
        job.run_until(stop_event, stream_df, arguments.interval)


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Request a graceful shutdown on SIGINT or SIGTERM, so the current batch can finish."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a data quality check fails."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("clickledger").setLevel(logging.INFO)
    spark = build_session(dict(setting.split("=", 1) for setting in arguments.conf))
    try:
        arguments.action(spark, arguments)
    except DataQualityError as error:
        error.report.show(MAX_DISPLAY_ROWS, truncate=False)
        log.error("%s", error)
        return 1
    return 0
