"""Run the jobs and queries from the command line. Spark's own settings, such as the master, come from its config."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from tillflow import catalog
from tillflow.clock import instant
from tillflow.feeds import FACT_FEEDS, FEEDS
from tillflow.jobs import producers
from tillflow.jobs.hourly import STAGES, HourlyJob
from tillflow.jobs.live import LIVE_TABLES, update_live_tables
from tillflow.jobs.nightly import NIGHTLY_TABLES, rebuild_tables
from tillflow.plans import QUERIES
from tillflow.sources.dataset import Dataset
from tillflow.sources.lake import FILE_FORMATS, Lake
from tillflow.sources.topics import ExportedTopics, FileTopics, KafkaTopics
from tillflow.streaming.refine import RunIdentity, fact_table
from tillflow.streaming.runner import DEFAULT_TIMEOUT

_HOURLY_FLAGS = {
    "keep_null_keys": "quarantine every message without an id, not only each batch's last",
    "quarantine_unknown": "also quarantine expenses without an amount",
    "calendar_weeks": "number the weeks of a month by the calendar, not by ISO week",
    "full_history": "keep every employee change as a version, not one per batch",
    "deduplicate_profit": "count a resent sale or expense once in the profit summaries",
    "bounded_state": "forget ids once they are older than the lateness bound",
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def hourly(arguments: Namespace) -> None:
    """Run the hourly job, or some of its stages, over everything that has arrived since its last run."""
    identity = RunIdentity(
        arguments.job_id, arguments.task_name, arguments.run_id, arguments.run_start
    )
    switches = {name: getattr(arguments, name) for name in _HOURLY_FLAGS}
    exported = arguments.export_of and arguments.topics
    topics = (
        ExportedTopics(arguments.topics, arguments.export_of)
        if exported
        else _create_topics(arguments)
    )
    job = HourlyJob(
        _create_lake(arguments), topics, identity, arguments.timeout, **switches
    )
    job.run(arguments.stage or STAGES)


def live(arguments: Namespace) -> None:
    """Update further streaming tables from those of the hourly job."""
    update_live_tables(
        _create_lake(arguments), arguments.table or LIVE_TABLES, arguments.timeout
    )


def nightly(arguments: Namespace) -> None:
    """Derive the ledger, the published daily profit and other batch tables anew from all raw messages."""
    rebuild_tables(_create_lake(arguments), arguments.table or NIGHTLY_TABLES)


def compact(arguments: Namespace) -> None:
    """Compact the fact tables now, which the hourly job otherwise does after every 24 batches."""
    for feed in FACT_FEEDS:
        fact_table(_create_lake(arguments), feed).compact()


def publish(arguments: Namespace) -> None:
    """Publish the archived events of a dataset folder to the topics of an environment."""
    data = Dataset(_get_spark_session(), arguments.data)
    producers.publish(
        data.spark,
        {feed: data.events(feed) for feed in FEEDS},
        _create_topics(arguments),
        arguments.env,
    )


def queries(arguments: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in sorted(QUERIES.items()):
        print(f"{name:30} {inspect.getdoc(function)}")


def query(arguments: Namespace) -> None:
    """Run a ready-made query over a dataset folder."""
    _write_or_show(
        QUERIES[arguments.name](_get_spark_session(), arguments.data), arguments
    )


def sql(arguments: Namespace) -> None:
    """Run Spark SQL over the lake, in which a table such as gld.daily_profit is the view gld_daily_profit."""
    lake = _create_lake(arguments)
    catalog.register_views(lake)
    _write_or_show(lake.spark.sql(arguments.statement), arguments)


def obsolete(arguments: Namespace) -> None:
    """List the lake's folders that may be removed while no job is running."""
    lake = _create_lake(arguments)
    for folder in catalog.obsolete_folders(lake) + (
        catalog.list_scratch_folders(lake.spark) if arguments.scratch else []
    ):
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillflow", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[Namespace], None],
        *option_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for add_options in option_groups:
            add_options(options)
        return options

    add(hourly, _lake_options, _topic_options, _timeout_option, _hourly_options)
    add(live, _lake_options, _timeout_option).add_argument(
        "--table", action="append", choices=LIVE_TABLES
    )
    add(nightly, _lake_options).add_argument(
        "--table", action="append", choices=NIGHTLY_TABLES
    )
    add(compact, _lake_options)
    add(publish, _data_option, _topic_options).add_argument(
        "--env", required=True, help="ends each topic's name"
    )
    add(queries)
    add(query, _data_option, _result_options).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    add(sql, _lake_options, _result_options).add_argument("statement")
    add(obsolete, _lake_options).add_argument(
        "--scratch", action="store_true", help="also list scratch folders"
    )
    return parser


def _lake_options(parser: ArgumentParser) -> None:
    parser.add_argument("--root", required=True, help="the folder of the lake's tables")
    parser.add_argument(
        "--checkpoints",
        help="the folder of the streams' checkpoints (default: ROOT/_checkpoints)",
    )
    parser.add_argument("--env", default="prod", help="the environment (default: prod)")
    parser.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default=FILE_FORMATS[0],
        help="the file format of the tables",
    )
    parser.add_argument(
        "--catalog",
        help="also keep the tables in this Spark catalog, as CATALOG.<layer>.<table>",
    )
    parser.add_argument(
        "--schema-prefix",
        default="",
        help="goes before each layer's name in the catalog",
    )
    parser.add_argument(
        "--as-of",
        type=instant,
        help="the clock of the run, as an ISO time in UTC (default: now)",
    )


def _topic_options(parser: ArgumentParser) -> None:
    broker = parser.add_mutually_exclusive_group(required=True)
    broker.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    broker.add_argument(
        "--topics", metavar="FOLDER", help="a folder of topics kept as Parquet"
    )
    parser.add_argument(
        "--kafka-option",
        action="append",
        nargs=2,
        default=[],
        metavar=("NAME", "VALUE"),
    )


def _hourly_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; can be repeated",
    )
    parser.add_argument(
        "--export-of",
        metavar="ENV",
        help="--topics holds <entity>_topic.parquet of this environment",
    )
    parser.add_argument("--job-id", type=int, default=RunIdentity.job_id)
    parser.add_argument("--task-name", default=RunIdentity.task_name)
    parser.add_argument("--run-id", type=int, default=RunIdentity.run_id)
    parser.add_argument(
        "--run-start",
        type=_epoch_millis,
        help="when the scheduler started the run, in epoch ms",
    )
    for name, effect in _HOURLY_FLAGS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=effect
        )


def _timeout_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--timeout",
        type=_minutes,
        default=DEFAULT_TIMEOUT,
        help="minutes to wait for each stage",
    )


def _data_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="a folder of <table>.parquet files or folders",
    )


def _result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result as Parquet to this new folder",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="how many rows to print without --output (default: 20)",
    )


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _epoch_millis(text: str) -> datetime:
    return datetime.fromtimestamp(int(text) / 1000, timezone.utc)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("tillflow")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _create_lake(arguments: Namespace) -> Lake:
    checkpoints = arguments.checkpoints or f"{arguments.root}/_checkpoints"
    naming = arguments.format, arguments.catalog, arguments.schema_prefix
    return Lake(
        _get_spark_session(),
        arguments.root,
        checkpoints,
        arguments.env,
        arguments.as_of,
        *naming,
    )


def _create_topics(arguments: Namespace) -> KafkaTopics | FileTopics:
    if arguments.kafka:
        return KafkaTopics(arguments.kafka, dict(arguments.kafka_option))
    return FileTopics(arguments.topics)


def _write_or_show(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=80)
