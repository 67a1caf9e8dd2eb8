"""Shared CLI options and helpers that build objects from the parsed arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemere.sources.landing import LandingFolder
from telemere.sources.log import (
    DEFAULT_PARTITIONS,
    DEFAULT_TOPIC,
    ArchivedLog,
    KafkaLog,
    MessageLog,
)
from telemere.streaming.runner import Run
from telemere.tables import DELTA, Table

Option = Callable[[ArgumentParser], object]
Job = Callable[[SparkSession, Namespace], StreamingQuery | None]


class CommandRegistry:
    """Decorator that registers jobs with their command names and options. A job's docstring is its help text."""

    def __init__(self) -> None:
        self._entries: list[tuple[str, Job, Sequence[Option]]] = []

    def __call__(self, name: str, *options: Option) -> Callable[[Job], Job]:
        def register(job: Job) -> Job:
            self._entries.append((name, job, options))
            return job

        return register

    def __iter__(self) -> Iterator[tuple[str, Job, Sequence[Option]]]:
        return iter(self._entries)


def option(flag: str, description: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(flag, help=description, **kwargs)


def path(flag: str, description: str, required: bool = True) -> Option:
    return option(flag, description, required=required, metavar="PATH")


def flag_option(flag: str, description: str) -> Option:
    return option(flag, description, action="store_true")


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def key_value_option(flag: str, description: str) -> Option:
    return option(
        flag,
        f"{description}; may be repeated",
        type=setting,
        action="append",
        default=[],
        metavar="K=V",
    )


SOURCE_OPTION = path("--source", "the table that the job reads")
TABLE_OPTION = path("--table", "the table that the job writes")
SUMMARIES_OPTION = path("--summaries", "the table of hourly summaries of aged readings")
EDITABLE_OPTION = flag_option(
    "--editable", "write a new table so that backfills and merges can change it later"
)


def for_landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, metavar="PATH", help="folder of JSON-lines files"
    )
    parser.add_argument(
        "--pattern", help="read only files whose name matches this glob"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    parser.add_argument(
        "--write-tasks",
        type=int,
        help="gather the records of many tiny files into so many tasks",
    )


def for_log(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--archive", metavar="PATH", help="Parquet files of messages"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most Kafka messages or archive files in one micro-batch",
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="how many the topic has, to seek in Kafka or add to an archive",
    )
    key_value_option("--kafka-option", "an option of the Kafka connector")(parser)


def for_run(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint",
        required=True,
        metavar="PATH",
        help="folder for this job's progress",
    )
    for_following(parser)


def for_following(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--follow",
        action="store_true",
        help="run until stopped, not only until caught up",
    )
    parser.add_argument(
        "--interval",
        default=Run.interval,
        help="the least time between batches while following",
    )


def for_session(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "orc", DELTA],
        help="table format",
    )
    key_value_option(
        "--conf", "a Spark setting, which wins over the library's defaults"
    )(parser)


def landing(args: Namespace) -> LandingFolder:
    return LandingFolder(
        args.landing, args.pattern, args.files_per_batch, write_tasks=args.write_tasks
    )


def log(args: Namespace) -> MessageLog:
    if args.kafka:
        return KafkaLog(
            args.kafka,
            args.topic,
            args.batch_limit,
            args.partitions,
            dict(args.kafka_option),
        )
    return ArchivedLog(
        args.archive,
        args.topic,
        args.batch_limit,
        partitions=args.partitions or DEFAULT_PARTITIONS,
    )


def run(args: Namespace) -> Run:
    return Run(args.checkpoint, args.follow, args.interval)


def table(args: Namespace, name: str = "table") -> Table:
    return Table(getattr(args, name), args.format, getattr(args, "editable", False))


def read_source_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return table(args, "source").read(spark)
