"""Command-line interface with one subcommand per job. All paths and limits are configurable as options."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from telemere.cli import batch_jobs, reports, streams
from telemere.cli.options import for_session
from telemere.session import build_session
from telemere.streaming.runner import await_all
from telemere.tables import DELTA


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="telemere",
        description="Ingest, audit and analyse sensor readings with Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job, job_options in (
        *streams.command,
        *batch_jobs.command,
        *reports.command,
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for add_options in (*job_options, for_session):
            add_options(subparser)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command to completion, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session(
        f"telemere {args.command}", args.format == DELTA, dict(args.conf)
    )
    if query := args.job(spark, args):
        await_all([query])
