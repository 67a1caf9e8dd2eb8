"""Batch commands that rebuild, repair, rewrite or export tables."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from telemere.cli import options
from telemere.cli.options import (
    SOURCE_OPTION,
    TABLE_OPTION,
    CommandRegistry,
    landing,
    log,
    option,
    path,
    read_source_table,
    table,
)
from telemere.maintenance import (
    ageing,
    backfill,
    compaction,
    export,
    inspection,
    merge,
    repair,
)
from telemere.maintenance.journal import Journal
from telemere.models.anomaly import fit_sensor_parameters
from telemere.sources.landing import LandingFolder
from telemere.sources.landing_archive import (
    read_landing_lines,
    list_landing_files,
    export_lines,
    filter_by_file_glob,
)

command = CommandRegistry()

_DAYS_OPTION = option(
    "--days",
    "replace only these days",
    nargs=2,
    type=date.fromisoformat,
    metavar=("FIRST", "LAST"),
)
_JOURNAL_OPTION = path(
    "--journal", "folder of this job's own, from which an interrupted run is completed"
)


@command("backfill", options.for_landing, TABLE_OPTION, _DAYS_OPTION)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the Bronze table, or a date range of it, from the landing files in one batch."""
    if args.days:
        backfill.reload_days(spark, landing(args), table(args), *args.days)
    else:
        backfill.rebuild_bronze(spark, landing(args), table(args))


@command("insert-new", options.for_landing, TABLE_OPTION)
def _insert_new(spark: SparkSession, args: Namespace) -> None:
    """Insert readings from landing files, skipping those already in the table."""
    merge.merge_records(table(args), landing(args).read(spark))


@command("recover-times", options.for_log, TABLE_OPTION)
def _recover_timestamps(spark: SparkSession, args: Namespace) -> None:
    """Insert messages that were dropped only because of their timestamp format."""
    merge.recover_messages(table(args), log(args).read(spark))


@command(
    "repair",
    TABLE_OPTION,
    path("--quarantine", "table for readings with impossible dates"),
    option(
        "--max-delay",
        "the most minutes from measuring to loading",
        type=options.minutes,
        default=repair.MAX_DELAY,
    ),
    _JOURNAL_OPTION,
)
def _repair(spark: SparkSession, args: Namespace) -> None:
    """Normalize sensor ids, quarantine readings with invalid dates and deduplicate a Bronze table."""
    repair.repair_bronze(
        spark,
        table(args),
        table(args, "quarantine"),
        Journal(spark, args.journal),
        args.max_delay,
    )


@command(
    "age-out",
    TABLE_OPTION,
    options.SUMMARIES_OPTION,
    option(
        "--before",
        "the first day that stays",
        type=date.fromisoformat,
        required=True,
        metavar="DAY",
    ),
    _JOURNAL_OPTION,
)
def _downsample_old_readings(spark: SparkSession, args: Namespace) -> None:
    """Replace old readings in a Bronze table with hourly summaries."""
    ageing.archive_old_readings(
        spark,
        table(args),
        table(args, "summaries"),
        args.before,
        Journal(spark, args.journal),
    )


@command(
    "compact",
    SOURCE_OPTION,
    TABLE_OPTION,
    option("--rows-per-file", "the size of a full file", type=int),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a new table with few files per day partition."""
    compaction.compact(read_source_table(spark, args), table(args), args.rows_per_file)


@command(
    "export-sorted", SOURCE_OPTION, path("--folder", "new folder for the Parquet files")
)
def _export_sorted(spark: SparkSession, args: Namespace) -> None:
    """Export a table globally sorted by event time."""
    export.export_sorted(read_source_table(spark, args), args.folder)


@command("publish", SOURCE_OPTION, options.for_log)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a table's readings to the log as JSON messages."""
    export.publish_readings(read_source_table(spark, args), log(args))


@command(
    "archive-landing",
    options.for_landing,
    path("--files", "table of files"),
    path("--lines", "table of lines"),
)
def _archive_landing(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the files and lines tables from a landing folder. The source files are left in place."""
    table(args, "files").overwrite(list_landing_files(spark, landing(args)))
    table(args, "lines").overwrite(read_landing_lines(spark, landing(args)))


@command(
    "restore-landing",
    path("--lines", "table of lines"),
    path("--folder", "new folder for the files"),
    option("--pattern", "restore only files whose name matches this glob", default="*"),
)
def _restore_landing(spark: SparkSession, args: Namespace) -> None:
    """Export archived lines to a few large files so they can be re-ingested."""
    export_lines(
        filter_by_file_glob(table(args, "lines").read(spark), args.pattern), args.folder
    )


@command("learn-behaviour", SOURCE_OPTION, TABLE_OPTION)
def _fit_baselines(spark: SparkSession, args: Namespace) -> None:
    """Fit and store each sensor's baseline for anomaly detection."""
    table(args).overwrite(fit_sensor_parameters(read_source_table(spark, args)))


@command(
    "check-storage",
    TABLE_OPTION,
    path("--records", "JSON-lines files to write, not probe rows", required=False),
)
def _check_storage(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a table and read it back to verify the storage location and format."""
    records_df = (
        LandingFolder(args.records).read(spark)
        if args.records
        else inspection.create_sample_records(spark)
    )
    inspection.write_and_read_back(records_df, table(args))
