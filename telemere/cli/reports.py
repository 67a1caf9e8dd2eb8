"""Read-only report commands. Each shows the first rows of its result, or writes the full result to `--table`."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from telemere.analytics import buildings, cadence, fleet_size, profiles, temperature
from telemere.audits import consumers, devices, identities, landing, log, readings
from telemere.cli import options
from telemere.cli.options import (
    SOURCE_OPTION,
    CommandRegistry,
    Option,
    option,
    path,
    read_source_table,
    flag_option,
    table,
)
from telemere.maintenance import ageing, inspection
from telemere.models.baseline import clipped_baselines
from telemere.models.clusters import curve_clusters
from telemere.models.drift import drift_report
from telemere.models.forecast import backtest
from telemere.models.humidity import estimate_humidity
from telemere.models.peers import weather_peers
from telemere.operators.cleaning import clean_records, extract_message_readings
from telemere.operators.devices import from_long_records, standardise_readings, to_wide
from telemere.operators.sampling import sample_per_group
from telemere.plans.catalog import PLANS
from telemere.schemas import LONG_RECORD_SCHEMA
from telemere.sources.landing_archive import read_landing_lines, list_landing_files
from telemere.streaming import co2_events, consolidation, gold
from telemere.streaming.status import read_sensor_status

command = CommandRegistry()

READING_REPORTS = {
    "columns": inspection.column_report,
    "quality": readings.quality_counts,
    "latency": readings.ingest_delays,
    "repeats": readings.repeated_moments,
    "id-variants": identities.id_variants,
    "daily-profile": profiles.sensor_days,
    "hottest": profiles.hottest_sensors,
    "quantiles": profiles.measure_quantiles,
    "day-sketches": fleet_size.daily_sketches,
    "inventory": cadence.inventory,
    "outages": cadence.outages,
    "stuck": temperature.stuck_periods,
    "spikes": temperature.spikes,
    "resample": temperature.resample,
    "baselines": clipped_baselines,
    "clusters": curve_clusters,
    "drift": drift_report,
    "peers": weather_peers,
}
LOG_REPORTS = {
    "offsets": log.offset_coverage,
    "gaps": log.offset_gaps,
    "rejects": log.reject_counts,
    "load": log.load_peaks,
    "fields": log.field_census,
    "heavy-keys": log.heavy_keys,
    "scattered-keys": identities.scattered_keys,
    "clocks": log.clock_offsets,
}
DEVICE_REPORTS = {
    "units": devices.unit_counts,
    "wide": to_wide,
    "rollup": buildings.daily_rollup,
    "floors": buildings.floor_conditions,
    "with-humidity": buildings.temperatures_with_humidity,
    "stays": buildings.device_stays,
}
LANDING_REPORTS = {
    "yields": landing.file_yields,
    "redeliveries": landing.repeated_files,
    "truncated": landing.shortened_files,
}
HELD_OUT_MODELS = {"temperature": backtest, "humidity": estimate_humidity}
VERSIONED_TABLES = {
    "current-readings": consolidation.CURRENT_READINGS_SPEC,
    "hourly-figures": gold.HOURLY_GOLD_SPEC,
    "daily-figures": gold.DAILY_GOLD_SPEC,
    "co2-windows": gold.CO2_GOLD_SPEC,
    "co2-events": co2_events.CO2_EVENTS_SPEC,
}

_OUTPUT_OPTION = path(
    "--table", "store the result here instead of showing its first rows", required=False
)
_COMMITS_OPTION = path("--commits", "table of commits")


def _report_choice_option(reports: Mapping[str, Callable[..., DataFrame]]) -> Option:
    """Build an option that selects a report by name. The help lists each with the first line of its docstring."""

    def add_option(parser: ArgumentParser) -> None:
        parser.add_argument(
            "name", choices=reports, metavar="NAME", help="one of the names below"
        )
        parser.formatter_class = RawDescriptionHelpFormatter
        parser.epilog = "\n".join(
            f"{name}\n    {report.__doc__.splitlines()[0]}"
            for name, report in reports.items()
        )

    return add_option


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.table:
        table(args).overwrite(df)
    else:
        df.show(truncate=False)


@command("preview", SOURCE_OPTION)
def _preview(spark: SparkSession, args: Namespace) -> None:
    """Print a table's schema and its earliest readings."""
    inspection.preview(read_source_table(spark, args))


@command(
    "read-live",
    option("kind", "what the table holds", choices=VERSIONED_TABLES),
    SOURCE_OPTION,
    _OUTPUT_OPTION,
)
def _read_live(spark: SparkSession, args: Namespace) -> None:
    """Read the current version of each row in a versioned table."""
    _write_or_show(VERSIONED_TABLES[args.kind].read(spark, table(args, "source")), args)


@command("history", SOURCE_OPTION, options.SUMMARIES_OPTION, _OUTPUT_OPTION)
def _report_history(spark: SparkSession, args: Namespace) -> None:
    """Report hourly metrics across a Bronze table and the summaries of its aged-out readings."""
    _write_or_show(
        ageing.read_hourly_history(
            spark, table(args, "source"), table(args, "summaries")
        ),
        args,
    )


@command(
    "report", _report_choice_option(READING_REPORTS), SOURCE_OPTION, _OUTPUT_OPTION
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Audit or summarize a Bronze or Silver table."""
    _write_or_show(READING_REPORTS[args.name](read_source_table(spark, args)), args)


@command(
    "report-log", _report_choice_option(LOG_REPORTS), options.for_log, _OUTPUT_OPTION
)
def _report_log(spark: SparkSession, args: Namespace) -> None:
    """Audit a topic."""
    _write_or_show(LOG_REPORTS[args.name](options.log(args).read(spark)), args)


@command(
    "report-devices",
    _report_choice_option(DEVICE_REPORTS),
    options.for_landing,
    flag_option(
        "--standardise", "first convert units and repair the spelling of types"
    ),
    _OUTPUT_OPTION,
)
def _report_devices(spark: SparkSession, args: Namespace) -> None:
    """Audit or summarize files of long-format device records."""
    device_df = from_long_records(options.landing(args).read(spark, LONG_RECORD_SCHEMA))
    _write_or_show(
        DEVICE_REPORTS[args.name](
            standardise_readings(device_df) if args.standardise else device_df
        ),
        args,
    )


@command(
    "report-landing",
    _report_choice_option(LANDING_REPORTS),
    options.for_landing,
    _OUTPUT_OPTION,
)
def _report_landing(spark: SparkSession, args: Namespace) -> None:
    """Audit the files in a landing folder, or find duplicate deliveries."""
    report = LANDING_REPORTS[args.name]
    folder = options.landing(args)
    listing_args = (
        [list_landing_files(spark, folder)] if report is landing.file_yields else []
    )
    _write_or_show(report(*listing_args, read_landing_lines(spark, folder)), args)


@command("report-routes", options.for_landing, options.for_log, _OUTPUT_OPTION)
def _report_source_reconciliation(spark: SparkSession, args: Namespace) -> None:
    """Reconcile readings from landing files with readings from the message log."""
    landing_df = clean_records(options.landing(args).read(spark))
    _write_or_show(
        readings.reconcile_sources(
            landing_df, extract_message_readings(options.log(args).read(spark))
        ),
        args,
    )


@command("consumer-lag", options.for_log, _COMMITS_OPTION, _OUTPUT_OPTION)
def _report_consumer_lag(spark: SparkSession, args: Namespace) -> None:
    """Report the lag of each consumer of a topic."""
    _write_or_show(
        consumers.compute_consumer_lag(
            options.log(args).read(spark), table(args, "commits").read(spark)
        ),
        args,
    )


@command("consumer-history", _COMMITS_OPTION, _OUTPUT_OPTION)
def _report_consumer_history(spark: SparkSession, args: Namespace) -> None:
    """Report how often each consumer failed, stalled or had its offsets rewound."""
    _write_or_show(
        consumers.summarize_commit_history(table(args, "commits").read(spark)), args
    )


@command("silent-sensors", SOURCE_OPTION, _OUTPUT_OPTION)
def _report_inactive_sensors(spark: SparkSession, args: Namespace) -> None:
    """List the sensors that have gone silent, from the table that sensor-status keeps."""
    _write_or_show(
        read_sensor_status(spark, table(args, "source")).filter("silent"), args
    )


@command("active-sensors", SOURCE_OPTION, _OUTPUT_OPTION)
def _report_active_sensors(spark: SparkSession, args: Namespace) -> None:
    """Estimate daily and weekly active sensor counts from a stored day-sketches report."""
    _write_or_show(
        fleet_size.estimate_active_sensors(read_source_table(spark, args)), args
    )


@command(
    "sample",
    SOURCE_OPTION,
    option("--size", "rows per sensor", type=int, default=20),
    option("--seed", "fixes the draw", type=int, default=0),
    _OUTPUT_OPTION,
)
def _sample(spark: SparkSession, args: Namespace) -> None:
    """Sample a fixed number of rows per sensor."""
    _write_or_show(
        sample_per_group(
            read_source_table(spark, args), ["sensor_id"], args.size, args.seed
        ),
        args,
    )


@command(
    "predict",
    _report_choice_option(HELD_OUT_MODELS),
    SOURCE_OPTION,
    option(
        "--train-before",
        "UTC time from which readings are held out",
        type=datetime.fromisoformat,
        required=True,
    ),
    _OUTPUT_OPTION,
)
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Forecast temperatures an hour ahead, or estimate humidity from temperature."""
    _write_or_show(
        HELD_OUT_MODELS[args.name](read_source_table(spark, args), args.train_before),
        args,
    )


@command(
    "plan",
    _report_choice_option(PLANS),
    path("--data", "the data folder"),
    _OUTPUT_OPTION,
)
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run an audit, a report or a trial load over a data folder."""
    _write_or_show(PLANS[args.name](spark, args.data), args)
