"""Commands that start streaming queries."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemere.cli import options
from telemere.cli.options import (
    CommandRegistry,
    landing,
    log,
    minutes,
    option,
    path,
    run,
    flag_option,
    table,
)
from telemere.operators.devices import from_long_records
from telemere.schemas import LONG_RECORD_SCHEMA, OFFSET_COMMIT_SCHEMA
from telemere.sources.log import StartOffsets, StartTime
from telemere.streaming import bronze, consolidation, gold, medallion, retention, silver
from telemere.streaming.co2_events import keep_co2_events
from telemere.streaming.console import stream_log_to_console
from telemere.streaming.heat_alerts import HeatThresholds, keep_heat_alerts
from telemere.streaming.lateness import keep_late_readings
from telemere.streaming.ordered_replay import replay_in_order
from telemere.streaming.runner import await_all, write_to_transactional_sink
from telemere.streaming.scoring import score_log
from telemere.streaming.sessions import keep_sessions
from telemere.streaming.status import start_sensor_status_stream
from telemere.tables import Table

command = CommandRegistry()

_FILE_STREAM_OPTIONS = (options.for_landing, options.TABLE_OPTION, options.for_run)
_LOG_STREAM_OPTIONS = (options.for_log, options.TABLE_OPTION, options.for_run)
_BATCH_LIMIT_OPTION = option(
    "--batch-limit", "the most files of a followed table in one micro-batch", type=int
)
_TRACE_OPTION = flag_option("--trace", "store the file and the batch of each row")


def _parse_start_offsets(text: str) -> StartOffsets:
    parsed = json.loads(text)
    if isinstance(parsed, dict):
        return StartOffsets(
            {int(partition): int(offset) for partition, offset in parsed.items()}
        )
    return StartOffsets(others=int(parsed))


def _add_start_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--offsets",
        type=_parse_start_offsets,
        help='one for all partitions, or as in {"0": 500, "1": 80}',
    )
    group.add_argument(
        "--time", type=datetime.fromisoformat, help="UTC time of sending"
    )


def _add_silver_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group()
    group.add_argument("--quarantine", metavar="PATH", help="table for rejects")
    group.add_argument(
        "--health", action="store_true", help="store battery and firmware from now on"
    )


def _read_device_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return from_long_records(landing(args).stream(spark, LONG_RECORD_SCHEMA))


@command(
    "load-bronze",
    *_FILE_STREAM_OPTIONS,
    options.EDITABLE_OPTION,
    flag_option("--mixed", "also load long device records"),
)
def _load_bronze(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream landing files into a Bronze table."""
    load_fn = bronze.load_mixed_bronze if args.mixed else bronze.load_bronze
    return load_fn(spark, landing(args), table(args), run(args))


@command(
    "follow-bronze",
    options.SOURCE_OPTION,
    options.TABLE_OPTION,
    options.for_run,
    _BATCH_LIMIT_OPTION,
    _TRACE_OPTION,
)
def _follow_bronze(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream rows appended to a Bronze table into another table."""
    follow_fn = bronze.follow_bronze_traced if args.trace else bronze.follow_bronze
    return follow_fn(
        spark,
        table(args, "source"),
        table(args),
        run(args),
        files_per_batch=args.batch_limit,
    )


@command(
    "load-silver", *_LOG_STREAM_OPTIONS, options.EDITABLE_OPTION, _add_silver_options
)
def _load_silver(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream a topic into a Silver table."""
    if args.quarantine:
        return silver.load_silver_with_quarantine(
            spark, log(args), table(args), table(args, "quarantine"), run(args)
        )
    return silver.load_silver(
        spark, log(args), table(args), run(args), with_health=args.health
    )


@command("replay", *_LOG_STREAM_OPTIONS, _add_start_options)
def _replay(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Replay a topic into a new table from the given offsets or timestamp."""
    start_position = args.offsets or StartTime(args.time)
    return silver.load_silver(
        spark, log(args), table(args), run(args), start_position, keep_position=True
    )


@command(
    "resume",
    *_LOG_STREAM_OPTIONS,
    path("--commits", "table of commits"),
    option("--consumer", "its name", required=True),
)
def _resume(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Load a topic from a consumer's last committed offsets."""
    return silver.resume_consumer(
        spark, log(args), args.consumer, table(args, "commits"), table(args), run(args)
    )


@command(
    "restart-consumers",
    *_LOG_STREAM_OPTIONS,
    path("--commits", "table of commits"),
    option(
        "--kept-from",
        "UTC time before which messages have expired",
        type=datetime.fromisoformat,
        required=True,
    ),
)
def _restart_consumers(spark: SparkSession, args: Namespace) -> None:
    """Deliver a topic's retained messages to each consumer and report how many each lost to retention."""
    commits_df = table(args, "commits").read(spark, OFFSET_COMMIT_SCHEMA)
    await_all(
        [
            retention.restart_consumers(
                spark, log(args), commits_df, args.kept_from, table(args), run(args)
            )
        ]
    )
    retention.build_restart_report(spark, table(args), run(args)).orderBy(
        "lost_messages", ascending=False
    ).show()


@command(
    "watch-log",
    options.for_log,
    options.for_run,
    option("--rows", "rows shown per batch", type=int, default=20),
)
def _watch_log(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Print a topic's messages as text."""
    return stream_log_to_console(spark, log(args), run(args), args.rows)


@command("archive-log", *_LOG_STREAM_OPTIONS)
def _archive_log(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Archive a topic's raw messages as Parquet, for audits and replays beyond Kafka's retention period."""
    return write_to_transactional_sink(
        log(args).stream(spark), Table(args.table), run(args)
    )


@command("merge-routes", options.for_landing, *_LOG_STREAM_OPTIONS)
def _merge_sources(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Stream landing files and a topic into one deduplicated table."""
    return consolidation.merge_sources(
        spark, landing(args), log(args), table(args), run(args)
    )


@command(
    "current-readings",
    *_LOG_STREAM_OPTIONS,
    path("--bronze", "start a new table from this one", required=False),
)
def _stream_current_readings(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Upsert readings by sensor and event time, applying corrections."""
    if args.bronze and not (table(args).exists(spark) or run(args).has_progress(spark)):
        consolidation.seed_current_readings(
            table(args, "bronze").read(spark), table(args)
        )
    return consolidation.upsert_current_readings(
        spark, log(args), table(args), run(args)
    )


@command("hourly-figures", *_LOG_STREAM_OPTIONS)
def _stream_hourly_metrics(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain hourly metrics per sensor."""
    return gold.keep_hourly_figures(spark, log(args), table(args), run(args))


@command("sensor-status", *_LOG_STREAM_OPTIONS)
def _stream_sensor_status(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the latest message from each sensor."""
    return start_sensor_status_stream(spark, log(args), table(args), run(args))


@command(
    "sessions",
    *_LOG_STREAM_OPTIONS,
    option("--gap", "longest pause in minutes", type=minutes, default="90"),
)
def _stream_sessions(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain activity sessions per sensor."""
    return keep_sessions(spark, log(args), table(args), run(args), args.gap)


@command(
    "heat-alerts",
    *_LOG_STREAM_OPTIONS,
    option(
        "--open-at",
        "degrees that open an alert",
        type=float,
        default=HeatThresholds.open_at,
    ),
    option(
        "--close-below",
        "degrees that close it",
        type=float,
        default=HeatThresholds.close_below,
    ),
)
def _stream_heat_alerts(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain a table of heat alerts."""
    return keep_heat_alerts(
        spark,
        log(args),
        table(args),
        run(args),
        HeatThresholds(args.open_at, args.close_below),
    )


@command(
    "late-readings",
    *_LOG_STREAM_OPTIONS,
    option("--delay", "allowed delay in minutes", type=minutes, default="10"),
)
def _stream_late_readings(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Capture late readings that a watermark with the given delay would drop."""
    return keep_late_readings(spark, log(args), table(args), run(args), args.delay)


@command("co2-windows", *_FILE_STREAM_OPTIONS)
def _stream_co2_windows(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Maintain sliding-window CO2 metrics per building from files of long-format device records."""
    return gold.keep_co2_windows(
        _read_device_stream(spark, args), table(args), run(args)
    )


@command("co2-events", *_FILE_STREAM_OPTIONS)
def _stream_co2_events(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Enrich high CO2 readings with same-floor temperatures from files of long-format device records."""
    return keep_co2_events(_read_device_stream(spark, args), table(args), run(args))


@command(
    "score-log",
    *_LOG_STREAM_OPTIONS,
    path("--model", "table written by learn-behaviour"),
)
def _score_log(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Compute anomaly scores for a topic's readings."""
    return score_log(spark, log(args), table(args, "model"), table(args), run(args))


@command(
    "tiers",
    options.for_landing,
    path("--base", "folder for all tiers"),
    options.for_following,
    _BATCH_LIMIT_OPTION,
)
def _run_medallion_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Stream landing files through the Bronze, Silver and Gold layers."""
    layers = medallion.MedallionLayers(args.base, args.format)
    await_all(
        medallion.run_medallion_pipeline(
            spark, landing(args), layers, args.follow, args.interval, args.batch_limit
        )
    )


@command(
    "replay-in-order",
    options.SOURCE_OPTION,
    options.TABLE_OPTION,
    option("--slices", "the most batches", type=int, default=8),
)
def _replay_in_order(spark: SparkSession, args: Namespace) -> None:
    """Replay a table's readings into another table in event-time order, simulating a live stream."""
    replay_in_order(
        spark, options.read_source_table(spark, args), table(args), args.slices
    )
