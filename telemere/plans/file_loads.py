"""Ingestion plans for landing files, which are first restored from the data folder's `landing_lines` table."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from telemere.audits.readings import reconcile_backfill, count_ingest_times_per_batch
from telemere.maintenance.backfill import rebuild_bronze, reload_days
from telemere.operators.cleaning import clean_records, decode_lines
from telemere.plans.sql_terms import (
    FILE_READINGS_CTE,
    READING_COLUMNS,
    number_field_sql,
    text_field_sql,
    utc_timestamp_sql,
)
from telemere.plans.workspace import Workspace
from telemere.schemas import BOOLEAN, READING_SCHEMA, WIDE_RECORD_SCHEMA, build_schema
from telemere.sources.data_folder import DataFolder
from telemere.sources.landing_archive import filter_by_file_glob
from telemere.streaming.backlog import (
    BACKLOG_READING_SCHEMA,
    build_backlog_report,
    load_backlog,
)
from telemere.streaming.bronze import (
    MIXED_READING_SCHEMA,
    load_bronze,
    load_mixed_bronze,
)
from telemere.streaming.gold import DAILY_METRICS_SCHEMA, DAILY_GOLD_SPEC
from telemere.streaming.medallion import MedallionLayers, run_medallion_pipeline
from telemere.streaming.ordered_replay import REPLAYED_READING_SCHEMA, replay_in_order
from telemere.streaming.runner import write_to_transactional_sink


def bronze_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into Bronze, keeping the records that have a sensor id and a valid event time."""
    workspace = Workspace(spark, data_dir)
    with workspace.landing() as landing:
        load_bronze(spark, landing, workspace.target, workspace.run).awaitTermination()
    return workspace.result(READING_SCHEMA)


BRONZE_FROM_FILES_SQL = (
    f"WITH {FILE_READINGS_CTE} SELECT {READING_COLUMNS} FROM file_kept"
)


def json_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into a table using the declared schema, without any cleaning."""
    workspace = Workspace(spark, data_dir)
    with workspace.landing() as landing:
        write_to_transactional_sink(
            landing.stream(spark), workspace.target, workspace.run
        ).awaitTermination()
    return workspace.result(WIDE_RECORD_SCHEMA)


JSON_FILE_STREAM_SQL = f"WITH {FILE_READINGS_CTE} SELECT sensor_id, temperature, humidity, event_time FROM file_records"


def bronze_from_mixed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both wide-format and long-format records from the landing files into one Bronze table."""
    workspace = Workspace(spark, data_dir)
    with workspace.landing() as landing:
        load_mixed_bronze(
            spark, landing, workspace.target, workspace.run
        ).awaitTermination()
    return workspace.result(MIXED_READING_SCHEMA)


BRONZE_FROM_MIXED_FILES_SQL = f"""
WITH {FILE_READINGS_CTE},
long_records AS (
    SELECT {text_field_sql("device_id")} AS device_id, {text_field_sql("type")} AS kind, {number_field_sql("value")} AS measured,
           {utc_timestamp_sql(text_field_sql("timestamp"))} AS measured_at
    FROM file_records WHERE sensor_id IS NULL
)
SELECT {READING_COLUMNS}, 'wide' AS layout FROM file_kept
UNION ALL
SELECT device_id, CASE kind WHEN 'temperature' THEN measured END, CASE kind WHEN 'humidity' THEN measured END,
       measured_at, measured_at::DATE, 'long'
FROM long_records WHERE device_id IS NOT NULL AND measured_at IS NOT NULL
"""


def _run_backlog_load(workspace: Workspace, max_batches: int) -> None:
    files_df = workspace.data.landing_files()
    files_per_batch = max(math.ceil(files_df.count() / max_batches), 1)
    load_backlog(
        files_df,
        workspace.data.landing_lines(),
        workspace.target,
        workspace.run,
        files_per_batch,
    )


def rate_limited_batches(
    spark: SparkSession, data_dir: str, max_batches: int = 8
) -> DataFrame:
    """Load the file backlog, oldest first, in at most `max_batches` batches and return per-batch statistics."""
    workspace = Workspace(spark, data_dir)
    _run_backlog_load(workspace, max_batches)
    return build_backlog_report(spark, workspace.target, workspace.run)


_QUEUE = """
queue AS (
    SELECT *, (row_number() OVER (ORDER BY modified_at, file_name) - 1) // ((count(*) OVER () + 7) // 8) AS batch_no
    FROM landing_files
)"""

RATE_LIMITED_BATCHES_SQL = f"""
WITH {FILE_READINGS_CTE}, {_QUEUE},
yields AS (SELECT file_name, count(*) AS readings FROM file_kept GROUP BY file_name)
SELECT batch_no, count(*) AS files, coalesce(sum(readings), 0)::BIGINT AS readings,
       min(modified_at) AS oldest_file, max(modified_at) AS newest_file
FROM queue LEFT JOIN yields USING (file_name) GROUP BY batch_no
"""


def ingest_time_stamp(
    spark: SparkSession, data_dir: str, max_batches: int = 8
) -> DataFrame:
    """Load the files in batches and audit the stored table for a single, unique ingest time per batch."""
    workspace = Workspace(spark, data_dir)
    _run_backlog_load(workspace, max_batches)
    return count_ingest_times_per_batch(
        workspace.target.read(spark, BACKLOG_READING_SCHEMA)
    )


INGEST_TIME_STAMP_SQL = f"""
WITH {FILE_READINGS_CTE}, {_QUEUE}
SELECT batch_no, count(*) AS readings, count(*) AS stamped, 1::BIGINT AS stamps, 0::BIGINT AS shared_stamps
FROM file_kept JOIN queue USING (file_name) GROUP BY batch_no
"""


def glob_filtered_scan(
    spark: SparkSession, data_dir: str, pattern: str = "*.json"
) -> DataFrame:
    """Return the raw records from the landing files whose names match a glob pattern."""
    return decode_lines(
        filter_by_file_glob(DataFolder(spark, data_dir).landing_lines(), pattern),
        ["file_name"],
    )


GLOB_FILTERED_SCAN_SQL = f"""
WITH {FILE_READINGS_CTE}
SELECT file_name, sensor_id, temperature, humidity, event_time FROM file_records WHERE ends_with(file_name, '.json')
"""


def bronze_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Bronze from all landing files in one batch run."""
    workspace = Workspace(spark, data_dir)
    with workspace.landing() as landing:
        rebuild_bronze(spark, landing, workspace.target)
    return workspace.result(READING_SCHEMA)


BRONZE_BACKFILL_SQL = BRONZE_FROM_FILES_SQL


def backfill_equals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a streaming load of the landing files with a batch backfill, counting mismatched rows per day."""
    workspace = Workspace(spark, data_dir)
    backfill_table = workspace.table("rebuilt")
    with workspace.landing() as landing:
        load_bronze(spark, landing, workspace.target, workspace.run).awaitTermination()
        rebuild_bronze(spark, landing, backfill_table)
    return reconcile_backfill(
        workspace.result(READING_SCHEMA), backfill_table.read(spark, READING_SCHEMA)
    )


BACKFILL_EQUALS_STREAM_SQL = f"""
WITH {FILE_READINGS_CTE}
SELECT day, count(*) AS distinct_readings, 0::BIGINT AS only_streamed, 0::BIGINT AS only_backfilled
FROM (SELECT DISTINCT {READING_COLUMNS} FROM file_kept) GROUP BY day
"""


def backfill_day_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 3, 10),
    last_day: date = date(2026, 3, 11),
) -> DataFrame:
    """Return a copy of Bronze with an inclusive range of day partitions reloaded from the landing files."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_bronze(flag="reloaded")
    with workspace.landing() as landing:
        reload_days(spark, landing, workspace.target, first_day, last_day)
    return workspace.result(build_schema(READING_SCHEMA, reloaded=BOOLEAN)).fillna(
        {"reloaded": True}
    )


BACKFILL_DAY_RANGE_SQL = f"""
WITH {FILE_READINGS_CTE}
SELECT {READING_COLUMNS}, true AS reloaded FROM file_kept WHERE day BETWEEN '2026-03-10' AND '2026-03-11'
UNION ALL
SELECT sensor_id, temperature, humidity, event_time, event_day, false
FROM bronze_readings WHERE event_day NOT BETWEEN '2026-03-10' AND '2026-03-11'
"""


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing files through Bronze, Silver and Gold, and return the daily Gold metrics per sensor."""
    workspace = Workspace(spark, data_dir)
    layers = MedallionLayers(workspace.root)
    with workspace.landing() as landing:
        run_medallion_pipeline(
            spark, landing, layers, files_per_batch=workspace.data.files_per_batch()
        )
    return DAILY_GOLD_SPEC.read(spark, layers.table("gold")).select(
        *DAILY_METRICS_SCHEMA.names
    )


MEDALLION_END_TO_END_SQL = f"""
WITH {FILE_READINGS_CTE}
SELECT sensor_id, day, count(*) AS readings,
       avg(temperature) FILTER (temperature BETWEEN -40 AND 80) AS avg_temperature,
       max(temperature) FILTER (temperature BETWEEN -40 AND 80) AS max_temperature,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity
FROM (SELECT DISTINCT {READING_COLUMNS} FROM file_kept) GROUP BY sensor_id, day
"""


def ordered_replay(spark: SparkSession, data_dir: str, slices: int = 8) -> DataFrame:
    """Stage the valid raw readings as time-ordered JSON files and replay them, one slice per micro-batch."""
    workspace = Workspace(spark, data_dir)
    replay_in_order(
        spark, clean_records(workspace.data.raw_readings()), workspace.target, slices
    )
    return workspace.result(REPLAYED_READING_SCHEMA).drop("day")
