"""Data quality audits of the landing files, the Bronze table and the device readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemere.audits import devices, identities, landing, readings
from telemere.operators.cleaning import extract_line_readings, extract_message_readings
from telemere.plans.sql_terms import (
    DEVICE_READINGS_CTE,
    HAS_EXPECTED_UNIT_SQL,
    FILE_READINGS_CTE,
    LANDED_AT_SQL,
    LOG_READINGS_CTE,
    HAS_VALID_VALUE_SQL,
)
from telemere.sources.data_folder import DataFolder


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landing file's arrival time, line count and number of valid readings."""
    data_folder = DataFolder(spark, data_dir)
    return landing.file_yields(data_folder.landing_files(), data_folder.landing_lines())


LANDING_FILE_AUDIT_SQL = f"""
WITH {FILE_READINGS_CTE},
line_counts AS (
    SELECT file_name, count(*) AS lines, count(*) FILTER (trim(line_text, ' ' || chr(9)) = '') AS blanks
    FROM landing_lines GROUP BY file_name
),
yields AS (
    SELECT file_name, count(DISTINCT line_no) AS used, count(*) AS kept, min(event_time) AS first_event,
           max(event_time) AS last_event
    FROM file_kept GROUP BY file_name
)
SELECT file_name, {LANDED_AT_SQL} AS landed_at, coalesce(lines, 0) AS line_count, coalesce(blanks, 0) AS blank_lines,
       line_count - blank_lines - coalesce(used, 0) AS dropped_lines, coalesce(kept, 0) AS readings,
       first_event, last_event
FROM landing_files LEFT JOIN line_counts USING (file_name) LEFT JOIN yields USING (file_name)
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate another file's content under a different name."""
    return landing.repeated_files(DataFolder(spark, data_dir).landing_lines())


REDELIVERED_FILES_SQL = """
SELECT file_name, min(file_name) OVER (PARTITION BY lines) AS original_name, len(lines) AS line_count
FROM (SELECT file_name, list(line_text ORDER BY line_no) AS lines FROM landing_lines GROUP BY file_name)
QUALIFY file_name <> original_name
"""


def truncated_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate another file but are missing its last line."""
    return landing.shortened_files(DataFolder(spark, data_dir).landing_lines())


TRUNCATED_REDELIVERIES_SQL = """
WITH files AS (SELECT file_name, list(line_text ORDER BY line_no) AS lines FROM landing_lines GROUP BY file_name)
SELECT part.file_name, min(whole.file_name) AS complete_name, len(part.lines) AS line_count
FROM files AS part JOIN files AS whole ON part.lines = array_pop_back(whole.lines) GROUP BY ALL
"""


def route_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile readings from the landing files against the message log, per sensor and day."""
    data_folder = DataFolder(spark, data_dir)
    return readings.reconcile_sources(
        extract_line_readings(data_folder.landing_lines()),
        extract_message_readings(data_folder.log().read(spark)),
    )


ROUTE_RECONCILIATION_SQL = f"""
WITH {FILE_READINGS_CTE}, {LOG_READINGS_CTE},
by_files AS (
    SELECT sensor_id, event_time, day, list_sort(list(DISTINCT [temperature, humidity])) AS filed
    FROM file_kept GROUP BY ALL
),
by_log AS (
    SELECT sensor_id, event_time, day, list_sort(list(DISTINCT [temperature, humidity])) AS logged
    FROM log_kept GROUP BY ALL
)
SELECT sensor_id, day, count(*) FILTER (logged IS NULL) AS only_files, count(*) FILTER (filed IS NULL) AS only_log,
       count(*) FILTER (filed = logged) AS agreeing, count(*) FILTER (filed <> logged) AS differing
FROM by_files FULL JOIN by_log USING (sensor_id, event_time, day) GROUP BY sensor_id, day
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency from event time to Bronze ingestion, per ingest hour."""
    return readings.ingest_delays(DataFolder(spark, data_dir).bronze())


INGEST_LATENCY_SQL = """
WITH delays AS (
    SELECT date_trunc('hour', ingest_time) AS ingest_hour, (epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS delay
    FROM bronze_readings
),
hours AS (
    SELECT ingest_hour, count(*) AS readings, count(*) FILTER (delay < 0) AS ahead,
           count(*) FILTER (delay > 600) AS late, list(delay ORDER BY delay) AS sorted
    FROM delays GROUP BY ingest_hour
)
SELECT ingest_hour, readings, ahead, late, sorted[(readings * 50 + 99) // 100] AS p50_seconds,
       sorted[(readings * 95 + 99) // 100] AS p95_seconds, sorted[(readings * 99 + 99) // 100] AS p99_seconds,
       sorted[readings] AS max_seconds
FROM hours
"""


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Bronze rows that fail each data quality check, per ingest day."""
    return readings.quality_counts(DataFolder(spark, data_dir).bronze())


BRONZE_QUALITY_REPORT_SQL = """
SELECT ingest_time::DATE AS ingest_day, count(*) AS readings,
       count(*) FILTER (sensor_id = '' OR sensor_id <> trim(sensor_id, ' ')) AS untidy_id,
       count(*) FILTER (temperature IS NULL OR isnan(temperature)) AS no_temperature,
       count(*) FILTER (humidity IS NULL OR isnan(humidity)) AS no_humidity,
       count(*) FILTER (NOT isnan(temperature) AND temperature NOT BETWEEN -40 AND 80) AS bad_temperature,
       count(*) FILTER (NOT isnan(humidity) AND humidity NOT BETWEEN 0 AND 100) AS bad_humidity,
       count(*) FILTER (event_time > ingest_time + INTERVAL 10 MINUTE) AS future_time,
       count(*) FILTER (event_time < ingest_time - INTERVAL 168 HOUR) AS stale_time
FROM bronze_readings GROUP BY ingest_day
"""


def repeated_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (`sensor_id`, `event_time`) keys in Bronze."""
    return readings.repeated_moments(DataFolder(spark, data_dir).bronze())


REPEATED_READING_AUDIT_SQL = """
SELECT sensor_id, event_time, count(*) AS copies, count(DISTINCT [temperature, humidity]) AS variants,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM bronze_readings GROUP BY sensor_id, event_time HAVING count(*) > 1
"""


def device_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile device readings by type and unit, counting invalid values, invalid timestamps and missing locations."""
    return devices.unit_counts(DataFolder(spark, data_dir).device_readings())


DEVICE_UNIT_AUDIT_SQL = f"""
WITH {DEVICE_READINGS_CTE}
SELECT reading_type, unit, {HAS_EXPECTED_UNIT_SQL} AS expected, count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(*) FILTER (NOT {HAS_VALID_VALUE_SQL}) AS bad_values, count(*) FILTER (event_time IS NULL) AS bad_times,
       count(*) FILTER (building IS NULL OR floor_no IS NULL) AS unplaced
FROM timed GROUP BY reading_type, unit
"""


def sensor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor IDs in Bronze that differ from another ID only in case, padding or Unicode normalisation form."""
    return identities.id_variants(DataFolder(spark, data_dir).bronze())
