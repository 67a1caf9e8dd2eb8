"""Batch jobs on the stored Bronze table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.maintenance.compaction import compact, describe_day_partitions
from telemere.maintenance.export import export_sorted
from telemere.maintenance.inspection import (
    column_report,
    get_earliest_readings,
    preview,
)
from telemere.maintenance.journal import Journal
from telemere.maintenance.merge import merge_records
from telemere.maintenance.repair import repair_bronze
from telemere.operators.cleaning import clean_records
from telemere.plans.sql_terms import RAW_READINGS_CTE
from telemere.plans.workspace import Workspace
from telemere.schemas import BOOLEAN, READING_SCHEMA, build_schema
from telemere.sources.data_folder import DataFolder
from telemere.streaming.bronze import TRACED_READING_SCHEMA, follow_bronze_traced


def table_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full Bronze table as a batch."""
    return DataFolder(spark, data_dir).bronze()


TABLE_BATCH_SCAN_SQL = """
SELECT sensor_id, temperature, humidity, event_time, ingest_time, event_day AS day FROM bronze_readings
"""


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and the non-null and null counts of each column stored in Bronze."""
    return column_report(DataFolder(spark, data_dir).bronze_as_stored())


SCHEMA_REPORT_SQL = """
WITH described AS (SELECT row_number() OVER () AS ordinal, column_name, column_type FROM (DESCRIBE bronze_readings)),
counts AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM bronze_readings) ON COLUMNS(*) INTO NAME column_name VALUE filled)
SELECT ordinal, if(column_name = 'event_day', 'day', column_name) AS column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type,
       filled, (SELECT count(*) FROM bronze_readings) - filled AS nulls
FROM described JOIN counts USING (column_name)
"""


def sort_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export Bronze globally sorted by event time, and return the exported rows with row numbers."""
    workspace = Workspace(spark, data_dir)
    return export_sorted(workspace.data.bronze(), workspace.path("sorted"))


SORT_BY_EVENT_TIME_SQL = f"""
SELECT row_number() OVER (
           ORDER BY event_time, sensor_id, temperature NULLS FIRST, humidity NULLS FIRST, ingest_time, day) AS row_no, *
FROM ({TABLE_BATCH_SCAN_SQL})
"""


def bronze_batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the Bronze schema and the 20 earliest readings, and return those readings."""
    return preview(DataFolder(spark, data_dir).bronze_as_stored())


BRONZE_BATCH_PREVIEW_SQL = (
    f"SELECT * FROM ({SORT_BY_EVENT_TIME_SQL}) ORDER BY row_no LIMIT 20"
)


def top20_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest valid raw readings, to preview a batch before it is merged into Bronze."""
    return get_earliest_readings(
        clean_records(DataFolder(spark, data_dir).raw_readings())
    )


TOP20_BY_EVENT_TIME_SQL = f"""
WITH {RAW_READINGS_CTE}
SELECT row_number() OVER (ORDER BY event_time, sensor_id, temperature NULLS FIRST, humidity NULLS FIRST) AS row_no, *
FROM raw_kept QUALIFY row_no <= 20
"""


def bronze_insert_new_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of Bronze after an insert-only merge of the raw readings."""
    workspace = Workspace(spark, data_dir)
    workspace.copy_bronze(flag="inserted")
    merge_records(workspace.target, workspace.data.raw_readings())
    return workspace.result(build_schema(READING_SCHEMA, inserted=BOOLEAN)).fillna(
        {"inserted": True}
    )


BRONZE_INSERT_NEW_ONLY_SQL = f"""
WITH {RAW_READINGS_CTE},
lacking AS (
    SELECT sensor_id, temperature, humidity, event_time FROM raw_kept
    EXCEPT SELECT sensor_id, temperature, humidity, event_time FROM bronze_readings
)
SELECT *, event_time::DATE AS day, true AS inserted FROM lacking
UNION ALL
SELECT sensor_id, temperature, humidity, event_time, event_day, false FROM bronze_readings
"""


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze into a few files per day partition, and describe each partition of the new table."""
    workspace = Workspace(spark, data_dir)
    compact(workspace.data.bronze(), workspace.target)
    return describe_day_partitions(
        spark.read.load(workspace.target.path, workspace.target.format, READING_SCHEMA)
    )


def bronze_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of Bronze with sensor ids normalized, implausible dates quarantined and duplicates merged."""
    workspace = Workspace(spark, data_dir)
    workspace.target.overwrite(workspace.data.bronze())
    repair_bronze(
        spark,
        workspace.target,
        workspace.table("quarantine"),
        Journal(spark, workspace.path("journal")),
    )
    return workspace.target.read(spark, READING_SCHEMA)


BRONZE_REPAIR_SQL = """
WITH spellings AS (
    SELECT sensor_id, first_value(sensor_id) OVER (
        PARTITION BY lower(nfc_normalize(trim(sensor_id, ' ' || chr(9)))) ORDER BY count(*) DESC, sensor_id) AS usual_id
    FROM bronze_readings GROUP BY sensor_id
)
SELECT usual_id AS sensor_id, temperature, humidity, event_time, min(ingest_time) AS ingest_time, event_day AS day
FROM bronze_readings JOIN spellings USING (sensor_id)
WHERE event_time BETWEEN ingest_time - INTERVAL 168 HOUR AND ingest_time + INTERVAL 10 MINUTE
GROUP BY usual_id, temperature, humidity, event_time, event_day
"""


def bronze_catch_up(
    spark: SparkSession, data_dir: str, num_batches: int = 4
) -> DataFrame:
    """Bootstrap a downstream table from a full copy of Bronze, spreading its files over about `num_batches` batches."""
    workspace = Workspace(spark, data_dir)
    bronze_table = workspace.table("bronze")
    bronze_table.overwrite(workspace.data.bronze())
    num_files = (
        bronze_table.read(spark, READING_SCHEMA)
        .select(F.input_file_name())
        .distinct()
        .count()
    )
    follow_bronze_traced(
        spark,
        bronze_table,
        workspace.target,
        workspace.run,
        max(math.ceil(num_files / num_batches), 1),
    ).awaitTermination()
    return workspace.target.read(spark, TRACED_READING_SCHEMA)
