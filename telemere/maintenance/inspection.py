"""Inspect stored tables, and smoke-test a storage location with a write/read round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.operators.cleaning import type_records
from telemere.operators.ordering import top_n_rows
from telemere.reuse import truncate_lineage
from telemere.schemas import WIDE_RECORD_SCHEMA
from telemere.tables import Table

PREVIEW_ROWS = 20


def get_sort_columns(readings_df: DataFrame) -> list[str]:
    """Return the sort columns: event time, then tie-breakers that make the order independent of the storage layout."""
    sort_columns = [
        "event_time",
        "sensor_id",
        "temperature",
        "humidity",
        "ingest_time",
        "day",
    ]
    return [name for name in sort_columns if name in readings_df.columns]


def get_earliest_readings(
    readings_df: DataFrame, limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` readings in event-time order, nulls first, numbered by `row_no`."""
    return top_n_rows(readings_df, get_sort_columns(readings_df), limit)


def preview(readings_df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Print the schema and the earliest readings untruncated, and return those readings. The table is scanned once."""
    earliest_df = truncate_lineage(get_earliest_readings(readings_df, limit))
    readings_df.printSchema()
    earliest_df.show(limit, truncate=False)
    return earliest_df


def column_report(rows: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal position, name, data type, and non-null and null counts."""
    column_stats = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count(field.name).alias("filled"),
            (F.count("*") - F.count(field.name)).alias("nulls"),
        )
        for ordinal, field in enumerate(rows.schema, start=1)
    ]
    return rows.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def create_sample_records(spark: SparkSession) -> DataFrame:
    """Create a few synthetic records for testing a storage location when no real data is available yet."""
    rows = [
        ("probe-east", 20.5, 48.0, "2026-01-05 06:30:00"),
        ("probe-west", 18.0, 55.5, "2026-01-05 06:15:00"),
        ("probe-east", 21.0, 47.5, "2026-01-06 06:30:00"),
    ]
    return spark.createDataFrame(rows, WIDE_RECORD_SCHEMA)


def write_and_read_back(records_df: DataFrame, table: Table) -> DataFrame:
    """Cast wide records, overwrite the table's data and schema with them, then preview and return the stored rows."""
    typed_df = type_records(records_df)
    table.overwrite(typed_df)
    stored_df = table.read(
        records_df.sparkSession,
        None if table.exists(records_df.sparkSession) else typed_df.schema,
    )
    get_earliest_readings(stored_df).drop("row_no").show(PREVIEW_ROWS, truncate=False)
    print(f"Wrote and read back {table.path} ({table.format})")
    return stored_df.withColumn("day", F.col("day").cast("date"))
