"""Individual ingestion steps, for debugging where a record is modified or dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.functions.payloads import display_text
from telemere.operators.cleaning import clean_records, decode_messages, type_records
from telemere.operators.devices import to_wide
from telemere.plans.sql_terms import (
    LOG_READINGS_CTE,
    RAW_READINGS_CTE,
    READING_COLUMNS,
    event_time,
    decode_utf8_sql,
    utc_timestamp_sql,
)
from telemere.schemas import POSITION_SCHEMA
from telemere.sources.data_folder import DataFolder


def log_value_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the value of each message in the topic as a string."""
    messages_df = DataFolder(spark, data_dir).log().read(spark)
    return messages_df.select(
        *POSITION_SCHEMA.names, display_text(F.col("msg_value")).alias("value_str")
    )


LOG_VALUE_AS_TEXT_SQL = f"""
SELECT msg_partition, msg_offset, {decode_utf8_sql("msg_value")} AS value_str FROM sensor_log WHERE topic = 'iot_sensor'
"""


def json_parse_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message in the topic into the four schema fields, without validation."""
    return decode_messages(
        DataFolder(spark, data_dir).log().read(spark), POSITION_SCHEMA.names
    )


JSON_PARSE_EXPAND_SQL = f"""
WITH {LOG_READINGS_CTE} SELECT msg_partition, msg_offset, sensor_id, temperature, humidity, event_time FROM log_records
"""


def event_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading's original timestamp string alongside the parsed event time and day."""
    raw_df = DataFolder(spark, data_dir).raw_readings()
    return type_records(
        raw_df.select(
            "sensor_id", F.col("event_time").alias("event_text"), "event_time"
        )
    )


EVENT_TIME_PARSE_SQL = f"""
SELECT sensor_id, event_text, parsed AS event_time, parsed::DATE AS day
FROM (SELECT sensor_id, event_time AS event_text, {event_time("event_time")} AS parsed FROM raw_readings)
"""


def event_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw readings by target day partition. Rows with an unparseable timestamp have a null day."""
    typed_df = type_records(DataFolder(spark, data_dir).raw_readings())
    return typed_df.groupBy("day").agg(
        F.count("*").alias("records"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


EVENT_DAY_SQL = f"""
WITH {RAW_READINGS_CTE}
SELECT day, count(*) AS records, min(event_time) AS first_event, max(event_time) AS last_event
FROM raw_typed GROUP BY day
"""


def required_fields_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings that have a sensor id and a valid event time."""
    return clean_records(DataFolder(spark, data_dir).raw_readings())


REQUIRED_FIELDS_FILTER_SQL = (
    f"WITH {RAW_READINGS_CTE} SELECT {READING_COLUMNS} FROM raw_kept"
)


def long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every device reading from long format to the wide format that ingestion expects."""
    return to_wide(DataFolder(spark, data_dir).device_readings())


LONG_TO_WIDE_SQL = f"""
SELECT device_id AS sensor_id, CASE reading_type WHEN 'temperature' THEN reading_value END AS temperature,
       CASE reading_type WHEN 'humidity' THEN reading_value END AS humidity,
       {utc_timestamp_sql("reading_timestamp")} AS event_time, event_time::DATE AS day
FROM device_readings
"""
