"""Streaming job that maintains a table of each sensor's latest message."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.operators.cleaning import extract_message_readings
from telemere.operators.positions import SEND_ORDER
from telemere.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from telemere.sources.log import MessageLog
from telemere.streaming.batches import Batch
from telemere.streaming.runner import Run, for_each_batch
from telemere.tables import Table

_LAST_READING_SCHEMA = build_schema(
    event_time=TIMESTAMP_NTZ, temperature=DOUBLE, humidity=DOUBLE
)
SENSOR_STATUS_SCHEMA = build_schema(
    build_schema(sensor_id=STRING, msg_timestamp=TIMESTAMP_NTZ),
    _LAST_READING_SCHEMA,
    readings=LONG,
)


def _aggregate_sensor_status(df: DataFrame) -> DataFrame:
    latest_reading = F.max(F.struct(*SEND_ORDER, *_LAST_READING_SCHEMA.names))
    aggregated_df = df.groupBy("sensor_id").agg(
        latest_reading.alias("last"), F.sum("readings").alias("readings")
    )
    return aggregated_df.select("sensor_id", "last.*", "readings")


def start_sensor_status_stream(
    spark: SparkSession, log: MessageLog, status_table: Table, run: Run
) -> StreamingQuery:
    """Start a stream that tracks each sensor's reading count and latest reading, by send order rather than event time."""

    def upsert_status(batch: Batch) -> None:
        batch.rewrite(
            status_table,
            _aggregate_sensor_status(batch.rows),
            lambda old, new: _aggregate_sensor_status(old.unionByName(new)),
        )

    readings_df = (
        extract_message_readings(log.stream(spark), SEND_ORDER)
        .drop("day")
        .withColumn("readings", F.lit(1))
    )
    return for_each_batch(readings_df, run, upsert_status)


def read_sensor_status(
    spark: SparkSession,
    status_table: Table,
    inactivity_timeout: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Read the status table, setting `silent` for sensors with no message for longer than `inactivity_timeout`.

    Inactivity is measured against the latest message from any sensor, so a stopped job does not flag every sensor.
    """
    status_df = status_table.read(spark, SENSOR_STATUS_SCHEMA).withColumnRenamed(
        "msg_timestamp", "last_seen"
    )
    max_last_seen = status_df.select(F.max("last_seen")).scalar()
    return status_df.withColumn(
        "silent", F.col("last_seen") < max_last_seen - F.lit(inactivity_timeout)
    )
