"""Export stored readings as sorted files or as messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.functions.measures import finite_or_null
from telemere.functions.payloads import to_wide_json
from telemere.maintenance.inspection import get_sort_columns
from telemere.operators.ordering import write_sorted
from telemere.sources.log import MessageLog


def export_sorted(readings_df: DataFrame, output_dir: str) -> DataFrame:
    """Write readings to new Parquet files whose names sort in event-time order, and return them with row numbers."""
    return write_sorted(readings_df, get_sort_columns(readings_df), output_dir)


def to_messages(readings_df: DataFrame) -> DataFrame:
    """Serialize each reading as a JSON message keyed by sensor. NaN and infinite measures are omitted as invalid JSON."""
    sensor_id = F.col("sensor_id")
    payload = to_wide_json(
        sensor_id,
        finite_or_null(F.col("temperature")),
        finite_or_null(F.col("humidity")),
        F.col("event_time"),
    )
    return readings_df.select(
        sensor_id.cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def publish_readings(readings_df: DataFrame, message_log: MessageLog) -> None:
    """Publish readings to the message log in the format the Silver load expects."""
    message_log.publish(to_messages(readings_df))
