"""Record the readings that a lateness threshold would drop, to help tune that threshold."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.functions.times import seconds_between
from telemere.operators.cleaning import extract_message_readings
from telemere.operators.sequences import counter_chunk, with_preceding_max
from telemere.reuse import cached
from telemere.schemas import LONG, POSITION_SCHEMA, STRING, TIMESTAMP_NTZ, build_schema
from telemere.sources.log import MessageLog
from telemere.streaming.batches import Batch
from telemere.streaming.offset_order import for_each_ordered_batch
from telemere.streaming.runner import Run
from telemere.tables import Table

LATE_READING_SCHEMA = build_schema(
    POSITION_SCHEMA,
    sensor_id=STRING,
    event_time=TIMESTAMP_NTZ,
    progress_time=TIMESTAMP_NTZ,
    behind_s=LONG,
)

_PROGRESS_SCHEMA = build_schema(msg_partition=LONG, progress_time=TIMESTAMP_NTZ)


def keep_late_readings(
    spark: SparkSession,
    log: MessageLog,
    late: Table,
    run: Run,
    allowed_delay: timedelta = timedelta(minutes=10),
    clock_tolerance: timedelta = timedelta(minutes=5),
) -> StreamingQuery:
    """Append readings more than `allowed_delay` behind the max event time at lower offsets of their partition.

    An event time more than `clock_tolerance` after the message timestamp is clock skew and does not advance progress.
    Unlike Spark's watermark, progress is tracked per partition and per message, so batch boundaries do not matter.
    """

    def append_late_readings(batch: Batch, offsets: DataFrame) -> None:
        previous_progress = batch.carried_over("progress", _PROGRESS_SCHEMA)
        with cached(_with_progress_time(batch.rows, clock_tolerance)) as readings:
            # Materialize the cache first. The two scans below run concurrently and would both decode uncached rows.
            by_partition = (
                readings.select(*_PROGRESS_SCHEMA.names)
                .unionByName(previous_progress)
                .groupBy("msg_partition")
            )
            batch.carry_over(
                "progress",
                by_partition.agg(F.max("progress_time").alias("progress_time")),
            )

            readings_with_progress = with_preceding_max(
                readings,
                ["msg_partition"],
                "msg_offset",
                counter_chunk("msg_offset"),
                "progress_time",
                initial=previous_progress,
            )
            late_readings = readings_with_progress.filter(
                F.col("event_time") < F.col("progress_time") - F.lit(allowed_delay)
            )
            lag_seconds = seconds_between(F.col("event_time"), F.col("progress_time"))
            batch.append(late, late_readings.withColumn("behind_s", lag_seconds))

    return for_each_ordered_batch(spark, log, run, append_late_readings)


def _with_progress_time(messages: DataFrame, clock_tolerance: timedelta) -> DataFrame:
    """Extract readings and add `progress_time`: the event time, or null if the sensor's clock is too far ahead."""
    readings = extract_message_readings(
        messages, [*POSITION_SCHEMA.names, "msg_timestamp", "ingest_time"]
    )
    trusted_time = F.when(
        F.col("event_time") <= F.col("msg_timestamp") + F.lit(clock_tolerance),
        F.col("event_time"),
    )
    return readings.select(
        *POSITION_SCHEMA.names,
        "sensor_id",
        "event_time",
        trusted_time.alias("progress_time"),
        "ingest_time",
        "day",
    )
