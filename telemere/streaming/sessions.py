"""Sessionize readings into periods of continuous activity per sensor. A late reading can extend or merge sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.functions.times import epoch_micros, floor_to, to_micros, overlaps_days
from telemere.operators.cleaning import extract_message_readings, with_day
from telemere.operators.sequences import (
    frame_before_current_row,
    frame_through_current_row,
)
from telemere.reuse import cached
from telemere.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from telemere.sources.log import MessageLog
from telemere.streaming.batches import Batch
from telemere.streaming.runner import Run, for_each_batch
from telemere.tables import Table, get_distinct_days, get_earliest_day

SESSION_SCHEMA = build_schema(
    sensor_id=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    readings=LONG,
)


def _aggregate_spans(spans: DataFrame, group_key: Column | str) -> DataFrame:
    merged = spans.groupBy("sensor_id", group_key).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("readings").alias("readings"),
    )
    return merged.select(*SESSION_SCHEMA.names)


def build_activity_spans(readings: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate readings to one span per sensor and time bucket of length `gap`.

    Readings in the same bucket always share a session. After this step, a sensor's row count depends on how long it
    has been active, not on its message volume.
    """
    event_time = F.col("event_time")
    point_spans = readings.withColumns(
        {"session_start": event_time, "session_end": event_time, "readings": F.lit(1)}
    )
    return _aggregate_spans(
        point_spans, floor_to(epoch_micros(event_time), to_micros(gap))
    )


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each sensor's spans that overlap or are at most `gap` apart."""
    sensor_window = Window.partitionBy("sensor_id").orderBy(
        "session_start", "session_end"
    )
    session_expiry = F.max("session_end").over(
        frame_before_current_row(sensor_window)
    ) + F.lit(gap)
    flagged = spans.withColumn("opens", F.col("session_start") > session_expiry)
    return _aggregate_spans(
        flagged.withColumn(
            "session_no",
            F.count_if("opens").over(frame_through_current_row(sensor_window)),
        ),
        "session_no",
    )


def _find_mergeable_sessions(
    sessions: Table, spans: DataFrame, gap: timedelta, first_day: str
) -> DataFrame:
    """Return the stored sessions that the new spans may merge with.

    The search margin is `2 * gap`: a span is shorter than `gap` and can merge with a session up to `gap` away.
    """
    start = F.col("session_start")
    end = F.col("session_end")
    stored_sessions = sessions.read_from(
        spans.sparkSession, build_schema(SESSION_SCHEMA, day=DATE), first_day
    )
    candidates = stored_sessions.filter(
        overlaps_days(
            start, end, get_distinct_days(with_day(spans, "session_start")), 2 * gap
        )
    )
    merge_ranges = spans.groupBy("sensor_id").agg(
        (F.min(start) - F.lit(gap)).alias("reach_start"),
        (F.max(end) + F.lit(gap)).alias("reach_end"),
    )
    overlaps_range = (end >= F.col("reach_start")) & (start <= F.col("reach_end"))
    return (
        candidates.join(merge_ranges, "sensor_id")
        .filter(overlaps_range)
        .select(*stored_sessions.columns)
    )


def keep_sessions(
    spark: SparkSession,
    log: MessageLog,
    sessions: Table,
    run: Run,
    gap: timedelta = timedelta(minutes=90),
) -> StreamingQuery:
    """Maintain a table of open and closed sessions, partitioned by the day they end.

    Spark's session windows emit a session only after the watermark has closed it, and then drop late readings.
    This job instead merges each batch with the stored sessions within `gap` of it, without retaining any readings.
    """

    def update_sessions(batch: Batch) -> None:
        with cached(build_activity_spans(batch.rows, gap)) as spans:
            if first_day := get_earliest_day(
                spans, F.col("session_start") - F.lit(gap)
            ):
                stale_sessions = _find_mergeable_sessions(
                    sessions, spans, gap, first_day
                )
                merged_sessions = merge_spans(
                    stale_sessions.drop("day").unionByName(spans), gap
                )
                batch.swap(
                    sessions, stale_sessions, with_day(merged_sessions, "session_end")
                )

    return for_each_batch(
        extract_message_readings(log.stream(spark)).select("sensor_id", "event_time"),
        run,
        update_sessions,
    )
