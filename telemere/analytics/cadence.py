"""Sensor reporting intervals and outage detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemere.functions.times import seconds_between
from telemere.operators.quantiles import with_weighted_median
from telemere.operators.sequences import day_chunk


def reporting_intervals(
    readings: DataFrame, singly_above_s: float = math.inf
) -> DataFrame:
    """Return the whole seconds between consecutive readings (`gap_s`) and each sensor's median (`usual_interval_s`).

    Equal intervals within a day are aggregated into one row with their `count` and the `gap_start` and `gap_end` of
    the last one. Intervals longer than `singly_above_s` are not aggregated. At most 416 distinct intervals fit in a
    day, so the cross-day window sees at most about that many rows per sensor and day, regardless of input volume.
    """
    start, end = F.col("gap_start"), F.col("gap_end")
    day_window = Window.partitionBy("sensor_id", "day").orderBy("gap_end")
    sensor_window = Window.partitionBy("sensor_id").orderBy("gap_end")
    times_df = readings.select("sensor_id", "event_time").distinct()
    daily_gaps_df = (
        times_df.select(
            "sensor_id", day_chunk().alias("day"), F.col("event_time").alias("gap_end")
        )
        .withColumn("gap_start", F.lag(end).over(day_window))
        .withColumn("gap_s", seconds_between(start, end))
        .groupBy(
            "sensor_id", "day", "gap_s", F.when(F.col("gap_s") > singly_above_s, end)
        )
        .agg(
            F.max(start).alias("gap_start"),
            F.max(end).alias("gap_end"),
            F.count("*").alias("count"),
        )
    )
    intervals_df = (
        daily_gaps_df.withColumn(
            "gap_start", F.coalesce(start, F.lag(end).over(sensor_window))
        )
        .filter(start.isNotNull())
        .select(
            "sensor_id",
            "gap_start",
            "gap_end",
            seconds_between(start, end).alias("gap_s"),
            "count",
        )
    )
    return with_weighted_median(
        intervals_df, ["sensor_id"], "gap_s", "count", "usual_interval_s"
    )


def inventory(readings: DataFrame) -> DataFrame:
    """Return each sensor's active period and median reporting interval."""
    activity_df = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("day").alias("active_days"),
    )
    medians_df = (
        reporting_intervals(readings)
        .groupBy("sensor_id")
        .agg(F.max("usual_interval_s").alias("usual_interval_s"))
    )
    return activity_df.join(medians_df, "sensor_id", "left")


def outages(
    readings: DataFrame, min_gap_s: int = 600, median_multiplier: int = 3
) -> DataFrame:
    """Return reporting gaps that exceed both `min_gap_s` and `median_multiplier` times the sensor's median interval."""
    threshold = F.greatest(
        F.lit(min_gap_s), median_multiplier * F.col("usual_interval_s")
    )
    return (
        reporting_intervals(readings, singly_above_s=min_gap_s)
        .filter(F.col("gap_s") > threshold)
        .drop("count")
    )
