"""Forecast a sensor's mean temperature one hour ahead.

The forecast is the previous hour's value plus the sensor's median hourly change for that hour of day. Medians are
robust to spikes and heat episodes in the training data. Everything after the first aggregation runs on hourly
values, so it scales with a sensor's active hours rather than its number of readings.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemere.functions.measures import has_plausible_temperature
from telemere.functions.times import HOUR, floor_time, timestamp_literal


def compute_hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Return the mean plausible `temperature` per sensor and clock hour."""
    return (
        readings.filter(has_plausible_temperature())
        .groupBy("sensor_id", floor_time(F.col("event_time"), HOUR).alias("hour_start"))
        .agg(F.avg("temperature").alias("temperature"))
    )


def backtest(readings: DataFrame, test_start: datetime) -> DataFrame:
    """Train on the hours before `test_start`, and forecast each remaining hour whose preceding hour has a value.

    Without training data for the sensor and hour of day, the forecast falls back to the previous hour's value.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("hour_start")
    is_consecutive = F.lag("hour_start").over(sensor_window) == F.col(
        "hour_start"
    ) - F.lit(HOUR)
    lagged_df = compute_hourly_temperatures(readings).select(
        "sensor_id",
        "hour_start",
        F.col("temperature").alias("actual"),
        F.when(is_consecutive, F.lag("temperature").over(sensor_window)).alias(
            "previous"
        ),
    )
    is_training = F.col("hour_start") < timestamp_literal(test_start)
    training_delta = F.when(is_training, F.col("actual") - F.col("previous"))
    median_delta = F.median(training_delta).over(
        Window.partitionBy("sensor_id", F.hour("hour_start"))
    )
    return (
        lagged_df.filter(F.col("previous").isNotNull())
        .withColumn(
            "forecast", F.col("previous") + F.coalesce(median_delta, F.lit(0.0))
        )
        .filter(~is_training)
    )
