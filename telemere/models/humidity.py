"""Estimate humidity from temperature with a per-sensor linear regression."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.functions.measures import (
    HUMIDITY_RANGE,
    has_plausible_temperature,
    plausible_humidity,
)
from telemere.functions.times import timestamp_literal
from telemere.operators.lookups import LookupTable

# Added to the temperature sum of squares, in squared degrees. Shrinks the slope toward zero when evidence is weak.
_RIDGE_PENALTY = 1.0


def humidity_slope(temperature: Column, humidity: Column) -> Column:
    """Return an aggregate expression for the ridge-regression slope over rows with both values, or 0 if none."""
    return F.coalesce(
        F.regr_sxy(humidity, temperature)
        / (F.regr_sxx(humidity, temperature) + _RIDGE_PENALTY),
        F.lit(0.0),
    )


def clamp_humidity(value: Column) -> Column:
    """Clamp a value to the valid humidity range, preserving nulls."""
    lower_bound, upper_bound = HUMIDITY_RANGE
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )


def fit_linear_models(training_df: DataFrame) -> DataFrame:
    """Fit a linear model per sensor, represented by its mean temperature, mean humidity and slope."""
    return training_df.groupBy("sensor_id").agg(
        F.avg("temperature").alias("mean_temperature"),
        F.avg("observed").alias("mean_humidity"),
        humidity_slope(F.col("temperature"), F.col("observed")).alias("slope"),
    )


def estimate_humidity(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Train on plausible humidity readings before `train_before`, and return an `estimate` for all remaining rows.

    Only rows with a plausible temperature are used; `observed` is the measured humidity, or null if implausible.
    Sensors without training rows fall back to a fleet-wide model fitted on the other sensors' means.
    """
    valid_df = readings.filter(has_plausible_temperature()).select(
        "sensor_id", "event_time", "temperature", plausible_humidity().alias("observed")
    )
    is_training = F.col("observed").isNotNull() & (
        F.col("event_time") < timestamp_literal(train_before)
    )
    sensor_models = LookupTable.of(
        fit_linear_models(valid_df.filter(is_training)), ["sensor_id"]
    )
    fleet_model = sensor_models.rows.agg(
        F.coalesce(F.avg("mean_temperature"), F.lit(0.0)).alias("mean_temperature"),
        F.coalesce(F.avg("mean_humidity"), F.lit(sum(HUMIDITY_RANGE) / 2)).alias(
            "mean_humidity"
        ),
        humidity_slope(F.col("mean_temperature"), F.col("mean_humidity")).alias(
            "slope"
        ),
    ).first()
    prediction = F.col("mean_humidity") + F.col("slope") * (
        F.col("temperature") - F.col("mean_temperature")
    )
    return (
        sensor_models.join_to(valid_df.filter(~is_training), "left")
        .fillna(fleet_model.asDict())
        .select(*valid_df.columns, clamp_humidity(prediction).alias("estimate"))
    )
