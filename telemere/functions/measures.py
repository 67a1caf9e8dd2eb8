"""Validity checks for sensor and device measurements."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive sensor measurement ranges, in degrees Celsius and percent relative humidity.
TEMPERATURE_RANGE = (-40.0, 80.0)
HUMIDITY_RANGE = (0.0, 100.0)

# Sentinel values that building devices send to signal a fault.
DEVICE_FAULT_CODES = (-999.0, 65535.0)

# Expected unit for each reading type reported by building devices.
EXPECTED_UNITS = {
    "temperature": "°C",
    "humidity": "%",
    "co2": "ppm",
    "energy_consumption": "kWh",
}


def is_finite(value: Column) -> Column:
    """Return whether `value` is finite. False for NaN, which Spark orders above infinity; null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Return `value` if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def is_missing(value: Column) -> Column:
    """Return whether a measurement is null or NaN."""
    return value.isNull() | F.isnan(value)


def has_plausible_temperature() -> Column:
    """Return whether `temperature` is within the sensor range. False for NaN, null for null."""
    return F.col("temperature").between(*TEMPERATURE_RANGE)


def has_plausible_humidity() -> Column:
    """Return whether `humidity` is within the sensor range. False for NaN, null for null."""
    return F.col("humidity").between(*HUMIDITY_RANGE)


def plausible_temperature() -> Column:
    """Return `temperature`, or null if it is NaN or out of range."""
    return F.when(has_plausible_temperature(), F.col("temperature"))


def plausible_humidity() -> Column:
    """Return `humidity`, or null if it is NaN or out of range."""
    return F.when(has_plausible_humidity(), F.col("humidity"))


def has_valid_device_value() -> Column:
    """Return whether `reading_value` is finite and not a fault code. Never null."""
    value = F.col("reading_value")
    return value.isNotNull() & is_finite(value) & ~value.isin(*DEVICE_FAULT_CODES)


def has_expected_unit(*reading_types: str) -> Column:
    """Return whether a device reading has one of `reading_types` (default: any known type) and its expected unit."""
    condition = F.lit(False)
    for type_name in reading_types or EXPECTED_UNITS:
        condition |= F.col("reading_type").eqNullSafe(type_name) & F.col(
            "unit"
        ).eqNullSafe(EXPECTED_UNITS[type_name])
    return condition
