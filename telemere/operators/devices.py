"""Transformations for building device readings, which are in long format with one measurement per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.functions.evaluation import evaluated_once
from telemere.functions.measures import (
    EXPECTED_UNITS,
    has_valid_device_value,
    has_expected_unit,
)
from telemere.functions.times import parse_utc_time
from telemere.operators.cleaning import with_day
from telemere.schemas import DEVICE_READING_SCHEMA, LONG_RECORD_SCHEMA

FLOOR_KEY = ["building", "floor_no"]


def from_long_records(records: DataFrame) -> DataFrame:
    """Rename the columns of long JSON records to match the device reading schema, which avoids SQL keywords."""
    return records.select(*LONG_RECORD_SCHEMA.names).toDF(*DEVICE_READING_SCHEMA.names)


def standardise_readings(devices: DataFrame) -> DataFrame:
    """Normalise units and reading types where unambiguous, so that aggregations need not exclude those rows.

    Fahrenheit and watt hours are converted, types are trimmed and lower-cased, and a missing type is inferred from
    the unit. Fault codes are left unchanged. A missing unit stays null because either of two units could apply.
    """
    value = F.col("reading_value")
    unit = F.col("unit")
    conversions = {"°F": ("°C", (value - 32) * 5 / 9), "Wh": ("kWh", value / 1000)}
    for source_unit, (target_unit, converted_value) in conversions.items():
        value = F.when(
            (F.col("unit") == source_unit) & has_valid_device_value(), converted_value
        ).otherwise(value)
        unit = F.when(F.col("unit") == source_unit, target_unit).otherwise(unit)
    inferred_types = [
        F.when(F.col("unit") == expected_unit, name)
        for name, expected_unit in EXPECTED_UNITS.items()
    ]
    reading_type = F.coalesce(F.lower(F.trim("reading_type")), *inferred_types)
    return devices.withColumns({"reading_value": value, "unit": unit}).withColumn(
        "reading_type", reading_type
    )


def to_wide(devices: DataFrame) -> DataFrame:
    """Convert each device reading to wide format. Units are ignored, and other types leave both measures null."""
    measures = [
        F.when(F.col("reading_type") == name, F.col("reading_value")).alias(name)
        for name in ("temperature", "humidity")
    ]
    event_time = parse_utc_time(F.col("reading_timestamp"))
    return with_day(
        devices.select(
            F.col("device_id").alias("sensor_id"),
            *measures,
            event_time.alias("event_time"),
        )
    )


def filter_located_readings(devices: DataFrame) -> DataFrame:
    """Keep rows with a building, a floor and a valid timestamp, which is parsed into `event_time`."""
    return (
        devices.filter(F.col("building").isNotNull() & F.col("floor_no").isNotNull())
        .withColumn(
            "event_time", evaluated_once(parse_utc_time(F.col("reading_timestamp")))
        )
        .filter(F.col("event_time").isNotNull())
        .drop("reading_timestamp")
    )


def filter_usable_readings(devices: DataFrame, *reading_types: str) -> DataFrame:
    """Keep located readings with a valid value in the expected unit, for the given types (default: all known types)."""
    return filter_located_readings(
        devices.filter(has_expected_unit(*reading_types) & has_valid_device_value())
    ).drop("unit")
