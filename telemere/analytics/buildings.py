"""Building condition metrics derived from device readings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.functions.times import HOUR, floor_time
from telemere.operators.cleaning import with_day
from telemere.operators.devices import (
    FLOOR_KEY,
    filter_located_readings,
    filter_usable_readings,
)
from telemere.operators.sequences import find_constant_runs, day_chunk
from telemere.operators.time_ranges import forward_fill
from telemere.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ, build_schema
from telemere.tables import Table

FLOOR_CONDITIONS_SCHEMA = build_schema(
    building=STRING,
    floor_no=INT,
    hour_start=TIMESTAMP_NTZ,
    avg_temperature=DOUBLE,
    avg_humidity=DOUBLE,
    max_co2=DOUBLE,
    energy_kwh=DOUBLE,
    devices=LONG,
)


def _value_for_type(reading_type: str) -> Column:
    return F.when(F.col("reading_type") == reading_type, F.col("reading_value"))


def daily_rollup(devices: DataFrame) -> DataFrame:
    """Aggregate each reading type per day by floor, by building and across all buildings.

    Readings are pre-aggregated per floor, so the three grouping sets expand those totals rather than the raw rows.
    """
    keys = ["day", "reading_type"]
    floor_totals_df = (
        with_day(filter_usable_readings(devices))
        .groupBy(*keys, *FLOOR_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.sum("reading_value").alias("total"),
            F.min("reading_value").alias("lowest"),
            F.max("reading_value").alias("highest"),
        )
    )
    scope = (
        F.when(F.grouping("building") == 1, "all")
        .when(F.grouping("floor_no") == 1, "building")
        .otherwise("floor")
    )
    metrics = {
        "readings": F.sum("rows"),
        "min_value": F.min("lowest"),
        "avg_value": F.sum("total") / F.sum("rows"),
        "max_value": F.max("highest"),
    }
    return (
        floor_totals_df.groupingSets(
            [[*keys, *FLOOR_KEY], [*keys, "building"], keys], *keys, *FLOOR_KEY
        )
        .agg(
            scope.alias("scope"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select(*keys, "scope", *FLOOR_KEY, *metrics)
    )


def floor_conditions(devices: DataFrame) -> DataFrame:
    """Deduplicate readings and pivot the four reading types into one row per floor and hour."""
    return (
        filter_usable_readings(devices)
        .distinct()
        .groupBy(*FLOOR_KEY, floor_time(F.col("event_time"), HOUR).alias("hour_start"))
        .agg(
            F.avg(_value_for_type("temperature")).alias("avg_temperature"),
            F.avg(_value_for_type("humidity")).alias("avg_humidity"),
            F.max(_value_for_type("co2")).alias("max_co2"),
            F.sum(_value_for_type("energy_consumption")).alias("energy_kwh"),
            F.count_distinct("device_id").alias("devices"),
        )
    )


def write_floor_conditions(devices: DataFrame, gold_table: Table) -> None:
    """Overwrite the Gold table with `floor_conditions`, partitioned by day."""
    gold_table.overwrite(with_day(floor_conditions(devices), "hour_start"))


def temperatures_with_humidity(
    devices: DataFrame, max_age: timedelta = HOUR
) -> DataFrame:
    """As-of join each temperature to its floor's latest humidity within `max_age`, taking the highest on ties.

    The lookup is computed once per floor and timestamp and joined on both, which spreads a busy floor across keys.
    A hot key matches only one lookup row, which lets Spark's adaptive skew join split the partition.
    """
    join_keys = [*FLOOR_KEY, "event_time"]
    readings_df = filter_usable_readings(devices, "temperature", "humidity")
    times_df = readings_df.groupBy(*join_keys).agg(
        F.max(_value_for_type("humidity")).alias("humidity")
    )
    humidity_df = forward_fill(
        times_df, FLOOR_KEY, "event_time", "humidity", max_age
    ).filter(F.col("humidity").isNotNull())
    return (
        filter_usable_readings(devices, "temperature")
        .join(humidity_df, join_keys, "left")
        .select(
            "device_id",
            *join_keys,
            F.col("reading_value").alias("temperature"),
            "humidity",
            "humidity_time",
        )
    )


def device_stays(devices: DataFrame) -> DataFrame:
    """Return each device's location history as contiguous validity intervals (SCD Type 2).

    If a device reports several locations at one timestamp, the one that sorts first is used.
    """
    locations_df = (
        filter_located_readings(devices.filter(F.col("device_id").isNotNull()))
        .groupBy("device_id", "event_time")
        .agg(F.min(F.struct(*FLOOR_KEY)).alias("place"))
    )
    return find_constant_runs(
        locations_df, ["device_id"], "event_time", day_chunk(), "place"
    ).select(
        "device_id",
        F.col("run_start").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        "place.*",
        "reports",
    )
