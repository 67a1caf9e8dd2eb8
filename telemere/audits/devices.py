"""Data quality checks for building device readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.functions.measures import has_valid_device_value, has_expected_unit
from telemere.functions.times import parse_utc_time


def unit_counts(devices: DataFrame) -> DataFrame:
    """Count rows lacking a valid value, timestamp or location per reading type and unit, and flag unexpected units."""
    metrics = {
        "readings": F.count("*"),
        "devices": F.count_distinct("device_id"),
        "bad_values": F.count_if(~has_valid_device_value()),
        "bad_times": F.count_if(parse_utc_time(F.col("reading_timestamp")).isNull()),
        "unplaced": F.count_if(F.col("building").isNull() | F.col("floor_no").isNull()),
    }
    counts_df = devices.groupBy("reading_type", "unit").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return counts_df.select(
        "reading_type", "unit", has_expected_unit().alias("expected"), *metrics
    )
