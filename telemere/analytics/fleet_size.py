"""Approximate active sensor counts, using one small HyperLogLog sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.schemas import BINARY, DATE, LONG, build_schema

DAILY_SKETCH_SCHEMA = build_schema(readings=LONG, sensors=BINARY, day=DATE)

# 2^15 registers take at most 32 KB and give a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
_DAYS_PER_WEEK = 7


def daily_sketches(readings: DataFrame) -> DataFrame:
    """Return each day's row count and sensor id sketch. Ids are hashed first because HLL skips empty strings."""
    sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), _HLL_LG_CONFIG_K)
    return readings.groupBy("day").agg(
        F.count("*").alias("readings"), sketch.alias("sensors")
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors for each day and its trailing 7-day window, using only the daily sketches."""
    is_same_day = F.col("days_later") == 0
    return (
        sketches.withColumn("days_later", F.explode(F.lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(F.date_add("day", "days_later").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("readings"))).alias("readings"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sensors"))).alias(
                "sensors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors_week"),
        )
        .filter(F.col("readings").isNotNull())
    )
