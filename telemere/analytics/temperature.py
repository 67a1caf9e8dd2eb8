"""Per-sensor temperature time series: stuck value detection, spike detection and resampling.

Readings are first aggregated to one row per sensor and timestamp, so window functions never see duplicates.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.functions.measures import has_plausible_temperature, is_finite
from telemere.functions.times import (
    QUARTER_HOUR,
    after_epoch,
    epoch_micros,
    floor_to,
    to_micros,
)
from telemere.operators.lookups import LookupTable
from telemere.operators.sequences import find_constant_runs, day_chunk
from telemere.operators.time_ranges import with_previous_row_within, with_trailing_sums
from telemere.reuse import truncate_lineage

_READING_KEY = ["sensor_id", "event_time"]


def stuck_periods(
    readings: DataFrame,
    min_reports: int = 6,
    min_duration: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Find long runs of a constant finite temperature. A timestamp with conflicting temperatures ends the run."""
    min_temperature = F.min("temperature")
    max_temperature = F.max("temperature")
    points_df = (
        readings.filter(is_finite(F.col("temperature")))
        .groupBy(*_READING_KEY)
        .agg(
            F.when(min_temperature == max_temperature, max_temperature).alias(
                "temperature"
            )
        )
    )
    meets_min_duration = F.col("run_end") >= F.col("run_start") + F.lit(min_duration)
    return (
        find_constant_runs(
            points_df,
            ["sensor_id"],
            "event_time",
            day_chunk(),
            "temperature",
            min_reports,
        )
        .filter(F.col("temperature").isNotNull() & meets_min_duration)
        .select("sensor_id", "run_start", "run_end", "reports", "temperature")
    )


def spikes(
    readings: DataFrame,
    history: timedelta = timedelta(hours=6),
    min_history_rows: int = 3,
    threshold: float = 8.0,
) -> DataFrame:
    """Plausible temperatures more than `degrees` from the mean of the sensor's plausible ones just before.

    Baselines are worked out per time. A time is suspect if its lowest or highest value stands out, and only one
    that may have values in between is looked up among the readings again.
    """

    def is_outlier(col_name: str) -> Column:
        """Check the deviation from the baseline. Rounding ignores floating-point noise but is slow, so it runs last."""
        deviation = F.abs(F.col(col_name) - F.col("baseline"))
        return (deviation > threshold) & (F.round(deviation, 6) > threshold)

    plausible_df = readings.filter(has_plausible_temperature()).select(
        *_READING_KEY, "temperature"
    )
    points_df = plausible_df.groupBy(*_READING_KEY).agg(
        F.count("*").alias("rows"),
        F.sum("temperature").alias("total"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
    )
    sum_cols = {"history_rows": "rows", "history_total": "total"}
    candidates_df = truncate_lineage(
        with_trailing_sums(points_df, ["sensor_id"], "event_time", sum_cols, history)
        .withColumn("baseline", F.try_divide("history_total", "history_rows"))
        .filter(
            (F.col("history_rows") >= min_history_rows)
            & (is_outlier("lowest") | is_outlier("highest"))
        )
    )
    needs_lookup = (F.col("rows") > 2) & (F.col("lowest") < F.col("highest"))
    extremes = F.explode(F.array("lowest", "highest")).alias("temperature")
    extremes_df = candidates_df.filter(~needs_lookup).select(
        *_READING_KEY, extremes, "baseline", "history_rows"
    )
    lookup = LookupTable.of(
        candidates_df.filter(needs_lookup).select(
            *_READING_KEY, "baseline", "history_rows"
        ),
        _READING_KEY,
    )
    return (
        extremes_df.unionByName(lookup.join_to(plausible_df))
        .filter(is_outlier("temperature"))
        .distinct()
    )


def resample(
    readings: DataFrame,
    step: timedelta = QUARTER_HOUR,
    max_gap: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Plausible temperatures on a grid of clock times, interpolated linearly across gaps of at most `max_gap`.

    Each point yields the grid times after the point before it, up to its own time.
    """
    points_df = (
        readings.filter(has_plausible_temperature())
        .groupBy(*_READING_KEY)
        .agg(F.avg("temperature").alias("value"))
    )
    end, grid = F.col("end"), F.col("grid")
    segments_df = (
        with_previous_row_within(points_df, ["sensor_id"], "event_time", max_gap)
        .withColumn("end", epoch_micros(F.col("event_time")))
        .withColumn(
            "start", F.coalesce(epoch_micros(F.col("previous_event_time")), end - 1)
        )
    )
    grid_start = floor_to(F.col("start"), to_micros(step)) + to_micros(step)
    fraction = (grid - F.col("start")) / (end - F.col("start"))
    interpolated_value = (
        F.col("previous_value") + (F.col("value") - F.col("previous_value")) * fraction
    )
    grid_times = F.when(
        grid_start <= end,
        F.sequence(grid_start, end, F.lit(to_micros(step)).cast("long")),
    )
    return segments_df.withColumn("grid", F.explode(grid_times)).select(
        "sensor_id",
        after_epoch(grid).alias("grid_time"),
        F.when(grid == end, F.col("value"))
        .otherwise(interpolated_value)
        .alias("temperature"),
        (grid != end).alias("interpolated"),
    )
