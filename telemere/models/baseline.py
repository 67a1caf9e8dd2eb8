"""Compute each sensor's baseline temperature and standard deviation by sigma clipping.

Each pass computes the mean and standard deviation of the remaining values and removes outliers, until convergence.
Most sensors have few distinct temperatures regardless of row count, so all their passes run on a single bounded
histogram. High-cardinality sensors use one distributed aggregation per pass, which is also exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.functions.evaluation import evaluated_once, let
from telemere.functions.measures import is_finite
from telemere.operators.lookups import LookupTable
from telemere.reuse import truncate_lineage

MAX_HISTOGRAM_BINS = 50_000


@dataclass(frozen=True)
class ClippingConfig:
    """Sigma-clipping settings. `slack` prevents floating-point error from clipping a near-constant sensor's values."""

    deviations: float = 3.0
    slack: float = 1e-6
    max_passes: int = 10

    def reach(self, stddev: Column) -> Column:
        """Return the maximum distance from the mean at which a value is retained."""
        return self.deviations * stddev + self.slack


def clipped_baselines(
    readings: DataFrame,
    config: ClippingConfig = ClippingConfig(),
    max_bins: int = MAX_HISTOGRAM_BINS,
) -> DataFrame:
    """Sigma-clip each sensor's finite temperatures.

    Return the kept and removed counts, the clipped mean and standard deviation, and how many passes removed values.
    """
    temperatures_df = readings.filter(is_finite(F.col("temperature"))).select(
        "sensor_id", "temperature"
    )
    histogram_df = truncate_lineage(
        temperatures_df.groupBy("sensor_id", "temperature").count()
    )
    high_cardinality_df = (
        histogram_df.groupBy("sensor_id")
        .count()
        .filter(F.col("count") > max_bins)
        .select("sensor_id")
    )
    if high_cardinality_df.isEmpty():
        return _clip_histograms(histogram_df, config)
    high_cardinality_lookup = LookupTable.of(
        high_cardinality_df.withColumn("varied", F.lit(True)), ["sensor_id"]
    )
    low_cardinality_df = high_cardinality_lookup.join_to(histogram_df, "left").filter(
        F.col("varied").isNull()
    )
    return _clip_histograms(low_cardinality_df, config).unionByName(
        _clip_by_aggregation(high_cardinality_lookup.join_to(temperatures_df), config)
    )


def _histogram_with_stats(bins: Column, passes: Column) -> Column:
    """Return a struct of the histogram, pass count, value count, mean and population standard deviation."""

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            bins,
            F.lit(0.0),
            lambda acc, entry: acc + entry["count"] * term(entry["temperature"]),
        )

    def build_stats(mean: Column) -> Column:
        stddev = F.sqrt(
            weighted_sum(lambda value: (value - mean) * (value - mean)) / size
        )
        fields = {
            "bins": bins,
            "passes": passes,
            "size": size,
            "mean": mean,
            "deviation": stddev,
        }
        return F.struct(*[field.alias(name) for name, field in fields.items()])

    size = weighted_sum(lambda value: F.lit(1.0))
    return let(weighted_sum(lambda value: value) / size, build_stats)


def _clip_histograms(histogram_df: DataFrame, config: ClippingConfig) -> DataFrame:
    def clip(state: Column, pass_index: Column) -> Column:
        threshold = config.reach(state["deviation"])
        inlier_bins = F.filter(
            state["bins"],
            lambda entry: F.abs(entry["temperature"] - state["mean"]) <= threshold,
        )
        next_state = let(
            inlier_bins,
            lambda bins: F.when(
                F.size(bins) < F.size(state["bins"]),
                _histogram_with_stats(bins, pass_index + 1),
            ),
        )
        return F.coalesce(F.when(state["passes"] == pass_index, next_state), state)

    sensor_bins_df = histogram_df.groupBy("sensor_id").agg(
        F.sort_array(F.collect_list(F.struct("temperature", "count"))).alias("bins"),
        F.sum("count").alias("values"),
    )
    pass_indices = F.lit(list(range(config.max_passes))).cast("array<int>")
    clipped_df = sensor_bins_df.withColumn(
        "end",
        evaluated_once(
            F.aggregate(
                pass_indices, _histogram_with_stats(F.col("bins"), F.lit(0)), clip
            )
        ),
    )
    inlier_count = F.col("end.size").cast("long")
    return clipped_df.select(
        "sensor_id",
        inlier_count.alias("kept"),
        (F.col("values") - inlier_count).alias("removed"),
        F.col("end.mean").alias("mean_temperature"),
        F.col("end.deviation").alias("sd_temperature"),
        F.col("end.passes").alias("rounds"),
    )


def _clip_by_aggregation(
    temperatures_df: DataFrame, config: ClippingConfig
) -> DataFrame:
    """Sigma-clip with one distributed aggregation per pass.

    The retained values always form an interval, so each pass only needs to tighten two bounds per sensor.
    """
    temperatures_df = truncate_lineage(
        temperatures_df.select("sensor_id", "temperature")
    )
    bounded_df = temperatures_df.withColumns(
        {"low": F.lit(-math.inf), "high": F.lit(math.inf), "rounds": F.lit(0)}
    )
    inlier = F.when(
        F.col("temperature").between(F.col("low"), F.col("high")), F.col("temperature")
    )
    mean = F.col("mean_temperature")
    threshold = config.reach(F.col("sd_temperature"))
    has_outliers = (F.col("least") < mean - threshold) | (
        F.col("greatest") > mean + threshold
    )
    for pass_index in range(config.max_passes + 1):
        stats_df = truncate_lineage(
            bounded_df.groupBy("sensor_id", "rounds").agg(
                F.count(inlier).alias("kept"),
                F.count_if(inlier.isNull()).alias("removed"),
                F.avg(inlier).alias("mean_temperature"),
                F.stddev_pop(inlier).alias("sd_temperature"),
                F.min(inlier).alias("least"),
                F.max(inlier).alias("greatest"),
            )
        )
        if pass_index == config.max_passes or stats_df.filter(has_outliers).isEmpty():
            break
        bounds_df = stats_df.select(
            "sensor_id",
            F.greatest("least", mean - threshold).alias("low"),
            F.least("greatest", mean + threshold).alias("high"),
            (F.col("rounds") + has_outliers.cast("int")).alias("rounds"),
        )
        bounded_df = LookupTable.of(bounds_df, ["sensor_id"]).join_to(temperatures_df)
    return stats_df.select(
        "sensor_id", "kept", "removed", "mean_temperature", "sd_temperature", "rounds"
    )
