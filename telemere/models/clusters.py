"""Kinds of rooms, told apart by the shape of their sensors' daily temperature curve."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.functions.measures import has_plausible_temperature
from telemere.reuse import truncate_lineage

HOURS = range(24)

_CURVES_PER_TASK = 100_000


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)


def compute_daily_curves(readings: DataFrame) -> DataFrame:
    """Each sensor's `curve`: its 24 mean temperatures by hour of day, less their average. No hour may be missing."""
    hours = (
        readings.filter(has_plausible_temperature())
        .groupBy("sensor_id", F.hour("event_time").alias("hour"))
        .agg(F.avg("temperature").alias("mean"))
    )
    return (
        hours.groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("hours"),
            F.avg("mean").alias("level"),
        )
        .filter(F.size("hours") == len(HOURS))
        .select(
            "sensor_id",
            F.transform("hours", lambda hour: hour["mean"] - F.col("level")).alias(
                "curve"
            ),
        )
    )


def assign_clusters(
    curves: DataFrame, clusters: int = 4, seed: int = 0, restarts: int = 3
) -> DataFrame:
    """Add `cluster_no` from the best of several k-means fits, any one of which may end in a poor local optimum.

    The fit draws its random numbers per partition, so the curves are laid out by their ids alone. The seed then
    fixes the result, whatever the stored order or the size of the cluster.
    """
    curves = truncate_lineage(curves)
    tasks = math.ceil(curves.count() / _CURVES_PER_TASK)
    if not tasks:
        return curves.withColumn("cluster_no", F.lit(0))
    laid_out = curves.repartition(tasks, "sensor_id").sortWithinPartitions("sensor_id")
    points = truncate_lineage(laid_out.withColumn("features", array_to_vector("curve")))
    # The row solver, unlike the default one, copes with fewer distinct curves than clusters.
    fits = [
        KMeans(
            k=clusters,
            seed=seed * restarts + attempt,
            solver="row",
            predictionCol="cluster_no",
        ).fit(points)
        for attempt in range(restarts)
    ]
    return (
        min(fits, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def curve_clusters(readings: DataFrame, clusters: int = 4, seed: int = 0) -> DataFrame:
    """Per sensor: the swing of its daily curve, its cluster, and its distance from that cluster's mean curve."""
    assigned = assign_clusters(compute_daily_curves(readings), clusters, seed)
    mean_curve = F.array(*[F.avg(F.col("curve")[hour]) for hour in HOURS])
    one_per_cluster = assigned.groupBy("cluster_no").agg(mean_curve.alias("centre"))
    squares = F.zip_with(
        "curve", "centre", lambda own, centre: (own - centre) * (own - centre)
    )
    return assigned.join(F.broadcast(one_per_cluster), "cluster_no").select(
        "sensor_id",
        (F.array_max("curve") - F.array_min("curve")).alias("swing"),
        "cluster_no",
        F.sqrt(_array_sum(squares)).alias("distance"),
    )
