"""Detect step changes (`jump`) and gradual drift (`creep`) in a sensor's temperature relative to similar sensors.

Each sensor-day is reduced to its median deviation from the sensor's hour-of-day baseline, which is robust to short
episodes and missing hours. The daily signal shared by similar sensors, such as weather, is subtracted. A step and a
linear ramp are then fitted at every candidate day, and the best fit is evaluated. Sparse data increases the
uncertainty of a fit, but no day or sensor is excluded for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemere.models.clusters import HOURS, assign_clusters, compute_daily_curves
from telemere.models.forecast import compute_hourly_temperatures
from telemere.models.shrinkage import shrink_estimate, shrinkage_weight
from telemere.operators.lookups import LookupTable
from telemere.reuse import truncate_lineage

_INCOMPLETE_CURVE_CLUSTER = -1

# Number of peers at which the cluster median and the fleet median have equal weight.
_SHRINKAGE_MIDPOINT_PEERS = 2

# Minimum number of days a level must persist; anything shorter is a transient episode.
_BASELINE_DAYS = 2

# Prior variance of a full day's offset, and the weight of that prior in days.
_PRIOR_VARIANCE = 0.25
_PRIOR_VARIANCE_DAYS = 2


def _median(values: Column) -> Column:
    """Approximate the median, averaging the two middle values to avoid bias toward either sensor of a pair."""
    return (F.percentile_approx(values, 0.5) - F.percentile_approx(-values, 0.5)) / 2


def compute_daily_offsets(readings: DataFrame, seed: int = 0) -> DataFrame:
    """Return each sensor-day's `offset` in degrees, relative to its own baseline and other sensors, and its `weight`.

    `peers` counts the other sensors in the same daily-curve cluster; sensors with incomplete curves form one group.
    The fewer the peers, the more the cluster median is shrunk toward the fleet median. A day is weighted by its
    hourly coverage and by (n - 1) / n, where n is the number of sensors reporting that day.
    """
    hourly_df = truncate_lineage(compute_hourly_temperatures(readings))
    baseline = F.median("temperature").over(
        Window.partitionBy("sensor_id", F.hour("hour_start"))
    )
    daily_df = (
        hourly_df.withColumn("departure", F.col("temperature") - baseline)
        .groupBy("sensor_id", F.col("hour_start").cast("date").alias("day"))
        .agg(F.median("departure").alias("departure"), F.count("*").alias("hours"))
    )
    clusters_df = assign_clusters(
        compute_daily_curves(hourly_df.withColumnRenamed("hour_start", "event_time")),
        seed=seed,
        restarts=1,
    )
    clustered_df = truncate_lineage(
        daily_df.join(clusters_df.drop("curve"), "sensor_id", "left").fillna(
            {"cluster_no": _INCOMPLETE_CURVE_CLUSTER}
        )
    )

    median_deviation = _median(F.col("departure"))
    peer_count = F.count("*") - 1
    cluster_stats_df = clustered_df.groupBy("cluster_no", "day").agg(
        median_deviation.alias("of_group"), peer_count.alias("peers")
    )
    fleet_stats_df = clustered_df.groupBy("day").agg(
        median_deviation.alias("of_fleet"),
        (peer_count / F.count("*")).alias("others_share"),
    )
    joined_df = LookupTable.of(
        cluster_stats_df.join(fleet_stats_df, "day"), ["cluster_no", "day"]
    ).join_to(clustered_df)
    common_signal = shrink_estimate(
        F.col("of_group"),
        F.col("of_fleet"),
        shrinkage_weight(F.col("peers"), _SHRINKAGE_MIDPOINT_PEERS),
    )
    weight = (F.col("others_share") * F.col("hours") / len(HOURS)).alias("weight")
    return joined_df.select(
        "sensor_id",
        "day",
        "peers",
        (F.col("departure") - common_signal).alias("offset"),
        weight,
    )


def find_change_points(offsets: DataFrame) -> DataFrame:
    """Return the step or ramp that explains the most weighted variance in each sensor's daily offsets.

    Both are regressions on a term that is zero before the candidate day, so reverse cumulative sums give all fits in
    one pass. `shift` is the fitted change in level by the last day, and `error` is its standard error.
    Both are null if the sensor has too few `days` to fit either model.

    Time is measured in cumulative weight, and days below the sensor's median weight count fractionally. A reading
    with a bad timestamp therefore has no more leverage than any other, however far off its date is.
    """
    sensor_window = Window.partitionBy("sensor_id")
    suffix_window = sensor_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    x, y, w, days, remaining_days = map(F.col, ("x", "y", "weight", "days", "later"))
    day_fraction = F.when(
        w > 0, F.least(F.try_divide(w, F.median(w).over(sensor_window)), F.lit(1))
    ).otherwise(0)
    total_days = F.sum("presence").over(sensor_window)
    suffix_days = F.sum("presence").over(suffix_window)
    centred_df = offsets.withColumn("presence", day_fraction).withColumns(
        {
            "x": w - F.sum(w).over(suffix_window),
            "y": F.col("offset")
            - F.try_divide(
                F.sum(w * F.col("offset")).over(sensor_window),
                F.sum(w).over(sensor_window),
            ),
            "days": F.round(total_days).cast("long"),
            "later": F.round(suffix_days),
            "so_far": F.round(total_days - suffix_days + F.col("presence")),
            "all_w": F.sum(w).over(sensor_window),
        }
    )
    terms = {
        "sum_w": w,
        "sum_x": w * x,
        "sum_xx": w * x * x,
        "sum_y": w * y,
        "sum_xy": w * x * y,
    }
    suffix_sums = {
        name: F.sum(term).over(suffix_window) for name, term in terms.items()
    }
    sums_df = centred_df.withColumns(
        {"variation": F.sum(w * y * y).over(sensor_window), **suffix_sums}
    )
    sum_w, sum_x, sum_xx, sum_y, sum_xy = map(F.col, terms)

    def fit_change(
        kind: str,
        is_candidate: Column,
        term_sum: Column,
        sum_squares: Column,
        sum_products: Column,
        last_term: Column,
    ) -> Column:
        centred_sum_squares = F.when(
            is_candidate,
            sum_squares - F.try_divide(term_sum * term_sum, F.col("all_w")),
        )
        slope = F.try_divide(sum_products, centred_sum_squares)
        residual_sum_squares = (
            F.col("variation")
            - slope * sum_products
            + _PRIOR_VARIANCE * _PRIOR_VARIANCE_DAYS
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            (slope * last_term).alias("shift"),
            (
                F.sqrt(
                    F.try_divide(
                        residual_sum_squares,
                        (days - 2 + _PRIOR_VARIANCE_DAYS) * centred_sum_squares,
                    )
                )
                * last_term
            ).alias("error"),
            F.try_divide(slope * sum_products, F.col("variation")).alias("explained"),
        )

    step_fit = fit_change(
        "jump",
        remaining_days.between(_BASELINE_DAYS, days - _BASELINE_DAYS),
        sum_w,
        sum_w,
        sum_y,
        F.lit(1.0),
    )
    ramp_sum_squares = sum_xx - 2 * x * sum_x + sum_w * x * x
    is_ramp_candidate = (F.col("so_far") > 0) & (remaining_days > _BASELINE_DAYS)
    ramp_fit = fit_change(
        "creep",
        is_ramp_candidate,
        sum_x - sum_w * x,
        ramp_sum_squares,
        sum_xy - x * sum_y,
        -x,
    )
    rank_window = sensor_window.orderBy(
        F.desc("explained"), F.isnull("shift"), "began_on", "kind"
    )
    return (
        sums_df.select(
            "sensor_id",
            F.col("day").alias("began_on"),
            "days",
            "peers",
            F.inline(F.array(step_fit, ramp_fit)),
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select(
            "sensor_id",
            "kind",
            "began_on",
            "shift",
            "error",
            "explained",
            "days",
            "peers",
        )
    )


def drift_report(
    readings: DataFrame,
    min_shift: float = 1.5,
    min_explained: float = 0.6,
    min_standard_errors: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sensor with a `drifting` flag.

    A sensor is drifting if its best change point shifts the level by at least `min_shift` degrees and
    `min_standard_errors` standard errors, and explains at least `min_explained` of the variance. For other sensors,
    `kind` is `steady`, or `unassessed` with a `reason`.
    """
    abs_shift, days = F.abs("shift"), F.col("days")
    is_drift = (
        (abs_shift >= min_shift)
        & (abs_shift >= min_standard_errors * F.col("error"))
        & (F.col("explained") >= min_explained)
    )
    reason = (
        F.when(days.isNull(), "no plausible temperature")
        .when(days == 0, "no other sensor on its days")
        .when(abs_shift.isNull(), "too few days to tell a change from an episode")
    )
    status_columns = {
        "kind": F.when(is_drift, F.col("kind"))
        .when(abs_shift.isNull(), "unassessed")
        .otherwise("steady"),
        "began_on": F.when(is_drift, F.col("began_on")),
        "drifting": F.coalesce(is_drift, F.lit(False)),
        "reason": reason,
    }
    change_points_df = find_change_points(compute_daily_offsets(readings, seed))
    return (
        readings.select("sensor_id")
        .distinct()
        .join(change_points_df, "sensor_id", "left")
        .withColumns(status_columns)
    )
