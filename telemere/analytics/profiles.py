"""Daily summaries of sensor readings. Each uses a single aggregation with a map-side combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemere.functions.measures import finite_or_null, has_plausible_temperature

_MEASURE_COLUMNS = ("temperature", "humidity")


def sensor_days(readings: DataFrame) -> DataFrame:
    """Return the row count and the min, mean and max of finite temperature and humidity values per day and sensor."""
    metrics = [
        agg_func(finite_or_null(F.col(measure))).alias(f"{prefix}_{measure}")
        for measure in _MEASURE_COLUMNS
        for prefix, agg_func in (("min", F.min), ("avg", F.avg), ("max", F.max))
    ]
    return readings.groupBy("day", "sensor_id").agg(
        F.count("*").alias("readings"), *metrics
    )


def hottest_sensors(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Each day's sensors with the highest plausible temperature, and when they first reached it.

    Spark keeps only the leaders of each day in every task before it shuffles them for the ranking.
    """
    peak = F.min(F.struct((-F.col("temperature")).alias("negated"), "event_time"))
    peaks_df = (
        readings.filter(has_plausible_temperature())
        .groupBy("day", "sensor_id")
        .agg(
            (-peak["negated"]).alias("peak_temperature"),
            peak["event_time"].alias("peak_time"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("peak_temperature"), "sensor_id")
    )
    ranked_df = peaks_df.select(
        "day", rank.alias("place"), "sensor_id", "peak_temperature", "peak_time"
    )
    return ranked_df.filter(F.col("place") <= top_n)


def measure_quantiles(readings: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return approximate p01, p50 and p99 of finite values per day and measure, with relative error `rank_error`."""
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(finite_or_null(F.col(measure))).alias("readings"),
            F.percentile_approx(
                finite_or_null(F.col(measure)), [0.01, 0.5, 0.99], int(1 / rank_error)
            ).alias("quantiles"),
        )
        for measure in _MEASURE_COLUMNS
    ]
    quantile_cols = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(("p01", "p50", "p99"))
    ]
    return (
        readings.groupBy("day")
        .agg(F.array(*summaries).alias("summaries"))
        .select("day", F.inline("summaries"))
        .filter(F.col("readings") > 0)
        .select("day", "measure", "readings", *quantile_cols)
    )
