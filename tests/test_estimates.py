"""Test sketch-based estimates and per-sensor sampling against exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from telemere.analytics.fleet_size import estimate_active_sensors, daily_sketches
from telemere.analytics.profiles import measure_quantiles
from telemere.plans import sensors
from tests.comparing import assert_rows_equal, run_sql


def test_active_sensor_estimates_are_close_to_exact_counts(spark, data_dir):
    query = """
        SELECT day, count(*) FILTER (event_day = day), count(DISTINCT sensor_id) FILTER (event_day = day),
               count(DISTINCT sensor_id)
        FROM (SELECT DISTINCT event_day AS day FROM bronze_readings)
        JOIN bronze_readings ON event_day BETWEEN day - 6 AND day GROUP BY day ORDER BY day
    """
    estimates = sorted(sensors.approx_active_sensors(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, run_sql(query, data_dir).fetchall(), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert all(
            abs(actual - expected) <= max(2, 0.05 * expected)
            for actual, expected in zip(estimate[2:], exact[2:])
        )


def test_sketches_have_bounded_size_and_count_empty_string_id(spark):
    row_id = F.col("id")
    readings_df = spark.range(400_000).select(
        (row_id % 300_000).cast("string").alias("sensor_id"),
        F.date_from_unix_date((row_id / 200_000).cast("int")),
    )
    empty_id_df = spark.range(1).select(F.lit(""), F.date_from_unix_date(F.lit(8)))
    sketches_df = daily_sketches(
        readings_df.union(empty_id_df).toDF("sensor_id", "day")
    )
    assert max(len(row.sensors) for row in sketches_df.collect()) < 40_000
    _, second_day, ninth_day = sorted(estimate_active_sensors(sketches_df).collect())
    assert (
        abs(second_day.sensors_day - 200_000) < 10_000
        and abs(second_day.sensors_week - 300_000) < 15_000
    )
    assert ninth_day[1:] == (1, 1, 1)


def assert_quantile_ranks(estimate, sorted_values: list[float]) -> None:
    assert estimate.readings == len(sorted_values)
    for quantile, value in zip((0.01, 0.5, 0.99), estimate[3:]):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        tolerance = 0.002 * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT event_day, measure, list(measured ORDER BY measured)
        FROM (UNPIVOT bronze_readings ON temperature, humidity INTO NAME measure VALUE measured)
        WHERE isfinite(measured) GROUP BY ALL ORDER BY ALL
    """
    estimates = sorted(sensors.approx_measure_quantiles(spark, data_dir).collect())
    for estimate, exact in zip(
        estimates, run_sql(query, data_dir).fetchall(), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert_quantile_ranks(estimate, exact[2])


def test_quantiles_are_accurate_for_large_day_across_many_partitions(spark):
    columns = {
        "day": F.lit(1),
        "temperature": F.col("id").cast("double"),
        "humidity": F.lit(math.nan),
    }
    (estimate,) = measure_quantiles(
        spark.range(300_000, numPartitions=64).withColumns(columns)
    ).collect()
    assert_quantile_ranks(estimate, [float(value) for value in range(300_000)])


def test_sample_is_stratified_by_sensor(spark, data_dir):
    sampled_rows = sensors.sample_per_sensor(spark, data_dir).collect()
    ranks_query = "SELECT sensor_id, unnest(range(1, least(count(*), 20) + 1)), count(*) FROM bronze_readings GROUP BY 1"
    assert_rows_equal(
        [row[:3] for row in sampled_rows], run_sql(ranks_query, data_dir).fetchall()
    )

    def normalize_row(row) -> str:
        return repr(
            [value + 0.0 if isinstance(value, float) else value for value in row]
        )

    source_rows = run_sql(
        "SELECT sensor_id, temperature, humidity, event_time FROM bronze_readings",
        data_dir,
    ).fetchall()
    assert Counter(
        normalize_row((row[0], *row[3:])) for row in sampled_rows
    ) <= Counter(map(normalize_row, source_rows))


def test_sample_is_not_biased_by_event_time(spark, site):
    query = "SELECT sensor_id, median(event_time) FROM bronze_readings GROUP BY 1 HAVING count(*) > 100"
    median_times = dict(run_sql(query, site).fetchall())
    sampled_rows = sensors.sample_per_sensor(spark, site).collect()
    before_median = [
        row.event_time < median_times[row.sensor_id]
        for row in sampled_rows
        if row.sensor_id in median_times
    ]
    assert abs(sum(before_median) / len(before_median) - 0.5) <= 2 / math.sqrt(
        len(before_median)
    )
