"""Test the models on held-out data and on synthetic fleets with injected faults."""

from __future__ import annotations

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemere import ArchivedLog, Table
from telemere.models import anomaly, baseline, clusters, drift, forecast, humidity
from telemere.plans import models
from telemere.schemas import READING_SCHEMA
from telemere.sources.data_folder import DataFolder
from telemere.streaming.scoring import score_log
from tests.builders import (
    BASE_TIME,
    append_segment,
    timestamp_at,
    make_dataframe,
    delete_last_commit,
    make_message,
    make_reading,
    make_wide_payload,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, run_sql

MINUTES_PER_DAY = 1440


def generate_room_readings(
    sensor_id: str, days: int, swing: float = 4.0, change=lambda day: 0.0
) -> list[tuple]:
    """Generate hourly readings around 20 degrees, peaking at 06:00, with humidity falling by 2 per degree."""
    rng = random.Random(sensor_id)
    rows = []
    for hour in range(days * 24):
        temperature = (
            20
            + swing * math.sin(hour * math.tau / 24)
            + change(hour / 24)
            + rng.gauss(0, 0.3)
        )
        rows.append(
            make_reading(
                sensor_id,
                timestamp_at(hour * 60),
                temperature,
                90 - 2 * temperature + rng.gauss(0, 0.6),
            )
        )
    return rows


@pytest.mark.parametrize("max_bins", [0, 9])
def test_clipped_baselines_match_sql_for_high_cardinality_sensors(
    spark, awkward_site, max_bins
):
    clipped_df = baseline.clipped_baselines(
        DataFolder(spark, awkward_site).bronze(), max_bins=max_bins
    )
    assert_matches_sql(clipped_df, models.CLIPPED_SENSOR_BASELINE_SQL, awkward_site)
    assert clipped_df.where(F.col("sensor_id") == "tails").first().rounds == 10


def test_clusters_explain_most_of_the_variance(spark, site):
    query = """
        SELECT sensor_id, list(mean ORDER BY hour) FROM (
            SELECT sensor_id, hour(event_time) AS hour, avg(temperature) AS mean
            FROM bronze_readings WHERE isfinite(temperature) AND temperature BETWEEN -40 AND 80 GROUP BY ALL
        ) GROUP BY sensor_id HAVING count(*) = 24 ORDER BY sensor_id
    """
    expected_ids, means = zip(*run_sql(query, site).fetchall())
    curves = np.array(means) - np.mean(means, axis=1, keepdims=True)
    actual_ids, swings, labels, distances = zip(
        *sorted(models.sensor_profile_clusters(spark, site).collect())
    )
    centroids = np.array(
        [curves[np.array(labels) == label].mean(axis=0) for label in labels]
    )
    assert actual_ids == expected_ids and set(labels) == {0, 1, 2, 3}
    assert swings == pytest.approx(np.ptp(curves, axis=1))
    assert distances == pytest.approx(np.linalg.norm(curves - centroids, axis=1))
    assert (
        np.square(distances).sum()
        <= 0.3 * np.square(curves - curves.mean(axis=0)).sum()
    )


def test_clustering_is_deterministic_and_handles_few_sensors(spark):
    rows = (
        generate_room_readings("flat", 1, swing=0)
        + generate_room_readings("wavy", 1)
        + generate_room_readings("short", 1)[:-1]
        + [make_reading("flat", timestamp_at(0), math.nan)]
    )
    clusters_df = clusters.curve_clusters(
        make_dataframe(spark, rows, READING_SCHEMA), seed=3
    )
    assert_rows_equal(
        clusters_df.select("sensor_id", "distance"), [("flat", 0.0), ("wavy", 0.0)]
    )
    assert_rows_equal(
        clusters.curve_clusters(
            make_dataframe(spark, rows[::-1], READING_SCHEMA).repartition(3), seed=3
        ),
        clusters_df,
    )


def test_forecast_beats_last_value_baseline_on_held_out_days(spark, site):
    forecast_pdf = models.temperature_forecast(spark, site).toPandas()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().mean() <= 0.9 * (
        forecast_pdf.previous - forecast_pdf.actual
    ).abs().mean()


def test_forecast_covers_every_hour_with_data_for_the_previous_hour(spark, data_dir):
    query = """
        WITH hours AS (
            SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, avg(temperature) AS actual
            FROM bronze_readings WHERE isfinite(temperature) AND temperature BETWEEN -40 AND 80 GROUP BY ALL
        )
        SELECT hours.*, earlier.actual AS previous FROM hours JOIN hours AS earlier USING (sensor_id)
        WHERE earlier.hour_start = hours.hour_start - INTERVAL 1 HOUR AND hours.hour_start >= '2026-03-09'
    """
    forecast_df = models.temperature_forecast(spark, data_dir)
    assert_matches_sql(forecast_df.drop("forecast"), query, data_dir)
    assert all(math.isfinite(row.forecast) for row in forecast_df.collect())


def test_forecast_uses_no_test_data_except_the_previous_hour(spark):
    def get_forecast_deltas(rows):
        backtest_df = forecast.backtest(
            make_dataframe(spark, rows, READING_SCHEMA),
            timestamp_at(3 * MINUTES_PER_DAY),
        )
        return backtest_df.select("hour_start", F.col("forecast") - F.col("previous"))

    assert_rows_equal(
        get_forecast_deltas(
            generate_room_readings("a", 6, change=lambda day: (day >= 3) * day * day)
        ),
        get_forecast_deltas(generate_room_readings("a", 6)),
    )


def test_humidity_estimates_beat_the_sensor_mean_on_held_out_days(spark, site):
    query = """
        SELECT sensor_id, avg(humidity) FROM bronze_readings
        WHERE temperature BETWEEN -40 AND 80 AND humidity BETWEEN 0 AND 100 AND event_time < '2026-03-09'
        GROUP BY ROLLUP (sensor_id)
    """
    means = dict(run_sql(query, site).fetchall())
    estimates_pdf = (
        models.humidity_imputation(spark, site).where("observed IS NOT NULL").toPandas()
    )
    naive_estimates = estimates_pdf.sensor_id.map(
        lambda sensor_id: means.get(sensor_id, means[None])
    )
    assert (estimates_pdf.estimate - estimates_pdf.observed).abs().median() <= 0.8 * (
        naive_estimates - estimates_pdf.observed
    ).abs().median()


def test_non_training_rows_get_humidity_estimates_in_valid_range(spark, data_dir):
    query = """
        SELECT sensor_id, event_time, temperature, if(humidity BETWEEN 0 AND 100, humidity, NULL) AS observed
        FROM bronze_readings WHERE temperature BETWEEN -40 AND 80 AND (observed IS NULL OR event_time >= '2026-03-09')
    """
    estimates_df = models.humidity_imputation(spark, data_dir)
    assert_matches_sql(estimates_df.drop("estimate"), query, data_dir)
    assert all(0 <= row.estimate <= 100 for row in estimates_df.collect())


def test_humidity_estimates_use_training_rows_only(spark):
    test_rows = [
        make_reading("a", timestamp_at(9 * MINUTES_PER_DAY), 22.0, 99.0),
        make_reading("a", timestamp_at(9 * MINUTES_PER_DAY), 80.0),
        make_reading("new", timestamp_at(9 * MINUTES_PER_DAY), 20.0),
    ]
    estimates_df = humidity.estimate_humidity(
        make_dataframe(
            spark, generate_room_readings("a", 3) + test_rows, READING_SCHEMA
        ),
        timestamp_at(5 * MINUTES_PER_DAY),
    )
    assert [row.estimate for row in sorted(estimates_df.collect())] == pytest.approx(
        [46, 0, 50], abs=0.5
    )
    untrained_df = humidity.estimate_humidity(
        make_dataframe(spark, test_rows, READING_SCHEMA),
        timestamp_at(5 * MINUTES_PER_DAY),
    )
    assert {row.estimate for row in untrained_df.collect()} == {50.0}


def test_streaming_scores_account_for_hour_of_day_and_correlated_measure(
    spark, tmp_path, table, run
):
    history = generate_room_readings("a", 7) + [
        make_reading("a", timestamp_at(hour * 60 + 1), 70.0, 5.0) for hour in (3, 40)
    ]
    model_table = Table(str(tmp_path / "model"))
    log = ArchivedLog(str(tmp_path / "log"))
    model_table.overwrite(
        anomaly.fit_sensor_parameters(make_dataframe(spark, history, READING_SCHEMA))
    )
    cases = [
        (make_wide_payload("a", 360, 24.0, humidity=42.0), False, True),
        (make_wide_payload("a", 360, None, humidity=42.0), False, True),
        (make_wide_payload("a", 360, "NaN", humidity=None), False, True),
        (make_wide_payload("a", 1080, 24.0, humidity=42.0), True, True),
        (make_wide_payload("a", 360, 24.0, humidity=55.0), True, True),
        (make_wide_payload("a", 360, "Infinity"), True, True),
        (make_wide_payload("new", 360, 18.0), False, False),
        (make_wide_payload("new", 360, -127.0), True, False),
    ]
    append_segment(
        tmp_path / "log",
        [make_message(offset, payload) for offset, (payload, *_) in enumerate(cases)],
    )
    score_log(spark, log, model_table, table, run).awaitTermination()
    delete_last_commit(run.checkpoint)
    score_log(spark, log, model_table, table, run).awaitTermination()
    scored_rows = table.read(spark).orderBy("msg_offset").collect()
    assert [(row.unusual, row.known) for row in scored_rows] == [
        case[1:] for case in cases
    ]
    assert scored_rows[2].score is None


def test_drift_is_distinguished_from_weather_and_transient_anomalies(spark):
    def weather_offset(day: float) -> float:
        return 3.0 * (day >= 4)

    faults = {
        "jumps": lambda day: -2.5 * (day >= 7),
        "creeps": lambda day: 0.5 * max(day - 5, 0),
        "one-hot-day": lambda day: 8.0 * (6 <= day < 7),
        "hot-hours": lambda day: 12.0 * (day >= 8 and day % 1 < 0.15),
    }
    rows = [make_reading("jumps", BASE_TIME.replace(year=1970), 60.0)]
    for sensor_id, fault in (
        faults | {f"sound-{i}": lambda day: 0.0 for i in range(8)}
    ).items():
        rows += generate_room_readings(
            sensor_id, 12, change=lambda day: weather_offset(day) + fault(day)
        )
    for swing in (-6.0, 0.0, 10.0):
        rows += [
            row
            for i in range(6)
            for row in generate_room_readings(f"sheltered-{swing}-{i}", 12, swing)
        ]
    report = drift.drift_report(make_dataframe(spark, rows, READING_SCHEMA)).collect()
    drift_by_sensor = {row.sensor_id: row for row in report if row.drifting}
    assert [(row.kind, row.began_on) for row in report if not row.drifting] == [
        ("steady", None)
    ] * 28
    assert {sensor_id: row.kind for sensor_id, row in drift_by_sensor.items()} == {
        "jumps": "jump",
        "creeps": "creep",
    }
    assert drift_by_sensor["jumps"].began_on == timestamp_at(7 * MINUTES_PER_DAY).date()
    assert abs(
        drift_by_sensor["creeps"].began_on - timestamp_at(5 * MINUTES_PER_DAY).date()
    ) <= timedelta(days=1)
    assert [
        drift_by_sensor["jumps"].shift,
        drift_by_sensor["creeps"].shift,
    ] == pytest.approx([-2.5, 3.25], abs=0.5)


@pytest.mark.parametrize("group_size", [1, 2, 3, 4])
def test_jump_is_distinguished_from_shared_weather_in_small_groups(spark, group_size):
    rows = generate_room_readings(
        "jumps", 12, change=lambda day: 3.0 * (day >= 4) - 4.0 * (day >= 7)
    )
    for i in range(1, 4 * group_size):
        rows += generate_room_readings(
            f"sound-{i}",
            12,
            (4.0, -6.0, 0.0, 10.0)[i % 4],
            lambda day: 3.0 * (day >= 4),
        )
    report_df = drift.drift_report(make_dataframe(spark, rows, READING_SCHEMA)).where(
        "kind != 'steady'"
    )
    assert_rows_equal(
        report_df.select("sensor_id", "kind", "began_on"),
        [("jumps", "jump", timestamp_at(7 * MINUTES_PER_DAY).date())],
    )


def test_creep_detection_ignores_outlier_timestamps(spark):
    rows = generate_room_readings("creeps", 12, change=lambda day: 0.4 * day)
    rows += [row for i in range(4) for row in generate_room_readings(f"sound-{i}", 12)]
    for sensor_id, error in (("creeps", 0.0), ("sound-0", 8.0), ("sound-1", 0.0)):
        rows += [
            make_reading(sensor_id, BASE_TIME.replace(year=year), 20 + sign * error)
            for year, sign in ((1970, -1), (2036, 1))
        ]
    (drift_row,) = (
        drift.drift_report(make_dataframe(spark, rows, READING_SCHEMA))
        .where("drifting")
        .collect()
    )
    assert (
        drift_row.sensor_id,
        drift_row.kind,
        drift_row.began_on.year,
        drift_row.days,
    ) == ("creeps", "creep", BASE_TIME.year, 12)


def test_drift_report_assesses_every_sensor_or_gives_a_reason(spark, site):
    rows = (
        generate_room_readings("sound", 12)
        + generate_room_readings("other", 12)
        + generate_room_readings("sparse", 12, change=lambda day: 6.0 * (day >= 6))[::8]
    )
    rows += generate_room_readings("brief", 2) + [
        make_reading("broken", timestamp_at(0), -127.0),
        make_reading("alone", timestamp_at(99 * MINUTES_PER_DAY), 20.0),
    ]
    expected = [
        ("sound", "steady", None),
        ("other", "steady", None),
        ("sparse", "jump", None),
        ("brief", "unassessed", "too few days to tell a change from an episode"),
        ("broken", "unassessed", "no plausible temperature"),
        ("alone", "unassessed", "no other sensor on its days"),
    ]
    assert_rows_equal(
        drift.drift_report(make_dataframe(spark, rows, READING_SCHEMA)).select(
            "sensor_id", "kind", "reason"
        ),
        expected,
    )
    sensor_ids_query = "SELECT DISTINCT sensor_id FROM bronze_readings"
    assert_matches_sql(
        models.sensor_drift_detection(spark, site).select("sensor_id"),
        sensor_ids_query,
        site,
    )


@pytest.mark.parametrize("training_rows", [1, 23])
def test_anomaly_model_flags_fault_code_with_little_training_data(spark, training_rows):
    parameters = anomaly.fit_sensor_parameters(
        make_dataframe(
            spark, generate_room_readings("a", 1)[:training_rows], READING_SCHEMA
        )
    )
    test_df = make_dataframe(
        spark,
        [
            make_reading("a", timestamp_at(MINUTES_PER_DAY), 999.9),
            make_reading("a", timestamp_at(MINUTES_PER_DAY), 20.0),
        ],
        READING_SCHEMA,
    )
    scored_df = anomaly.AnomalyModel.of(parameters).score(test_df)
    assert_rows_equal(
        scored_df.select("temperature", "unusual", "known"),
        [(999.9, True, True), (20.0, False, True)],
    )
