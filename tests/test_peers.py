"""Test weather peer detection against a brute-force comparison of all sensor pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from telemere.models.peers import weather_peers
from telemere.schemas import READING_SCHEMA
from telemere.sources.data_folder import DataFolder
from tests.builders import timestamp_at, make_dataframe, make_reading


def compute_all_candidate_pairs(readings: pd.DataFrame) -> pd.DataFrame:
    valid_readings = readings[readings.temperature.between(-40, 80)]
    hourly_means = (
        valid_readings.groupby([valid_readings.event_time.dt.floor("h"), "sensor_id"])
        .temperature.mean()
        .unstack()
    )
    deviations = (
        hourly_means - hourly_means.groupby(hourly_means.index.hour).transform("median")
    ).clip(-2, 2)
    correlations = deviations.corr(min_periods=48).to_numpy()
    series = deviations.to_numpy().T
    sensor_ids = deviations.columns
    pairs = []
    for i, j in zip(*np.nonzero(correlations >= 0.7)):
        overlap = series[[i, j]][:, ~np.isnan(series[i] + series[j])]
        if i != j and np.ptp(overlap, axis=1).min() > 0.001:
            pairs.append(
                (sensor_ids[i], sensor_ids[j], overlap.shape[1], correlations[i, j])
            )
    columns = ["sensor_id", "peer_id", "shared_hours", "correlation"]
    return pd.DataFrame(pairs, columns=columns).set_index(columns[:2])


def recall(readings: DataFrame, **kwargs: int) -> float:
    """Assert that all reported pairs and their metrics are correct, then return the fraction of true peers reported."""
    candidates = compute_all_candidate_pairs(readings.toArrow().to_pandas())
    reported_peers = (
        weather_peers(readings, **kwargs)
        .toArrow()
        .to_pandas()
        .set_index(["sensor_id", "peer_id"])
    )
    assert (
        reported_peers.index.is_unique
        and reported_peers.groupby("sensor_id").size().max() <= 5
    )
    assert reported_peers.to_numpy() == pytest.approx(
        candidates.loc[reported_peers.index].to_numpy(), abs=1e-9
    )
    true_peers = candidates.sort_values("correlation").groupby("sensor_id").tail(5)
    return true_peers.index.isin(reported_peers.index).mean()


def generate_fleet_readings(sites: int, sensors: int) -> list[tuple]:
    """Generate a week of hourly readings. A third of the sensors share one site, and a quarter report for under three days."""
    rng = np.random.default_rng(1)
    weather = [
        np.convolve(rng.normal(0, 0.4, 173), np.ones(6), "valid") for _ in range(sites)
    ]
    rows = []
    for sensor in range(sensors):
        site = 0 if sensor % 3 == 0 else rng.integers(1, sites)
        temperatures = 20 + weather[site] + rng.normal(0, rng.uniform(0.1, 0.3), 168)
        hours = (
            range(start_hour := int(rng.integers(100)), start_hour + 64)
            if sensor % 4 == 0
            else range(168)
        )
        rows += [
            make_reading(f"s{sensor}", timestamp_at(60 * hour), temperatures[hour])
            for hour in hours
        ]
    return rows


def test_full_recall_on_bronze_readings(spark, site):
    assert recall(DataFolder(spark, site).bronze()) == 1


def test_high_recall_when_fleet_spans_many_blocks(spark):
    assert (
        recall(
            make_dataframe(
                spark, generate_fleet_readings(sites=80, sensors=900), READING_SCHEMA
            ),
            block_sensors=64,
        )
        >= 0.9
    )


def test_full_recall_when_one_site_spans_hundreds_of_blocks(spark):
    assert (
        recall(
            make_dataframe(
                spark, generate_fleet_readings(sites=2, sensors=600), READING_SCHEMA
            ),
            block_sensors=2,
        )
        == 1
    )


def test_peers_require_minimum_shared_hours_and_value_range(spark):
    signal = np.random.default_rng(0).random(48)
    series_by_sensor = {
        "a": signal,
        "b": signal * 0.0015,
        "flat": signal * 0,
        "faint": signal * 0.001,
        "brief": signal[:47],
    }
    rows = [
        make_reading(sensor_id, timestamp_at(60 * hour), 20 + value)
        for sensor_id, series in series_by_sensor.items()
        for hour, value in enumerate(series)
    ]
    peers_df = weather_peers(make_dataframe(spark, rows, READING_SCHEMA)).select(
        "sensor_id", "peer_id", "shared_hours"
    )
    assert sorted(map(tuple, peers_df.collect())) == [("a", "b", 48), ("b", "a", 48)]
