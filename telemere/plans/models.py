"""Plans that fit models on Bronze data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from telemere.models.anomaly import fit_sensor_parameters
from telemere.models.baseline import clipped_baselines
from telemere.models.clusters import curve_clusters
from telemere.models.drift import drift_report
from telemere.models.forecast import backtest
from telemere.models.humidity import estimate_humidity
from telemere.models.peers import weather_peers
from telemere.plans.workspace import Workspace
from telemere.sources.data_folder import DataFolder
from telemere.streaming.scoring import SCORED_READING_SCHEMA, score_log

# Train/test cutoff: earlier readings are used for training and later ones are held out.
TRAINING_END = datetime(2026, 3, 9)


def clipped_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's temperature mean and standard deviation after iterative sigma clipping."""
    return clipped_baselines(DataFolder(spark, data_dir).bronze())


CLIPPED_SENSOR_BASELINE_SQL = """
WITH RECURSIVE surviving AS (
    SELECT sensor_id, temperature, 0 AS pass FROM bronze_readings WHERE isfinite(temperature)
    UNION ALL
    SELECT sensor_id, temperature, pass + 1 FROM surviving WHERE pass < 10 WINDOW w AS (PARTITION BY sensor_id)
    QUALIFY abs(temperature - avg(temperature) OVER w) <= 3 * stddev_pop(temperature) OVER w + 0.000001
),
passes AS (
    SELECT sensor_id, pass, count(*) AS size, avg(temperature) AS mean, stddev_pop(temperature) AS deviation
    FROM surviving GROUP BY sensor_id, pass
)
SELECT sensor_id, min(size) AS kept, max(size) - min(size) AS removed, arg_max(mean, pass) AS mean_temperature,
       arg_max(deviation, pass) AS sd_temperature, (count(DISTINCT size) - 1)::INTEGER AS rounds
FROM passes GROUP BY sensor_id
"""


def sensor_profile_clusters(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Group the sensors into at most four clusters by the shape of their daily temperature profile."""
    return curve_clusters(DataFolder(spark, data_dir).bronze(), seed=seed)


def temperature_forecast(
    spark: SparkSession, data_dir: str, test_start: datetime = TRAINING_END
) -> DataFrame:
    """Backtest one-hour-ahead forecasts of each sensor's mean temperature against actuals on held-out days."""
    return backtest(DataFolder(spark, data_dir).bronze(), test_start)


def humidity_imputation(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAINING_END
) -> DataFrame:
    """Impute missing or invalid humidity from temperature, and also predict it for the held-out days."""
    return estimate_humidity(DataFolder(spark, data_dir).bronze(), train_before)


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-sensor anomaly model on Bronze and use it to score readings streamed from the message log."""
    workspace = Workspace(spark, data_dir)
    model_table = workspace.table("model")
    model_table.overwrite(fit_sensor_parameters(workspace.data.bronze()))
    score_log(
        spark, workspace.data.log(), model_table, workspace.target, workspace.run
    ).awaitTermination()
    return workspace.result(SCORED_READING_SCHEMA)


def sensor_drift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual drift or step changes in each sensor relative to its peers, and report the onset day."""
    return drift_report(DataFolder(spark, data_dir).bronze())


def sensor_weather_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five peers per sensor whose temperatures correlate with its own."""
    return weather_peers(DataFolder(spark, data_dir).bronze())
