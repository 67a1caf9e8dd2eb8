"""Score how anomalous a reading is for its sensor and time of day.

Temperature is modelled as a level plus a daily harmonic, and humidity as a linear function of temperature, each with
Gaussian noise. The score is the Mahalanobis distance under that joint model: about 1 for a typical reading.
It also detects in-range values that are anomalous for the hour, and inconsistent temperature/humidity pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.functions.evaluation import evaluated_once
from telemere.functions.measures import (
    has_plausible_temperature,
    is_missing,
    plausible_humidity,
    plausible_temperature,
)
from telemere.functions.times import DAY, seconds_between
from telemere.models.humidity import humidity_slope, clamp_humidity
from telemere.models.shrinkage import shrink_estimate, shrinkage_weight
from telemere.operators.lookups import LookupTable

ANOMALY_THRESHOLD = 4.0

# Number of readings at which the per-sensor and fleet-wide fits have equal weight.
_SHRINKAGE_MIDPOINT_ROWS = 12

# Noise floors, in degrees and percent, so that a stuck sensor does not make every other value look anomalous.
_MIN_TEMPERATURE_NOISE = 0.2
_MIN_HUMIDITY_NOISE = 0.5

# Regularizes the harmonic coefficients of sensors observed at only a few times of day.
_HARMONIC_RIDGE_PENALTY = 0.005


def _daily_harmonics() -> tuple[Column, Column]:
    event_time = F.col("event_time")
    angle = seconds_between(
        event_time.cast("date").cast("timestamp_ntz"), event_time
    ) * (math.tau / DAY.total_seconds())
    return F.sin(angle), F.cos(angle)


def _floored_stddev(variance: Column, min_stddev: float) -> Column:
    return F.when(variance < min_stddev**2, min_stddev).otherwise(F.sqrt(variance))


def _fit_least_squares(training_df: DataFrame) -> DataFrame:
    """Fit closed-form least squares per sensor, using moments that Spark combines map-side."""
    sine, cosine = F.col("sine"), F.col("cosine")
    temperature = F.col("temperature")
    humidity = F.col("humidity")
    ss = F.var_pop(sine) + _HARMONIC_RIDGE_PENALTY
    cc = F.var_pop(cosine) + _HARMONIC_RIDGE_PENALTY
    sc = F.covar_pop(sine, cosine)
    st = F.covar_pop(sine, temperature)
    ct = F.covar_pop(cosine, temperature)
    sine_coef = (st * cc - ct * sc) / (ss * cc - sc * sc)
    cosine_coef = (ct * ss - st * sc) / (ss * cc - sc * sc)
    slope = humidity_slope(temperature, humidity)
    parameters = {
        "training_rows": F.count("*"),
        "humidity_rows": F.count(humidity),
        "level": F.avg(temperature)
        - sine_coef * F.avg(sine)
        - cosine_coef * F.avg(cosine),
        "by_sine": sine_coef,
        "by_cosine": cosine_coef,
        "temperature_noise": _floored_stddev(
            F.var_pop(temperature) - sine_coef * st - cosine_coef * ct,
            _MIN_TEMPERATURE_NOISE,
        ),
        "intercept": F.avg(humidity) - slope * F.regr_avgx(humidity, temperature),
        "slope": slope,
        "humidity_noise": _floored_stddev(
            F.var_pop(humidity) - slope * F.covar_pop(temperature, humidity),
            _MIN_HUMIDITY_NOISE,
        ),
    }
    return (
        training_df.withColumns(dict(zip(("sine", "cosine"), _daily_harmonics())))
        .groupBy("sensor_id")
        .agg(*[value.alias(name) for name, value in parameters.items()])
    )


@dataclass(frozen=True)
class AnomalyModel:
    """Per-sensor parameters, plus a broader fleet-wide prior toward which sensors with little history are shrunk."""

    sensors: LookupTable
    fleet: dict[str, float | None]

    @classmethod
    def of(cls, parameters: DataFrame) -> AnomalyModel:
        """Build a model from the output of `fit_sensor_parameters`. Fleet noise includes between-sensor variance."""

        def pooled_mean_and_stddev(
            sensor_mean: Column, sensor_variance: Column, count_col: str
        ) -> list[Column]:
            weight = shrinkage_weight(F.col(count_col), _SHRINKAGE_MIDPOINT_ROWS)
            mean, mean_square = (
                F.try_divide(F.sum(weight * term), F.sum(weight))
                for term in (sensor_mean, sensor_mean**2)
            )
            return [
                mean,
                F.sqrt(
                    mean_square
                    - mean**2
                    + F.try_divide(F.sum(weight * sensor_variance), F.sum(weight))
                ),
            ]

        sensors = LookupTable.of(parameters, ["sensor_id"])
        temperature_variance = (
            F.col("temperature_noise") ** 2
            + (F.col("by_sine") ** 2 + F.col("by_cosine") ** 2) / 2
        )
        humidity_variance = (
            F.col("humidity_noise") ** 2 + F.col("slope") ** 2 * temperature_variance
        )
        fleet_stats = sensors.rows.agg(
            *pooled_mean_and_stddev(
                F.col("level"), temperature_variance, "training_rows"
            ),
            *pooled_mean_and_stddev(
                F.col("intercept") + F.col("slope") * F.col("level"),
                humidity_variance,
                "humidity_rows",
            ),
        ).first()
        fleet_params = dict(
            zip(
                ("level", "temperature_noise", "intercept", "humidity_noise"),
                fleet_stats,
            )
        )
        return cls(
            sensors, {"by_sine": 0.0, "by_cosine": 0.0, "slope": 0.0, **fleet_params}
        )

    def _parameters(self) -> dict[str, Column]:
        """Shrink each sensor parameter toward its fleet value. Unknown sensors fall back to the fleet value."""
        params_by_count_col = {
            "training_rows": ("level", "by_sine", "by_cosine", "temperature_noise"),
            "humidity_rows": ("intercept", "slope", "humidity_noise"),
        }
        return {
            name: shrink_estimate(
                F.col(name),
                F.lit(self.fleet[name]).cast("double"),
                shrinkage_weight(F.col(count_col), _SHRINKAGE_MIDPOINT_ROWS),
            )
            for count_col, names in params_by_count_col.items()
            for name in names
        }

    def score(self, readings: DataFrame) -> DataFrame:
        """Add the expected measurements, the anomaly `score`, and the `unusual` (reading) and `known` (sensor) flags.

        A missing measurement does not contribute to the score, which is null if both are missing. Without a plausible
        temperature, humidity is scored at the expected temperature, using the combined noise of both.
        """
        sine, cosine = _daily_harmonics()
        expected_temperature = (
            F.col("level") + F.col("by_sine") * sine + F.col("by_cosine") * cosine
        )
        imputed_temperature = F.coalesce(
            plausible_temperature(), F.col("expected_temperature")
        )
        imputation_noise = F.when(has_plausible_temperature(), 0.0).otherwise(
            F.col("slope") * F.col("temperature_noise")
        )

        def abs_z_score(name: str, noise: Column) -> Column:
            return F.when(
                ~is_missing(F.col(name)),
                F.abs(F.col(name) - F.col(f"expected_{name}")) / noise,
            )

        temperature_z = abs_z_score("temperature", F.col("temperature_noise"))
        humidity_z = abs_z_score(
            "humidity", F.hypot(F.col("humidity_noise"), imputation_noise)
        )
        distance = F.coalesce(
            F.hypot(temperature_z, humidity_z), temperature_z, humidity_z
        )
        return (
            self.sensors.join_to(readings, "left")
            .withColumns(self._parameters())
            .withColumn("expected_temperature", expected_temperature)
            .withColumn(
                "expected_humidity",
                clamp_humidity(
                    F.col("intercept") + F.col("slope") * imputed_temperature
                ),
            )
            .withColumn("score", evaluated_once(distance))
            .select(
                *readings.columns,
                "expected_temperature",
                "expected_humidity",
                "score",
                F.coalesce(F.col("score") > ANOMALY_THRESHOLD, F.lit(False)).alias(
                    "unusual"
                ),
                F.col("training_rows").isNotNull().alias("known"),
            )
        )


def fit_sensor_parameters(history: DataFrame) -> DataFrame:
    """Fit one row of parameters per sensor on plausible readings, excluding outliers flagged by an initial fit."""
    training_df = history.filter(has_plausible_temperature()).select(
        "sensor_id", "event_time", "temperature", plausible_humidity().alias("humidity")
    )
    return _fit_least_squares(
        AnomalyModel.of(_fit_least_squares(training_df))
        .score(training_df)
        .filter(~F.col("unusual"))
    )
