"""Plans that summarize the sensors in Bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.analytics import cadence, fleet_size, profiles, temperature
from telemere.operators.sampling import sample_per_group
from telemere.plans.sql_terms import PLAUSIBLE_READINGS_CTE
from telemere.plans.workspace import Workspace
from telemere.sources.data_folder import DataFolder


def daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and the min, mean and max temperature and humidity per day and sensor."""
    return profiles.sensor_days(DataFolder(spark, data_dir).bronze())


DAILY_PROFILE_SQL = """
SELECT event_day AS day, sensor_id, count(*) AS readings,
       min(t) AS min_temperature, avg(t) AS avg_temperature, max(t) AS max_temperature,
       min(h) AS min_humidity, avg(h) AS avg_humidity, max(h) AS max_humidity
FROM (
    SELECT *, if(isfinite(temperature), temperature, NULL) AS t, if(isfinite(humidity), humidity, NULL) AS h
    FROM bronze_readings
)
GROUP BY event_day, sensor_id
"""


def hottest_sensors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten sensors with the highest plausible temperature of each day."""
    return profiles.hottest_sensors(DataFolder(spark, data_dir).bronze())


HOTTEST_SENSORS_PER_DAY_SQL = f"""
WITH {PLAUSIBLE_READINGS_CTE},
peaks AS (
    SELECT event_day AS day, sensor_id, max(temperature) AS peak_temperature,
           first(event_time ORDER BY temperature DESC, event_time) AS peak_time
    FROM plausible GROUP BY event_day, sensor_id
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY peak_temperature DESC, sensor_id))::INTEGER AS place,
       sensor_id, peak_temperature, peak_time
FROM peaks QUALIFY place <= 10
"""

_INTERVALS = """
intervals AS (
    SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start,
           event_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_s
    FROM (SELECT DISTINCT sensor_id, event_time FROM bronze_readings) QUALIFY gap_start IS NOT NULL
),
usual AS (
    SELECT sensor_id, list(gap_s ORDER BY gap_s)[(count(*) + 1) // 2] AS usual_interval_s
    FROM intervals GROUP BY sensor_id
)"""


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every sensor with its active period and median reporting interval."""
    return cadence.inventory(DataFolder(spark, data_dir).bronze())


SENSOR_INVENTORY_SQL = f"""
WITH {_INTERVALS}
SELECT sensor_id, count(*) AS readings, min(event_time) AS first_event, max(event_time) AS last_event,
       count(DISTINCT event_day) AS active_days, usual_interval_s
FROM bronze_readings LEFT JOIN usual USING (sensor_id) GROUP BY sensor_id, usual_interval_s
"""


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between readings that are long relative to the sensor's median reporting interval."""
    return cadence.outages(DataFolder(spark, data_dir).bronze())


REPORTING_GAPS_SQL = f"""
WITH {_INTERVALS}
SELECT * FROM intervals JOIN usual USING (sensor_id) WHERE gap_s > greatest(600, 3 * usual_interval_s)
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a sensor reported a constant temperature."""
    return temperature.stuck_periods(DataFolder(spark, data_dir).bronze())


STUCK_SENSORS_SQL = """
WITH points AS (
    SELECT sensor_id, event_time, if(count(DISTINCT temperature) = 1, max(temperature), NULL) AS agreed
    FROM bronze_readings WHERE isfinite(temperature) GROUP BY sensor_id, event_time
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY sensor_id, agreed ORDER BY event_time) AS run
    FROM points
)
SELECT sensor_id, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS reports, agreed AS temperature
FROM numbered WHERE agreed IS NOT NULL GROUP BY sensor_id, agreed, run
HAVING reports >= 6 AND run_end >= run_start + INTERVAL 2 HOUR
"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the readings that deviate sharply from their sensor's trailing six-hour average."""
    return temperature.spikes(DataFolder(spark, data_dir).bronze())


TEMPERATURE_SPIKES_SQL = f"""
WITH {PLAUSIBLE_READINGS_CTE},
assessed AS (
    SELECT *, avg(temperature) OVER w AS baseline, count(*) OVER w AS history_rows FROM plausible
    WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time
                 RANGE BETWEEN INTERVAL 6 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT sensor_id, event_time, temperature, min(baseline) AS baseline, min(history_rows) AS history_rows
FROM assessed WHERE assessed.history_rows >= 3 AND round(abs(temperature - assessed.baseline), 6) > 8 GROUP BY ALL
"""


def resample_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperature to a 15-minute grid, linearly interpolating across short gaps."""
    return temperature.resample(DataFolder(spark, data_dir).bronze())


RESAMPLE_QUARTER_HOUR_SQL = f"""
WITH {PLAUSIBLE_READINGS_CTE},
points AS (SELECT sensor_id, event_time AS t0, avg(temperature) AS v0 FROM plausible GROUP BY ALL),
segments AS (
    SELECT *, lead(t0) OVER w AS t1, lead(v0) OVER w AS v1 FROM points
    WINDOW w AS (PARTITION BY sensor_id ORDER BY t0) QUALIFY t1 <= t0 + INTERVAL 2 HOUR
),
grid AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 15 MINUTE, t0), t1, INTERVAL 15 MINUTE)) AS grid_time FROM segments
)
SELECT sensor_id, t0 AS grid_time, v0 AS temperature, false AS interpolated
FROM points WHERE t0 = time_bucket(INTERVAL 15 MINUTE, t0)
UNION ALL
SELECT sensor_id, grid_time,
       v0 + (v1 - v0) * ((epoch_us(grid_time) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0))), true
FROM grid WHERE grid_time > t0
"""


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active sensors per day and trailing week from stored daily sketches."""
    workspace = Workspace(spark, data_dir)
    workspace.target.overwrite(fleet_size.daily_sketches(workspace.data.bronze()))
    return fleet_size.estimate_active_sensors(
        workspace.result(fleet_size.DAILY_SKETCH_SCHEMA)
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail quantiles of temperature and humidity across all sensors."""
    return profiles.measure_quantiles(DataFolder(spark, data_dir).bronze())


def sample_per_sensor(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, fixed-size random sample of readings from each sensor."""
    value_cols = ["temperature", "humidity", "event_time"]
    readings_df = DataFolder(spark, data_dir).bronze().select("sensor_id", *value_cols)
    sample_df = sample_per_group(readings_df, ["sensor_id"], size, seed)
    return sample_df.select(
        "sensor_id", "draw_no", F.col("group_rows").alias("sensor_rows"), *value_cols
    )
