"""Plans that run a streaming query until it has caught up and return the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemere.plans.sql_terms import DEVICE_READINGS_CTE, LOG_READINGS_CTE
from telemere.plans.workspace import Workspace
from telemere.streaming.co2_events import (
    CO2_EVENT_SCHEMA,
    CO2_EVENTS_SPEC,
    keep_co2_events,
)
from telemere.streaming.gold import (
    CO2_METRICS_SCHEMA,
    CO2_GOLD_SPEC,
    HOURLY_METRICS_SCHEMA,
    HOURLY_GOLD_SPEC,
    keep_co2_windows,
    keep_hourly_figures,
)
from telemere.streaming.heat_alerts import (
    HEAT_ALERT_SCHEMA,
    HeatThresholds,
    keep_heat_alerts,
)
from telemere.streaming.lateness import LATE_READING_SCHEMA, keep_late_readings
from telemere.streaming.sessions import SESSION_SCHEMA, keep_sessions
from telemere.streaming.status import start_sensor_status_stream, read_sensor_status


def stream_hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the message log into hourly metrics per sensor, including late-arriving readings."""
    workspace = Workspace(spark, data_dir)
    keep_hourly_figures(
        spark, workspace.data.log(), workspace.target, workspace.run
    ).awaitTermination()
    return HOURLY_GOLD_SPEC.read(spark, workspace.target).select(
        *HOURLY_METRICS_SCHEMA.names
    )


STREAM_HOURLY_GOLD_SQL = f"""
WITH {LOG_READINGS_CTE}
SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
       avg(temperature) FILTER (temperature BETWEEN -40 AND 80) AS avg_temperature,
       max(temperature) FILTER (temperature BETWEEN -40 AND 80) AS max_temperature,
       avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity
FROM log_kept GROUP BY sensor_id, hour_start
"""


def stream_building_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CO2 readings per building over one-hour windows that slide every 15 minutes."""
    workspace = Workspace(spark, data_dir)
    keep_co2_windows(
        workspace.data.device_stream(), workspace.target, workspace.run
    ).awaitTermination()
    return CO2_GOLD_SPEC.read(spark, workspace.target).select(*CO2_METRICS_SCHEMA.names)


STREAM_BUILDING_SLIDING_SQL = f"""
WITH {DEVICE_READINGS_CTE},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM usable WHERE reading_type = 'co2'
)
SELECT building, window_start, count(*) AS readings, avg(reading_value) AS avg_co2, max(reading_value) AS max_co2
FROM windowed GROUP BY building, window_start
"""


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's readings, starting a new session after a gap of more than 90 minutes."""
    workspace = Workspace(spark, data_dir)
    keep_sessions(
        spark, workspace.data.log(), workspace.target, workspace.run
    ).awaitTermination()
    return workspace.result(SESSION_SCHEMA)


STREAM_SENSOR_SESSIONS_SQL = f"""
WITH {LOG_READINGS_CTE},
times AS (
    SELECT sensor_id, event_time, count(*) AS copies,
           event_time > lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) + INTERVAL 90 MINUTE AS opens
    FROM log_kept GROUP BY sensor_id, event_time
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_time) AS nth FROM times)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) AS session_end, sum(copies)::BIGINT AS readings
FROM numbered GROUP BY sensor_id, nth
"""


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest message for each sensor and flag the sensors that have stopped reporting."""
    workspace = Workspace(spark, data_dir)
    start_sensor_status_stream(
        spark, workspace.data.log(), workspace.target, workspace.run
    ).awaitTermination()
    return read_sensor_status(spark, workspace.target)


STREAM_SENSOR_STATUS_SQL = f"""
WITH {LOG_READINGS_CTE}
SELECT sensor_id, msg_timestamp AS last_seen, event_time, temperature, humidity,
       count(*) OVER (PARTITION BY sensor_id) AS readings,
       msg_timestamp < max(msg_timestamp) OVER () - INTERVAL 6 HOUR AS silent
FROM log_kept
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY msg_timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
"""


def stream_heat_alerts(
    spark: SparkSession, data_dir: str, thresholds: HeatThresholds = HeatThresholds()
) -> DataFrame:
    """Return open and closed heat alerts. An alert opens when a sensor overheats and closes once it has cooled."""
    workspace = Workspace(spark, data_dir)
    keep_heat_alerts(
        spark, workspace.data.log(), workspace.target, workspace.run, thresholds
    ).awaitTermination()
    return workspace.result(HEAT_ALERT_SCHEMA)


STREAM_HEAT_ALERTS_SQL = f"""
WITH {LOG_READINGS_CTE},
points AS (
    SELECT sensor_id, event_time, max(temperature) AS highest
    FROM log_kept WHERE temperature BETWEEN -40 AND 80 GROUP BY sensor_id, event_time
),
closing AS (
    SELECT *, min(event_time) FILTER (highest < 28) OVER (PARTITION BY sensor_id ORDER BY event_time DESC) AS closed_at
    FROM points
),
opening AS (
    SELECT *, min(event_time) FILTER (highest >= 30) OVER (PARTITION BY sensor_id, closed_at) AS opened_at
    FROM closing WHERE highest >= 28
)
SELECT sensor_id, opened_at, closed_at, count(*) AS reports, max(highest) AS peak_temperature
FROM opening WHERE event_time >= opened_at GROUP BY sensor_id, opened_at, closed_at
"""


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that arrive more than ten minutes behind their partition's event-time high-water mark."""
    workspace = Workspace(spark, data_dir)
    keep_late_readings(
        spark, workspace.data.log(), workspace.target, workspace.run
    ).awaitTermination()
    return workspace.result(LATE_READING_SCHEMA)


STREAM_LATE_READINGS_SQL = f"""
WITH {LOG_READINGS_CTE}
SELECT msg_partition, msg_offset, sensor_id, event_time,
       max(event_time) FILTER (event_time <= msg_timestamp + INTERVAL 5 MINUTE) OVER earlier AS progress_time,
       date_diff('second', event_time, progress_time) AS behind_s
FROM log_kept
WINDOW earlier AS (PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_s > 600
"""


def stream_co2_with_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich high CO2 readings with the average temperature on the same floor within 15 minutes before or after."""
    workspace = Workspace(spark, data_dir)
    keep_co2_events(
        workspace.data.device_stream(), workspace.target, workspace.run
    ).awaitTermination()
    return CO2_EVENTS_SPEC.read(spark, workspace.target).select(*CO2_EVENT_SCHEMA.names)


STREAM_CO2_WITH_TEMPERATURE_SQL = f"""
WITH {DEVICE_READINGS_CTE},
high AS (
    SELECT building, floor_no, event_time, max(reading_value) AS co2
    FROM usable WHERE reading_type = 'co2' AND reading_value > 1000 GROUP BY ALL
)
SELECT high.building, high.floor_no, high.event_time, co2, count(t.reading_value) AS matches,
       avg(t.reading_value) AS avg_temperature
FROM high LEFT JOIN (SELECT * FROM usable WHERE reading_type = 'temperature') AS t
  ON t.building = high.building AND t.floor_no = high.floor_no
 AND t.event_time BETWEEN high.event_time - INTERVAL 15 MINUTE AND high.event_time + INTERVAL 15 MINUTE
GROUP BY ALL
"""
