"""Plans that summarise building device readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemere.analytics import buildings
from telemere.operators.devices import standardise_readings
from telemere.plans.sql_terms import DEVICE_READINGS_CTE, HAS_VALID_VALUE_SQL
from telemere.plans.workspace import Workspace
from telemere.sources.data_folder import DataFolder


def building_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each reading type per day by floor, by building and across all buildings."""
    return buildings.daily_rollup(DataFolder(spark, data_dir).device_readings())


BUILDING_ROLLUP_SQL = f"""
WITH {DEVICE_READINGS_CTE}
SELECT event_time::DATE AS day, reading_type,
       CASE grouping(building, floor_no) WHEN 0 THEN 'floor' WHEN 1 THEN 'building' ELSE 'all' END AS scope,
       building, floor_no, count(*) AS readings,
       min(reading_value) AS min_value, avg(reading_value) AS avg_value, max(reading_value) AS max_value
FROM usable GROUP BY day, reading_type, ROLLUP (building, floor_no)
"""


def floor_hourly_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Gold table with temperature, humidity, CO2 and energy columns for each floor and hour."""
    workspace = Workspace(spark, data_dir)
    buildings.write_floor_conditions(workspace.data.device_readings(), workspace.target)
    return workspace.result(buildings.FLOOR_CONDITIONS_SCHEMA)


FLOOR_HOURLY_CONDITIONS_SQL = f"""
WITH {DEVICE_READINGS_CTE}
SELECT building, floor_no, date_trunc('hour', event_time) AS hour_start,
       avg(reading_value) FILTER (reading_type = 'temperature') AS avg_temperature,
       avg(reading_value) FILTER (reading_type = 'humidity') AS avg_humidity,
       max(reading_value) FILTER (reading_type = 'co2') AS max_co2,
       sum(reading_value) FILTER (reading_type = 'energy_consumption') AS energy_kwh,
       count(DISTINCT device_id) AS devices
FROM (SELECT DISTINCT * FROM usable) GROUP BY building, floor_no, hour_start
"""


def temperature_with_last_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each temperature to the latest humidity measured on the same floor within the preceding hour."""
    return buildings.temperatures_with_humidity(
        DataFolder(spark, data_dir).device_readings()
    )


TEMPERATURE_WITH_LAST_HUMIDITY_SQL = f"""
WITH {DEVICE_READINGS_CTE},
humidities AS (
    SELECT building, floor_no, event_time, event_time AS seen_at, max(reading_value) AS seen
    FROM usable WHERE reading_type = 'humidity' GROUP BY ALL
),
paired AS (
    SELECT *, seen_at >= event_time - INTERVAL 60 MINUTE AS fresh
    FROM (SELECT * FROM usable WHERE reading_type = 'temperature')
    ASOF LEFT JOIN humidities USING (building, floor_no, event_time)
)
SELECT device_id, building, floor_no, event_time, reading_value AS temperature,
       if(fresh, seen, NULL) AS humidity, if(fresh, seen_at, NULL) AS humidity_time
FROM paired
"""


def device_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's location history as validity intervals (SCD Type 2)."""
    return buildings.device_stays(DataFolder(spark, data_dir).device_readings())


DEVICE_LOCATION_HISTORY_SQL = f"""
WITH {DEVICE_READINGS_CTE},
places AS (
    SELECT device_id, event_time, building, floor_no FROM placed WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, event_time ORDER BY building, floor_no) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY device_id, building, floor_no ORDER BY event_time) AS stay
    FROM places
)
SELECT device_id, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY device_id ORDER BY min(event_time)) AS valid_to,
       building, floor_no, count(*) AS reports
FROM numbered GROUP BY device_id, building, floor_no, stay
"""


def device_readings_standardised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all device readings with known alternative units converted and reading types normalised."""
    return standardise_readings(DataFolder(spark, data_dir).device_readings())


DEVICE_READINGS_STANDARDISED_SQL = f"""
SELECT reading_timestamp, device_id, building, floor_no,
       CASE WHEN reading_type IS NOT NULL THEN lower(trim(reading_type, ' '))
            WHEN unit IN ('°C', '°F') THEN 'temperature' WHEN unit = '%' THEN 'humidity' WHEN unit = 'ppm' THEN 'co2'
            WHEN unit IN ('kWh', 'Wh') THEN 'energy_consumption' END AS reading_type,
       CASE WHEN {HAS_VALID_VALUE_SQL} AND unit = '°F' THEN (reading_value - 32) * 5 / 9
            WHEN {HAS_VALID_VALUE_SQL} AND unit = 'Wh' THEN reading_value / 1000 ELSE reading_value END AS reading_value,
       CASE unit WHEN '°F' THEN '°C' WHEN 'Wh' THEN 'kWh' ELSE unit END AS unit
FROM device_readings
"""
