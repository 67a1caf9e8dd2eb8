"""DuckDB SQL expressions and CTEs that implement the cleaning rules for the plans' reference queries."""

from __future__ import annotations

_NON_FINITE_IN_MESSAGES = ("NaN", "Infinity", "-Infinity")
_NON_FINITE_IN_FILES = (*_NON_FINITE_IN_MESSAGES, "+Infinity", "+INF", "-INF")


def strict_timestamp_sql(expr: str, regex: str, time_format: str) -> str:
    """Return SQL that parses `expr` as a timestamp if it fully matches `regex`, and yields null otherwise."""
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') THEN try_strptime({expr}, '{time_format}') END"


def event_time(expr: str) -> str:
    return strict_timestamp_sql(
        expr, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"
    )


def utc_timestamp_sql(expr: str) -> str:
    return strict_timestamp_sql(
        expr, r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", "%Y-%m-%dT%H:%M:%SZ"
    )


def text_field_sql(field_name: str) -> str:
    return f"json_extract_string(doc, '$.{field_name}')"


def number_field_sql(
    field_name: str, non_finite_literals: tuple[str, ...] = _NON_FINITE_IN_FILES
) -> str:
    """Return SQL that extracts a double from the JSON column `doc`, accepting numbers and non-finite literals."""
    return f"""CASE WHEN json_type(doc, '$.{field_name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    OR {text_field_sql(field_name)} IN {non_finite_literals}
               THEN TRY_CAST({text_field_sql(field_name)} AS DOUBLE) END"""


def decode_utf8_sql(blob_expr: str) -> str:
    """Return SQL that decodes a blob as UTF-8, replacing invalid bytes with U+FFFD.

    DuckDB replaces invalid bytes with `?`, so literal question marks are escaped first and restored afterwards.
    """
    decoded_expr = (
        rf"decode(replace({blob_expr}::VARCHAR, '?', '\x01\x02')::BLOB, 'replace')"
    )
    return f"replace(replace({decoded_expr}, '?', chr(65533)), chr(1) || chr(2), '?')"


READING_COLUMNS = "sensor_id, temperature, humidity, event_time, day"
POSITIONED_COLUMNS = f"msg_partition, msg_offset, {READING_COLUMNS}"
LANDED_AT_SQL = (
    r"epoch_ms(TRY_CAST(regexp_extract(file_name, '__(\d{13})\.', 1) AS BIGINT))"
)


def _wide_fields_sql(non_finite_literals: tuple[str, ...]) -> str:
    return f"""{text_field_sql("sensor_id")} AS sensor_id, {number_field_sql("temperature", non_finite_literals)} AS temperature,
    {number_field_sql("humidity", non_finite_literals)} AS humidity, {text_field_sql("event_time")} AS event_time"""


def _cleaning_ctes(prefix: str, source_table: str) -> str:
    """Return the CTEs `<prefix>_typed`, which parses the event time, and `<prefix>_kept`, which drops invalid rows."""
    return f"""
{prefix}_typed AS (
    SELECT *, event_time::DATE AS day FROM (SELECT * REPLACE ({event_time("event_time")} AS event_time) FROM {source_table})
),
{prefix}_kept AS (SELECT * FROM {prefix}_typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL)"""


RAW_READINGS_CTE = _cleaning_ctes("raw", "raw_readings")

LOG_READINGS_CTE = f"""
log_documents AS (
    SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS doc
    FROM (SELECT *, TRY_CAST(try(decode(msg_value)) AS JSON) AS parsed FROM sensor_log WHERE topic = 'iot_sensor')
),
log_records AS (
    SELECT msg_partition, msg_offset, msg_timestamp, msg_value, doc, {_wide_fields_sql(_NON_FINITE_IN_MESSAGES)}
    FROM log_documents
),
{_cleaning_ctes("log", "log_records")},
log_outcomes AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN sensor_id IS NULL THEN 'missing_sensor_id'
                   WHEN event_time IS NULL THEN 'bad_event_time' ELSE 'ok' END AS reason
    FROM log_typed
)"""

FILE_READINGS_CTE = f"""
file_lists AS (
    SELECT file_name, line_no,
           CASE json_type(parsed) WHEN 'OBJECT' THEN [parsed] WHEN 'ARRAY' THEN json_extract(parsed, '$[*]') END AS docs
    FROM (SELECT *, TRY_CAST(line_text AS JSON) AS parsed FROM landing_lines WHERE trim(line_text, ' ' || chr(9)) <> '')
),
file_documents AS (
    SELECT file_name, line_no,
           unnest(CASE WHEN len(list_filter(docs, lambda d: coalesce(json_type(d), '') <> 'OBJECT')) = 0
                       THEN docs ELSE [NULL::JSON] END) AS doc
    FROM file_lists
),
file_records AS (SELECT file_name, line_no, doc, {_wide_fields_sql(_NON_FINITE_IN_FILES)} FROM file_documents),
{_cleaning_ctes("file", "file_records")}"""

HAS_EXPECTED_UNIT_SQL = """coalesce(unit = CASE reading_type WHEN 'temperature' THEN '°C' WHEN 'humidity' THEN '%'
    WHEN 'co2' THEN 'ppm' WHEN 'energy_consumption' THEN 'kWh' END, false)"""
HAS_VALID_VALUE_SQL = (
    "coalesce(isfinite(reading_value) AND reading_value NOT IN (-999, 65535), false)"
)

DEVICE_READINGS_CTE = f"""
timed AS (SELECT *, {utc_timestamp_sql("reading_timestamp")} AS event_time FROM device_readings),
placed AS (SELECT * FROM timed WHERE event_time IS NOT NULL AND building IS NOT NULL AND floor_no IS NOT NULL),
usable AS (SELECT * FROM placed WHERE {HAS_EXPECTED_UNIT_SQL} AND {HAS_VALID_VALUE_SQL})"""

PLAUSIBLE_READINGS_CTE = """
plausible AS (SELECT * FROM bronze_readings WHERE isfinite(temperature) AND temperature BETWEEN -40 AND 80)"""
