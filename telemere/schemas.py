"""Explicit schemas for inputs and stored tables. Schemas are never inferred from the data.

All timestamps are UTC values without a time zone, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw JSON records from the devices: both measurements in one record (wide) or one typed value per record (long).
WIDE_RECORD_SCHEMA = build_schema(
    sensor_id=STRING, temperature=DOUBLE, humidity=DOUBLE, event_time=STRING
)
LONG_RECORD_SCHEMA = build_schema(
    timestamp=STRING,
    device_id=STRING,
    building=STRING,
    floor=INT,
    type=STRING,
    value=DOUBLE,
    unit=STRING,
)
MIXED_RECORD_SCHEMA = build_schema(WIDE_RECORD_SCHEMA, LONG_RECORD_SCHEMA)

# Newer sensors also report health fields: battery level and firmware version.
HEALTH_RECORD_SCHEMA = build_schema(WIDE_RECORD_SCHEMA, battery=DOUBLE, fw=STRING)
HEALTH_SCHEMA = build_schema(battery=DOUBLE, firmware=STRING)

# Bronze and Silver rows, without and with the partition and offset of the source message.
READING_SCHEMA = build_schema(
    sensor_id=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    event_time=TIMESTAMP_NTZ,
    ingest_time=TIMESTAMP_NTZ,
    day=DATE,
)
POSITION_SCHEMA = build_schema(msg_partition=LONG, msg_offset=LONG)
POSITIONED_READING_SCHEMA = build_schema(POSITION_SCHEMA, READING_SCHEMA)

MESSAGE_SCHEMA = build_schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    msg_partition=LONG,
    msg_offset=LONG,
    msg_timestamp=TIMESTAMP_NTZ,
    msg_timestamp_type=INT,
)
OFFSET_COMMIT_SCHEMA = build_schema(
    consumer=STRING,
    topic=STRING,
    msg_partition=LONG,
    batch_id=LONG,
    next_offset=LONG,
    planned_at=TIMESTAMP_NTZ,
    committed_at=TIMESTAMP_NTZ,
)
LANDING_FILE_SCHEMA = build_schema(
    file_name=STRING, modified_at=TIMESTAMP_NTZ, size_bytes=LONG
)
LANDING_LINE_SCHEMA = build_schema(file_name=STRING, line_no=LONG, line_text=STRING)
BRONZE_EXTRACT_SCHEMA = build_schema(
    sensor_id=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    event_time=TIMESTAMP_NTZ,
    ingest_time=TIMESTAMP_NTZ,
    event_day=DATE,
)
DEVICE_READING_SCHEMA = build_schema(
    reading_timestamp=STRING,
    device_id=STRING,
    building=STRING,
    floor_no=INT,
    reading_type=STRING,
    reading_value=DOUBLE,
    unit=STRING,
)
