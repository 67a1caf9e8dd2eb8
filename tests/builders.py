"""Helpers for building small test inputs. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from telemere import Table, schemas

# DST starts on this day in the test session's time zone: clocks jump from 02:00 to 03:00.
BASE_TIME = datetime(2026, 3, 8)

TABLE_SCHEMAS = {
    "sensor_log": schemas.MESSAGE_SCHEMA,
    "offset_commits": schemas.OFFSET_COMMIT_SCHEMA,
    "landing_files": schemas.LANDING_FILE_SCHEMA,
    "landing_lines": schemas.LANDING_LINE_SCHEMA,
    "bronze_readings": schemas.BRONZE_EXTRACT_SCHEMA,
    "raw_readings": schemas.WIDE_RECORD_SCHEMA,
    "device_readings": schemas.DEVICE_READING_SCHEMA,
}


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, parsed_schema), parsed_schema)


def make_reading(
    sensor_id: str,
    event_time: datetime,
    temperature: float | None,
    humidity: float | None = 50.0,
) -> tuple:
    """Build a Bronze row ingested one minute after its event time."""
    return (
        sensor_id,
        temperature,
        humidity,
        event_time,
        event_time + timedelta(minutes=1),
        event_time.date(),
    )


def make_wide_payload(
    sensor_id: object = "s1",
    minutes: float = 0,
    temperature: object = 20.0,
    **fields: object,
) -> str:
    record = {
        "sensor_id": sensor_id,
        "temperature": temperature,
        "humidity": 50.0,
        "event_time": str(timestamp_at(minutes)),
    }
    return json.dumps(record | fields)


def make_message(
    offset: int,
    value: str | bytes | None,
    partition: int = 0,
    sent: datetime = datetime(2026, 4, 1),
    key: bytes | None = None,
    topic: str = "iot_sensor",
) -> tuple:
    return (
        key,
        value.encode() if isinstance(value, str) else value,
        topic,
        partition,
        offset,
        sent,
        0,
    )


def append_segment(
    folder: Path,
    rows: pa.Table | Iterable[Sequence],
    schema: StructType = schemas.MESSAGE_SCHEMA,
) -> None:
    """Add a Parquet file with a modification time that makes a stream read it after the existing files."""
    folder.mkdir(exist_ok=True)
    segment_index = len(list(folder.iterdir()))
    path = folder / f"segment-{segment_index}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(rows, schema), path
    )
    os.utime(path, (1_000 + segment_index,) * 2)


def write_landing_file(folder: Path, name: str, *lines: str) -> Path:
    folder.mkdir(exist_ok=True)
    path = folder / name
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every table of a dataset as Parquet. Tables that are not provided are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def delete_last_commit(checkpoint_dir: Path | str) -> None:
    """Delete the latest commit file to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("part-*"))
