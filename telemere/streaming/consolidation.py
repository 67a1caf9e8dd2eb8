"""Streaming deduplication and upserts of readings, allowing for arbitrarily late duplicates and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.operators.cleaning import (
    clean_records,
    extract_message_readings,
    with_day,
    with_ingest_time,
)
from telemere.operators.positions import SEND_ORDER
from telemere.schemas import (
    DATE,
    DOUBLE,
    POSITION_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from telemere.session import enable_rocksdb_state_store
from telemere.sources.landing import LandingFolder
from telemere.sources.log import MessageLog
from telemere.streaming.revisions import MergeSpec, write_revision
from telemere.streaming.runner import Run, for_each_batch, write_to_transactional_sink
from telemere.tables import Table

CURRENT_READING_SCHEMA = build_schema(
    sensor_id=STRING,
    temperature=DOUBLE,
    humidity=DOUBLE,
    event_time=TIMESTAMP_NTZ,
    day=DATE,
    origin=STRING,
)
_VERSION_SCHEMA = build_schema(POSITION_SCHEMA, msg_timestamp=TIMESTAMP_NTZ)
_READING_KEY = ["sensor_id", "event_time", "day"]
CURRENT_READINGS_SPEC = MergeSpec(
    build_schema(CURRENT_READING_SCHEMA, _VERSION_SCHEMA),
    _READING_KEY,
    lambda df: _get_latest_readings(df, SEND_ORDER),
)


def deduplicate_stream(readings: DataFrame) -> DataFrame:
    """Keep the first occurrence of each reading in a stream. Null equals null, NaN equals NaN, and -0.0 equals 0.0.

    The state store retains every reading, since a watermark would evict some. Each batch looks up only its own keys.
    """
    enable_rocksdb_state_store(readings.sparkSession)
    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    normalized_cols = {name: F.col(name) + 0.0 for name in ("temperature", "humidity")}
    return readings.withColumns(normalized_cols).dropDuplicates(
        ["event_time", "sensor_id", *normalized_cols]
    )


def merge_sources(
    spark: SparkSession,
    landing: LandingFolder,
    log: MessageLog,
    target: Table,
    run: Run,
) -> StreamingQuery:
    """Union the readings from landing files and the message log, deduplicate them and append them to `target`."""
    readings = clean_records(landing.stream(spark)).unionByName(
        extract_message_readings(log.stream(spark))
    )
    return write_to_transactional_sink(
        with_ingest_time(deduplicate_stream(readings)), target, run
    )


def _get_latest_readings(readings: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest row by `order_cols` per sensor and event time. Each task shuffles only its top row per key."""
    window = Window.partitionBy(*_READING_KEY).orderBy(*map(F.desc, order_cols))
    return (
        readings.withColumn("_place", F.row_number().over(window))
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def seed_current_readings(bronze: DataFrame, silver: Table) -> None:
    """Seed a new table with the last ingested Bronze row per sensor and event time. Any message supersedes these."""
    if silver.exists(bronze.sparkSession):
        raise FileExistsError(silver.path)
    latest_df = _get_latest_readings(
        with_day(bronze), ["ingest_time", "temperature", "humidity"]
    ).withColumn("origin", F.lit("bronze"))
    null_version_cols = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in _VERSION_SCHEMA
    ]
    write_revision(
        silver,
        latest_df.select(*CURRENT_READING_SCHEMA.names, *null_version_cols),
        revision=0,
    )


def upsert_current_readings(
    spark: SparkSession, log: MessageLog, silver: Table, run: Run
) -> StreamingQuery:
    """Upsert the most recently sent reading per sensor and event time. Read the table with `CURRENT_READINGS_SPEC`.

    Each row stores its message's timestamp and position, so a late-arriving older message cannot undo a correction.
    """
    readings = extract_message_readings(log.stream(spark), SEND_ORDER).withColumn(
        "origin", F.lit("log")
    )
    merge_spec = CURRENT_READINGS_SPEC
    return for_each_batch(
        readings,
        run,
        lambda batch: batch.upsert(silver, merge_spec.fold(batch.rows), merge_spec),
    )
