"""Ingest landing files into the Bronze table, and stream that table to downstream tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.operators.cleaning import (
    clean_mixed_records,
    clean_records,
    with_ingest_time,
)
from telemere.schemas import (
    LONG,
    MIXED_RECORD_SCHEMA,
    READING_SCHEMA,
    STRING,
    build_schema,
)
from telemere.sources.landing import LandingFolder
from telemere.streaming.runner import (
    Run,
    append_stream,
    for_each_batch,
    write_to_transactional_sink,
)
from telemere.tables import Table

MIXED_READING_SCHEMA = build_schema(READING_SCHEMA, layout=STRING)
TRACED_READING_SCHEMA = build_schema(READING_SCHEMA, source_file=STRING, batch_no=LONG)


def load_bronze(
    spark: SparkSession,
    landing: LandingFolder,
    bronze: Table,
    run: Run,
    lineage: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Append the readings of every new file to Bronze, in a single stage without a shuffle.

    Files are tracked by name, so the same content under a different name is loaded again. `lineage` adds columns
    that record each row's origin, such as `source_file_name()` or the run number.
    """
    records = landing.stream(spark).withColumns(dict(lineage or {}))
    return append_stream(with_ingest_time(clean_records(records)), bronze, run)


def load_mixed_bronze(
    spark: SparkSession, landing: LandingFolder, bronze: Table, run: Run
) -> StreamingQuery:
    """Like `load_bronze`, but also keeps long-format records from building devices, which have no `sensor_id`."""
    return append_stream(
        with_ingest_time(
            clean_mixed_records(landing.stream(spark, MIXED_RECORD_SCHEMA))
        ),
        bronze,
        run,
    )


def follow_bronze(
    spark: SparkSession,
    bronze: Table,
    downstream: Table,
    run: Run,
    lineage: Mapping[str, Column] | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream each row appended to Bronze to a downstream table, unchanged and exactly once."""
    return write_to_transactional_sink(
        bronze.stream(spark, READING_SCHEMA, files_per_batch).withColumns(
            dict(lineage or {})
        ),
        downstream,
        run,
    )


def follow_bronze_traced(
    spark: SparkSession,
    bronze: Table,
    downstream: Table,
    run: Run,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Like `follow_bronze`, but adds the `source_file` and `batch_no` lineage columns to each row.

    A backlog is processed in separately committed batches of whole files, so a restart replays at most one batch.
    """
    readings = bronze.stream(spark, READING_SCHEMA, files_per_batch).withColumn(
        "source_file", F.col("_metadata.file_path")
    )
    return for_each_batch(
        readings, run, lambda batch: batch.append_numbered(downstream, batch.rows)
    )
