"""Compact a table's small files into a few files per day partition."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere import folders
from telemere.operators.lookups import deterministic_salt
from telemere.tables import Table

# By default, the target file size is the row count per core, clamped to these limits.
MIN_ROWS_PER_FILE = 500_000
MAX_ROWS_PER_FILE = 10_000_000


class CompactionError(RuntimeError):
    """Raised when the compacted data does not match the source."""


def compute_day_checksums(df: DataFrame) -> dict[str, tuple[int, list[int]]]:
    """Return each day's row count and a sum of row hashes that is order-independent but sensitive to duplicates.

    Hashes are summed in 21-bit parts, which avoids overflow for up to four trillion rows per day.
    """
    column_names = sorted(df.columns)
    hashed_df = df.select(
        "day",
        F.xxhash64(
            *column_names, *[F.col(name).isNull() for name in column_names]
        ).alias("hash"),
    )
    hash_sums = [
        F.sum(F.shiftright("hash", shift).bitwiseAND((1 << 21) - 1))
        for shift in (0, 21, 42)
    ]
    checksums_df = (
        hashed_df.groupBy("day")
        .agg(F.count("*"), F.array(*hash_sums))
        .withColumn("day", F.col("day").cast("string"))
    )
    return {day: (count, checksum) for day, count, checksum in checksums_df.collect()}


def _repartition_by_output_file(
    df: DataFrame, files_by_day: Mapping[str, int]
) -> DataFrame:
    """Repartition into one Spark partition per output file. The broadcast lookup has only one row per calendar day."""
    if not files_by_day:
        return df
    file_counts = list(files_by_day.values())
    *partition_offsets, num_partitions = accumulate(file_counts, initial=0)
    allocation_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_day": pa.array(list(files_by_day), pa.string()),
                "_files": file_counts,
                "_first": partition_offsets,
            }
        )
    )
    joined_df = df.join(
        F.broadcast(allocation_df), F.col("day").eqNullSafe(F.col("_day").cast("date"))
    )
    partition_id = F.col("_first") + deterministic_salt(F.col("_files"), df.columns)
    return (
        joined_df.withColumn("_task", partition_id.cast("int"))
        .repartitionById(num_partitions, "_task")
        .select(*df.columns)
    )


def compact(df: DataFrame, target: Table, rows_per_file: int | None = None) -> None:
    """Write `df` as a new table with `ceil(row_count / rows_per_file)` files per day partition.

    Data is written to a staging directory next to the target, which is renamed to the target only after its
    checksums match the source. The source is never modified.
    """
    spark = df.sparkSession
    if folders.exists(spark, target.path):
        raise FileExistsError(target.path)
    parent_dir, table_name = posixpath.split(target.path.rstrip("/"))
    staging = Table(
        posixpath.join(parent_dir, f"draft-{uuid.uuid4().hex}-{table_name}"),
        target.format,
    )

    source_checksums = compute_day_checksums(df)
    if rows_per_file is None:
        rows_per_core = (
            sum(count for count, _ in source_checksums.values())
            // spark.sparkContext.defaultParallelism
        )
        rows_per_file = min(max(rows_per_core, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE)
    files_by_day = {
        day: math.ceil(count / rows_per_file)
        for day, (count, _) in source_checksums.items()
    }
    _repartition_by_output_file(df, files_by_day).write.partitionBy("day").save(
        staging.path, staging.format, maxRecordsPerFile=0
    )
    if compute_day_checksums(staging.read(spark, df.schema)) != source_checksums:
        raise CompactionError(
            f"{staging.path} differs from its source and was not published"
        )
    folders.rename(spark, staging.path, target.path)


def describe_day_partitions(scan_df: DataFrame) -> DataFrame:
    """Return the row count, sensor count, event-time range and file count per day, given a scan of a stored table."""
    file_stats_df = scan_df.groupBy(
        "day", "sensor_id", F.col("_metadata.file_name").alias("file")
    ).agg(
        F.count("*").alias("readings"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
    )
    return file_stats_df.groupBy("day").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("first").alias("first_event"),
        F.max("last").alias("last_event"),
        F.count_distinct("file").alias("files"),
    )
