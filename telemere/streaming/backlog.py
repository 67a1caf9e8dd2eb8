"""Backfill from an archived landing folder in batches of whole files, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere import folders
from telemere.functions.times import utc_now
from telemere.operators.cleaning import extract_line_readings
from telemere.operators.lookups import LookupTable
from telemere.operators.ordering import write_sorted
from telemere.schemas import LONG, READING_SCHEMA, STRING, TIMESTAMP_NTZ, build_schema
from telemere.streaming.batches import Batch
from telemere.streaming.runner import Run
from telemere.streaming.waves import StagedBatchQueue
from telemere.tables import Table

BACKLOG_READING_SCHEMA = build_schema(READING_SCHEMA, batch_no=LONG)

# Each staged row is either a file listing entry (with `modified_at` set) or one line of a file.
_STAGED_LINE_SCHEMA = build_schema(
    file_name=STRING, modified_at=TIMESTAMP_NTZ, line_text=STRING
)
_BATCH_STATS_SCHEMA = build_schema(
    batch_no=LONG, files=LONG, oldest_file=TIMESTAMP_NTZ, newest_file=TIMESTAMP_NTZ
)


def load_backlog(
    files: DataFrame, lines: DataFrame, bronze: Table, run: Run, files_per_batch: int
) -> None:
    """Stream the listed files into Bronze, `files_per_batch` at a time, ordered by `modified_at` and then name.

    Empty files count toward the batch size, and lines of unlisted files are ignored. Readings are tagged with their
    `batch_no`. Lines are staged in the checkpoint without a shuffle, so a large file stays distributed across tasks
    and a restarted job resumes where it stopped.
    """
    spark = files.sparkSession
    batch_queue = StagedBatchQueue(spark, f"{run.checkpoint}/waves")
    if not batch_queue.have_begun():
        batch_queue.stage(_assign_batches(files, lines, files_per_batch))

    def load_batch(batch: Batch) -> None:
        readings = extract_line_readings(batch.rows, ["ingest_time"]).withColumn(
            "batch_no", F.lit(batch.id).cast("long")
        )
        batch.append(bronze, readings.select(*BACKLOG_READING_SCHEMA.names))
        stats_df = batch.rows.agg(
            F.count("modified_at").alias("files"),
            F.min("modified_at").alias("oldest_file"),
            F.max("modified_at").alias("newest_file"),
        )
        Table(f"{_batch_stats_table(run).path}/batch_no={batch.id}").overwrite(stats_df)

    batch_queue.feed(
        batch_queue.stream(_STAGED_LINE_SCHEMA).withColumn("ingest_time", utc_now()),
        run,
        load_batch,
    )


def build_backlog_report(spark: SparkSession, bronze: Table, run: Run) -> DataFrame:
    """Return the file statistics and Bronze reading count for each processed batch."""
    counts_df = (
        bronze.read(spark, BACKLOG_READING_SCHEMA)
        .groupBy("batch_no")
        .agg(F.count("*").alias("readings"))
    )
    report_df = (
        _batch_stats_table(run)
        .read(spark, _BATCH_STATS_SCHEMA)
        .join(counts_df, "batch_no", "left")
        .fillna({"readings": 0})
    )
    return report_df.select(
        "batch_no", "files", "readings", "oldest_file", "newest_file"
    )


def _batch_stats_table(run: Run) -> Table:
    return Table(f"{run.checkpoint}/tables/taken")


def _assign_batches(
    files: DataFrame, lines: DataFrame, files_per_batch: int
) -> DataFrame:
    with folders.scratch_folder(files.sparkSession, "queue") as temp_dir:
        sorted_files = write_sorted(
            files.select("modified_at", "file_name"),
            ["modified_at", "file_name"],
            f"{temp_dir}/files",
        )
        batch_index = F.floor((F.col("row_no") - 1) / files_per_batch)
        file_lookup = LookupTable.of(
            sorted_files.withColumn("wave", batch_index).drop("row_no"), ["file_name"]
        )
    batched_lines = file_lookup.join_to(lines.select("file_name", "line_text")).drop(
        "modified_at"
    )
    return file_lookup.rows.unionByName(batched_lines, allowMissingColumns=True)
