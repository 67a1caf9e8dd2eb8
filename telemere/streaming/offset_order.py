"""Micro-batches with monotonically increasing offsets per partition, for jobs that track their own progress."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere import folders
from telemere.functions.times import utc_now
from telemere.operators.lookups import LookupTable
from telemere.schemas import LONG, MESSAGE_SCHEMA, TIMESTAMP_NTZ, build_schema
from telemere.sources.log import ArchivedLog, MessageLog, StartOffsets
from telemere.streaming.batches import Batch
from telemere.streaming.runner import Run, for_each_batch
from telemere.streaming.waves import StagedBatchQueue

# Per partition: the max offset so far, plus the current batch's min offset and ingest time if it has messages there.
_OFFSET_PROGRESS_SCHEMA = build_schema(
    msg_partition=LONG, last_offset=LONG, first_offset=LONG, ingest_time=TIMESTAMP_NTZ
)

# percentile_approx accuracy per range: bounds are off by at most 1/N of a range's messages.
_ACCURACY_PER_RANGE = 25


def for_each_ordered_batch(
    spark: SparkSession,
    log: MessageLog,
    run: Run,
    handler: Callable[[Batch, DataFrame], None],
    start_offsets: StartOffsets | None = None,
) -> StreamingQuery:
    """Call `handler` with each batch of messages, with `ingest_time` added, and the `last_offset` of its partitions.

    Kafka delivers in order, but archive files may be in any order. With a batch limit, all new files are therefore
    first staged in the checkpoint as offset ranges, one for each batch the limit would produce. The call then blocks
    until these are processed. If a batch is still out of order, the job fails before writing it.
    """

    def validate_and_handle(batch: Batch) -> None:
        handler(batch, _advance_offsets(batch))

    if not (
        isinstance(log, ArchivedLog) and (log.files_per_batch or log.bytes_per_batch)
    ):
        return for_each_batch(
            log.stream(spark, start_offsets).withColumn("ingest_time", utc_now()),
            run,
            validate_and_handle,
        )
    if run.follow:
        raise ValueError(
            "this job needs offset order, so it can follow an archive only without a batch limit"
        )

    queue = StagedBatchQueue(spark, f"{run.checkpoint}/waves")

    def stage_batch(batch: Batch) -> None:
        queue.stage(
            _assign_offset_ranges(
                start_offsets.apply(batch.rows) if start_offsets else batch.rows, log
            ),
            lot=batch.id,
        )

    messages = replace(log, files_per_batch=None, bytes_per_batch=None).stream(spark)
    messages_with_metadata = messages.select(
        "*", "_metadata.file_path", "_metadata.file_size"
    )
    for_each_batch(
        messages_with_metadata, Run(f"{run.checkpoint}/staging"), stage_batch
    ).awaitTermination()
    return queue.feed(
        queue.stream(MESSAGE_SCHEMA).withColumn("ingest_time", utc_now()),
        run,
        validate_and_handle,
    )


def _assign_offset_ranges(messages: DataFrame, log: ArchivedLog) -> DataFrame:
    """Add each message's range index as `wave`, splitting every partition evenly without shuffling the messages."""
    num_ranges = _count_offset_ranges(messages, log)
    if num_ranges == 1:
        # A single range needs no bounds. Drop messages with a null partition, as the multi-range path does.
        return messages.filter(F.col("msg_partition").isNotNull()).select(
            *MESSAGE_SCHEMA.names, F.lit(0).alias("wave")
        )
    percentiles = [range_index / num_ranges for range_index in range(1, num_ranges + 1)]
    upper_bounds = F.percentile_approx(
        "msg_offset", percentiles, _ACCURACY_PER_RANGE * num_ranges
    )
    bounds = messages.groupBy("msg_partition").agg(
        F.slice(upper_bounds, 1, num_ranges - 1).alias("bounds")
    )
    range_index = F.size(F.filter("bounds", lambda bound: bound < F.col("msg_offset")))
    return (
        LookupTable.of(bounds, ["msg_partition"])
        .join_to(messages)
        .select(*MESSAGE_SCHEMA.names, range_index.alias("wave"))
    )


def _count_offset_ranges(messages: DataFrame, log: ArchivedLog) -> int:
    """Return how many batches the messages' files need under the batch limit. Scans only if the archive exceeds it."""
    if _fits_one_batch(messages.sparkSession, log):
        return 1
    num_files, total_bytes = (
        messages.select("file_path", "file_size")
        .distinct()
        .agg(F.count("*"), F.sum("file_size"))
        .first()
    )
    batches_needed = (
        num_files / log.files_per_batch
        if log.files_per_batch
        else (total_bytes or 0) / log.bytes_per_batch
    )
    return max(min(math.ceil(batches_needed), num_files), 1)


def _fits_one_batch(spark: SparkSession, log: ArchivedLog) -> bool:
    """Return whether the whole archive, including already processed files, is within the batch limit."""
    if log.files_per_batch:
        return len(log.read(spark).inputFiles()) <= log.files_per_batch
    return (
        sum(
            folders.size(spark, path)
            for path in folders.list_glob_matches(spark, log.path)
        )
        <= log.bytes_per_batch
    )


def _advance_offsets(batch: Batch) -> DataFrame:
    previous_offsets = batch.carried_over("offsets", _OFFSET_PROGRESS_SCHEMA)
    batch_ranges = batch.rows.groupBy("msg_partition", "ingest_time").agg(
        F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("highest")
    )
    error_message = F.format_string(
        "partition %d is out of order: offset %d came after %d",
        "msg_partition",
        "first_offset",
        "last_offset",
    )
    last_offset = F.when(
        F.col("first_offset") <= F.col("last_offset"), F.raise_error(error_message)
    ).otherwise(F.greatest("highest", "last_offset"))
    offsets = batch_ranges.join(
        previous_offsets.select("msg_partition", "last_offset"), "msg_partition", "full"
    )
    stored_offsets = batch.carry_over(
        "offsets",
        offsets.withColumn("last_offset", last_offset).select(
            *_OFFSET_PROGRESS_SCHEMA.names
        ),
    )
    return stored_offsets.filter(F.col("first_offset").isNotNull())
