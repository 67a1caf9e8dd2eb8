"""Helpers for starting streaming queries and selecting their sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from telemere import folders
from telemere.streaming.batches import Batch
from telemere.tables import DELTA, Table, get_partition_columns


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger configuration for a streaming query.

    Attributes:
        checkpoint: checkpoint directory, which must be unique to the job. A restart resumes from it.
        follow: keep running until stopped. Otherwise the job processes the available data and terminates.
        interval: processing-time trigger interval, used when `follow` is set.
        after_write: called with the batch ID after the batch is written and before it is committed, for example to
            notify another system. If it raises, the job stops, and a restart calls it for that batch again.
    """

    checkpoint: str
    follow: bool = False
    interval: str = "0 seconds"
    after_write: Callable[[int], object] | None = None

    def has_progress(self, spark: SparkSession) -> bool:
        """Return whether a batch was ever started from this checkpoint, meaning the next start is a restart."""
        return folders.has_glob_match(spark, f"{self.checkpoint}/offsets/[0-9]*")

    def committed_batches(self, spark: SparkSession) -> int:
        commits = folders.list_glob_matches(spark, f"{self.checkpoint}/commits/[0-9]*")
        return 1 + max((int(path.rpartition("/")[2]) for path in commits), default=-1)

    def start(self, writer: DataStreamWriter, mode: str = "append") -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval} if self.follow else {"availableNow": True}
        )
        return (
            writer.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def for_each_batch(
    stream: DataFrame, run: Run, handler: Callable[[Batch], None], mode: str = "append"
) -> StreamingQuery:
    """Start a streaming query in the given output mode that passes each micro-batch to `handler`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(Batch(batch_df, batch_id, run.checkpoint))
        if run.after_write:
            run.after_write(batch_id)

    return run.start(stream.writeStream.foreachBatch(process_batch), mode)


def _has_history_without_sink_log(spark: SparkSession, table: Table, run: Run) -> bool:
    """Return whether the table or checkpoint has history that would be missing from the file sink's metadata log."""
    return (
        table.format != DELTA
        and not table.has_sink_log(spark)
        and (table.exists(spark) or run.has_progress(spark))
    )


def write_to_transactional_sink(
    stream: DataFrame, table: Table, run: Run
) -> StreamingQuery:
    """Append a stream to a dedicated table using the format's transactional sink.

    Spark's file sink silently loses rows unless the table and the checkpoint were created together.
    """
    spark = stream.sparkSession
    if run.after_write:
        raise ValueError("this job commits inside its sink and cannot call after_write")
    if _has_history_without_sink_log(spark, table, run):
        raise ValueError(
            f"{table.path} did not begin with this stream, so its sink would hide rows from readers"
        )
    if (
        table.has_sink_log(spark)
        and table.exists(spark)
        and not run.has_progress(spark)
    ):
        raise ValueError(
            f"{table.path} was filled from another checkpoint, so its sink would skip the new batches"
        )
    writer = stream.writeStream.format(table.format).options(
        path=table.path, mergeSchema=True
    )
    return run.start(writer.partitionBy(*get_partition_columns(stream)))


def append_stream(stream: DataFrame, table: Table, run: Run) -> StreamingQuery:
    """Append rows with a fresh `ingest_time` to a new table, the stream's own table, or a backfilled or compacted one."""
    if (
        table.editable
        or run.after_write
        or _has_history_without_sink_log(stream.sparkSession, table, run)
    ):
        return for_each_batch(
            stream, run, lambda batch: batch.append(table, batch.rows)
        )
    return write_to_transactional_sink(stream, table, run)


def await_all(queries: Sequence[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait for all queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        while not all([query.awaitTermination(poll_seconds) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
