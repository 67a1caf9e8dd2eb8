"""Restart the consumers of a topic whose old messages have expired, and report the data loss per consumer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.functions.times import timestamp_literal
from telemere.operators.cleaning import with_day, with_ingest_time
from telemere.operators.lookups import LookupTable
from telemere.operators.positions import get_committed_offsets
from telemere.schemas import (
    DATE,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from telemere.sources.log import MessageLog, StartOffsets
from telemere.streaming.batches import Batch
from telemere.streaming.runner import Run, for_each_batch
from telemere.tables import Table

DELIVERED_MESSAGE_SCHEMA = build_schema(
    MESSAGE_SCHEMA, consumer=STRING, ingest_time=TIMESTAMP_NTZ, day=DATE
)
RESTART_POSITION_SCHEMA = build_schema(
    consumer=STRING,
    msg_partition=LONG,
    first_kept=LONG,
    committed_offset=LONG,
    commit_state=STRING,
    start_offset=LONG,
    lost_messages=LONG,
)

_CONSUMER_PARTITION_KEY = ["consumer", "msg_partition"]


def compute_restart_positions(
    messages: DataFrame, commits: DataFrame, retention_cutoff: datetime
) -> DataFrame:
    """Compute the restart offset and the number of lost messages per consumer and partition of a single topic.

    A partition is retained from its first message sent at or after `retention_cutoff`. `commit_state` classifies the
    committed offset as `kept`, `expired`, `past_end` or `none`. All but `kept` reset to the nearest retained offset.
    """
    offset = F.col("msg_offset")
    committed_offset = F.col("committed_offset")
    first_retained = F.col("first_kept")
    end_offset = F.max(offset) + 1
    first_unexpired = F.min(
        F.when(F.col("msg_timestamp") >= timestamp_literal(retention_cutoff), offset)
    )
    retained_ranges = messages.groupBy("topic", "msg_partition").agg(
        F.coalesce(first_unexpired, end_offset).alias("first_kept"),
        end_offset.alias("end_offset"),
    )
    assignments = LookupTable.of(
        commits.select("consumer", "topic").distinct(), ["topic"]
    ).join_to(retained_ranges)
    commit_state = (
        F.when(committed_offset.isNull(), "none")
        .when(committed_offset < first_retained, "expired")
        .when(committed_offset > F.col("end_offset"), "past_end")
        .otherwise("kept")
    )
    start_offset = F.least(
        F.greatest(committed_offset, first_retained), F.col("end_offset")
    )
    consumer_offsets = assignments.join(
        get_committed_offsets(commits), [*_CONSUMER_PARTITION_KEY, "topic"], "left"
    )
    positions = LookupTable.of(
        consumer_offsets.withColumns(
            {"commit_state": commit_state, "start_offset": start_offset}
        ),
        ["msg_partition"],
    )

    consumer_messages = positions.join_to(
        messages.select("msg_partition", "msg_offset")
    )
    lost_messages = consumer_messages.filter(
        (offset < first_retained)
        & (committed_offset.isNull() | (offset >= committed_offset))
    )
    return _with_message_count(positions.rows, lost_messages, "lost_messages").select(
        *RESTART_POSITION_SCHEMA.names
    )


def restart_consumers(
    spark: SparkSession,
    log: MessageLog,
    commits: DataFrame,
    retention_cutoff: datetime,
    delivered: Table,
    run: Run,
) -> StreamingQuery:
    """Append every retained message to `delivered`, once for each consumer that has not yet consumed it.

    The log is streamed once for all consumers. Their restart positions are fixed on the first run of a checkpoint.
    """
    if not run.has_progress(spark):
        _positions_table(run).overwrite(
            compute_restart_positions(log.read(spark), commits, retention_cutoff)
        )
    positions = (
        _positions_table(run)
        .read(spark, RESTART_POSITION_SCHEMA)
        .select(*_CONSUMER_PARTITION_KEY, "start_offset")
    )
    start_offset_lookup = LookupTable.of(positions, ["msg_partition"])
    min_start_offsets = StartOffsets.from_rows(
        positions.groupBy("msg_partition").min("start_offset"), others=None
    )

    def deliver_batch(batch: Batch) -> None:
        unconsumed = start_offset_lookup.join_to(batch.rows).filter(
            F.col("msg_offset") >= F.col("start_offset")
        )
        batch.append(delivered, unconsumed.select(*DELIVERED_MESSAGE_SCHEMA.names))

    return for_each_batch(
        with_ingest_time(
            with_day(log.stream(spark, min_start_offsets), "msg_timestamp")
        ),
        run,
        deliver_batch,
    )


def build_restart_report(spark: SparkSession, delivered: Table, run: Run) -> DataFrame:
    """Return the start positions of `restart_consumers`, with the count delivered since as `read_messages`."""
    positions = _positions_table(run).read(spark, RESTART_POSITION_SCHEMA)
    report = _with_message_count(
        positions, delivered.read(spark, DELIVERED_MESSAGE_SCHEMA), "read_messages"
    )
    return report.select(*RESTART_POSITION_SCHEMA.names, "read_messages")


def _positions_table(run: Run) -> Table:
    return Table(f"{run.checkpoint}/tables/positions")


def _with_message_count(
    positions: DataFrame, messages: DataFrame, count_column: str
) -> DataFrame:
    counts = messages.groupBy(*_CONSUMER_PARTITION_KEY).agg(
        F.count("*").alias(count_column)
    )
    return positions.join(counts, _CONSUMER_PARTITION_KEY, "left").fillna(
        {count_column: 0}
    )
