"""Per-partition offsets in the message log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.functions.times import timestamp_literal

TOPIC_PARTITION = ["topic", "msg_partition"]

# Sort key that orders messages from earliest to latest.
SEND_ORDER = ["msg_timestamp", "msg_partition", "msg_offset"]


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer's end offsets from its latest committed batch, even if an earlier batch had higher ones."""
    return (
        commits.filter(F.col("committed_at").isNotNull())
        .groupBy("consumer", *TOPIC_PARTITION)
        .agg(F.max_by("next_offset", "batch_id").alias("committed_offset"))
    )


def offsets_for_time(messages: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the earliest offset at or after `timestamp`, if any, for each partition of a single topic."""
    return (
        messages.filter(F.col("msg_timestamp") >= timestamp_literal(timestamp))
        .groupBy("msg_partition")
        .agg(F.min("msg_offset").alias("msg_offset"))
    )
