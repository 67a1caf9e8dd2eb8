"""Audits of log consumers, based on their committed offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemere.operators.lookups import LookupTable
from telemere.operators.positions import TOPIC_PARTITION, get_committed_offsets
from telemere.operators.sequences import counter_chunk, with_previous_row
from telemere.reuse import truncate_lineage

_CONSUMER_PARTITION_KEY = ["consumer", *TOPIC_PARTITION]


def _build_offset_ranges(messages: DataFrame, committed_df: DataFrame) -> DataFrame:
    """Aggregate the log into offset ranges that never straddle a committed offset.

    A range is a whole chunk of offsets, or a single message if its chunk contains a committed offset. Each range has
    its message count (`messages`), earliest timestamp (`oldest`) and last `offset`.
    """
    chunk_keys = [*TOPIC_PARTITION, "chunk"]
    commit_chunks_df = (
        committed_df.withColumn("chunk", counter_chunk("committed_offset"))
        .groupBy(*chunk_keys)
        .count()
    )
    chunked_df = messages.withColumn("chunk", counter_chunk("msg_offset")).select(
        *chunk_keys, "msg_offset", "msg_timestamp"
    )
    return (
        LookupTable.of(commit_chunks_df, chunk_keys)
        .join_to(chunked_df, "left")
        .groupBy(
            *chunk_keys, F.when(F.col("count") > 0, F.col("msg_offset")).alias("single")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_timestamp").alias("oldest"),
            F.max("msg_offset").alias("offset"),
        )
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each consumer's lag in every partition of the topics it reads.

    Lag is a message count, because subtracting offsets overestimates it when they have gaps. The log is scanned once
    for all consumers, using running totals from the end of each partition back to each committed offset.
    """
    committed_df = get_committed_offsets(commits)
    ranges_df = truncate_lineage(_build_offset_ranges(messages, committed_df))
    assignments_df = (
        commits.select("consumer", "topic")
        .distinct()
        .join(ranges_df.select(*TOPIC_PARTITION).distinct(), "topic")
    )
    consumer_offsets_df = assignments_df.join(
        committed_df, _CONSUMER_PARTITION_KEY, "left"
    )
    partition_window = Window.partitionBy(*TOPIC_PARTITION)
    offset_desc_window = partition_window.orderBy(
        F.coalesce("offset", "committed_offset").desc_nulls_last()
    )
    return (
        ranges_df.unionByName(consumer_offsets_df, allowMissingColumns=True)
        .select(
            *_CONSUMER_PARTITION_KEY,
            "committed_offset",
            (F.max("offset").over(partition_window) + 1).alias("end_offset"),
            F.coalesce(F.sum("messages").over(offset_desc_window), F.lit(0)).alias(
                "pending_messages"
            ),
            F.min("oldest").over(offset_desc_window).alias("oldest_pending"),
        )
        .filter(F.col("consumer").isNotNull())
    )


def summarize_commit_history(commits: DataFrame) -> DataFrame:
    """Count total, uncommitted, idle and rewound batches per consumer and partition.

    `rewound_offsets` is the total rewind distance, which indicates how many messages may have been reprocessed.
    """
    is_committed = F.col("committed_at").isNotNull()
    offsets_df = commits.filter(is_committed).select(
        *_CONSUMER_PARTITION_KEY, "batch_id", "next_offset"
    )
    committed_df = with_previous_row(
        offsets_df, _CONSUMER_PARTITION_KEY, "batch_id", counter_chunk("batch_id")
    )
    offset_delta = F.col("next_offset") - F.col("previous_next_offset")
    return (
        committed_df.unionByName(
            commits.filter(~is_committed).select(*_CONSUMER_PARTITION_KEY),
            allowMissingColumns=True,
        )
        .groupBy(*_CONSUMER_PARTITION_KEY)
        .agg(
            F.count("*").alias("batches"),
            F.count_if(F.col("next_offset").isNull()).alias("uncommitted"),
            F.count_if(offset_delta == 0).alias("idle"),
            F.count_if(offset_delta < 0).alias("rewinds"),
            F.sum(F.greatest(-offset_delta, F.lit(0))).alias("rewound_offsets"),
        )
    )
