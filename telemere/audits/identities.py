"""Checks that each sensor uses a single id and writes to a single partition, as all per-sensor jobs assume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.operators.lookups import LookupTable
from telemere.reuse import truncate_lineage


def id_variants(readings: DataFrame) -> DataFrame:
    """Find sensor ids that differ from their canonical id (`usual_id`) only in case, padding or Unicode form.

    The most frequent variant is canonical, with ties going to the smallest id. The result can be used as an id mapping.
    """
    id_counts_df = truncate_lineage(
        readings.groupBy("sensor_id").agg(F.count("*").alias("readings"))
    )
    normalized_df = id_counts_df.withColumn(
        "loose_id", F.collate(F.btrim("sensor_id", F.lit(" \t")), "UNICODE_CI")
    )
    canonical_df = normalized_df.groupBy("loose_id").agg(
        F.min(F.struct(-F.col("readings"), "sensor_id"))["sensor_id"].alias("usual_id"),
        F.max("readings").alias("usual_readings"),
        F.count("*").alias("spellings"),
    )
    return (
        LookupTable.of(canonical_df.filter(F.col("spellings") > 1), ["loose_id"])
        .join_to(normalized_df)
        .filter(F.col("sensor_id") != F.col("usual_id"))
        .select("sensor_id", "readings", "usual_id", "usual_readings")
    )


def scattered_keys(messages: DataFrame) -> DataFrame:
    """Find message keys written to multiple partitions of a topic, which breaks per-key ordering.

    `home_partition` is the partition with the most messages for the key, or the lowest-numbered one on ties.
    `stray_messages` counts the key's messages in all other partitions.
    """
    counts_df = (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy("topic", "msg_key", "msg_partition")
        .count()
    )
    key_stats_df = counts_df.groupBy("topic", "msg_key").agg(
        F.count("*").alias("partitions"),
        F.sum("count").alias("messages"),
        F.min(F.struct(-F.col("count"), "msg_partition"))["msg_partition"].alias(
            "home_partition"
        ),
        (F.sum("count") - F.max("count")).alias("stray_messages"),
    )
    return key_stats_df.filter(F.col("partitions") > 1)
