"""Audits of landing files, run on a table with one row per line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemere.functions.evaluation import evaluated_once
from telemere.functions.payloads import parse_line_records
from telemere.functions.times import landing_time, parse_event_time
from telemere.operators.lookups import LookupTable
from telemere.operators.sequences import frame_before_current_row, counter_chunk
from telemere.reuse import truncate_lineage
from telemere.schemas import STRING, build_schema

_REQUIRED_FIELDS_SCHEMA = build_schema(sensor_id=STRING, event_time=STRING)
_CONTENT_KEY = ["fingerprint", "line_count"]


def file_yields(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed file's landing time, its total, blank and dropped line counts, and its reading count."""
    record_times = F.transform(
        parse_line_records(F.col("line_text"), _REQUIRED_FIELDS_SCHEMA),
        lambda record: F.when(
            record["sensor_id"].isNotNull(), parse_event_time(record["event_time"])
        ),
    )
    is_blank = (F.btrim("line_text", F.lit(" \t")) == "").alias("blank")
    parsed_df = lines.select(
        "file_name",
        is_blank,
        evaluated_once(F.array_compact(record_times)).alias("times"),
    )
    metrics = {
        "line_count": F.count("*"),
        "blank_lines": F.count_if("blank"),
        "dropped_lines": F.count_if(~F.col("blank") & F.get("times", 0).isNull()),
        "readings": F.sum(F.array_size("times")),
    }
    file_stats_df = parsed_df.groupBy("file_name").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.min(F.array_min("times")).alias("first_event"),
        F.max(F.array_max("times")).alias("last_event"),
    )
    listing_df = files.select(
        "file_name", landing_time(F.col("file_name")).alias("landed_at")
    )
    return listing_df.join(file_stats_df, "file_name", "left").fillna(0, list(metrics))


def _renumber_lines(lines: DataFrame) -> DataFrame:
    """Renumber each file's lines consecutively from 1. Large files are chunked to spread the work across tasks."""
    chunked_df = lines.withColumn("chunk", counter_chunk("line_no"))
    prior_count = F.sum("count").over(
        frame_before_current_row(Window.partitionBy("file_name").orderBy("chunk"))
    )
    offsets_df = (
        chunked_df.groupBy("file_name", "chunk")
        .count()
        .withColumn("start", F.coalesce(prior_count, F.lit(0)))
    )
    line_no = F.col("start") + F.row_number().over(
        Window.partitionBy("file_name", "chunk").orderBy("line_no")
    )
    return chunked_df.join(offsets_df, ["file_name", "chunk"]).select(
        "file_name", line_no.alias("line_no"), "line_text"
    )


def _xor_line_hashes(lines: DataFrame) -> DataFrame:
    """XOR each file's line hashes in two 60-bit halves. XORing the last line's hash again gives `before_last_line`."""
    hashed_df = lines.withColumn(
        "hash", evaluated_once(F.sha2(F.concat_ws(" ", "line_no", "line_text"), 256))
    )
    hash_halves = {
        f"half_{start}": F.conv(F.substring("hash", start, 15), 16, 10).cast("long")
        for start in (1, 16)
    }

    def build_fingerprint(agg_func: Callable[[str], Column]) -> Column:
        return F.format_string("%015x%015x", *map(agg_func, hash_halves))

    return (
        hashed_df.withColumns(hash_halves)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            build_fingerprint(F.bit_xor).alias("fingerprint"),
            build_fingerprint(
                lambda half: F.bit_xor(half).bitwiseXOR(F.max_by(half, "line_no"))
            ).alias("before_last_line"),
            ((F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))).alias(
                "gapless"
            ),
        )
    )


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Return each file's `line_count` and an order-sensitive 120-bit `fingerprint` of its lines.

    `before_last_line` is the fingerprint without the last line. Each line is hashed with its line number and the
    hashes are XORed map-side, so no lines are shuffled. Only files with line number gaps are renumbered and rehashed.
    """
    fingerprints_df = truncate_lineage(_xor_line_hashes(lines))
    files_with_gaps_df = fingerprints_df.filter(~F.col("gapless")).select("file_name")
    if not files_with_gaps_df.isEmpty():
        renumbered_df = _renumber_lines(
            LookupTable.of(files_with_gaps_df, ["file_name"]).join_to(lines)
        )
        fingerprints_df = fingerprints_df.filter("gapless").unionByName(
            truncate_lineage(_xor_line_hashes(renumbered_df))
        )
    return fingerprints_df.drop("gapless")


def repeated_files(lines: DataFrame) -> DataFrame:
    """Find files with duplicate content. The file whose name sorts first in each group is treated as the original."""
    fingerprints_df = compute_file_fingerprints(lines)
    groups_df = fingerprints_df.groupBy(*_CONTENT_KEY).agg(
        F.min("file_name").alias("original_name"), F.count("*").alias("files")
    )
    return (
        LookupTable.of(groups_df.filter(F.col("files") > 1), _CONTENT_KEY)
        .join_to(fingerprints_df)
        .filter(F.col("file_name") != F.col("original_name"))
        .select("file_name", "original_name", "line_count")
    )


def shortened_files(lines: DataFrame) -> DataFrame:
    """Find truncated files that match another file minus its last line. `complete_name` is the first match by name.

    An interrupted and retried transfer leaves such a pair, which duplicates rows just as an exact copy does.
    """
    fingerprints_df = compute_file_fingerprints(lines)
    prefixes_df = fingerprints_df.groupBy(
        F.col("before_last_line").alias("fingerprint"),
        (F.col("line_count") - 1).alias("line_count"),
    ).agg(F.min("file_name").alias("complete_name"))
    matched_df = prefixes_df.join(
        fingerprints_df.select(*_CONTENT_KEY).distinct(), _CONTENT_KEY
    )
    return (
        LookupTable.of(matched_df, _CONTENT_KEY)
        .join_to(fingerprints_df)
        .select("file_name", "complete_name", "line_count")
    )
