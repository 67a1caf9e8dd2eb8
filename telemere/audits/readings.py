"""Audits of stored readings: ingestion latency, data quality, duplicates and reconciliation of ingestion paths."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemere.functions.measures import (
    has_plausible_humidity,
    has_plausible_temperature,
    is_missing,
)
from telemere.functions.times import HOUR, SECOND, epoch_micros, floor_time, to_micros
from telemere.operators.differences import diff_row_counts
from telemere.operators.quantiles import exact_percentiles

_READING_KEY = ["sensor_id", "event_time"]
_MEASURE_COLUMNS = ["temperature", "humidity"]


def ingest_delays(
    readings: DataFrame, late_after: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Summarize the latency from event time to ingest time per ingest hour, with exact percentiles."""
    delay = F.col("delay")
    delays_df = readings.select(
        floor_time(F.col("ingest_time"), HOUR).alias("ingest_hour"),
        (epoch_micros(F.col("ingest_time")) - epoch_micros(F.col("event_time"))).alias(
            "delay"
        ),
    )
    totals_df = delays_df.groupBy("ingest_hour").agg(
        F.count("*").alias("readings"),
        F.count_if(delay < 0).alias("ahead"),
        F.count_if(delay > to_micros(late_after)).alias("late"),
        F.max(delay).alias("max"),
    )
    percentiles = {"p50": 50, "p95": 95, "p99": 99}
    seconds_cols = [
        (F.col(name) / to_micros(SECOND)).alias(f"{name}_seconds")
        for name in (*percentiles, "max")
    ]
    stats_df = totals_df.join(
        exact_percentiles(delays_df, ["ingest_hour"], "delay", percentiles),
        "ingest_hour",
    )
    return stats_df.select("ingest_hour", "readings", "ahead", "late", *seconds_cols)


def quality_counts(
    readings: DataFrame,
    future_after: timedelta = timedelta(minutes=10),
    stale_after: timedelta = timedelta(days=7),
) -> DataFrame:
    """Count the rows that fail each data quality check per ingest day. A row can fail several checks."""
    sensor_id = F.col("sensor_id")
    event_time = F.col("event_time")
    ingest_time = F.col("ingest_time")
    missing_temperature = is_missing(F.col("temperature"))
    missing_humidity = is_missing(F.col("humidity"))
    failures = {
        "untidy_id": (sensor_id == "")
        | sensor_id.startswith(" ")
        | sensor_id.endswith(" "),
        "no_temperature": missing_temperature,
        "no_humidity": missing_humidity,
        "bad_temperature": ~missing_temperature & ~has_plausible_temperature(),
        "bad_humidity": ~missing_humidity & ~has_plausible_humidity(),
        "future_time": event_time > ingest_time + F.lit(future_after),
        "stale_time": event_time < ingest_time - F.lit(stale_after),
    }
    return readings.groupBy(ingest_time.cast("date").alias("ingest_day")).agg(
        F.count("*").alias("readings"),
        *[F.count_if(condition).alias(name) for name, condition in failures.items()],
    )


def repeated_moments(readings: DataFrame) -> DataFrame:
    """Find duplicate (sensor, event time) keys. One variant means exact duplicates; more mean conflicting values."""
    variants_df = readings.groupBy(*_READING_KEY, *_MEASURE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("ingest_time").alias("first"),
        F.max("ingest_time").alias("last"),
    )
    key_stats_df = variants_df.groupBy(*_READING_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("variants"),
        F.min("first").alias("first_ingest"),
        F.max("last").alias("last_ingest"),
    )
    return key_stats_df.filter(F.col("copies") > 1)


def reconcile_sources(files_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Count, per sensor and day, the timestamps found in only one source and those where the sources agree or differ.

    The sources agree on a timestamp if they have the same set of (temperature, humidity) pairs for it. Three
    aggregations are used instead of a join, so duplicate keys cannot cause a many-to-many fan-out.
    """
    in_files = F.col("on_files")
    in_log = F.col("on_log")
    tagged_df = files_df.withColumn("on_files", F.lit(True)).unionByName(
        log_df.withColumn("on_files", F.lit(False))
    )
    variants_df = tagged_df.groupBy(*_READING_KEY, *_MEASURE_COLUMNS).agg(
        F.bool_or(in_files).alias("on_files"), F.bool_or(~in_files).alias("on_log")
    )
    key_status_df = variants_df.groupBy(*_READING_KEY).agg(
        F.bool_or(in_files).alias("on_files"),
        F.bool_or(in_log).alias("on_log"),
        F.bool_and(in_files & in_log).alias("agrees"),
    )
    return key_status_df.groupBy(
        "sensor_id", F.col("event_time").cast("date").alias("day")
    ).agg(
        F.count_if(~in_log).alias("only_files"),
        F.count_if(~in_files).alias("only_log"),
        F.count_if("agrees").alias("agreeing"),
        F.count_if(in_files & in_log & ~F.col("agrees")).alias("differing"),
    )


def reconcile_backfill(streamed_df: DataFrame, backfilled_df: DataFrame) -> DataFrame:
    """Count, per day, the distinct readings across both loads and the rows in only one load, including duplicates."""
    count_diff = F.col("surplus")
    diff_df = diff_row_counts(
        streamed_df.drop("ingest_time"), backfilled_df.drop("ingest_time")
    )
    return diff_df.groupBy("day").agg(
        F.count("*").alias("distinct_readings"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("only_streamed"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_backfilled"),
    )


def count_ingest_times_per_batch(readings: DataFrame) -> DataFrame:
    """Count each batch's rows, rows with an ingest time, distinct ingest times and times shared with other batches."""
    counts_df = readings.groupBy("batch_no", "ingest_time").agg(
        F.count("*").alias("readings")
    )
    has_ingest_time = F.col("ingest_time").isNotNull()
    return (
        counts_df.withColumn(
            "batches", F.count("*").over(Window.partitionBy("ingest_time"))
        )
        .groupBy("batch_no")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum(F.when(has_ingest_time, F.col("readings")).otherwise(0)).alias(
                "stamped"
            ),
            F.count("ingest_time").alias("stamps"),
            F.count_if(has_ingest_time & (F.col("batches") > 1)).alias("shared_stamps"),
        )
    )
