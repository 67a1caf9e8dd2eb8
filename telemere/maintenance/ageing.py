"""Bronze retention: roll up old readings into an archive of hourly summaries to limit table growth."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.functions.measures import finite_or_null
from telemere.functions.times import floor_time
from telemere.maintenance.journal import Journal
from telemere.schemas import (
    DATE,
    DOUBLE,
    LONG,
    READING_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from telemere.tables import Table, get_distinct_days, empty_dataframe, build_day_filter

_MEASURES = ("temperature", "humidity")
_HOUR_KEY = ("sensor_id", "hour_start", "day")

# Maps each statistic to its data type and the function that merges partial aggregates for the same hour.
_AGGREGATES = {
    "count": (LONG, F.sum),
    "sum": (DOUBLE, F.sum),
    "min": (DOUBLE, F.min),
    "max": (DOUBLE, F.max),
}

HOURLY_SUMMARY_SCHEMA = build_schema(
    sensor_id=STRING,
    hour_start=TIMESTAMP_NTZ,
    readings=LONG,
    **{
        f"{stat}_{measure}": data_type
        for measure in _MEASURES
        for stat, (data_type, _) in _AGGREGATES.items()
    },
    day=DATE,
)


def archive_old_readings(
    spark: SparkSession, bronze: Table, archive: Table, cutoff: date, journal: Journal
) -> None:
    """Merge readings from days before `cutoff` into the archive's hourly summaries, then delete them from Bronze.

    Late-arriving readings are merged into already archived hours. Newer partitions are neither read nor rewritten.
    Rerunning with the same `journal` never double-counts or loses readings, even if Bronze grew after a failed run.
    """
    bronze.require_batch_writable(spark)
    pending_df = journal.open_rows(HOURLY_SUMMARY_SCHEMA)
    pending_days = get_distinct_days(pending_df)
    expired_df = bronze.read(spark, READING_SCHEMA).filter(
        (F.col("day") < cutoff) | build_day_filter(pending_days)
    )
    affected_days = {*pending_days, *get_distinct_days(expired_df)}
    if not affected_days:
        return
    archived_df = archive.read_days(
        spark, HOURLY_SUMMARY_SCHEMA, affected_days.difference(pending_days)
    )
    partials_df = (
        _to_summary_rows(journal.not_replaced(expired_df))
        .unionByName(archived_df)
        .unionByName(pending_df)
    )

    archive.overwrite_days(
        journal.record(
            partials_df.groupBy(*_HOUR_KEY).agg(*_summary_merge_exprs()),
            replaced=expired_df,
        )
    )
    bronze.replace_days(empty_dataframe(spark, READING_SCHEMA), affected_days)
    journal.close()


def read_hourly_history(
    spark: SparkSession, bronze: Table, archive: Table
) -> DataFrame:
    """Aggregate both tables by sensor and hour: the `readings` count, and the min, avg and max of finite measures.

    `tier` is `archive` if any of the hour's readings were archived, and `bronze` otherwise. Until a run of
    `archive_old_readings` completes, its readings can be in both tables and are then counted twice.
    """
    archived_df = archive.read(spark, HOURLY_SUMMARY_SCHEMA).withColumn(
        "is_archived", F.lit(True)
    )
    recent_df = _to_summary_rows(bronze.read(spark, READING_SCHEMA)).withColumn(
        "is_archived", F.lit(False)
    )
    tier = F.when(F.bool_or("is_archived"), "archive").otherwise("bronze")
    hourly_df = (
        archived_df.unionByName(recent_df)
        .groupBy("sensor_id", "hour_start")
        .agg(tier.alias("tier"), *_summary_merge_exprs())
    )
    stat_columns = []
    for measure in _MEASURES:
        mean = F.try_divide(f"sum_{measure}", f"count_{measure}").alias(
            f"avg_{measure}"
        )
        stat_columns += [f"min_{measure}", mean, f"max_{measure}"]
    return hourly_df.select(
        "sensor_id", "hour_start", "tier", "readings", *stat_columns
    )


def _to_summary_rows(readings_df: DataFrame) -> DataFrame:
    """Convert each reading to a single-row partial aggregate in the hourly summary schema."""
    columns = {
        "hour_start": floor_time(F.col("event_time"), timedelta(hours=1)),
        "readings": F.lit(1).cast("long"),
    }
    for measure in _MEASURES:
        value = finite_or_null(F.col(measure))
        columns |= {f"{stat}_{measure}": value for stat in ("sum", "min", "max")}
        columns[f"count_{measure}"] = value.isNotNull().cast("long")
    return readings_df.withColumns(columns).select(*HOURLY_SUMMARY_SCHEMA.names)


def _summary_merge_exprs() -> list[Column]:
    merge_fns = {
        f"{stat}_{measure}": merge_fn
        for measure in _MEASURES
        for stat, (_, merge_fn) in _AGGREGATES.items()
    }
    return [
        merge_fn(name).alias(name)
        for name, merge_fn in {"readings": F.sum, **merge_fns}.items()
    ]
