"""Repair an existing Bronze table in place."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.audits.identities import id_variants
from telemere.maintenance.journal import Journal
from telemere.operators.lookups import LookupTable
from telemere.schemas import BOOLEAN, READING_SCHEMA, build_schema
from telemere.tables import Table, get_distinct_days, build_day_filter

# How far an event time may be ahead of (skew) or behind (delay) its ingest time.
MAX_CLOCK_SKEW = timedelta(minutes=10)
MAX_DELAY = timedelta(hours=168)

_MEASURES = ("temperature", "humidity")
_DEDUP_KEY = ("sensor_id", *_MEASURES, "event_time", "day")
_FLAGGED_READING_SCHEMA = build_schema(READING_SCHEMA, quarantined=BOOLEAN)


def repair_bronze(
    spark: SparkSession,
    bronze: Table,
    quarantine: Table,
    journal: Journal,
    max_delay: timedelta = MAX_DELAY,
) -> None:
    """Normalize sensor IDs, move rows with invalid event times to `quarantine`, and deduplicate readings.

    Deduplication keeps the earliest ingested row; measurements are never modified. Only affected day partitions are
    rewritten, and the repair is idempotent. An interrupted run is resumed by the next run with the same `journal`.
    A backfill gives old readings a new ingest time, so a backfilled table needs a longer `max_delay`.
    A table with extra columns is rejected, since the rewritten partitions would lose them.
    """
    bronze.require_batch_writable(spark)
    if extra_columns := set(bronze.column_names(spark)).difference(
        READING_SCHEMA.names
    ):
        raise ValueError(
            f"a repair of {bronze.path} would lose its columns {sorted(extra_columns)}"
        )
    bronze_df = bronze.read(spark, READING_SCHEMA)
    pending_df = journal.open_rows(_FLAGGED_READING_SCHEMA)
    readings = journal.not_replaced(bronze_df).unionByName(
        _filter_by_quarantine_flag(pending_df, quarantined=False)
    )
    id_lookup = LookupTable.of(
        id_variants(readings).select("sensor_id", "usual_id"), ["sensor_id"]
    )

    pending_days = set(get_distinct_days(pending_df))
    has_invalid_time = _has_impossible_date(max_delay)
    days = pending_days | _find_days_to_repair(readings, id_lookup, has_invalid_time)
    if not days:
        return
    normalized_df = id_lookup.join_to(readings.filter(build_day_filter(days)), "left")
    normalized_df = normalized_df.withColumn(
        "sensor_id", F.coalesce("usual_id", "sensor_id")
    ).select(*READING_SCHEMA.names)
    quarantined_df = (
        normalized_df.filter(has_invalid_time)
        .unionByName(_filter_by_quarantine_flag(pending_df, quarantined=True))
        .unionByName(quarantine.read_days(spark, READING_SCHEMA, days - pending_days))
    )
    valid_df = _deduplicate_readings(
        normalized_df.filter(~has_invalid_time)
    ).withColumn("quarantined", F.lit(False))
    flagged_df = valid_df.unionByName(
        quarantined_df.withColumn("quarantined", F.lit(True))
    )

    journaled_df = journal.record(
        flagged_df, replaced=bronze_df.filter(build_day_filter(days))
    )
    quarantine.overwrite_days(
        _filter_by_quarantine_flag(journaled_df, quarantined=True)
    )
    bronze.replace_days(
        _filter_by_quarantine_flag(journaled_df, quarantined=False), days
    )
    journal.close()


def _has_impossible_date(max_delay: timedelta) -> Column:
    ingest_time = F.col("ingest_time")
    return (
        F.col("event_time")
        .between(ingest_time - F.lit(max_delay), ingest_time + F.lit(MAX_CLOCK_SKEW))
        .eqNullSafe(False)
    )


def _find_days_to_repair(
    readings: DataFrame, id_lookup: LookupTable, has_invalid_time: Column
) -> set[str]:
    """Return the days with non-canonical IDs, invalid event times or duplicates.

    The duplicate check requires a shuffle, so it only runs on days that pass the other checks.
    """
    is_invalid = F.col("usual_id").isNotNull() | has_invalid_time
    invalid_days = get_distinct_days(
        id_lookup.join_to(readings, "left").filter(is_invalid)
    )
    duplicates_df = (
        readings.filter(~build_day_filter(invalid_days))
        .groupBy(*_DEDUP_KEY)
        .count()
        .filter(F.col("count") > 1)
    )
    return {*invalid_days, *get_distinct_days(duplicates_df)}


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, keeping the earliest ingest time.

    Measurements come from the rows rather than the grouping key, where Spark normalizes -0.0 to 0.0.
    """
    measure_aggs = [F.min(name).alias(f"stored_{name}") for name in _MEASURES]
    deduplicated_df = readings.groupBy(*_DEDUP_KEY).agg(
        F.min("ingest_time").alias("ingest_time"), *measure_aggs
    )
    return deduplicated_df.withColumns(
        {name: F.col(f"stored_{name}") for name in _MEASURES}
    ).select(*READING_SCHEMA.names)


def _filter_by_quarantine_flag(flagged_df: DataFrame, quarantined: bool) -> DataFrame:
    return flagged_df.filter(F.col("quarantined") == quarantined).select(
        *READING_SCHEMA.names
    )
