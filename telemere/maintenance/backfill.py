"""Backfill Bronze from landing files in batch mode, using the same cleaning rules as the streaming job."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.operators.cleaning import clean_records, with_ingest_time
from telemere.reuse import truncate_lineage
from telemere.sources.landing import LandingFolder
from telemere.tables import Table


def _read_landing_readings(spark: SparkSession, landing: LandingFolder) -> DataFrame:
    return with_ingest_time(clean_records(landing.read(spark)))


def rebuild_bronze(spark: SparkSession, landing: LandingFolder, bronze: Table) -> None:
    """Overwrite the whole table with the readings from all landing files."""
    bronze.overwrite(_read_landing_readings(spark, landing))


def reload_days(
    spark: SparkSession,
    landing: LandingFolder,
    bronze: Table,
    first_day: date,
    last_day: date,
) -> None:
    """Overwrite an inclusive range of day partitions from the landing files, clearing days that have no data.

    The landing files are scanned once, and the target table is not read.
    """
    if first_day > last_day:
        raise ValueError("the range of days is empty")
    readings_df = truncate_lineage(
        _read_landing_readings(spark, landing).filter(
            F.col("day").between(first_day, last_day)
        )
    )
    target_days = {
        (first_day + timedelta(days=offset)).isoformat()
        for offset in range((last_day - first_day).days + 1)
    }
    bronze.replace_days(readings_df, target_days)
