"""Idempotent, insert-only merges of readings into a table that may already contain some of them."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemere.functions.times import overlaps_days
from telemere.operators.cleaning import (
    clean_records,
    decode_messages,
    recover_records,
    with_day,
    with_ingest_time,
)
from telemere.operators.differences import find_missing_rows
from telemere.reuse import cached
from telemere.schemas import (
    POSITION_SCHEMA,
    POSITIONED_READING_SCHEMA,
    STRING,
    build_schema,
)
from telemere.tables import Table, get_distinct_days

RECOVERED_READING_SCHEMA = build_schema(POSITIONED_READING_SCHEMA, time_form=STRING)

# Uniquely identifies a message within a topic, and distinguishes messages of different topics that share a position.
MESSAGE_KEY = [*POSITION_SCHEMA.names, "sensor_id", "event_time"]


def insert_missing(
    table: Table, readings_df: DataFrame, key_columns: Sequence[str] = ()
) -> None:
    """Append the distinct readings that are not yet in the table, with a new `ingest_time`.

    Only the day partitions present in the input are checked. Rows are compared on all columns or, more cheaply,
    on `key_columns`, which must form a non-null, unique key of the input.
    """
    with (
        cached(readings_df) if table.exists(readings_df.sparkSession) else nullcontext()
    ):
        existing_df = table.read_days_of(readings_df)
        missing_df = (
            readings_df.join(existing_df, list(key_columns), "left_anti")
            if key_columns
            else find_missing_rows(readings_df, existing_df)
        )
        table.append(with_ingest_time(missing_df.select(*readings_df.columns)))


def merge_records(bronze: Table, records_df: DataFrame) -> None:
    """Clean a batch of wide records and insert the new readings.

    Earlier loads may have written a reading to a different day partition, for example by using local time. Existing
    rows are therefore filtered by event time, relying on file statistics rather than partition pruning to skip data.
    """
    with cached(clean_records(records_df)) as readings_df:
        event_time_filter = overlaps_days(
            F.col("event_time"), F.col("event_time"), get_distinct_days(readings_df)
        )
        existing_df = bronze.read(readings_df.sparkSession, readings_df.schema).filter(
            event_time_filter
        )
        bronze.append(
            with_ingest_time(find_missing_rows(readings_df, with_day(existing_df)))
        )


def recover_messages(silver: Table, messages_df: DataFrame) -> None:
    """Insert readings that the load dropped only because their timestamp used another known format."""
    insert_missing(
        silver,
        recover_records(decode_messages(messages_df, POSITION_SCHEMA.names)),
        MESSAGE_KEY,
    )
