"""Join high CO2 readings with the temperatures measured on the same floor around the same time.

Either side can arrive arbitrarily late, which rules out a watermarked stream-stream join. Instead, the job stores
both sides as aggregates per floor and timestamp, and each batch recomputes only the events it could affect.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.functions.times import MICROSECOND, QUARTER_HOUR
from telemere.operators.cleaning import with_day
from telemere.operators.devices import FLOOR_KEY, filter_usable_readings
from telemere.operators.lookups import LookupTable
from telemere.operators.time_ranges import with_range_sums
from telemere.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from telemere.streaming.batches import Batch
from telemere.streaming.revisions import MergeSpec, write_revision
from telemere.streaming.runner import Run, for_each_batch
from telemere.tables import Table, get_distinct_days

CO2_EVENT_SCHEMA = build_schema(
    building=STRING,
    floor_no=INT,
    event_time=TIMESTAMP_NTZ,
    co2=DOUBLE,
    matches=LONG,
    avg_temperature=DOUBLE,
)
CO2_EVENTS_SPEC = MergeSpec.latest(
    build_schema(CO2_EVENT_SCHEMA, day=DATE), [*FLOOR_KEY, "event_time", "day"]
)


def _aggregate_by_timestamp(df: DataFrame) -> DataFrame:
    """Return the max CO2 above the threshold, if any, and the temperature count and sum per floor and timestamp."""
    return df.groupBy(*FLOOR_KEY, "event_time", "day").agg(
        F.max("co2").alias("co2"),
        F.sum("temperatures").alias("temperatures"),
        F.sum("temperature_sum").alias("temperature_sum"),
    )


def _daily_time_ranges(df: DataFrame, margin: timedelta) -> DataFrame:
    """Return the range from the `first` to the `last` event time per floor and day.

    A range that comes within `margin` of midnight is also merged into the adjacent day's range.
    """

    def merge_ranges(ranges_df: DataFrame) -> DataFrame:
        return ranges_df.groupBy(*FLOOR_KEY, "day").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )

    daily_ranges_df = merge_ranges(
        df.withColumns({"first": F.col("event_time"), "last": F.col("event_time")})
    )
    affected_days = F.sequence(
        (F.col("first") - F.lit(margin)).cast("date"),
        (F.col("last") + F.lit(margin)).cast("date"),
    )
    return merge_ranges(daily_ranges_df.withColumn("day", F.explode(affected_days)))


def _is_near_time_range(margin: timedelta) -> Column:
    return F.col("event_time").between(
        F.col("first") - F.lit(margin), F.col("last") + F.lit(margin)
    )


def _recompute_changed_events(df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Recompute the events within `tolerance` of their day's time range. Only rows within twice that are needed.

    A timestamp has one row from each batch that contained it, and all of those rows get the same range sums.
    """
    sum_cols = {"matches": "temperatures", "matched_sum": "temperature_sum"}
    candidates_df = df.filter(_is_near_time_range(2 * tolerance)).withColumn(
        "co2", F.when(_is_near_time_range(tolerance), F.col("co2"))
    )
    return (
        with_range_sums(
            candidates_df,
            FLOOR_KEY,
            "event_time",
            sum_cols,
            before=tolerance,
            after=tolerance + MICROSECOND,
        )
        .filter(F.col("co2").isNotNull())
        .groupBy(*FLOOR_KEY, "event_time")
        .agg(
            F.max("co2").alias("co2"),
            F.max("matches").alias("matches"),
            F.max(F.try_divide("matched_sum", "matches")).alias("avg_temperature"),
        )
    )


def keep_co2_events(
    devices: DataFrame,
    events: Table,
    run: Run,
    threshold_ppm: float = 1000.0,
    tolerance: timedelta = QUARTER_HOUR,
) -> StreamingQuery:
    """Upsert one row per floor and timestamp with CO2 above the threshold, with temperatures within `tolerance`."""

    def upsert_events(batch: Batch) -> None:
        state_table = batch.state_table("instants")
        aggregated_df = _aggregate_by_timestamp(batch.rows)
        state_schema = build_schema(aggregated_df.schema, revision=LONG)
        days = write_revision(state_table, aggregated_df, batch.id)
        new_df = state_table.read_days(batch.spark, state_schema, days).filter(
            F.col("revision") == batch.id
        )
        time_ranges = LookupTable.of(
            _daily_time_ranges(new_df, 2 * tolerance), [*FLOOR_KEY, "day"]
        )
        joined_df = time_ranges.join_to(
            state_table.read_days(
                batch.spark, state_schema, get_distinct_days(time_ranges.rows)
            )
        )
        batch.upsert(
            events,
            with_day(_recompute_changed_events(joined_df, tolerance)),
            CO2_EVENTS_SPEC,
        )

    value = F.col("reading_value")
    is_temperature = F.col("reading_type") == "temperature"
    filtered_df = with_day(
        filter_usable_readings(devices, "co2", "temperature").filter(
            is_temperature | (value > threshold_ppm)
        )
    )
    measures_df = filtered_df.select(
        *FLOOR_KEY,
        "event_time",
        "day",
        F.when(~is_temperature, value).alias("co2"),
        is_temperature.cast("long").alias("temperatures"),
        F.when(is_temperature, value).alias("temperature_sum"),
    )
    return for_each_batch(measures_df, run, upsert_events)
