"""Gold tables of per-period metrics that stay correct regardless of how late a reading arrives.

Each row stores the sums and counts behind its averages. Every batch is aggregated to the same schema and written as
a revision, and revisions are merged on read. No reading is reprocessed, and there is no watermark to drop late data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from telemere.functions.measures import plausible_humidity, plausible_temperature
from telemere.functions.times import HOUR, QUARTER_HOUR, floor_time
from telemere.operators.cleaning import extract_message_readings, with_day
from telemere.operators.devices import filter_usable_readings
from telemere.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from telemere.sources.log import MessageLog
from telemere.streaming.batches import Batch
from telemere.streaming.revisions import MergeSpec
from telemere.streaming.runner import Run, for_each_batch
from telemere.tables import Table

_SENSOR_METRICS_SCHEMA = build_schema(
    readings=LONG, avg_temperature=DOUBLE, max_temperature=DOUBLE, avg_humidity=DOUBLE
)
HOURLY_METRICS_SCHEMA = build_schema(
    build_schema(sensor_id=STRING, hour_start=TIMESTAMP_NTZ), _SENSOR_METRICS_SCHEMA
)
DAILY_METRICS_SCHEMA = build_schema(
    build_schema(sensor_id=STRING, day=DATE), _SENSOR_METRICS_SCHEMA
)
CO2_METRICS_SCHEMA = build_schema(
    building=STRING,
    window_start=TIMESTAMP_NTZ,
    readings=LONG,
    avg_co2=DOUBLE,
    max_co2=DOUBLE,
)


def _to_partial_aggregates(
    df: DataFrame, key_columns: Sequence[str], **measures: Column
) -> DataFrame:
    """Convert each row to a partial aggregate (sum, count and max) of that single reading."""
    columns = [F.lit(1).cast("long").alias("readings")]
    for name, value in measures.items():
        non_null_count = value.isNotNull().cast("long")
        columns += [
            value.alias(f"sum_{name}"),
            non_null_count.alias(f"count_{name}"),
            value.alias(f"max_{name}"),
        ]
    return df.select(*key_columns, *columns)


def _aggregate_merge_exprs(*measures: str) -> list[Column]:
    """Return aggregate expressions that merge partial aggregates into a result that can be merged again."""
    columns = [F.sum("readings").alias("readings")]
    for name in measures:
        total = F.sum(f"sum_{name}")
        non_null_count = F.sum(f"count_{name}")
        columns += [
            F.try_divide(total, non_null_count).alias(f"avg_{name}"),
            F.max(f"max_{name}").alias(f"max_{name}"),
            total.alias(f"sum_{name}"),
            non_null_count.alias(f"count_{name}"),
        ]
    return columns


def _build_aggregate_spec(key_schema: StructType, *measures: str) -> MergeSpec:
    """Build a merge spec that aggregates `measures` by the columns of `key_schema`."""
    agg_types = {"avg": DOUBLE, "max": DOUBLE, "sum": DOUBLE, "count": LONG}
    metric_fields = {
        f"{agg}_{name}": data_type
        for name in measures
        for agg, data_type in agg_types.items()
    }
    schema = build_schema(key_schema, readings=LONG, **metric_fields)
    return MergeSpec(
        schema,
        key_schema.names,
        lambda df: df.groupBy(*key_schema.names).agg(
            *_aggregate_merge_exprs(*measures)
        ),
    )


HOURLY_GOLD_SPEC = _build_aggregate_spec(
    build_schema(sensor_id=STRING, hour_start=TIMESTAMP_NTZ, day=DATE),
    "temperature",
    "humidity",
)
DAILY_GOLD_SPEC = _build_aggregate_spec(
    build_schema(sensor_id=STRING, day=DATE), "temperature", "humidity"
)
CO2_GOLD_SPEC = _build_aggregate_spec(
    build_schema(building=STRING, window_start=TIMESTAMP_NTZ, day=DATE), "co2"
)


def maintain_sensor_metrics(
    readings: DataFrame, spec: MergeSpec, gold: Table, run: Run
) -> StreamingQuery:
    """Upsert the reading count and metrics of plausible values per `spec` key. Read the table with the same spec."""
    partials = _to_partial_aggregates(
        readings,
        spec.key,
        temperature=plausible_temperature(),
        humidity=plausible_humidity(),
    )
    return for_each_batch(
        partials, run, lambda batch: batch.upsert(gold, spec.fold(batch.rows), spec)
    )


def keep_hourly_figures(
    spark: SparkSession, log: MessageLog, gold: Table, run: Run
) -> StreamingQuery:
    """Maintain metrics per sensor and event-time hour from the message log."""
    readings = extract_message_readings(log.stream(spark)).withColumn(
        "hour_start", floor_time(F.col("event_time"), HOUR)
    )
    return maintain_sensor_metrics(readings, HOURLY_GOLD_SPEC, gold, run)


def keep_co2_windows(
    devices: DataFrame,
    gold: Table,
    run: Run,
    length: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
) -> StreamingQuery:
    """Maintain sliding-window CO2 metrics per building from a stream of device readings.

    Readings are pre-aggregated per slide interval, so only those aggregates are exploded into the overlapping windows.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    window_starts = F.array(
        *[F.col("slide_start") - F.lit(slide * i) for i in range(length // slide)]
    )

    def upsert_batch(batch: Batch) -> None:
        slide_aggregates = batch.rows.groupBy("building", "slide_start").agg(
            *_aggregate_merge_exprs("co2")
        )
        windows = with_day(
            slide_aggregates.withColumn("window_start", F.explode(window_starts)),
            "window_start",
        )
        batch.upsert(gold, CO2_GOLD_SPEC.fold(windows), CO2_GOLD_SPEC)

    readings = filter_usable_readings(devices, "co2").withColumn(
        "slide_start", floor_time(F.col("event_time"), slide)
    )
    return for_each_batch(
        _to_partial_aggregates(
            readings, ["building", "slide_start"], co2=F.col("reading_value")
        ),
        run,
        upsert_batch,
    )
