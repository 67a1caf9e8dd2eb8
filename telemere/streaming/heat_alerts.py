"""Heat alerts with hysteresis: they open at one threshold and close below a lower one, in event-time order.

A late reading can open, split or merge alerts at any point in the past, so the job maintains:

1. in the state store, the timestamps of cool and warm readings and the hot readings themselves, per sensor and day;
2. in a table, a few segments (`stretches`) per sensor-day: runs of readings ending at a cool reading or at end of day;
3. the alerts, built by merging segments across days.

A batch loads only the sensor-days it affects, and rebuilds alerts from the last cool reading before them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.functions.measures import has_plausible_temperature
from telemere.functions.times import after_epoch, epoch_micros
from telemere.operators.cleaning import extract_message_readings, with_day
from telemere.operators.sequences import (
    frame_before_current_row,
    frame_through_current_row,
)
from telemere.reuse import truncate_lineage
from telemere.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from telemere.session import collecting_by_sort, enable_rocksdb_state_store
from telemere.sources.log import MessageLog
from telemere.streaming.batches import Batch
from telemere.streaming.revisions import MergeSpec
from telemere.streaming.runner import Run, for_each_batch
from telemere.tables import Table, get_earliest_day

HEAT_ALERT_SCHEMA = build_schema(
    sensor_id=STRING,
    opened_at=TIMESTAMP_NTZ,
    closed_at=TIMESTAMP_NTZ,
    reports=LONG,
    peak_temperature=DOUBLE,
)

# Alerts are partitioned by the day they closed. Open alerts use this sentinel value.
OPEN_ALERT_DAY = date.max

_SENSOR_DAY_KEY = ["sensor_id", "day"]
_SEGMENTS_SPEC = MergeSpec.latest(
    build_schema(HEAT_ALERT_SCHEMA, stretch_no=LONG, reports_if_open=LONG, day=DATE),
    _SENSOR_DAY_KEY,
)
_ROWS_PER_PARTIAL_AGGREGATION = 1_000_000


@dataclass(frozen=True)
class HeatThresholds:
    """Temperature thresholds: an alert opens at or above `open_at` and closes below `close_below`."""

    open_at: float = 30.0
    close_below: float = 28.0

    def __post_init__(self) -> None:
        if self.close_below > self.open_at:
            raise ValueError(
                "an alert cannot close above the temperature at which it opens"
            )


def _aggregate_updated_days(
    readings: DataFrame, thresholds: HeatThresholds
) -> DataFrame:
    """Aggregate readings per sensor-day. In update mode, this emits the full state of each one that a batch updates.

    Each task first pre-aggregates to one reading per sensor and timestamp, so a busy sensor does not cause skew.
    A day has at most 86,400 cool and 86,400 warm timestamps, the latter including the hot ones. A timestamp has
    several hot points only if tasks found different maxima for it. The pre-aggregation does not require this package
    to be installed on the executors.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            while (
                sum(map(len, buffer)) < _ROWS_PER_PARTIAL_AGGREGATION
                and (next_batch := next(batches, None)) is not None
            ):
                buffer.append(next_batch)
            groups = pa.Table.from_batches(buffer).group_by(
                first_batch.schema.names[:-1], use_threads=False
            )
            yield from groups.aggregate([("temperature", "max")]).rename_columns(
                first_batch.schema.names
            ).to_batches()

    enable_rocksdb_state_store(readings.sparkSession)
    points = readings.select(
        *_SENSOR_DAY_KEY, epoch_micros(F.col("event_time")).alias("time"), "temperature"
    )
    is_hot = F.col("temperature") >= thresholds.open_at
    is_cool = F.col("temperature") < thresholds.close_below
    return (
        points.mapInArrow(lambda batches: pre_aggregate(iter(batches)), points.schema)
        # The collect_set aggregation sorts its input. Shuffle first so the partition count controls the sort size.
        .repartition(*_SENSOR_DAY_KEY)
        .groupBy(*_SENSOR_DAY_KEY)
        .agg(
            F.collect_set(F.when(is_cool, F.col("time"))).alias("cool_times"),
            F.collect_set(F.when(~is_cool, F.col("time"))).alias("warm_times"),
            F.sort_array(
                F.collect_set(F.when(is_hot, F.struct("time", "temperature")))
            ).alias("hot_points"),
        )
    )


def _extract_relevant_points(
    sensor_days: DataFrame, thresholds: HeatThresholds
) -> DataFrame:
    """Return the max temperature per timestamp, up to a day's first cool reading and from its first hot one onward.

    No alert is open in between. Only a hot reading can be an alert's peak, so the others get a placeholder temperature.
    """

    def to_points(times_column: str, temperature: float) -> Column:
        return F.transform(
            times_column,
            lambda time: F.struct(
                time.alias("time"), F.lit(temperature).alias("temperature")
            ),
        )

    def is_last_for_timestamp(point: Column, index: Column) -> Column:
        return ~point["time"].eqNullSafe(F.get("hot_points", index + 1)["time"])

    deduplicated_columns = {
        "cool_times": F.array_except("cool_times", "warm_times"),
        "warm_times": F.array_except("warm_times", "hot_points.time"),
        "hot_points": F.filter("hot_points", is_last_for_timestamp),
    }
    points = F.concat(
        to_points("cool_times", -math.inf),
        to_points("warm_times", thresholds.close_below),
        "hot_points",
    )
    time = F.col("time")
    relevant_points = (
        sensor_days.withColumns(deduplicated_columns)
        .withColumns(
            {
                "first_cool": F.array_min("cool_times"),
                "first_hot": F.array_min("hot_points.time"),
            }
        )
        .select("sensor_id", "first_cool", "first_hot", F.inline(points))
        .filter(
            F.col("first_cool").isNull()
            | (time <= F.col("first_cool"))
            | (time >= F.col("first_hot"))
        )
    )
    return with_day(
        relevant_points.select(
            "sensor_id", after_epoch(time).alias("event_time"), "temperature"
        )
    )


def split_day_segments(points: DataFrame, thresholds: HeatThresholds) -> DataFrame:
    """Split each sensor-day after every cool reading, and return the segments that can be part of an alert.

    These are the segments with a hot reading, plus the first of the day, which may continue an earlier day's alert.
    `reports` counts from the segment's first hot reading, and `reports_if_open` from its start.
    """
    day_window = Window.partitionBy(*_SENSOR_DAY_KEY).orderBy("event_time")
    is_hot = F.col("temperature") >= thresholds.open_at
    is_cool = F.col("temperature") < thresholds.close_below
    last_hot = F.max(F.when(is_hot, F.col("event_time"))).over(
        frame_through_current_row(day_window)
    )
    last_hot_or_cool = F.max(F.when(is_hot | is_cool, F.col("event_time"))).over(
        frame_through_current_row(day_window)
    )
    segment_columns = {
        "stretch_no": F.count_if(is_cool).over(frame_before_current_row(day_window)),
        "alerting": last_hot == last_hot_or_cool,
    }
    return (
        points.withColumns(segment_columns)
        .groupBy(*_SENSOR_DAY_KEY, "stretch_no")
        .agg(
            F.min(F.when(is_hot, F.col("event_time"))).alias("opened_at"),
            F.max(F.when(is_cool, F.col("event_time"))).alias("closed_at"),
            F.count_if("alerting").alias("reports"),
            F.count_if(~is_cool).alias("reports_if_open"),
            F.max("temperature").alias("peak_temperature"),
        )
        .filter((F.col("stretch_no") == 0) | F.col("opened_at").isNotNull())
    )


def build_alerts_from_segments(segments: DataFrame) -> DataFrame:
    """Merge the segments at day boundaries (at most two per day) into alerts. All others are already complete alerts."""
    is_boundary = (F.col("stretch_no") == 0) | F.col("closed_at").isNull()
    sensor_window = Window.partitionBy("sensor_id").orderBy("day", "stretch_no")
    chain_window = Window.partitionBy("sensor_id", "chain_no").orderBy(
        "day", "stretch_no"
    )
    already_open = F.count("opened_at").over(frame_before_current_row(chain_window)) > 0
    merged = (
        segments.filter(is_boundary)
        .withColumn(
            "chain_no",
            F.count("closed_at").over(frame_before_current_row(sensor_window)),
        )
        .withColumn(
            "reports",
            F.when(already_open, F.col("reports_if_open")).otherwise(F.col("reports")),
        )
        .groupBy("sensor_id", "chain_no")
        .agg(
            F.min("opened_at").alias("opened_at"),
            F.max("closed_at").alias("closed_at"),
            F.sum("reports").alias("reports"),
            F.max("peak_temperature").alias("peak_temperature"),
        )
        .filter(F.col("opened_at").isNotNull())
    )
    return (
        segments.filter(~is_boundary)
        .select(*HEAT_ALERT_SCHEMA.names)
        .unionByName(merged.select(*HEAT_ALERT_SCHEMA.names))
    )


def _rebuild_alerts(
    batch: Batch,
    segments_table: Table,
    alerts: Table,
    changed_sensors: DataFrame,
    first_day: str,
) -> None:
    """Replace the alerts that had not closed before `since`, the start of a sensor's first changed day."""
    stored_alerts = alerts.read_from(
        batch.spark, build_schema(HEAT_ALERT_SCHEMA, day=DATE), first_day
    )
    stale_alerts = truncate_lineage(
        stored_alerts.join(changed_sensors, "sensor_id")
        .filter(F.col("day") >= F.col("since"))
        .drop("since")
    )

    candidate_starts = changed_sensors.unionByName(
        stale_alerts.select("sensor_id", F.col("opened_at").alias("since"))
    )
    rebuild_starts = candidate_starts.groupBy("sensor_id").agg(
        F.min("since").alias("since")
    )
    recent_segments = segments_table.read_from(
        batch.spark,
        _SEGMENTS_SPEC.stored_schema,
        get_earliest_day(candidate_starts, F.col("since")),
    )
    since = F.col("since")
    in_range = (F.col("day") >= since.cast("date")) & F.coalesce(
        F.col("closed_at") >= since, F.lit(True)
    )
    rebuilt_alerts = build_alerts_from_segments(
        _SEGMENTS_SPEC.current(recent_segments)
        .join(rebuild_starts, "sensor_id")
        .filter(in_range)
    )
    closing_day = F.coalesce(F.col("closed_at").cast("date"), F.lit(OPEN_ALERT_DAY))
    batch.swap(alerts, stale_alerts, rebuilt_alerts.withColumn("day", closing_day))


def keep_heat_alerts(
    spark: SparkSession,
    log: MessageLog,
    alerts: Table,
    run: Run,
    thresholds: HeatThresholds = HeatThresholds(),
) -> StreamingQuery:
    """Maintain a table of open and closed alerts, partitioned by closing day. New thresholds need a new checkpoint."""

    def update_alerts(batch: Batch) -> None:
        points = _extract_relevant_points(batch.rows, thresholds)
        segments_table = batch.state_table("stretches")
        updated_segments = truncate_lineage(split_day_segments(points, thresholds))
        if first_day := get_earliest_day(updated_segments, F.col("day")):
            batch.upsert(
                segments_table, updated_segments, _SEGMENTS_SPEC, name="stretches"
            )
            changed_sensors = updated_segments.groupBy("sensor_id").agg(
                F.min("day").cast("timestamp_ntz").alias("since")
            )
            _rebuild_alerts(batch, segments_table, alerts, changed_sensors, first_day)

    readings = extract_message_readings(log.stream(spark)).filter(
        has_plausible_temperature()
    )
    with collecting_by_sort(spark):
        return for_each_batch(
            _aggregate_updated_days(readings, thresholds),
            run,
            update_alerts,
            mode="update",
        )
