"""Replay stored readings as a stream in event-time order, one time slice per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere import folders
from telemere.functions.payloads import to_wide_json
from telemere.functions.times import after_epoch, epoch_micros
from telemere.operators.cleaning import clean_records, with_ingest_time
from telemere.schemas import INT, READING_SCHEMA, build_schema
from telemere.sources.landing import LandingFolder
from telemere.streaming.batches import Batch
from telemere.streaming.runner import Run
from telemere.streaming.waves import StagedBatchQueue
from telemere.tables import Table

REPLAYED_READING_SCHEMA = build_schema(READING_SCHEMA, slice_no=INT)

# percentile_approx accuracy per slice: bounds are off by at most 1/N of a slice's rows. Keeps per-task sketches small.
_ACCURACY_PER_SLICE = 25


def split_into_time_slices(readings: DataFrame, num_slices: int) -> DataFrame:
    """Return the readings as JSON lines in event-time order, in at most `num_slices` slices of roughly equal size.

    `wave` holds the slice index. Readings with the same timestamp share a slice, but also sorting by input partition
    lets them spread across tasks.
    """
    percentiles = [index / num_slices for index in range(1, num_slices + 1)]
    quantiles = F.percentile_approx(
        epoch_micros(F.col("event_time")), percentiles, _ACCURACY_PER_SLICE * num_slices
    )
    slice_ends = readings.agg(quantiles).first()[0] or []
    bounds = [after_epoch(F.lit(end)) for end in sorted(set(slice_ends[:-1]))]
    slice_index = sum(
        ((F.col("event_time") > bound).cast("int") for bound in bounds), F.lit(0)
    )
    json_line = to_wide_json(
        F.col("sensor_id"), F.col("temperature"), F.col("humidity"), F.col("event_time")
    )
    sliced = readings.withColumns(
        {"wave": slice_index, "split": F.spark_partition_id()}
    )
    return sliced.orderBy("wave", "event_time", "split").select("wave", json_line)


def replay_in_order(
    spark: SparkSession, readings: DataFrame, target: Table, num_slices: int = 8
) -> None:
    """Stage the readings as files and stream them into `target`, recording each row's batch ID as `slice_no`."""

    def append_batch(batch: Batch) -> None:
        batch.append(
            target, batch.rows.withColumn("slice_no", F.lit(batch.id).cast("int"))
        )

    with folders.scratch_folder(spark, "ordered-replay") as work_dir:
        queue = StagedBatchQueue(spark, f"{work_dir}/waves")
        queue.stage(split_into_time_slices(readings, num_slices), "text")
        records = LandingFolder(queue.watched_folder()).stream(spark)
        queue.feed(
            with_ingest_time(clean_records(records)),
            Run(f"{work_dir}/checkpoint"),
            append_batch,
        )
