"""Medallion pipeline from landing files to Bronze, Silver and Gold. Each layer reads the previous layer's table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere import folders
from telemere.functions.measures import plausible_humidity, plausible_temperature
from telemere.operators.cleaning import with_ingest_time
from telemere.schemas import READING_SCHEMA
from telemere.sources.landing import LandingFolder
from telemere.streaming.bronze import load_bronze
from telemere.streaming.consolidation import deduplicate_stream
from telemere.streaming.gold import DAILY_GOLD_SPEC, maintain_sensor_metrics
from telemere.streaming.runner import Run, write_to_transactional_sink
from telemere.tables import Table


@dataclass(frozen=True)
class MedallionLayers:
    """Table and checkpoint locations of the three layers under one base directory."""

    base: str
    format: str = "parquet"

    def table(self, layer: str) -> Table:
        return Table(f"{self.base}/{layer}", self.format)

    def checkpoint(self, layer: str) -> str:
        return f"{self.base}/checkpoints/{layer}"


def refine_bronze(
    spark: SparkSession,
    bronze: Table,
    silver: Table,
    run: Run,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Deduplicate Bronze readings into Silver, setting implausible values to null.

    The raw values are stored alongside the cleaned ones, to distinguish a duplicate from a different faulty reading.
    """
    cleaned = deduplicate_stream(
        bronze.stream(spark, READING_SCHEMA, files_per_batch)
    ).select(
        "sensor_id",
        plausible_temperature().alias("temperature"),
        plausible_humidity().alias("humidity"),
        "event_time",
        F.col("temperature").alias("sent_temperature"),
        F.col("humidity").alias("sent_humidity"),
        "day",
    )
    return write_to_transactional_sink(with_ingest_time(cleaned), silver, run)


def summarize_silver(
    spark: SparkSession,
    silver: Table,
    gold: Table,
    run: Run,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Incrementally update daily per-sensor metrics from the rows appended to Silver."""
    return maintain_sensor_metrics(
        silver.stream(spark, READING_SCHEMA, files_per_batch),
        DAILY_GOLD_SPEC,
        gold,
        run,
    )


def run_medallion_pipeline(
    spark: SparkSession,
    landing: LandingFolder,
    layers: MedallionLayers,
    follow: bool = False,
    interval: str = Run.interval,
    files_per_batch: int | None = None,
) -> list[StreamingQuery]:
    """Update the layers sequentially or, with `follow`, start all three queries and leave them running.

    A Silver or Gold batch reads at most `files_per_batch` files from the upstream layer.
    """
    silver_job, gold_job = (
        partial(job, files_per_batch=files_per_batch)
        for job in (refine_bronze, summarize_silver)
    )
    queries = []
    source = landing
    for layer, job in (
        ("bronze", load_bronze),
        ("silver", silver_job),
        ("gold", gold_job),
    ):
        table = layers.table(layer)
        folders.make_dir(spark, table.path)
        queries.append(
            job(spark, source, table, Run(layers.checkpoint(layer), follow, interval))
        )
        if not follow:
            queries[-1].awaitTermination()
        source = table
    return queries
