"""Streaming anomaly scoring of readings from the message log."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from telemere.models.anomaly import AnomalyModel
from telemere.schemas import BOOLEAN, DOUBLE, POSITIONED_READING_SCHEMA, build_schema
from telemere.sources.log import MessageLog
from telemere.streaming.runner import Run, for_each_batch
from telemere.streaming.silver import silver_rows
from telemere.tables import Table

SCORED_READING_SCHEMA = build_schema(
    POSITIONED_READING_SCHEMA,
    expected_temperature=DOUBLE,
    expected_humidity=DOUBLE,
    score=DOUBLE,
    unusual=BOOLEAN,
    known=BOOLEAN,
)


def score_log(
    spark: SparkSession,
    log: MessageLog,
    model_table: Table,
    scores_table: Table,
    run: Run,
) -> StreamingQuery:
    """Score every reading in the topic with a stored anomaly model and append the results to `scores_table`."""
    model = AnomalyModel.of(model_table.read(spark))
    readings = silver_rows(log.stream(spark), keep_position=True)
    return for_each_batch(
        readings,
        run,
        lambda batch: batch.append(scores_table, batch.rows, extend=model.score),
    )
