"""Stream a topic's messages to the console as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemere.functions.payloads import display_text
from telemere.functions.times import utc_now
from telemere.schemas import LONG, STRING, TIMESTAMP_NTZ, build_schema
from telemere.sources.log import MessageLog
from telemere.streaming.batches import Batch
from telemere.streaming.runner import Run, for_each_batch
from telemere.tables import Table

READABLE_MESSAGE_SCHEMA = build_schema(
    topic=STRING,
    partition=LONG,
    offset=LONG,
    key_str=STRING,
    value_str=STRING,
    timestamp=TIMESTAMP_NTZ,
)


def to_readable_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value as text, without parsing or truncating them."""
    return messages.select(
        "topic",
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        display_text(F.col("msg_key")).alias("key_str"),
        display_text(F.col("msg_value")).alias("value_str"),
        F.col("msg_timestamp").alias("timestamp"),
    )


def stream_log_to_console(
    spark: SparkSession,
    log: MessageLog,
    run: Run,
    rows_shown: int = 20,
    transcript: Table | None = None,
) -> StreamingQuery:
    """Print the first messages of each batch untruncated, and append all messages to `transcript` if provided.

    Spark's console sink collects the whole batch on the driver before printing; this fetches only the rows shown.
    """

    def show_batch(batch: Batch) -> None:
        print(f"Batch {batch.id} of {log.topic}")
        batch.rows.drop("ingest_time").show(rows_shown, truncate=False)
        if transcript:
            batch.append(transcript, batch.rows)

    return for_each_batch(
        to_readable_messages(log.stream(spark)).withColumn("ingest_time", utc_now()),
        run,
        show_batch,
    )
