"""Read and write one topic of a message log, backed by Kafka or by an equivalent Parquet archive.

Both backends return rows with `MESSAGE_SCHEMA`, so every job runs unchanged on either.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.functions.times import after_epoch, utc_now
from telemere.operators.lookups import LookupTable
from telemere.operators.ordering import add_row_numbers_by_block
from telemere.operators.positions import offsets_for_time
from telemere.schemas import MESSAGE_SCHEMA
from telemere.tables import Table

DEFAULT_TOPIC = "iot_sensor"
DEFAULT_PARTITIONS = 3
EARLIEST = -(2**63)
MAX_TOPIC_PARTITIONS = 1_000_000

# The Kafka connector's sentinel value for a partition's earliest offset.
_KAFKA_EARLIEST = -2


@dataclass(frozen=True)
class StartOffsets:
    """Starting offsets per partition. Unlisted partitions start at `others`, or are skipped if it is None.

    An out-of-range Kafka offset falls back to the nearest available one, or fails if `must_be_retained` is set.
    """

    by_partition: Mapping[int, int] = field(default_factory=dict)
    others: int | None = EARLIEST
    must_be_retained: bool = False

    def __post_init__(self) -> None:
        if len(self.by_partition) > MAX_TOPIC_PARTITIONS:
            raise ValueError(f"a topic has at most {MAX_TOPIC_PARTITIONS} partitions")

    @classmethod
    def from_rows(cls, offsets_df: DataFrame, others: int | None) -> StartOffsets:
        """Build starting offsets from a DataFrame with one (partition, offset) row per partition."""
        return cls(dict(offsets_df.take(MAX_TOPIC_PARTITIONS + 1)), others)

    def apply(self, messages: DataFrame) -> DataFrame:
        """Keep messages at or after their partition's starting offset. The minimum is pushed down to the scan."""
        start_offsets = [
            *self.by_partition.values(),
            *([] if self.others is None else [self.others]),
        ]
        messages = messages.filter(
            F.col("msg_offset") >= min(start_offsets) if start_offsets else F.lit(False)
        )
        if not self.by_partition:
            return messages
        offsets_df = messages.sparkSession.createDataFrame(
            pa.table(
                {
                    "msg_partition": list(self.by_partition),
                    "_start": list(self.by_partition.values()),
                }
            )
        )
        return (
            messages.join(F.broadcast(offsets_df), "msg_partition", "left")
            .filter(F.col("msg_offset") >= F.coalesce("_start", F.lit(self.others)))
            .select(*messages.columns)
        )


@dataclass(frozen=True)
class StartTime:
    """Start each partition at its first message sent at or after `moment`. Naive datetimes are treated as UTC."""

    moment: datetime

    def epoch_millis(self) -> int:
        """Return epoch milliseconds, rounded up because Kafka timestamps have millisecond precision."""
        start_time = self.moment.replace(tzinfo=self.moment.tzinfo or timezone.utc)
        return -(
            (datetime.fromtimestamp(0, timezone.utc) - start_time)
            // timedelta(milliseconds=1)
        )


StartPosition = StartOffsets | StartTime


class MessageLog(Protocol):
    """The interface that jobs use to read and write a topic."""

    topic: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(
        self, spark: SparkSession, start: StartPosition | None = None
    ) -> DataFrame:
        """Stream the topic from `start` or the earliest offsets. On restart, the checkpoint takes precedence."""

    def publish(self, messages: DataFrame) -> None:
        """Write rows of `msg_key` and `msg_value` to the topic."""


@dataclass(frozen=True)
class ArchivedLog:
    """A message log stored as Parquet, in either an append-only folder or a single file.

    Streams read whole files, oldest first, limited by either `files_per_batch` or `bytes_per_batch`. Published
    messages are hash-partitioned by key across `partitions` partitions.
    """

    path: str
    topic: str = DEFAULT_TOPIC
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    partitions: int = DEFAULT_PARTITIONS

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .parquet(self.path)
            .filter(F.col("topic") == self.topic)
        )

    def stream(
        self, spark: SparkSession, start: StartPosition | None = None
    ) -> DataFrame:
        if isinstance(start, StartTime):
            start = StartOffsets.from_rows(
                offsets_for_time(self.read(spark), start.moment), others=None
            )
        messages = Table(self.path).stream(
            spark, MESSAGE_SCHEMA, self.files_per_batch, self.bytes_per_batch
        )
        messages = messages.filter(F.col("topic") == self.topic)
        return start.apply(messages) if start else messages

    def publish(self, messages: DataFrame) -> None:
        """Append messages after the latest archived offsets. As in Kafka, a key always maps to the same partition."""
        spark = messages.sparkSession
        archive = Table(self.path)
        partition = F.pmod(
            F.xxhash64(F.coalesce("msg_key", "msg_value")), F.lit(self.partitions)
        )
        partitioned_df = messages.select(
            "msg_key", "msg_value", partition.alias("msg_partition")
        )
        sorted_df = partitioned_df.sortWithinPartitions("msg_partition").withColumn(
            "task", F.spark_partition_id()
        )
        numbered_df = add_row_numbers_by_block(sorted_df, ["msg_partition"], ["task"])

        existing_df = archive.read(spark, MESSAGE_SCHEMA).filter(
            F.col("topic") == self.topic
        )
        max_offsets = LookupTable.of(
            existing_df.groupBy("msg_partition").agg(F.max("msg_offset").alias("end")),
            ["msg_partition"],
        )
        metadata_cols = {
            "topic": F.lit(self.topic),
            "msg_offset": F.coalesce("end", F.lit(-1)) + F.col("row_no"),
            "msg_timestamp": utc_now(),
            "msg_timestamp_type": F.lit(0),
        }
        archive.append(
            max_offsets.join_to(numbered_df, "left")
            .withColumns(metadata_cols)
            .select(*MESSAGE_SCHEMA.names)
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Offsets are split into at least one range per core, so few or skewed partitions do not limit parallelism.

    Attributes:
        partitions: number of partitions in the topic. Seeking requires a starting offset for every partition, so
            without this count, starting offsets that cover unlisted partitions are applied by reading and filtering.
        options: additional connector options, for example for authentication.
    """

    servers: str
    topic: str = DEFAULT_TOPIC
    messages_per_batch: int | None = None
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return from_kafka_rows(reader.load(format="kafka", **self.source_options()))

    def stream(
        self, spark: SparkSession, start: StartPosition | None = None
    ) -> DataFrame:
        reader = spark.readStream.option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        messages = from_kafka_rows(
            reader.load(format="kafka", **self.source_options(start))
        )
        return start.apply(messages) if isinstance(start, StartOffsets) else messages

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
        records.write.save(
            format="kafka", mode="append", topic=self.topic, **self._connection()
        )

    def source_options(self, start: StartPosition | None = None) -> dict[str, str]:
        """Return the connector options for reading the topic from `start`."""
        options = {"subscribe": self.topic, "startingOffsets": "earliest"}
        if isinstance(start, StartTime):
            options = {
                "subscribe": self.topic,
                "startingTimestamp": str(start.epoch_millis()),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        elif offsets := self._seek_offsets(start):
            options = {
                "assign": json.dumps({self.topic: sorted(offsets)}),
                "startingOffsets": json.dumps({self.topic: offsets}),
                "failOnDataLoss": json.dumps(start.must_be_retained),
            }
        if self.messages_per_batch is not None:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {**options, **self._connection()}

    def _seek_offsets(self, start: StartOffsets | None) -> dict[int, int]:
        if start is None:
            return {}
        if start.others is None:
            return dict(start.by_partition)
        default_offset = _KAFKA_EARLIEST if start.others == EARLIEST else start.others
        return {
            partition: start.by_partition.get(partition, default_offset)
            for partition in range(self.partitions or 0)
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to `MESSAGE_SCHEMA`."""
    return df.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        after_epoch(F.unix_micros("timestamp")).alias("msg_timestamp"),
        F.col("timestampType").alias("msg_timestamp_type"),
    )
