"""Tuning defaults that suit most clusters. Each can be overridden in the Spark conf, and none affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark session setting with a default value."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum size of a lookup table that is broadcast.
BROADCAST_BYTES = IntSetting("spark.telemere.broadcastBytes", 64 << 20)

# When a lookup table is too large to broadcast, skewed join keys are spread to about this many rows per task.
ROWS_PER_TASK = IntSetting("spark.telemere.rowsPerTask", 2_000_000)

# Per-core input limits for the micro-batches in which plans process a backlog, so batch size scales with the cluster.
BATCH_BYTES_PER_CORE = IntSetting("spark.telemere.batchBytesPerCore", 1 << 30)
BATCH_FILES_PER_CORE = IntSetting("spark.telemere.batchFilesPerCore", 4)

# Minimum number of batches that must write to a day partition of a live table before it is compacted.
REVISIONS_PER_COMPACTION = IntSetting("spark.telemere.revisionsPerCompaction", 16)
