"""Access to a data folder: a site's archive of seven tables, each a file or folder named `<name>.parquet`.

- `sensor_log`, `offset_commits`: the messages of all topics and their consumers' committed offsets.
- `landing_files`, `landing_lines`: the file listing and contents of a landing folder.
- `bronze_readings`: the Bronze table written by earlier loads.
- `raw_readings`, `device_readings`: wide-format and long-format records, typed but not validated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from telemere import schemas
from telemere.settings import BATCH_BYTES_PER_CORE, BATCH_FILES_PER_CORE, IntSetting
from telemere.sources.landing import LandingFolder
from telemere.sources.landing_archive import export_lines
from telemere.sources.log import DEFAULT_TOPIC, ArchivedLog
from telemere.tables import Table


@dataclass(frozen=True)
class DataFolder:
    """Read-only, in-place access to the tables of a data folder."""

    spark: SparkSession
    path: str

    def messages(self) -> DataFrame:
        """Read the messages of all topics."""
        return self._read("sensor_log", schemas.MESSAGE_SCHEMA)

    def log(self, topic: str = DEFAULT_TOPIC) -> ArchivedLog:
        """Return the log for one topic, configured to stream in size-limited micro-batches."""
        return ArchivedLog(
            self._path("sensor_log"),
            topic,
            bytes_per_batch=self._per_batch(BATCH_BYTES_PER_CORE),
        )

    def offset_commits(self) -> DataFrame:
        return self._read("offset_commits", schemas.OFFSET_COMMIT_SCHEMA)

    def landing_files(self) -> DataFrame:
        return self._read("landing_files", schemas.LANDING_FILE_SCHEMA)

    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", schemas.LANDING_LINE_SCHEMA)

    def export_landing(self, folder: str) -> LandingFolder:
        """Export all archived lines to a new landing folder."""
        export_lines(self.landing_lines(), folder)
        return LandingFolder(folder, files_per_batch=self.files_per_batch())

    def files_per_batch(self) -> int:
        return self._per_batch(BATCH_FILES_PER_CORE)

    def bronze(self) -> DataFrame:
        """Read the Bronze table, conformed to `READING_SCHEMA`."""
        return self._read(
            "bronze_readings", schemas.BRONZE_EXTRACT_SCHEMA
        ).withColumnRenamed("event_day", "day")

    def bronze_as_stored(self) -> DataFrame:
        """Read the Bronze table with the schema inferred from its files."""
        return (
            Table(self._path("bronze_readings"))
            .read(self.spark)
            .withColumnRenamed("event_day", "day")
        )

    def raw_readings(self) -> DataFrame:
        return self._read("raw_readings", schemas.WIDE_RECORD_SCHEMA)

    def device_readings(self) -> DataFrame:
        return self._read("device_readings", schemas.DEVICE_READING_SCHEMA)

    def device_stream(self) -> DataFrame:
        """Stream the device readings in size-limited micro-batches."""
        table = Table(self._path("device_readings"))
        return table.stream(
            self.spark,
            schemas.DEVICE_READING_SCHEMA,
            bytes_per_batch=self._per_batch(BATCH_BYTES_PER_CORE),
        )

    def _per_batch(self, per_core_setting: IntSetting) -> int:
        return (
            per_core_setting.of(self.spark) * self.spark.sparkContext.defaultParallelism
        )

    def _path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
