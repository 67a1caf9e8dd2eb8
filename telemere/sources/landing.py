"""Batch and streaming reads of a landing folder, where producers write immutable JSON Lines files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemere.schemas import WIDE_RECORD_SCHEMA
from telemere.session import limit_listing_tasks
from telemere.tables import UNLIMITED_FILE_AGE


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return F.when(
        text.contains("%"), F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    ).otherwise(text)


def source_file_name() -> Column:
    """Return the base name of each row's source file in a file scan."""
    return percent_decode(F.col("_metadata.file_name"))


@dataclass(frozen=True)
class LandingFolder:
    """A folder of JSON Lines files, read recursively.

    Each line holds one object or an array of objects; any other non-blank line produces a row of nulls.
    Spark skips names that start with `_` or `.`, which lets producers hide files they are still writing.

    Attributes:
        pattern: case-sensitive glob that file names must match, such as `*.json`.
        files_per_batch: maximum number of files per micro-batch, processed oldest first.
        max_file_age: maximum age of a file to load, relative to the newest file. Setting a limit lets a
            long-running stream evict old file names from its state.
        write_tasks: number of partitions to repartition the records into. Spark assigns at most 32 files to a task
            regardless of size, and each task writes one file per day, so small inputs would produce many small files.
    """

    path: str
    pattern: str | None = None
    files_per_batch: int | None = None
    max_file_age: str = UNLIMITED_FILE_AGE
    write_tasks: int | None = None

    def read(
        self, spark: SparkSession, schema: StructType = WIDE_RECORD_SCHEMA
    ) -> DataFrame:
        """Read the records of all files currently in the folder."""
        return self._in_tasks(
            spark.read.schema(schema).options(**self._options()).json(self.path)
        )

    def stream(
        self, spark: SparkSession, schema: StructType = WIDE_RECORD_SCHEMA
    ) -> DataFrame:
        """Stream records from files as they arrive."""
        limit_listing_tasks(spark)
        options = self._options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=self.max_file_age
        )
        return self._in_tasks(
            spark.readStream.schema(schema).options(**options).json(self.path)
        )

    def lines(self, spark: SparkSession) -> DataFrame:
        """Read all files as raw text lines."""
        return spark.read.load(self.path, "text", **self._options())

    def files(self, spark: SparkSession) -> DataFrame:
        """Return one row per non-empty file, using Spark's `binaryFile` source."""
        return spark.read.load(self.path, "binaryFile", **self._options())

    def _in_tasks(self, records: DataFrame) -> DataFrame:
        return records.repartition(self.write_tasks) if self.write_tasks else records

    def _options(self, **extra_options: object) -> dict[str, object]:
        options = {
            "lineSep": "\n",
            "recursiveFileLookup": True,
            "pathGlobFilter": self.pattern,
            **extra_options,
        }
        return {name: value for name, value in options.items() if value is not None}
