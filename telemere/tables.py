"""Read and write tables identified by a path and a format. Tables with a `day` column are partitioned by it."""

from __future__ import annotations

import posixpath
import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemere import folders
from telemere.session import limit_listing_tasks

DELTA = "delta"

# Moved files keep their modification time, so Spark's default maxFileAge of a week would silently skip late arrivals.
UNLIMITED_FILE_AGE = "36500d"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer can recognize as empty."""
    return (
        spark.range(1)
        .select(
            *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return the columns to partition by when writing `df`."""
    return ["day"] if "day" in df.columns else []


def get_distinct_days(df: DataFrame) -> list[str]:
    """Return the distinct days in `df` as ISO dates. The result size is bounded by the date range, not the row count."""
    return sorted(df.agg(F.collect_set("day").cast("array<string>")).first()[0])


def get_earliest_day(df: DataFrame, time_col: Column) -> str | None:
    """Return the ISO date of the minimum `time_col`, or None if `df` is empty."""
    return df.agg(F.min(time_col).cast("date").cast("string")).first()[0]


def build_day_filter(days: Collection[str]) -> Column:
    """Build a predicate that matches rows whose `day` is one of the given ISO dates."""
    return F.col("day").isin([F.lit(day).cast("date") for day in days])


@dataclass(frozen=True)
class Table:
    """A table stored in a Spark file format, or in Delta Lake if installed. Supports one writer at a time.

    Attributes:
        editable: if true, a load that creates this table writes plain files, which backfills and merges can modify later.
            Otherwise it uses Spark's file sink, which exposes only complete batches to readers but allows no other writer.
    """

    path: str
    format: str = "parquet"
    editable: bool = False

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any write has been committed, ignoring leftovers from a failed first write."""
        return folders.has_glob_match(spark, f"{self.path}/{{[!_.]*,_delta_log}}")

    def has_sink_log(self, spark: SparkSession) -> bool:
        """Return whether Spark's file sink owns the table. If so, readers see only the files in its metadata log."""
        return folders.exists(spark, f"{self.path}/_spark_metadata")

    def column_names(self, spark: SparkSession) -> list[str]:
        """Return the column names of the merged schema. This runs a job that reads every file footer."""
        return (
            spark.read.load(self.path, self.format, mergeSchema=True).columns
            if self.exists(spark)
            else []
        )

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Read the table. Given a `schema`, return only its columns, or an empty DataFrame if the table does not exist."""
        reader = spark.read.format(self.format)
        if schema is None:
            return reader.load(self.path)
        if not self.exists(spark):
            return empty_dataframe(spark, schema)
        if self.format != DELTA:
            reader = reader.schema(schema)
        return reader.load(self.path).select(*schema.names)

    def read_days(
        self, spark: SparkSession, schema: StructType, days: Collection[str]
    ) -> DataFrame:
        """Read the given day partitions without listing the files of other partitions."""
        if self.format == DELTA or self.has_sink_log(spark):
            return self.read(spark, schema).filter(build_day_filter(days))
        paths = [
            path for path in map(self.day_folder, days) if folders.exists(spark, path)
        ]
        if not paths:
            return empty_dataframe(spark, schema)
        return spark.read.load(paths, self.format, schema, basePath=self.path).select(
            *schema.names
        )

    def read_from(
        self, spark: SparkSession, schema: StructType, start_day: str
    ) -> DataFrame:
        """Read the partitions on or after the ISO date `start_day` without listing the files of earlier ones."""
        if self.format == DELTA or self.has_sink_log(spark):
            return self.read(spark, schema).filter(
                F.col("day") >= F.lit(start_day).cast("date")
            )
        days = [
            path.rpartition("=")[2]
            for path in folders.list_glob_matches(spark, self.day_folder("*"))
        ]
        return self.read_days(spark, schema, [day for day in days if day >= start_day])

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the day partitions present in `df`, using its schema. An unpartitioned table is read in full."""
        spark = df.sparkSession
        if get_partition_columns(df) and self.exists(spark):
            return self.read_days(spark, df.schema, get_distinct_days(df))
        return self.read(spark, df.schema)

    def stream(
        self,
        spark: SparkSession,
        schema: StructType,
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream the rows appended to the table. Set at most one of `files_per_batch` and `bytes_per_batch`."""
        limit_listing_tasks(spark)
        rate_limits = {
            "maxFilesPerTrigger": files_per_batch,
            "maxBytesPerTrigger": bytes_per_batch,
        }
        reader = spark.readStream.format(self.format)
        reader = reader.options(
            **{name: limit for name, limit in rate_limits.items() if limit is not None}
        )
        if self.format == DELTA:
            return reader.load(self.path).select(*schema.names)
        path = self.path
        if folders.is_file(spark, path):
            # The file source requires a directory or a glob, so use a glob that matches only this file.
            parent, name = posixpath.split(path)
            path = posixpath.join(parent, f"{{{name}}}")
        return (
            reader.schema(schema)
            .load(path, maxFileAge=UNLIMITED_FILE_AGE)
            .select(*schema.names)
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files. It may add columns to the table's schema.

        Hadoop commits all completed task output under the job's attempt ID, including output from an earlier write
        that was killed. Using a random attempt ID keeps this write from committing those files as duplicates.
        """
        self.require_batch_writable(df.sparkSession)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        writer.save(self.path, mode="append", mergeSchema=True)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema."""
        self._writer(df).save(
            self.path,
            mode="overwrite",
            overwriteSchema=True,
            partitionOverwriteMode="static",
        )

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite only the day partitions present in `df`. An unpartitioned table is overwritten in full."""
        self.require_batch_writable(df.sparkSession)
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )

    def replace_days(self, df: DataFrame, days: Collection[str]) -> None:
        """Replace all data for the given ISO dates with `df`. On Delta Lake this is a single transaction."""
        if self.format == DELTA:
            date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
            self._writer(df).save(
                self.path, mode="overwrite", replaceWhere=f"day IN ({date_literals})"
            )
        else:
            self.overwrite_days(df)
            self.clear_days(
                df.sparkSession,
                df.schema,
                sorted(set(days).difference(get_distinct_days(df))),
            )

    def merge(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert `df` on `key_columns`. Only Delta Lake supports this in place."""
        merge_condition = " AND ".join(
            f"stored.{name} = merged.{name}" for name in key_columns
        )
        df.sparkSession.sql(
            f"MERGE INTO delta.`{self.path}` AS stored USING {{rows}} AS merged ON {merge_condition} "
            "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *",
            rows=df,
        )

    def clear_days(
        self, spark: SparkSession, schema: StructType, days: Collection[str]
    ) -> None:
        """Truncate the given day partitions, which the dynamic partition overwrite in `overwrite_days` cannot do."""
        self.require_batch_writable(spark)
        empty_df = empty_dataframe(spark, schema)
        for day in days:
            if self.format == DELTA:
                self._writer(empty_df).save(
                    self.path, mode="overwrite", replaceWhere=f"day = DATE '{day}'"
                )
            elif folders.exists(spark, self.day_folder(day)):
                empty_df.drop("day").write.save(
                    self.day_folder(day), self.format, mode="overwrite"
                )

    def day_folder(self, day: str) -> str:
        return f"{self.path}/day={day}"

    def require_batch_writable(self, spark: SparkSession) -> None:
        if self.has_sink_log(spark):
            raise ValueError(
                f"{self.path} belongs to a streaming file sink, whose readers would not see a batch write; "
                "compact it into a new table first, load it as editable, or use the delta format"
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.format).partitionBy(*get_partition_columns(df))
