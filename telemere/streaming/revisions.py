"""Merge-on-read tables: each batch writes only its changes as a revision, and reads merge the revisions by key.

A batch writes a `day=<day>/revision=<n>` partition for every day it affects, so a late row does not rewrite its day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemere import folders
from telemere.schemas import LONG, build_schema
from telemere.settings import REVISIONS_PER_COMPACTION
from telemere.tables import DELTA, Table


@dataclass(frozen=True)
class MergeSpec:
    """A table's schema and key, both including `day`, and the function that merges revisions into the current rows."""

    schema: StructType
    key: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]

    @classmethod
    def latest(cls, schema: StructType, key: Sequence[str]) -> MergeSpec:
        """Build a last-write-wins spec, where a key's rows in its latest revision replace all earlier ones."""

        def keep_latest_revision(rows: DataFrame) -> DataFrame:
            revision_rank = F.rank().over(
                Window.partitionBy(*key).orderBy(F.desc("revision"))
            )
            return rows.withColumn("_age", revision_rank).filter(F.col("_age") == 1)

        return cls(schema, key, keep_latest_revision)

    @property
    def stored_schema(self) -> StructType:
        return build_schema(self.schema, revision=LONG)

    def current(self, stored_rows: DataFrame) -> DataFrame:
        return self.fold(stored_rows).select(*self.schema.names)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table's current rows. Filters on the key are pushed down to the scan."""
        return self.current(table.read(spark, self.stored_schema))


def write_revision(table: Table, rows: DataFrame, revision: int) -> list[str]:
    """Write rows as one revision, overwriting any earlier attempt, and return the days that contain that revision.

    Delta tables use this only for the initial write. They have no revision partitions, and all rows are revision 0.
    """
    if table.format == DELTA:
        table.overwrite_days(rows.withColumn("revision", F.lit(0).cast("long")))
        return []
    writer = rows.withColumn("revision", F.lit(revision)).write.partitionBy(
        "day", "revision"
    )
    writer.save(
        table.path, table.format, mode="overwrite", partitionOverwriteMode="dynamic"
    )
    written_paths = folders.list_glob_matches(
        rows.sparkSession, f"{table.day_folder('*')}/revision={revision}"
    )
    return [path.split("/")[-2].removeprefix("day=") for path in written_paths]


def next_revision(spark: SparkSession, table: Table) -> int:
    paths = folders.list_glob_matches(spark, f"{table.day_folder('*')}/revision=*")
    return 1 + max((int(path.rpartition("=")[2]) for path in paths), default=-1)


def is_due_for_compaction(spark: SparkSession, table: Table, day: str) -> bool:
    """Return whether a day has reached the revision threshold and doubled in size, which limits write amplification.

    A few late rows per batch never double a day, so it is also compacted at the square of the threshold.
    """
    min_revisions = REVISIONS_PER_COMPACTION.of(spark)
    paths = folders.list_glob_matches(spark, f"{table.day_folder(day)}/revision=*")
    if len(paths) < min_revisions:
        return False
    sizes = [folders.size(spark, path) for path in paths]
    return sum(sizes) >= 2 * max(sizes) or len(paths) >= min_revisions**2


def replace_day(table: Table, day: str, rows: DataFrame, revision: int) -> None:
    """Overwrite a day's partition with a single revision containing that day's `rows`."""
    day_rows = (
        rows.filter(F.col("day") == F.lit(day).cast("date"))
        .drop("day")
        .withColumn("revision", F.lit(revision))
    )
    writer = day_rows.write.partitionBy("revision")
    writer.save(
        table.day_folder(day),
        table.format,
        mode="overwrite",
        partitionOverwriteMode="static",
    )
