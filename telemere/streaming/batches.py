"""Idempotent table writes for micro-batches.

Spark replays a batch if the job stopped between writing it and committing its progress. Each write therefore
records a progress marker in the checkpoint, and a retry runs only the remaining steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemere import folders
from telemere.functions.times import timestamp_literal
from telemere.operators.differences import diff_row_counts
from telemere.reuse import cached
from telemere.streaming import revisions
from telemere.streaming.revisions import MergeSpec
from telemere.tables import DELTA, Table, get_distinct_days

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
ExtendFn = Callable[[DataFrame], DataFrame]

# Write stages: append started, initial load of a new table, new content persisted to the journal, complete.
_BEGUN = "begun"
_FOUNDING = "founding"
_JOURNALED = "journaled"
_DONE = "done"


@dataclass(frozen=True)
class _BatchWrite:
    """One write within a batch, tracked by an empty marker folder that is renamed for each stage and batch."""

    spark: SparkSession
    folder: str
    batch_id: int

    def is_at(self, stage: str) -> bool:
        return folders.exists(self.spark, self._mark(stage))

    def move_to(self, stage: str) -> None:
        if self.is_at(stage):
            return
        if markers := folders.list_glob_matches(self.spark, f"{self.folder}/batch-*"):
            folders.rename(self.spark, markers[0], self._mark(stage))
        else:
            folders.make_dir(self.spark, self._mark(stage))

    def append(
        self,
        table: Table,
        df: DataFrame,
        batch_filter: Callable[[], Column],
        extend: ExtendFn | None = None,
    ) -> None:
        """Append `df`, skipping rows written by an earlier attempt. `batch_filter` identifies this batch's rows."""
        if self.is_at(_DONE):
            return
        if self.is_at(_BEGUN):
            df = df.exceptAll(table.read_days_of(df).filter(batch_filter()))
        self.move_to(_BEGUN)
        table.append(extend(df) if extend else df)
        self.move_to(_DONE)

    def founds(self, table: Table) -> bool:
        """Return whether this write is the table's initial load, with no existing data to merge or protect."""
        if not table.exists(self.spark) and not self.is_at(_JOURNALED):
            self.move_to(_FOUNDING)
        return self.is_at(_FOUNDING)

    def journaled(self, df: DataFrame) -> DataFrame:
        """Persist a table's new content to a write-ahead journal, or return what an earlier attempt persisted.

        This keeps a retry from applying the batch twice or building on a partially overwritten table.
        """
        journal = Table(f"{self.folder}/journal")
        if not self.is_at(_JOURNALED):
            df.write.save(journal.path, journal.format, mode="overwrite")
            self.move_to(_JOURNALED)
        return journal.read(self.spark, df.schema)

    def revision_in(self, table: Table) -> int:
        """Return this write's revision number, continuing from the revisions that predate this checkpoint."""
        if markers := folders.list_glob_matches(
            self.spark, f"{self.folder}/first-revision=*"
        ):
            return int(markers[0].rpartition("=")[2]) + self.batch_id
        first_revision = revisions.next_revision(self.spark, table)
        folders.make_dir(self.spark, f"{self.folder}/first-revision={first_revision}")
        return first_revision + self.batch_id

    def _mark(self, stage: str) -> str:
        return f"{self.folder}/batch-{self.batch_id}-{stage}"


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. A job that writes to several tables must give each write a unique `name`."""

    rows: DataFrame
    id: int
    checkpoint: str

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def state_table(self, name: str) -> Table:
        """Return a table for job state. It is stored in the checkpoint and shares its lifecycle."""
        return Table(f"{self.checkpoint}/tables/{name}")

    def carried_over(self, name: str, schema: StructType) -> DataFrame:
        """Return the state saved by the previous batch, or an empty DataFrame if there is none."""
        return self.state_table(f"{name}-{(self.id - 1) % 2}").read(self.spark, schema)

    def carry_over(self, name: str, df: DataFrame) -> DataFrame:
        """Save state for the next batch. Writes alternate between two tables, so a retry still has its input state."""
        table = self.state_table(f"{name}-{self.id % 2}")
        table.overwrite(df)
        return table.read(self.spark, df.schema)

    def append(
        self,
        table: Table,
        df: DataFrame,
        name: str = "table",
        extend: ExtendFn | None = None,
    ) -> None:
        """Append rows that carry the batch's `ingest_time`, which a retry uses to find the rows already written.

        Files are never rewritten, so downstream streams also see each row exactly once. `extend` adds columns
        that may differ on retry, such as scores from a model that was replaced between attempts.
        """

        def matches_ingest_time() -> Column:
            first_row = df.select("ingest_time").first()
            return (
                F.col("ingest_time") == timestamp_literal(first_row[0])
                if first_row
                else F.lit(False)
            )

        self._write(name).append(table, df, matches_ingest_time, extend)

    def append_numbered(self, table: Table, df: DataFrame, name: str = "table") -> None:
        """Like `append`, for rows that keep an earlier `ingest_time`. Adds `batch_no` to identify them on retry."""
        numbered_df = df.withColumn("batch_no", F.lit(self.id).cast("long"))
        self._write(name).append(
            table, numbered_df, lambda: F.col("batch_no") == self.id
        )

    def upsert(
        self,
        table: Table,
        updates: DataFrame,
        merge_spec: MergeSpec,
        name: str = "table",
    ) -> None:
        """Write `updates` as a new revision and compact the day partitions that are due. Delta tables use MERGE."""
        write = self._write(name)
        if write.is_at(_DONE):
            return
        revision = write.revision_in(table)
        updates = updates.select(*merge_spec.schema.names)
        if table.format == DELTA and not write.founds(table):
            versioned_df = updates.withColumn("revision", F.lit(1).cast("long"))
            matched_df = table.read_days_of(versioned_df).join(
                versioned_df, list(merge_spec.key), "left_semi"
            )
            merged_df = write.journaled(
                merge_spec.current(matched_df.unionByName(versioned_df))
            )
            table.merge(
                merged_df.withColumn("revision", F.lit(0).cast("long")), merge_spec.key
            )
        else:
            days = (
                []
                if write.is_at(_JOURNALED)
                else revisions.write_revision(table, updates, revision)
            )
            days_to_compact = [
                day
                for day in days
                if revisions.is_due_for_compaction(self.spark, table, day)
            ]
            if days_to_compact or write.is_at(_JOURNALED):
                compacted_df = write.journaled(
                    merge_spec.current(
                        table.read_days(
                            self.spark, merge_spec.stored_schema, days_to_compact
                        )
                    )
                )
                for day in get_distinct_days(compacted_df):
                    revisions.replace_day(table, day, compacted_df, revision)
        write.move_to(_DONE)

    def rewrite(
        self, table: Table, updates: DataFrame, combine: CombineFn, name: str = "table"
    ) -> None:
        """Overwrite a table with `combine(existing rows, updates)`. Suits tables where each batch changes most rows."""
        write = self._write(name)
        if write.is_at(_DONE):
            return
        if write.founds(table):
            table.overwrite_days(updates)
        else:
            with cached(updates):
                table.overwrite_days(
                    write.journaled(combine(table.read_days_of(updates), updates))
                )
        write.move_to(_DONE)

    def swap(
        self, table: Table, old_df: DataFrame, new_df: DataFrame, name: str = "table"
    ) -> None:
        """Replace the rows in `old_df` with `new_df`, in a table of distinct rows that may be merged or deleted.

        Only the day partitions where the two differ are rewritten.
        """
        write = self._write(name)
        if write.is_at(_DONE):
            return
        if not table.exists(self.spark):
            updated_df = write.journaled(
                new_df.withColumn("surplus", F.lit(1).cast("long"))
            )
            empty_days = []
        else:
            with cached(
                diff_row_counts(new_df, old_df).filter(F.col("surplus") != 0)
            ) as changes_df:
                existing_df = table.read_days(
                    self.spark, new_df.schema, get_distinct_days(changes_df)
                ).withColumn("surplus", F.lit(1))
                net_counts_df = (
                    existing_df.unionByName(changes_df)
                    .groupBy(*new_df.columns)
                    .agg(F.sum("surplus").alias("surplus"))
                )
                updated_df = write.journaled(net_counts_df)
            empty_days = get_distinct_days(
                updated_df.groupBy("day")
                .agg(F.max("surplus").alias("most"))
                .filter(F.col("most") <= 0)
            )
        table.overwrite_days(updated_df.filter(F.col("surplus") > 0).drop("surplus"))
        table.clear_days(self.spark, new_df.schema, empty_days)
        write.move_to(_DONE)

    def _write(self, name: str) -> _BatchWrite:
        return _BatchWrite(self.spark, f"{self.checkpoint}/writes/{name}", self.id)
