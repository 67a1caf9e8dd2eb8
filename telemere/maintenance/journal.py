"""A write-ahead journal that makes in-place table rewrites safe to rerun after a failure at any point."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemere import folders
from telemere.operators.lookups import LookupTable
from telemere.schemas import STRING, build_schema
from telemere.tables import Table, empty_dataframe

_FILE_LIST_SCHEMA = build_schema(_file=STRING)

# Writes alternate between two entries, so a new entry can be derived from the one that is still open.
_FIRST = "first"
_SECOND = "second"
_CLOSED = "closed"


@dataclass(frozen=True)
class Journal:
    """A per-job directory that stages the rows about to be written and the names of the files they replace.

    After an interrupted run, `open_rows` and `not_replaced` together cover all data exactly once, including rows
    appended since.
    """

    spark: SparkSession
    folder: str

    def open_rows(self, schema: StructType) -> DataFrame:
        """Return the rows staged by an unfinished run, or an empty DataFrame if there is none."""
        entry = self._open_entry()
        return (
            self._table(entry, "rows").read(self.spark, schema)
            if entry
            else empty_dataframe(self.spark, schema)
        )

    def not_replaced(self, scan_df: DataFrame) -> DataFrame:
        """Filter a table scan to exclude rows from the files that `open_rows` replaces."""
        if not (entry := self._open_entry()):
            return scan_df
        replaced_files_df = (
            self._table(entry, "files")
            .read(self.spark, _FILE_LIST_SCHEMA)
            .withColumn("_replaced", F.lit(True))
        )
        flagged_df = LookupTable.of(replaced_files_df, ["_file"]).join_to(
            scan_df.withColumn("_file", F.input_file_name()), "left"
        )
        return flagged_df.filter(F.col("_replaced").isNull()).select(*scan_df.columns)

    def record(self, df: DataFrame, replaced: DataFrame) -> DataFrame:
        """Stage `df` as the replacement for the files scanned by `replaced`, and return the staged copy."""
        entry = _SECOND if self._open_entry() == _FIRST else _FIRST
        self._table(entry, "rows").overwrite(df)
        self._table(entry, "files").overwrite(
            replaced.select(F.input_file_name().alias("_file")).distinct()
        )
        self._move_to(entry)
        return self.open_rows(df.schema)

    def close(self) -> None:
        """Mark the staged rows as committed to their target tables."""
        self._move_to(_CLOSED)

    def _open_entry(self) -> str | None:
        return next(
            (
                entry
                for entry in (_FIRST, _SECOND)
                if folders.exists(self.spark, self._mark(entry))
            ),
            None,
        )

    def _move_to(self, state: str) -> None:
        if marker_paths := folders.list_glob_matches(self.spark, self._mark("*")):
            folders.rename(self.spark, marker_paths[0], self._mark(state))
        else:
            folders.make_dir(self.spark, self._mark(state))

    def _mark(self, state: str) -> str:
        return f"{self.folder}/state-{state}"

    def _table(self, entry: str, name: str) -> Table:
        return Table(f"{self.folder}/{entry}/{name}")
