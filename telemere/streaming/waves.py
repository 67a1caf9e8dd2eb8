"""Feed a stream predetermined micro-batches, which the file source's rate limits cannot guarantee."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from telemere import folders
from telemere.session import limit_listing_tasks
from telemere.streaming.batches import Batch
from telemere.streaming.runner import Run, for_each_batch
from telemere.tables import UNLIMITED_FILE_AGE

_WAVE_FOLDER_PATTERN = re.compile(r"lot-(\d+)(?:/wave=|-wave-)(\d+)$")


@dataclass(frozen=True)
class StagedBatchQueue:
    """A queue of micro-batches staged in numbered folders (waves), each with as many files as its size requires.

    Each micro-batch ends by moving the next wave into the watched folder. The stream lists files only between batches,
    so every batch contains exactly one complete wave, without sleeps and regardless of file modification times.
    """

    spark: SparkSession
    folder: str

    def stage(self, df: DataFrame, file_format: str = "parquet", lot: int = 0) -> None:
        """Write `df` partitioned by its `wave` column. Waves are released in order of `lot`, then `wave`."""
        df.write.partitionBy("wave").save(
            f"{self.folder}/waiting/lot-{lot}", file_format, mode="overwrite"
        )

    def have_begun(self) -> bool:
        return bool(self._find("released/lot-*"))

    def watched_folder(self) -> str:
        folders.make_dir(self.spark, path := f"{self.folder}/released")
        return path

    def stream(self, schema: StructType) -> DataFrame:
        """Return a streaming DataFrame over waves that were staged as Parquet."""
        limit_listing_tasks(self.spark)
        reader = self.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
        )
        return reader.parquet(self.watched_folder())

    def feed(
        self, stream_df: DataFrame, run: Run, process_batch: Callable[[Batch], None]
    ) -> StreamingQuery:
        """Run a stream over the watched folder until all remaining waves are processed, and return the stopped query."""
        watched_dir = self.watched_folder()
        pending_paths = self._find("waiting/lot-*/wave=*")
        release_order = sorted([*self._find("released/lot-*"), *pending_paths])

        def release_batch(batch_id: int) -> None:
            if batch_id < len(release_order) and (
                path := pending_paths.pop(release_order[batch_id], None)
            ):
                lot, wave = release_order[batch_id]
                folders.rename(self.spark, path, f"{watched_dir}/lot-{lot}-wave-{wave}")

        def process_and_release_next(batch: Batch) -> None:
            process_batch(batch)
            release_batch(batch.id + 1)

        release_batch(run.committed_batches(self.spark))
        query = for_each_batch(
            stream_df, replace(run, follow=True), process_and_release_next
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query

    def _find(self, pattern: str) -> dict[tuple[int, ...], str]:
        paths = folders.list_glob_matches(self.spark, f"{self.folder}/{pattern}")
        return {
            tuple(map(int, _WAVE_FOLDER_PATTERN.search(path).groups())): path
            for path in paths
        }
