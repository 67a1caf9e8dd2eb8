"""Global sorting and row numbering without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemere.operators.lookups import LookupTable
from telemere.operators.sequences import frame_through_current_row
from telemere.reuse import truncate_lineage

# Spark pads the numbers in file names to five digits, so more files than this would not sort by name.
MAX_SORTED_FILES = 100_000


def _range_partition_and_sort(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        max(int(initial_partitions or 0), int(conf.get("spark.sql.shuffle.partitions")))
        <= MAX_SORTED_FILES
    ):
        return df.orderBy(*order_cols)
    return df.repartitionByRange(MAX_SORTED_FILES, *order_cols).sortWithinPartitions(
        *order_cols
    )


def write_sorted(df: DataFrame, order_cols: Sequence[str], path: str) -> DataFrame:
    """Write `df` in ascending order to a new folder and read it back with a 1-based `row_no` as the first column.

    Each range partition becomes one file. The input partition ID breaks ties, so a heavily duplicated sort key is
    split across partitions. A row's number is its position in its file plus the row counts of the preceding files,
    so only those counts, one per task, are collected to the driver.
    """
    sorted_df = _range_partition_and_sort(
        df.withColumn("_split", F.spark_partition_id()), [*order_cols, "_split"]
    ).drop("_split")
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path)

    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    file_no = F.substring_index(
        F.substr("_metadata.file_name", F.lit(len("part-") + 1)), "-", 1
    ).cast("int")
    row_counts = dict(written_df.groupBy(file_no).count().collect())
    file_offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_array = F.from_json(F.lit(str(list(file_offsets))), "array<long>")
    return written_df.select(
        (offset_array[file_no] + F.col("_metadata.row_index")).alias("row_no"), "*"
    )


def add_row_numbers_by_block(
    df: DataFrame, keys: Sequence[str], block_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based `row_no` per key without shuffling the rows. Rows with the same key and block must be contiguous.

    Rows are numbered within each block, then offset by the row counts of the key's preceding blocks.
    """
    indexed_df = truncate_lineage(
        df.withColumn("_place", F.monotonically_increasing_id())
    )
    last_row_no = F.sum(F.count("*")).over(
        frame_through_current_row(Window.partitionBy(*keys).orderBy(*block_cols))
    )
    offsets_df = indexed_df.groupBy(*keys, *block_cols).agg(
        (last_row_no - F.max("_place")).alias("_shift")
    )
    joined_df = LookupTable.of(offsets_df, [*keys, *block_cols]).join_to(indexed_df)
    return joined_df.select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("row_no")
    )


def top_n_rows(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_cols`, with `row_no` as the first column. Each task keeps only `n` rows."""
    top_df = df.orderBy(*order_cols).limit(n)
    other_cols = [name for name in df.columns if name not in order_cols]
    collected_df = top_df.agg(
        F.sort_array(F.collect_list(F.struct(*order_cols, *other_cols))).alias("rows")
    )
    return collected_df.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).cast("long").alias("row_no"),
        *[F.col("col")[name].alias(name) for name in df.columns],
    )
