"""DataFrame helpers for reading input columns, applying Arrow UDFs and adding result columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemere.llm.arrays import lengths_to_offsets
from telemere.operators.lookups import LookupTable
from telemere.reuse import truncate_lineage

# Bytes of text processed per function call. This bounds memory use regardless of Spark's Arrow batch size.
BATCH_BYTES = 1 << 20

MAX_DOC_ID = 2**63 - 1

_ARROW_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def doc_id_sort_key() -> Column:
    """Return `doc_id` as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    excluded = {name.lower() for name in names}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    fields = F.inline(F.array(struct_col))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def compute_num_groups(spark: SparkSession, total_size: float, group_size: int) -> int:
    """Return the number of groups needed to keep each within roughly `group_size`, with at least one per core."""
    return max(
        math.ceil(total_size / group_size), spark.sparkContext.defaultParallelism
    )


def salted_lookup(df: DataFrame, join_key: str) -> LookupTable:
    """Build a lookup table that grows with the corpus. It is never broadcast; joins salt the other side's hot keys."""
    return LookupTable(truncate_lineage(df), [join_key], small=False)


def iter_bounded_slices(
    values: pa.Array, max_size: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_size` bytes or list elements. An oversized value gets its own slice."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, since each batch has several copies off-heap."""
    if spark.conf.get(_ARROW_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BYTES_CONFIG_KEY, 8 * BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply `func`, which returns one result per value, to a text or list column in size-bounded batches."""

    @F.arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(batch[rows]) for rows in iter_bounded_slices(batch)]
        )
        release_memory()
        return results

    return apply(column)
