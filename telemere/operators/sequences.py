"""Skew-resistant window operations over each key's ordered rows.

A plain window would send all rows of a hot sensor or log partition to one task. These operators split each key into
chunks, such as days or offset ranges, process the chunks in parallel, and then reconcile chunk boundaries using at
most two rows per chunk. `chunk_id` must be non-decreasing in `order_col`, and `order_col` must be unique and
non-null within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def counter_chunk(counter_col: str) -> Column:
    """Return a chunk ID that buckets offsets, line numbers or other counters into ranges of 65,536."""
    return F.shiftright(counter_col, 16)


def day_chunk() -> Column:
    """Return the event date as a chunk ID. At second precision, a chunk has at most 86,400 distinct timestamps."""
    return F.col("event_time").cast("date")


def frame_through_current_row(window: WindowSpec) -> WindowSpec:
    """Return a cumulative window frame that includes the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def frame_before_current_row(window: WindowSpec) -> WindowSpec:
    """Return a cumulative window frame that excludes the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _chunk_boundary_group(is_boundary: Column) -> Column:
    """Return a grouping column: null for boundary rows, so they share a group, and the chunk ID for other rows."""
    return F.when(~is_boundary, F.col("_chunk"))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunk_id: Column,
    keep: Column | None = None,
) -> DataFrame:
    """Add `previous_<name>` for each non-key column: its value in the previous row, or null in a key's first row.

    The result is filtered by the `keep` predicate. Only matching rows and chunk boundary rows are shuffled again.
    """
    keep = F.lit(True) if keep is None else keep
    lag_sources = {f"previous_{name}": name for name in df.columns if name not in keys}
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    boundary_window = Window.partitionBy(*keys, "_lane").orderBy(order_col)
    is_first = F.col(f"previous_{order_col}").isNull()
    lags = {
        lag_col: F.lag(name).over(chunk_window) for lag_col, name in lag_sources.items()
    }
    corrected_lags = {
        lag_col: F.when(is_first, F.lag(name).over(boundary_window)).otherwise(
            F.col(lag_col)
        )
        for lag_col, name in lag_sources.items()
    }
    return (
        df.withColumn("_chunk", chunk_id)
        .withColumns({**lags, "_last": F.lead(order_col).over(chunk_window).isNull()})
        .withColumn("_lane", _chunk_boundary_group(is_first | F.col("_last")))
        .filter(F.col("_lane").isNull() | keep)
        .withColumns(corrected_lags)
        .filter(keep)
        .drop("_chunk", "_last", "_lane")
    )


def find_constant_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunk_id: Column,
    value_col: str,
    min_run_length: int = 1,
) -> DataFrame:
    """Find maximal runs of at least `min_run_length` consecutive rows with the same `value_col` (gaps and islands).

    Comparison is null-safe. Returns one row per run with the keys, `value_col`, `run_start`, `run_end`, the row
    count as `reports`, and `next_start`, the start of the next run or null.
    """
    meets_min_length = F.col("reports") >= min_run_length
    partial_runs_df = _find_runs_in_chunks(
        df.withColumn("_chunk", chunk_id), keys, order_col, value_col
    )
    runs_df = _merge_partial_runs(
        partial_runs_df.filter(F.col("_lane").isNull() | meets_min_length),
        [*keys, "_lane"],
        value_col,
    )
    return runs_df.filter(meets_min_length).drop("_lane", "_run")


def _find_runs_in_chunks(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Return the last row of each run within a chunk, with the run's start and length."""
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    row_no = F.col("_place")
    flagged_df = df.withColumns(
        {
            "_place": F.row_number().over(chunk_window),
            "_opens": ~F.lag(value_col).over(chunk_window).eqNullSafe(F.col(value_col)),
            "_closes": ~F.lead(value_col)
            .over(chunk_window)
            .eqNullSafe(F.col(value_col)),
            "next_start": F.lead(order_col).over(chunk_window),
        }
    )

    def value_at_run_start(column: Column) -> Column:
        return F.max(F.when(F.col("_opens") | (row_no == 1), column)).over(
            frame_through_current_row(chunk_window)
        )

    starts_chunk = F.col("reports") == row_no
    ends_chunk = F.col("next_start").isNull()
    return (
        flagged_df.withColumns(
            {
                "run_start": value_at_run_start(F.col(order_col)),
                "reports": row_no - value_at_run_start(row_no) + 1,
            }
        )
        .filter(F.col("_closes") | ends_chunk)
        .withColumn("_lane", _chunk_boundary_group(starts_chunk | ends_chunk))
        .withColumnRenamed(order_col, "run_end")
    )


def _merge_partial_runs(
    partial_runs_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Merge each partial run into the previous one if their values match and the previous one ends its chunk."""
    window = Window.partitionBy(*group_cols).orderBy("run_start")
    is_adjacent = F.lag(F.col("next_start").isNull(), default=False).over(window)
    continues_run = is_adjacent & F.lag(value_col).over(window).eqNullSafe(
        F.col(value_col)
    )
    return (
        partial_runs_df.withColumn("_opens", ~continues_run)
        .withColumn(
            "_run", F.count_if("_opens").over(frame_through_current_row(window))
        )
        .groupBy(*group_cols, "_run", value_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("reports").alias("reports"),
            F.max("next_start").alias("next_start"),
        )
        .withColumn(
            "next_start", F.coalesce("next_start", F.lead("run_start").over(window))
        )
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    chunk_id: Column,
    value_col: str,
    initial: DataFrame,
) -> DataFrame:
    """Replace `value_col` with its running maximum over the key's preceding rows.

    `initial` holds the keys and the starting maximum in `value_col`, for keys that have one from before `df`.
    """
    chunked_df = df.withColumn("_chunk", chunk_id)
    chunk_max_df = chunked_df.groupBy(*keys, "_chunk").agg(
        F.max(value_col).alias(value_col)
    )
    cross_chunk_window = frame_before_current_row(
        Window.partitionBy(*keys).orderBy(F.col("_chunk").asc_nulls_first())
    )
    preceding_max_df = chunk_max_df.unionByName(
        initial, allowMissingColumns=True
    ).select(
        *keys, "_chunk", F.max(value_col).over(cross_chunk_window).alias("_carried")
    )
    chunk_window = frame_before_current_row(
        Window.partitionBy(*keys, "_chunk").orderBy(order_col)
    )
    return (
        chunked_df.join(preceding_max_df, [*keys, "_chunk"])
        .withColumn(
            value_col, F.greatest("_carried", F.max(value_col).over(chunk_window))
        )
        .select(*df.columns)
    )
