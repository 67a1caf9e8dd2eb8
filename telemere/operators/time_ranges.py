"""Time-range window aggregations and as-of lookups without a self-join.

Time is bucketed into blocks of one or more window lengths, and each row is replicated to the blocks that may need
it, at most two. A task therefore processes one block of one key at a time. Aggregate to one row per key and
timestamp first, so that duplicates cannot skew a block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from telemere.functions.times import epoch_micros, floor_to, to_micros

# Block width as a multiple of the lookback. Only about 1 / _SPANS_PER_BLOCK of the rows are replicated.
_SPANS_PER_BLOCK = 8


def _replicate_to_blocks(
    df: DataFrame, time_col: str, block_width: int, lookback: int, lookahead: int = 0
) -> DataFrame:
    """Replicate each row to the blocks whose windows can include it. `_block` is the block start in microseconds."""
    first_block = floor_to(F.col("_at") - lookahead, block_width)
    last_block = floor_to(F.col("_at") + lookback, block_width)
    blocks = F.when(first_block == last_block, F.array(first_block)).otherwise(
        F.array(first_block, last_block)
    )
    return df.withColumn("_at", epoch_micros(F.col(time_col))).withColumn(
        "_block", F.explode(blocks)
    )


def _drop_replicas(df: DataFrame, block_width: int) -> DataFrame:
    """Keep each row only in the block that contains its timestamp."""
    return df.filter(F.col("_block") == floor_to(F.col("_at"), block_width)).drop(
        "_at", "_block"
    )


def with_range_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sum_cols: Mapping[str, str],
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Add per-key sums over the half-open range `[time - before, time + after)` around each row.

    `sum_cols` maps each output column to its source column. An empty range sums to 0.

    All ranges in a block share a pivot timestamp, so each sum combines two running totals, one in each direction
    from the pivot. The cost does not grow with the rows per range, and no precision is lost to subtraction.
    """
    lookback = to_micros(before)
    lookahead = to_micros(after)
    if min(lookback, lookahead) < 0 or lookback + lookahead == 0:
        raise ValueError(
            "the range must not be empty, and neither of its parts negative"
        )
    block_window = Window.partitionBy(*keys, "_block")
    asc_window = block_window.orderBy("_at").rangeBetween(
        Window.unboundedPreceding, lookahead - 1
    )
    desc_window = block_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, lookback
    )
    past_pivot = F.col("_at") >= F.col("_block") + lookahead

    def range_sum(name: str) -> Column:
        sum_from_pivot = F.sum(F.when(past_pivot, F.col(name))).over(asc_window)
        sum_before_pivot = F.sum(F.when(~past_pivot, F.col(name))).over(desc_window)
        return F.coalesce(sum_before_pivot, F.lit(0)) + F.coalesce(
            sum_from_pivot, F.lit(0)
        )

    replicated_df = _replicate_to_blocks(
        df, time_col, lookback + lookahead, lookback, lookahead
    )
    return _drop_replicas(
        replicated_df.withColumns(
            {name: range_sum(source) for name, source in sum_cols.items()}
        ),
        lookback + lookahead,
    )


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sum_cols: Mapping[str, str],
    duration: timedelta,
) -> DataFrame:
    """Add per-key sums over `[time - duration, time)`, at half the cost of `with_range_sums`.

    Totals must stay below 2^53. Each sum is the difference of two running totals. Integer and fractional parts are
    summed separately, so that the subtraction loses no precision even after a large value.
    """
    block_width = to_micros(duration) * _SPANS_PER_BLOCK
    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")

    def trailing_sum(value: Column) -> Column:
        sum_before_row, sum_before_range = (
            F.coalesce(
                F.sum(value).over(
                    block_window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
                ),
                F.lit(0),
            )
            for lookback in (0, to_micros(duration))
        )
        return sum_before_row - sum_before_range

    def precise_trailing_sum(name: str) -> Column:
        if isinstance(df.schema[name].dataType, IntegralType):
            return trailing_sum(F.col(name))
        return trailing_sum(F.rint(name)) + trailing_sum(F.col(name) - F.rint(name))

    replicated_df = _replicate_to_blocks(df, time_col, block_width, to_micros(duration))
    return _drop_replicas(
        replicated_df.withColumns(
            {name: precise_trailing_sum(source) for name, source in sum_cols.items()}
        ),
        block_width,
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    max_age: timedelta,
) -> DataFrame:
    """Forward-fill `value_col` with the key's latest non-null value that is at most `max_age` old (an as-of lookup).

    `<value_col>_time` holds the timestamp of that value. Both columns are null if there is no such value.
    """
    block_width = max(to_micros(max_age), 1) * _SPANS_PER_BLOCK
    value_time_col = f"{value_col}_time"
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = _replicate_to_blocks(
        df, time_col, block_width, to_micros(max_age)
    ).withColumns(
        {
            value_time_col: F.max(
                F.when(F.col(value_col).isNotNull(), F.col(time_col))
            ).over(running_window),
            value_col: F.last(value_col, ignorenulls=True).over(running_window),
        }
    )
    is_fresh = F.col(value_time_col) >= F.col(time_col) - F.lit(max_age)
    return _drop_replicas(filled_df, block_width).withColumns(
        {name: F.when(is_fresh, F.col(name)) for name in (value_col, value_time_col)}
    )


def with_previous_row_within(
    df: DataFrame, keys: Sequence[str], time_col: str, max_age: timedelta
) -> DataFrame:
    """Add `previous_<name>` for each non-key column, taken from the previous row if it is at most `max_age` older."""
    block_width = max(to_micros(max_age), 1) * _SPANS_PER_BLOCK
    block_window = Window.partitionBy(*keys, "_block").orderBy("_at")
    is_fresh = F.lag("_at").over(block_window) >= F.col("_at") - to_micros(max_age)
    lags = {
        f"previous_{name}": F.when(is_fresh, F.lag(name).over(block_window))
        for name in df.columns
        if name not in keys
    }
    return _drop_replicas(
        _replicate_to_blocks(df, time_col, block_width, to_micros(max_age)).withColumns(
            lags
        ),
        block_width,
    )
