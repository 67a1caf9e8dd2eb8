"""Exact per-group quantiles of integer values, for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemere.operators.lookups import LookupTable
from telemere.operators.sequences import frame_through_current_row

# The first pass uses log-scale bins about 3% wide. Each later pass splits a bin into equal-width sub-bins.
_BINS_PER_LOG_UNIT = 32
_SUB_BINS_PER_BIN = 1 << 16


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Use integer division, since floating-point rounding can make the quotient one too high."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_weighted_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str, output_col: str
) -> DataFrame:
    """Add each group's lower median of `value_col`, weighted by `weight_col`. For histograms of bounded size."""
    window = Window.partitionBy(*keys)
    reaches_half = 2 * F.sum(weight_col).over(
        frame_through_current_row(window.orderBy(value_col))
    ) >= F.sum(weight_col).over(window)
    return df.withColumn(output_col, F.when(reaches_half, F.col(value_col))).withColumn(
        output_col, F.min(output_col).over(window)
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute exact nearest-rank percentiles per group, with one output column per entry of `percentiles`.

    Each pass builds a histogram to find the bin containing the target rank, and the next pass subdivides that bin
    until it holds a single value. This usually takes two or three passes, and at most five. Only counts are
    shuffled, and no group is ever sorted. Keys and values must not be null.
    """
    value = F.col(value_col)
    low = F.col("_low")
    high = F.col("_high")
    percentile_window = Window.partitionBy(*keys, "_percent")

    def build_histogram(
        values_df: DataFrame, group_cols: Sequence[str], bin_id: Column
    ) -> DataFrame:
        grouped = values_df.groupBy(*group_cols, bin_id.alias("_cell"))
        return grouped.agg(
            F.count("*").alias("_rows"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )

    def find_target_bins(histogram_df: DataFrame) -> LookupTable:
        preceding_count = F.sum("_rows").over(
            frame_through_current_row(percentile_window.orderBy("_cell"))
        ) - F.col("_rows")
        bins_df = histogram_df.withColumn(
            "_rank", F.col("_rank") - preceding_count
        ).filter(F.col("_rank").between(1, F.col("_rows")))
        return LookupTable.of(
            bins_df.select(*keys, "_percent", "_rank", "_low", "_high"), keys
        )

    target_bins = find_target_bins(
        build_histogram(
            df,
            keys,
            F.signum(value)
            * F.floor(F.log1p(F.abs(value.cast("double"))) * _BINS_PER_LOG_UNIT),
        )
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_rank",
            _integer_divide(
                F.sum("_rows").over(percentile_window) * F.col("_percent") + 99, 100
            ),
        )
    )
    while not target_bins.rows.filter(low < high).isEmpty():
        candidates_df = target_bins.join_to(df.select(*keys, value_col)).filter(
            value.between(low, high)
        )
        sub_bin_id = _integer_divide(
            value - low, _integer_divide(high - low, _SUB_BINS_PER_BIN) + 1
        )
        target_bins = find_target_bins(
            build_histogram(candidates_df, [*keys, "_percent", "_rank"], sub_bin_id)
        )
    return target_bins.rows.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("_percent") == percentile, low)).alias(name)
            for name, percentile in percentiles.items()
        ]
    )
