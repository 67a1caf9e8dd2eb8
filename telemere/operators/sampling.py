"""Deterministic, fixed-size uniform sampling per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group without replacement, adding a 1-based `draw_no` and the size `group_rows`.

    Each row gets an exponentially distributed sort key derived from the seed and a hash of its content. The rows
    with the smallest sort keys are selected, so the result does not depend on input order. Duplicate rows are
    sampled independently, but only their `sample_size` smallest sort keys are generated: with `n` duplicates
    remaining, the gap to the next sort key is exponential with rate `n`. Spark applies the per-group limit within
    each task before the shuffle.
    """

    def append_sort_key(sort_keys: Column, index: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64("_content", index), 11) + 1) / float(
            1 << 53
        )
        gap = -F.log(uniform) / (F.col("count") - index)
        return F.array_append(
            sort_keys,
            F.coalesce(F.try_element_at(sort_keys, F.lit(-1)), F.lit(0.0)) + gap,
        )

    counts_df = df.groupBy(*df.columns).count()
    row_hash = F.xxhash64(
        F.lit(seed), *df.columns, *[F.col(name).isNull() for name in df.columns]
    )
    duplicate_indices = F.sequence(
        F.lit(0).cast("long"), F.least("count", F.lit(sample_size)) - 1
    )
    window = Window.partitionBy(*keys).orderBy("_arrival")
    sampled_df = (
        counts_df.withColumn("_content", row_hash)
        .withColumn(
            "_arrival",
            F.explode(
                F.aggregate(
                    duplicate_indices, F.array().cast("array<double>"), append_sort_key
                )
            ),
        )
        .select(*df.columns, F.row_number().over(window).alias("draw_no"))
        .filter(F.col("draw_no") <= sample_size)
    )
    return sampled_df.join(
        df.groupBy(*keys).agg(F.count("*").alias("group_rows")), list(keys)
    )
