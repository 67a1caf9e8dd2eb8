"""Compare two DataFrames in one shuffle. Null equals null, NaN equals NaN, and duplicates are combined map-side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_missing_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of `candidates` that are not in `existing`."""
    union_df = candidates.withColumn("_held", F.lit(False)).unionByName(
        existing.withColumn("_held", F.lit(True))
    )
    return (
        union_df.groupBy(*candidates.columns)
        .agg(F.max("_held").alias("_held"))
        .filter(~F.col("_held"))
        .drop("_held")
    )


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each distinct row with `surplus`, its count in `left` minus its count in `right` (possibly 0 or less)."""
    union_df = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    return union_df.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus"))
