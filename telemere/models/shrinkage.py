"""Shrink small-sample estimates toward a prior, using the same weighting rule at every sample size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shrinkage_weight(count: Column, midpoint: int) -> Column:
    """Return a weight that is 0 with no data, 0.5 at `midpoint`, and close to 1 at a few times `midpoint`."""
    return count**2 / (count**2 + midpoint**2)


def shrink_estimate(estimate: Column, prior: Column, weight: Column) -> Column:
    """Return the weighted mean of `estimate` (with `weight`) and `prior`, falling back to whichever is not null."""
    return F.coalesce(weight * estimate + (1 - weight) * prior, prior, estimate)
