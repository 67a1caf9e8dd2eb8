"""Checkpointing and caching helpers for reusing a DataFrame. Both tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from telemere.folders import get_shared_dir


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory. Use this for results that outlive the function that creates them."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of the block. Partitions lost with an executor are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
