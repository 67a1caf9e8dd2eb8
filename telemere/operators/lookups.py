"""Join a large, possibly skewed DataFrame to a lookup table with few rows per join key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.reuse import truncate_lineage
from telemere.settings import BROADCAST_BYTES, ROWS_PER_TASK

# Only the most frequent keys are salted. Any key beyond this limit has less than 1 / _MAX_SALTED_KEYS of the rows.
_MAX_SALTED_KEYS = 100_000


def deterministic_salt(num_shards: Column, columns: Sequence[str]) -> Column:
    """Return a 0-based salt that is stable across task retries and spreads duplicate rows from different partitions."""
    return F.pmod(F.xxhash64(*columns, F.spark_partition_id()), num_shards)


@dataclass(frozen=True)
class LookupTable:
    """A lookup table that uses a broadcast join if its estimated size allows, and a salted join otherwise."""

    rows: DataFrame
    keys: Sequence[str]
    small: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> LookupTable:
        """Materialise `df` and estimate its size. JSON length plus 8 bytes per column is a deliberate overestimate."""
        materialised_df = truncate_lineage(df)
        size_bytes = materialised_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns))
        ).first()[0]
        return cls(
            materialised_df,
            keys,
            (size_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession),
        )

    def join_to(
        self, df: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Inner or left join `df` to the lookup table. Hot keys are salted by `spread_by` (default: all columns)."""
        if self.small:
            return df.join(F.broadcast(self.rows), list(self.keys), how)

        rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
        key_hash = F.xxhash64(*self.keys).alias("_key_hash")
        shard_counts_df = df.groupBy(key_hash).agg(
            F.ceil(F.count("*") / rows_per_task).alias("_shards")
        )
        hot_keys_df = truncate_lineage(
            shard_counts_df.filter(F.col("_shards") > 1)
            .orderBy(F.desc("_shards"))
            .limit(_MAX_SALTED_KEYS)
        )

        def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
            with_shards_df = side_df.select("*", key_hash).join(
                F.broadcast(hot_keys_df), "_key_hash", "left"
            )
            return with_shards_df.select(*side_df.columns, salt.alias("_salt"))

        num_shards = F.coalesce("_shards", F.lit(1))
        salted_df = add_salt(
            df, deterministic_salt(num_shards, spread_by or df.columns)
        )
        replicated_lookup_df = add_salt(
            self.rows, F.explode(F.sequence(F.lit(0).cast("long"), num_shards - 1))
        )
        return salted_df.join(replicated_lookup_df, [*self.keys, "_salt"], how).drop(
            "_salt"
        )
