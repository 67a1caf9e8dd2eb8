"""Find sensors exposed to the same weather by correlating their temperature deviations.

Sensors are hashed into blocks. Each pair of blocks forms a tile, in which matrix products give exact correlations.
All pairs are compared: at a dense site, noise determines the top matches, so approximate pruning would miss them.
A tile emits only each sensor's top five peers, and its size is independent of the fleet size.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemere.functions.measures import has_plausible_temperature
from telemere.reuse import truncate_lineage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PEERS = 5
MIN_SHARED_HOURS = 48
MIN_CORRELATION = 0.7

# In degrees: deviations are clipped to +/- MAX_DEVIATION, and their range must exceed MIN_SPAN to be correlated.
MAX_DEVIATION = 2.0
MIN_SPAN = 0.001

# Each block is serialized as a single row, so blocks hold fewer sensors when histories are long.
_BLOCK_POINTS = 1 << 19
_BLOCKS_PER_PARTITION = 16

_PEER_PAIR_SCHEMA = (
    "sensor_id string, peer_id string, shared_hours long, correlation double"
)


def weather_peers(readings: DataFrame, block_sensors: int = 1024) -> DataFrame:
    """Return each sensor's top five peers by correlation of hourly deviations, with a minimum correlation of 0.7.

    A deviation is the hourly mean temperature minus the sensor's median for that hour of day. Peers must overlap by
    at least 48 hours. The result is exact, and runtime is quadratic in the number of sensors. `block_sensors` only
    controls tile size: a tile holds the series of two blocks, each with roughly that many sensors.
    """
    blocks_df = _group_into_blocks(
        truncate_lineage(_build_deviation_series(readings)), block_sensors
    )
    # Each task reads two materialized partitions, which avoids shuffling a block once per tile.
    other_blocks_df = blocks_df.toDF("other_block", "others").hint(
        "shuffle_replicate_nl"
    )
    pairs_df = blocks_df.join(
        other_blocks_df, F.col("block") <= F.col("other_block")
    ).mapInArrow(_top_peers_in_tiles, _PEER_PAIR_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(F.desc("correlation"), "peer_id")
    )
    return (
        pairs_df.withColumn("place", rank)
        .filter(F.col("place") <= MAX_PEERS)
        .drop("place")
    )


def _build_deviation_series(readings: DataFrame) -> DataFrame:
    """Collect each sensor's (hour, deviation) `points`. Array size is bounded by the time range, not the row count."""
    epoch_hour = F.unix_date(F.col("event_time").cast("date")) * 24 + F.hour(
        "event_time"
    )
    hourly_groups = readings.filter(has_plausible_temperature()).groupBy(
        "sensor_id", epoch_hour.alias("hour")
    )
    baseline = F.median("mean").over(
        Window.partitionBy("sensor_id", F.pmod("hour", F.lit(24)))
    )
    deviation = F.least(
        F.greatest(F.col("mean") - baseline, F.lit(-MAX_DEVIATION)),
        F.lit(MAX_DEVIATION),
    )
    return (
        hourly_groups.agg(F.avg("temperature").alias("mean"))
        .repartition("sensor_id")
        .withColumn("deviation", deviation)
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "deviation"))).alias("points")
        )
        .filter(F.size("points") >= MIN_SHARED_HOURS)
    )


def _group_into_blocks(series_df: DataFrame, block_sensors: int) -> DataFrame:
    """Return one row per `block`, with the series of its `sensors` sorted by sensor ID."""
    num_sensors, num_points = series_df.agg(
        F.count("*"), F.sum(F.size("points"))
    ).first()
    num_blocks = max(
        math.ceil(num_sensors / block_sensors),
        math.ceil((num_points or 1) / _BLOCK_POINTS),
    )
    parallelism = series_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_blocks,
        max(math.ceil(num_blocks / _BLOCKS_PER_PARTITION), math.isqrt(4 * parallelism)),
    )
    sensor_series = F.struct(
        "sensor_id",
        F.col("points.hour").alias("hours"),
        F.col("points.deviation").alias("deviations"),
    )
    block_groups = series_df.groupBy(
        F.pmod(F.xxhash64("sensor_id"), F.lit(num_blocks)).alias("block")
    )
    return truncate_lineage(
        block_groups.agg(
            F.sort_array(F.collect_list(sensor_series)).alias("sensors")
        ).repartition(num_partitions)
    )


class _DeviationMatrix(NamedTuple):
    """A sensor-by-hour matrix of centred deviations (0 where missing), with a presence mask."""

    values: np.ndarray
    present: np.ndarray


def _top_peers_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(
            batch["sensors"],
            batch["others"],
            pc.equal(batch["block"], batch["other_block"]).to_pylist(),
        )
        if peer_tables := [
            table
            for left, right, is_same_block in tiles
            for table in _top_peers_in_tile(left.values, right.values, is_same_block)
        ]:
            yield from pa.concat_tables(peer_tables).combine_chunks().to_batches()


def _top_peers_in_tile(
    left: pa.StructArray, right: pa.StructArray, is_same_block: bool
) -> Iterator[pa.Table]:
    """For each sensor in either block, yield its top peers from the other block."""
    hours = np.intersect1d(
        *[block.field("hours").flatten().unique().to_numpy() for block in (left, right)]
    )
    if len(hours) < MIN_SHARED_HOURS:
        return
    overlap_counts, correlations = _pairwise_correlations(
        _build_deviation_matrix(left, hours), _build_deviation_matrix(right, hours)
    )
    left_ids = left.field("sensor_id")
    right_ids = right.field("sensor_id")
    if is_same_block:
        np.fill_diagonal(correlations, 0)
    else:
        yield _select_top_peers(right_ids, left_ids, overlap_counts.T, correlations.T)
    yield _select_top_peers(left_ids, right_ids, overlap_counts, correlations)


def _build_deviation_matrix(
    block: pa.StructArray, hours: np.ndarray
) -> _DeviationMatrix:
    """Build a block's deviation matrix over the given sorted hours, centring each sensor on its mean."""
    row_indices = pc.list_parent_indices(block.field("hours")).to_numpy()
    block_hours, deviations = (
        block.field(name).flatten().to_numpy() for name in ("hours", "deviations")
    )
    centred = (
        deviations
        - (np.bincount(row_indices, deviations) / np.bincount(row_indices))[row_indices]
    )
    hour_mask = np.isin(block_hours, hours)
    cell_indices = row_indices[hour_mask], np.searchsorted(
        hours, block_hours[hour_mask]
    )
    values, present = np.zeros((2, len(block), len(hours)))
    values[cell_indices], present[cell_indices] = centred[hour_mask], 1
    return _DeviationMatrix(values, present)


def _select_top_peers(
    sensor_ids: pa.Array,
    peer_ids: pa.Array,
    overlap_counts: np.ndarray,
    correlations: np.ndarray,
) -> pa.Table:
    """Select the top peers for each row, breaking ties by lowest column index."""
    remaining = correlations.copy()
    row_indices = np.arange(len(sensor_ids))
    index_pairs = []
    for _ in range(MAX_PEERS):
        best_columns = remaining.argmax(axis=1)
        index_pairs.append(
            np.array([row_indices, best_columns])[
                :, remaining[row_indices, best_columns] >= MIN_CORRELATION
            ]
        )
        remaining[row_indices, best_columns] = 0
    sensor_indices, peer_indices = np.hstack(index_pairs)
    metrics = {
        "shared_hours": overlap_counts[sensor_indices, peer_indices].astype(np.int64),
        "correlation": correlations[sensor_indices, peer_indices],
    }
    return pa.table(
        {
            "sensor_id": sensor_ids.take(sensor_indices),
            "peer_id": peer_ids.take(peer_indices),
            **metrics,
        }
    )


def _pairwise_correlations(
    left: _DeviationMatrix, right: _DeviationMatrix
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of overlapping hours, and the Pearson correlation over them, for each left/right row pair.

    The correlation is 0 if the overlap is too short or either series is near-constant over it.
    """
    overlap_counts = left.present @ right.present.T
    left_sums, left_sum_squares = _pairwise_moments(left, right, overlap_counts)
    right_sums, right_sum_squares = _pairwise_moments(
        right, left, overlap_counts.T.copy()
    )
    sum_products = left.values @ right.values.T - left_sums * right_sums.T / np.maximum(
        overlap_counts, 1
    )
    return overlap_counts, np.minimum(
        sum_products / np.sqrt(left_sum_squares * right_sum_squares.T), 1
    )


def _pairwise_moments(
    left: _DeviationMatrix, right: _DeviationMatrix, overlap_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each left row's sum and centred sum of squares over the hours it shares with each right row.

    The sum of squares is infinite where the overlap is too short or the range too small for the pair to be peers.
    """
    sums = left.values @ right.present.T
    sum_squares = (
        left.values * left.values
    ) @ right.present.T - sums * sums / np.maximum(overlap_counts, 1)

    # Compute the exact range only where the sum of squares is inconclusive: within the bounds implied by `MIN_SPAN`.
    is_eligible = (sum_squares > MIN_SPAN**2 / 2) & (overlap_counts >= MIN_SHARED_HOURS)
    needs_range_check = is_eligible & (sum_squares <= overlap_counts * MIN_SPAN**2 / 4)
    for row in np.flatnonzero(needs_range_check.any(axis=1)):
        overlap_values = np.where(
            right.present[needs_range_check[row]] * left.present[row],
            left.values[row],
            np.nan,
        )
        is_eligible[row, needs_range_check[row]] = (
            np.nanmax(overlap_values, axis=1) - np.nanmin(overlap_values, axis=1)
            > MIN_SPAN
        )
    return sums, np.where(is_eligible, sum_squares, np.inf)
