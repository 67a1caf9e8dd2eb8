"""Partition a corpus into bounded-size shards so that identical windows always land in the same shard.

Sharding by document would require searching every shard against all others. Instead, a window is partitioned by its
*anchor* (minimizer), the minimum hash of its n-grams. Consecutive windows usually share an anchor and are shuffled
together as one *fragment*. Documents are shuffled once, into blocks, and each block is processed in three passes:

1. Emit anchors for a global count. A window with a unique anchor cannot be a duplicate, so it is not shuffled.
2. Deduplicate the remaining fragments and send them to their shards. Each shard indexes its fragments and finds the
   windows that occur in an earlier document. Windows with a hot anchor are partitioned by window hash to avoid skew.
3. Remove the duplicate spans found by the shards from the block's documents.

Hashes are used only for routing. Matches are verified on the text, so collisions cost time but do not affect results.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from telemere.llm import arrays
from telemere.llm.frames import (
    MAX_DOC_ID,
    columns_except,
    compute_num_groups,
    doc_id_sort_key,
    text_or_empty,
)
from telemere.llm.texts import Texts, TextUnits

_UNIQUE, _SHARED, _HOT = 0, 1, 2

# Estimated per-row overhead, so that large numbers of empty texts are also spread across blocks.
_ROW_BYTES = 64

# Each pair of groups exchanges one row of list columns, rather than one row per anchor, fragment or span.
_ANCHORS_SCHEMA = pa.schema(
    {
        "tally": pa.int64(),
        "block": pa.int64(),
        "anchors": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)
_STATES_SCHEMA = pa.schema(
    {"tally": pa.int64(), "block": pa.int64(), "states": pa.list_(pa.int8())}
)
_SPANS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "starts": pa.list_(pa.int32()),
        "lengths": pa.list_(pa.int32()),
    }
)
_FRAGMENTS_SCHEMA = pa.schema(
    [
        *_SPANS_SCHEMA,
        ("shard", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("packed", pa.binary()),
    ]
)


@dataclass(frozen=True)
class TaskSizeLimits:
    """Limits on how much data a task holds in memory at once. They do not affect results."""

    block_bytes: int = 4 << 20
    tally_anchors: int = 1 << 20
    shard_bytes: int = 4 << 20
    hot_anchor_count: int = 4096


@dataclass(frozen=True)
class Shard:
    """Distinct fragments, the minimum doc id of each, and their occurrences: fragment `held[i]` is in `doc_ids[i]`."""

    fragments: TextUnits
    owners: np.ndarray
    held: np.ndarray
    doc_ids: np.ndarray


@dataclass(frozen=True)
class DedupStrategy(ABC):
    """Defines how to split text into units, search a shard and build the output. Window and anchor are in units."""

    window: int
    anchor: int

    def __post_init__(self) -> None:
        if not 1 <= self.anchor <= self.window:
            raise ValueError(
                "a window needs at least one unit, and its anchor must fit in it"
            )

    @property
    @abstractmethod
    def unit_bytes(self) -> int:
        """Typical size of a unit in bytes, used to estimate the number of groups."""

    @property
    @abstractmethod
    def result_schema(self) -> str:
        """DDL schema of the columns that `cut` returns."""

    @abstractmethod
    def units_of(self, texts: Texts) -> TextUnits:
        """Split texts into units."""

    @abstractmethod
    def find(self, shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the spans covered by windows that also occur in a document with a smaller id.

        Returns each span's occurrence index (ascending), start within that occurrence, and length.
        """

    @abstractmethod
    def cut(
        self, units: TextUnits, starts: np.ndarray, ends: np.ndarray
    ) -> dict[str, pa.Array]:
        """Remove the given sorted, maximal spans of units from the texts and return the result columns."""


def remove_duplicate_spans(
    docs: DataFrame, strategy: DedupStrategy, size_limits: TaskSizeLimits
) -> DataFrame:
    """Remove duplicate spans from each document, replacing `text` with the result columns of `strategy`."""
    spark = docs.sparkSession
    result_schema = StructType.fromDDL(strategy.result_schema)
    total_bytes, row_count = docs.agg(
        F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")
    ).first()
    windows_per_fragment = (strategy.window - strategy.anchor + 2) / 2
    fragment_count = total_bytes / strategy.unit_bytes / windows_per_fragment
    router = _Router(
        strategy,
        tallies=compute_num_groups(spark, fragment_count, size_limits.tally_anchors),
        shards=compute_num_groups(
            spark,
            total_bytes * (1 + strategy.window / windows_per_fragment),
            size_limits.shard_bytes,
        ),
        hot_count=size_limits.hot_anchor_count,
    )

    passthrough = F.struct(*columns_except(docs, ["text", *result_schema.names]))
    input_df = docs.select(
        doc_id_sort_key().alias("id"),
        text_or_empty().alias("text"),
        passthrough.alias("carried"),
    )
    block_count = compute_num_groups(
        spark, total_bytes + _ROW_BYTES * row_count, size_limits.block_bytes
    )
    blocks = input_df.withColumn(
        "block", F.pmod(F.xxhash64("id", "text"), F.lit(block_count))
    ).groupBy("block")

    anchors_df = blocks.applyInArrow(
        lambda block: router.send_anchors(block), from_arrow_schema(_ANCHORS_SCHEMA)
    )
    states_df = anchors_df.groupBy("tally").applyInArrow(
        lambda table: router.count(table), from_arrow_schema(_STATES_SCHEMA)
    )
    fragments_df = blocks.cogroup(states_df.groupBy("block")).applyInArrow(
        lambda block, states_table: router.send_fragments(block, states_table),
        from_arrow_schema(_FRAGMENTS_SCHEMA),
    )
    spans_df = fragments_df.groupBy("shard").applyInArrow(
        lambda table: router.search(table), from_arrow_schema(_SPANS_SCHEMA)
    )
    output_schema = StructType([input_df.schema["carried"], *result_schema])
    deduplicated_df = blocks.cogroup(spans_df.groupBy("block")).applyInArrow(
        lambda block, spans_table: router.cut(block, spans_table).cast(
            to_arrow_schema(output_schema)
        ),
        output_schema,
    )
    return deduplicated_df.select("carried.*", *result_schema.names)


def group_spans_by_text(
    units: TextUnits, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group sorted spans of units into one list per text, with positions relative to the text's first unit."""
    base_offsets = units.offsets[arrays.find_segment_ids(starts, units.offsets)]
    spans = arrays.to_struct_array(start=starts - base_offsets, end=ends - base_offsets)
    return arrays.to_list_array(np.searchsorted(starts, units.offsets), spans)


def remove_byte_ranges(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Texts:
    """Return the texts with the given sorted, disjoint byte ranges removed."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    bytes_removed_before = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return Texts(texts.data[keep_mask], texts.offsets - bytes_removed_before)


@dataclass(frozen=True)
class _Router:
    """Per-group processing of a block, a tally (anchor-count partition) or a shard.

    Positions are unit offsets into a block's documents, sorted by id.
    """

    removal: DedupStrategy
    tallies: int
    shards: int
    hot_count: int

    def send_anchors(self, block: pa.Table) -> pa.Table:
        block, units = self._read(block)
        anchors, counts = np.unique(self._fragments(units)[2], return_counts=True)
        row_offsets = arrays.run_offsets(anchors >> 32)
        columns = {
            "tally": anchors[row_offsets[:-1]] >> 32,
            "block": pa.repeat(block["block"][0], len(row_offsets) - 1),
            "anchors": arrays.to_list_array(row_offsets, anchors.astype(np.int32)),
            "counts": arrays.to_list_array(row_offsets, counts),
        }
        return pa.table(columns, _ANCHORS_SCHEMA)

    def count(self, anchors_table: pa.Table) -> pa.Table:
        row_offsets, anchors = arrays.flatten_list_array(anchors_table["anchors"])
        anchor_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
        totals = np.bincount(
            anchor_ids, arrays.flatten_list_array(anchors_table["counts"])[1]
        )
        states = np.select(
            [totals == 1, totals > self.hot_count], [_UNIQUE, _HOT], _SHARED
        ).astype(np.int8)
        return pa.table(
            [
                anchors_table["tally"],
                anchors_table["block"],
                arrays.to_list_array(row_offsets, states[anchor_ids]),
            ],
            schema=_STATES_SCHEMA,
        )

    def send_fragments(self, block: pa.Table, states_table: pa.Table) -> pa.Table:
        states = arrays.flatten_list_array(states_table.sort_by("tally")["states"])[1]
        if not states.any():
            return _FRAGMENTS_SCHEMA.empty_table()
        block, units = self._read(block)
        starts, lengths, shard_ids = self._route(units, states)
        doc_ids = block["id"].to_numpy()[arrays.find_segment_ids(starts, units.offsets)]
        distinct_fragments, fragment_ids = units.texts.excerpts(
            units.starts[starts], units.ends[starts + lengths - 1]
        ).distinct()
        is_duplicate = doc_ids > _min_doc_ids(fragment_ids, doc_ids)[fragment_ids]

        send_indices = np.flatnonzero(~is_duplicate)
        send_indices = send_indices[np.argsort(shard_ids[send_indices], kind="stable")]
        row_offsets = arrays.run_offsets(shard_ids[send_indices])
        texts = Texts.of(
            distinct_fragments.to_binary().take(fragment_ids[send_indices])
        )
        block_id = block["block"][0].as_py()
        compressor = zstandard.ZstdCompressor(level=1)
        columns = {
            "block": np.full(len(row_offsets) - 1, block_id),
            "starts": arrays.to_list_array(row_offsets, starts[send_indices]),
            "lengths": arrays.to_list_array(row_offsets, texts.lengths),
            "shard": shard_ids[send_indices[row_offsets[:-1]]],
            "doc_ids": arrays.to_list_array(row_offsets, doc_ids[send_indices]),
            "packed": [
                compressor.compress(texts.data[start:end])
                for start, end in pairwise(texts.offsets[row_offsets])
            ],
        }
        # Duplicates of an earlier document in the same block need no search. They pass through a dedicated group.
        local_duplicates = {
            "block": block_id,
            "starts": starts[is_duplicate],
            "lengths": lengths[is_duplicate],
            "shard": self.shards + block_id,
        }
        return pa.concat_tables(
            [
                pa.table(columns, _FRAGMENTS_SCHEMA),
                pa.Table.from_pylist([local_duplicates], _FRAGMENTS_SCHEMA),
            ]
        )

    def search(self, fragments_table: pa.Table) -> pa.Table:
        if fragments_table["shard"][0].as_py() >= self.shards:
            return fragments_table.select(_SPANS_SCHEMA.names)
        row_offsets, doc_ids = arrays.flatten_list_array(fragments_table["doc_ids"])
        data = b"".join(
            map(
                zstandard.ZstdDecompressor().decompress,
                fragments_table["packed"].to_pylist(),
            )
        )
        texts = Texts(
            np.frombuffer(data, np.uint8),
            arrays.lengths_to_offsets(
                arrays.flatten_list_array(fragments_table["lengths"])[1]
            ),
        )
        distinct_fragments, fragment_ids = texts.distinct()
        shard = Shard(
            self.removal.units_of(distinct_fragments),
            _min_doc_ids(fragment_ids, doc_ids),
            fragment_ids,
            doc_ids,
        )

        occurrences, starts, lengths = self.removal.find(shard)
        starts = (
            starts
            + arrays.flatten_list_array(fragments_table["starts"])[1][occurrences]
        )
        row_offsets = np.searchsorted(occurrences, row_offsets)
        spans_table = pa.table(
            [
                fragments_table["block"],
                arrays.to_list_array(row_offsets, starts),
                arrays.to_list_array(row_offsets, lengths),
            ],
            schema=_SPANS_SCHEMA,
        )
        return spans_table.filter(np.diff(row_offsets) > 0)

    def cut(self, block: pa.Table, spans_table: pa.Table) -> pa.Table:
        block, units = self._read(block)
        starts = arrays.flatten_list_array(spans_table["starts"])[1].astype(np.int64)
        spans = arrays.merge_spans(
            starts,
            starts + arrays.flatten_list_array(spans_table["lengths"])[1],
            units.offsets,
        )
        return pa.table(
            {"carried": block["carried"], **self.removal.cut(units, *spans)}
        )

    def _read(self, block: pa.Table) -> tuple[pa.Table, TextUnits]:
        """Sort the block and split it into units. Rows arrive unordered, and every pass needs the same positions."""
        block = block.sort_by([("id", "ascending"), ("text", "ascending")])
        return block, self.removal.units_of(Texts.of(block["text"]))

    def _fragments(self, units: TextUnits) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each fragment's start, window count and anchor. The anchor's upper 32 bits are its tally id."""
        window_size = self.removal.window
        anchor_size = self.removal.anchor
        ngrams_per_window = window_size - anchor_size + 1
        minimizers = arrays.apply_rolling(
            lambda codes: arrays.rolling_min(
                arrays.rolling_hashes(codes, anchor_size), ngrams_per_window
            ),
            units.codes(),
            window_size,
        )
        start_limits = np.maximum(
            units.offsets[1:] - window_size + 1, units.offsets[:-1]
        )
        is_boundary = np.zeros(units.offsets[-1] + 1, bool)
        is_boundary[arrays.run_offsets(minimizers)] = is_boundary[units.offsets] = (
            is_boundary[start_limits]
        ) = True
        boundaries = np.flatnonzero(is_boundary)
        in_bounds = (
            boundaries[:-1]
            < start_limits[arrays.find_segment_ids(boundaries[:-1], units.offsets)]
        )
        starts = boundaries[:-1][in_bounds]
        ends = boundaries[1:][in_bounds]

        # Periodic text has the same anchor throughout, so split long runs to the usual maximum fragment length.
        chunk_counts = (ends - starts + ngrams_per_window - 1) // ngrams_per_window
        starts = np.repeat(
            starts, chunk_counts
        ) + ngrams_per_window * arrays.concat_ranges(0, chunk_counts)
        anchors = (
            arrays.mix64(minimizers[starts]) % np.uint64(self.tallies << 32)
        ).view(np.int64)
        return (
            starts,
            np.minimum(np.repeat(ends, chunk_counts) - starts, ngrams_per_window),
            anchors,
        )

    def _route(
        self, units: TextUnits, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and shard of each fragment to shuffle, given the states of the sorted anchors."""
        window_size = self.removal.window
        starts, window_counts, anchors = self._fragments(units)
        states = states[np.unique(anchors, return_inverse=True)[1]]
        is_shared = states == _SHARED
        is_hot = states == _HOT
        hot_window_starts = arrays.concat_ranges(starts[is_hot], window_counts[is_hot])
        partition_keys = arrays.mix64(anchors[is_shared].view(np.uint64))
        if len(hot_window_starts):
            window_hashes = arrays.apply_rolling(
                lambda codes: arrays.rolling_hashes(codes, window_size),
                units.codes(),
                window_size,
            )
            partition_keys = np.concatenate(
                [partition_keys, window_hashes[hot_window_starts]]
            )
        lengths = np.concatenate(
            [
                window_counts[is_shared] + window_size - 1,
                np.full(len(hot_window_starts), window_size),
            ]
        )
        return (
            np.concatenate([starts[is_shared], hot_window_starts]),
            lengths,
            (partition_keys % np.uint64(self.shards)).view(np.int64),
        )


def _min_doc_ids(fragment_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(fragment_ids.max() + 1, MAX_DOC_ID)
    np.minimum.at(min_ids, fragment_ids, doc_ids)
    return min_ids
