"""Pack documents into training sequences by concatenating their tokens and splitting at a fixed length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemere.folders import create_work_dir
from telemere.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    lengths_to_segment_ids,
)
from telemere.llm.frames import (
    iter_bounded_slices,
    limit_arrow_batches,
    release_memory,
    text_or_empty,
)
from telemere.llm.texts import Texts
from telemere.llm.tokenizing import encode, find_safe_split_points, broadcast_tokenizer

_ID = np.dtype("<u4")
_TEXT_BYTES_PER_BATCH = 5 << 20
_WORD_BYTES_PER_BATCH = 16 << 10
_REMEMBERED_BYTES = 48 << 20

# Between two markers, a word that starts with whitespace and ends without it has safe split points on both sides.
_MARKER = " ~"
_JOINABLE = r"(?s)\A[ \t\r\n].*[\pL\pN\pP\pS]\z"

_ENCODED = "doc_id long, part int, tokens_before long, doc_tokens long, ids binary"
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece (the part of a document within one sequence).

    Each document is tokenized and terminated with `eos_id`, giving `doc_tokens` tokens. A piece holds `length` of them
    from position `start` and is placed at `offset` in sequence `sequence_id`; `ids` stores them as little-endian
    uint32. Only the last sequence can be incomplete. Null or empty text encodes to `eos_id` alone. Every row is
    packed, even with a null or duplicate id, and long documents span multiple sequences. Empty input returns no rows,
    and other columns are dropped.

    Documents stay in partition order, so tokens are never shuffled. The first pass writes the tokens with a running
    total per partition, and the second adds the totals of the preceding partitions.
    """
    spark = docs.sparkSession
    limit_arrow_batches(spark)
    encoded = _encode_and_store(docs, tokenizer_path, eos_id)
    partition_totals = sorted(
        encoded.groupBy("part").agg(F.sum("doc_tokens")).collect()
    )
    partition_ids, token_counts = np.array(partition_totals, np.int64).reshape(-1, 2).T
    partition_offsets = spark.createDataFrame(
        pa.table({"part": partition_ids, "base": lengths_to_offsets(token_counts)[:-1]})
    )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _split_at_sequence_boundaries(batch, sequence_length) for batch in batches
        )
        release_memory()

    return encoded.join(F.broadcast(partition_offsets), "part").mapInArrow(
        split_partition, _PIECES
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, unpadded length `n_tokens` and document `boundaries`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, sequence_length * _ID.itemsize, F.lit(np.array(pad_id, _ID).tobytes())
        ).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _encode_and_store(docs: DataFrame, tokenizer_path: str, eos_id: int) -> DataFrame:
    """Tokenize documents and materialise them as Parquet, since a recomputed task might produce a different order."""
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    # Workers cache broadcast values across tasks, so a worker's tasks share one encoder and its word cache.
    worker_cache = spark.sparkContext.broadcast({})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _encode_batches(
            batches,
            worker_cache.value.setdefault(
                "encoder", _CachingWordEncoder(tokenizer.value)
            ),
            eos_id,
        )
        release_memory()

    path = f"{create_work_dir(spark, 'tokens')}/table"
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    texts.mapInArrow(encode_partition, _ENCODED).write.parquet(path, compression="zstd")
    return spark.read.schema(_ENCODED).parquet(path)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: _CachingWordEncoder, eos_id: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    running_total = 0
    for batch in batches:
        for rows in iter_bounded_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            ids, offsets = encoder.encode(Texts.of(batch["text"][rows]))
            ids = np.insert(ids, offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            columns = {
                "doc_id": batch["doc_id"][rows],
                "part": np.full(len(offsets) - 1, partition_id, np.int32),
                "tokens_before": running_total + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": _ids_to_binary(ids, offsets),
            }
            running_total += offsets[-1]
            yield pa.record_batch(columns)


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, sequence_length: int
) -> pa.RecordBatch:
    doc_starts = batch["base"].to_numpy() + batch["tokens_before"].to_numpy()
    doc_lengths = batch["doc_tokens"].to_numpy()
    piece_counts = (
        (doc_starts + doc_lengths - 1) // sequence_length
        - doc_starts // sequence_length
        + 1
    )
    doc_indices = lengths_to_segment_ids(piece_counts)
    sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    piece_lengths = (
        np.minimum(
            (doc_starts + doc_lengths)[doc_indices],
            (sequence_ids + 1) * sequence_length,
        )
        - piece_starts
    )
    columns = {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": piece_starts - doc_starts[doc_indices],
        "length": piece_lengths,
        "doc_tokens": doc_lengths[doc_indices],
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_length,
        "ids": _ids_to_binary(
            Texts.of(batch["ids"]).data, lengths_to_offsets(piece_lengths)
        ),
    }
    return pa.record_batch(columns)


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return (
        Texts(ids.view(np.uint8), offsets * _ID.itemsize).to_binary().cast(pa.binary())
    )


class _CachingWordEncoder:
    """Encodes texts word by word, calling the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, along with the offsets of each text."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        split_points = find_safe_split_points(texts)
        distinct_words, inverse = Texts(texts.data, split_points).distinct()
        words = distinct_words.to_strings()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        is_joinable = pc.match_substring_regex(words.take(misses), _JOINABLE).to_numpy(
            zero_copy_only=False
        )
        for word_indices, encoding in (
            (misses[is_joinable], self._encode_joined),
            (misses[~is_joinable], self._encode_singly),
        ):
            cache_indices[word_indices] = len(self._words) + np.arange(
                len(word_indices)
            )
            self._learn(words.take(word_indices), encoding)
        ids = Texts.of(self._ids.take(cache_indices).take(inverse))
        return (
            ids.data.view(_ID),
            ids.offsets[np.searchsorted(split_points, texts.offsets)] // _ID.itemsize,
        )

    def _learn(
        self, words: pa.Array, encoding: Callable[[list[str]], pa.Array]
    ) -> None:
        ids = [
            encoding(words[rows].to_pylist())
            for rows in iter_bounded_slices(words, _WORD_BYTES_PER_BATCH)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays([self._ids, *ids])

    def _encode_singly(self, words: list[str]) -> pa.Array:
        ids = [encoding.ids for encoding in encode(self._tokenizer, words)]
        return _ids_to_binary(
            np.fromiter(chain.from_iterable(ids), _ID),
            lengths_to_offsets(list(map(len, ids))),
        )

    def _encode_joined(self, words: list[str]) -> pa.Array:
        """Encode the words as one marker-delimited string and split the ids, which is far cheaper than one by one."""
        marker, joined = encode(self._tokenizer, [_MARKER, _MARKER.join([*words, ""])])
        ids = np.array(joined.ids, _ID)
        marker_positions = np.flatnonzero(np.isin(ids, marker.ids))
        if len(marker) != 1 or len(marker_positions) != len(words):
            return self._encode_singly(words)
        return _ids_to_binary(
            np.delete(ids, marker_positions),
            np.append(0, marker_positions - np.arange(len(marker_positions))),
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.binary()
        )
