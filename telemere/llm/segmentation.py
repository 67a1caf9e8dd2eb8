"""Sample distinct SentencePiece segmentations of texts for subword regularisation, and decode them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemere.llm import arrays
from telemere.llm.frames import (
    iter_bounded_slices,
    columns_except,
    apply_in_batches,
    doc_id_sort_key,
    text_or_empty,
)
from telemere.llm.gumbel_search import GumbelSearch, Samples
from telemere.llm.lattice import Lattice, Vocabulary
from telemere.llm.texts import Texts

_SAMPLES_SCHEMA = "sample int, ids array<int>, log_prob double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return one row for each of `samples` distinct segmentations of a document's full text, or all if it has fewer.

    `text` is replaced by `sample` (zero-based draw order), `ids`, `log_prob`, `log_inclusion` (log inclusion
    probability) and `round_trip` (whether the ids decode to the text). Weighting by exp(log_prob - log_inclusion) gives
    unbiased estimates, and a smaller `alpha` gives more diverse segmentations. Sampling is deterministic given `seed`,
    `doc_id` and the text, so duplicate rows and task retries get the same result. Null or empty text has a single
    segmentation with no ids. No shuffle is required.
    Empty input returns no rows. Other columns are passed through unless an output column has the same name.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    vocabulary = Vocabulary.load(model_path)
    result_schema = StructType.fromDDL(_SAMPLES_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transitions = vocabulary.transitions()
        for batch in batches:
            is_empty = pc.equal(batch["text"], " ")
            if num_empty := is_empty.true_count:
                empty_samples = Samples(
                    np.arange(num_empty),
                    np.zeros(0, np.int32),
                    np.zeros(num_empty + 1, int),
                    np.zeros(num_empty),
                )
                yield _build_sample_batch(
                    batch.filter(is_empty),
                    0,
                    empty_samples,
                    np.zeros(num_empty),
                    vocabulary,
                )
                batch = batch.filter(pc.invert(is_empty))
            for row_slice in iter_bounded_slices(batch["text"]):
                texts = Texts.of(batch["text"][row_slice])
                lattice = Lattice(texts, vocabulary, transitions, alpha)
                search = GumbelSearch(
                    lattice, texts.offsets, batch["seed"][row_slice].to_numpy()
                )
                for sample_index, (segmentations, log_inclusion) in enumerate(
                    search.top(samples)
                ):
                    yield _build_sample_batch(
                        batch[row_slice],
                        sample_index,
                        segmentations,
                        log_inclusion,
                        vocabulary,
                    )

    input_df = docs.select(
        F.struct(*columns_except(docs, ["text", *result_schema.names])).alias(
            "carried"
        ),
        F.concat(F.lit(" "), text_or_empty()).alias("text"),
        F.xxhash64(doc_id_sort_key(), F.lit(seed)).alias("seed"),
    )
    return input_df.mapInArrow(
        encode_batches, StructType([input_df.schema["carried"], *result_schema])
    ).select("carried.*", *result_schema.names)


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the `ids` column into a `text` column. Any sampled segmentation decodes to the exact original text.

    Null and empty lists decode to an empty string. Null, control and out-of-vocabulary ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    surfaces = Vocabulary.load(model_path).surfaces
    decoded_bytes = apply_in_batches(
        lambda ids: _decode_pieces(ids, surfaces),
        F.col("ids").try_cast("array<int>"),
        "binary",
    )
    return df.withColumn("text", F.make_valid_utf8(decoded_bytes.cast("string")))


def _decode_pieces(id_lists: pa.Array, surfaces: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    pieces = Texts.of(
        surfaces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(surfaces)))).fill_null(
            b""
        )
    )
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    return _strip_dummy_prefix(Texts(pieces.data, pieces.offsets[offsets]).to_binary())


def _strip_dummy_prefix(texts: pa.Array) -> pa.Array:
    data = texts.cast(pa.binary())
    return pc.if_else(
        pc.starts_with(data, " "), pc.binary_replace_slice(data, 0, 1, b""), data
    )


def _build_sample_batch(
    docs: pa.RecordBatch,
    sample_index: int,
    segmentations: Samples,
    log_inclusion: np.ndarray,
    vocabulary: Vocabulary,
) -> pa.RecordBatch:
    docs = docs.take(segmentations.numbers)
    ids = arrays.to_list_array(segmentations.offsets, segmentations.ids)
    columns = {
        "carried": docs["carried"],
        "sample": np.full(len(docs), sample_index, np.int32),
        "ids": ids,
        "log_prob": segmentations.log_probs,
        "log_inclusion": log_inclusion,
        "round_trip": pc.equal(
            _decode_pieces(ids, vocabulary.surfaces), _strip_dummy_prefix(docs["text"])
        ),
    }
    return pa.record_batch(columns)
