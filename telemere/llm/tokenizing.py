"""Broadcast a tokenizer to executors, and find where a text can be split without changing its tokenization."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Encoding, Tokenizer

from telemere.llm.texts import Texts

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_PREFIX_BYTES = (0x80, 0x81, 0x9A, 0xC2)

_PROBE_TEXT = "It's  a probe, of 12 CAFÉS.\n\n\tSee: x.y,z... ΟΔΟΣ. a  b ́c 東京 <|endoftext|> end \r\n"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[Tokenizer]:
    """Load a `tokenizers` file, disable truncation and padding, and broadcast it. The broadcast is the size of the file.

    Raises ValueError if tokens of a probe text cross the boundaries returned by `find_safe_split_points`.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = Texts.of(pa.array([_PROBE_TEXT]))
    full_encoding, *piece_encodings = encode(
        tokenizer,
        [
            _PROBE_TEXT,
            *Texts(probe.data, find_safe_split_points(probe)).to_strings().to_pylist(),
        ],
    )
    if full_encoding.ids != [
        token_id for encoding in piece_encodings for token_id in encoding.ids
    ]:
        raise ValueError(
            f"{path} does not split at white space and punctuation before it merges"
        )
    return spark.sparkContext.broadcast(tokenizer)


def encode(tokenizer: Tokenizer, texts: list[str]) -> list[Encoding]:
    """Encode a batch without adding special tokens. Single-threaded by default, since a Spark task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def find_safe_split_points(texts: Texts) -> np.ndarray:
    """Return the byte offsets where a pre-tokenizer splits regardless of context, plus the text boundaries.

    Splits occur before a run of whitespace, and between a letter and a following period or comma.
    """
    data, is_whitespace = texts.data, texts.is_blank()
    may_end_whitespace = is_whitespace.copy()
    for byte in _UNICODE_SPACE_PREFIX_BYTES:
        may_end_whitespace[1:] |= data[:-1] == byte
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (is_whitespace[1:] & ~may_end_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    is_split_point[texts.offsets] = True
    return np.flatnonzero(is_split_point)
