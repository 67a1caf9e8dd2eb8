"""Filter training documents by quality, using two heuristic rules and a trained classifier."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from telemere.llm import arrays
from telemere.llm.frames import apply_in_batches, text_or_empty, with_struct_fields
from telemere.llm.quality_model import QualityModel
from telemere.llm.texts import Texts, TextUnits, split_lines, split_words

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WORDS = 3


@dataclass(frozen=True)
class BaseRules:
    """Heuristic thresholds that apply regardless of the model's predictions."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        word_counts = metrics["n_words"]
        return (word_counts < self.min_words) | (
            100 * metrics["n_repeat_words"] > self.max_repeat_percent * word_counts
        )

    def passed(self) -> Column:
        """Return a boolean column that is true where `text` passes the base rules."""
        return apply_in_batches(
            lambda batch: pa.array(~self.failed(_compute_metrics(Texts.of(batch)))),
            text_or_empty(),
            "boolean",
        )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Mapping[str, float],
    rules: BaseRules = BaseRules(),
) -> DataFrame:
    """Add quality metrics, a probability `p_<defect>` for each of the model's defects, and the filter result.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank lines that
    duplicate an earlier line) and `n_repeat_words` (words in a trigram that is repeated in the text). `base_failed`
    flags too few words or too many repeated words. `kept` is true if the document passes the base rules and no
    probability exceeds its defect's threshold. Null or empty text gets metrics of 0 and fails. Rows are scored
    independently, without a shuffle.
    Empty input returns no rows. Other columns are passed through unless an output column has the same name.
    """
    defect_thresholds = [thresholds[defect] for defect in model.faults]
    probability_cols = [f"p_{defect}" for defect in model.faults]

    def score_batch(batch: pa.Array) -> pa.Array:
        metrics = _compute_metrics(Texts.of(batch))
        probabilities = model.probabilities(batch)
        base_failed = rules.failed(metrics)
        defect_probabilities = dict(zip(probability_cols, probabilities.T))
        keep_mask = ~base_failed & (probabilities <= defect_thresholds).all(axis=1)
        return arrays.to_struct_array(
            **metrics, base_failed=base_failed, kept=keep_mask, **defect_probabilities
        )

    fields = [f"{name} long" for name in QUALITY_METRICS] + [
        "base_failed boolean",
        "kept boolean",
    ]
    fields += [f"`{name}` double" for name in probability_cols]
    return with_struct_fields(
        docs, apply_in_batches(score_batch, text_or_empty(), ", ".join(fields))
    )


def _compute_metrics(texts: Texts) -> dict[str, np.ndarray]:
    words = split_words(texts)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(texts.is_character_start() & ~texts.is_blank()),
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in _SYMBOLS])
        ),
        "n_dup_lines": _count_duplicate_lines(split_lines(texts), words),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_duplicate_lines(lines: TextUnits, words: TextUnits) -> np.ndarray:
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    keys = np.sort((lines.text_numbers() << 32 | lines.numbers())[has_word])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(lines.texts)
    )


def _count_repeated_words(words: TextUnits) -> np.ndarray:
    """Count the words in repeated n-grams. N-grams are compared by 64-bit hash, and only within the same text."""
    text_indices = words.text_numbers()
    ngram_starts = np.flatnonzero(
        text_indices[: 1 - _REPEAT_WORDS] == text_indices[_REPEAT_WORDS - 1 :]
    )
    keys = arrays.rolling_hashes(words.codes(), _REPEAT_WORDS)[
        ngram_starts
    ] + text_indices[ngram_starts].view(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_repeated = np.zeros(len(text_indices), bool)
    is_repeated[ngram_starts[counts[inverse] > 1, None] + np.arange(_REPEAT_WORDS)] = (
        True
    )
    return arrays.segment_sums(is_repeated, words.offsets)
