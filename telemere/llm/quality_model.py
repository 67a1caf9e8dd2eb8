"""Logistic regression on hashed word and character n-grams that predicts the probability of each quality defect."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemere.llm import arrays
from telemere.llm.frames import iter_bounded_slices, apply_in_batches, text_or_empty
from telemere.llm.texts import Texts, TextUnits
from telemere.reuse import cached

_WORD_ORDERS = (1, 2)
_CHARACTER_ORDERS = (3,)

# Word n-grams are hashed into the lower half of the buckets, and character n-grams into the upper half.
_HASH_BITS = 23
_CHARACTER_BUCKETS = 1 << _HASH_BITS

_FEATURES_PER_DEFECT = 512
_MIN_CHI_SQUARE = 20
_CALIBRATION_EVERY = 4
_TEXTS_PER_MATRIX = 4096
_FITTING_STEPS = 300


@dataclass(frozen=True)
class QualityModel:
    """Per-defect classifiers. `weights` has one column per defect: a weight per bucket, followed by the intercept."""

    faults: tuple[str, ...]
    buckets: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities, with one row per text and one column per defect."""
        chunks = [
            texts[start : start + _TEXTS_PER_MATRIX]
            for start in range(0, len(texts), _TEXTS_PER_MATRIX)
        ]
        logits = np.vstack(
            [
                _build_feature_matrix(chunk, self.buckets) @ self.weights[:-1]
                for chunk in chunks
            ]
        )
        return _sigmoid(logits + self.weights[-1]).round(9)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    eligible: Column,
    max_examples: int = 8000,
) -> QualityModel:
    """Fit the model on at most `max_examples` labelled documents, sampled by id hash.

    Only documents whose `text` satisfies `eligible` are used. N-gram features do not capture shortness or
    repetition, so documents that are already rejected for those reasons would add noise to the model.

    `defects` maps each defect name to a condition on `labels`. A null condition excludes the document for that
    defect. A document with multiple label rows is positive if any of them is. Texts are deduplicated by id. Three
    quarters of the examples are used for feature selection and training, and the rest for Platt scaling.
    A defect without both positive and negative examples gets probability 0.
    """
    label_cols = [F.max(condition.cast("double")) for condition in defects.values()]
    label_array = F.array(
        *[F.coalesce(label, F.lit(float("nan"))) for label in label_cols]
    ).alias("marks")
    labelled_df = (
        labels.groupBy("doc_id")
        .agg(label_array)
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample_df = F.broadcast(
        labelled_df.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        sample_df, "doc_id"
    )
    held_out = (F.pmod(F.xxhash64("doc_id"), F.lit(_CALIBRATION_EVERY)) == 0).alias(
        "held_out"
    )
    deduplicated_df = examples.groupBy("doc_id", held_out, "marks").agg(
        F.max("text").alias("text")
    )
    with cached(deduplicated_df.filter(eligible)) as examples:
        buckets = _select_predictive_buckets(
            examples.filter(~F.col("held_out")), len(defects)
        )
        features = apply_in_batches(
            lambda batch: _serialize_features(batch, buckets), F.col("text"), "binary"
        )
        weights = _fit_weights(
            examples.select("doc_id", "held_out", "marks", features.alias("values"))
        )
    return QualityModel(
        tuple(defects),
        buckets,
        np.column_stack(
            weights or [_zero_probability_weights(len(buckets))] * len(defects)
        ),
    )


def _fit_weights(examples: DataFrame) -> list[list[float]]:
    """Return each defect's weights, or an empty list for empty input. The sample is bounded, so one task suffices."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        features = (
            Texts.of(table["values"]).data.view(np.float32).reshape(len(table), -1)
        )
        labels = arrays.flatten_list_array(table["marks"])[1].reshape(len(table), -1)
        weights = [
            _fit_and_calibrate(features, defect_labels, table["held_out"].to_numpy())
            for defect_labels in labels.T
        ]
        return pa.table({"weights": weights})

    return [
        row.weights
        for row in examples.groupBy()
        .applyInArrow(fit, "weights array<double>")
        .collect()
    ]


def _zero_probability_weights(num_buckets: int) -> np.ndarray:
    return np.append(np.zeros(num_buckets), -np.inf)


def _hashed_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For each n-gram type, yield the hash bucket at every position, the per-text offsets and the n-gram order.

    Word n-grams are lowercased and exclude ASCII punctuation. Character n-grams use the raw text.
    """
    lowercased = Texts.of(pc.utf8_lower(texts))
    is_letter = (lowercased.data >= ord("a")) & (lowercased.data <= ord("z"))
    is_digit = (lowercased.data ^ ord("0")) < 10
    words = TextUnits.between(
        lowercased, ~(is_letter | is_digit | (lowercased.data >= 0x80))
    )
    code_points = np.frombuffer(
        Texts.of(texts).data.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    for codes, offsets, orders, first_bucket in (
        (words.codes(), words.offsets, _WORD_ORDERS, 0),
        (
            code_points,
            arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
            _CHARACTER_ORDERS,
            _CHARACTER_BUCKETS,
        ),
    ):
        for order in orders:
            yield _hash_to_buckets(codes, order) + first_bucket, offsets, order


def _hash_to_buckets(codes: np.ndarray, order: int) -> np.ndarray:
    def hash_chunk(chunk: np.ndarray) -> np.ndarray:
        return (arrays.rolling_hashes(chunk, order) >> (64 - _HASH_BITS)).astype(
            np.int32
        )

    return arrays.apply_rolling(hash_chunk, codes, order)


def _extract_features(
    texts: pa.Array, selected_buckets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, bucket, value) arrays, optionally limited to `selected_buckets`.

    Word features are binary, regardless of text length. Character features are the square root of the n-gram's
    frequency as a percentage of the text length.
    """
    is_selected = np.zeros(2 << _HASH_BITS, bool)
    is_selected[slice(None) if selected_buckets is None else selected_buckets] = True
    keys = []
    for buckets, offsets, order in _hashed_ngrams(texts):
        positions = np.flatnonzero(is_selected.take(buckets))
        rows = arrays.lengths_to_segment_ids(
            np.diff(np.searchsorted(positions, offsets))
        )
        keys.append(
            (rows << 32 | buckets[positions])[positions + order <= offsets[rows + 1]]
        )
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, buckets = keys >> 32, keys & 0xFFFFFFFF
    percentages = 100 * counts / pc.utf8_length(texts).to_numpy()[rows]
    return (
        rows,
        buckets,
        np.where(buckets < _CHARACTER_BUCKETS, 1.0, np.sqrt(percentages)),
    )


def _build_feature_matrix(texts: pa.Array, buckets: np.ndarray) -> np.ndarray:
    rows, feature_buckets, values = _extract_features(texts, buckets)
    matrix = np.zeros((len(texts), len(buckets)), np.float32)
    matrix[rows, np.searchsorted(buckets, feature_buckets)] = values
    return matrix


def _serialize_features(texts: pa.Array, buckets: np.ndarray) -> pa.Array:
    return pa.array(
        [row.tobytes() for row in _build_feature_matrix(texts, buckets)], pa.binary()
    )


def _select_predictive_buckets(examples: DataFrame, num_defects: int) -> np.ndarray:
    """Select the buckets most correlated with each defect, using a univariate score test."""
    means = examples.agg(
        *[F.avg(F.nanvl(F.col("marks")[i], F.lit(None))) for i in range(num_defects)]
    ).first()
    base_rates = np.array([mean or 0.0 for mean in means])
    moment_cols = ["squares", *[f"product_{i}" for i in range(num_defects)]]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"]):
                rows, buckets, values = _extract_features(batch["text"][row_slice])
                residuals = np.nan_to_num(
                    batch["marks"][row_slice]
                    .flatten()
                    .to_numpy()
                    .reshape(-1, num_defects)
                    - base_rates
                )
                buckets, inverse = np.unique(buckets, return_inverse=True)
                sums = [
                    np.bincount(inverse, values * factor).astype(float)
                    for factor in (values, *residuals[rows].T)
                ]
                yield pa.record_batch([buckets, *sums], ["bucket", *moment_cols])

    partial_sums_df = examples.mapInArrow(
        compute_moments,
        ", ".join(["bucket long", *[f"{name} double" for name in moment_cols]]),
    )
    selected_buckets = set()
    with cached(
        partial_sums_df.groupBy("bucket").agg(
            *[F.sum(name).alias(name) for name in moment_cols]
        )
    ) as totals_df:
        for product_col, rate in zip(moment_cols[1:], base_rates.tolist()):
            if 0 < rate < 1:
                chi_square = F.col(product_col) ** 2 / (
                    F.col("squares") * rate * (1 - rate)
                )
                ranked_df = totals_df.filter(chi_square >= _MIN_CHI_SQUARE).orderBy(
                    F.round(chi_square, 6).desc(), "bucket"
                )
                selected_buckets |= {
                    row.bucket for row in ranked_df.take(_FEATURES_PER_DEFECT)
                }
    return np.array(sorted(selected_buckets), np.int64)


def _fit_and_calibrate(
    features: np.ndarray, labels: np.ndarray, held_out: np.ndarray
) -> np.ndarray:
    train_mask = ~np.isnan(labels) & ~held_out
    calibration_mask = ~np.isnan(labels) & held_out
    if len(np.unique(labels[train_mask])) < 2:
        return _zero_probability_weights(features.shape[1])
    weights = _logistic_regression(
        features[train_mask], labels[train_mask], penalty=0.1
    )
    if len(np.unique(labels[calibration_mask])) < 2:
        return weights

    num_positive = labels[calibration_mask].sum()
    num_negative = (1 - labels[calibration_mask]).sum()
    targets = np.where(
        labels[calibration_mask] == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (num_negative + 2),
    )
    logits = features[calibration_mask] @ weights[:-1] + weights[-1]
    slope, intercept = _logistic_regression(logits[:, None], targets, penalty=0.001)
    return np.append(slope * weights[:-1], slope * weights[-1] + intercept)


def _logistic_regression(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return L2-regularised weights and the intercept, using Nesterov acceleration with Böhning's Hessian bound."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    l2_penalties = np.append(np.full(features.shape[1], penalty), 0)
    preconditioner = np.linalg.inv(
        design_matrix.T @ design_matrix / 4 + np.diag(l2_penalties)
    )
    weights = prev_weights = np.zeros(design_matrix.shape[1])
    for step in range(_FITTING_STEPS):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        prev_weights = weights
        weights = lookahead - preconditioner @ (
            (_sigmoid(design_matrix @ lookahead) - targets) @ design_matrix
            + l2_penalties * lookahead
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
