"""Test that sampled segmentations follow the exact distribution and decode back to the original text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from sentencepiece import SentencePieceProcessor

from telemere.llm import plans
from telemere.llm.lattice import Vocabulary
from telemere.llm.segmentation import decode, sample_segmentations
from telemere.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    write_documents,
)


@pytest.fixture(scope="module")
def model() -> str:
    return resolve_tokenizer_path(plans.PIECE_MODEL)


def compute_segmentation_probabilities(
    text: str, model_path: str, alpha: float
) -> dict[tuple, float]:
    """Return the probability of every segmentation of a short text, excluding byte-fallback pieces."""
    processor = SentencePieceProcessor(model_file=model_path)
    scores = Vocabulary.load(model_path).scores

    def enumerate_segmentations(suffix: str) -> list[tuple]:
        prefixes = [
            (processor.piece_to_id(suffix[:end]), end)
            for end in range(1, len(suffix) + 1)
        ]
        return (
            [
                (piece_id, *tail)
                for piece_id, end in prefixes
                if piece_id
                for tail in enumerate_segmentations(suffix[end:])
            ]
            if suffix
            else [()]
        )

    weights = {
        ids: math.exp(alpha * scores[list(ids)].sum())
        for ids in enumerate_segmentations(processor.normalize(text))
    }
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_samples_are_distinct_and_round_trip_through_decode_and_sentencepiece(
    spark, tmp_path, model
):
    rows = make_edge_case_rows()
    processor = SentencePieceProcessor(model_file=model)
    samples = decode(
        plans.sampled_segmentations(spark, write_documents(tmp_path, rows)), model
    ).collect()
    assert all(
        row.round_trip and row.log_prob <= 0 and row.log_inclusion <= 0
        for row in samples
    )
    expected = Counter(
        (doc_id, text or "") for doc_id, text in rows for _ in range(2 if text else 1)
    )
    assert (
        Counter((row.doc_id, processor.decode(row.ids)) for row in samples) == expected
    )
    assert Counter((row.doc_id, row.text) for row in samples) == expected
    indexed_samples = {(row.sample, row.doc_id, *row.ids) for row in samples}
    assert len({sample[1:] for sample in indexed_samples}) == len(indexed_samples)


def test_short_text_yields_each_segmentation_exactly_once(spark, model):
    exact_probs = compute_segmentation_probabilities("at the", model, 0.5)
    samples = sample_segmentations(
        make_documents_df(spark, [(1, "at the")]), model, samples=len(exact_probs) + 5
    ).collect()
    assert len(samples) == len(exact_probs) and all(
        row.log_inclusion == 0 for row in samples
    )
    assert {tuple(row.ids): math.exp(row.log_prob) for row in samples} == pytest.approx(
        exact_probs, rel=1e-5
    )


def test_draws_follow_sampling_without_replacement_and_weights_are_unbiased(
    spark, model
):
    trials = 40_000
    exact_probs = compute_segmentation_probabilities("at the", model, 0.2)
    docs = make_documents_df(spark, [(doc_id, "at the") for doc_id in range(trials)])
    observed = Counter()
    estimates = defaultdict(float)
    expected = defaultdict(float)
    for row in (
        sample_segmentations(docs, model, samples=3, alpha=0.2).toArrow().to_pylist()
    ):
        observed[row["sample"], tuple(row["ids"])] += 1
        estimates[tuple(row["ids"])] += (
            math.exp(row["log_prob"] - row["log_inclusion"]) / trials
        )
    for draws in permutations(exact_probs, 3):
        p1, p2, p3 = (exact_probs[ids] for ids in draws)
        for outcome in enumerate(draws):
            expected[outcome] += trials * p1 * p2 / (1 - p1) * p3 / (1 - p1 - p2)
    assert all(
        abs(observed[outcome] - count) <= 4 * math.sqrt(count) + 1
        for outcome, count in expected.items()
    )
    assert all(
        abs(estimates[ids] - probability) < 0.01
        for ids, probability in exact_probs.items()
    )


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark, model):
    docs = make_documents_df(
        spark, [(doc_id, generate_text(300, doc_id % 5)) for doc_id in range(20)]
    )

    def collect_samples(df, seed=0):
        return (
            sample_segmentations(df, model, samples=4, seed=seed)
            .orderBy("doc_id", "sample")
            .collect()
        )

    samples = collect_samples(docs.coalesce(1))
    assert (
        samples == collect_samples(docs.repartition(7)) != collect_samples(docs, seed=1)
    )
    assert len({tuple(row.ids) for row in samples}) == 80


def test_decode_handles_sentencepiece_ids_and_invalid_ids(spark, model):
    processor = SentencePieceProcessor(model_file=model)
    ids = processor.encode(" two\nlines 🧭")
    invalid_byte_id = processor.piece_to_id("<0xFF>")
    id_lists = [ids, [1, None, *ids, -4, 10**6, 2], None, [], [invalid_byte_id]]
    ids_df = spark.createDataFrame(
        [(id_list,) for id_list in id_lists], "ids array<int>"
    )
    assert [row.text for row in decode(ids_df, model).collect()] == [
        " two\nlines 🧭"
    ] * 2 + ["", "", "�"]
