"""Test rolling entropy against a reference implementation, and digest similarity against known content overlap."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
import pytest

from telemere.llm.fingerprints import (
    ENTROPY_CLASSES,
    WINDOW_BYTES,
    compute_entropy_classes,
    fingerprint,
    fit_entropy_ranking,
    digest_similarity,
)
from telemere.llm.texts import Texts
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def rarity(spark):
    return fit_entropy_ranking(
        make_documents_df(
            spark, [(doc_id, generate_text(500, doc_id)) for doc_id in range(50)]
        )
    )


def test_rolling_entropy_matches_per_window_entropy():
    texts = [
        generate_text(6000, 0).encode(),
        b"short",
        b"",
        b"a" * 70,
        bytes(range(100)),
    ]

    def compute_window_entropy(window: bytes) -> float:
        bits = -sum(
            count / WINDOW_BYTES * math.log2(count / WINDOW_BYTES)
            for count in Counter(window).values()
        )
        return 1000 * bits / 6 if len(window) == WINDOW_BYTES else ENTROPY_CLASSES

    expected = [
        compute_window_entropy(text[start : start + WINDOW_BYTES])
        for text in texts
        for start in range(len(text))
    ]
    assert compute_entropy_classes(Texts.of(pa.array(texts))).tolist() == pytest.approx(
        expected, abs=1.1
    )


def test_digest_depends_only_on_text(spark, rarity):
    docs_df = make_documents_df(
        spark,
        make_edge_case_rows()
        + [(n, "x" * n) for n in range(62, 67)]
        + make_edge_case_rows()[::-1],
    )
    coalesced_rows, repartitioned_rows = (
        fingerprint(df, rarity).collect()
        for df in (docs_df.coalesce(1), docs_df.repartition(16))
    )
    digests = {
        (row.text or "", row.fingerprint) for row in coalesced_rows + repartitioned_rows
    }
    assert len(digests) == len(dict(digests))
    assert all(
        bool(text) == any(digest) and len(digest) % 256 == 0 for text, digest in digests
    )
    assert max(len(digest) for _, digest in digests) > 20 * 256


def test_similarity_approximates_content_overlap(spark, rarity):
    text = generate_text(8000, 1)
    other_text = generate_text(8000, 2)
    cases = [
        (text, text, 1),
        (text, other_text, 0),
        (text, text[: len(text) * 3 // 4] + other_text[: len(text) // 4], 0.75),
        (text, other_text[: len(text) // 2] + text[len(text) // 2 :], 0.5),
        (text, other_text[:3000] + text, 0.97),
        ("tiny", "tiny", 1),
        ("tiny", "other", 0),
        ("", None, 1),
        (None, text, 0),
    ]
    pairs_df = spark.createDataFrame(
        [case[:2] for case in cases], "one string, other string"
    )
    digests_df = fingerprint(
        fingerprint(pairs_df, rarity, "one", "one"), rarity, "other", "other"
    )
    scores = digests_df.select(
        digest_similarity("one", "other"), digest_similarity("other", "one")
    ).collect()
    assert [score for score, _ in scores] == pytest.approx(
        [overlap for *_, overlap in cases], abs=0.1
    )
    assert all(
        0 <= score <= 1 and score == pytest.approx(reverse_score)
        for score, reverse_score in scores
    )
