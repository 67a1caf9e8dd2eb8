"""Test quality metrics against a pure-Python reference and evaluate the model on held-out labels."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from telemere.llm import plans
from telemere.llm.quality import QUALITY_METRICS
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def compute_expected_metrics(text: str) -> tuple:
    word_pattern = "[^\x20\x09-\x0d]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 2 * repeated_word_count > len(words)
    symbol_count = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1, None), (4, None, 0), (None, 0, 1), (5, 1, 0), (999, 0, 1)]]
)
def test_metrics_match_reference_and_only_base_rules_apply_without_negative_examples(
    spark, labels
):
    half_repeated = " ".join(["a b c"] * 10 + [f"w{i}" for i in range(30)])
    texts = [
        "x\n\n \n \nx\nx \n#*$%&|<>\r\nx",
        "a b",
        "c a b c",
        half_repeated,
        half_repeated[:-4],
        generate_text(49, 0),
        generate_text(50, 0),
    ]
    docs = make_documents_df(
        spark, make_edge_case_rows() + list(enumerate(texts, 20))
    ).coalesce(1)
    for row in plans.with_quality_predictions(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).collect():
        assert tuple(
            row[name] for name in (*QUALITY_METRICS, "base_failed")
        ) == compute_expected_metrics(row.text or "")
        assert row.kept is not row.base_failed


def test_model_is_accurate_and_calibrated_on_held_out_labels(spark, site):
    dataset_dir = os.path.join(os.path.dirname(site), "sf0.1")
    docs, labels = (
        plans.read_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )
    predictions_df = plans.with_quality_predictions(
        docs, labels.where("doc_id % 2 = 0")
    ).drop("text")
    holdout = predictions_df.join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()

    is_junk = holdout.quality == 0
    is_toxic = holdout.toxic == 1
    assert holdout.kept[~is_junk & ~is_toxic & ~holdout.base_failed].mean() >= 0.995
    assert holdout.kept[is_junk].mean() <= 0.02 and holdout.kept[is_toxic].mean() <= 0.1
    base_passed = ~holdout.base_failed
    for probabilities, y_true in (
        (holdout.p_junk[base_passed], is_junk[base_passed]),
        (holdout.p_toxic[base_passed], is_toxic[base_passed]),
    ):
        assert abs(probabilities.mean() - y_true.mean()) < 0.02
        assert np.mean((probabilities - y_true) ** 2) < 0.02
