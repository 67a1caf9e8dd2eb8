"""Test that every operator handles empty input, invalid UTF-8 and extra columns with conflicting names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telemere.llm import plans
from telemere.llm.fingerprints import fingerprint, fit_entropy_ranking
from telemere.llm.html_text import extract_main_text
from telemere.llm.jaccard_join import link_similar
from telemere.llm.segmentation import sample_segmentations
from telemere.llm.substring_dedup import remove_repeated_passages
from telemere.llm.suffix_dedup import remove_repeated_bytes
from telemere.llm.token_counts import count_tokens
from telemere.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import CONFLICTING_COLUMNS, make_documents_df, generate_text

NON_TEXT_LITERALS = [
    "TIMESTAMP '2026-03-08 12:00:00'",
    "map('k', array(1.50, NULL))",
    "struct(DATE '2026-03-08')",
    "NULL",
]


def judge(docs):
    labels = docs.selectExpr(
        "doc_id", "doc_id % 2 AS quality", "0 AS toxic", "'x' AS text"
    )
    return plans.with_quality_predictions(docs, labels)


# Operators under test, each keyed by one of its output columns.
OPERATORS = {
    "secrets": plans.with_secrets,
    "kept": remove_repeated_bytes,
    "class_id": link_similar,
    "log_prob": lambda docs: sample_segmentations(
        docs, resolve_tokenizer_path(plans.PIECE_MODEL), samples=1
    ),
    "fingerprint": lambda docs: fingerprint(docs, fit_entropy_ranking(docs)),
    "removed": remove_repeated_passages,
    "n_tokens": lambda docs: count_tokens(
        docs, resolve_tokenizer_path(plans.COUNTING_TOKENIZER)
    ),
    "n_words": judge,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_extra_columns_pass_through_and_empty_input_preserves_schema(spark, result):
    docs = make_documents_df(
        spark,
        [(1, generate_text(60, 0)), (2, generate_text(60, 0)), (None, None)],
        [*CONFLICTING_COLUMNS, result.upper()],
    )
    # Simulate corrupt data by appending invalid UTF-8 bytes.
    docs = docs.withColumn(
        "text", F.concat("text", F.lit(b"\xff\xfe\xc3").cast("string"))
    )
    docs = docs.selectExpr(
        "*", *[f"{literal} AS extra_{i}" for i, literal in enumerate(NON_TEXT_LITERALS)]
    )
    result_df = OPERATORS[result](docs)
    empty_df = OPERATORS[result](docs.filter("doc_id > 5"))
    rows = result_df.collect()
    assert len(rows) == 3 and all(
        row[name] == "mine" != row[result]
        for row in rows
        for name in CONFLICTING_COLUMNS
    )
    assert all(
        row[name] == docs.first()[name]
        for row in rows[:1]
        for name in docs.columns[-len(NON_TEXT_LITERALS) :]
    )
    assert result.upper() not in result_df.columns
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_packing_ignores_extra_columns(spark):
    docs = make_documents_df(
        spark,
        [(1, "one"), (None, None)],
        [*CONFLICTING_COLUMNS, "ids", "base", "start"],
    )
    pieces = plans.training_pieces(docs).collect()
    assert [(row.doc_id, row.offset, row.length) for row in pieces] == [
        (1, 0, 2),
        (None, 2, 1),
    ]
    assert plans.training_pieces(docs.filter("doc_id > 5")).collect() == []


def test_extraction_overwrites_existing_text_column(spark):
    pages = make_documents_df(
        spark, [(1, "old"), (1, "old")], CONFLICTING_COLUMNS
    ).withColumn("html", F.lit("<p>new"))
    assert [(row.text, row.id) for row in extract_main_text(pages).collect()] == [
        ("new", "mine")
    ] * 2
    assert extract_main_text(pages.filter("doc_id > 5")).collect() == []
