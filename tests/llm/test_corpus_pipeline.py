"""Test the pipeline stages on a synthetic corpus with injected defects, including fake credentials."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    write_documents,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def generate_low_quality_text(seed: int) -> str:
    return generate_text(100, seed).replace(" ", "$$$ ")


def test_each_stage_handles_its_defect_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(200, doc_id) for doc_id in range(100, 300)}
    unique_text = generate_text(150, 1000)
    duplicate_passage = " ".join(clean_docs[102].split()[20:90])
    defective_docs = {
        400: clean_docs[100],
        401: mutate_text(clean_docs[101], 2, 0),
        402: f"{unique_text} {duplicate_passage}",
        403: f"{generate_text(80, 1001)} password=made-up-42",
        404: duplicate_passage,
        405: generate_low_quality_text(1002),
        406: None,
    }
    rows = [
        *clean_docs.items(),
        (100, clean_docs[100]),
        *defective_docs.items(),
        *[(n, generate_low_quality_text(n)) for n in range(300, 380)],
    ]
    labels = [(doc_id, int(doc_id < 300), 0) for doc_id in range(100, 380)]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = make_documents_df(
        spark, rows, [*CONFLICTING_COLUMNS, "kept", "n_words", "secrets", "class_id"]
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))

    expected, expected_dtypes = {**clean_docs, **defective_docs}, docs_df.dtypes
    stage_changes = [
        ({405, 406}, {}),
        ({400, 401}, {}),
        ({404}, {402: unique_text}),
        (set(), {403: defective_docs[403][:-10] + "[SECRET]"}),
    ]
    for (name, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, stage_changes
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        actual_rows = docs_df.collect()
        assert (
            docs_df.dtypes == expected_dtypes
            and {row.doc_id: row.text for row in actual_rows} == expected
        )
        assert all(
            row.n_chars == len(row.text)
            and row.kept == row.secrets == row.n_words == "mine"
            for row in actual_rows
        )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert sorted(
        row.doc_id for row in chunks_df.filter("start = 0").collect()
    ) == sorted(expected)


def test_run_handles_edge_case_rows(spark, tmp_path):
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    first_chunks_df = (
        corpus_pipeline.run(spark, write_documents(tmp_path, make_edge_case_rows()))
        .filter("start = 0")
        .orderBy("doc_id")
    )
    assert [row.doc_id for row in first_chunks_df.collect()] == [
        None,
        -(2**63),
        5,
        5,
        10,
    ]


def test_run_handles_empty_tables(spark, tmp_path):
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
