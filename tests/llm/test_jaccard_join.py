"""Test the Jaccard similarity join against a brute-force all-pairs comparison, and test connected components."""

from __future__ import annotations

import random

import numpy as np
import pytest

from telemere.llm import plans
from telemere.llm.components import connected_components
from telemere.llm.jaccard_join import SimilarityConfig, drop_similar, link_similar
from telemere.llm.lsh_forest import Forest, Shingles
from telemere.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.llm.corpora import (
    assert_matches_documents_sql,
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    write_documents,
)


def make_near_duplicate_rows() -> list[tuple]:
    """Return near-duplicates on both sides of the threshold, a chain of edits, exact duplicates and texts sharing a passage."""
    base_text = generate_text(200, 10)
    chain = [generate_text(150, 11)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], 2, step))
    texts = (
        [mutate_text(base_text, 1 + i % 4, i) for i in range(120)]
        + chain
        + [base_text] * 40
    )
    texts += [
        generate_text(60, 12) + " " + generate_text(5 + i, 100 + i) for i in range(40)
    ]
    return list(zip(random.Random(0).sample(range(100, 1000), len(texts)), texts))


def test_similar_documents_matches_all_pairs_comparison(spark, site, tmp_path):
    for data_dir in (
        write_documents(tmp_path, make_edge_case_rows() + make_near_duplicate_rows()),
        site,
    ):
        assert_matches_documents_sql(
            plans.similar_documents(spark, data_dir),
            plans.SIMILAR_DOCUMENTS_SQL,
            data_dir,
        )


def test_small_tiles_and_salted_joins_preserve_results(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_documents(tmp_path, make_near_duplicate_rows())
    session.conf.set(BROADCAST_BYTES.name, 0)
    session.conf.set(ROWS_PER_TASK.name, 20)
    linked_df = link_similar(
        plans.read_table(session, data_dir, "documents"),
        SimilarityConfig(tile_shingles=10_000),
    )
    assert_matches_documents_sql(linked_df, plans.SIMILAR_DOCUMENTS_SQL, data_dir)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    rows = [
        (7, words),
        (3, words[:84]),
        (3, words[:84]),
        (3, words),
        (None, words),
        (8, other_words),
        (9, other_words[:83]),
    ]
    deduplicated_df = drop_similar(
        make_documents_df(
            spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in rows]
        )
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 8, 9]


@pytest.mark.parametrize("recall", [0.9, 0.99999])
def test_lsh_forest_meets_recall_at_threshold_and_excludes_unrelated_pairs(recall):
    num_pairs, forest = 2000, Forest(0.8, recall)
    union_hashes = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, 100), np.uint64
    )
    left, right = (
        Shingles(hashes.ravel(), np.arange(num_pairs + 1) * 90)
        for hashes in (union_hashes[:, :90], union_hashes[:, 10:])
    )
    candidates = forest.candidates(forest.labels(left), forest.labels(right))
    assert candidates.diagonal().mean() >= recall
    assert candidates.sum() == candidates.diagonal().sum()


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(500, leaf) for leaf in range(100, 160)],
        (7, 7),
        (900, 900),
    ]
    actual_rows = connected_components(
        spark.createDataFrame(edges, "node long, root long")
    ).collect()
    assert sorted(map(tuple, actual_rows)) == [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 160), 500]
    ]
