"""Test the suffix array, the FM-index and the two deduplication operators built on them against brute force."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from telemere.llm import plans
from telemere.llm.arrays import lengths_to_offsets
from telemere.llm.fm_index import FMIndex
from telemere.llm.shards import TaskSizeLimits
from telemere.llm.substring_dedup import remove_repeated_passages
from telemere.llm.suffix_arrays import build_plcp_array, build_suffix_array
from telemere.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    assert_matches_documents_sql,
    make_documents_df,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    write_documents,
)

TINY_SIZES = TaskSizeLimits(
    block_bytes=2000, tally_anchors=200, shard_bytes=5000, hot_anchor_count=5
)
PLAN_SQL_PAIRS = [
    (plans.repeated_bytes, plans.REPEATED_BYTES_SQL),
    (plans.repeated_passages, plans.REPEATED_PASSAGES_SQL),
]


def deduplicate_brute_force(rows: list[tuple[int, tuple]], window: int) -> Counter:
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(rows):
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(tokens[start : start + window], doc_id)
    deduplicated = Counter()
    for doc_id, tokens in rows:
        duplicate_starts = [
            start
            for start in range(len(tokens) - window + 1)
            if first_doc_by_ngram[tokens[start : start + window]] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        deduplicated[
            doc_id,
            tuple(
                token
                for position, token in enumerate(tokens)
                if position not in removed_positions
            ),
        ] += 1
    return deduplicated


@given(st.lists(st.integers(1, 3), max_size=200), st.sampled_from([np.uint8, np.int32]))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_naive_sort(symbols, dtype):
    symbols = [*symbols, 0]
    text = np.array(symbols, dtype)
    suffixes = build_suffix_array(text)
    assert suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([symbols[left:], symbols[right:]]))
        for left, right in zip(suffixes, suffixes[1:])
    ]
    assert build_plcp_array(text, suffixes)[suffixes].tolist() == [0, *expected_lcp]


@pytest.mark.parametrize(
    "alphabet, dtype", [(2, np.uint8), (250, np.uint8), (200_000, np.int32)]
)
def test_suffix_array_handles_long_texts_with_runs_and_repeats(alphabet, dtype):
    noise = np.random.default_rng(alphabet).integers(1, alphabet + 1, 4000)
    text = np.concatenate(
        [noise, np.repeat(noise[:3], 300), np.sort(noise[:500]), noise[:900], [0]]
    ).astype(dtype)
    data = text.astype(">u4").tobytes()
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: data[4 * start :]
    )


@given(
    st.lists(
        st.tuples(st.text("abcde", min_size=1, max_size=25), st.integers(0, 4)),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None)
def test_matching_statistics_return_longest_matches_in_earlier_documents(documents):
    texts, doc_ids = zip(*documents)
    offsets = lengths_to_offsets(list(map(len, texts)))

    def encode(strings: list[str]) -> np.ndarray:
        return np.array([ord(char) - ord("a") for char in "".join(strings)], np.int32)

    index = FMIndex(encode(texts), offsets, np.array(doc_ids))
    for queries in (texts, [text[::-1] for text in texts]):
        expected = [
            sum(
                any(
                    query[start:end] in text
                    for text, doc_id in documents
                    if doc_id < query_doc_id
                )
                for end in ends
            )
            for query, query_doc_id in zip(queries, doc_ids)
            for start, ends in (
                (start, range(start + 1, len(query) + 1)) for start in range(len(query))
            )
        ]
        assert (
            index.matching_statistics(
                encode(queries), offsets, np.array(doc_ids)
            ).tolist()
            == expected
        )


@pytest.mark.parametrize(
    "window, sizes",
    [(1, TaskSizeLimits()), (9, TINY_SIZES), (14, TaskSizeLimits()), (50, TINY_SIZES)],
)
def test_deduplication_matches_brute_force_regardless_of_task_size(
    spark, window, sizes
):
    rng = random.Random(window)
    passage = generate_text(80, 0)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(90))))
        for _ in range(60)
    ]
    rows += [
        (
            100 + n,
            f"{generate_text(n, n + 1)} {mutate_text(passage, n % 2, n)}\n{generate_text(9, 99 + n)}",
        )
        for n in range(30)
    ]
    docs = make_documents_df(spark, rows)

    byte_results = remove_repeated_bytes(docs, window, sizes).collect()
    expected = deduplicate_brute_force(
        [(doc_id, tuple(text.encode())) for doc_id, text in rows], window
    )
    assert Counter((row.doc_id, tuple(row.kept)) for row in byte_results) == expected

    word_results = remove_repeated_passages(docs, window, sizes).collect()
    expected = deduplicate_brute_force(
        [(doc_id, tuple(text.split())) for doc_id, text in rows], window
    )
    assert (
        Counter((row.doc_id, tuple(row.text.split())) for row in word_results)
        == expected
    )


def test_preserves_whitespace_outside_removed_passages(spark):
    texts = [
        "a b c",
        " x\ty  a\nb c\n\nz ",
        "\n a b c\n\nw\n",
        "x a b c\n",
        " a b c ",
        " a  b\n",
    ]
    deduplicated = (
        remove_repeated_passages(
            make_documents_df(spark, enumerate(texts)), min_words=3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduplicated] == [
        "a b c",
        " x\ty\n\nz ",
        "w\n",
        "x\n",
        "",
        " a  b\n",
    ]
    assert [list(map(tuple, row.removed)) for row in deduplicated] == [
        [],
        [(2, 5)],
        [(0, 3)],
        [(1, 4)],
        [(0, 3)],
        [],
    ]


@pytest.mark.parametrize("plan, statement", PLAN_SQL_PAIRS, ids=["bytes", "words"])
def test_plans_match_reference_sql(spark, site, tmp_path, plan, statement):
    for dataset_dir in (write_documents(tmp_path, make_edge_case_rows()), site):
        assert_matches_documents_sql(plan(spark, dataset_dir), statement, dataset_dir)


def test_document_shuffle_is_reused_across_all_three_passes(spark, site):
    result_df = plans.repeated_bytes(spark, site)
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 2
