"""Test token counting and sequence packing against the tokenizer's encoding of unchunked texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, normalizers

from telemere.llm import packing, plans
from telemere.llm.token_counts import count_tokens
from telemere.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    write_documents,
)


def make_pretokenizer_edge_cases() -> list[tuple]:
    """Return synthetic rows that randomly mix the fragments a pre-tokenizer splits or merges on."""
    whitespace_chars = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [
        *whitespace_chars,
        *"     \n\n..,,'aZé1Σ́東🧭᠎​",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    rng = random.Random(0)
    random_rows = [
        (100 + i, "".join(rng.choices(fragments, k=60))) for i in range(1500)
    ]
    return [(99, "about ~ 5 or ~6, a~ b ~~"), *make_edge_case_rows(), *random_rows]


def encode_rows(tokenizer_name: str, rows: list[tuple]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]


@pytest.mark.parametrize("name", [plans.COUNTING_TOKENIZER, plans.PACKING_TOKENIZER])
def test_chunking_at_every_safe_boundary_preserves_token_counts(spark, name):
    rows = make_pretokenizer_edge_cases()
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(name),
        piece_bytes=1,
        batch_bytes=500,
    )
    assert [row.n_tokens for row in counts_df.collect()] == list(
        map(len, encode_rows(name, rows))
    )


def test_token_counts_include_byte_size_and_over_limit_flag(spark, tmp_path):
    rows = make_edge_case_rows() + [(20, " the" * 512), (21, " the" * 513)]
    expected = [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 512)
        for (doc_id, text), ids in zip(
            rows, encode_rows(plans.COUNTING_TOKENIZER, rows)
        )
    ]
    assert (
        list(
            map(
                tuple,
                plans.token_counts(spark, write_documents(tmp_path, rows)).collect(),
            )
        )
        == expected
    )


def test_rejects_tokenizer_that_does_not_support_chunking(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(plans.COUNTING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="does not split"):
        count_tokens(make_documents_df(spark, []), path)


def test_pieces_fill_sequences_and_reconstruct_each_document_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "_TEXT_BYTES_PER_BATCH", 2000)
    monkeypatch.setattr(packing, "_REMEMBERED_BYTES", 20_000)
    rows = make_pretokenizer_edge_cases()
    pieces = (
        plans.training_pieces(make_documents_df(spark, rows))
        .orderBy("sequence_id", "offset")
        .collect()
    )

    position, reconstructed = 0, []
    for piece in pieces:
        assert (
            divmod(position, 2048) == (piece.sequence_id, piece.offset)
            and piece.offset + piece.length <= 2048
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids) and 0 < 4 * piece.length == len(
            piece.ids
        )
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    encoded = zip(rows, encode_rows(plans.PACKING_TOKENIZER, rows))
    expected = Counter((doc_id, len(ids) + 1, *ids, 1) for (doc_id, _), ids in encoded)
    assert (
        Counter((doc_id, count, *ids) for doc_id, count, ids in reconstructed)
        == expected
    )


def test_assembled_sequences_are_padded_and_record_document_boundaries(spark):
    rows = [(doc_id, generate_text(9 * doc_id, doc_id)) for doc_id in range(6)]
    pieces = packing.pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(plans.PACKING_TOKENIZER),
        1,
        sequence_length=64,
    )
    sequences = (
        packing.assemble_sequences(pieces, sequence_length=64, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    expected_ids = [
        token
        for ids in encode_rows(plans.PACKING_TOKENIZER, rows)
        for token in [*ids, 1]
    ]
    assert np.frombuffer(
        b"".join(row.ids for row in sequences), "<u4"
    ).tolist() == expected_ids + [7] * (-len(expected_ids) % 64)
    assert all(
        row.n_tokens == sum(boundary.length for boundary in row.boundaries)
        for row in sequences
    )
    assert [
        boundary.doc_id
        for row in sequences
        for boundary in row.boundaries
        if boundary.start == 0
    ] == list(range(6))
