"""Test secret detection with fixed patterns and learned formats, and redaction. All credentials here are fake."""

from __future__ import annotations

import hashlib
import math
import random
import string

import pytest

from telemere.llm import plans
from telemere.llm.automata import Automaton
from telemere.llm.secret_scan import fit_format_model, label_examples, redact, scan
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    write_documents,
)

HEX_DIGITS = "0123456789abcdef"


def random_string(alphabet: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def test_state_merging_recovers_a_small_grammar():
    rng = random.Random(0)
    examples = [
        f"x-{'7' * (1 + int(rng.expovariate(math.log(2))))}_A" for _ in range(4000)
    ]
    automaton = Automaton.infer(examples)
    assert len(automaton.transitions) == 6
    assert automaton.read("y-12_B") == (pytest.approx(math.log(1 / 4), abs=0.05), True)
    assert automaton.read("z-" + "5" * 60 + "_C")[1]
    assert not automaton.read("x-_A")[1] and not automaton.read("x-7")[1]


def test_fixed_pattern_spans_use_code_point_offsets(spark, tmp_path):
    cases = {
        'é🧭 Token = "' + "ab12" * 6 + '"': "assign:3:36,hex:12:36",
        "API_KEY':hunter2 passwd=short apikey = a.b/c+d=": "assign:0:16,assign:30:47",
        "AKIA" + "Q" * 15 + " AKIA" + "Q7" * 8: "access:20:40",
        "f" * 23 + " " + "f" * 24: "hex:24:48",
        "secret=token: abcdefgh": "",
        "paſſword=abcdefgh toKen=abcdefgh token\t=abcdefgh": "",
        "": "",
        None: "",
    }
    results = (
        plans.secret_spans(spark, write_documents(tmp_path, list(enumerate(cases))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in results] == list(cases.values())
    for row in results:
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == row.spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_assignment_span_starts_at_name_but_secret_covers_only_value(spark, tmp_path):
    access_key = "AKIA" + "Q7" * 8
    rows = [(0, f"🧭 db_password' : '{access_key}' {'f' * 24}")]
    (row,) = plans.secret_spans(spark, write_documents(tmp_path, rows)).collect()
    expected_spans = "assign:5:38,access:18:38,hex:40:64"
    assert tuple(row) == (
        0,
        1,
        1,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    (row,) = plans.with_secrets(make_documents_df(spark, rows)).collect()
    assert [row.text[span.start : span.end] for span in row.secrets] == [
        access_key,
        access_key,
        "f" * 24,
    ]


def test_learned_spans_sort_after_pattern_matches_with_same_start(spark, tmp_path):
    def make_secrets(seed: int) -> list[str]:
        return [
            f"token={random_string(string.digits, 12, seed)}",
            f"{random_string(string.digits, 24, seed)}_Z",
        ]

    texts = make_secrets(500) + [
        f"secret: {value}" for n in range(300) for value in make_secrets(n)
    ]
    results = (
        plans.secret_spans(spark, write_documents(tmp_path, list(enumerate(texts))))
        .orderBy("doc_id")
        .take(2)
    )
    assert [row.spans for row in results] == [
        "assign:0:18,format:0:18",
        "hex:0:24,format:0:26",
    ]
    assert results[0].base_sha256 == hashlib.sha256(b"assign:0:18").hexdigest()


def test_formats_learned_from_assignments_detect_standalone_credentials_but_not_words_or_numbers(
    spark,
):
    def make_token(seed: int) -> str:
        return "zq_" + random_string(string.ascii_letters + string.digits, 36, seed)

    assignment_rows = [
        (
            n,
            f"{generate_text(20, n)} token={make_token(n)} {random_string(HEX_DIGITS, 40, n)}",
        )
        for n in range(200)
    ]
    standalone_rows = [
        (n, f"{generate_text(20, n)} {make_token(n)}.") for n in range(200, 300)
    ]
    clean_rows = [
        (
            n,
            f"{generate_text(200, n)} {random_string(string.digits, 16, n)} {random_string('aeinorst', 19, n)}",
        )
        for n in range(300, 400)
    ]
    secrets_by_doc = {
        row.doc_id: row.secrets
        for row in plans.with_secrets(
            make_documents_df(spark, assignment_rows + standalone_rows + clean_rows)
        ).collect()
    }
    matches_by_doc = {
        n: [(span.kind, text[span.start : span.end]) for span in secrets_by_doc[n]]
        for n, text in standalone_rows
    }
    assert (
        sum(
            matches == [("format", make_token(n))]
            for n, matches in matches_by_doc.items()
        )
        >= 98
    )
    assert not any(secrets_by_doc[n] for n, _ in clean_rows)


def short_token(seed: int) -> str:
    return f"Z{random_string(string.digits, 4, seed)}q"


def dotted_token(seed: int) -> str:
    return f"ZQ.{random_string(string.digits, 9, seed)}.x{random_string(string.digits, 7, seed + 1)}"


def padded_token(seed: int) -> str:
    return f"zq_{random_string(string.digits, 20, seed)}=="


def test_short_and_dotted_credentials_are_fully_matched_and_redacted(spark):
    token_factories = (short_token, dotted_token, padded_token)
    templates = ("use {} now", "Use {}.", "see...{}...", "id={}", "host.{}.json")
    assignment_texts = [
        f"{generate_text(20, n)} token={make_token(n)}"
        for n in range(300)
        for make_token in token_factories
    ]
    cases = [
        (template, make_token(500))
        for template in templates
        for make_token in token_factories
    ]
    clean_texts = [
        f"{generate_text(200, n)} www.example.org 10.20.30.{n} {n:06}"
        for n in range(50)
    ]
    texts = [template.format(value) for template, value in cases] + clean_texts
    format_model = fit_format_model(
        label_examples(
            make_documents_df(spark, list(enumerate(assignment_texts + texts)))
        )
    )

    docs = make_documents_df(spark, list(enumerate(texts)))
    matches = [
        [row.text[span.start : span.end] for span in row.secrets]
        for row in scan(docs, format_model).collect()
    ]
    assert matches == [[value] for _, value in cases] + [[]] * len(clean_texts)
    redacted = [row.text for row in redact(docs, format_model).collect()]
    assert (
        redacted == [template.format("[SECRET]") for template, _ in cases] + clean_texts
    )


def test_word_like_passwords_do_not_cause_false_positives(spark):
    assignment_rows = [
        (n, f"password={random_string(string.ascii_lowercase, 6 + n % 3, n)}")
        for n in range(300)
    ]
    clean_rows = [
        (n, f"{generate_text(100, n)} {random_string(string.ascii_lowercase, 17, n)}")
        for n in range(300, 1300)
    ]
    scanned_df = plans.with_secrets(
        make_documents_df(spark, assignment_rows + clean_rows)
    )
    assert scanned_df.filter("size(secrets) > 0").count() == len(assignment_rows)


def test_explicit_labels_define_alphabet_and_min_length(spark):
    examples = [
        (f"§{random_string(string.digits, 3, n)}]", "pin", True) for n in range(300)
    ]
    format_model = fit_format_model(
        spark.createDataFrame(examples, "value string, kind string, secret boolean")
    )
    (row,) = scan(
        make_documents_df(spark, [(1, "use §042] for order 12345")]), format_model
    ).collect()
    assert [tuple(span)[:3] for span in row.secrets] == [("format", 4, 9)]


def test_rare_uppercase_word_is_not_flagged_as_access_key(spark):
    key_rows = [
        (n, "AKIA" + random_string(string.ascii_uppercase + string.digits, 16, n))
        for n in range(300)
    ]
    word_rows = [
        (n, random_string(string.ascii_lowercase, 17, n)) for n in range(300, 20_000)
    ]
    scanned_df = plans.with_secrets(
        make_documents_df(
            spark, [*key_rows, *word_rows, (20_000, "ANTARCTICEXPLORERS")]
        )
    )
    assert scanned_df.filter("size(secrets) > 0").count() == len(key_rows)


def test_explicit_labels_define_a_format(spark):
    examples = [
        (f"KEY-{random_string(string.digits, 14, n)}", "licence", True)
        for n in range(300)
    ]
    examples += [
        (random_string(string.digits, 18, n), "number", False) for n in range(300)
    ] + [(None, None, None)]
    format_model = fit_format_model(
        spark.createDataFrame(examples, "value string, kind string, secret boolean")
    )
    (row,) = scan(
        make_documents_df(
            spark, [(1, "use KEY-00000000000042 for order 123456789012345678")]
        ),
        format_model,
    ).collect()
    assert [tuple(span)[:3] for span in row.secrets] == [("format", 4, 22)]


def test_redaction_merges_overlapping_spans_and_preserves_clean_text(spark):
    rows = [
        (
            0,
            f'é token="{random_string(HEX_DIGITS, 40, 0)}" and {random_string(HEX_DIGITS, 32, 1)}.',
        ),
        *make_edge_case_rows()[:-4],
    ]
    docs = make_documents_df(spark, rows)
    texts = [
        row.text
        for row in redact(docs, fit_format_model(label_examples(docs))).collect()
    ]
    assert texts == ['é token="[SECRET]" and [SECRET].'] + [
        text or "" for _, text in rows[1:]
    ]
