"""Tests for timestamp functions, payload parsing and cleaning rules. All malformed inputs are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from telemere import LandingFolder
from telemere.functions import payloads, times
from telemere.operators import cleaning
from telemere.schemas import MESSAGE_SCHEMA
from tests.awkward_site import EDGE_CASE_PAYLOADS, TIMESTAMP_STRINGS
from tests.builders import (
    BASE_TIME,
    make_dataframe,
    write_landing_file,
    make_message,
    make_wide_payload,
)
from tests.comparing import assert_rows_equal, collect_rows

EPOCH = datetime(1970, 1, 1)
DST_GAP_TIMESTAMP = datetime(2026, 3, 8, 2, 30)
TIMESTAMPS = [
    DST_GAP_TIMESTAMP,
    datetime(2026, 11, 1, 1, 44, 59, 999_999),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(1, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


def evaluate_expression(spark, data_type, values, expression) -> list:
    input_df = make_dataframe(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    )
    result_df = input_df.select(
        "place", expression(F.col("value")).alias("result")
    ).orderBy("place")
    return [row.asDict(recursive=True)["result"] for row in result_df.collect()]


def parse_valid_timestamps(spark, parser) -> dict:
    return {
        text: parsed
        for text, parsed in zip(
            TIMESTAMP_STRINGS,
            evaluate_expression(spark, "string", TIMESTAMP_STRINGS, parser),
        )
        if parsed
    }


def test_parse_event_time_accepts_only_one_format(spark):
    assert parse_valid_timestamps(spark, times.parse_event_time) == {
        "2026-03-08 02:30:00": DST_GAP_TIMESTAMP,
        "1500-01-01 00:00:00": datetime(1500, 1, 1),
        "9999-12-30 12:00:00": datetime(9999, 12, 30, 12),
    }


def test_parse_utc_time_accepts_only_one_format(spark):
    assert parse_valid_timestamps(spark, times.parse_utc_time) == {
        "2026-03-08T02:30:00Z": DST_GAP_TIMESTAMP
    }


def test_alternate_timestamp_formats_are_parsed_and_labeled(spark):
    parsed_by_text = {
        text: parsed
        for text, parsed in parse_valid_timestamps(
            spark, times.parse_other_forms
        ).items()
        if parsed["event_time"]
    }
    assert {parsed["event_time"] for parsed in parsed_by_text.values()} == {
        DST_GAP_TIMESTAMP
    }
    assert {text: parsed["time_form"] for text, parsed in parsed_by_text.items()} == {
        "2026-03-08 02:30:00.5": "fraction",
        "2026-03-08T02:30:00": "iso",
        "2026-03-08T02:30:00Z": "iso",
        "08/03/2026 02:30:00": "day_first",
        "1772937000": "epoch",
    }


def test_epoch_micros_round_trip_exactly(spark):
    expected = [(timestamp - EPOCH) // times.MICROSECOND for timestamp in TIMESTAMPS]
    assert (
        evaluate_expression(spark, "timestamp_ntz", TIMESTAMPS, times.epoch_micros)
        == expected
    )
    assert evaluate_expression(spark, "long", expected, times.after_epoch) == TIMESTAMPS


@pytest.mark.parametrize(
    "step", [times.MINUTE, times.QUARTER_HOUR, times.HOUR, times.DAY]
)
def test_floor_time(spark, step):
    expected = [timestamp - (timestamp - EPOCH) % step for timestamp in TIMESTAMPS]
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", TIMESTAMPS, lambda col: times.floor_time(col, step)
        )
        == expected
    )


def test_timestamp_literal_converts_aware_datetimes_to_utc(spark):
    aware_datetime = datetime(2026, 3, 8, 3, 30, tzinfo=timezone(timedelta(hours=1)))
    assert (
        spark.range(1).select(times.timestamp_literal(aware_datetime)).first()[0]
        == DST_GAP_TIMESTAMP
    )


def test_ingest_time_is_utc(spark):
    before = datetime.now(timezone.utc).replace(tzinfo=None)
    assert (
        timedelta(0)
        <= spark.range(1).select(times.utc_now()).first()[0] - before
        < timedelta(minutes=5)
    )


def test_landing_time_requires_thirteen_digits_and_a_dot(spark):
    file_names = [
        "a__1772937000001.json",
        "a__1772937000001",
        "a__17729370000010.json",
        "a_1772937000001.json",
    ]
    assert evaluate_expression(spark, "string", file_names, times.landing_time) == [
        DST_GAP_TIMESTAMP.replace(microsecond=1000),
        *[None] * 3,
    ]


def test_display_text_replaces_invalid_utf8_as_unicode_recommends(spark):
    rng = random.Random(3)
    alphabet = b"a?\n\x80\xa0\xb0\xc3\xe2\xed\xf0\xf4\xff"
    blobs = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(2000)]
    assert evaluate_expression(spark, "binary", blobs, payloads.display_text) == [
        blob.decode(errors="replace") for blob in blobs
    ]


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (make_wide_payload(temperature=21), ("s1", 21.0, 50.0)),
        (make_wide_payload(temperature="21.5"), ("s1", None, 50.0)),
        (
            make_wide_payload(temperature="NaN", humidity="-Infinity"),
            ("s1", math.nan, -math.inf),
        ),
        (make_wide_payload(temperature=[1], humidity=False), ("s1", None, None)),
        (
            make_wide_payload(4711, battery={"sensor_id": "nested"}),
            ("4711", 20.0, 50.0),
        ),
        (make_wide_payload({"serial": 1}), ('{"serial": 1}', 20.0, 50.0)),
        (make_wide_payload(""), ("", 20.0, 50.0)),
        (make_wide_payload(" S1 ").replace(", ", ",\n"), (" S1 ", 20.0, 50.0)),
    ],
)
def test_type_mismatch_does_not_affect_other_fields(spark, value, expected):
    readings_df = cleaning.extract_message_readings(
        make_dataframe(spark, [make_message(0, value)], MESSAGE_SCHEMA)
    )
    assert_rows_equal(readings_df, [(*expected, BASE_TIME, BASE_TIME.date())])


@pytest.mark.parametrize(
    "classify", [cleaning.message_outcomes, cleaning.triage_messages]
)
def test_reason_is_first_failed_validation_rule(spark, classify):
    values_by_reason = {
        "ok": [
            make_wide_payload(),
            make_wide_payload(""),
            make_wide_payload(temperature="warm"),
        ],
        "malformed": [
            *[
                None,
                "",
                " ",
                "null",
                "17",
                f"[{make_wide_payload()}]",
                make_wide_payload()[:-1],
            ],
            make_wide_payload("#").encode().replace(b"#", b"\xff"),
        ],
        "missing_sensor_id": [
            "{}",
            '{"temperature": "warm"}',
            make_wide_payload(None, event_time="soon"),
            '{"_corrupt_record": "x"}',
        ],
        "bad_event_time": [
            make_wide_payload(event_time=None),
            make_wide_payload(event_time=1772937000),
        ],
    }
    cases = [
        (value, reason)
        for reason, values in values_by_reason.items()
        for value in values
    ]
    messages_df = make_dataframe(
        spark,
        [make_message(offset, value) for offset, (value, _) in enumerate(cases)],
        MESSAGE_SCHEMA,
    )
    reasons_df = classify(messages_df, ["msg_offset"]).select("msg_offset", "reason")
    assert_rows_equal(
        reasons_df, [(offset, reason) for offset, (_, reason) in enumerate(cases)]
    )


def test_json_arrays_are_accepted_in_files_but_not_in_log_messages(spark, tmp_path):
    line = f"[{make_wide_payload('a')}, {make_wide_payload('b')}]"
    write_landing_file(tmp_path, "one.json", line)
    file_readings_df = cleaning.clean_records(LandingFolder(str(tmp_path)).read(spark))
    assert_rows_equal(
        file_readings_df.select("sensor_id", "day"),
        [("a", date(2026, 3, 8)), ("b", date(2026, 3, 8))],
    )
    assert cleaning.extract_message_readings(
        make_dataframe(spark, [make_message(0, line)], MESSAGE_SCHEMA)
    ).isEmpty()


def test_decode_lines_matches_file_reader(spark, tmp_path):
    write_landing_file(
        tmp_path, "odd.json", *EDGE_CASE_PAYLOADS, make_wide_payload() + "\r"
    )
    lines_df = make_dataframe(
        spark,
        [(line,) for line in [*EDGE_CASE_PAYLOADS, make_wide_payload() + "\r"]],
        "line_text string",
    )
    assert_rows_equal(
        cleaning.decode_lines(lines_df), LandingFolder(str(tmp_path)).read(spark)
    )


def test_field_types(spark):
    value = rb'{"n": -1e400, "q": "17", "e": "", "o": {"a": 1, "a": 2}, "l": [], "b": true, "z": null, "n": 2}'
    fields, non_object_result = evaluate_expression(
        spark, "binary", [value, b"[{}]"], payloads.field_types
    )
    assert non_object_result is None
    assert [tuple(field.values()) for field in fields] == [
        ("n", "number"),
        ("q", "string"),
        ("e", "string"),
        ("o", "object"),
        ("l", "array"),
        ("b", "boolean"),
        ("z", "null"),
    ]


def test_message_template_preserves_fields_types_and_parse_errors(spark):
    # Fuzz with synthetic edge-case JSON and many randomly corrupted copies of it.
    edge_case_json = r'{"a1":"x","b\":":"y\\","c": -12.50,"d":{"e":"","f":[10,"g"]},"h":0.5,"i":12e3,":":null,"j":"\": 17,"}'
    rng = random.Random(3)
    texts = [
        make_wide_payload(),
        edge_case_json,
        '{"a":012}',
        '{"a":1.}',
        '{"a":"line\nbreak"}',
        '{"a":12.5.5}',
    ]
    for _ in range(1500):
        position = rng.randrange(len(edge_case_json))
        texts.append(
            edge_case_json[:position]
            + rng.choice(["", *'"\\:,{} 0.-\n'])
            + edge_case_json[position + rng.randrange(3) :]
        )
    messages_df = make_dataframe(spark, [(text,) for text in texts], "text string")
    template = payloads.to_message_template(F.col("text"))
    type_pairs = collect_rows(
        messages_df.select(
            payloads.field_types(F.col("text")), payloads.field_types(template)
        )
    )
    assert all(
        message_types == template_types for message_types, template_types in type_pairs
    )
    assert (
        100
        < sum(message_types is not None for message_types, _ in type_pairs)
        < len(texts) - 100
    )
    assert messages_df.select(template).first()[0] == make_wide_payload(
        "", temperature=2, humidity=5, event_time=""
    )
