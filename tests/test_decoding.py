"""Test that a synthetic payload decodes to the same readings from a file, a table of raw lines and a message."""

from __future__ import annotations

import math

import pytest

from telemere import LandingFolder
from telemere.operators.cleaning import decode_lines
from telemere.plans.catalog import PLANS
from tests.builders import (
    BASE_TIME,
    make_dataframe,
    write_landing_file,
    make_message,
    make_wide_payload,
    write_dataset,
)
from tests.comparing import assert_rows_equal

RAW_JSON_IDS = [
    "1.50",
    "1.5",
    "1e3",
    "-0",
    "0",
    "1e999",
    "12345678901234567890.10",
    '{"a": 1}',
    '[ 1.0,{"b}" : "\\u0041,"} ]',
]
INFINITIES = {"+INF": math.inf, "-INF": -math.inf, "+Infinity": math.inf}


def with_id(json_text: str) -> str:
    return make_wide_payload("#").replace('"#"', json_text)


def write_payload_dataset(tmp_path, payloads: list[str]) -> str:
    lines = [
        ("one.json", line_number, text)
        for line_number, text in enumerate(payloads, start=1)
    ]
    return write_dataset(
        tmp_path,
        landing_lines=lines,
        sensor_log=[make_message(*args) for args in enumerate(payloads)],
    )


def test_ingestion_routes_agree_on_non_string_ids(spark, tmp_path):
    reconciliation_df = PLANS["route_reconciliation"](
        spark, write_payload_dataset(tmp_path, [with_id(text) for text in RAW_JSON_IDS])
    )
    assert_rows_equal(
        reconciliation_df,
        [(text, BASE_TIME.date(), 0, 0, 1, 0) for text in RAW_JSON_IDS],
    )


def test_decode_lines_matches_file_source_regardless_of_field_position(spark, tmp_path):
    lines = [
        f" [{', '.join(map(with_id, RAW_JSON_IDS))}]",
        '{"x": {"sensor_id": 2.50}, "note": "sensor_id", "sensor_id" :\t1.50 , "y": [{"sensor_id": 3.50}]}',
        '{"sensor_id": 1.50, "sensor_id": 2.50}',
        '[{"sensor_id": 1.50}, {}, {"sensor_id": "1.5"}, {"sensor_id": "{ }"}]',
        '{"\\u0073ensor_id": 1.50, "event_time": 1772937000.50}',
        '{"sensor_id": 1.50, "log": "' + 'a \\"quoted\\" {' * 20_000 + '"}',
    ]
    write_landing_file(tmp_path, "one.json", *lines)
    assert_rows_equal(
        decode_lines(make_dataframe(spark, zip(lines), "line_text string")),
        LandingFolder(str(tmp_path)).read(spark),
    )
