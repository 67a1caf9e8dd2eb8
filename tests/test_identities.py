"""Tests for sensor ID variant detection against a pure-Python reference implementation."""

from __future__ import annotations

import unicodedata
from collections import Counter

from telemere.audits.identities import id_variants
from telemere.plans.data_audits import sensor_id_variants
from tests.builders import make_dataframe, session_settings
from tests.comparing import assert_rows_equal, run_sql


def compute_expected_variants(ids: list[str]) -> list[tuple]:
    canonical_by_key, variants = {}, []
    for sensor_id, count in sorted(
        Counter(ids).items(), key=lambda entry: (-entry[1], entry[0])
    ):
        canonical = canonical_by_key.setdefault(
            unicodedata.normalize("NFC", sensor_id.strip(" \t").lower()),
            (sensor_id, count),
        )
        if canonical[0] != sensor_id:
            variants.append((sensor_id, count, *canonical))
    return variants


def test_variant_matching_normalizes_case_padding_and_unicode_but_not_accents(spark):
    ids = ["TH-1"] * 3 + [
        "th-1",
        " TH-1\t",
        "TH-10",
        "étuve",
        "e\u0301tuve",
        "etuve",
        "",
        " ",
        "A b",
        "Ab",
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            id_variants(
                make_dataframe(
                    spark, [(sensor_id,) for sensor_id in ids], "sensor_id string"
                )
            ),
            compute_expected_variants(ids),
        )
    assert len(compute_expected_variants(ids)) == 4


def test_bronze_id_variants_match_reference(spark, data_dir):
    ids = [
        sensor_id
        for (sensor_id,) in run_sql(
            "SELECT sensor_id FROM bronze_readings", data_dir
        ).fetchall()
    ]
    assert_rows_equal(
        sensor_id_variants(spark, data_dir), compute_expected_variants(ids)
    )
