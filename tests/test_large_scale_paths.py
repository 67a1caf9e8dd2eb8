"""Tests that force large-scale code paths (salted joins and multi-batch backlogs) to run on small data."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from telemere import settings
from telemere.plans.catalog import PLANS, get_reference_sql
from tests.builders import TABLE_SCHEMAS, append_segment, session_settings
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows

LARGE_SCALE_CONF = {
    settings.BROADCAST_BYTES.name: "-1",
    settings.ROWS_PER_TASK.name: "20",
    settings.BATCH_BYTES_PER_CORE.name: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def scattered_site(awkward_site, tmp_path_factory) -> str:
    """Copy the edge-case dataset, splitting each table's rows round-robin across two files."""
    output_dir: Path = tmp_path_factory.mktemp("scattered")
    for table_name in TABLE_SCHEMAS:
        arrow_table = pq.read_table(f"{awkward_site}/{table_name}.parquet")
        for file_index in range(2):
            append_segment(
                output_dir / f"{table_name}.parquet", arrow_table[file_index::2]
            )
    return str(output_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "ingest_latency",
        "rate_limited_batches",
        "redelivered_files",
        "stream_co2_with_temperature",
        "stream_heat_alerts",
        "stream_late_readings",
        "temperature_spikes",
    ],
)
def test_large_scale_path_matches_reference_sql(
    spark, awkward_site, scattered_site, as_if_large, name
):
    assert_matches_sql(
        PLANS[name](spark, scattered_site), get_reference_sql(PLANS[name]), awkward_site
    )


@pytest.mark.parametrize(
    "name", ["humidity_imputation", "reading_anomaly_scores", "sensor_id_variants"]
)
def test_large_scale_path_matches_default_path(
    spark, awkward_site, scattered_site, name
):
    baseline_rows = collect_rows(PLANS[name](spark, awkward_site))
    with session_settings(spark, LARGE_SCALE_CONF):
        assert_rows_equal(PLANS[name](spark, scattered_site), baseline_rows)
