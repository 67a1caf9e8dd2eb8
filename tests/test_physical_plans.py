"""Test the physical plan properties that determine whether a job scales to large and skewed data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from telemere import StartOffsets
from telemere.functions.times import overlaps_days
from telemere.maintenance.inspection import get_earliest_readings
from telemere.plans.catalog import PLANS
from telemere.sources.data_folder import DataFolder


@pytest.fixture
def explained(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, awkward_site) -> DataFolder:
    return DataFolder(spark, awkward_site)


def test_topic_and_start_offset_filters_are_pushed_down(spark, data, explained):
    plan = explained(
        StartOffsets({0: 900}, others=500).apply(data.log().read(spark)), "formatted"
    )
    assert (
        "EqualTo(topic,iot_sensor)" in plan
        and "GreaterThanOrEqual(msg_offset,500)" in plan
    )


def test_event_date_filters_are_pushed_down(data, explained):
    event_time = F.col("event_time")
    plan = explained(
        data.bronze().filter(
            overlaps_days(event_time, event_time, ["1970-01-01", "2026-03-08"])
        ),
        "formatted",
    )
    assert (
        "LessThan(event_time,1970-01-02T00:00)" in plan
        and "GreaterThanOrEqual(event_time,2026-03-08T00:00)" in plan
    )


def test_preview_avoids_global_sort(data, explained):
    plan = explained(get_earliest_readings(data.bronze()))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["daily_profile", "bronze_quality_report", "approx_measure_quantiles"]
)
def test_summaries_shuffle_once(spark, awkward_site, explained, name):
    assert explained(PLANS[name](spark, awkward_site)).count("Exchange") == 1


@pytest.mark.parametrize("name", ["hottest_sensors_per_day", "sample_per_sensor"])
def test_rankings_apply_group_limit_before_shuffle(
    spark, awkward_site, explained, name
):
    assert re.search(
        r"WindowGroupLimit .* Partial", explained(PLANS[name](spark, awkward_site))
    )


@pytest.mark.parametrize(
    "name",
    [
        "device_location_history",
        "ingest_latency",
        "reporting_gaps",
        "resample_quarter_hour",
        "route_reconciliation",
        "stuck_sensors",
        "temperature_spikes",
        "temperature_with_last_humidity",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, awkward_site, explained, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        explained(PLANS[name](spark, awkward_site)),
    )
