"""Tests for bronze table repair and archival, including crash recovery. All readings and failures are synthetic."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from telemere import Table
from telemere.maintenance.ageing import archive_old_readings, read_hourly_history
from telemere.maintenance.journal import Journal
from telemere.maintenance.repair import repair_bronze
from telemere.schemas import READING_SCHEMA
from telemere.tables import build_day_filter
from tests.builders import timestamp_at, list_data_files, make_dataframe, make_reading
from tests.comparing import assert_rows_equal

MINUTES_PER_DAY = 1440


class SimulatedCrash(RuntimeError):
    pass


@dataclass(frozen=True)
class FailingTable(Table):
    """Table that raises `SimulatedCrash` after overwriting the first `days_done` day partitions."""

    days_done: int = 0

    def replace_days(self, df, days) -> None:
        completed_days = sorted(days)[: self.days_done]
        super().replace_days(
            df.filter(build_day_filter(completed_days)), completed_days
        )
        raise SimulatedCrash


@pytest.fixture
def other(tmp_path) -> Table:
    return Table(str(tmp_path / "other"))


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(spark, str(tmp_path / "journal"))


def run_until_crash(job: Callable[[Table], None], table: Table, days_done: int) -> None:
    with pytest.raises(SimulatedCrash):
        job(FailingTable(table.path, days_done=days_done))


def make_delayed_reading(
    sensor_id: str,
    minutes: float,
    delay_minutes: float,
    temperature: float | None = 20.0,
) -> tuple:
    return (
        sensor_id,
        temperature,
        None,
        timestamp_at(minutes),
        timestamp_at(minutes + delay_minutes),
        timestamp_at(minutes).date(),
    )


def test_repair_applies_fixes_in_order_and_rewrites_only_affected_partitions(
    spark, table, other, journal
):
    boundary_rows = [
        make_delayed_reading("a", 0, -10),
        make_delayed_reading("a", 1, 7 * MINUTES_PER_DAY),
        make_delayed_reading("", 2, 1, 999.9),
        make_delayed_reading("", 2, 1, 21.0),
    ]
    original_rows = [
        make_delayed_reading("a", MINUTES_PER_DAY, 1, math.nan),
        make_delayed_reading("a", 2 * MINUTES_PER_DAY, 1, None),
        make_delayed_reading("a", 2 * MINUTES_PER_DAY, 1, -0.0),
    ]
    duplicate_rows = [
        make_delayed_reading(" A", MINUTES_PER_DAY, 5, math.nan),
        make_delayed_reading("a", 2 * MINUTES_PER_DAY, 9, None),
    ]
    invalid_timestamp_rows = [
        make_delayed_reading("a", 3 * MINUTES_PER_DAY, -11),
        make_delayed_reading("a", 3 * MINUTES_PER_DAY, -11),
        make_delayed_reading("a", MINUTES_PER_DAY, 7 * MINUTES_PER_DAY + 1, math.nan),
    ]
    table.overwrite(
        make_dataframe(
            spark,
            boundary_rows + original_rows + duplicate_rows + invalid_timestamp_rows,
            READING_SCHEMA,
        )
    )
    unaffected_files = {
        path for path in list_data_files(table) if path.parent.name == "day=2026-03-08"
    }

    repair_bronze(spark, table, other, journal)
    assert_rows_equal(table.read(spark, READING_SCHEMA), boundary_rows + original_rows)
    assert_rows_equal(other.read(spark, READING_SCHEMA), invalid_timestamp_rows)
    assert (
        table.read(spark).filter(F.col("temperature").cast("string") == "-0.0").count()
        == 1
    )
    assert unaffected_files and unaffected_files <= list_data_files(table)

    files_before_rerun = list_data_files(table) | list_data_files(other)
    repair_bronze(spark, table, other, journal)
    assert list_data_files(table) | list_data_files(other) == files_before_rerun


@pytest.mark.parametrize("days_done", [0, 1, 2])
def test_resumed_repair_preserves_canonical_sensor_ids_and_appended_rows(
    spark, table, other, journal, days_done
):
    invalid_timestamp_rows = [
        make_delayed_reading("A", minutes, -60) for minutes in (0, 0, 1, 2)
    ]
    table.overwrite(
        make_dataframe(
            spark,
            [
                *invalid_timestamp_rows[:3],
                make_delayed_reading("a", MINUTES_PER_DAY, 1),
                make_delayed_reading("a", MINUTES_PER_DAY, 2),
            ],
            READING_SCHEMA,
        )
    )
    run_until_crash(
        lambda failing_table: repair_bronze(spark, failing_table, other, journal),
        table,
        days_done,
    )
    table.append(
        make_dataframe(
            spark,
            [invalid_timestamp_rows[3], make_delayed_reading("b", MINUTES_PER_DAY, 1)],
            READING_SCHEMA,
        )
    )

    repair_bronze(spark, table, other, journal)
    assert_rows_equal(
        table.read(spark, READING_SCHEMA),
        [
            make_delayed_reading("A", MINUTES_PER_DAY, 1),
            make_delayed_reading("b", MINUTES_PER_DAY, 1),
        ],
    )
    assert_rows_equal(other.read(spark, READING_SCHEMA), invalid_timestamp_rows)


def test_repair_rejects_table_with_extra_columns(spark, table, other, journal):
    table.overwrite(
        make_dataframe(
            spark,
            [
                make_delayed_reading("a", 0, 1),
                make_delayed_reading("a", 2 * MINUTES_PER_DAY, 1),
            ],
            READING_SCHEMA,
        )
    )
    table.append(
        make_dataframe(
            spark, [make_delayed_reading("a", MINUTES_PER_DAY, 1)] * 2, READING_SCHEMA
        ).withColumn("layout", F.lit("wide"))
    )
    with pytest.raises(ValueError, match="layout"):
        repair_bronze(spark, table, other, journal)


@pytest.mark.parametrize("days_done", [0, 1, 2])
def test_archival_counts_each_reading_once_across_crashes_and_late_data(
    spark, table, other, journal, days_done
):
    def run_archival(bronze: Table) -> None:
        archive_old_readings(
            spark, bronze, other, timestamp_at(0).date() + timedelta(days=2), journal
        )

    initial_readings = [
        (125, 10.0),
        (130, 20.0),
        (135, math.nan),
        (MINUTES_PER_DAY, None),
        (2 * MINUTES_PER_DAY, 5.0),
    ]
    table.overwrite(
        make_dataframe(
            spark,
            [
                make_reading("a", timestamp_at(minutes), temperature)
                for minutes, temperature in initial_readings
            ],
            READING_SCHEMA,
        )
    )
    retained_files = {
        path for path in list_data_files(table) if path.parent.name == "day=2026-03-10"
    }
    run_until_crash(run_archival, table, days_done)
    for late_temperature in (30.0, 60.0):
        table.append(
            make_dataframe(
                spark,
                [make_reading("a", timestamp_at(140), late_temperature)],
                READING_SCHEMA,
            )
        )
        run_archival(table)
    run_archival(table)

    expected = [
        ("a", timestamp_at(120), "archive", 5, 10.0, 30.0, 60.0),
        ("a", timestamp_at(MINUTES_PER_DAY), "archive", 1, None, None, None),
        ("a", timestamp_at(2 * MINUTES_PER_DAY), "bronze", 1, 5.0, 5.0, 5.0),
    ]
    assert_rows_equal(
        read_hourly_history(spark, table, other),
        [(*row, 50.0, 50.0, 50.0) for row in expected],
    )
    assert_rows_equal(
        table.read(spark, READING_SCHEMA),
        [make_reading("a", timestamp_at(2 * MINUTES_PER_DAY), 5.0)],
    )
    assert retained_files and retained_files <= list_data_files(table)
