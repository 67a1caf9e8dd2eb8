"""Tests for batch jobs that overwrite, repair, compact, export and replay stored readings."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from telemere import LandingFolder, Table, schemas
from telemere.audits.identities import scattered_keys
from telemere.maintenance import backfill, compaction, export, inspection, merge
from telemere.plans import file_loads, stored_tables
from telemere.plans.sql_terms import RAW_READINGS_CTE
from telemere.sources.data_folder import DataFolder
from telemere.streaming.bronze import load_bronze
from telemere.streaming.ordered_replay import split_into_time_slices
from telemere.streaming.waves import StagedBatchQueue
from tests.builders import (
    timestamp_at,
    list_data_files,
    make_dataframe,
    write_landing_file,
    make_message,
    make_reading,
    session_settings,
    make_wide_payload,
)
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows

MINUTES_PER_DAY = 1440


def make_bronze_df(spark, *rows):
    return make_dataframe(spark, rows, schemas.READING_SCHEMA)


def test_overwrite_replaces_rows_and_schema(spark, table, capsys):
    table.overwrite(make_bronze_df(spark, make_reading("old", timestamp_at(0), 1.0)))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        stored_df = inspection.write_and_read_back(
            inspection.create_sample_records(spark), table
        )
    assert stored_df.columns == [
        "sensor_id",
        "temperature",
        "humidity",
        "event_time",
        "day",
    ]
    assert sorted(row.sensor_id for row in stored_df.collect()) == [
        "probe-east",
        "probe-east",
        "probe-west",
    ]
    stdout = capsys.readouterr().out
    assert (
        stdout.index("probe-west")
        < stdout.index("probe-east")
        < stdout.index(table.path)
    )


@pytest.mark.parametrize("records", [[], [("a", None, None, "soon")]])
def test_round_trip_without_valid_partition_values(spark, table, records):
    stored_df = inspection.write_and_read_back(
        make_dataframe(spark, records, schemas.WIDE_RECORD_SCHEMA), table
    )
    assert dict(stored_df.dtypes)["day"] == "date"
    assert collect_rows(stored_df) == [("a", None, None, None, None)] * len(records)


def test_preview_prints_schema_and_untruncated_values(spark, capsys):
    inspection.preview(
        make_bronze_df(spark, make_reading("x" * 280, timestamp_at(0), 1.0))
    )
    stdout = capsys.readouterr().out
    assert "event_time: timestamp_ntz" in stdout and "x" * 280 in stdout


def test_reload_days_clears_partitions_without_source_data_and_preserves_those_out_of_range(
    spark, tmp_path, table
):
    table.overwrite(
        make_bronze_df(
            spark,
            *[
                make_reading("stored", timestamp_at(day * MINUTES_PER_DAY), 1.0)
                for day in range(4)
            ],
        )
    )
    files_before = list_data_files(table)
    write_landing_file(
        tmp_path / "landing",
        "a.json",
        *[make_wide_payload("filed", day * MINUTES_PER_DAY) for day in (0, 1, 1)],
    )
    for _ in range(2):
        landing = LandingFolder(str(tmp_path / "landing"))
        backfill.reload_days(spark, landing, table, date(2026, 3, 9), date(2026, 3, 10))
        sensor_days_df = table.read(spark).select("sensor_id", F.dayofmonth("day"))
        assert_rows_equal(
            sensor_days_df, [("stored", 8), ("filed", 9), ("filed", 9), ("stored", 11)]
        )
    assert {path.parent.name for path in files_before & list_data_files(table)} == {
        "day=2026-03-08",
        "day=2026-03-11",
    }


def test_merge_is_idempotent(spark, table):
    table.overwrite(
        make_bronze_df(spark, *[make_reading("a", timestamp_at(0), math.nan, None)] * 2)
    )
    batch = [
        ("a", temperature, None, str(timestamp_at(0)))
        for temperature in (math.nan, None, None)
    ]
    merge.merge_records(table, make_dataframe(spark, batch, schemas.WIDE_RECORD_SCHEMA))
    first_merge_rows = collect_rows(table.read(spark))
    merge.merge_records(table, make_dataframe(spark, batch, schemas.WIDE_RECORD_SCHEMA))
    assert len(first_merge_rows) == 3
    assert_rows_equal(table.read(spark), first_merge_rows)


def test_merge_does_not_duplicate_reading_stored_in_another_partition(spark, table):
    table.overwrite(
        make_dataframe(
            spark,
            [("a", 20.0, 50.0, timestamp_at(0), timestamp_at(1), date(2026, 3, 7))],
            schemas.READING_SCHEMA,
        )
    )
    merge.merge_records(
        table,
        make_dataframe(
            spark, [("a", 20.0, 50.0, str(timestamp_at(0)))], schemas.WIDE_RECORD_SCHEMA
        ),
    )
    assert table.read(spark).count() == 1


def test_recover_messages_is_idempotent(spark, table):
    messages = [
        make_message(offset, make_wide_payload(event_time="08/03/2026 00:00:00"))
        for offset in range(2)
    ] + [make_message(2, make_wide_payload())]
    for _ in range(2):
        merge.recover_messages(
            table, make_dataframe(spark, messages, schemas.MESSAGE_SCHEMA)
        )
        assert_rows_equal(
            table.read(spark).select("msg_offset", "event_time"),
            [(0, timestamp_at(0)), (1, timestamp_at(0))],
        )


def test_batch_write_to_streaming_sink_is_rejected_until_compacted(
    spark, tmp_path, table, run
):
    write_landing_file(tmp_path / "landing", "a.json", make_wide_payload("streamed"))
    load_bronze(
        spark, LandingFolder(str(tmp_path / "landing")), table, run
    ).awaitTermination()
    with pytest.raises(ValueError, match="compact"):
        merge.merge_records(table, inspection.create_sample_records(spark))
    compacted = Table(str(tmp_path / "compacted"))
    compaction.compact(table.read(spark), compacted)
    merge.merge_records(compacted, inspection.create_sample_records(spark))
    assert compacted.read(spark).count() == 4


def test_compaction_preserves_rows_and_splits_only_large_partitions(
    spark, awkward_site, tmp_path, table
):
    table.overwrite(DataFolder(spark, awkward_site).bronze().repartition(12))
    target = Table(str(tmp_path / "compacted"))
    compaction.compact(table.read(spark), target, rows_per_file=100)
    assert_rows_equal(target.read(spark), table.read(spark))
    partition_stats = compaction.describe_day_partitions(target.read(spark)).collect()
    assert all(
        1 <= stats.files <= math.ceil(stats.readings / 100) for stats in partition_stats
    )
    assert max(stats.files for stats in partition_stats) > 1
    assert sum(stats.files for stats in partition_stats) == len(list_data_files(target))
    with pytest.raises(FileExistsError):
        compaction.compact(table.read(spark), target)


def test_compaction_output_is_not_published_when_validation_fails(
    spark, table, monkeypatch
):
    def read_with_swapped_measures(self, *args, original_read=Table.read):
        return original_read(self, *args).withColumns(
            {"temperature": F.col("humidity"), "humidity": F.col("temperature")}
        )

    monkeypatch.setattr(Table, "read", read_with_swapped_measures)
    with pytest.raises(compaction.CompactionError):
        compaction.compact(
            make_bronze_df(spark, make_reading("a", timestamp_at(0), None, 5.0)), table
        )
    assert not table.exists(spark)


def test_compaction_plan_reports_stats_per_day_partition(spark, data_dir):
    reference_sql = """
        SELECT event_day AS day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
               min(event_time) AS first_event, max(event_time) AS last_event, 1 AS files
        FROM bronze_readings GROUP BY event_day
    """
    assert_matches_sql(
        stored_tables.bronze_compaction(spark, data_dir), reference_sql, data_dir
    )


def test_export_is_globally_sorted_in_file_name_order(spark, awkward_site, tmp_path):
    bronze_df = DataFolder(spark, awkward_site).bronze()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = export.export_sorted(bronze_df, str(tmp_path / "sorted"))
    files = sorted(Path(tmp_path, "sorted").glob("part-*"))
    exported_rows = [
        row.values() for path in files for row in pq.read_table(path).to_pylist()
    ]
    assert len(files) > 1
    assert_rows_equal(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(exported_rows, start=1)],
    )
    assert_matches_sql(numbered_df, stored_tables.SORT_BY_EVENT_TIME_SQL, awkward_site)


def test_replay_returns_every_reading_in_ordered_slices(spark, data_dir):
    replayed_df = file_loads.ordered_replay(spark, data_dir)
    reference_sql = f"WITH {RAW_READINGS_CTE} SELECT sensor_id, temperature, humidity, event_time FROM raw_kept"
    assert_matches_sql(replayed_df.drop("slice_no"), reference_sql, data_dir)
    times_by_slice = defaultdict(list)
    for row in replayed_df.collect():
        times_by_slice[row.slice_no].append(row.event_time)
    assert (
        sorted(times_by_slice) == list(range(len(times_by_slice)))
        and 4 <= len(times_by_slice) <= 8
    )
    assert all(
        max(times_by_slice[earlier]) < min(times_by_slice[later])
        for earlier, later in pairwise(sorted(times_by_slice))
    )
    total_rows = sum(map(len, times_by_slice.values()))
    assert all(
        len(times) <= total_rows / 4 + max(Counter(times).values())
        for times in times_by_slice.values()
    )


def test_staged_files_are_sorted_and_equal_timestamps_share_a_slice(spark, tmp_path):
    minutes = [*range(60, 0, -1), *[30] * 100]
    readings_df = make_bronze_df(
        spark, *[make_reading("a", timestamp_at(m), 1.0) for m in minutes]
    )
    StagedBatchQueue(spark, str(tmp_path)).stage(
        split_into_time_slices(readings_df, 8), "text"
    )
    batch_dirs = sorted(tmp_path.rglob("wave=*"))
    slices = [
        [
            json.loads(line)["event_time"]
            for path in sorted(Path(batch_dir).glob("part-*"))
            for line in path.open()
        ]
        for batch_dir in batch_dirs
    ]
    assert [time for times in slices for time in times] == [
        str(timestamp_at(m)) for m in sorted(minutes)
    ]
    assert sum(str(timestamp_at(30)) in times for times in slices) == 1


def test_schema_report_matches_stored_schema(spark, tmp_path, capsys):
    evolved_df = (
        make_bronze_df(spark, make_reading("a", timestamp_at(0), None))
        .drop("humidity")
        .withColumn("battery", F.lit(87))
    )
    evolved_df.withColumnRenamed("day", "event_day").write.parquet(
        str(tmp_path / "bronze_readings.parquet")
    )
    report_df = stored_tables.schema_report(spark, str(tmp_path))
    assert [row.column_name for row in report_df.collect()] == evolved_df.columns
    assert_matches_sql(report_df, stored_tables.SCHEMA_REPORT_SQL, tmp_path)
    stored_tables.bronze_batch_preview(spark, str(tmp_path))
    stdout = capsys.readouterr().out
    assert "battery: integer" in stdout and "humidity" not in stdout
