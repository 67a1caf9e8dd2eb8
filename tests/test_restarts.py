"""Test stream restarts with added columns, with expired offsets or during a backlog. All messages are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from telemere import Table
from telemere.operators.cleaning import extract_health_readings
from telemere.plans.stored_tables import TABLE_BATCH_SCAN_SQL, bronze_catch_up
from telemere.schemas import (
    HEALTH_SCHEMA,
    MESSAGE_SCHEMA,
    OFFSET_COMMIT_SCHEMA,
    READING_SCHEMA,
)
from telemere.sources.log import ArchivedLog
from telemere.streaming.bronze import follow_bronze_traced
from telemere.streaming.retention import restart_consumers, build_restart_report
from tests.builders import (
    append_segment,
    timestamp_at,
    make_dataframe,
    delete_last_commit,
    make_message,
    make_reading,
    make_wide_payload,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

# Maps each raw JSON value to its expected parsed `battery` and `firmware` values.
HEALTH_VALUES = {
    "87": (87.0, "87"),
    "1.50": (1.5, "1.50"),
    "1e999": (math.inf, "1e999"),
    '"87%"': (87.0, "87%"),
    '"87"': (None, "87"),
    '"8.5%"': (None, "8.5%"),
    '"87%\\n"': (None, "87%\n"),
    '"NaN"': (None, "NaN"),
    '{"level": [3]}': (None, '{"level": [3]}'),
    "true": (None, "true"),
    "null": (None, None),
}


def test_health_fields_of_any_type_do_not_affect_other_columns(spark):
    payloads = [
        f'{{"battery": {value}, "fw": {value}, "Battery": 1, {make_wide_payload()[1:]}'
        for value in HEALTH_VALUES
    ]
    messages_df = make_dataframe(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )
    decoded_df = extract_health_readings(messages_df, ["msg_offset"]).select(
        "msg_offset", "sensor_id", "temperature", *HEALTH_SCHEMA.names
    )
    assert_rows_equal(
        decoded_df,
        [
            (offset, "s1", 20.0, *health)
            for offset, health in enumerate(HEALTH_VALUES.values())
        ],
    )


def test_consumers_restart_at_the_nearest_retained_offset(spark, tmp_path, table, run):
    message_minutes = {
        (0, 1): 0,
        (0, 3): 0,
        (0, 5): 60,
        (0, 6): 0,
        (0, 9): 61,
        (1, 4): 0,
    }
    append_segment(
        tmp_path / "log",
        [
            make_message(offset, "{", partition, timestamp_at(minutes))
            for (partition, offset), minutes in message_minutes.items()
        ],
    )
    committed_offsets = {"behind": 2, "inside": 7, "ahead": 11}
    rows = [
        (consumer, "iot_sensor", 0, 0, offset, timestamp_at(0), timestamp_at(0))
        for consumer, offset in committed_offsets.items()
    ]
    commits_df = make_dataframe(
        spark,
        [*rows, ("elsewhere", "other", 0, 0, 0, timestamp_at(0), timestamp_at(0))],
        OFFSET_COMMIT_SCHEMA,
    )

    log = ArchivedLog(str(tmp_path / "log"))
    restart_consumers(
        spark, log, commits_df, timestamp_at(60), table, run
    ).awaitTermination()
    delete_last_commit(run.checkpoint)
    restart_consumers(
        spark, log, commits_df, timestamp_at(60), table, run
    ).awaitTermination()
    expected = [
        ("behind", 0, 5, 2, "expired", 5, 1, 3),
        ("inside", 0, 5, 7, "kept", 7, 0, 1),
        ("ahead", 0, 5, 11, "past_end", 10, 0, 0),
        *[(consumer, 1, 5, None, "none", 5, 1, 0) for consumer in committed_offsets],
    ]
    assert_rows_equal(build_restart_report(spark, table, run), expected)


def test_catch_up_loads_full_backlog_with_a_quarter_of_the_files_per_batch(
    spark, data_dir
):
    result_df = bronze_catch_up(spark, data_dir)
    assert_matches_sql(
        result_df.select(*READING_SCHEMA.names), TABLE_BATCH_SCAN_SQL, data_dir
    )
    files = result_df.select("source_file", "day", "batch_no").distinct().collect()
    batch_sizes = Counter(file.batch_no for file in files)
    assert len({file.source_file for file in files}) == len(files)
    assert sorted(batch_sizes) == list(range(len(batch_sizes))) and max(
        batch_sizes.values()
    ) == math.ceil(len(files) / 4)


def test_partially_written_backlog_batch_is_completed_on_restart(
    spark, tmp_path, table, run
):
    class FailingTable(Table):
        def append(self, rows) -> None:
            super().append(rows.limit(1))
            raise OSError("made-up failure")

    bronze = Table(str(tmp_path / "bronze"))
    readings = [make_reading("a", timestamp_at(0), math.nan)] * 3
    bronze.append(make_dataframe(spark, readings, READING_SCHEMA).coalesce(1))
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        follow_bronze_traced(
            spark, bronze, FailingTable(table.path), run, 1
        ).awaitTermination()
    follow_bronze_traced(spark, bronze, table, run, 1).awaitTermination()
    assert_rows_equal(table.read(spark, READING_SCHEMA), readings)
