"""Tests that stateful streams produce the same table regardless of batch boundaries, restarts and reruns."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from telemere import ArchivedLog, Run, Table, schemas
from telemere.functions.measures import EXPECTED_UNITS
from telemere.plans import live_tables
from telemere.settings import REVISIONS_PER_COMPACTION
from telemere.streaming import (
    batches,
    co2_events,
    consolidation,
    gold,
    heat_alerts,
    lateness,
    sessions,
    status,
)
from tests.builders import (
    append_segment,
    timestamp_at,
    list_data_files,
    delete_last_commit,
    make_message,
    session_settings,
    make_wide_payload,
    write_dataset,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

NUM_BATCHES = 3


def make_table_reader(schema):
    return lambda spark, table: table.read(spark, schema)


def make_merged_reader(spec, schema):
    return lambda spark, table: spec.read(spark, table).select(*schema.names)


read_hourly = make_merged_reader(gold.HOURLY_GOLD_SPEC, gold.HOURLY_METRICS_SCHEMA)
read_windows = make_merged_reader(gold.CO2_GOLD_SPEC, gold.CO2_METRICS_SCHEMA)
read_events = make_merged_reader(
    co2_events.CO2_EVENTS_SPEC, co2_events.CO2_EVENT_SCHEMA
)

LOG_JOBS = {
    "hourly": (
        gold.keep_hourly_figures,
        read_hourly,
        live_tables.STREAM_HOURLY_GOLD_SQL,
    ),
    "sessions": (
        sessions.keep_sessions,
        make_table_reader(sessions.SESSION_SCHEMA),
        live_tables.STREAM_SENSOR_SESSIONS_SQL,
    ),
    "alerts": (
        heat_alerts.keep_heat_alerts,
        make_table_reader(heat_alerts.HEAT_ALERT_SCHEMA),
        live_tables.STREAM_HEAT_ALERTS_SQL,
    ),
    "late": (
        lateness.keep_late_readings,
        make_table_reader(lateness.LATE_READING_SCHEMA),
        live_tables.STREAM_LATE_READINGS_SQL,
    ),
}
DEVICE_JOBS = {
    "windows": (
        gold.keep_co2_windows,
        read_windows,
        live_tables.STREAM_BUILDING_SLIDING_SQL,
    ),
    "events": (
        co2_events.keep_co2_events,
        read_events,
        live_tables.STREAM_CO2_WITH_TEMPERATURE_SQL,
    ),
}


def split_log_segments(data_dir: str) -> list[pa.Table]:
    """Split the log into segments that preserve offset order within each partition."""
    log = pq.read_table(f"{data_dir}/sensor_log.parquet")
    pct_rank = (
        log.to_pandas()
        .groupby(["topic", "msg_partition"])["msg_offset"]
        .rank(pct=True)
        .to_numpy()
    )
    return [
        log.filter((pct_rank > i / NUM_BATCHES) & (pct_rank <= (i + 1) / NUM_BATCHES))
        for i in range(NUM_BATCHES)
    ]


def split_interleaved_segments(data_dir: str, table_name: str) -> list[pa.Table]:
    """Split rows round-robin so each segment spans the full time range and all but the first arrive as late data."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [arrow_table[i::NUM_BATCHES] for i in range(NUM_BATCHES)]


def feed(segments: list[pa.Table], source_dir: Path, run, start_query) -> None:
    """Run the job on all but the last segment, simulate a crash, then restart with the last segment appended.

    The crash is the worst case: the tables have been modified, but neither the write completion markers nor
    Spark's commit log record it.
    """
    for segment in segments[:-1]:
        append_segment(source_dir, segment)
    with pytest.MonkeyPatch.context() as patch:
        original_move_to = batches._BatchWrite.move_to
        patch.setattr(
            batches._BatchWrite,
            "move_to",
            lambda write, stage: stage == "done" or original_move_to(write, stage),
        )
        start_query().awaitTermination()
    delete_last_commit(run.checkpoint)
    append_segment(source_dir, segments[-1])
    start_query().awaitTermination()
    assert len(list(Path(run.checkpoint, "commits").glob("[0-9]*"))) == len(segments)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "arrivals"


@pytest.fixture
def log(folder) -> ArchivedLog:
    return ArchivedLog(str(folder), files_per_batch=1)


@pytest.mark.parametrize("name", LOG_JOBS)
def test_log_job_matches_reference_after_crash_recovery(
    spark, data_dir, folder, log, table, run, name
):
    job, read_output, reference_sql = LOG_JOBS[name]
    feed(split_log_segments(data_dir), folder, run, lambda: job(spark, log, table, run))
    assert_matches_sql(read_output(spark, table), reference_sql, data_dir)


@pytest.mark.parametrize("name", ["sessions", "alerts"])
def test_late_readings_produce_same_result_as_on_time_readings(
    spark, data_dir, folder, log, table, run, name
):
    job, read_output, reference_sql = LOG_JOBS[name]
    feed(
        split_interleaved_segments(data_dir, "sensor_log"),
        folder,
        run,
        lambda: job(spark, log, table, run),
    )
    assert_matches_sql(read_output(spark, table), reference_sql, data_dir)


@pytest.mark.parametrize("name", DEVICE_JOBS)
def test_device_job_matches_reference_after_crash_recovery(
    spark, data_dir, folder, table, run, name
):
    job, read_output, reference_sql = DEVICE_JOBS[name]

    def start_query():
        return job(
            Table(str(folder)).stream(
                spark, schemas.DEVICE_READING_SCHEMA, files_per_batch=1
            ),
            table,
            run,
        )

    feed(
        split_interleaved_segments(data_dir, "device_readings"),
        folder,
        run,
        start_query,
    )
    assert_matches_sql(read_output(spark, table), reference_sql, data_dir)


def test_sensor_status_matches_reference_after_crash_recovery(
    spark, awkward_site, folder, log, table, run
):
    segments = split_interleaved_segments(awkward_site, "sensor_log")
    feed(
        segments,
        folder,
        run,
        lambda: status.start_sensor_status_stream(spark, log, table, run),
    )
    assert_matches_sql(
        status.read_sensor_status(spark, table),
        live_tables.STREAM_SENSOR_STATUS_SQL,
        awkward_site,
    )


def append_readings(source_dir: Path, *readings: tuple[float, float]) -> None:
    append_segment(
        source_dir,
        [
            make_message(offset, make_wide_payload("s1", *reading))
            for offset, reading in enumerate(readings)
        ],
    )


def test_late_reading_merges_two_sessions_and_clears_a_day_partition(
    spark, folder, log, table, run
):
    append_readings(folder, (-30, 20), (150, 20), (241, 20))
    append_readings(folder, (60, 20))
    sessions.keep_sessions(spark, log, table, run).awaitTermination()
    assert_rows_equal(
        table.read(spark, sessions.SESSION_SCHEMA),
        [
            ("s1", timestamp_at(-30), timestamp_at(150), 3),
            ("s1", timestamp_at(241), timestamp_at(241), 1),
        ],
    )


def test_late_readings_split_and_merge_alerts(spark, folder, log, table, run):
    def ingest_and_read_alerts(*readings):
        append_readings(folder, *readings)
        heat_alerts.keep_heat_alerts(spark, log, table, run).awaitTermination()
        return table.read(spark, heat_alerts.HEAT_ALERT_SCHEMA)

    assert_rows_equal(
        ingest_and_read_alerts((0, 29), (10, 30), (2000, 28), (5000, 35)),
        [("s1", timestamp_at(10), None, 3, 35.0)],
    )
    assert_rows_equal(
        ingest_and_read_alerts((3000, 27.9)),
        [
            ("s1", timestamp_at(10), timestamp_at(3000), 2, 30.0),
            ("s1", timestamp_at(5000), None, 1, 35.0),
        ],
    )
    assert_rows_equal(
        ingest_and_read_alerts((3000, 28.5)), [("s1", timestamp_at(10), None, 4, 35.0)]
    )


def test_alerts_use_state_store_without_pandas_udf(
    spark, folder, log, table, run, capsys
):
    append_readings(folder, (0, 35), (1, 20))
    query = heat_alerts.keep_heat_alerts(spark, log, table, run)
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan
    assert plan.count("Exchange") == 1 and "ObjectHashAggregate" not in plan
    assert spark.conf.get("spark.sql.execution.useObjectHashAggregateExec") == "true"


@pytest.mark.parametrize("open_at, close_below", [(30, 28), (29, 29), (0, -40)])
def test_alerts_deduplicate_by_max_temperature_and_skip_invalid_rows(
    spark, tmp_path, folder, log, table, run, open_at, close_below
):
    # Synthetic messages: most timestamps repeat with different temperatures, and some lack an ID, a measure or a payload.
    choice = random.Random(1).choice
    temperatures = [
        None,
        -41,
        -40,
        -40,
        -40,
        -1,
        20,
        27.9,
        28,
        29,
        29.9,
        30,
        31.5,
        80,
        81,
    ]
    values = [
        make_wide_payload(
            choice(["a", "A", "", None]),
            choice(range(-1440, 2880, 60)),
            choice(temperatures),
        )
        for _ in range(600)
    ]
    messages = [
        make_message(offset, value)
        for offset, value in enumerate([None, "", "{", *values])
    ]
    for batch_index in range(NUM_BATCHES):
        append_segment(folder, messages[batch_index::NUM_BATCHES] + messages[:20])
    thresholds = heat_alerts.HeatThresholds(open_at, close_below)
    heat_alerts.keep_heat_alerts(spark, log, table, run, thresholds).awaitTermination()
    reference_sql = live_tables.STREAM_HEAT_ALERTS_SQL.replace(
        " 30)", f" {open_at})"
    ).replace(" 28", f" {close_below}")
    assert_matches_sql(
        table.read(spark, heat_alerts.HEAT_ALERT_SCHEMA),
        reference_sql,
        write_dataset(tmp_path, sensor_log=messages),
    )


def test_late_temperature_joins_co2_event_across_midnight(spark, folder, table, run):
    def make_device_reading(minutes: float, measure: str, value: float) -> tuple:
        return (
            f"{timestamp_at(minutes).isoformat()}Z",
            "d",
            "main",
            0,
            measure,
            value,
            EXPECTED_UNITS[measure],
        )

    initial_readings = [
        make_device_reading(minutes, "co2", 1200.0) for minutes in (-600, -6, -5)
    ] + [make_device_reading(-20, "temperature", 20.0)]
    append_segment(
        folder,
        initial_readings + [make_device_reading(-21, "temperature", 10.0)],
        schemas.DEVICE_READING_SCHEMA,
    )
    append_segment(
        folder,
        [make_device_reading(10, "temperature", 30.0)],
        schemas.DEVICE_READING_SCHEMA,
    )
    device_stream = Table(str(folder)).stream(
        spark, schemas.DEVICE_READING_SCHEMA, files_per_batch=1
    )
    co2_events.keep_co2_events(device_stream, table, run).awaitTermination()
    events_df = read_events(spark, table).select(
        "event_time", "matches", "avg_temperature"
    )
    assert_rows_equal(
        events_df,
        [
            (timestamp_at(-600), 0, None),
            (timestamp_at(-6), 2, 15.0),
            (timestamp_at(-5), 2, 25.0),
        ],
    )


@pytest.mark.parametrize(
    "job", [gold.keep_hourly_figures, consolidation.upsert_current_readings]
)
def test_late_row_appends_one_row_without_rewriting_files(
    spark, folder, log, table, run, job
):
    append_readings(folder, (0, 20), (60, 20), (1440, 20))
    job(spark, log, table, run).awaitTermination()
    files_before = list_data_files(table)
    append_readings(folder, (0, 30))
    job(spark, log, table, run).awaitTermination()
    (new_file,) = list_data_files(table) ^ files_before
    assert pq.read_metadata(new_file).num_rows == 1


def test_new_checkpoint_builds_on_existing_revisions(spark, tmp_path, table):
    for name, temperature in (("first", 20), ("second", 30)):
        append_readings(tmp_path / name, (0, temperature))
        log = ArchivedLog(str(tmp_path / name))
        run = Run(str(tmp_path / f"{name}-checkpoint"))
        gold.keep_hourly_figures(spark, log, table, run).awaitTermination()
    assert_rows_equal(
        read_hourly(spark, table), [("s1", timestamp_at(0), 2, 25.0, 30.0, 50.0)]
    )


@pytest.fixture
def eager_compaction(spark):
    with session_settings(spark, {REVISIONS_PER_COMPACTION.name: "1"}):
        yield


@pytest.mark.parametrize("name", ["hourly", "alerts"])
def test_compaction_preserves_rows(
    spark, awkward_site, folder, log, table, run, eager_compaction, name
):
    job, read_output, reference_sql = LOG_JOBS[name]
    feed(
        split_interleaved_segments(awkward_site, "sensor_log"),
        folder,
        run,
        lambda: job(spark, log, table, run),
    )
    assert_matches_sql(read_output(spark, table), reference_sql, awkward_site)
    partition_dirs = [
        revision_dir.parent for revision_dir in folder.parent.rglob("day=*/revision=*")
    ]
    assert len(partition_dirs) == len(set(partition_dirs)) > 0


def test_crash_during_partition_compaction_loses_no_data(
    spark, folder, log, table, run, eager_compaction, monkeypatch
):
    def delete_files_then_fail(*_):
        for path in list_data_files(table):
            path.unlink()
        raise OSError(
            "made-up failure after the old files are gone and before the new ones are in place"
        )

    append_readings(folder, (0, 20))
    gold.keep_hourly_figures(spark, log, table, run).awaitTermination()
    append_readings(folder, (1, 30))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(batches.revisions, "replace_day", delete_files_then_fail)
        gold.keep_hourly_figures(spark, log, table, run).awaitTermination()
    gold.keep_hourly_figures(spark, log, table, run).awaitTermination()
    assert_rows_equal(
        read_hourly(spark, table), [("s1", timestamp_at(0), 2, 25.0, 30.0, 50.0)]
    )


@pytest.mark.parametrize("name", ["sessions", "alerts"])
def test_batch_prunes_unaffected_day_partitions(spark, folder, log, table, run, name):
    job, read_output, _ = LOG_JOBS[name]
    append_readings(folder, (0, 35), (1, 20), (3000, 35))
    job(spark, log, table, run).awaitTermination()
    original_files = {
        path: path.read_bytes()
        for path in folder.parent.rglob("day=2026-03-08/**/part-*")
    }
    for path in original_files:
        path.write_bytes(b"made-up damage that fails any reader")
    append_readings(folder, (3010, 20))
    job(spark, log, table, run).awaitTermination()
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files
    assert [row[1:3] for row in sorted(read_output(spark, table).collect())] == [
        (timestamp_at(0), timestamp_at(1)),
        (timestamp_at(3000), timestamp_at(3010)),
    ]


@pytest.mark.parametrize("name", LOG_JOBS)
def test_empty_and_replayed_batches_leave_output_unchanged(
    spark, folder, log, table, run, name
):
    job, read_output, _ = LOG_JOBS[name]
    append_segment(folder, [make_message(0, None)])
    append_segment(
        folder,
        [
            make_message(1, make_wide_payload("s1", 30, 35.0)),
            make_message(2, make_wide_payload("s1", 0, 35.0)),
        ],
    )
    job(spark, log, table, run).awaitTermination()
    first_run_rows = read_output(spark, table).collect()
    delete_last_commit(run.checkpoint)
    append_segment(folder, [make_message(3, None)])
    job(spark, log, table, run).awaitTermination()
    assert len(first_run_rows) == 1
    assert read_output(spark, table).collect() == first_run_rows
