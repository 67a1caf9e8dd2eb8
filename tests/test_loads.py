"""Tests for file and log ingestion: restarts, rate limits, start positions and continuous runs."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from telemere import ArchivedLog, LandingFolder, Run, Table, schemas
from telemere.maintenance.backfill import rebuild_bronze
from telemere.sources.landing import source_file_name
from telemere.streaming.bronze import follow_bronze, load_bronze
from telemere.streaming.console import stream_log_to_console
from telemere.streaming.gold import DAILY_METRICS_SCHEMA, DAILY_GOLD_SPEC
from telemere.streaming.medallion import MedallionLayers, run_medallion_pipeline
from telemere.streaming.runner import await_all, for_each_batch
from tests.builders import (
    append_segment,
    timestamp_at,
    make_dataframe,
    write_landing_file,
    delete_last_commit,
    make_message,
    make_reading,
    make_wide_payload,
)
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture
def folder(tmp_path) -> Path:
    path = tmp_path / "arrivals"
    path.mkdir()
    return path


def read_sensor_ids(spark, table: Table) -> list[str]:
    return sorted(
        row.sensor_id for row in table.read(spark, schemas.READING_SCHEMA).collect()
    )


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_each_file_is_loaded_exactly_once_across_restarts(
    spark, folder, tmp_path, run, table_format
):
    landing = LandingFolder(str(folder))
    bronze = Table(str(tmp_path / "bronze"), table_format)
    write_landing_file(folder, "first.json", make_wide_payload("a"))
    load_bronze(spark, landing, bronze, run).awaitTermination()
    first_run_rows = collect_rows(bronze.read(spark))
    write_landing_file(
        folder, "again.json", make_wide_payload("a"), make_wide_payload("b")
    )
    for _ in range(2):
        load_bronze(spark, landing, bronze, run).awaitTermination()
    assert bronze.read(spark).schema == schemas.READING_SCHEMA
    assert read_sensor_ids(spark, bronze) == ["a", "a", "b"]
    assert first_run_rows[0][3] == timestamp_at(0)
    assert set(first_run_rows) < set(collect_rows(bronze.read(spark)))


def test_batches_load_oldest_files_first_with_one_ingest_time_each(
    spark, folder, table, run
):
    file_names = [f"file {number}+.json" for number in range(23)]
    for age, file_name in enumerate(file_names):
        os.utime(
            write_landing_file(
                folder, file_name, *([make_wide_payload(file_name)] * 2 if age else [])
            ),
            (5000 - age,) * 2,
        )
    landing = LandingFolder(str(folder), files_per_batch=2)
    load_bronze(
        spark, landing, table, run, {"file_name": source_file_name()}
    ).awaitTermination()
    batches = (
        table.read(spark)
        .groupBy("ingest_time")
        .agg(F.sort_array(F.collect_list("file_name")))
        .collect()
    )
    assert [files for _, files in sorted(batches)] == [
        sorted(file_names[age - 1 : age + 1] * 2) for age in range(22, 0, -2)
    ]


def test_file_with_old_modification_time_is_loaded(spark, folder, table, run):
    query = load_bronze(
        spark, LandingFolder(str(folder)), table, Run(run.checkpoint, follow=True)
    )
    try:
        for name, mtime in (("recent", 1_800_000_000), ("ancient", 1_000)):
            temp_file = write_landing_file(folder, ".writing", make_wide_payload(name))
            os.utime(temp_file, (mtime, mtime))
            temp_file.rename(folder / f"{name}.json")
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert read_sensor_ids(spark, table) == ["ancient", "recent"]


def test_stream_resumes_after_backfill(spark, folder, table, run):
    landing = LandingFolder(str(folder))
    write_landing_file(folder, "first.json", make_wide_payload("a"))
    load_bronze(spark, landing, table, run).awaitTermination()
    rebuild_bronze(spark, landing, table)
    write_landing_file(folder, "second.json", make_wide_payload("b"))
    load_bronze(spark, landing, table, run).awaitTermination()
    assert read_sensor_ids(spark, table) == ["a", "b"]


def test_follow_bronze_delivers_each_row_exactly_once(
    spark, folder, tmp_path, table, run
):
    downstream = Table(str(tmp_path / "downstream"))
    downstream_run = Run(str(tmp_path / "following"))
    for name in ("a", "b"):
        write_landing_file(
            folder,
            f"{name}.json",
            make_wide_payload(name),
            make_wide_payload(name, temperature="NaN"),
            make_wide_payload(name),
        )
        load_bronze(spark, LandingFolder(str(folder)), table, run).awaitTermination()
        follow_bronze(spark, table, downstream, downstream_run).awaitTermination()
        delete_last_commit(downstream_run.checkpoint)
    assert len(read_sensor_ids(spark, downstream)) == 6
    assert_rows_equal(downstream.read(spark), table.read(spark))


def test_append_does_not_commit_task_output_from_killed_write(spark, table):
    df = make_dataframe(
        spark, [make_reading("a", timestamp_at(0), 20.0)], schemas.READING_SCHEMA
    )
    Table(f"{table.path}/_temporary/0/task_202603080000_0000_m_000099").append(df)
    table.append(df)
    assert read_sensor_ids(spark, table) == ["a"]


def test_new_checkpoint_on_existing_streaming_sink_is_rejected(
    spark, folder, tmp_path, table, run
):
    write_landing_file(folder, "first.json", make_wide_payload("a"))
    load_bronze(spark, LandingFolder(str(folder)), table, run).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        load_bronze(
            spark, LandingFolder(str(folder)), table, Run(str(tmp_path / "new"))
        )


def test_load_resumes_from_checkpoint_into_new_table(spark, folder, tmp_path, run):
    for name in ("a", "b"):
        write_landing_file(folder, f"{name}.json", make_wide_payload(name))
        load_bronze(
            spark, LandingFolder(str(folder)), Table(str(tmp_path / name)), run
        ).awaitTermination()
        assert read_sensor_ids(spark, Table(str(tmp_path / name))) == [name]


def test_follow_bronze_rejects_target_with_batch_written_rows(
    spark, tmp_path, table, run
):
    downstream = Table(str(tmp_path / "downstream"))
    for target in (table, downstream):
        target.append(
            make_dataframe(
                spark,
                [make_reading("a", timestamp_at(0), 20.0)],
                schemas.READING_SCHEMA,
            )
        )
    with pytest.raises(ValueError, match="would hide"):
        follow_bronze(spark, table, downstream, run)


def test_console_stream_prints_first_messages_untruncated(spark, folder, run, capsys):
    append_segment(
        folder,
        [
            make_message(0, "x" * 500),
            make_message(1, "not shown"),
            make_message(0, "elsewhere", topic="other"),
        ],
    )
    stream_log_to_console(
        spark, ArchivedLog(str(folder)), run, rows_shown=1
    ).awaitTermination()
    stdout = capsys.readouterr().out
    assert "x" * 500 in stdout
    assert "not shown" not in stdout and "elsewhere" not in stdout


def test_transcript_is_written_exactly_once_despite_crash_after_write(
    spark, folder, table, run, monkeypatch
):
    def write_then_fail(self, df, original_append=Table.append):
        original_append(self, df)
        raise OSError("made-up failure")

    append_segment(folder, [make_message(0, "x"), make_message(1, "x")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", write_then_fail)
        stream_log_to_console(
            spark, ArchivedLog(str(folder)), run, transcript=table
        ).awaitTermination()
    stream_log_to_console(
        spark, ArchivedLog(str(folder)), run, transcript=table
    ).awaitTermination()
    assert_rows_equal(table.read(spark).select("offset"), [(0,), (1,)])


def test_medallion_layers_restart_independently_and_deduplicate_redeliveries(
    spark, folder, tmp_path
):
    landing = LandingFolder(str(folder))
    layers = MedallionLayers(str(tmp_path / "lake"))
    initial_payloads = [
        make_wide_payload("a", 0, 20.0),
        make_wide_payload("a", 0, 999.9),
    ]
    write_landing_file(folder, "first.json", *initial_payloads)
    run_medallion_pipeline(spark, landing, layers)
    for layer in ("bronze", "silver", "gold"):
        delete_last_commit(layers.checkpoint(layer))
    write_landing_file(folder, "first-again.json", *initial_payloads)
    write_landing_file(
        folder,
        "late.json",
        make_wide_payload("a", 0, -127.0),
        make_wide_payload("a", 5, 30.0),
        make_wide_payload("a", -1440, 10.0),
    )
    run_medallion_pipeline(spark, landing, layers)
    expected = [
        ("a", date(2026, 3, 8), 4, 25.0, 30.0, 50.0),
        ("a", date(2026, 3, 7), 1, 10.0, 10.0, 50.0),
    ]
    assert_rows_equal(
        DAILY_GOLD_SPEC.read(spark, layers.table("gold")).select(
            *DAILY_METRICS_SCHEMA.names
        ),
        expected,
    )


def test_medallion_pipeline_streams_from_initially_empty_folder(
    spark, folder, tmp_path
):
    layers = MedallionLayers(str(tmp_path / "lake"))
    queries = run_medallion_pipeline(
        spark, LandingFolder(str(folder)), layers, follow=True
    )
    try:
        write_landing_file(
            folder, ".writing", make_wide_payload("a"), make_wide_payload("a", 1)
        ).rename(folder / "first.json")
        for query in queries:
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert layers.table("gold").read(spark).agg(F.sum("readings")).first()[0] == 2


def test_one_failing_query_stops_the_others(spark, folder, tmp_path, table):
    def fail_batch(batch):
        raise OSError("made-up failure")

    write_landing_file(folder, "first.json", make_wide_payload())
    landing = LandingFolder(str(folder))
    healthy_query = load_bronze(
        spark, landing, table, Run(str(tmp_path / "healthy"), follow=True)
    )
    failing_query = for_each_batch(
        landing.stream(spark), Run(str(tmp_path / "failing"), follow=True), fail_batch
    )
    with pytest.raises(StreamingQueryException):
        await_all([healthy_query, failing_query])
    assert not healthy_query.isActive
