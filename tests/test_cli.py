"""Run every CLI command end to end on a small set of synthetic readings."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from telemere import cli
from telemere.cli import options
from telemere.cli.reports import READING_REPORTS
from telemere.schemas import OFFSET_COMMIT_SCHEMA
from tests.builders import (
    append_segment,
    timestamp_at,
    write_landing_file,
    make_message,
    make_wide_payload,
)

LANDING_ARGS = "--landing @landing"
ARCHIVE_ARGS = "--archive @log"
OUTPUT_ARGS = "--table @out --checkpoint @progress"


@pytest.fixture
def command(spark, tmp_path):
    """Write sample input data and return a CLI runner that expands `@name` to a path under `tmp_path`."""
    co2_payload = {
        "timestamp": "2026-03-08T00:00:00Z",
        "device_id": "d",
        "building": "b",
        "floor": 1,
        "type": "co2",
    }
    write_landing_file(
        tmp_path / "landing",
        "a.json",
        make_wide_payload("a"),
        make_wide_payload("b", 1440),
        json.dumps(co2_payload | {"value": 1200, "unit": "ppm"}),
    )
    write_landing_file(tmp_path / "landing", "a.json.tmp", make_wide_payload("a"))
    payloads = [
        make_wide_payload("a", 60, 31.0),
        make_wide_payload("a", 0),
        "{",
        make_wide_payload("c", event_time=1772937000),
    ]
    append_segment(
        tmp_path / "log",
        [
            make_message(offset, payload, sent=timestamp_at(60 + offset))
            for offset, payload in enumerate(payloads)
        ],
    )
    return lambda line: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in line.split()], spark
    )


@pytest.mark.parametrize(
    ("line", "rows"),
    [
        (f"load-bronze {LANDING_ARGS} {OUTPUT_ARGS} --files-per-batch 1", 3),
        (f"load-bronze {LANDING_ARGS} {OUTPUT_ARGS} --pattern *.json --mixed", 3),
        (f"load-silver {ARCHIVE_ARGS} {OUTPUT_ARGS}", 2),
        (f"load-silver {ARCHIVE_ARGS} {OUTPUT_ARGS} --health", 2),
        (
            f"load-silver {ARCHIVE_ARGS} --table @silver --quarantine @out --checkpoint @progress",
            2,
        ),
        (f'replay {ARCHIVE_ARGS} {OUTPUT_ARGS} --offsets {{"0":1}}', 1),
        (f"replay {ARCHIVE_ARGS} {OUTPUT_ARGS} --time 2026-03-08T01:01:00", 1),
        (f"resume {ARCHIVE_ARGS} {OUTPUT_ARGS} --commits @commits --consumer new", 2),
        (f"merge-routes {LANDING_ARGS} {ARCHIVE_ARGS} {OUTPUT_ARGS}", 3),
        (f"hourly-figures {ARCHIVE_ARGS} {OUTPUT_ARGS}", 2),
        (f"sensor-status {ARCHIVE_ARGS} {OUTPUT_ARGS}", 1),
        (f"sessions {ARCHIVE_ARGS} {OUTPUT_ARGS} --gap 30", 2),
        (f"heat-alerts {ARCHIVE_ARGS} {OUTPUT_ARGS} --open-at 31", 1),
        (f"late-readings {ARCHIVE_ARGS} {OUTPUT_ARGS}", 1),
        (f"co2-windows {LANDING_ARGS} {OUTPUT_ARGS}", 4),
        (f"co2-events {LANDING_ARGS} {OUTPUT_ARGS}", 1),
        (f"backfill {LANDING_ARGS} --table @out --days 2026-03-09 2026-03-10", 1),
        (f"insert-new {LANDING_ARGS} --table @out", 2),
        (f"recover-times {ARCHIVE_ARGS} --table @out", 1),
        ("check-storage --table @out", 3),
        (f"archive-log {ARCHIVE_ARGS} {OUTPUT_ARGS}", 4),
        (f"archive-landing {LANDING_ARGS} --files @listing --lines @out", 4),
        (f"report-landing yields {LANDING_ARGS} --table @out", 2),
        (f"report-landing redeliveries {LANDING_ARGS} --table @out", 0),
        (f"report-routes {LANDING_ARGS} {ARCHIVE_ARGS} --table @out", 2),
        (f"report-log rejects {ARCHIVE_ARGS} --table @out", 3),
        (f"report-log clocks {ARCHIVE_ARGS} --table @out", 1),
        (
            f"report-devices rollup {LANDING_ARGS} --standardise --write-tasks 1 --table @out",
            3,
        ),
    ],
)
def test_command_writes_expected_row_count(spark, tmp_path, command, line, rows):
    command(line)
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows


@pytest.mark.parametrize(
    "line",
    [
        f"follow-bronze --source @lake/bronze {OUTPUT_ARGS}",
        f"follow-bronze --source @lake/bronze {OUTPUT_ARGS} --trace --batch-limit 2",
        "compact --source @lake/bronze --table @out",
        "export-sorted --source @lake/bronze --folder @out",
        "publish --source @lake/bronze --archive @out",
        "replay-in-order --source @lake/bronze --table @out",
        "sample --source @lake/bronze --table @out",
        "predict humidity --source @lake/bronze --train-before 2026-01-01 --table @out",
    ],
)
def test_command_reads_bronze_table_written_by_stream(spark, tmp_path, command, line):
    command(
        f"load-bronze {LANDING_ARGS} --table @lake/bronze --checkpoint @lake/progress"
    )
    command(line)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_current_readings_bootstrap_from_bronze_and_apply_corrections(
    spark, tmp_path, command
):
    command(
        f"load-bronze {LANDING_ARGS} --table @lake/bronze --checkpoint @lake/progress"
    )
    command(f"current-readings --bronze @lake/bronze {ARCHIVE_ARGS} {OUTPUT_ARGS}")
    command("read-live current-readings --source @out --table @current")
    current_df = spark.read.parquet(str(tmp_path / "current")).select(
        "sensor_id", "origin"
    )
    assert sorted(map(tuple, current_df.collect())) == [
        ("a", "log"),
        ("a", "log"),
        ("b", "bronze"),
    ]


def test_editable_bronze_supports_backfill_between_loads(spark, tmp_path, command):
    command(f"load-bronze {LANDING_ARGS} {OUTPUT_ARGS} --editable")
    command(
        f"backfill {LANDING_ARGS} --pattern *.json --table @out --days 2026-03-08 2026-03-08"
    )
    write_landing_file(tmp_path / "landing", "c.json", make_wide_payload("c"))
    command(f"load-bronze {LANDING_ARGS} {OUTPUT_ARGS}")
    assert sorted(
        row.sensor_id for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ) == ["a", "b", "c"]


def test_editable_bronze_supports_retention_and_repair_between_loads(
    spark, tmp_path, command
):
    command(f"load-bronze {LANDING_ARGS} {OUTPUT_ARGS} --editable")
    command(
        "age-out --table @out --summaries @summaries --before 2026-03-09 --journal @ageing"
    )
    command(
        "repair --table @out --quarantine @rejects --journal @repairs --max-delay 0"
    )
    write_landing_file(tmp_path / "landing", "c.json", make_wide_payload("c"))
    command(f"load-bronze {LANDING_ARGS} {OUTPUT_ARGS}")
    command("history --source @out --summaries @summaries --table @history")
    history_df = spark.read.parquet(str(tmp_path / "history")).select(
        "sensor_id", "tier", "readings"
    )
    assert sorted(map(tuple, history_df.collect())) == [
        ("a", "archive", 2),
        ("c", "bronze", 1),
    ]
    assert [
        row.sensor_id for row in spark.read.parquet(str(tmp_path / "rejects")).collect()
    ] == ["b"]


def test_restart_consumers_reports_expired_offsets(spark, tmp_path, command, capsys):
    append_segment(
        tmp_path / "commits",
        [("slow", "iot_sensor", 0, 0, 1, timestamp_at(0), timestamp_at(0))],
        OFFSET_COMMIT_SCHEMA,
    )
    command(
        f"restart-consumers {ARCHIVE_ARGS} {OUTPUT_ARGS} --commits @commits --kept-from 2026-03-08T01:02:00"
    )
    assert "expired" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_restore_landing_restores_lines_without_overwriting_files(tmp_path, command):
    command(f"archive-landing {LANDING_ARGS} --files @files --lines @lines")
    command("restore-landing --lines @lines --folder @restored --pattern *.json")
    restored_lines = [
        line
        for path in (tmp_path / "restored").glob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert sorted(restored_lines) == sorted(
        (tmp_path / "landing" / "a.json").read_bytes().splitlines()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        command("restore-landing --lines @lines --folder @landing")


def test_downstream_streams_respect_batch_limit(spark, tmp_path, command):
    def count_files(pattern: str) -> int:
        return len(list(tmp_path.glob(pattern)))

    command(f"tiers {LANDING_ARGS} --base @lake --batch-limit 1")
    command(f"follow-bronze --source @lake/bronze {OUTPUT_ARGS} --batch-limit 1")
    assert count_files("progress/commits/?") == count_files("lake/bronze/*/part-*") > 1
    assert count_files("lake/checkpoints/silver/commits/?") == count_files(
        "lake/bronze/*/part-*"
    )
    assert (
        count_files("lake/checkpoints/gold/commits/?")
        == count_files("lake/silver/*/part-*")
        > 1
    )
    command("read-live daily-figures --source @lake/gold --table @figures")
    assert [
        row.readings for row in spark.read.parquet(str(tmp_path / "figures")).collect()
    ] == [1, 1]


def test_every_report_runs_on_load_bronze_output(command, capsys):
    command(f"load-bronze {LANDING_ARGS} {OUTPUT_ARGS}")
    for name in READING_REPORTS:
        command(f"report {name} --source @out")
        assert capsys.readouterr().out.startswith("+-")
    command("report day-sketches --source @out --table @sketches")
    command("active-sensors --source @sketches")
    assert "|2026-03-09|1|1|2|" in capsys.readouterr().out.replace(" ", "")


def test_consumer_reports_read_offsets_committed_by_resume(spark, tmp_path, command):
    command(f"resume {ARCHIVE_ARGS} {OUTPUT_ARGS} --commits @commits --consumer new")
    append_segment(tmp_path / "log", [make_message(9, make_wide_payload("b"))])
    command(f"consumer-lag {ARCHIVE_ARGS} --commits @commits --table @lag")
    command("consumer-history --commits @commits --table @history")
    assert spark.read.parquet(str(tmp_path / "lag")).first().pending_messages == 1
    assert spark.read.parquet(str(tmp_path / "history")).first().batches == 1


def test_silent_sensors_are_listed_from_the_status_table(spark, tmp_path, command):
    append_segment(
        tmp_path / "log",
        [make_message(9, make_wide_payload("b"), sent=timestamp_at(1000))],
    )
    command(f"sensor-status {ARCHIVE_ARGS} {OUTPUT_ARGS}")
    command("silent-sensors --source @out --table @silent")
    assert [
        row.sensor_id for row in spark.read.parquet(str(tmp_path / "silent")).collect()
    ] == ["a"]


@pytest.mark.parametrize(
    "name",
    ["plan", "report", "report-log", "report-devices", "report-landing", "predict"],
)
def test_help_describes_each_report(name, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([name, "--help"])
    assert capsys.readouterr().out.rstrip().endswith(".")


def test_kafka_options_are_passed_to_connector():
    line = "watch-log --kafka broker.invalid:9092 --kafka-option minPartitions=64 --batch-limit 5 --checkpoint progress"
    source_options = options.log(
        cli.build_parser().parse_args(line.split())
    ).source_options()
    assert (
        source_options["minPartitions"],
        source_options["maxOffsetsPerTrigger"],
    ) == ("64", "5")


def test_scoring_with_empty_model_returns_null_scores(spark, tmp_path, command):
    write_landing_file(
        tmp_path / "landing",
        "no-measure.json",
        make_wide_payload("a", temperature=None),
    )
    command(f"backfill {LANDING_ARGS} --pattern no-measure.json --table @bronze")
    command("learn-behaviour --source @bronze --table @model")
    command(f"score-log {ARCHIVE_ARGS} {OUTPUT_ARGS} --model @model")
    assert [
        row.score for row in spark.read.parquet(str(tmp_path / "out")).collect()
    ] == [None, None]


def test_console_commands_print_to_stdout(command, awkward_site, capsys):
    command(f"tiers {LANDING_ARGS} --base @lake --format orc")
    command("preview --source @lake/silver --format orc")
    command(f"watch-log {ARCHIVE_ARGS} --checkpoint @watching")
    command(f"plan log_offset_audit --data {awkward_site}")
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "sent_temperature",
            make_wide_payload("a", 60, 31.0),
            "missing_offsets",
        )
    )
