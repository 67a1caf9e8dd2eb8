"""Test Kafka source options and row conversion, archived landing files, and the shared directory."""

from __future__ import annotations

import json
import os
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from telemere import KafkaLog, LandingFolder, StartOffsets, folders, schemas
from telemere.plans.file_loads import glob_filtered_scan
from telemere.sources import landing_archive
from telemere.sources.log import StartTime, from_kafka_rows
from tests.builders import (
    make_dataframe,
    write_landing_file,
    session_settings,
    make_wide_payload,
    write_dataset,
)
from tests.comparing import assert_rows_equal, collect_rows


def test_kafka_defaults_to_earliest_offsets():
    assert KafkaLog(
        "broker.invalid:9092", messages_per_batch=10, options={"minPartitions": "64"}
    ).source_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "iot_sensor",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
        "minPartitions": "64",
    }


@pytest.mark.parametrize(
    ("partitions", "start", "offsets"),
    [
        (None, StartOffsets({1: 7}, others=None), {"1": 7}),
        (2, StartOffsets({1: 7}), {"0": -2, "1": 7}),
        (2, StartOffsets(others=500), {"0": 500, "1": 500}),
    ],
)
def test_kafka_seeks_when_all_starting_offsets_are_known(partitions, start, offsets):
    options = KafkaLog(
        "broker.invalid:9092", "t", partitions=partitions
    ).source_options(start)
    assert json.loads(options["startingOffsets"]) == {"t": offsets}
    assert json.loads(options["assign"]) == {
        "t": [int(partition) for partition in offsets]
    }


def test_kafka_rows_convert_to_messages_with_utc_timestamps(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestampType int"
    kafka_df = make_dataframe(spark, [(b"k", b"v", "t", 2, 9, 1)], schema).withColumn(
        "timestamp", F.timestamp_seconds(F.lit(60))
    )
    messages_df = from_kafka_rows(kafka_df)
    assert messages_df.schema.simpleString() == schemas.MESSAGE_SCHEMA.simpleString()
    assert collect_rows(messages_df) == [
        (b"k", b"v", "t", 2, 9, datetime(1970, 1, 1, 0, 1), 1)
    ]


def test_start_time_sets_kafka_starting_timestamp():
    log = KafkaLog("broker.invalid:9092")
    options = log.source_options(StartTime(datetime(1970, 1, 1, 0, 1, 0, 1)))
    assert (
        options["startingTimestamp"],
        options["startingOffsetsByTimestampStrategy"],
    ) == ("60001", "latest")
    assert "startingOffsets" not in options
    assert (
        log.source_options(StartTime(datetime.fromisoformat("1970-01-01T01:00+01:00")))[
            "startingTimestamp"
        ]
        == "0"
    )


@pytest.mark.parametrize(("strict", "option"), [(False, "false"), (True, "true")])
def test_fail_on_data_loss_is_enabled_only_when_offsets_must_be_retained(
    strict, option
):
    start = StartOffsets({0: 7}, others=None, must_be_retained=strict)
    assert (
        KafkaLog("broker.invalid:9092").source_options(start)["failOnDataLoss"]
        == option
    )


FILE_NAMES = [
    "hall 1.json",
    "salle é.json",
    "a.json",
    "a.JSON",
    "a.json.tmp",
    "a+b(1).json",
    "温" * 30 + ".txt",
]


@pytest.mark.parametrize(
    ("pattern", "matching"),
    [
        ("hall *.json", ["hall 1.json"]),
        ("*é.json", ["salle é.json"]),
        ("*.json", ["hall 1.json", "salle é.json", "a.json", "a+b(1).json"]),
        ("?.{JSON,json.tmp}", ["a.JSON", "a.json.tmp"]),
        ("[!h-z]+b(*", ["a+b(1).json"]),
    ],
)
def test_glob_matches_same_files_in_archive_and_landing_folder(
    spark, tmp_path, pattern, matching
):
    archive = write_dataset(
        tmp_path,
        landing_lines=[(name, 1, make_wide_payload(name)) for name in FILE_NAMES],
    )
    for name in FILE_NAMES:
        write_landing_file(tmp_path / "landing", name, make_wide_payload(name))
    archived_df = glob_filtered_scan(spark, archive, pattern)
    assert_rows_equal(
        archived_df.select("file_name", "sensor_id"), [*zip(matching, matching)]
    )
    assert_rows_equal(
        LandingFolder(str(tmp_path / "landing"), pattern)
        .read(spark)
        .select("sensor_id"),
        [*zip(matching)],
    )


def test_archiving_numbers_lines_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "long one.json": [str(i) * (i % 7) for i in range(400)],
        "short.json": ["x", "", "x"],
    }
    for name, lines in lines_by_file.items():
        os.utime(write_landing_file(tmp_path, name, *lines), (60, 60))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = landing_archive.read_landing_lines(
            spark, LandingFolder(str(tmp_path))
        )
    assert_rows_equal(
        lines_df,
        [
            (name, *numbered_line)
            for name, lines in lines_by_file.items()
            for numbered_line in enumerate(lines, start=1)
        ],
    )
    expected_files = [
        (name, datetime(1970, 1, 1, 0, 1), (tmp_path / name).stat().st_size)
        for name in lines_by_file
    ]
    assert_rows_equal(
        landing_archive.list_landing_files(spark, LandingFolder(str(tmp_path))),
        expected_files,
    )


def test_scratch_folder_deletes_only_its_own_directory_on_exit(spark):
    work_dir = folders.create_work_dir(spark, "trial")
    with folders.scratch_folder(spark, "trial") as scratch_dir:
        write_landing_file(Path(scratch_dir), "a.json", make_wide_payload())
    assert Path(work_dir).exists() and not Path(scratch_dir).exists()


def test_work_dirs_are_unique_and_under_the_shared_dir(spark):
    first_dir = folders.create_work_dir(spark, "trial")
    second_dir = folders.create_work_dir(spark, "trial")
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_must_be_configured_on_a_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
