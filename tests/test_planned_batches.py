"""Test streams with pre-planned micro-batches: a backlog of whole files and a log read in offset order."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from telemere import ArchivedLog, Run, Table, schemas
from telemere.audits.readings import count_ingest_times_per_batch
from telemere.streaming.backlog import build_backlog_report, load_backlog
from telemere.streaming.batches import Batch
from telemere.streaming.lateness import LATE_READING_SCHEMA, keep_late_readings
from tests.builders import (
    append_segment,
    timestamp_at,
    list_data_files,
    make_dataframe,
    make_message,
    make_wide_payload,
)
from tests.comparing import assert_rows_equal


def with_stop_after_batch(run: Run, last_batch_id: int) -> Run:
    def fail_on_last_batch(batch_id: int) -> None:
        if batch_id == last_batch_id:
            raise OSError("made-up failure")

    return replace(run, after_write=fail_on_last_batch)


@pytest.fixture
def unordered_log(tmp_path) -> ArchivedLog:
    """Return a log of four on-time readings, with the two latest in the older file."""
    for offsets in ((10, 11), (0, 1)):
        append_segment(
            tmp_path / "log",
            [
                make_message(offset, make_wide_payload("a", 60 * offset))
                for offset in offsets
            ],
        )
    return ArchivedLog(str(tmp_path / "log"), files_per_batch=1)


def test_backlog_loads_whole_files_by_time_then_name_and_resumes_after_failure(
    spark, table, run
):
    line_counts = {
        "z": 3,
        "": 0,
        "_hidden": 0,
        "a.json.gz": 0,
        "long": 4000,
        "é/温" * 99: 1,
        "newest": 2,
    }
    file_times = {
        name: timestamp_at({"z": 0, "newest": 2}.get(name, 1)) for name in line_counts
    }
    files_df = make_dataframe(
        spark,
        [(name, file_times[name], count) for name, count in line_counts.items()],
        schemas.LANDING_FILE_SCHEMA,
    )
    line_rows = [
        (name, i + 1, make_wide_payload())
        for name, count in {**line_counts, "unlisted": 1}.items()
        for i in range(count)
    ]
    lines_df = make_dataframe(
        spark, line_rows, schemas.LANDING_LINE_SCHEMA
    ).repartition(6)

    with pytest.raises(StreamingQueryException):
        load_backlog(
            files_df, lines_df, table, with_stop_after_batch(run, 1), files_per_batch=2
        )
    expected = [
        (0, 2, 3, timestamp_at(0), timestamp_at(1)),
        (1, 2, 0, timestamp_at(1), timestamp_at(1)),
        (2, 2, 4001, timestamp_at(1), timestamp_at(1)),
        (3, 1, 2, timestamp_at(2), timestamp_at(2)),
    ]
    assert_rows_equal(build_backlog_report(spark, table, run), expected[:2])
    files_before = list_data_files(table)
    load_backlog(files_df, lines_df, table, run, files_per_batch=2)
    assert_rows_equal(build_backlog_report(spark, table, run), expected)
    assert len(list_data_files(table) - files_before) > 4


def test_counts_null_distinct_and_shared_ingest_times(spark):
    rows = [
        (0, timestamp_at(0)),
        (0, timestamp_at(0)),
        (1, timestamp_at(1)),
        (1, timestamp_at(2)),
        (1, None),
        (2, timestamp_at(2)),
    ]
    counts_df = count_ingest_times_per_batch(
        make_dataframe(spark, rows, "batch_no long, ingest_time timestamp_ntz")
    )
    assert_rows_equal(counts_df, [(0, 2, 2, 1, 0), (1, 3, 2, 2, 1), (2, 1, 1, 1, 1)])


def test_out_of_order_files_do_not_cause_late_readings(
    spark, unordered_log, table, run
):
    keep_late_readings(spark, unordered_log, table, run).awaitTermination()
    assert run.committed_batches(spark) == 2
    assert table.read(spark, LATE_READING_SCHEMA).isEmpty()


@pytest.mark.parametrize(
    "limit", [{"files_per_batch": 2}, {"bytes_per_batch": 1 << 20}]
)
def test_single_batch_archive_is_read_once(
    spark, unordered_log, table, run, monkeypatch, limit
):
    rows_read = spark.sparkContext.accumulator(0)
    original_stream = ArchivedLog.stream
    count_reads_udf = F.udf(lambda _: rows_read.add(1) or True, "boolean")
    monkeypatch.setattr(
        ArchivedLog,
        "stream",
        lambda log, session: original_stream(log, session).filter(
            count_reads_udf("msg_offset")
        ),
    )
    keep_late_readings(
        spark, ArchivedLog(unordered_log.path, **limit), table, run
    ).awaitTermination()
    assert rows_read.value == 4
    assert run.committed_batches(spark) == 1


@pytest.mark.parametrize("limit, batches", [(1, 2), (1 << 20, 1)])
def test_lateness_of_edge_case_messages_is_independent_of_batch_size(
    spark, tmp_path, table, run, limit, batches
):
    # Synthetic messages: malformed payloads, a duplicate reading, a missing sensor ID, and two with a null partition.
    payloads = [
        make_wide_payload("a", 60),
        None,
        "{",
        make_wide_payload(None, 900),
        make_wide_payload("a", 0),
        make_wide_payload("a", 0),
        make_wide_payload("", 55),
    ]
    append_segment(
        tmp_path / "log",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    append_segment(
        tmp_path / "log",
        [
            make_message(0, make_wide_payload("b", 60), None),
            make_message(1, make_wide_payload("b", 0), None),
        ],
    )
    append_segment(tmp_path / "log", [])
    keep_late_readings(
        spark, ArchivedLog(str(tmp_path / "log"), bytes_per_batch=limit), table, run
    ).awaitTermination()
    assert_rows_equal(
        table.read(spark, LATE_READING_SCHEMA),
        [
            (0, offset, "a", timestamp_at(0), timestamp_at(60), 3600)
            for offset in (4, 5)
        ],
    )
    assert run.committed_batches(spark) == batches


def test_failure_before_writing_late_readings_does_not_advance_progress(
    spark, tmp_path, table, run, monkeypatch
):
    def failing_append(*_):
        raise OSError("made-up failure")

    append_segment(
        tmp_path / "log",
        [
            make_message(offset, make_wide_payload("a", minutes))
            for offset, minutes in enumerate((0, 60, 30))
        ],
    )
    log = ArchivedLog(str(tmp_path / "log"), files_per_batch=1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Batch, "append", failing_append)
        keep_late_readings(spark, log, table, run).awaitTermination()
    keep_late_readings(spark, log, table, run).awaitTermination()
    assert_rows_equal(
        table.read(spark, LATE_READING_SCHEMA),
        [(0, 2, "a", timestamp_at(30), timestamp_at(60), 1800)],
    )


@pytest.mark.parametrize("job", [keep_late_readings])
@pytest.mark.parametrize("limit", [None, 1])
def test_job_fails_on_new_messages_below_the_processed_offset(
    spark, tmp_path, unordered_log, table, run, job, limit
):
    log = replace(unordered_log, files_per_batch=limit)
    job(spark, log, table, run).awaitTermination()
    files_before = list_data_files(table)
    append_segment(tmp_path / "log", [make_message(5, make_wide_payload("a", 300))])
    with pytest.raises(
        StreamingQueryException,
        match="partition 0 is out of order: offset 5 came after 11",
    ):
        job(spark, log, table, run).awaitTermination()
    assert list_data_files(table) == files_before


def test_follow_mode_rejects_archive_with_batch_limit(spark, unordered_log, table, run):
    with pytest.raises(ValueError, match="offset order"):
        keep_late_readings(spark, unordered_log, table, replace(run, follow=True))
