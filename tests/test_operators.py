"""Test the operators that split hot keys against plain Python references that process each key unsplit."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from telemere.operators.differences import find_missing_rows, diff_row_counts
from telemere.operators.lookups import LookupTable
from telemere.operators.ordering import top_n_rows, write_sorted
from telemere.operators.quantiles import exact_percentiles, with_weighted_median
from telemere.operators.sampling import sample_per_group
from telemere.operators.sequences import (
    find_constant_runs,
    with_preceding_max,
    with_previous_row,
)
from telemere.operators.time_ranges import (
    forward_fill,
    with_range_sums,
    with_previous_row_within,
    with_trailing_sums,
)
from telemere.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.builders import timestamp_at, make_dataframe, session_settings
from tests.comparing import assert_rows_equal, collect_rows

SERIES_SCHEMA = "key string, place int, value int"
CHUNK_SIZES = [1, 7, 1000]


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, int | None]]]:
    rng, positions = random.Random(5), range(-99, 200)
    return {
        key: [
            (position, rng.choice([None, 1, 1, 1, 1, 2, position]))
            for position in sorted(rng.sample(positions, size))
        ]
        for key, size in {"hot": 200, "": 30, "pair": 2, "lone": 1}.items()
    }


def flatten_series(series) -> list[tuple]:
    return [(key, *point) for key, points in series.items() for point in points]


def chunk_id_column(chunk_size: int):
    return F.floor(F.col("place") / chunk_size)


@pytest.mark.parametrize("size", CHUNK_SIZES)
def test_previous_row_is_found_across_chunks(spark, series, size):
    expected = [
        (key, *point, *prev_point)
        for key, points in series.items()
        for point, prev_point in zip(points, [(None, None), *points])
    ]
    df = make_dataframe(spark, flatten_series(series), SERIES_SCHEMA)
    assert_rows_equal(
        with_previous_row(df, ["key"], "place", chunk_id_column(size)), expected
    )
    gaps_df = with_previous_row(
        df,
        ["key"],
        "place",
        chunk_id_column(size),
        keep=F.col("place") > F.col("previous_place") + 2,
    )
    assert_rows_equal(
        gaps_df, [row for row in expected if row[3] is not None and row[1] > row[3] + 2]
    )


@pytest.mark.parametrize("size", CHUNK_SIZES)
def test_constant_runs_continue_across_chunks(spark, series, size):
    series = series | {
        "steady": [(position, 1) for position in range(40)],
        "blank": [(position, None) for position in range(9)],
    }
    expected = []
    for key, points in series.items():
        runs = [
            (value, [position for position, _ in run])
            for value, run in groupby(points, key=lambda point: point[1])
        ]
        next_starts = [positions[0] for _, positions in runs[1:]] + [None]
        expected += [
            (key, value, run[0], run[-1], len(run), next_start)
            for (value, run), next_start in zip(runs, next_starts)
        ]
    df = make_dataframe(spark, flatten_series(series), SERIES_SCHEMA)
    for min_reports in (1, 3):
        runs = find_constant_runs(
            df, ["key"], "place", chunk_id_column(size), "value", min_reports
        )
        assert_rows_equal(runs, [run for run in expected if run[4] >= min_reports])


@pytest.mark.parametrize("size", CHUNK_SIZES)
def test_preceding_max_is_carried_across_chunks(spark, series, size):
    initial_values = {"hot": 20, "absent": 5}
    expected = []
    for key, points in series.items():
        for index, (position, _) in enumerate(points):
            preceding_values = [
                initial_values.get(key),
                *[value for _, value in points[:index]],
            ]
            expected.append(
                (
                    key,
                    position,
                    max(
                        (value for value in preceding_values if value is not None),
                        default=None,
                    ),
                )
            )
    df = make_dataframe(spark, flatten_series(series), SERIES_SCHEMA)
    initial_df = make_dataframe(spark, initial_values.items(), "key string, value int")
    assert_rows_equal(
        with_preceding_max(
            df, ["key"], "place", chunk_id_column(size), "value", initial_df
        ),
        expected,
    )


def make_time_series_df(spark, series):
    rows = [
        (key, timestamp_at(minute), value)
        for key, minute, value in flatten_series(series)
    ]
    return make_dataframe(spark, rows, "key string, time timestamp_ntz, value int")


@pytest.mark.parametrize(
    ("before", "after"), [(10, 0), (0, 10), (3, 4), (1, 1), (500, 0)]
)
def test_range_sums(spark, series, before, after):
    expected = [
        (
            key,
            timestamp_at(minute),
            value,
            sum(
                v or 0 for m, v in series[key] if minute - before <= m < minute + after
            ),
        )
        for key, minute, value in flatten_series(series)
    ]
    spans = timedelta(minutes=before), timedelta(minutes=after)
    assert_rows_equal(
        with_range_sums(
            make_time_series_df(spark, series),
            ["key"],
            "time",
            {"total": "value"},
            *spans,
        ),
        expected,
    )


@pytest.mark.parametrize("span", [1, 10, 500])
def test_trailing_sums(spark, series, span):
    expected = [
        (
            key,
            timestamp_at(minute),
            value,
            sum(v or 0 for m, v in series[key] if minute - span <= m < minute),
        )
        for key, minute, value in flatten_series(series)
    ]
    sums_df = with_trailing_sums(
        make_time_series_df(spark, series),
        ["key"],
        "time",
        {"total": "value"},
        timedelta(minutes=span),
    )
    assert_rows_equal(sums_df, expected)


def test_trailing_sums_keep_precision_after_a_large_value(spark):
    rows = [
        (timestamp_at(minute), 8e13 + 0.25 if minute == 0 else 0.1)
        for minute in range(9)
    ]
    df = make_dataframe(spark, rows, "time timestamp_ntz, v double")
    sums_df = with_trailing_sums(df, [], "time", {"total": "v"}, timedelta(minutes=3))
    assert [row.total for row in sums_df.orderBy("time").collect()][
        4:
    ] == pytest.approx([0.3] * 5, rel=1e-12)


def test_range_sums_keep_precision_near_an_extreme_value(spark):
    rows = [
        (timestamp_at(minute), 1e300 if minute == 0 else 0.1) for minute in range(9)
    ]
    df = make_dataframe(spark, rows, "time timestamp_ntz, v double")
    sums_df = with_range_sums(
        df, [], "time", {"total": "v"}, timedelta(minutes=3), timedelta(0)
    )
    assert [row.total for row in sums_df.orderBy("time").collect()][
        4:
    ] == pytest.approx([0.3] * 5)


@pytest.mark.parametrize("max_age", [0, 2, 60])
def test_forward_fill(spark, series, max_age):
    expected = []
    for key, minute, _ in flatten_series(series):
        candidates = [
            (v, timestamp_at(m))
            for m, v in series[key]
            if v is not None and minute - max_age <= m <= minute
        ]
        expected.append(
            (
                key,
                timestamp_at(minute),
                *(candidates[-1] if candidates else (None, None)),
            )
        )
    assert_rows_equal(
        forward_fill(
            make_time_series_df(spark, series),
            ["key"],
            "time",
            "value",
            timedelta(minutes=max_age),
        ),
        expected,
    )


@pytest.mark.parametrize("max_age", [0, 2, 60])
def test_previous_row_within_max_age(spark, series, max_age):
    expected = []
    for key, points in series.items():
        for (minute, value), (prev_minute, prev_value) in zip(
            points, [(-math.inf, None), *points]
        ):
            prev_row = (
                (timestamp_at(prev_minute), prev_value)
                if minute - prev_minute <= max_age
                else (None, None)
            )
            expected.append((key, timestamp_at(minute), value, *prev_row))
    assert_rows_equal(
        with_previous_row_within(
            make_time_series_df(spark, series),
            ["key"],
            "time",
            timedelta(minutes=max_age),
        ),
        expected,
    )


def test_percentiles_and_median_are_exact(spark):
    rng = random.Random(7)
    groups = {
        "wide": [
            rng.choice([-1, 1]) * rng.getrandbits(rng.randrange(1, 59))
            for _ in range(997)
        ],
        "hundred": list(range(100)),
        "copies": [5] * 50 + [-(2**40)],
        "lone": [0],
        "nested": [2**61 + 2**power for power in range(56)] + [2**61] * 40,
        "extremes": [-(2**63), -(2**63) + 1, 2**63 - 2, 2**63 - 1],
    }
    df = make_dataframe(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value long",
    )
    percentiles = {"p7": 7, "p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *[
                sorted(values)[-(-len(values) * percentile // 100) - 1]
                for percentile in percentiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_percentiles(df, ["key"], "value", percentiles), expected)
    medians_df = with_weighted_median(
        df.groupBy("key", "value").count(), ["key"], "value", "count", "median"
    )
    assert_rows_equal(
        medians_df.select("key", "median").distinct(),
        [(key, median) for key, _, median, *_ in expected],
    )


def test_write_sorted_numbers_rows_and_spreads_duplicates_across_files(spark, tmp_path):
    df = spark.range(9000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).alias("value")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = write_sorted(df, ["value"], str(tmp_path / "sorted"))
    assert sorted(collect_rows(numbered_df)) == list(
        enumerate([None] * 6000 + list(range(0, 9000, 3)), start=1)
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.glob("sorted/part-*"))
        < 3000
    )


def test_write_sorted_respects_max_file_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("telemere.operators.ordering.MAX_SORTED_FILES", 3)
    numbered_df = write_sorted(
        spark.range(900, 0, -1), ["id"], str(tmp_path / "sorted")
    )
    assert_rows_equal(numbered_df, [(i, i) for i in range(1, 901)])
    assert len(list(tmp_path.glob("sorted/part-*"))) == 3


def test_top_n_rows_sorts_null_first_and_nan_last(spark):
    df = make_dataframe(
        spark,
        [(math.nan, "d"), (1.0, "b"), (None, "a"), (math.inf, "c")],
        "value double, name string",
    )
    assert collect_rows(top_n_rows(df, ["value"], 3).drop("value")) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, series, how):
    df = make_dataframe(
        spark,
        flatten_series(series) + [("hot", 0, 0)] * 100 + [(None, 0, 0)],
        SERIES_SCHEMA,
    )
    lookup_df = make_dataframe(
        spark, [("hot", 1), ("hot", 2), ("", 3), ("absent", 4)], "key string, extra int"
    )
    small_lookup = LookupTable.of(lookup_df, ["key"])
    with session_settings(spark, {BROADCAST_BYTES.name: "10"}):
        large_lookup = LookupTable.of(lookup_df, ["key"])
    assert small_lookup.small and not large_lookup.small
    assert_rows_equal(small_lookup.join_to(df, how), df.join(lookup_df, "key", how))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_join_conf | {ROWS_PER_TASK.name: "10"}):
        salted_df = large_lookup.join_to(df, how)
        assert_rows_equal(salted_df, df.join(lookup_df, "key", how))
        partition_sizes = Counter(
            row.task
            for row in salted_df.withColumn("task", F.spark_partition_id()).collect()
        )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_row_diffs_are_null_safe_and_nan_safe(spark):
    left_df = make_dataframe(
        spark, [(None,), (math.nan,), (1.0,), (1.0,), (-0.0,)], "value double"
    )
    right_df = make_dataframe(
        spark, [(None,), (None,), (math.nan,), (0.0,)], "value double"
    )
    assert_rows_equal(find_missing_rows(left_df, right_df), [(1.0,)])
    assert_rows_equal(
        diff_row_counts(left_df, right_df),
        [(None, -1), (math.nan, 0), (1.0, 2), (0.0, 0)],
    )


def test_sampling_is_deterministic_for_a_given_seed(spark, series):
    rows = flatten_series(series) + [("pair", 0, None)] * 3
    df = make_dataframe(spark, rows, SERIES_SCHEMA)
    sampled_rows = collect_rows(sample_per_group(df, ["key"], 10, seed=1))
    assert_rows_equal(
        sample_per_group(
            make_dataframe(spark, rows[::-1], SERIES_SCHEMA).repartition(5),
            ["key"],
            10,
            seed=1,
        ),
        sampled_rows,
    )
    assert set(collect_rows(sample_per_group(df, ["key"], 10, seed=2))) != set(
        sampled_rows
    )
    assert Counter(row[:3] for row in sampled_rows) <= Counter(rows)
    group_sizes = Counter(key for key, *_ in rows)
    expected = [
        (key, rank, size)
        for key, size in group_sizes.items()
        for rank in range(1, min(size, 10) + 1)
    ]
    assert_rows_equal([(row[0], *row[3:]) for row in sampled_rows], expected)


def test_duplicates_are_sampled_at_the_same_rate_as_distinct_rows(spark):
    df = spark.range(200 * 1000).select(
        (F.col("id") % 200).alias("key"), F.floor(F.col("id") / 200).alias("value")
    )
    with_duplicates_df = df.withColumn(
        "value", F.when(F.col("value") >= 300, F.col("value"))
    )
    values = [
        row.value
        for row in sample_per_group(with_duplicates_df, ["key"], 20, seed=0).collect()
    ]
    assert values.count(None) / len(values) == pytest.approx(0.3, abs=0.03)
    assert sum(value >= 650 for value in values if value) / len(
        values
    ) == pytest.approx(0.35, abs=0.03)
