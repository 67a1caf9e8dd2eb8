"""Strict event-time parsing and arithmetic on UTC `timestamp_ntz` values.

Spark's `date_trunc`, `date_format`, `timestampdiff` and `unix_micros` convert a `timestamp_ntz` through the session
time zone, which shifts it at daylight saving transitions. The functions here avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_literal(value: datetime | date) -> Column:
    """Return a UTC `timestamp_ntz` literal. A naive datetime is treated as UTC, and a date as midnight."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.replace(tzinfo=None) - value.utcoffset()
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_event_time(text: Column) -> Column:
    """Parse a timestamp in the exact format `yyyy-MM-dd HH:mm:ss`, or return null. Never raises.

    The cast validates the date and time but accepts many formats; the regex restricts it to one.
    """
    return F.when(
        _matches_pattern(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        text.try_cast("timestamp_ntz"),
    )


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp in the exact format `yyyy-MM-dd'T'HH:mm:ss'Z'`, or return null. Never raises."""
    return F.when(
        _matches_pattern(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        F.substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
    )


def parse_other_forms(text: Column) -> Column:
    """Parse a known non-standard timestamp format into a struct of `event_time` and `time_form`, or return null.

    `event_time` is null if the text matches a known format but is not a valid timestamp.
    """
    year_first_text = F.regexp_replace(text, r"(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")
    formats = {
        "iso": (f"{_DATE_PATTERN}T{_TIME_PATTERN}Z?", text.try_cast("timestamp_ntz")),
        "fraction": (
            rf"{_DATE_PATTERN} {_TIME_PATTERN}\.\d{{1,6}}",
            F.substring_index(text, ".", 1).try_cast("timestamp_ntz"),
        ),
        "day_first": (
            rf"\d\d/\d\d/\d{{4}} {_TIME_PATTERN}",
            year_first_text.try_cast("timestamp_ntz"),
        ),
        "epoch": (r"\d{10}", after_epoch(text.try_cast("long"), SECOND)),
    }
    return F.coalesce(
        *[
            F.when(
                _matches_pattern(text, pattern),
                F.struct(parsed.alias("event_time"), F.lit(name).alias("time_form")),
            )
            for name, (pattern, parsed) in formats.items()
        ]
    )


def format_event_time(time: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def landing_time(file_name: Column) -> Column:
    """Extract the landing time from a file name of the form `<stem>__<epoch milliseconds>.<suffix>`, or return null."""
    return after_epoch(
        F.regexp_extract(file_name, r"__(\d{13})\.", 1).try_cast("long"),
        timedelta(milliseconds=1),
    )


def after_epoch(count: Column, unit: timedelta = MICROSECOND) -> Column:
    """Return the timestamp `count` units after the Unix epoch."""
    return timestamp_literal(date(1970, 1, 1)) + F.lit(unit) * count


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the Unix epoch. Intervals cast to whole seconds, so the time of day is scaled first."""
    day = time.cast("date")
    micros_since_midnight = (
        (time - day.cast("timestamp_ntz")) * to_micros(SECOND)
    ).cast("long")
    return F.unix_date(day) * to_micros(DAY) + micros_since_midnight


def floor_to(value: Column, step: int) -> Column:
    """Round `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_time(time: Column, step: timedelta) -> Column:
    """Round `time` down to a multiple of `step`, which must be a whole number of seconds that divides a day evenly."""
    if step % SECOND or DAY % step:
        raise ValueError(f"{step} does not divide a day into periods of whole seconds")
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + F.lit(step) * F.floor(
        seconds_between(midnight, time) / (step // SECOND)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def overlaps_days(
    start: Column, end: Column, days: Sequence[str], margin: timedelta = timedelta(0)
) -> Column:
    """Return whether the range from `start` to `end` overlaps any of `days` (ISO dates), each padded by `margin`.

    Uses only comparisons with literals, so predicate pushdown can skip files outside those days.
    """
    if not days:
        return F.lit(False)
    if len(days) > 1:
        return overlaps_days(start, end, days[::2], margin) | overlaps_days(
            start, end, days[1::2], margin
        )
    midnight = F.lit(days[0]).cast("timestamp_ntz")
    return (end >= midnight - F.lit(margin)) & (start < midnight + F.lit(DAY + margin))


def utc_now() -> Column:
    """Return the query start time in UTC. In a stream, this is the micro-batch timestamp, which is stable on retry."""
    return after_epoch(F.unix_micros(F.current_timestamp()))
