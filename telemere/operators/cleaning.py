"""Parse and validate raw records into readings. All transformations support batch and streaming and never shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemere.functions.evaluation import evaluated_once
from telemere.functions.payloads import (
    extract_raw_field,
    is_malformed,
    parse_line_records,
    parse_message_envelope,
    parse_message_measure,
    parse_message_percentage,
    parse_message_record,
)
from telemere.functions.times import (
    parse_event_time,
    parse_other_forms,
    parse_utc_time,
    utc_now,
)
from telemere.schemas import HEALTH_RECORD_SCHEMA, WIDE_RECORD_SCHEMA

ACCEPTED = "ok"


def with_day(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add the `day` partition column, derived from `time_col`."""
    return df.withColumn("day", F.col(time_col).cast("date"))


def with_ingest_time(readings: DataFrame) -> DataFrame:
    """Add `ingest_time`, constant within a batch, just before the trailing `day` column."""
    return readings.select(
        *readings.drop("day").columns, utc_now().alias("ingest_time"), "day"
    )


def type_records(records: DataFrame) -> DataFrame:
    """Parse `event_time` in place and add `day`. Unparseable timestamps become null; no rows are dropped."""
    return with_day(
        records.withColumn(
            "event_time", evaluated_once(parse_event_time(F.col("event_time")))
        )
    )


def is_valid_reading() -> Column:
    """Check that a typed record has a non-null `sensor_id` and `event_time`. Measures may be null."""
    return F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull()


def clean_records(records: DataFrame) -> DataFrame:
    """Return the valid readings from wide records. IDs are not trimmed; duplicates and extra columns are kept."""
    return type_records(records).filter(is_valid_reading())


def _parse_messages(
    messages: DataFrame,
    keep: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    schema: StructType = WIDE_RECORD_SCHEMA,
) -> DataFrame:
    """Parse the messages and apply `transform`, then re-parse the raw text for the rare values that need it.

    Expanding the struct with a generator ensures each message is parsed once, however many fields are filtered on.
    """
    payload = F.col("msg_value")
    raw_text = F.col("_text")
    fields = F.inline(F.array(parse_message_record(payload, schema)))
    records = messages.select(*keep, payload.cast("string").alias("_text"), fields)
    measures = {
        name: parse_message_measure(name, raw_text)
        for name in ("temperature", "humidity")
    }
    return (
        transform(records)
        .withColumns(
            {"sensor_id": extract_raw_field("sensor_id", raw_text), **measures}
        )
        .drop(raw_text)
    )


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into one wide record, with the `keep` columns first."""
    return _parse_messages(messages, keep, lambda records: records)


def extract_message_readings(
    messages: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Extract the valid readings from messages, with the `keep` columns first."""
    return _parse_messages(messages, keep, clean_records)


def extract_health_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the valid readings with `battery` and `firmware`, which are null if missing or of the wrong type."""

    def clean_health_records(records: DataFrame) -> DataFrame:
        raw_text = F.col("_text")
        health_cols = {
            "battery": parse_message_percentage("battery", raw_text),
            "fw": extract_raw_field("fw", raw_text),
        }
        return (
            clean_records(records)
            .withColumns(health_cols)
            .withColumnRenamed("fw", "firmware")
        )

    return _parse_messages(messages, keep, clean_health_records, HEALTH_RECORD_SCHEMA)


def _parse_lines(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    raw_text = F.col("line_text")
    fallback_records = F.array_repeat(
        F.lit(None), (F.btrim(raw_text, F.lit(" \t\r")) != "").cast("int")
    )
    records = lines.select(
        *keep,
        raw_text,
        F.posexplode(F.coalesce(parse_line_records(raw_text), fallback_records)),
    )
    return records.select(*keep, raw_text, "pos", "col.*")


def _restore_raw_values(records: DataFrame, *field_names: str) -> DataFrame:
    raw_values = {
        name: extract_raw_field(name, F.col("line_text"), F.col("pos"))
        for name in field_names
    }
    return records.withColumns(raw_values).drop("line_text", "pos")


def decode_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode a table of lines into wide records as the landing folder reader would, with the `keep` columns first."""
    return _restore_raw_values(_parse_lines(lines, keep), "sensor_id", "event_time")


def extract_line_readings(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract the valid readings from a table of lines, matching the result of loading the source files."""
    return _restore_raw_values(clean_records(_parse_lines(lines, keep)), "sensor_id")


def _validation_status(
    malformed: Column, sensor_id: Column, event_time: Column
) -> Column:
    return (
        F.when(sensor_id.isNotNull() & event_time.isNotNull(), ACCEPTED)
        .when(malformed, "malformed")
        .when(sensor_id.isNull(), "missing_sensor_id")
        .otherwise("bad_event_time")
    )


def message_outcomes(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a `reason` per message: `ok`, or the first validation rule it fails. Measures are not decoded."""
    envelope = F.col("envelope")
    reason = _validation_status(
        is_malformed(envelope),
        envelope["sensor_id"],
        parse_event_time(envelope["event_time"]),
    )
    parsed_df = messages.select(
        *keep,
        evaluated_once(parse_message_envelope(F.col("msg_value"))).alias("envelope"),
    )
    return parsed_df.select(*keep, reason.alias("reason"))


def triage_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the typed record and `reason` for each message, keeping `msg_value` for rejected messages only.

    Only rejected messages are parsed a second time, to distinguish malformed JSON from a missing field.
    """
    typed_df = type_records(decode_messages(messages, [*keep, "msg_value"]))
    reason = _validation_status(
        is_malformed(parse_message_envelope(F.col("msg_value"))),
        F.col("sensor_id"),
        F.col("event_time"),
    )
    return typed_df.withColumns(
        {"reason": reason, "msg_value": F.when(~is_valid_reading(), F.col("msg_value"))}
    )


def recover_records(records: DataFrame) -> DataFrame:
    """Recover readings rejected only for using a known alternative timestamp format, recorded in `time_form`."""
    parsed_df = records.filter(F.col("sensor_id").isNotNull()).withColumn(
        "parsed", evaluated_once(parse_other_forms(F.col("event_time")))
    )
    recovered_df = parsed_df.withColumns(
        {name: F.col("parsed")[name] for name in ("event_time", "time_form")}
    )
    return with_day(recovered_df.drop("parsed").filter(is_valid_reading()))


def clean_mixed_records(records: DataFrame) -> DataFrame:
    """Return the valid readings from wide and long records, tagged by `layout`. Records with a `sensor_id` are wide."""

    def select_by_layout(wide_value: Column, long_value: Column) -> Column:
        return F.when(F.col("sensor_id").isNotNull(), wide_value).otherwise(long_value)

    def extract_measure(name: str) -> Column:
        return select_by_layout(
            F.col(name), F.when(F.col("type") == name, F.col("value"))
        ).alias(name)

    event_time = select_by_layout(
        parse_event_time(F.col("event_time")), parse_utc_time(F.col("timestamp"))
    )
    typed_df = records.select(
        F.coalesce("sensor_id", "device_id").alias("sensor_id"),
        extract_measure("temperature"),
        extract_measure("humidity"),
        evaluated_once(event_time).alias("event_time"),
        select_by_layout(F.lit("wide"), F.lit("long")).alias("layout"),
    )
    return with_day(typed_df.filter(is_valid_reading()))
