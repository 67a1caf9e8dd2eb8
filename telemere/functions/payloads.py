"""Column expressions for decoding, parsing and serializing JSON message payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from telemere.functions.evaluation import let
from telemere.functions.measures import is_finite
from telemere.functions.times import format_event_time
from telemere.schemas import STRING, WIDE_RECORD_SCHEMA, build_schema

# String fields accept any JSON value, so this schema flags only malformed or non-object payloads as corrupt.
_ENVELOPE_SCHEMA = build_schema(
    sensor_id=STRING, event_time=STRING, _corrupt_record=STRING
)

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_PLAIN_STRING = r'(")[^"\\\x00-\x1f]*+(")'
_PLAIN_NUMBER = r"(-?[1-9])\d*+(?:\.\d++)?+(?=[,}])"
_TYPE_BY_FIRST_CHARACTER = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

_JSON_TOKEN = rf'{_STRING_LITERAL}|[{{}}\[\]:,]|[^"{{}}\[\]:,]++'
_PARSER_STATE_SCHEMA = "struct<depth: int, last_string: string, is_inside: boolean, value: string, found: array<string>>"

# Matches how `from_json` reserializes objects, arrays, overflowing numbers, other floats and negative zero.
_RESERIALIZED_VALUE = r'\A(?:[{\["]|-?\d++\.[\dE-]++\z|0\z)'

_FILE_INFINITY_LITERALS = ("+Infinity", "+INF", "-INF")
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity", *_FILE_INFINITY_LITERALS)


def display_text(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def decode_utf8_or_null(data: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def parse_message_record(
    value: Column, schema: StructType = WIDE_RECORD_SCHEMA
) -> Column:
    """Parse a message. Mistyped fields are null, as are all fields if the payload is not a single JSON object."""
    return F.from_json(decode_utf8_or_null(value), schema)


def extract_raw_field(
    field_name: str, json_text: Column, record_index: Column | int = 0
) -> Column:
    """Return the parsed string field `field_name`, using the raw text in `json_text` for a number, object or array.

    This matches Spark's file source, whereas `from_json` reserializes such values, for example `1.50` as `1.5`.
    The JSON is reparsed only in the rare case that a value looks reserialized.
    """
    raw_value = F.btrim(
        F.get(_extract_raw_values(json_text, field_name), record_index),
        F.lit(" \t\r\n"),
    )
    raw_if_unquoted = let(
        raw_value, lambda value: F.when(~F.left(value, F.lit(1)).isin('"', "'"), value)
    )
    parsed = F.col(field_name)
    starts_with_non_letter = (
        (parsed < "A") | parsed.startswith("[") | parsed.startswith("{")
    )
    looks_reserialized = starts_with_non_letter & (
        F.regexp_instr(parsed, F.lit(_RESERIALIZED_VALUE)) > 0
    )
    return F.coalesce(F.when(looks_reserialized, raw_if_unquoted), parsed)


def _extract_raw_values(json_text: Column, field_name: str) -> Column:
    """Extract the raw text of a field's value from each record in a valid JSON object or array of objects."""

    def consume_token(state: Column, token: Column) -> Column:
        in_record = state["depth"] == 1
        key_matches = (
            F.get_json_object(
                F.concat(F.lit("["), state["last_string"], F.lit("]")), "$[0]"
            )
            == field_name
        )
        value_starts = in_record & (token == ":") & key_matches
        value_ends = in_record & token.isin(",", "}")
        in_value = state["is_inside"] & ~value_ends
        return F.struct(
            state["depth"]
            + F.when(token.isin("{", "["), 1)
            .when(token.isin("}", "]"), -1)
            .otherwise(0),
            F.when(token.startswith('"'), token).otherwise(state["last_string"]),
            value_starts | in_value,
            F.when(value_starts, "")
            .when(in_value, F.concat(state["value"], token))
            .otherwise(state["value"]),
            F.when(
                value_ends & (token == "}"),
                F.array_append(state["found"], state["value"]),
            ).otherwise(state["found"]),
        )

    initial_depth = -F.btrim(json_text, F.lit(" \t\r\n")).startswith("[").cast("int")
    initial_state = F.struct(
        initial_depth, F.lit(""), F.lit(False), F.lit(None), F.array()
    ).cast(_PARSER_STATE_SCHEMA)
    return F.aggregate(
        F.regexp_extract_all(json_text, F.lit(_JSON_TOKEN), 0),
        initial_state,
        consume_token,
    )["found"]


def parse_message_measure(field_name: str, json_text: Column) -> Column:
    """Return a message's parsed measurement `field_name`, or null for infinity literals accepted only in files."""
    is_file_only_literal = F.get_json_object(json_text, f"$.{field_name}").isin(
        *_FILE_INFINITY_LITERALS
    )
    return F.when(
        (F.abs(field_name) == float("inf")) & is_file_only_literal, None
    ).otherwise(F.col(field_name))


def parse_message_percentage(field_name: str, json_text: Column) -> Column:
    """Return a message's parsed field `field_name` if it was a JSON number, or the number in a string such as `87%`.

    The JSON is reparsed only if the value is non-finite, or is null and the message contains a `%` or an escape.
    """
    parsed = F.col(field_name)
    raw_value = F.get_json_object(json_text, f"$.{field_name}")
    digits = F.regexp_extract(raw_value, r"\A([0-9]+)%\z", 1)
    return (
        F.when(is_finite(parsed), parsed)
        .when(
            parsed.isNotNull(), F.when(~raw_value.isin(*_NON_FINITE_LITERALS), parsed)
        )
        .when(
            json_text.contains("%") | json_text.contains("\\"),
            digits.try_cast("double"),
        )
    )


def parse_message_envelope(value: Column) -> Column:
    """Parse a message's `sensor_id` and `event_time` into a struct that `is_malformed` can check."""
    return F.from_json(
        decode_utf8_or_null(value),
        _ENVELOPE_SCHEMA,
        {"columnNameOfCorruptRecord": "_corrupt_record"},
    )


def is_malformed(envelope: Column) -> Column:
    """Return whether the message is not a single complete JSON object."""
    return envelope.isNull() | envelope["_corrupt_record"].isNotNull()


def parse_line_records(line: Column, schema: StructType = WIDE_RECORD_SCHEMA) -> Column:
    """Parse a line as Spark's JSON file source does: one record per object, standalone or in an array.

    Any other line yields null. So does an array containing a null, whose other elements `from_json` alone would keep.
    """
    parsed = F.from_json(line, ArrayType(schema))
    return let(
        parsed,
        lambda records: F.when(
            F.forall(records, lambda record: record.isNotNull()), records
        ),
    )


def to_message_template(value: Column) -> Column:
    """Reduce a message to a template by emptying plain strings and truncating numbers to one digit.

    Fields, types and syntax errors are preserved. Most messages in a topic share a few templates, and building a
    template is much cheaper than parsing.
    """
    field_pattern = rf"{_STRING_LITERAL}(?:(: ?)(?:{_PLAIN_STRING}|{_PLAIN_NUMBER}))?"
    return F.regexp_replace(decode_utf8_or_null(value), field_pattern, '"$1"$2$3$4$5')


def field_types(value: Column) -> Column:
    """Return an array of (`field_name`, `json_type`), one per distinct top-level field, or null for a non-object.

    In a map of strings, `"17"` and `17` are indistinguishable. Every string is therefore prefixed with `s` before
    parsing, so a value's first character identifies its type. Unlike `parse_json`, this also handles duplicate keys.
    """
    prefixed_json = F.regexp_replace(
        decode_utf8_or_null(value), _STRING_LITERAL, '"s$1"'
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    type_lookup = F.create_map(
        *[F.lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair]
    )

    def infer_json_type(text: Column) -> Column:
        matched_type = F.try_element_at(type_lookup, F.substring(text, 1, 1))
        return F.when(text.isNull(), "null").otherwise(
            F.coalesce(matched_type, F.lit("number"))
        )

    def describe_fields(fields: Column) -> Column:
        return F.transform(
            F.array_distinct(F.map_keys(fields)),
            lambda key: F.struct(
                F.substr(key, F.lit(2)).alias("field_name"),
                infer_json_type(fields[key]).alias("json_type"),
            ),
        )

    return let(
        F.from_json(prefixed_json, "map<string,string>", strict_options),
        describe_fields,
    )


def to_wide_json(
    sensor_id: Column, temperature: Column, humidity: Column, event_time: Column
) -> Column:
    """Serialize a reading as the wide-format JSON that the ingestion jobs accept. Null measurements are omitted."""
    values = (sensor_id, temperature, humidity, format_event_time(event_time))
    return F.to_json(
        F.struct(
            *[
                value.alias(name)
                for name, value in zip(WIDE_RECORD_SCHEMA.names, values)
            ]
        )
    )
