"""Serialize tracking messages to JSON, and parse and validate untrusted payloads.

There are two parsers, both built on Spark's `from_json`. `parse_typed` is the fast path, and is
sufficient for messages that pass `is_flat_and_well_typed`. The few others also go through
`parse_raw`, which validates the entire payload and preserves each value's original representation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    greatest,
    is_valid_utf8,
    left,
    length,
    lit,
    map_entries,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    struct,
    to_json,
    transform,
    when,
)

from clickledger.schema import EVENT, Fields, to_ddl

INTEGER_FIELDS: Fields = {
    name: dtype for name, dtype in EVENT.items() if dtype != "string"
}
TEXT_FIELDS = [name for name in EVENT if name not in INTEGER_FIELDS]

# Internal parser fields, namespaced to avoid collisions with fields sent by producers.
CORRUPT_RECORD_COLUMN = "clickledger:fault"
ENVELOPE_FIELD = "clickledger:envelope"

# Token patterns. They assume the input is valid JSON.
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
NUMBER_PATTERN = r"-?\d[-+.\deE]*+|NaN"
INTEGER_PATTERN = r"-?\d+"

# Matches, by prefix or in full, text that Spark may have produced from a non-string value.
REFORMATTED_VALUE_PATTERN = r'\A(?:["\[]|-?(?:Infinity|[\d.]++(?:E-?\d++)?\z))'

# The marker that `_add_type_markers` adds to strings and numbers, and the placeholder that
# `mask_json_values` substitutes for their content.
STRING_MARKER = "#"
MASK_CHAR = "0"


def encode_key() -> Column:
    """Return `job_id` as a string message key, which preserves event order within each job."""
    return col("job_id").cast("string")


def encode_value() -> Column:
    """Serialize an event as a JSON object with all eight fields, including nulls."""
    return to_json(struct(*EVENT), {"ignoreNullFields": "false"})


def _parse_json(payload: Column, fields: Fields) -> Column:
    strict_options = dict.fromkeys(
        ("allowSingleQuotes", "allowNonNumericNumbers"), "false"
    )
    options = strict_options | {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    return from_json(
        payload, to_ddl(fields | {CORRUPT_RECORD_COLUMN: "string"}), options
    )


def is_json_object(payload: Column) -> Column:
    """Check whether the payload is valid UTF-8 and consists of exactly one JSON object.

    `from_json` stops after the first value and ignores trailing content. Wrapping the payload in
    an array, followed by a sentinel, forces the parser to consume every character. An unquoted NaN
    is allowed, so it is replaced with a number for this check; infinities are rejected.
    """
    sanitized = replace(payload, lit("NaN"), lit(" 0 "))
    wrapped = concat(
        lit(f'{{"{ENVELOPE_FIELD}":['),
        sanitized,
        lit(f',{{"{ENVELOPE_FIELD}":true}}]}}'),
    )
    parsed = _parse_json(
        wrapped, {ENVELOPE_FIELD: f"array<struct<`{ENVELOPE_FIELD}`: boolean>>"}
    )

    def is_fully_parsed(envelope: Column) -> Column:
        sentinel = get(envelope[ENVELOPE_FIELD], 1)[ENVELOPE_FIELD]
        return envelope[CORRUPT_RECORD_COLUMN].isNull() & sentinel.isNotNull()

    return is_valid_utf8(payload) & exists(array(parsed), is_fully_parsed)


def parse_typed(payload: Column) -> Column:
    """Parse a payload with the event schema. Cheap, and exact if `is_flat_and_well_typed` holds."""
    return _parse_json(payload, EVENT)


def is_flat_and_well_typed(payload: Column, parsed: Column) -> Column:
    """Check whether the payload is a flat object with no trailing content or type mismatches."""
    without_last_byte = (
        payload.cast("binary").substr(lit(1), octet_length(payload) - 1).cast("string")
    )
    ends_at_first_brace = payload.endswith("}") & ~without_last_byte.contains("}")
    maybe_reformatted = greatest(
        *[parsed[name].rlike(REFORMATTED_VALUE_PATTERN) for name in TEXT_FIELDS],
        lit(False),
    )
    return (
        parsed[CORRUPT_RECORD_COLUMN].isNull()
        & ~maybe_reformatted
        & ends_at_first_brace
        & is_valid_utf8(payload)
    )


def _add_type_markers(payload: Column) -> Column:
    """Tag the values in valid JSON so that parsing them as strings preserves type and format.

    Spark would not distinguish "4" from 4, or 4.0 from 4e0. Each string, including field names, is
    therefore suffixed with the marker, and each number becomes a string prefixed with it.
    """
    return regexp_replace(
        payload,
        f'"({STRING_BODY_PATTERN})"|({NUMBER_PATTERN})',
        f'"$1{STRING_MARKER}$2"',
    )


def parse_raw(payload: Column) -> Column:
    """Parse the event fields as type-marked strings, or return null if `is_json_object` fails."""
    fields = {name + STRING_MARKER: "string" for name in EVENT}
    return when(
        is_json_object(payload), _parse_json(_add_type_markers(payload), fields)
    )


def get_raw_text(raw_fields: Column, name: str) -> Column:
    """Return a `parse_raw` field without markers: a string's content, or any other value's JSON."""
    value = raw_fields[name + STRING_MARKER]
    nested_marker_pattern = rf'"{STRING_MARKER}({NUMBER_PATTERN})"|("(?:[^"\\{STRING_MARKER}]++|\\.|{STRING_MARKER}(?!"))*+){STRING_MARKER}(")'
    return (
        when(value.endswith(STRING_MARKER), left(value, length(value) - 1))
        .when(value.startswith(STRING_MARKER), right(value, length(value) - 1))
        .otherwise(regexp_replace(value, nested_marker_pattern, "$1$2$3"))
    )


def _extract_integer(raw_fields: Column, name: str, pattern: str) -> Column:
    digits = regexp_extract(raw_fields[name + STRING_MARKER], rf"\A{pattern}\z", 1)
    return nullif(digits, lit("")).try_cast(INTEGER_FIELDS[name])


def is_json_integer(raw_fields: Column, name: str) -> Column:
    """Check whether a `parse_raw` field is a JSON integer, regardless of magnitude."""
    return _infer_json_type(raw_fields[name + STRING_MARKER]) == "integer"


def parse_strict_integer(raw_fields: Column, name: str) -> Column:
    """Cast a `parse_raw` field to its declared type; null unless it is a JSON integer in range."""
    return _extract_integer(raw_fields, name, f"{STRING_MARKER}({INTEGER_PATTERN})")


def parse_lenient_integer(raw_fields: Column, name: str) -> Column:
    """Like `parse_strict_integer`, but also accepts values such as 4.0 and "4"."""
    from_number = _extract_integer(
        raw_fields, name, rf"{STRING_MARKER}({INTEGER_PATTERN})(?:\.0+)?"
    )
    return coalesce(
        from_number,
        _extract_integer(raw_fields, name, f"({INTEGER_PATTERN}){STRING_MARKER}"),
    )


def mask_json_values(payload: Column) -> Column:
    """Mask strings and digits in valid JSON, so that objects with the same structure are equal.

    Field names are preserved, with `MASK_CHAR` appended.
    """
    key_pattern = rf'("{STRING_BODY_PATTERN})(?="\s*+:)'
    string_pattern = f'("){STRING_BODY_PATTERN}'
    return regexp_replace(
        payload, rf'(?:{key_pattern}|{string_pattern})(")|\d++', rf"$1$2\{MASK_CHAR}$3"
    )


def _infer_json_type(marked_value: Column) -> Column:
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.endswith(STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(marked_value.rlike(rf"\A{STRING_MARKER}{INTEGER_PATTERN}\z"), "integer")
        .otherwise("decimal")
    )


def infer_field_types(masked_json: Column) -> Column:
    """Return each field's `field_name` and `json_kind`, in order, from `mask_json_values` output."""

    def describe_field(entry: Column) -> Column:
        name = left(entry["key"], length(entry["key"]) - len(MASK_CHAR + STRING_MARKER))
        return struct(
            name.alias("field_name"),
            _infer_json_type(entry["value"]).alias("json_kind"),
        )

    field_map = from_json(_add_type_markers(masked_json), "map<string, string>")
    return transform(map_entries(field_map), describe_field)
