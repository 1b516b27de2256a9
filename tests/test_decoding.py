"""Tests for message payload decoding, using Python's JSON parser as the reference.

All payloads are synthetic, and most of them are deliberately corrupted.
"""

import json
import random
from collections import Counter

import pytest

from clickledger.operators.events import arrival_class, decode, validate
from clickledger.operators.schema_drift import profile_field_types, repaired_events
from clickledger.schema import EVENT
from tests.odd_tables import MALFORMED_PAYLOADS, JSON_FIELD_OVERRIDES
from tests.support import event, make_message, collect_records, rows

VALID_PAYLOAD = json.dumps(event()).encode()
INTEGER_BITS = {"int": 31, "bigint": 63}
JSON_TYPE_NAMES = {
    int: "integer",
    float: "decimal",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
EDGE_CASE_JSON_FIELDS = [
    '"bid": -0',
    '"bid": 2147483647',
    '"bid": -2147483649',
    '"bid": ""',
    '"bid": 01',
    '"job_id": -9223372036854775808',
    '"job_id": 9223372036854775808',
    '"job_id": {"a": 1, "a": 2}',
    '"job_id": 1e400',
    '"job\\u005fid": 7',
    '"custom_track": "cl\\u0069ck \\"\\\\ \\ud83d\\ude00"',
    '"custom_track": "bad \\x escape"',
    '"custom_track": "raw\ttab"',
    '"custom_track": true',
    '"custom_track": NaN',
    *(
        f'"ts": {literal}'
        for literal in ("Infinity", "-Infinity", "+INF", "-INF", "-NaN", "NaN1")
    ),
    '"other": +Infinity',
    '"ts": [NaN], "custom_track": "NaN"',
    '"create_time": "\\"NaN\\""',
    '"ts": [1.5]',
    '"bid": "#4"',
    '"bid#": 4, "ts": 4',
    '"": 1',
    '"a \\": \\"b": "\\": 1"',
    f'"note": "{"long " * 10_000}"',
    '"bid": 1.0, "custom_track": ' + json.dumps('é"' * 50_000),
    '"ts": null,',
]


def with_member(member: str) -> bytes:
    return VALID_PAYLOAD[:-1] + f", {member}}}".encode()


@pytest.fixture(scope="module")
def payloads() -> list[bytes | None]:
    cases = [
        *MALFORMED_PAYLOADS,
        *map(with_member, JSON_FIELD_OVERRIDES + EDGE_CASE_JSON_FIELDS),
    ]
    cases += [
        VALID_PAYLOAD + suffix
        for suffix in (
            b"",
            b" \r\n",
            b"x",
            b"}",
            b",",
            b"]}",
            VALID_PAYLOAD,
            b"," + VALID_PAYLOAD,
        )
    ]
    cases += [
        prefix + VALID_PAYLOAD for prefix in (b"\n ", b"\xef\xbb\xbf", b"1,", b"\x00")
    ]
    cases += [
        b"[" + VALID_PAYLOAD + b"]",
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.decode().encode("utf-16"),
    ]
    cases += [VALID_PAYLOAD[:length] for length in range(len(VALID_PAYLOAD))]
    rng = random.Random(1)
    for _ in range(5000):
        corrupted = bytearray(VALID_PAYLOAD)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(corrupted))
            replacement = rng.choices(b'"\\{}[],: 01.e-\n\xff', k=rng.randrange(2))
            corrupted[start : start + rng.randrange(3)] = replacement
        cases.append(bytes(corrupted))
    return cases


@pytest.fixture
def messages_of(frame):
    return lambda values: frame(
        "tracking_messages", [make_message(*item) for item in enumerate(values)]
    )


def only_nan(constant: str) -> float:
    if constant != "NaN":
        raise ValueError(f"{constant} is not JSON")
    return float(constant)


def json_object(payload: bytes | None) -> dict | None:
    try:
        value = json.loads((payload or b"").decode(), parse_constant=only_nan)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode_value_strict(value, data_type: str):
    if data_type == "string":
        return value if value is None or isinstance(value, str) else json.dumps(value)
    limit = 2 ** INTEGER_BITS[data_type]
    return value if type(value) is int and -limit <= value < limit else None


def test_decoding_matches_strict_parser(messages_of, payloads):
    decoded_records = collect_records(decode(messages_of(payloads)))
    assert len(decoded_records) == len(payloads)
    for row in decoded_records:
        parsed = json_object(row["msg_value"]) or {}
        expected = {
            name: decode_value_strict(parsed.get(name), data_type)
            for name, data_type in EVENT.items()
        }
        assert {name: row[name] for name in EVENT} == expected, row["msg_value"]


def test_string_field_preserves_raw_json_of_non_string_values(messages_of):
    values = [
        "1.50",
        "1e400",
        "-0",
        "2E+3",
        '[1.50,"#1","a#\\"#"]',
        '{"a#":1e2,"b":null}',
        "false",
    ]
    decoded_df = decode(
        messages_of([with_member(f'"create_time": {value}') for value in values])
    )
    assert rows(decoded_df, "msg_offset", "create_time") == list(enumerate(values))


def test_field_types_match_strict_parser(messages_of, payloads):
    expected = Counter()
    for parsed in map(json_object, payloads):
        if parsed is not None:
            expected.update(
                (name, JSON_TYPE_NAMES[type(value)]) for name, value in parsed.items()
            )
            expected.update((name, "missing") for name in EVENT if name not in parsed)
    actual = rows(
        profile_field_types(messages_of(payloads)),
        "field_name",
        "json_kind",
        "messages",
    )
    assert {(name, json_type): count for name, json_type, count in actual} == expected


def test_deeply_nested_json_is_rejected_without_failing_job(messages_of):
    nested_payloads = [
        with_member(f'"{name}": ' + "[" * 200_000) for name in ("ts", "bid", "other")
    ]
    assert (
        rows(validate(messages_of(nested_payloads)), "reason") == [("unreadable",)] * 3
    )


def test_rejected_message_has_first_failure_reason_and_raw_payload(messages_of):
    values = [
        b"{}",
        event("soon", "view", job_id=None),
        event("soon", "view"),
        event(track="Click"),
    ]
    values = [
        value if isinstance(value, bytes) else json.dumps(value).encode()
        for value in values
    ]
    assert rows(
        validate(messages_of([*values, VALID_PAYLOAD])),
        "msg_offset",
        "reason",
        "msg_value",
    ) == [
        (0, "unreadable", values[0]),
        (1, "no_job", values[1]),
        (2, "bad_time", values[2]),
        (3, "unknown_track", values[3]),
        (4, None, None),
    ]


def test_arrival_class_uses_millisecond_precision(frame):
    messages = [
        make_message(n, event(), delay=delay)
        for n, delay in enumerate([-0.001, 0, 600, 600.001])
    ]
    decoded_df = decode(
        frame("tracking_messages", [*messages, make_message(4, b"oops")])
    )
    classes = rows(decoded_df.select("msg_offset", arrival_class()))
    assert [name for _, name in classes] == [
        "early",
        "timely",
        "timely",
        "late",
        "no_time",
    ]


def test_only_whole_numbers_are_repaired(messages_of):
    repairable = {"4.0": 4, "-40.000": -40, "0.0": 0, '"007"': 7, '"-3"': -3}
    unrepairable = [
        "1.5",
        "4e0",
        "4.0e0",
        "true",
        "NaN",
        '"4.0"',
        '" 4"',
        '"+4"',
        '"٣"',
        "[4]",
    ]
    values = [*repairable, *unrepairable, "2147483648.0", '"2147483648"']
    repaired_df = repaired_events(
        messages_of([with_member(f'"bid": {value}') for value in values])
    )
    assert rows(repaired_df, "msg_offset", "bid") == list(
        enumerate(repairable.values())
    )
