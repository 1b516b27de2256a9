"""Test timestamp, rounding and UUID expressions against Python reference implementations."""

import itertools
import random
import re
import uuid
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
from pyspark.sql.functions import col

from clickledger.functions import times, uuids
from clickledger.functions.measures import conversion_rate_pct, rounded_ratio
from tests.odd_tables import EDGE_CASE_TIMESTAMPS
from tests.support import at, collect_records

TIMESTAMP_TEXT = "2025-06-24 10:20:30"


def evaluate_expression(spark, expression, **columns) -> list:
    result = spark.createDataFrame(pa.table(columns)).select(expression.alias("value"))
    return [row["value"] for row in collect_records(result)]


def parse_timestamp_strict(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.split("[- :]", text)))
    except ValueError:
        return None


def test_parse_timestamp_requires_exact_format(spark):
    texts = [
        *EDGE_CASE_TIMESTAMPS,
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2024-02-29 00:00:00",
    ]
    for positions in itertools.combinations(range(len(TIMESTAMP_TEXT)), 2):
        for replacements in itertools.product([*"09 :-+.TZ\t\x7fé", ""], repeat=2):
            mutations = dict(zip(positions, replacements))
            texts.append(
                "".join(mutations.get(*item) for item in enumerate(TIMESTAMP_TEXT))
            )
    parsed = evaluate_expression(spark, times.parse_timestamp(col("text")), text=texts)
    assert [
        text for text, ts in zip(texts, parsed) if ts != parse_timestamp_strict(text)
    ] == []


def test_parse_iso_timestamp_truncates_fractional_seconds(spark):
    texts = [
        "2025-06-24T10:20:30.999Z",
        "2025-06-24 10:20:30Z",
        "2025-06-24T10:20:30+01:00",
    ]
    parsed = evaluate_expression(
        spark, times.parse_iso_timestamp(col("text")), text=texts
    )
    assert parsed == [at(TIMESTAMP_TEXT), at(TIMESTAMP_TEXT), None]


def test_timestamp_parse_and_format_round_trip(spark):
    texts = [
        text
        for text in [*EDGE_CASE_TIMESTAMPS, "0001-01-01 00:00:00"]
        if parse_timestamp_strict(text)
    ]
    round_trip = times.format_timestamp(times.parse_timestamp(col("text")))
    assert evaluate_expression(spark, round_trip, text=texts) == texts


def test_ratios_round_exact_ties_away_from_zero(spark):
    pairs = list(
        itertools.product([*range(-210, 211), 2**40 + 1], [1, 3, 8, 200, -200, 1000])
    )
    numerators, denominators = map(list, zip(*pairs))
    ratios = evaluate_expression(
        spark,
        rounded_ratio(col("top"), col("bottom")),
        top=numerators,
        bottom=denominators,
    )
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert ratios == [float(value) for value in expected]


def test_conversion_rate_is_null_for_zero_clicks_and_does_not_overflow(spark):
    rate = conversion_rate_pct("conversions", "clicks")
    rates = evaluate_expression(
        spark, rate, conversions=[10, 3, 5, 2**62], clicks=[413, 0, 4, 2**62]
    )
    assert rates == [2.42, None, 125.0, 100.0]


def test_extracts_timestamp_and_node_from_uuid(spark):
    rng = random.Random(1)
    ids = [uuid.UUID(int=rng.getrandbits(128), version=1) for _ in range(200)]
    texts = [rng.choice([str(id_), str(id_).upper()]) for id_ in ids]
    epoch_offset_seconds = int((at("1970-01-01") - at("1582-10-15")).total_seconds())
    seconds = evaluate_expression(
        spark, uuids.uuid_to_unix_seconds(col("text")), text=texts
    )
    nodes = evaluate_expression(spark, uuids.uuid_node(col("text")), text=texts)
    assert seconds == [id_.time // 10**7 - epoch_offset_seconds for id_ in ids]
    assert nodes == [f"{id_.node:012x}" for id_ in ids]
