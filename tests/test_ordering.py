"""Tests for global indexes and running sums over range partitions, against a Python reference."""

import random
from collections import Counter

from pyspark.sql.functions import asc_nulls_last, col

from clickledger.operators.ordering import (
    with_global_index,
    with_running_sum,
    range_partition,
)
from clickledger.session import materialize, session_settings
from tests.support import rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_global_index_is_contiguous_across_partitions(spark):
    rng = random.Random(1)
    values = [rng.choice([7, None, rng.randrange(1000)]) for _ in range(3000)]
    unsorted_df = spark.createDataFrame([(value,) for value in values], "value int")
    with session_settings(spark, NO_COALESCE_CONF):
        result = rows(
            with_global_index(unsorted_df, [asc_nulls_last("value")], "place"),
            "place",
            "value",
        )
    assert result == list(
        enumerate(sorted(values, key=lambda value: (value is None, value)))
    )


def test_running_sum_is_correct_when_hot_key_spans_partitions(spark):
    rng = random.Random(2)
    entries = [
        (rng.choice([0, rng.randrange(9)]), n, rng.randint(-5, 9)) for n in range(3000)
    ]
    unsorted_df = spark.createDataFrame(
        rng.sample(entries, 3000), "key int, step int, amount int"
    )
    with session_settings(spark, NO_COALESCE_CONF):
        partitioned_df = materialize(range_partition(unsorted_df, ["key", "step"]))
    balances, expected = Counter(), []
    for key, step, amount in entries:
        balances[key] += amount
        expected.append((step, balances[key]))
    result_df = with_running_sum(
        partitioned_df, ["key"], ["step"], col("amount"), "balance"
    )
    assert rows(result_df, "step", "balance") == expected
    assert max(Counter(rows(partitioned_df, "slice")).values()) < len(entries) / 4
