"""Test shared-key detection and similarity linking within buckets against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from clickledger.llm import linking, shared_keys
from clickledger.llm.jaccard import JaccardMatchConfig
from clickledger.llm.ragged import parity_sketches, mix64, stable_argsort
from tests.llm.support import reference_components
from tests.support import rows

RECORD_DTYPE = np.dtype([("owner", "i8"), ("value", "i8")])


def test_stable_argsort_matches_numpy_for_small_and_large_values():
    for upper_bound in (5, 2**62):
        values = np.random.default_rng(1).integers(0, upper_bound, 1000)
        assert (stable_argsort(values) == np.argsort(values, kind="stable")).all()


def test_finds_exactly_the_keys_with_multiple_owners(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(30), rng.randrange(4000)) for _ in range(3000)]
    pairs += [(owner, -1) for owner in range(1500)] + [(7, -2)] * 500
    owners = defaultdict(set)
    for owner, value in pairs:
        owners[value].add(owner)
    record_dtype = RECORD_DTYPE

    def hash_batches(batches):
        for batch in batches:
            records = np.zeros(len(batch), record_dtype)
            records["owner"], records["value"] = batch.columns
            yield mix64(records["value"]), records

    df = spark.createDataFrame(pairs, "owner long, value long").repartition(4)
    actual = shared_keys.find_shared_keys(df, hash_batches, record_dtype, len(pairs))
    assert set(rows(actual, "owner", "value")) == {
        p for p in pairs if len(owners[p[1]]) > 1
    }


def test_hot_key_does_not_skew_partitions():
    partition_sizes = Counter()
    for batch_index in range(60):
        records = np.zeros(300, RECORD_DTYPE)
        records["owner"] = records["value"] = np.arange(300) + 300 * batch_index
        records["value"][:100] = -1
        for partitioned in shared_keys._partition_records(
            mix64(records["value"]), records, 30
        ):
            for row in partitioned.to_pylist():
                partition_sizes[row["lane"]] += len(row["records"])
    assert max(partition_sizes.values()) < 3 * partition_sizes.total() / 30


def test_single_large_bucket_yields_exact_components(spark, monkeypatch):
    """Link chains of sets in which only close neighbours are similar, using many small blocks."""
    monkeypatch.setattr(linking, "BLOCK_MEMBERS", 16)
    monkeypatch.setattr(linking, "NEAREST_PARTNERS", 1)
    starts = random.Random(1).sample(range(400), 130)
    hash_sets = [np.sort(mix64(np.arange(start, start + 40))) for start in starts]
    sketches = [
        parity_sketches(hashes, np.array([40]), np.array([4])) for hashes in hash_sets
    ]
    columns = {
        "node": range(len(hash_sets)),
        "size": [40] * len(hash_sets),
        "sketch": [sketch.tobytes() for sketch in sketches],
        "content": [hashes.tobytes() for hashes in hash_sets],
    }
    items = spark.createDataFrame(pa.table(columns))
    config = JaccardMatchConfig()
    similarity = linking.Similarity(lambda _: items, config.allowance, config.verify)
    actual = linking.find_similarity_components(
        items.selectExpr("0 bucket", "node", "true leads"), similarity
    )

    edges = [
        (a, b)
        for a, b in combinations(range(130), 2)
        if abs(starts[a] - starts[b]) <= 5
    ]
    assert rows(actual) == [
        (n, root)
        for n, root in enumerate(reference_components(130, edges))
        if n != root
    ]
