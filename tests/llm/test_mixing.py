"""Test that source weights match their definition and that sampling meets the token quotas."""

import math
import random
import re
from collections import Counter

import pytest

from clickledger.llm import queries
from clickledger.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.llm.support import make_corpus, split_words
from tests.support import assert_same_rows, physical_plan, collect_records, rows

SOURCE_TOKENS = {"web": 900_000, "books": 80_000, None: 15_000, "code": 5_000}


def compute_weights(spark, target):
    sizes_df = spark.createDataFrame(
        [*SOURCE_TOKENS.items(), ("unused", 0)], "source string, n_tokens long"
    )
    return {
        row["source"]: row
        for row in collect_records(compute_source_weights(sizes_df, target))
    }


def entropy(weights):
    return -sum(row["weight"] * math.log2(row["weight"]) for row in weights.values())


def max_source_epochs(weights):
    return max(row["quota"] / row["source_tokens"] for row in weights.values())


def test_exponent_achieves_target_entropy(spark):
    weights = compute_weights(spark, MixTarget(entropy_bits=1.5, max_epochs=100))
    powers = {
        source: tokens ** weights["web"]["exponent"]
        for source, tokens in SOURCE_TOKENS.items()
    }
    expected = {
        source: power / sum(powers.values()) for source, power in powers.items()
    }
    assert {source: row["weight"] for source, row in weights.items()} == pytest.approx(
        expected
    )
    assert entropy(weights) == pytest.approx(1.5, abs=1e-5)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights = compute_weights(spark, MixTarget(entropy_bits=1.9, max_epochs=3))
    assert max_source_epochs(weights) == pytest.approx(3, abs=1e-3)
    assert max_source_epochs(weights) <= 3
    assert entropy(weights) < 1.9
    assert sum(row["quota"] for row in weights.values()) == pytest.approx(
        1_000_000, abs=4
    )


def test_downsamples_when_budget_is_unset(spark):
    weights = compute_weights(
        spark, MixTarget(entropy_bits=5, max_epochs=1, budget_share=None)
    )
    assert [row["quota"] for row in weights.values()] == [5_000] * 4


def test_downsampling_respects_minimum_share(spark):
    weights = compute_weights(
        spark, MixTarget(5, max_epochs=1, budget_share=None, least_share=0.5)
    )
    assert sum(row["quota"] for row in weights.values()) == pytest.approx(
        500_000, abs=4
    )
    assert max_source_epochs(weights) == 1


def test_sampling_fills_quotas_epoch_by_epoch(spark):
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["mid"] * 80 + [None] * 20
    docs = make_corpus(
        spark, [(n, "w " * rng.randint(1, 30), s) for n, s in enumerate(sources)]
    )
    total_tokens = sum(len(split_words(text)) for (text,) in rows(docs, "text"))
    mixed_df = mix_sources(docs, block_docs=16)
    sampled_rows = collect_records(mixed_df)
    for source in set(sources):
        source_rows = [row for row in sampled_rows if row["source"] == source]
        assert (
            abs(
                sum(row["n_tokens"] for row in source_rows)
                - source_rows[0]["weight"] * total_tokens
            )
            <= 16
        )
        count_by_doc = Counter(row["doc_id"] for row in source_rows)
        counts = [count_by_doc[n] for n, name in enumerate(sources) if name == source]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
        first_half_tokens = sum(
            row["n_tokens"] for row in source_rows if row["position"] <= 0.5
        )
        assert (
            abs(first_half_tokens - source_rows[0]["weight"] * total_tokens / 2) <= 16
        )

    sampled_keys = sorted((row["doc_id"], row["epoch"]) for row in sampled_rows)
    assert (
        rows(mix_sources(docs.repartition(5), block_docs=16), "doc_id", "epoch")
        == sampled_keys
    )
    assert (
        rows(mix_sources(docs, block_docs=16, seed=1), "doc_id", "epoch")
        != sampled_keys
    )


def test_single_source_samples_edge_case_rows_exactly_once(spark, odd_rows):
    mixed_df = mix_sources(make_corpus(spark, odd_rows))
    expected = [(*row, 0, "extra") for row in odd_rows if split_words(row[1])]
    assert_same_rows(rows(mixed_df, "doc_id", "text", "epoch", "block"), expected)


def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir):
    mixed_df = queries.source_mix(spark, sample_dir)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", physical_plan(mixed_df))
    assert mixed_df.select("source").distinct().count() > 1


def test_empty_input(spark):
    assert rows(mix_sources(make_corpus(spark, []))) == []


def test_zero_quota_samples_no_rows(spark):
    assert (
        rows(
            mix_sources(make_corpus(spark, [(1, "word")]), MixTarget(budget_share=0.1))
        )
        == []
    )


def test_rejects_infeasible_budget():
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, budget_share=3)
    with pytest.raises(ValueError):
        MixTarget(max_epochs=1, budget_share=None, least_share=2)
