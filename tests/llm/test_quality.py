"""Test rule results against a Python reference, and policies and ablations against rule results."""

import random
import re
from collections import Counter

from clickledger.llm import quality, queries
from tests.llm.support import make_corpus, random_text, split_words
from tests.support import assert_same_rows, physical_plan, collect_records, rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_sample_metrics_and_verdicts(spark, sample_dir, sample_rows):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        rows(verdicts, *BASE_COLUMNS, "base_failed"),
        [reference_quality_metrics(*row) for row in sample_rows],
    )
    assert verdicts.filter("base_failed AND kept").isEmpty()
    labelled = verdicts.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        rows(labelled.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark, odd_rows):
    rng = random.Random(2)
    parts = ["a ", "a ", "b\n", "<#> "]
    repetitive = [
        (n, "".join(rng.choices(parts[: 2 + n % 3], k=n // 3))) for n in range(150)
    ]
    input_rows = odd_rows + repetitive
    verdicts = quality.apply_policy(
        quality.compute_rule_results(make_corpus(spark, input_rows))
    )
    assert_same_rows(
        rows(verdicts, *BASE_COLUMNS, "base_failed"),
        [reference_quality_metrics(*row) for row in input_rows],
    )


def test_each_rule_sets_its_own_bit(spark):
    # One synthetic low-quality text per rule.
    clean = random_text(random.Random(3), 300)
    words = clean.split()
    failing_texts = {
        "few_words": "hello there.",
        "repeated_windows": f"{clean} {clean}",
        "symbols": " | ".join(words),
        "duplicate_lines": clean + "\nmenu" * 5,
        "short_words": " ".join(clean),
        "long_words": " ".join(word * 5 for word in words),
        "few_letters": " ".join(map(str, range(1000, 1300))),
        "shouting": clean.upper(),
        "small_vocabulary": " ".join(random.Random(4).choices(words[:9], k=300)),
        "no_sentences": clean,
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    texts = [failing_texts[name] for name in quality.RULES] + [
        clean.replace("e ", "e. ")
    ]
    *failures, (_, clean_bits) = rows(
        quality.compute_rule_results(make_corpus(spark, enumerate(texts))),
        "doc_id",
        "failure_bits",
    )
    assert all(bits >> position & 1 for position, bits in failures)
    assert clean_bits == 0


def test_ablations_match_toggling_each_rule(spark, sample_dir):
    verdicts = queries.quality_verdicts(spark, sample_dir)
    failure_bits = [bits for (bits,) in rows(verdicts, "failure_bits")]
    masks = {policy.version: policy.mask for policy in quality.POLICIES}
    report = collect_records(quality.compute_ablations(verdicts))
    assert len(report) == len(masks) * len(quality.RULES)
    for row in report:
        mask, bit = masks[row["policy"]], quality.RULE_BITS[row["rule"]]
        assert row["failing_docs"] == sum(bool(bits & bit) for bits in failure_bits)
        assert row["kept_docs"] == sum(not bits & mask for bits in failure_bits)
        assert row["kept_docs_if_toggled"] == sum(
            not bits & (mask ^ bit) for bits in failure_bits
        )


def test_filter_preserves_input_columns_and_values(spark, odd_rows):
    docs = make_corpus(spark, odd_rows)
    filtered = quality.filter_documents(docs)
    assert filtered.columns == docs.columns
    expected = [(*row, "extra") for row in odd_rows if len(split_words(row[1])) >= 20]
    assert_same_rows(rows(filtered, "doc_id", "text", "kept"), expected)


def test_filter_computes_metrics_once_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    plan = physical_plan(
        quality.filter_documents(queries.read_documents(spark, sample_dir))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert not re.search("Condition : .*split", plan)


def test_empty_input_returns_no_rows(spark):
    rule_results = quality.compute_rule_results(make_corpus(spark, []))
    assert (
        rows(quality.apply_policy(rule_results))
        == rows(quality.compute_ablations(rule_results))
        == []
    )
