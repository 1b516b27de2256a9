"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from clickledger.llm import queries
from clickledger.llm.jaccard import (
    JaccardMatchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.support import (
    reference_components,
    make_corpus,
    min_id_per_component,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, rows


def shingles(text, size):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)
    } - {()}


def reference_clusters(input_rows, config=JaccardMatchConfig()):
    shingle_sets = [shingles(text, config.words) for _, text in input_rows]

    def is_similar(left, right):
        if not left or 2 * min(len(left), len(right)) < max(len(left), len(right)):
            return False
        overlap = len(left & right)
        return 100 * overlap >= config.percent * (len(left) + len(right) - overlap)

    pairs = combinations(range(len(shingle_sets)), 2)
    roots = reference_components(
        len(shingle_sets),
        [(a, b) for a, b in pairs if is_similar(shingle_sets[a], shingle_sets[b])],
    )
    ids = [row[0] for row in input_rows]
    sizes = Counter(roots)
    return list(
        zip(
            ids,
            map(len, shingle_sets),
            min_id_per_component(ids, roots),
            [sizes[r] - 1 for r in roots],
        )
    )


def make_borderline_texts():
    """Generate near-threshold variants across size bands, texts sharing a passage, and tiny texts."""
    rng, texts = random.Random(1), []
    for length in (*range(5, 40), 64, 68, 130, 260, 530):
        words = random_text(rng, length).split()
        min_match_words = -(-3 * (length - 4) // 4) + 4
        texts += [words, words[:min_match_words], words[1 - min_match_words :]]
    original = random_text(rng, 90).split()
    passage = random_text(rng, 40).split()
    for _ in range(120):
        texts.append(
            [random_text(rng, 1) if rng.random() < 0.03 else word for word in original]
        )
        texts.append(passage + random_text(rng, rng.randint(3, 30)).split())
        texts.append(rng.choices(["a", "B", "b", "É", "é"][:3], k=rng.randint(1, 12)))
    rng.shuffle(texts)
    return list(enumerate([*map(" ".join, texts), "É", "é"], 100))


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    assert_same_rows(
        rows(queries.document_near_duplicates(spark, sample_dir)),
        reference_clusters(sample_rows),
    )


@pytest.mark.parametrize(
    "measure", [JaccardMatchConfig(), JaccardMatchConfig(words=2, percent=55)], ids=str
)
def test_borderline_and_edge_case_rows_match_reference(spark, odd_rows, measure):
    input_rows = odd_rows + make_borderline_texts()
    clusters_df = cluster_near_duplicates(make_corpus(spark, input_rows), measure)
    assert_same_rows(rows(clusters_df), reference_clusters(input_rows, measure))


def test_keeps_one_row_per_cluster(spark):
    text = random_text(random.Random(1), 80)
    other_text = random_text(random.Random(2), 80)
    expected = [
        (2, text + " more"),
        (5, other_text),
        (6, None),
        (7, None),
        (None, "alone"),
    ]
    docs = make_corpus(
        spark, [*expected, (None, text), (3, text), (5, text), (5, other_text)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text", "row_key") == [
        (*row, "extra") for row in expected
    ]


def test_empty_input(spark):
    assert rows(cluster_near_duplicates(make_corpus(spark, []))) == []


def test_duplicate_rows_are_verified_only_once(spark):
    verify_calls = spark.sparkContext.accumulator(0)

    class CountingMatchConfig(JaccardMatchConfig):
        def verify(self, shingles, candidates):
            verify_calls.add(1)
            return super().verify(shingles, candidates)

    text = random_text(random.Random(4), 100)
    docs = make_corpus(spark, [(1, text), (None, f"{text} more")] * 200)
    assert (
        rows(cluster_near_duplicates(docs, CountingMatchConfig()), "component_id")
        == [(1,)] * 400
    )
    assert verify_calls.value == 1
