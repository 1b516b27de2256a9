"""Test line deduplication against brute-force pairwise edit distances."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import queries
from clickledger.llm.edit_distance import is_within_edit_distance
from clickledger.llm.lines import LineMatchConfig, dedup_lines
from tests.llm.support import (
    reference_components,
    make_corpus,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_records, rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def add_typos(rng, line, max_edits):
    """Return the line with up to `max_edits` random single-character edits."""
    for _ in range(max_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def reference_line_dedup(input_rows, config):
    distinct_lines = sorted(
        {line for _, text in input_rows for line in text.split("\n")}
    )
    lines = [line for line in distinct_lines if split_words(line)]
    pairs = combinations(
        [i for i, line in enumerate(lines) if len(line) >= config.min_chars], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if is_within_edit_distance(lines[a], lines[b], config.max_edits)
    ]
    cluster_by_line = dict(zip(lines, reference_components(len(lines), edges)))
    seen = set()
    for doc_id, text in sorted(input_rows):
        retained_lines = []
        for line in text.split("\n"):
            if line not in cluster_by_line or cluster_by_line[line] not in seen:
                retained_lines.append(line)
                seen.add(cluster_by_line.get(line))
        yield doc_id, "\n".join(retained_lines)


@pytest.mark.parametrize(
    "match", [LineMatchConfig(), LineMatchConfig(max_edits=3, min_chars=7)], ids=str
)
def test_fuzzy_dedup_matches_reference(spark, match):
    rng = random.Random(1)
    originals = [
        random_text(rng, n_words) for n_words in (1, 1, 2, 3, 3, 4, 4, 5, 8, 12)
    ] + ["", " " * 30]

    def make_line():
        return add_typos(rng, rng.choice(originals), rng.choice([0, 2, 3, 4, 5, 6]))

    input_rows = [
        (n, "\n".join(make_line() for _ in range(rng.randint(1, 9))))
        for n in range(120)
    ]
    actual = rows(dedup_lines(make_corpus(spark, input_rows), match), "doc_id", "text")
    assert actual == list(reference_line_dedup(input_rows, match))


@pytest.mark.parametrize("words", [2, 8], ids=["short lines only", "long lines too"])
def test_keeps_only_first_occurrence_of_short_footer(spark, words):
    rng = random.Random(1)
    bodies = [f"{random_text(rng, words)}\n\n " for _ in range(50)]
    # Synthetic data: a shared footer, plus distinct short lines within two edits of it.
    similar_row = (50, "Shore.\nSpare.")
    input_rows = [
        *((n, f"{body}\nShare.") for n, body in enumerate(bodies)),
        similar_row,
        (51, "x\nx"),
    ]
    actual = {
        row["doc_id"]: row
        for row in collect_records(dedup_lines(make_corpus(spark, input_rows)))
    }
    expected = dict([*enumerate(bodies), input_rows[0], similar_row, (51, "x")])
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected
    expected_removal = {"line": 3, "first_doc_id": 0, "first_line": 3, "exact": True}
    assert all(
        actual[doc_id]["removed_lines"] == [expected_removal] for doc_id in range(1, 50)
    )


def test_removed_lines_in_sample_reference_earlier_occurrences(
    spark, sample_dir, sample_rows
):
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in sample_rows}
    result = collect_records(queries.deduplicated_lines(spark, sample_dir))
    assert len(result) == len(lines_by_doc)
    for row in result:
        doc_lines, removed = lines_by_doc[row["doc_id"]], {
            entry["line"] for entry in row["removed_lines"]
        }
        assert row["text"] == "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed
        )
        for i, first_doc_id, first_line, is_exact in (
            entry.values() for entry in row["removed_lines"]
        ):
            assert (first_doc_id, first_line) < (row["doc_id"], i)
            assert is_exact == (doc_lines[i] == lines_by_doc[first_doc_id][first_line])
            assert is_within_edit_distance(
                doc_lines[i], lines_by_doc[first_doc_id][first_line], 6
            )
    retained_lines = [
        line for row in result for line in row["text"].split("\n") if split_words(line)
    ]
    assert len(retained_lines) == len(set(retained_lines))


def test_edge_case_rows(spark, odd_rows):
    long_text = dict(odd_rows)[20]
    input_rows = [*odd_rows, (30, "X" + long_text[1:-1] + "Y\nend")]
    original_texts = {text for doc_id, text in odd_rows if doc_id == 21}
    duplicates = [
        row
        for row in odd_rows
        if row[0] == 2**63 - 2 or row[0] is None and row[1] in original_texts
    ]
    expected = [
        (row[0], "" if row in duplicates else row[1], "extra") for row in odd_rows
    ]
    actual = rows(dedup_lines(make_corpus(spark, input_rows)), "doc_id", "text", "line")
    assert_same_rows(actual, [*expected, (30, "end", "extra")])


def test_empty_input(spark):
    assert rows(dedup_lines(make_corpus(spark, []))) == []
