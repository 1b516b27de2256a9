"""Test suffix arrays against naive sorting, and passage dedup against brute-force window matching."""

import random
from hashlib import sha256
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import queries
from clickledger.llm.anchors import find_anchors, split_anchors
from clickledger.llm.passages import (
    SECTION_BYTES,
    MAX_TEXTS_PER_ANCHOR,
    remove_repeated_passages,
)
from clickledger.llm.ragged import lengths_to_offsets
from clickledger.llm.suffix_arrays import (
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from clickledger.session import session_settings
from tests.llm.support import make_corpus, random_text
from tests.support import assert_same_rows, collect_records, rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a" * 20, b"ab" * 9])
).map(b"".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.binary() | REPETITIVE_BYTES)
def test_suffix_and_lcp_arrays_match_reference(text):
    content = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(content)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    neighbours = pairwise([b"", *(text[start:] for start in suffix_array)])
    assert build_lcp_array(content, suffix_array).tolist() == [
        len(commonprefix(p)) for p in neighbours
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.binary(min_size=2, max_size=2)).map(sorted), min_size=1))
def test_merged_runs_are_sorted(runs):
    keys = [key for run in runs for key in run]
    order = merge_runs(
        np.array(keys, "S2"), lengths_to_offsets([len(run) for run in runs])
    )
    assert sorted(order) == list(range(len(keys)))
    assert [keys[i] for i in order] == sorted(keys)


def test_only_equal_windows_share_a_split_anchor():
    rng = random.Random(3)
    shared_text = random_text(rng, 15)
    texts = [
        f"{random_text(rng, 5)} {shared_text} {random_text(rng, 5)}".encode()
        for _ in range(50)
    ]
    joined = b"".join(texts)
    content = np.frombuffer(joined, np.uint8)
    anchors = find_anchors(
        content, lengths_to_offsets([len(text) for text in texts]), 50
    )
    split = split_anchors(anchors, np.ones(len(anchors.starts), bool), content, 50)
    windows = [joined[start : start + 50] for start in split.starts]
    assert windows == [
        text[i : i + 50] for text in texts for i in range(len(text) - 49)
    ]
    assert (
        len(set(zip(windows, split.hashes)))
        == len(set(windows))
        == len(set(split.hashes))
    )


def reference_passage_dedup(input_rows, window):
    """Yield the expected (doc_id, n_bytes, spans, kept) tuple for each distinct row."""
    seen_windows = set()
    sorted_rows = sorted(set(input_rows), key=lambda row: (row[0] is None, row[0] or 0))
    for doc_id, group in groupby(sorted_rows, key=lambda row: row[0]):
        doc_windows = set()
        for text in ((text or "").encode() for _, text in group):
            is_duplicate = np.zeros(len(text), bool)
            for start in range(len(text) - window + 1):
                doc_windows.add(text[start : start + window])
                if text[start : start + window] in seen_windows:
                    is_duplicate[start : start + window] = True
            bounds = np.flatnonzero(
                np.diff(is_duplicate, prepend=False, append=False)
            ).reshape(-1, 2)
            spans = [(start, end - start) for start, end in bounds.tolist()]
            yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
                ~is_duplicate
            ].tobytes()
        seen_windows |= doc_windows


@pytest.fixture
def many_shards(spark):
    """Disable AQE partition coalescing so that duplicates must be detected across shards."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            len(spans),
            sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained in reference_passage_dedup(sample_rows, 50)
    ]
    assert_same_rows(rows(queries.deduplicated_passages(spark, sample_dir)), expected)


@pytest.mark.parametrize("window", [50, 13])
@pytest.mark.parametrize("crowd", [MAX_TEXTS_PER_ANCHOR, 10])
def test_passages_near_window_length_and_edge_case_rows_match_reference(
    spark, many_shards, odd_rows, window, crowd
):
    rng = random.Random(1)
    long_text = dict(odd_rows)[20]
    source_text = random_text(rng, 300)
    shared_text = random_text(rng, 20)

    def sample_passage():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(window - 5, window + 20)]

    texts = [
        f"{sample_passage()}{random_text(rng, 2)}{sample_passage()}{shared_text * (n % 2)}"
        for n in range(300)
    ]
    texts += [sample_passage() for _ in range(100)] + [
        "a" * n for n in (60, window, window - 1, 900)
    ]
    texts.append(long_text[1000:].replace("abc", "x"))
    input_rows = odd_rows + list(enumerate(texts, 100))
    actual = [
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(s.values()) for s in row["spans"]],
            row["kept"],
        )
        for row in collect_records(
            remove_repeated_passages(make_corpus(spark, input_rows), window, crowd)
        )
    ]
    assert_same_rows(actual, list(reference_passage_dedup(input_rows, window)))


def test_removes_duplicate_passages_spanning_section_boundary(spark, many_shards):
    text = random_text(random.Random(2), 45_000).replace("é", "e")
    starts = range(SECTION_BYTES - 30, SECTION_BYTES + 30)
    docs = make_corpus(
        spark, enumerate([text, *(text[start : start + 50] for start in starts)])
    )
    non_empty_ids = rows(
        remove_repeated_passages(docs).filter("length(kept) > 0"), "doc_id"
    )
    assert non_empty_ids == [(0,)]


def test_empty_input(spark):
    assert rows(remove_repeated_passages(make_corpus(spark, []))) == []
