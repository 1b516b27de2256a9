"""Test sequence packing against reference token IDs and sequential best-fit decreasing."""

import random
import zlib
from bisect import bisect_left, insort

import numpy as np
import pytest
from pyspark.errors import PySparkException

from clickledger.llm import packing, queries
from clickledger.llm.queries import WORD_TOKENIZER
from clickledger.llm.tokenizing import TOKEN_ID_DTYPE, tokenize, get_tokenizer_path
from tests.llm.support import make_corpus, reference_token_ids
from tests.support import assert_same_rows, collect_records, rows


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_tightly_packed(packed_df, capacity):
    end_offsets = {}
    placements = rows(packed_df, "sequence_id", "offset", "length")
    for sequence_id, offset, length in placements:
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert list(end_offsets) == list(range(len(end_offsets)))
    assert all(end <= capacity for end in end_offsets.values())
    assert len(end_offsets) <= 1.01 * best_fit_decreasing(
        [row[2] for row in placements], capacity
    )


def reference_chunks(input_rows):
    for doc_id, text in input_rows:
        token_ids = np.array(
            [*reference_token_ids(WORD_TOKENIZER, text), 0], TOKEN_ID_DTYPE
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)


def assert_valid_packing(packed_df, input_rows):
    actual = rows(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
    assert_same_rows(actual, list(reference_chunks(input_rows)))
    assert_tightly_packed(packed_df, 2048)


def test_sample_packing_is_valid(spark, sample_dir, sample_rows):
    assert_valid_packing(queries.packed_pieces(spark, sample_dir), sample_rows)


def test_edge_case_rows_and_empty_input(spark, odd_rows):
    for input_rows in ([*odd_rows, (30, "a " * 2047), (31, "a " * 2048)], []):
        assert_valid_packing(
            queries.packing_plan(make_corpus(spark, input_rows)), input_rows
        )


@pytest.mark.parametrize(
    "lengths",
    [
        [1] * 3000,
        [51] * 200 + [49] * 100 + [1] * 7,
        [34] * 301,
        random.Random(1).choices(range(1, 101), k=1500) + [7] * 700,
    ],
    ids=["tiny", "halves", "thirds", "mixed"],
)
def test_equal_length_chunks_pack_in_few_iterations(spark, lengths, monkeypatch):
    calls, original_match = [], packing._match
    monkeypatch.setattr(
        packing, "_match", lambda *args: calls.append(1) or original_match(*args)
    )
    chunks_df = spark.createDataFrame(
        [(n % 5, length, 0, 0, 0) for n, length in enumerate(lengths)],
        "doc_id long, length int, id int, size int, offset int",
    )
    packed_df = packing.place_pieces(chunks_df, 100)
    assert [length for (length,) in rows(packed_df, "length")] == sorted(lengths)
    assert_tightly_packed(packed_df, 100)
    assert len(calls) <= 12


def test_assembled_sequences_preserve_chunk_token_ids(spark):
    docs = make_corpus(
        spark, enumerate(["one two three", "four", None, "five six " * 9])
    )
    chunks_df = packing.split_into_pieces(
        tokenize(docs, get_tokenizer_path(WORD_TOKENIZER), 0), 8
    )
    actual = [
        (
            chunk["doc_id"],
            chunk["piece"],
            row["ids"][4 * chunk["offset"] :][: 4 * chunk["length"]],
        )
        for row in collect_records(
            packing.assemble_sequences(packing.place_pieces(chunks_df, 8))
        )
        for chunk in row["pieces"]
    ]
    assert_same_rows(actual, rows(chunks_df, "doc_id", "piece", "ids"))


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(PySparkException, match="1 to 8 tokens"):
        packing.place_pieces(
            spark.createDataFrame([(1, 9)], "doc_id long, length long"), 8
        )
