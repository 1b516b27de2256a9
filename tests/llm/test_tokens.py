"""Test token ids and counts against the tokenizers library's output for unsplit texts."""

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clickledger.llm import queries, tokenizing
from clickledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from clickledger.llm.token_counts import (
    VectorizedBpeEncoder,
    count_tokens,
    merging_encoder,
)
from clickledger.llm.tokenizing import library_encoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, reference_token_ids
from tests.support import assert_same_rows, physical_plan, rows

TEXT_FRAGMENTS = [*"ab 1'.\n\t\r\x1c\x85\xa0\u2028\u3000\u180e\u0301àΣ"]
TEXT_FRAGMENTS += ["  ", "'s", "<|endoftext|>", "the"]
TEXTS = st.lists(
    st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize(
    "make, name",
    [
        (library_encoder, BYTE_TOKENIZER),
        (library_encoder, WORD_TOKENIZER),
        (merging_encoder, BYTE_TOKENIZER),
    ],
)
@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_token_ids_match_unsplit_text_encoding(make, name, texts):
    assert encode_to_lists(make(get_tokenizer_path(name)), texts) == [
        reference_token_ids(name, t) for t in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 100)
    encoder = library_encoder(get_tokenizer_path(BYTE_TOKENIZER))
    for text in EDGE_CASE_TEXTS * 2:
        assert encode_to_lists(encoder, [text]) == [
            reference_token_ids(BYTE_TOKENIZER, text)
        ]


def test_unrecognized_tokenizer_falls_back_to_unsplit_texts(tmp_path):
    _, config = tokenizing.load_tokenizer(get_tokenizer_path(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    expected = [Tokenizer.from_file(str(path)).encode("one\ntwo three").ids]
    assert encode_to_lists(library_encoder(str(path)), ["one\ntwo three"]) == expected
    with pytest.raises(ValueError, match="plain byte-level"):
        VectorizedBpeEncoder(str(path))


def test_eos_token_is_appended_to_every_text():
    encoder = library_encoder(get_tokenizer_path(BYTE_TOKENIZER))
    ids, offsets = encoder.encode(pa.array([None, "a", ""]), end_id=7)
    assert ids.tolist() == [7, *reference_token_ids(BYTE_TOKENIZER, "a"), 7, 7]
    assert np.diff(offsets).tolist() == [1, 2, 1]


def reference_token_counts(doc_id, text):
    n_tokens = len(reference_token_ids(BYTE_TOKENIZER, text))
    return doc_id, len((text or "").encode()), n_tokens, n_tokens > 1024


def test_sample_counts_match_reference_without_shuffle(spark, sample_dir, sample_rows):
    counts = queries.document_token_counts(spark, sample_dir)
    assert "Exchange" not in physical_plan(counts)
    assert_same_rows(
        rows(counts), [reference_token_counts(*row) for row in sample_rows]
    )


def test_counts_match_reference_for_edge_cases_and_empty_input(spark, odd_rows):
    for input_rows in ([*odd_rows, (30, " a" * 1024), (31, " a" * 1025)], []):
        counts = count_tokens(
            make_corpus(spark, input_rows), get_tokenizer_path(BYTE_TOKENIZER)
        )
        assert_same_rows(
            rows(counts), [reference_token_counts(*row) for row in input_rows]
        )
