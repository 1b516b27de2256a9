"""Test lossless round trips through variable-byte encoding and the token store."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import queries, varbyte
from clickledger.llm.queries import BYTE_TOKENIZER
from clickledger.llm.token_files import read_token_store, write_token_store
from clickledger.llm.tokenizing import TOKEN_ID_DTYPE, get_tokenizer_path
from tests.llm.support import make_corpus, reference_token_ids, random_text
from tests.support import assert_same_rows, rows


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([0, 255, 256, 65535, 65536, 2**24]) | st.integers(0, 2**32 - 1)
    )
)
def test_varbyte_round_trip(values):
    control, data = varbyte.encode(np.array(values, np.uint32))
    assert varbyte.decode(control, data, len(values)).tolist() == values


def test_varbyte_group_layout():
    control, data = varbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807], np.uint32)
    )
    assert (control.tobytes(), data.tolist()) == (
        bytes([0b11_10_01_00]),
        list(range(1, 11)),
    )
    with pytest.raises(ValueError):
        varbyte.decode(control, data[:-1], 4)


def stored(input_rows):
    """Return the expected (doc_id, start, n_tokens, ids) token store record for each row."""
    sorted_rows = sorted(
        input_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    token_ids = [
        np.array([*reference_token_ids(BYTE_TOKENIZER, text), 0], TOKEN_ID_DTYPE)
        for _, text in sorted_rows
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(sorted_rows, starts, token_ids)
    ]


def test_sample_round_trip(spark, sample_dir, sample_rows):
    expected = [(*row[:3], zlib.crc32(row[3])) for row in stored(sample_rows)]
    assert_same_rows(rows(queries.stored_token_digests(spark, sample_dir)), expected)


def test_edge_case_rows_round_trip_with_frequency_rank_encoding(
    spark, odd_rows, tmp_path
):
    store_dir = tmp_path / "token store"
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    write_token_store(make_corpus(spark, odd_rows), str(store_dir), tokenizer_path)
    # Simulate a partial shard left by a task attempt on a lost executor.
    (store_dir / "shards" / "0000000-00000-lost.bin").write_bytes(b"TOKV")
    expected = stored(odd_rows)
    assert_same_rows(rows(read_token_store(spark, str(store_dir))), expected)

    counts = Counter(
        np.frombuffer(b"".join(row[3] for row in expected), TOKEN_ID_DTYPE).tolist()
    )
    ranking = np.fromfile(store_dir / "ranking.bin", TOKEN_ID_DTYPE).tolist()
    assert ranking == sorted(counts, key=lambda token: (-counts[token], token))
    assert (
        sum(path.stat().st_size for path in store_dir.glob("shards/*.bin"))
        < 2 * counts.total()
    )
    with pytest.raises(FileExistsError):
        write_token_store(make_corpus(spark, []), str(store_dir), tokenizer_path)


@pytest.mark.parametrize("crowded_id, own_words", [(None, 3), (300, 3), (300, 0)])
def test_skewed_doc_id_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch, crowded_id, own_words
):
    monkeypatch.setattr("clickledger.llm.token_files.task_count", lambda *_: 12)
    rng = random.Random(1)
    # Synthetic skew: half of the rows share an id and either a long prefix or their entire text.
    prefix = random_text(rng, 20)
    input_rows = [(n, random_text(rng, 20)) for n in range(600)]
    input_rows += [
        (crowded_id, prefix + random_text(rng, own_words)) for _ in range(600)
    ]
    stores = []
    for num_partitions in (12, 7):
        store_dir = tmp_path / str(num_partitions)
        docs = make_corpus(spark, input_rows).repartition(num_partitions)
        write_token_store(docs, str(store_dir), get_tokenizer_path(BYTE_TOKENIZER))
        manifest = spark.read.parquet(str(store_dir / "manifest.parquet"))
        slice_sizes = [
            tokens for _, tokens in rows(manifest.groupBy("slice").sum("n_tokens"))
        ]
        assert max(slice_sizes) < sum(slice_sizes) / 4
        stores.append(
            sorted(
                rows(read_token_store(spark, str(store_dir))), key=lambda row: row[1]
            )
        )

    actual, expected = stores[0], stored(input_rows)
    assert actual == stores[1]
    assert [row[0] for row in actual] == [row[0] for row in expected]
    assert [row[1] for row in actual] == [0, *accumulate(row[2] for row in actual[:-1])]
    assert Counter(row[::3] for row in actual) == Counter(row[::3] for row in expected)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        make_corpus(spark, []), str(tmp_path), get_tokenizer_path(BYTE_TOKENIZER)
    )
    assert rows(read_token_store(spark, str(tmp_path))) == []
