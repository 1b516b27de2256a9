"""Count byte-level BPE tokens with merges vectorized across pre-tokens.

A batch's uncached pre-tokens are stored in one ragged array of symbols. Each iteration merges all
occurrences of each sequence's lowest-ranked pair and removes sequences with no mergeable pair.
The final symbols are the tokens. The `tokenizers` library is used only to load the file and to
pre-tokenize words, so that both implementations classify characters the same way.
"""

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickledger.llm.batches import map_batches
from clickledger.llm.ragged import (
    lengths_to_segment_ids,
    flag_run_starts,
    run_minima,
    run_starts_and_lengths,
)
from clickledger.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    TEXT_BATCH_BYTES,
    TextEncoder,
    is_byte_level,
    load_tokenizer,
)


class MergeTable:
    """BPE merge rules as (left, right, merged) token ids, ordered by rank."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_rank = len(self._pairs)

    def _ranks(
        self, symbols: np.ndarray, sequence_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[positions] << 32 | symbols[next_positions]
        )
        is_pair = (
            (ranks >= 0)
            & (next_positions > positions)
            & (sequence_ids[next_positions] == sequence_ids[positions])
        )
        return np.where(is_pair, ranks, self._no_rank)

    def merge(
        self, symbols: np.ndarray, sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until none remain, and return the final symbols and their sequence ids."""
        symbols = symbols.astype(np.int64)
        ranks = self._ranks(symbols, sequence_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], sequence_ids[:0])]
        while len(symbols):
            min_ranks = run_minima(ranks, flag_run_starts(sequence_ids))
            is_active = min_ranks < self._no_rank
            finished.append((symbols[~is_active], sequence_ids[~is_active]))
            positions = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[positions] = self._merged[ranks[positions]]
            is_active[positions + 1] = False
            # Only the pairs on either side of a merged symbol need their ranks recomputed.
            ranks[positions] = ranks[positions - 1] = -1
            symbols = symbols[is_active]
            sequence_ids = sequence_ids[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(symbols, sequence_ids, stale)
        symbols, sequence_ids = map(np.concatenate, zip(*finished))
        order = np.argsort(sequence_ids, kind="stable")
        return symbols[order], sequence_ids[order]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in `aaaa`, by keeping every other pair from the left."""
    starts, lengths = run_starts_and_lengths(
        flag_run_starts(positions - np.arange(len(positions)))
    )
    return positions[(positions - np.repeat(positions[starts], lengths)) % 2 == 0]


class VectorizedBpeEncoder:
    """Encodes strings as a plain byte-level BPE tokenizer does."""

    def __init__(self, path: str):
        tokenizer, config = load_tokenizer(path)
        model = config["model"]
        added_tokens = config["added_tokens"]
        if not is_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocabulary = model["vocab"]
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._letters = {
            token: token_id for token, token_id in vocabulary.items() if len(token) == 1
        }
        self._table = MergeTable(
            np.array(
                [[vocabulary[t] for t in (a, b, a + b)] for a, b in model["merges"]]
            )
        )
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _pre_tokens(self, text: str) -> list[list[int]]:
        """Return each pre-token's initial symbol ids. A special token maps to a single final id."""
        sequences = []
        for part in self._special.split(text):
            if part in self._special_ids:
                sequences.append([self._special_ids[part]])
            else:
                sequences += [
                    [self._letters[c] for c in token] for token, _ in self._split(part)
                ]
        return sequences

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokenized = map(self._pre_tokens, np.asarray(strings))
        sequences_by_string = pa.array(pre_tokenized, pa.list_(pa.list_(pa.int64())))
        sequences = sequences_by_string.flatten()
        symbols, sequence_ids = self._table.merge(
            sequences.flatten().to_numpy(),
            lengths_to_segment_ids(sequences.value_lengths().to_numpy()),
        )
        sequence_to_string = lengths_to_segment_ids(
            sequences_by_string.value_lengths().to_numpy()
        )
        lengths = np.bincount(sequence_to_string[sequence_ids], minlength=len(strings))
        return symbols.astype(TOKEN_ID_DTYPE), lengths.astype(np.int32)


@lru_cache(maxsize=1)
def merging_encoder(path: str) -> TextEncoder:
    """Return the vectorized encoder for a byte-level BPE tokenizer file, cached per worker."""
    return TextEncoder(VectorizedBpeEncoder(path), wordwise=True)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and an `over_limit` flag for each row.

    Texts are counted without truncation or BOS/EOS tokens; a special token in the text counts as
    one. Null text counts as 0. Rows with null or duplicate ids are counted normally, and empty
    input produces empty output. No shuffle is required.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, offsets = merging_encoder(tokenizer_path).encode(batch["text"])
        byte_lengths = pc.binary_length(batch["text"]).fill_null(0).cast(pa.int64())
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": byte_lengths,
                "n_tokens": np.diff(offsets),
            }
        )

    texts_df = docs.selectExpr("bigint(doc_id)", "text")
    schema = "doc_id long, n_bytes long, n_tokens long"
    counts_df = map_batches(texts_df, count_batch, schema, batch_bytes=TEXT_BATCH_BYTES)
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
