"""Tokenize text, using a per-worker cache to avoid re-encoding repeated words.

Token ids are passed between operators as a binary column of little-endian unsigned 32-bit integers.
"""

import json
import os
import sys
from collections.abc import Callable
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickledger.llm.batches import map_batches, pack, unpack
from clickledger.llm.ragged import lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

TEXT_BATCH_BYTES = 4 * 2**20
WORDS_PER_CALL = 8192
WORDS_PER_STRING = 64
# A worker evicts cache entries once the cached words and token ids exceed this size.
CACHE_BYTES = 48 * 2**20

# Pre-tokenizer patterns under which no token spans a word and its trailing whitespace.
WORDWISE_PATTERNS = (r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",)

# BPE model options that change how merges are applied.
UNSUPPORTED_BPE_OPTIONS = (
    "dropout",
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)

# Maps strings to a flat array of token ids and a token count per string.
EncodeStrings = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory must exist on every node."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""

    def is_wordwise_normalizer(step: dict) -> bool:
        collapses_whitespace = (
            step.get("pattern") == {"Regex": r"\s+"} and step.get("content") == " "
        )
        return collapses_whitespace or step["type"] in ("NFC", "NFD", "Lowercase")

    def splits_on_word_boundaries(step: dict) -> bool:
        is_known_pattern = step.get("pattern", {}).get("Regex") in WORDWISE_PATTERNS
        keeps_matches = step.get("invert") and step.get("behavior") == "Removed"
        return bool(step.get("use_regex") or (is_known_pattern and keeps_matches))

    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            map(
                is_wordwise_normalizer,
                _get_stage_steps(config["normalizer"], "normalizers"),
            )
        )
        and any(map(splits_on_word_boundaries, pre_tokenizers[:1]))
        and not any(step.get("add_prefix_space") for step in pre_tokenizers)
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and not any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )


@cache
def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for char in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        *leading, last = char.encode()
        table[leading[-1] if leading else slice(None), last] = True
    return table


def is_byte_level(config: dict) -> bool:
    """Return whether this is a standard BPE tokenizer whose tokens reproduce the exact input bytes."""
    model = config["model"]
    return (
        supports_wordwise_encoding(config)
        and config["normalizer"] is None
        and (config["pre_tokenizer"]["type"], model["type"]) == ("ByteLevel", "BPE")
        and not any(model.get(option) for option in UNSUPPORTED_BPE_OPTIONS)
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["single_word"] for token in config["added_tokens"]
        )
    )


def _flag_word_ends(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a word ends before a space or line feed."""
    spaces = np.flatnonzero((content[2:] == ord(" ")) | (content[2:] == ord("\n")))
    is_word_end = np.zeros(len(content) + 1, bool)
    is_word_end[2:][spaces] = ~_build_whitespace_suffix_table()[
        content[spaces], content[1:][spaces]
    ]
    return is_word_end


def split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and per-text offsets."""
    content, offsets = unpack(texts)
    is_boundary = _flag_word_ends(content)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(content, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


class TextEncoder:
    """Batch text encoder that caches token ids by word."""

    def __init__(self, encode_strings: EncodeStrings, wordwise: bool):
        self._encode_strings = encode_strings
        self._wordwise = wordwise
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return the packed token ids for each word, encoding only cache misses."""
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Evict the newer half, since the earliest words tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Building a hash table of the batch's words is cheaper than one of the whole cache.
        batch_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        id_chunks = [self._ids]
        for start in range(0, len(new_words), WORDS_PER_CALL):
            ids, lengths = self._encode_strings(new_words.slice(start, WORDS_PER_CALL))
            id_chunks.append(pack(ids, lengths_to_offsets(lengths)))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays(id_chunks)
        return self._ids.take(cache_indices)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text if given."""
        if self._wordwise:
            words, text_bounds = split_into_words(texts)
        else:
            words = texts.cast(pa.string()).fill_null("")
            text_bounds = np.arange(len(texts) + 1)
        dict_encoded = words.dictionary_encode()
        ids, word_offsets = unpack(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
            TOKEN_ID_DTYPE,
        )
        offsets = word_offsets[text_bounds]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def load_tokenizer(path: str) -> tuple[Tokenizer, dict]:
    """Load a tokenizer with truncation and padding disabled, and return it with its config."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, json.loads(tokenizer.to_str())


def _encode_with_tokenizer(
    tokenizer: Tokenizer, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(
        np.asarray(strings).tolist(), add_special_tokens=False
    )
    ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
    return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()


def _encode_byte_level(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode concatenated words for speed, then recover per-word token counts from byte offsets."""
    content, offsets = unpack(words)
    is_chunk_boundary = ~_flag_word_ends(content)[offsets]
    is_chunk_boundary[::WORDS_PER_STRING] = True
    ids, _ = _encode_with_tokenizer(
        tokenizer, pack(content, offsets[is_chunk_boundary]).view(pa.string())
    )
    return ids, np.diff(np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets))


@lru_cache(maxsize=1)
def library_encoder(path: str) -> TextEncoder:
    """Return an encoder backed by the `tokenizers` library, cached per worker."""
    # Spark allocates one core per task, so the library's own threads would only add contention.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer, config = load_tokenizer(path)
    if not is_byte_level(config):
        return TextEncoder(
            partial(_encode_with_tokenizer, tokenizer),
            supports_wordwise_encoding(config),
        )
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
    token_bytes[list(byte_lengths)] = list(byte_lengths.values())
    return TextEncoder(
        partial(_encode_byte_level, tokenizer, token_bytes), wordwise=True
    )


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Return each row's `doc_id` and untruncated token `ids`. Null text is treated as empty."""

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = library_encoder(tokenizer_path).encode(batch["text"], end_id)
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": pack(ids, offsets)})

    texts_df = docs.selectExpr("bigint(doc_id)", "text")
    return map_batches(
        texts_df, encode_batch, "doc_id long, ids binary", batch_bytes=TEXT_BATCH_BYTES
    )
