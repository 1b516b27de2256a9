"""Synthetic corpora and reference implementations for the operator tests."""

import random
import re
from collections.abc import Iterable
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clickledger.llm.tokenizing import get_tokenizer_path

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "node root row_key document kept n_words n_tokens ids line no digest start length block epoch "
    "weight position failure_bits removed_lines component_id slice value path probability"
).split()

# Synthetic texts covering unusual whitespace, Unicode scripts and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " \t two\x0b\x0cwords\r\n",
    "it's  they'LL\n\n 12345 a\u00a0 b \u2003 c\u0085 d\x1c e \x00 f  ",
    "ΣΟΦΟΣ İstanbul straße e\u0301 \u0301x 日本語のテキスト 🙂🙂 à la",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "a" * 301 + " " + "ab" * 200 + " " * 70 + "!" * 90,
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add the conflicting columns."""
    records = [dict(zip(("doc_id", "text", "source"), row)) for row in rows]
    docs = spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text from random words that are unlikely to repeat."""
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(n_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the lowest node index in each node's connected component, using union-find."""
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def min_id_per_component(ids: list[int | None], roots: list[int]) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component."""
    min_ids = {
        root: doc_id
        for doc_id, root in sorted(_non_null_id_pairs(ids, roots), reverse=True)
    }
    return [min_ids.get(root) for root in roots]


def _non_null_id_pairs(
    ids: list[int | None], roots: list[int]
) -> list[tuple[int, int]]:
    return [(doc_id, root) for doc_id, root in zip(ids, roots) if doc_id is not None]


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizers library."""
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids
