"""Input row fixtures shared across the operator tests."""

import random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge cases: unusual and long texts, duplicate rows, and null/duplicate/extreme IDs."""
    rng = random.Random(1)
    normal_texts = [random_text(rng, 40) for _ in range(4)]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, random_text(rng, 45_000)),
        (21, normal_texts[0]),
        (21, normal_texts[0]),
        (21, normal_texts[1]),
        (None, normal_texts[1]),
        (None, normal_texts[2]),
        (None, None),
        (-(2**63), normal_texts[3]),
        (2**63 - 2, normal_texts[3]),
    ]


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
