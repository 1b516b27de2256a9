"""Test near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from clickledger.llm import embeddings, queries
from clickledger.llm.embeddings import VectorMatchConfig, find_near_duplicate_vectors
from clickledger.llm.quantizer import Quantizer, normalize_rows
from tests.llm.support import CONFLICTING_COLUMNS, reference_components
from tests.support import assert_same_rows, rows


def table(spark, ids, vectors, element_type=pa.float32()):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(element_type)})
    df = spark.createDataFrame(pa.table([list(ids), list(vectors)], schema=schema))
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def vectors_at_cosine(unit_vectors, cosines, rng):
    """Generate a random vector with the given cosine similarity to each unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    noise = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * unit_vectors + np.sqrt(1 - cosines[:, None] ** 2) * noise


def brute_force_clusters(vectors):
    unit_vectors = vectors.astype(np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = reference_components(len(unit_vectors), np.argwhere(adjacency).tolist())
    return [
        (n, int(adjacency[n].sum()) - 1, root, n == root)
        for n, root in enumerate(roots)
    ]


def test_approximate_distances_are_within_quantization_error():
    unit_vectors = normalize_rows(np.random.default_rng(1).standard_normal((900, 20)))
    quantizer = Quantizer.fit(unit_vectors, lists=4, cosine=0.9, recall=0.9)
    codes, errors = quantizer.encode(unit_vectors, np.full(len(unit_vectors), 2))
    approximate = np.sqrt(
        quantizer.squared_distances(unit_vectors[:50], 2, codes).clip(0)
    )
    exact = np.linalg.norm(unit_vectors[:, None] - unit_vectors[:50], axis=2)
    assert (
        abs(approximate - exact) <= errors[:, None] + embeddings.LOOKUP_TOLERANCE
    ).all()


def test_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((2000, 64)))
    neighbours = vectors_at_cosine(
        originals, rng.uniform(0.89, 0.91, len(originals)), rng
    )
    vectors = np.vstack([originals, 3 * neighbours]).astype(np.float32)
    df = table(spark, range(len(vectors)), list(vectors))
    actual = np.array(
        rows(find_near_duplicate_vectors(df, VectorMatchConfig(sample_rows=2000)))
    )[:, 1]
    expected = np.array(brute_force_clusters(vectors))[:, 1]
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum() > 1000


def test_skewed_inverted_list_has_exact_counts_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_COMPONENTS", 60 * 32)
    rng = np.random.default_rng(3)
    originals = normalize_rows(rng.standard_normal((300, 32)))
    cluster = vectors_at_cosine(
        np.tile(originals[0], (200, 1)), rng.uniform(0.92, 1, 200), rng
    )
    vectors = np.vstack(
        [originals, cluster, cluster[:50], np.tile(originals[1], (80, 1))]
    ).astype("f4")
    df = table(spark, range(len(vectors)), list(vectors))
    assert rows(
        find_near_duplicate_vectors(df, VectorMatchConfig(recall=1))
    ) == brute_force_clusters(vectors)


def test_sample_matches_reference(spark, sample_dir):
    sample_table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    expected = brute_force_clusters(np.array(sample_table["embedding"].to_pylist()))
    assert rows(queries.embedding_near_duplicates(spark, sample_dir)) == expected


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1, 1]),
        (20, [1, 1]),
        (None, [2, 2]),
        (22, [1e300] * 2),
        (23, [1e-310] * 2),
    ]
    input_rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (24, [1, 1, 0]),
        (25, [-1, -1]),
    ]
    expected = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 24, 25)]
    expected += [(n, 4, 20, n == 20) for n, _ in valid_rows]
    assert_same_rows(
        rows(
            find_near_duplicate_vectors(table(spark, *zip(*input_rows), pa.float64()))
        ),
        expected,
    )


def test_empty_input(spark):
    assert rows(find_near_duplicate_vectors(table(spark, [], []))) == []
