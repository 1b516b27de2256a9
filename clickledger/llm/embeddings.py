"""Near-duplicate vector detection by cosine similarity, using product quantization (IVF-PQ).

Each distinct vector is stored in one inverted list as a compact code, and probes enough lists to
find its neighbours. Within a list, lookup tables give the distance from a query to each code. A
member is pruned only if that distance minus its quantization error exceeds the search radius; the
remaining candidates are verified by exact cosine similarity. There are therefore no false
positives, and a match is missed only if its list is not probed.

Lists and their queries are partitioned into size-limited tiles. Each tile emits per-vector link
counts and a spanning forest instead of all matching pairs.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    ceil,
    col,
    count_if,
    equal_null,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from clickledger.llm.batches import Batches, map_partitions, pack, unpack
from clickledger.llm.linking import with_root
from clickledger.llm.quantizer import Quantizer, normalize_rows
from clickledger.operators.clusters import find_component_roots
from clickledger.operators.keyed import join_lookup
from clickledger.session import materialize

# Target number of vector components (rows * dimensions) on each side of a tile.
BLOCK_COMPONENTS = 2**20
PAIRS_PER_STEP = 2**17
# Tolerance for rounding error in single-precision distance lookups.
LOOKUP_TOLERANCE = 1e-3

SEARCH_RESULT_SCHEMA = "node long, links long, root long"


@dataclass(frozen=True)
class VectorMatchConfig:
    """Settings for linking vectors whose cosine similarity is at least `cosine`.

    The number of probes is chosen to reach the given `recall` for pairs exactly at the threshold.
    The index is fitted on at most `sample_rows` vectors, and has at most a tenth as many lists.
    """

    cosine: float = 0.9
    recall: float = 0.98
    sample_rows: int = 100_000


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return pack(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _index_vectors(vectors_df: DataFrame, quantizer_bc: Broadcast) -> DataFrame:
    """Add each vector's `lists` to probe (assigned list first), `code` and quantization `error`."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_matrix(batch["embedding"])
            unit_vectors = normalize_rows(vectors)
            list_ids = quantizer_bc.value.nearest_lists(unit_vectors)
            codes, errors = quantizer_bc.value.encode(unit_vectors, list_ids[:, 0])
            offsets = np.arange(len(list_ids) + 1, dtype=np.int32) * list_ids.shape[1]
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "copies": batch["copies"],
                    "vector": _pack_rows(vectors),
                    "lists": pa.ListArray.from_arrays(offsets, list_ids.ravel()),
                    "code": _pack_rows(codes),
                    "error": errors,
                }
            )

    schema = "node long, copies long, vector binary, lists array<long>, code binary, error double"
    return map_partitions(vectors_df, encode, schema)


def _build_tiles(indexed_df: DataFrame, block_rows: int) -> DataFrame:
    """Pair every member block of a list with every query (visitor) block. Queries have no code."""
    probes_df = indexed_df.select("*", posexplode("lists").alias("probe", "list")).drop(
        "lists"
    )
    # One row per inverted list, so this is small enough to broadcast.
    block_counts_df = probes_df.groupBy("list").agg(
        ceil(count_if(col("probe") == 0) / block_rows).alias("member_blocks"),
        ceil(F.count("*") / block_rows).alias("visitor_blocks"),
    )
    probes_df = probes_df.join(
        broadcast(block_counts_df.filter("member_blocks > 0")), "list"
    )

    def replicate_to_tiles(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        other_block_ids = explode(
            sequence(lit(0).cast("long"), col(f"{other_block_col}s") - 1)
        )
        return df.withColumns(
            {block_col: pmod("node", f"{block_col}s"), other_block_col: other_block_ids}
        )

    members_df = replicate_to_tiles(
        probes_df.filter("probe = 0"), "member_block", "visitor_block"
    )
    queries_df = replicate_to_tiles(
        probes_df.drop("code", "error"), "visitor_block", "member_block"
    )
    tiles_df = members_df.unionByName(queries_df, allowMissingColumns=True)
    return tiles_df.drop("probe", "member_blocks", "visitor_blocks")


def _connect(roots: np.ndarray, firsts: np.ndarray, seconds: np.ndarray) -> None:
    """Merge each pair's components in place, in a union-find forest with full path compression."""
    while len(firsts):
        pair_roots = np.stack([roots[firsts], roots[seconds]])
        firsts, seconds = pair_roots[:, pair_roots[0] != pair_roots[1]]
        np.minimum.at(roots, np.maximum(firsts, seconds), np.minimum(firsts, seconds))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _search_tile(
    tile: pa.Table, quantizer: Quantizer, cosine: float, dtype: str
) -> pa.Table:
    """Return each matched vector's link count and component root (smallest node) within a tile."""
    batch = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes = batch["node"].to_numpy()
    copy_counts = batch["copies"].to_numpy()
    unit_vectors = normalize_rows(
        unpack(batch["vector"], dtype)[0].reshape(len(batch), -1)
    )
    has_code = np.asarray(batch["code"].is_valid())
    member_rows = np.flatnonzero(has_code)
    query_rows = np.flatnonzero(~has_code)
    codes = unpack(batch["code"])[0].reshape(len(member_rows), -1)
    radius = math.sqrt(2 - 2 * cosine) + LOOKUP_TOLERANCE
    max_sq_distances = np.square(radius + batch["error"].drop_null().to_numpy()).astype(
        np.float32
    )

    link_counts = np.zeros(len(batch), np.int64)
    roots = np.searchsorted(nodes, nodes)
    chunk_size = max(1, PAIRS_PER_STEP // max(len(member_rows), 256))
    for start in range(0, len(query_rows), chunk_size):
        query_chunk = query_rows[start : start + chunk_size]
        # Only the smaller node of a pair searches for the larger, so each pair is counted once.
        member_start = np.searchsorted(member_rows, query_chunk[0])
        sq_distances = quantizer.squared_distances(
            unit_vectors[query_chunk], batch["list"][0].as_py(), codes[member_start:]
        )
        member_idx, query_idx = np.nonzero(
            sq_distances <= max_sq_distances[member_start:, None]
        )
        is_ordered = (
            nodes[query_chunk[query_idx]]
            < nodes[member_rows[member_start + member_idx]]
        )
        candidate_members, member_idx = np.unique(
            member_rows[member_start + member_idx[is_ordered]], return_inverse=True
        )
        candidate_queries, query_idx = np.unique(
            query_chunk[query_idx[is_ordered]], return_inverse=True
        )
        is_match = (
            unit_vectors[candidate_members] @ unit_vectors[candidate_queries].T
        )[member_idx, query_idx] >= cosine
        matched_members = candidate_members[member_idx[is_match]]
        matched_queries = candidate_queries[query_idx[is_match]]
        np.add.at(link_counts, matched_members, copy_counts[matched_queries])
        np.add.at(link_counts, matched_queries, copy_counts[matched_members])
        _connect(roots, matched_members, matched_queries)
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _search(
    vectors_df: DataFrame, count: int, dimensions: int, match: VectorMatchConfig
) -> DataFrame:
    """Index `count` distinct vectors of equal dimension and return every tile's search results."""
    # Node IDs are vector hashes, so taking the smallest ones gives a random sample.
    sample_df = vectors_df.orderBy("node").limit(match.sample_rows).select("embedding")
    sample = _to_matrix(sample_df.toArrow()["embedding"].combine_chunks())
    num_lists = max(1, min(math.isqrt(count), len(sample) // 10))
    quantizer = Quantizer.fit(sample, num_lists, match.cosine, match.recall)
    quantizer_bc = vectors_df.sparkSession.sparkContext.broadcast(quantizer)
    dtype = sample.dtype.str

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, quantizer_bc.value, match.cosine, dtype)

    tiles_df = _build_tiles(
        materialize(_index_vectors(vectors_df, quantizer_bc)),
        max(1, BLOCK_COMPONENTS // dimensions),
    )
    return tiles_df.groupBy("list", "member_block", "visitor_block").applyInArrow(
        search, SEARCH_RESULT_SCHEMA
    )


def find_near_duplicate_vectors(
    vectors_df: DataFrame, match: VectorMatchConfig = VectorMatchConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    `n_links` is the number of other rows that match directly. `component_id` is the smallest ID in
    the connected component, and the row with that ID is kept. Vectors that are null, empty or zero,
    or that contain a null or non-finite element, match nothing. Vectors of different dimensions
    never match. Matching uses only the vectors, so duplicate rows match each other and get the same
    result. `component_id` is null only if every ID in the component is null. Empty input produces
    empty output.
    """
    is_float32 = vectors_df.select("embedding").dtypes == [
        ("embedding", "array<float>")
    ]
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists(embedding, lambda x: x != 0)
    node_id = when(is_valid, xxhash64(embedding)).otherwise(
        xxhash64("vec_id", lit("alone"))
    )
    hashed_df = vectors_df.select(
        col("vec_id").cast("long"),
        node_id.alias("node"),
        when(is_valid, embedding).alias("embedding"),
    )
    distinct_df = materialize(
        hashed_df.filter("embedding IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), any_value("embedding").alias("embedding"))
    )
    exact_matches_df = distinct_df.select("node", col("copies") - 1, "node").toDF(
        "node", "links", "root"
    )
    search_results = [
        _search(
            distinct_df.filter(size("embedding") == dimensions),
            count,
            dimensions,
            match,
        )
        for dimensions, count in distinct_df.groupBy(size("embedding"))
        .count()
        .collect()
        if count > 1
    ]
    matches_df = materialize(
        reduce(DataFrame.union, search_results, exact_matches_df.filter("links > 0"))
    )
    edges_df = (
        matches_df.filter("node != root").select("node", "root").toDF("high", "low")
    )
    degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("n_links"))
    link_counts_df = join_lookup(
        hashed_df.select("vec_id", "node"), degrees_df, ["node"]
    ).fillna(0, ["n_links"])
    labelled_df = materialize(with_root(link_counts_df, find_component_roots(edges_df)))
    components_df = labelled_df.groupBy("root").agg(
        F.min("vec_id").alias("component_id")
    )
    return join_lookup(labelled_df, components_df, ["root"], "inner").select(
        "vec_id",
        "n_links",
        "component_id",
        equal_null("vec_id", "component_id").alias("kept"),
    )
