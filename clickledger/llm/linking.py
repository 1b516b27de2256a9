"""Connected components of a similarity graph, given that similar nodes share a bucket.

A bucket of near-duplicates can be very large, so its pairs are never fully enumerated:

1. Verify each member against the bucket's leader. This connects most of a true cluster.
2. Compare the followers outside a leader's component with all its other followers, in tiles of
   bounded size. Parity sketches prune most pairs, and each node's top-k nearest remaining
   candidates are verified.
3. If the top-k limit deferred any candidates, rebuild the tiles for the components that are still
   disconnected and verify every remaining pair.

Only pairs that are already connected are skipped, so the components are exact.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from clickledger.llm.batches import Batches, map_batches, map_partitions, unpack
from clickledger.llm.ragged import ranges, flag_run_starts, run_starts_and_lengths
from clickledger.operators.clusters import reduce_to_stars
from clickledger.operators.steps import SizedFrame, compact, sized, store

BLOCK_MEMBERS = 512
BLOCK_BYTES = 2**20
NEAREST_PARTNERS = 4
WORDS_PER_STEP = 2**20


@dataclass(frozen=True)
class Similarity:
    """Callbacks that define how nodes are compared.

    `describe` adds `size`, `sketch` and `content` to a DataFrame of `node`s. Each sketch is a parity
    sketch with a power-of-two width. `allowance` returns the maximum Hamming distance between
    similar nodes of the given sizes, or -1 if they cannot match. `verify` checks whether two
    contents match.
    """

    describe: Callable[[DataFrame], DataFrame]
    allowance: Callable[[np.ndarray, np.ndarray], np.ndarray]
    verify: Callable[[bytes, bytes], bool]


def _pair_leaders_with_followers(members: SizedFrame) -> SizedFrame:
    """Pair each `leader` with every other `node` in its buckets, deduplicated across buckets."""
    leaders = (
        members.rows.filter("leads")
        .groupBy("bucket")
        .agg(F.min("node").alias("leader"))
    )
    followers = members.rows.join(members.lookup(leaders), "bucket").filter(
        "node != leader"
    )
    pairs = members.sized(followers.select("leader", "node"))
    return store(members.sized(pairs.distinct()))


def _verify_pairs(
    pairs: DataFrame, count: int, features: SizedFrame, verify: Callable
) -> DataFrame:
    """Keep the (`high`, `low`) pairs whose contents match. `pairs` has at most `count` rows."""
    estimated_size = features.size * (1 + 2 * count / max(features.count, 1))
    for side in ("high", "low"):
        contents = features.rows.select("node", "content").toDF(side, f"{side}_content")
        pairs = sized(pairs.join(contents, side), estimated_size)

    def keep_similar(batch: pa.RecordBatch) -> pa.RecordBatch:
        is_similar = map(
            verify, batch["high_content"].to_pylist(), batch["low_content"].to_pylist()
        )
        return batch.select(["high", "low"]).filter(pa.array(is_similar, pa.bool_()))

    return map_batches(pairs, keep_similar, "high long, low long", "high_content")


def with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node` from node-to-root edges, defaulting to the node itself."""
    labelled = rows.join(roots.toDF("node", "root"), "node", "left")
    return labelled.withColumn("root", coalesce("root", "node"))


def _build_tiles(
    leader_pairs: SizedFrame, features: SizedFrame, roots: DataFrame
) -> DataFrame:
    """Build one row per pair of a leader's follower blocks, unless both are in its component."""
    sketch_bytes = features.lookup(
        features.rows.select("node", length("sketch").alias("bytes"))
    )
    labelled = (
        leader_pairs.sized(
            with_root(leader_pairs.rows, roots).join(sketch_bytes, "node")
        )
        .join(roots.toDF("leader", "leader_root"), "leader", "left")
        .withColumn("outside", col("root") != coalesce("leader_root", "leader"))
        .select("leader", "node", "root", "outside", "bytes")
    )
    followers = store(leader_pairs.sized(labelled))
    is_outside = col("outside")
    member_bytes = greatest("bytes", lit(BLOCK_BYTES // BLOCK_MEMBERS))
    unresolved_leaders = (
        followers.rows.groupBy("leader")
        .agg(
            ceil(F.sum(when(is_outside, member_bytes)) / BLOCK_BYTES).alias("outer"),
            ceil(
                F.sum(when(is_outside, 0).otherwise(member_bytes)) / BLOCK_BYTES
            ).alias("inner"),
            (F.min("root") < F.max("root")).alias("apart"),
        )
        .filter("apart")
    )
    n_outer, n_inner = col("outer"), col("inner")
    block = when(is_outside, pmod("node", n_outer)).otherwise(
        n_outer + pmod("node", n_inner)
    )
    paired_blocks = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    return (
        followers.rows.join(followers.lookup(unresolved_leaders), "leader")
        .join(features.rows.select("node", "size", "sketch"), "node")
        .withColumns({"block": block, "facing": explode(paired_blocks)})
        .groupBy("leader", least("block", "facing"), greatest("block", "facing"))
        .agg(collect_list(struct("node", "root", "size", "block", "facing", "sketch")))
        .toDF("leader", "first_block", "second_block", "members")
    )


def _folded(words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """XOR-fold the sketches to their minimum width and return them as a matrix.

    XORing the two halves of a parity sketch gives the parity sketch of half the width.
    """
    widths = np.diff(offsets)
    rows = words[offsets[0] : offsets[-1]].reshape(-1, widths.min())
    return np.bitwise_xor.reduceat(rows, (offsets[:-1] - offsets[0]) // widths.min())


def _find_candidate_pairs(
    tile: dict[str, np.ndarray], sketches: np.ndarray, max_distance: Callable
) -> Iterator[np.ndarray]:
    """Yield (left, right, Hamming distance) columns for unconnected pairs within `max_distance`."""
    chunk_size = max(1, WORDS_PER_STEP // sketches.size)
    for start in range(0, len(sketches), chunk_size):
        chunk = {
            name: column[start : start + chunk_size, None]
            for name, column in tile.items()
        }
        is_candidate = (chunk["root"] < tile["root"]) & (
            chunk["facing"] == tile["block"]
        )
        left, right = np.nonzero(is_candidate)
        left += start
        distances = np.bitwise_count(sketches[left] ^ sketches[right]).sum(1, np.int64)
        is_close = distances <= max_distance(tile["size"][left], tile["size"][right])
        yield np.stack([left, right, distances])[:, is_close]


def _is_among_nearest(
    members: np.ndarray, distances: np.ndarray, count: int
) -> np.ndarray:
    """Return a mask selecting the `count` nearest pairs for each member."""
    order = np.lexsort((distances, members))
    mask = np.empty(len(order), bool)
    mask[order] = (
        ranges(0, run_starts_and_lengths(flag_run_starts(members[order]))[1]) < count
    )
    return mask


def _screen_candidates(
    tiles: DataFrame, max_distance: Callable, top_k: int | None
) -> DataFrame:
    """Return the pairs to verify, with `held_back` set if `top_k` deferred others in their tile."""

    def screen_partition(batches: Batches) -> Batches:
        for batch in batches:
            members, tile_offsets = (
                batch["members"].values,
                batch["members"].offsets.to_numpy(),
            )
            words, offsets = unpack(members.field("sketch"), np.uint64)
            names = ("node", "root", "size", "block", "facing")
            columns = {name: members.field(name).to_numpy() for name in names}
            for start, end in zip(tile_offsets, tile_offsets[1:]):
                tile = {name: column[start:end] for name, column in columns.items()}
                sketches = _folded(words, offsets[start : end + 1])
                *endpoints, distances = np.hstack(
                    list(_find_candidate_pairs(tile, sketches, max_distance))
                )
                if len(distances):
                    yield _build_pair_batch(tile, np.stack(endpoints), distances, top_k)

    schema = "high long, low long, held_back boolean"
    pairs = map_partitions(tiles.select("members"), screen_partition, schema)
    return pairs.groupBy("high", "low").agg(bool_or("held_back").alias("held_back"))


def _build_pair_batch(
    tile: dict[str, np.ndarray],
    endpoints: np.ndarray,
    distances: np.ndarray,
    top_k: int | None,
) -> pa.RecordBatch:
    if top_k is not None:
        # Apply the limit to the higher-degree endpoint, so a node outside a large cluster is
        # verified against only a few of its members.
        degrees = np.bincount(endpoints.ravel())
        group_keys = np.where(
            degrees[endpoints[0]] >= degrees[endpoints[1]], *endpoints
        )
        endpoints = endpoints[:, _is_among_nearest(group_keys, distances, top_k)]
    nodes = tile["node"][endpoints]
    has_deferred = np.full(endpoints.shape[1], endpoints.shape[1] < len(distances))
    return pa.record_batch(
        {"high": nodes.max(0), "low": nodes.min(0), "held_back": has_deferred}
    )


def find_similarity_components(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return an edge (`high`, `low`) from each linked node to the minimum node in its component.

    `members` must be unique on (`bucket`, `node`). Any two similar nodes must share a bucket in
    which at least one member has `leads` set.
    """
    leader_pairs = _pair_leaders_with_followers(store(members))
    nodes = leader_pairs.rows.select(explode(array("leader", "node")).alias("node"))
    features = store(similarity.describe(nodes.distinct()))
    star_edges = leader_pairs.rows.select(
        greatest("node", "leader").alias("high"), least("node", "leader").alias("low")
    )
    edges = _verify_pairs(
        leader_pairs.sized(star_edges.distinct()),
        leader_pairs.count,
        features,
        similarity.verify,
    )
    roots = reduce_to_stars(store(edges))
    for top_k in (NEAREST_PARTNERS, None):
        tiles = _build_tiles(leader_pairs, features, roots.as_lookup())
        pairs = compact(_screen_candidates(tiles, similarity.allowance, top_k))
        count, has_deferred = pairs.agg(F.count("*"), bool_or("held_back")).first()
        if count:
            edges = _verify_pairs(pairs, count, features, similarity.verify)
            roots = reduce_to_stars(store(roots.rows.union(edges)))
        if not has_deferred:
            break
    return roots.as_lookup()
