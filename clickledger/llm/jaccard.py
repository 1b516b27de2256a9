"""Near-duplicate document detection by word-shingle Jaccard similarity, using a parity-sketch join.

Shingle sets are grouped into power-of-two size bands. Within a band, each set is XOR-hashed into a
sketch with the same number of blocks, so common shingles cancel when sketches are compared. Similar
sets differ in at most `d` shingles, so their sketches have a Hamming distance of at most `d` blocks
and, by the pigeonhole principle, share one of their first `d + 1` blocks in any global order
(prefix filtering). Blocks are ordered by ascending frequency, so boilerplate shared by many
documents produces no candidate pairs unless it makes up most of their text.

Each shingle's full hash is XORed into its block, which prevents accidental collisions between
unrelated blocks. When many sets share a block, sketches with one bit per shingle prune further
pairs by Hamming distance. The remaining candidates are verified against their shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from clickledger.llm.batches import Batches, split_batches, map_batches, pack
from clickledger.llm.linking import Similarity, find_similarity_components, with_root
from clickledger.llm.ragged import (
    hash_combine,
    lengths_to_offsets,
    lengths_to_segment_ids,
    parity_sketches,
    ranges,
    flag_run_starts,
    mix64,
    xor_cells,
)
from clickledger.llm.shared_keys import Signatures, find_shared_keys
from clickledger.operators.keyed import broadcast_if_small, first_per_key, join_lookup
from clickledger.operators.steps import store
from clickledger.session import materialize

# Block metadata: the set's digest, the size band, the number of blocks the prefix filter may drop,
# and whether this is the set's own band.
BLOCK_DTYPE = np.dtype(
    [("owner", "i8"), ("band", "i1"), ("spare", "i4"), ("leads", "?")]
)

WORD_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64) - 1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the word count of each text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, np.asarray(encoded.dictionary)), np.uint64
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    return hashes[encoded.indices.to_numpy()[is_word]], np.diff(word_offsets)


@dataclass(frozen=True)
class ShingleSets:
    """Sorted, distinct shingle hashes for each text, stored as a flat array with offsets."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        word_hashes, word_counts = _hash_words(texts)
        # Zero-pad each text so that one with fewer than `width` words still yields a shingle.
        padded = np.insert(word_hashes, np.repeat(word_counts.cumsum(), width), 0)
        rolling_hashes = padded[: len(padded) - width + 1].copy()
        for shift in range(1, width):
            rolling_hashes *= WORD_HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(word_counts - width + 1, word_counts > 0)
        shingles = mix64(
            rolling_hashes[ranges(lengths_to_offsets(word_counts + width)[:-1], counts)]
        )
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = flag_run_starts(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(shingles[is_first], lengths_to_offsets(is_first)[offsets])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        sets = np.split(self.shingles, self.offsets[1:-1])
        return np.fromiter(map(xxh3_64_intdigest, sets), np.uint64).view(np.int64)


@dataclass(frozen=True)
class JaccardMatchConfig:
    """Match texts whose `words`-word shingle sets have a Jaccard similarity of at least `percent`."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 50 to 100 percent"
            )

    def allowance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference for a match, or -1 if the sizes rule one out."""
        can_match = 100 * np.minimum(size, other_size) >= self.percent * np.maximum(
            size, other_size
        )
        return np.where(
            can_match,
            (100 - self.percent) * (size + other_size) // (100 + self.percent),
            -1,
        )

    def verify(self, shingles: bytes, other_shingles: bytes) -> bool:
        merged = np.sort(np.frombuffer(shingles + other_shingles, np.uint64))
        n_common = np.count_nonzero(merged[1:] == merged[:-1])
        return bool(100 * n_common >= self.percent * (len(merged) - n_common))

    def blocks(self, batches: Batches) -> Iterator[Signatures]:
        """Yield each set's blocks for its own band, and for the band below if it can hold a match."""
        for batch in split_batches(batches, "text"):
            sets = ShingleSets.of(batch["text"], self.words)
            sizes, digests = sets.sizes, sets.digests()
            own_bands = _size_band(sizes)
            min_bands = _size_band(-(-sizes * self.percent // 100))
            yield self._band_blocks(sets, digests, sizes > 0, own_bands, leads=True)
            yield self._band_blocks(
                sets, digests, min_bands < own_bands, min_bands, leads=False
            )

    def _band_blocks(
        self,
        sets: ShingleSets,
        digests: np.ndarray,
        mask: np.ndarray,
        bands: np.ndarray,
        leads: bool,
    ) -> Signatures:
        sizes, bands = sets.sizes[mask], bands[mask]
        # Use 1.5 times as many blocks as the band's maximum symmetric difference.
        widths = np.maximum(1, -(-(3 << bands) * (100 - self.percent) // self.percent))
        shingles = sets.shingles[np.repeat(mask, sets.sizes)]
        blocks = xor_cells(shingles, shingles, sizes, widths)
        max_match_sizes = 100 * sizes // self.percent if leads else (2 << bands) - 1
        prefix_lengths = self.allowance(sizes, max_match_sizes) + 1

        # Empty blocks sort last, so they are used only when needed to complete a set's prefix.
        set_ids = lengths_to_segment_ids(widths)
        offsets = lengths_to_offsets(widths)
        empty_cumsum = lengths_to_offsets(blocks == 0)
        surplus = widths - np.diff(empty_cumsum[offsets]) - prefix_lengths
        empty_cutoff = (empty_cumsum[offsets[:-1]] - surplus)[set_ids]
        selected = np.flatnonzero((blocks != 0) | (empty_cumsum[1:] <= empty_cutoff))
        set_ids = set_ids[selected]

        records = np.zeros(len(sizes), BLOCK_DTYPE)
        records["owner"], records["band"] = digests[mask], bands
        records["spare"], records["leads"] = np.maximum(surplus, 0), leads
        positions = selected + ((bands << 32) - offsets[:-1])[set_ids]
        return hash_combine(blocks[selected], positions), records.take(set_ids)


def _build_profiles(texts: DataFrame, config: JaccardMatchConfig) -> DataFrame:
    """Compute each row's shingle count and set digest. Identical sets map to the same `node`."""

    def profile_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(batch["text"], config.words)
        with_counts = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(sets.sizes)
        )
        return with_counts.append_column("node", pa.array(sets.digests()))

    keyed_texts = texts.withColumn("row_key", xxhash64("doc_id", "text"))
    return map_batches(
        keyed_texts,
        profile_batch,
        "doc_id long, row_key long, n_shingles long, node long",
    )


def _select_rarest_blocks(blocks: DataFrame) -> DataFrame:
    """Apply the prefix filter by dropping each set's `spare` most frequent shared blocks."""
    shared = store(blocks.distinct())
    frequencies = shared.rows.groupBy("key").agg(count("*").alias("holders"))
    frequency_window = Window.partitionBy("owner", "band").orderBy(
        desc("holders"), "key"
    )
    rarest = (
        shared.sized(shared.rows.join(shared.lookup(frequencies), "key"))
        .withColumn("place", row_number().over(frequency_window))
        .filter("place > spare")
        .select(col("key").alias("bucket"), col("owner").alias("node"), "leads")
    )
    members = (
        shared.sized(rarest)
        .groupBy("bucket", "node")
        .agg(bool_or("leads").alias("leads"))
    )
    return shared.sized(members)


def _build_similarity(
    texts: DataFrame, profiles: DataFrame, config: JaccardMatchConfig
) -> Similarity:
    def build_sketches(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = ShingleSets.of(batch["text"], config.words)
        # With 8 to 16 bits per shingle, collisions rarely mask a difference.
        widths = 1 << np.maximum(_size_band(sets.sizes) - 2, 0)
        sketches = parity_sketches(sets.shingles, sets.sizes, widths)
        return pa.record_batch(
            {
                "node": sets.digests(),
                "size": sets.sizes,
                "sketch": pack(sketches, lengths_to_offsets(widths)),
                "content": pack(sets.shingles, sets.offsets),
            }
        )

    def build_features(nodes: DataFrame) -> DataFrame:
        representatives = profiles.groupBy("node").agg(F.min("row_key").alias("wanted"))
        row_keys = store(representatives.join(nodes, "node").select("wanted"))
        join_condition = xxhash64("doc_id", "text") == col("wanted")
        matched = texts.join(
            broadcast_if_small(row_keys.rows, row_keys.count),
            join_condition,
            "left_semi",
        )
        # Duplicate rows all pass the semi join. Deduplicate to avoid fan-out in downstream joins.
        distinct_texts = matched.select("text").distinct()
        return map_batches(
            distinct_texts,
            build_sketches,
            "node long, size long, sketch binary, content binary",
        )

    return Similarity(build_features, config.allowance, config.verify)


def _assign_clusters(docs: DataFrame, config: JaccardMatchConfig) -> DataFrame:
    """Return each row's profile and cluster `root`. A row with no words forms its own cluster."""
    texts = docs.selectExpr("bigint(doc_id)", "text")
    profiles = materialize(_build_profiles(texts, config))
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    blocks = find_shared_keys(texts, config.blocks, BLOCK_DTYPE, total_shingles)
    roots = find_similarity_components(
        _select_rarest_blocks(blocks), _build_similarity(texts, profiles, config)
    )
    node = when(col("n_shingles") > 0, col("node")).otherwise(col("row_key"))
    return materialize(with_root(profiles.withColumn("node", node), roots))


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardMatchConfig = JaccardMatchConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_linked` for each row.

    `component_id` is the minimum id in the row's connected component, and `n_linked` is the number
    of other rows in it. Texts are compared in full. A text shorter than the shingle width yields
    one shingle, and a null or wordless text matches nothing. Matching uses only the text, so
    duplicate rows match each other. `component_id` is null only if every id in the component is
    null. Empty input returns an empty DataFrame.
    """
    clustered = _assign_clusters(docs, config)
    n_linked = greatest(count_if(col("n_shingles") > 0) - 1, lit(0))
    clusters = clustered.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), n_linked.alias("n_linked")
    )
    labelled = join_lookup(clustered, clusters, ["root"], "inner")
    return labelled.select("doc_id", "n_shingles", "component_id", "n_linked")


def drop_near_duplicates(
    docs: DataFrame, config: JaccardMatchConfig = JaccardMatchConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each `cluster_near_duplicates` cluster, with all columns.

    Null ids sort last and ties are broken by row hash, so exactly one row per cluster is kept.
    """
    order = [asc_nulls_last("doc_id"), "row_key"]
    canonical_keys = first_per_key(
        _assign_clusters(docs, config), ["root"], order
    ).select("row_key")
    row_key = xxhash64(col("doc_id").cast("long"), "text")
    keyed_docs = docs.select(row_key.alias("row_key"), struct("*").alias("document"))
    distinct_docs = first_per_key(
        keyed_docs, ["row_key"], [xxhash64(col("document").cast("string"))]
    )
    return distinct_docs.join(canonical_keys, "row_key", "left_semi").select(
        "document.*"
    )
