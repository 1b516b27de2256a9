"""Remove passages that already appear in an earlier document, using sharded suffix arrays.

1. A prefilter drops windows whose anchor appears in no other text, since they cannot be repeats.
2. The remaining passages are grouped into shards. Each shard builds a suffix array and a longest
   common prefix (LCP) array to find the windows that repeat within it.
3. Each shard emits its other windows as sorted runs, one per merge partition (the `lane` column).
   Windows are partitioned by anchor, so equal windows are co-located. Each partition then merges
   the runs from all shards using binary search.

Windows are always matched by exact byte comparison. A shard emits a window for only one document,
however many of its documents contain it. At the boundaries of a common passage, though, each
document has distinct windows under the same anchor. To avoid skew, the windows of such a hot
anchor are partitioned individually.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    explode,
    length,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from clickledger.llm.anchors import (
    SEED_BYTES,
    anchor_density,
    find_anchors,
    split_anchors,
)
from clickledger.llm.batches import (
    Batches,
    split_batches,
    group_by_min_size,
    map_batches,
    map_partitions,
    pack,
    total_text_bytes,
    unpack,
)
from clickledger.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    flag_run_starts,
    run_minima,
    run_starts_and_lengths,
    stable_argsort,
)
from clickledger.llm.shared_keys import (
    Signatures,
    hashes_to_keys,
    get_partition_count,
    find_shared_keys,
)
from clickledger.llm.suffix_arrays import (
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from clickledger.llm.words import null_to_empty
from clickledger.operators.keyed import broadcast_if_small, first_per_key, join_lookup
from clickledger.operators.steps import materialize_with_shuffle_cleanup

SECTION_BYTES = 2**18
SHARD_BYTES = 2**19
WINDOWS_PER_PARTITION = 2**20
# An anchor has about 20 windows per text, so this many texts fill a sixth of a merge partition.
MAX_TEXTS_PER_ANCHOR = 2**13

ANCHOR_DTYPE = np.dtype([("owner", "i8")])
# A range of consecutive windows in one text. It spans the first window plus one byte per extra one.
WINDOW_RANGE_DTYPE = np.dtype(
    [("doc_id", "i8"), ("digest", "i8"), ("start", "i4"), ("windows", "i4")]
)

# A run is one merge partition's share of a suffix array. `low` and `high` are the 16-bit halves of
# its window indices, which compress better separately. A row without `content` lists window ranges
# already known to be repeats.
RUNS_SCHEMA = pa.schema(
    {"lane": pa.int64()}
    | dict.fromkeys(["stretches", "content", "low", "high"], pa.binary())
)
SPANS_TYPE = "array<struct<start: long, length: long>>"


class Shard(NamedTuple):
    """Concatenated passages and the window ranges (`stretches`) they contain.

    `places` holds each range's byte offset in `content`, and `lanes` its merge partition id.
    """

    content: np.ndarray
    stretches: np.ndarray
    places: np.ndarray
    lanes: np.ndarray


def _iter_sections(batches: Batches, window: int) -> Iterator[tuple]:
    """Yield (batch, bytes, offsets, section start), splitting long texts with overlap."""
    for batch in split_batches(batches, "text", SECTION_BYTES):
        content, offsets = unpack(batch["text"])
        for section_start in range(0, len(content) - window + 1, SECTION_BYTES):
            section = content[
                section_start : section_start + SECTION_BYTES + window - 1
            ]
            yield batch, section, np.minimum(offsets, len(section)), section_start


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges, given in start order, into (starts, lengths)."""
    max_ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(starts), bool)
    is_first[1:] = starts[1:] > max_ends[:-1]
    return starts[is_first], max_ends[np.roll(is_first, -1)] - starts[is_first]


def _is_in_lists(keys: np.ndarray, lists: pa.Array) -> np.ndarray:
    return np.asarray(pc.is_in(keys, lists.flatten()))


def _extract_candidate_passages(
    batches: Batches, window: int, key_partitions: int, merge_partitions: int
) -> Iterator[Shard]:
    for batch, content, offsets, section_start in _iter_sections(batches, window):
        anchors = find_anchors(content, offsets, window)
        keys = hashes_to_keys(anchors.hashes, key_partitions)
        shared_indices = np.flatnonzero(_is_in_lists(keys, batch["shared"]))
        is_hot = _is_in_lists(keys[shared_indices], batch["crowded"])
        candidates = split_anchors(
            anchors.take(shared_indices), is_hot, content, window
        )
        starts, counts, text_ids, hashes = candidates
        window_ranges = np.zeros(len(starts), WINDOW_RANGE_DTYPE)
        window_ranges["doc_id"] = (
            batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()[text_ids]
        )
        window_ranges["digest"] = batch["digest"].to_numpy()[text_ids]
        window_ranges["start"], window_ranges["windows"] = (
            starts - offsets[text_ids] + section_start,
            counts,
        )
        byte_indices = ranges(*_merge_ranges(starts, starts + counts + window - 1))
        positions = np.searchsorted(byte_indices, starts)
        yield Shard(
            content[byte_indices],
            window_ranges,
            positions,
            (hashes % merge_partitions).astype(np.int64),
        )


def _concat_shards(shards: list[Shard]) -> Shard:
    offsets = lengths_to_offsets([len(shard.content) for shard in shards])
    rebased = [
        shard._replace(places=shard.places + offset)
        for shard, offset in zip(shards, offsets)
    ]
    return Shard(*map(np.concatenate, zip(*rebased)))


def _merge_windows_into_ranges(
    window_ranges: np.ndarray, window_ids: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge consecutive selected windows into ranges, without crossing group boundaries.

    Return the ranges and the index in `window_ids` of each range's first window.
    """
    range_ids = lengths_to_segment_ids(window_ranges["windows"])[window_ids]
    starts = (
        window_ids
        + (window_ranges["start"] - lengths_to_offsets(window_ranges["windows"])[:-1])[
            range_ids
        ]
    )
    is_run_start = flag_run_starts(
        window_ranges["digest"][range_ids],
        starts - np.arange(len(window_ids)),
        *group_keys,
    )
    run_starts, lengths = run_starts_and_lengths(is_run_start)
    merged = window_ranges.take(range_ids[run_starts])
    merged["start"], merged["windows"] = starts[run_starts], lengths
    return merged, run_starts


def _flag_repeated_windows(
    window_ranges: np.ndarray, order: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    """Flag windows that also appear in a document with a lower id.

    `order` sorts the windows, and `is_run_start` marks each run of equal windows in that order.
    """
    doc_ids = np.repeat(window_ranges["doc_id"], window_ranges["windows"])[order]
    is_repeat = np.empty(len(order), bool)
    is_repeat[order] = doc_ids > run_minima(doc_ids, is_run_start)
    return is_repeat


def _sort_shard(shard: Shard, window: int) -> Batches:
    """Yield the repeats within a shard, then its other windows as one sorted run per partition."""
    counts = shard.stretches["windows"]
    positions = ranges(shard.places, counts)
    window_ids = np.full(len(shard.content), -1, np.int32)
    window_ids[positions] = np.arange(len(positions))
    suffix_array = build_suffix_array(shard.content)
    group_ids = np.cumsum(build_lcp_array(shard.content, suffix_array) < window)
    order = window_ids[suffix_array]
    order, group_ids = order[order >= 0], group_ids[order >= 0]
    is_repeat = _flag_repeated_windows(
        shard.stretches, order, flag_run_starts(group_ids)
    )
    repeats, _ = _merge_windows_into_ranges(shard.stretches, np.flatnonzero(is_repeat))
    passthrough_id = -1 - int(shard.stretches["digest"][0]) % 2**62
    yield pa.RecordBatch.from_pylist(
        [{"lane": passthrough_id, "stretches": repeats.tobytes()}], RUNS_SCHEMA
    )

    partition_ids = np.repeat(shard.lanes, counts)
    by_position, by_suffix = np.flatnonzero(~is_repeat), order[~is_repeat[order]]
    by_position, by_suffix = (
        ids[stable_argsort(partition_ids[ids])] for ids in (by_position, by_suffix)
    )
    partition_ids = partition_ids[by_position]
    partition_starts, partition_sizes = run_starts_and_lengths(
        flag_run_starts(partition_ids)
    )
    window_ids[by_position] = ranges(0, partition_sizes)
    window_ids = window_ids[by_suffix]
    window_bounds = lengths_to_offsets(partition_sizes)
    # Consecutive windows from different sections of a text are not contiguous in the shard.
    shifts = positions[by_position] - np.arange(len(by_position))
    window_ranges, first_indices = _merge_windows_into_ranges(
        shard.stretches, by_position, partition_ids, shifts
    )
    range_bounds = np.searchsorted(first_indices, window_bounds)
    sizes = window_ranges["windows"] + window - 1
    content = shard.content[ranges(positions[by_position[first_indices]], sizes)]
    columns = [
        partition_ids[partition_starts],
        pack(window_ranges, range_bounds),
        pack(content, lengths_to_offsets(sizes)[range_bounds]),
        pack(window_ids.astype(np.uint16), window_bounds),
        pack((window_ids >> 16).astype(np.uint16), window_bounds),
    ]
    yield pa.record_batch(columns, schema=RUNS_SCHEMA)


def _merge_partition(partition: pa.Table, window: int) -> pa.Table:
    """Merge a partition's sorted runs and return the byte ranges of its repeats."""
    columns = {name: partition[name].combine_chunks() for name in RUNS_SCHEMA.names}
    window_ranges, _ = unpack(columns["stretches"], WINDOW_RANGE_DTYPE)
    content, _ = unpack(columns["content"])
    if len(content):
        (low, bounds), (high, _) = unpack(columns["low"], "u2"), unpack(
            columns["high"], "u2"
        )
        window_ids = np.repeat(bounds[:-1], np.diff(bounds)) + (
            high.astype(np.int64) << 16 | low
        )
        counts = window_ranges["windows"]
        positions = ranges(lengths_to_offsets(counts + window - 1)[:-1], counts)
        windows = np.ndarray(
            len(content) - window + 1, f"S{window}", content, strides=1
        )
        keys = windows[positions[window_ids]]
        order = merge_runs(keys, bounds)
        is_repeat = _flag_repeated_windows(
            window_ranges, window_ids[order], flag_run_starts(keys.take(order))
        )
        window_ranges, _ = _merge_windows_into_ranges(
            window_ranges, np.flatnonzero(is_repeat)
        )
    starts = window_ranges["start"].astype(np.int64)
    ends = starts + window_ranges["windows"] + window - 1
    return pa.table(
        {"digest": window_ranges["digest"].copy(), "start": starts, "end": ends}
    )


def _remove_repeats(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Remove the `repeats` byte ranges from each text. They must be sorted and may overlap."""
    content, offsets = unpack(batch["text"])
    text_ids = lengths_to_segment_ids(
        batch["repeats"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        column.to_numpy() for column in batch["repeats"].flatten().flatten()
    )
    # Pad the offsets by one byte per text so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, lengths = _merge_ranges(
        starts + padded_offsets[text_ids], ends + padded_offsets[text_ids]
    )
    bounds = np.searchsorted(starts, padded_offsets)
    text_ids = lengths_to_segment_ids(np.diff(bounds))
    edges = np.column_stack([starts - text_ids, starts - text_ids + lengths]).ravel()
    keep_mask = np.arange(len(edges) + 1) % 2 == 0
    kept_bytes = content[
        np.repeat(keep_mask, np.diff(edges, prepend=0, append=len(content)))
    ]
    spans = pa.StructArray.from_arrays(
        [starts - padded_offsets[text_ids], lengths], ["start", "length"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(bounds.astype(np.int32), spans),
            "kept": pack(kept_bytes, offsets - lengths_to_offsets(lengths)[bounds]),
        }
    )


def _find_shared_anchors(
    texts: DataFrame, anchor_count: float, window: int, skew_threshold: int
) -> DataFrame:
    """Return each `digest` with its `shared` anchor keys and the hot keys among them (`crowded`)."""

    def compute_signatures(batches: Batches) -> Iterator[Signatures]:
        for batch, content, offsets, _ in _iter_sections(batches, window):
            anchors = find_anchors(content, offsets, window)
            yield anchors.hashes, batch["digest"].to_numpy()[anchors.texts].view(
                ANCHOR_DTYPE
            )

    candidates = materialize_with_shuffle_cleanup(
        find_shared_keys(
            texts.select("digest", "text"),
            compute_signatures,
            ANCHOR_DTYPE,
            anchor_count,
        )
        .groupBy(col("owner").alias("digest"))
        .agg(collect_set("key").alias("shared"))
    )
    digest_keys = candidates.select("digest", explode("shared").alias("key"))
    hot_keys = materialize_with_shuffle_cleanup(
        digest_keys.groupBy("key")
        .count()
        .filter(col("count") > skew_threshold)
        .select("key")
    )
    hot_keys_by_digest = (
        digest_keys.join(
            broadcast_if_small(hot_keys, hot_keys.count()), "key", "left_semi"
        )
        .groupBy("digest")
        .agg(collect_list("key").alias("crowded"))
    )
    return candidates.join(hot_keys_by_digest, "digest", "left")


def _find_repeated_ranges(
    texts: DataFrame,
    unique_texts: DataFrame,
    total_bytes: int,
    window: int,
    skew_threshold: int,
) -> DataFrame:
    """Return (`digest`, `start`, `end`) ranges covering all repeated windows in `unique_texts`."""
    # Merge partitions are hashed to shuffle partitions, and must outnumber them to spread evenly.
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    merge_partitions = max(total_bytes // WINDOWS_PER_PARTITION, 2 * shuffle_partitions)
    anchor_count = total_bytes * anchor_density(window)
    key_partitions = get_partition_count(texts.sparkSession, anchor_count)

    def sort_shards(batches: Batches) -> Batches:
        passages = _extract_candidate_passages(
            batches, window, key_partitions, merge_partitions
        )
        for shards in group_by_min_size(
            passages, lambda shard: len(shard.content), SHARD_BYTES
        ):
            yield from _sort_shard(_concat_shards(shards), window)

    def merge(partition: pa.Table) -> pa.Table:
        return _merge_partition(partition, window)

    candidates = _find_shared_anchors(texts, anchor_count, window, skew_threshold)
    # Sort for determinism: a retried task must build the same shards.
    sorted_texts = unique_texts.join(candidates, "digest").sortWithinPartitions(
        "digest"
    )
    schema = "lane long, stretches binary, content binary, low binary, high binary"
    sorted_runs = map_partitions(sorted_texts, sort_shards, schema)
    return sorted_runs.groupBy("lane").applyInArrow(
        merge, "digest long, start long, end long"
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, skew_threshold: int = MAX_TEXTS_PER_ANCHOR
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, removed `spans` and `kept` bytes.

    A byte of the UTF-8 text is removed if it falls within `window` consecutive bytes that also
    appear in a document with a lower id. A span may end mid-character, so `kept` is binary. Repeats
    within a document, or between rows with the same id, are retained. An anchor found in more than
    `skew_threshold` texts is a hot key, which affects partitioning but never the result.

    Null text is treated as empty, and long texts are processed in overlapping sections. Null ids
    sort last. Rows with the same id and text are deduplicated. Empty input returns no rows.
    """
    if window < SEED_BYTES:
        raise ValueError(f"the window must have at least {SEED_BYTES} bytes")
    binary_docs = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    n_bytes = length("text").cast("long").alias("n_bytes")
    texts = binary_docs.filter(n_bytes >= window).withColumn("digest", xxhash64("text"))

    unique_texts = first_per_key(texts, ["digest"], [asc_nulls_last("doc_id")])
    repeats = (
        _find_repeated_ranges(
            texts, unique_texts, total_text_bytes(docs), window, skew_threshold
        )
        .groupBy("digest")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("repeats"))
    )
    schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    deduplicated = map_batches(
        unique_texts.join(repeats, "digest", "left"), _remove_repeats, schema
    )

    doc_digests = texts.select("doc_id", "digest", n_bytes).distinct()
    first_ids = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    full_span = array(struct(lit(0), "n_bytes")).cast(SPANS_TYPE)
    exact_duplicates = (
        join_lookup(doc_digests, first_ids, ["digest"], "inner")
        .filter("NOT doc_id <=> first_id")
        .select("doc_id", "n_bytes", full_span, lit(b""))
    )
    short_docs = binary_docs.filter(n_bytes < window).distinct()
    return deduplicated.union(exact_duplicates).union(
        short_docs.select("doc_id", n_bytes, array().cast(SPANS_TYPE), "text")
    )
