"""Exact and fuzzy line deduplication, using a partition-based edit-distance join.

Each line is split into `max_edits + 1` segments, so any line within `max_edits` edits contains at
least one segment unchanged. Each line is indexed by its length and segments, and probes the indexes
for its own and shorter lengths with the few substrings that could match a segment. See
Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins", 2011.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    isnull,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from clickledger.llm.batches import Batches, split_batches, map_batches, pack, unpack
from clickledger.llm.edit_distance import is_within_edit_distance
from clickledger.llm.linking import Similarity, find_similarity_components, with_root
from clickledger.llm.ragged import hash_combine, lengths_to_offsets, parity_sketches
from clickledger.llm.shared_keys import Signatures, find_shared_keys
from clickledger.llm.words import has_word, let
from clickledger.operators.keyed import broadcast_if_small, first_per_key, join_lookup
from clickledger.operators.steps import store
from clickledger.session import materialize

# Substring metadata: the line's hash, and whether it is an indexed segment or only a probe.
SUBSTRING_DTYPE = np.dtype([("owner", "i8"), ("indexed", "?")])

BATCH_BYTES = 2**19
SKETCH_WORDS = 4
HASH_BASE = 0x9E3779B97F4A7C15


def _decode_line(line: bytes) -> str:
    return line.decode(errors="surrogateescape")


def _to_code_points(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all lines as a flat array, with per-line offsets."""
    texts = map(_decode_line, lines.cast(pa.binary()).to_pylist())
    utf32_lines = [text.encode("utf-32-le", "surrogatepass") for text in texts]
    return unpack(pa.array(utf32_lines, pa.large_binary()), "<u4")


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


@dataclass(frozen=True)
class LineMatchConfig:
    """Match lines of at least `min_chars` characters within an edit distance of `max_edits`.

    Shorter lines must match exactly, because a few edits can turn them into unrelated lines.
    """

    max_edits: int = 2
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not 0 <= 2 * self.max_edits < self.min_chars:
            raise ValueError("min_chars must be more than twice max_edits")

    def probes(self) -> np.ndarray:
        """Return (length difference, segment index, shift) rows for probing equal or shorter lines.

        A segment only needs probing where the edits on each side of it do not outnumber the
        segments on that side.
        """
        max_edits = self.max_edits
        return np.array(
            [
                (length_diff, segment, shift)
                for length_diff in range(max_edits + 1)
                for segment in range(max_edits + 1)
                for shift in range(-segment, segment + 1)
                if abs(length_diff - shift) <= max_edits - segment
            ]
        )

    def substrings(self, batches: Batches) -> Iterator[Signatures]:
        """Yield each line's segments and probes, hashed with the indexed length and segment index."""
        length_diff, segment, shift = self.probes().T
        n_segments = self.max_edits + 1
        powers = inverses = np.empty(0, np.uint64)
        for batch in split_batches(batches, "line", BATCH_BYTES):
            code_points, offsets = _to_code_points(batch["line"])
            if len(powers) < len(code_points):
                count = max(len(code_points), BATCH_BYTES)
                powers = _powers(HASH_BASE, count)
                inverses = _powers(pow(HASH_BASE, -1, 2**64), count)
            prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
            np.cumsum(powers[: len(code_points)] * code_points, out=prefix_sums[1:])

            lengths = np.diff(offsets)[:, None] - length_diff
            starts = offsets[:-1, None] + shift + lengths * segment // n_segments
            ends = offsets[:-1, None] + shift + lengths * (segment + 1) // n_segments
            hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
            records = np.zeros(hashes.shape, SUBSTRING_DTYPE)
            records["owner"] = batch["node"].to_numpy()[:, None]
            records["indexed"] = (length_diff == 0) & (shift == 0)
            yield hash_combine(
                hashes, lengths * n_segments + segment
            ).ravel(), records.ravel()

    def allowance(self, length: np.ndarray, other_length: np.ndarray) -> np.ndarray:
        """Return the maximum sketch distance for a match, or -1 if the lengths rule one out.

        Each edit removes at most two character bigrams and adds at most two.
        """
        return np.where(
            abs(length - other_length) <= self.max_edits, 4 * self.max_edits, -1
        )

    def verify(self, line: bytes, other_line: bytes) -> bool:
        return is_within_edit_distance(
            _decode_line(line), _decode_line(other_line), self.max_edits
        )


def _build_sketches(batch: pa.RecordBatch) -> pa.RecordBatch:
    code_points, offsets = _to_code_points(batch["line"])
    bigrams = np.delete(
        hash_combine(code_points, np.roll(code_points, -1)), offsets[1:] - 1
    )
    lengths = np.diff(offsets)
    widths = np.full(len(batch), SKETCH_WORDS)
    return pa.record_batch(
        {
            "node": batch["node"],
            "size": lengths,
            "sketch": pack(
                parity_sketches(bigrams, lengths - 1, widths),
                lengths_to_offsets(widths),
            ),
            "content": batch["line"].cast(pa.binary()),
        }
    )


def _find_line_roots(
    lines: DataFrame, n_lines: int, config: LineMatchConfig
) -> DataFrame:
    """Cluster `n_lines` (`node`, `line`) rows and return an edge from each linked node to its root."""

    def build_features(nodes: DataFrame) -> DataFrame:
        node_keys = store(nodes)
        matched = lines.join(
            broadcast_if_small(node_keys.rows, node_keys.count), "node", "left_semi"
        )
        distinct_lines = first_per_key(matched, ["node"], ["line"])
        schema = "node long, size long, sketch binary, content binary"
        return map_batches(distinct_lines, _build_sketches, schema, "line", BATCH_BYTES)

    members = (
        find_shared_keys(
            lines, config.substrings, SUBSTRING_DTYPE, n_lines * len(config.probes())
        )
        .groupBy(col("key").alias("bucket"), col("owner").alias("node"))
        .agg(bool_or("indexed").alias("leads"))
    )
    return find_similarity_components(
        members, Similarity(build_features, config.allowance, config.verify)
    )


def _find_lines_to_remove(docs: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the list of duplicate lines to remove for each `row_key` that has any."""
    lines = (
        docs.select(
            "row_key", "doc_id", posexplode(split("text", "\n")).alias("no", "line")
        )
        .filter(has_word("line"))
        .withColumn("node", xxhash64("line"))
    )
    long_lines = lines.filter(F.length("line") >= config.min_chars).select(
        "node", "line"
    )
    roots = _find_line_roots(long_lines, long_lines.count(), config)
    occurrences = materialize(with_root(lines.drop("line"), roots))
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "no", "node"
    )
    first_occurrences = (
        occurrences.groupBy("root")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )
    removal = struct(
        col("no").alias("line"),
        col("first.doc_id").alias("first_doc_id"),
        col("first.no").alias("first_line"),
        (col("node") == col("first.node")).alias("exact"),
    )
    return (
        join_lookup(occurrences, first_occurrences, ["root"], "inner")
        .filter("row_key != first.row_key OR no != first.no")
        .groupBy("row_key")
        .agg(sort_array(collect_set(removal)).alias("removed_lines"))
    )


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return every row with duplicate lines removed from `text` and listed in `removed_lines`.

    Matching lines form clusters, and only the first line of each, by `doc_id` and line number, is
    kept. Each list entry holds the zero-based `line` number, the location of the cluster's first
    line, and whether the two are an `exact` match. Lines are compared in full regardless of length,
    and blank lines are always kept.

    Null text stays null, and a text with all its lines removed becomes empty. Null ids sort last.
    Rows with the same id and text count as one document and get the same result; other ties are
    broken by a hash of the text. Empty input returns an empty DataFrame.
    """
    keyed_docs = docs.select(
        struct("*").alias("document"), xxhash64("doc_id", "text").alias("row_key")
    )
    removals = _find_lines_to_remove(
        keyed_docs.select("row_key", "document.doc_id", "document.text"), config
    )
    empty_array = array().cast(removals.schema["removed_lines"].dataType)
    removed = coalesce("removed_lines", empty_array)

    def rebuild_text(lines):
        kept_indices = array_except(
            transform(lines, lambda _, index: index), removed["line"]
        )
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    passthrough_cols = docs.drop("removed_lines").columns
    columns = {name: col("document")[name] for name in passthrough_cols}
    columns |= {
        "text": let(split("document.text", "\n"), rebuild_text),
        "removed_lines": removed,
    }
    joined = join_lookup(keyed_docs, removals, ["row_key"])
    return joined.select(*(column.alias(name) for name, column in columns.items()))
