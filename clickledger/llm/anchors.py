"""Content-defined anchors: substrings selected so that identical windows get the same anchor.

A window's minimizer is its 8-byte substring with the smallest hash. The anchor extends it to just
over half the window, on whichever side has room. Adjacent windows usually share an anchor.
See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting", 2003.
"""

from typing import NamedTuple

import numpy as np

from clickledger.llm.ragged import (
    hash_combine,
    lengths_to_segment_ids,
    ranges,
    flag_run_starts,
    run_starts_and_lengths,
    mix64,
)

SEED_BYTES = 8


class Anchors(NamedTuple):
    """Runs of consecutive windows that share an anchor."""

    starts: np.ndarray
    windows: np.ndarray
    texts: np.ndarray
    hashes: np.ndarray

    def take(self, indices: np.ndarray) -> "Anchors":
        return Anchors(*(column[indices] for column in self))


def anchor_density(window_size: int) -> float:
    """Estimate the number of anchors per byte."""
    return 3 / (window_size - SEED_BYTES + 2)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_seeds(content: np.ndarray) -> np.ndarray:
    """Return a view of the 8-byte substring at each position as an integer."""
    return np.ndarray(len(content) - SEED_BYTES + 1, "<u8", content, strides=1)


def _hash_substrings(seeds: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = mix64(seeds[starts + length - SEED_BYTES])
    for offset in range(0, length - SEED_BYTES, SEED_BYTES):
        hashes = hash_combine(hashes, seeds[starts + offset])
    return hashes


def find_anchors(content: np.ndarray, offsets: np.ndarray, window_size: int) -> Anchors:
    """Find the anchors of all windows within each text. Texts must be at least one window long."""
    seeds = _extract_seeds(content).copy()
    positions = np.arange(len(seeds), dtype=np.uint32)
    # Pack each substring's hash into the high 32 bits and its position into the low 32 bits.
    sort_keys = seeds * 0x9E3779B97F4A7C15
    sort_keys.view("<u4")[::2] = positions
    minimizer_pos = _sliding_minimum(sort_keys, window_size - SEED_BYTES + 1).astype(
        np.uint32
    )

    extension = (window_size - SEED_BYTES) // 2
    extends_left = (
        minimizer_pos - positions[: len(minimizer_pos)]
        > window_size - SEED_BYTES - extension
    )
    is_run_start = flag_run_starts(minimizer_pos, extends_left)
    is_run_start[offsets[:-1]] = is_run_start[offsets[1:-1] - window_size + 1] = True
    starts, run_lengths = run_starts_and_lengths(is_run_start)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window_size <= offsets[text_ids + 1]
    starts = starts[in_bounds]
    run_lengths = run_lengths[in_bounds]
    text_ids = text_ids[in_bounds]

    anchor_starts = minimizer_pos[starts] - extends_left[starts] * extension
    return Anchors(
        starts,
        run_lengths,
        text_ids,
        _hash_substrings(seeds, anchor_starts, SEED_BYTES + extension),
    )


def split_anchors(
    anchors: Anchors, split_mask: np.ndarray, content: np.ndarray, window_size: int
) -> Anchors:
    """Make each window in the selected runs its own anchor, so only identical windows share one."""
    split_counts = np.where(split_mask, anchors.windows, 1)
    expanded = anchors.take(lengths_to_segment_ids(split_counts))._replace(
        starts=ranges(anchors.starts, split_counts)
    )
    is_split = np.repeat(split_mask, split_counts)
    expanded.windows[is_split] = 1
    expanded.hashes[is_split] = _hash_substrings(
        _extract_seeds(content), expanded.starts[is_split], window_size
    )
    return expanded
