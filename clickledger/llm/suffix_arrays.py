"""Build and merge suffix arrays of byte strings, and compute longest common prefix (LCP) arrays."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickledger.llm.ragged import flag_run_starts, stable_argsort

SEED_BYTES = 4


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first `depth` bytes form a group. Each pass sorts only the groups
    that still contain ties, by the rank of the suffix `depth` bytes later, which doubles the
    depth. See Larsson and Sadakane, "Faster Suffix Sorting", 2007.
    """
    size = len(text)
    suffix_array = np.arange(size)
    unsorted = np.arange(size)
    # A suffix's rank is the 1-based start position of its group. The empty suffix has rank 0.
    ranks = np.zeros(size + 1, np.int32)
    keys = np.zeros(size, np.int64)
    for shift in range(SEED_BYTES):
        keys *= 257
        keys[: max(size - shift, 0)] += text[shift:].astype(np.int16) + 1
    suffixes, depth = suffix_array, SEED_BYTES
    while len(unsorted):
        order = stable_argsort(keys)
        suffix_array[unsorted] = suffixes = suffixes[order]
        is_group_start = flag_run_starts(keys[order])
        ranks[suffixes] = new_ranks = np.maximum.accumulate(
            (unsorted + 1) * is_group_start
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = new_ranks[tied] * (size + 1) + ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def _match_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, using windows that double in size."""
    max_lengths = len(text) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    width = 16
    while len(active):
        windows = sliding_window_view(np.append(text, np.zeros(width, np.uint8)), width)
        offsets = lengths[active]
        mismatches = (
            windows[left_starts[active] + offsets]
            != windows[right_starts[active] + offsets]
        )
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = (first_mismatch == 0) & ~mismatches[:, 0]
        lengths[active] = offsets = offsets + first_mismatch + is_full_match * width
        active = active[is_full_match & (offsets < max_lengths[active])]
        width *= 2
    return np.minimum(lengths, max_lengths)


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length in bytes of each suffix and its predecessor in the suffix array.

    Kasai's algorithm scans the text and carries each length, minus one, to the next position. This
    vectorized variant first compares all positions where the carried length may be too short, then
    propagates the lengths with a running maximum. See Kasai et al., "Linear-Time
    Longest-Common-Prefix Computation in Suffix Arrays and Its Applications", 2001.
    """
    positions = np.arange(len(text))
    preceding_bytes = np.append(-1, text.astype(np.int16))[suffix_array]
    boundaries = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    lengths = np.zeros(len(text), np.int64)
    lengths[suffix_array[boundaries + 1]] = _match_lengths(
        text, suffix_array[boundaries], suffix_array[boundaries + 1]
    )
    return (np.maximum.accumulate(positions + lengths) - positions)[suffix_array]


def merge_runs(keys: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Return the indices that sort `keys`, merging its sorted runs pairwise by binary search."""
    if len(run_offsets) <= 2:
        return np.arange(run_offsets[0], run_offsets[-1])
    middle = len(run_offsets) // 2
    left = merge_runs(keys, run_offsets[: middle + 1])
    right = merge_runs(keys, run_offsets[middle:])
    shorter, longer = sorted((left, right), key=len)
    return np.insert(
        longer, np.searchsorted(keys.take(longer), keys.take(shorter)), shorter
    )
