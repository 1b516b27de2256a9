"""Utilities for ragged arrays: sequences stored in one flat array and delimited by `offsets`."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets into the flat array, including the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit integers."""
    return mix64(mix64(first) + second.astype(np.uint64) + 0x9E3779B97F4A7C15)


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative integers, preserving the order of ties."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(values, kind="stable")
    # Packing the indices into the low bits and sorting is several times faster than `argsort`.
    packed = values.astype(np.int64)
    packed <<= index_bits
    packed |= np.arange(len(values))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def run_minima(values: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Return the minimum of each run, repeated for every row in that run."""
    starts, lengths = run_starts_and_lengths(is_run_start)
    return np.repeat(np.minimum.reduceat(values, starts), lengths)


def xor_cells(
    token_hashes: np.ndarray,
    values: np.ndarray,
    lengths: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    """XOR each value into one of its sequence's `width` 64-bit cells, selected by token hash."""
    offsets = lengths_to_offsets(widths)
    cell_indices = (token_hashes >> 32).astype(np.uint32) % np.repeat(
        widths.astype(np.uint32), lengths
    )
    cells = np.zeros(offsets[-1], np.uint64)
    np.bitwise_xor.at(cells, np.repeat(offsets[:-1], lengths) + cell_indices, values)
    return cells


def parity_sketches(
    token_hashes: np.ndarray, lengths: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Build a sketch of `width` 64-bit words per sequence, where each token hash flips one bit.

    Shared tokens cancel when two sketches of equal width are XORed, so their Hamming distance is a
    lower bound on the size of the sequences' symmetric difference.
    """
    return xor_cells(token_hashes, 1 << (token_hashes & 63), lengths, widths)
