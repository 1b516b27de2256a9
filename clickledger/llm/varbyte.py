"""Variable-byte encoding of 32-bit integers, with separate control and data streams.

Each value takes one to four little-endian data bytes. A control byte stores `length - 1` for four
values, two bits each, starting at the least significant bits. See Lemire, Kurz and Rupp, "Stream
VByte: Faster Byte-Oriented Integer Compression", 2018.
"""

import numpy as np

SHIFTS = np.array([0, 2, 4, 6], np.uint8)

# Lookup tables by control byte: its four values' lengths, offsets, bit masks and total length.
LENGTHS = (np.arange(256)[:, None] >> SHIFTS & 3) + 1
OFFSETS = LENGTHS.cumsum(axis=1) - LENGTHS
MASKS = (256**LENGTHS - 1).astype("<u4")
TOTALS = LENGTHS.sum(axis=1)
# For each control byte, which of the sixteen bytes of its four values are stored.
STORED_BYTE_MASKS = MASKS.view(np.uint8) > 0


def control_size(count: int) -> int:
    """Return the number of control bytes needed for `count` values."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values as control bytes and data bytes, zero-padding the last group of four."""
    groups = np.zeros((control_size(len(values)), 4), "<u4")
    groups.ravel()[: len(values)] = values
    length_codes = sum((groups >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = sum(length_codes[:, i] << shift for i, shift in enumerate(SHIFTS))
    return control, np.compress(
        STORED_BYTE_MASKS.take(control, axis=0).ravel(), groups.view(np.uint8)
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode each value by reading four bytes at its offset and masking to its length."""
    group_sizes = TOTALS[control]
    if len(control) != control_size(count) or group_sizes.sum() != len(data):
        raise ValueError("the control bytes do not match the data bytes")
    starts = OFFSETS.take(control, axis=0)
    starts += (group_sizes.cumsum() - group_sizes)[:, None]
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    words = np.ndarray(len(data), "<u4", padded, strides=1)
    return (words.take(starts) & MASKS.take(control, axis=0)).ravel()[:count]
