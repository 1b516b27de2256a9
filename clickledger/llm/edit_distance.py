"""Banded bit-parallel edit distance.

See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances", 2003.
"""

from os.path import commonprefix


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    for _ in range(2):
        prefix_length = len(commonprefix([first, second]))
        first = first[prefix_length:][::-1]
        second = second[prefix_length:][::-1]
    return first, second


def is_within_edit_distance(first: str, second: str, max_distance: int) -> bool:
    """Check whether the Levenshtein distance between two strings is at most `max_distance`.

    Bit vectors hold each column's deltas on the `2 * max_distance + 1` central diagonals. Distances
    never decrease along a diagonal, so the scan exits early once the distance on the final cell's
    diagonal exceeds `max_distance`.
    """
    shorter, longer = sorted(_strip_common_affixes(first, second), key=len)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return False
    band_mask = (1 << 2 * max_distance + 1) - 1
    final_diagonal = 1 << max_distance + distance
    vert_neg = (1 << max_distance) - 1
    vert_pos = band_mask ^ vert_neg
    for column, char in enumerate(shorter):
        band_start = column - max_distance
        rows = range(max(band_start, 0), min(column + max_distance + 1, len(longer)))
        match_mask = sum(1 << row - band_start for row in rows if longer[row] == char)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & final_diagonal:
            distance += 1
            if distance > max_distance:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_pos = (horiz_neg | ~(diag_zero >> 1 | horiz_pos)) & band_mask
        vert_neg = diag_zero >> 1 & horiz_pos
    return True
