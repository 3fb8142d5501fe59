"""Sequence similarity using banded alignment."""

import math

import numpy as np

# Thresholds such as 0.8 are inexact in floating point; a pair exactly at the threshold must still pass.
EPSILON = 1e-9

_STRIP_ROWS = 1024


def are_sequences_similar(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> bool:
    """Return whether the fraction of matches in the optimal insertion/deletion alignment is at least `threshold`.

    If the common items appear in the same order, this fraction is the multiset Jaccard similarity of the sequences.
    """
    min_matches = math.ceil(
        threshold / (1 + threshold) * (len(left) + len(right)) - EPSILON
    )
    # Items missing from the other sequence never match, while a common prefix and suffix always do.
    left, right = left[np.isin(left, right)], right[np.isin(right, left)]
    if min(len(left), len(right)) < min_matches:
        return False
    prefix_len = _common_prefix_length(left, right)
    left = left[prefix_len:][::-1]
    right = right[prefix_len:][::-1]
    suffix_len = _common_prefix_length(left, right)
    min_matches -= prefix_len + suffix_len
    return (
        min_matches <= 0
        or _banded_lcs_length(left[suffix_len:], right[suffix_len:], min_matches)
        >= min_matches
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _banded_lcs_length(left: np.ndarray, right: np.ndarray, min_matches: int) -> int:
    """Return the longest common subsequence (LCS) length if at least `min_matches`, otherwise a value below that.

    Such a subsequence skips at most `len - min_matches` items of either sequence, so it stays within a diagonal band.
    Each row of the band is a bit vector with a zero wherever the LCS length increases (Crochemore et al., 2001).
    """
    matches = 0
    row_bits = 0
    band_start = 0
    band_end = 0
    for strip_start in range(0, len(left), _STRIP_ROWS):
        strip = left[strip_start : strip_start + _STRIP_ROWS]
        new_start = max(0, strip_start - (len(left) - min_matches))
        new_end = min(len(right), strip_start + len(strip) + len(right) - min_matches)
        shift = new_start - band_start
        matches += shift - (row_bits & ((1 << shift) - 1)).bit_count()
        row_bits = (
            row_bits | (((1 << (new_end - band_end)) - 1) << (band_end - band_start))
        ) >> shift
        band_start, band_end = new_start, new_end

        match_masks: dict[int, int] = {}
        columns = np.flatnonzero(np.isin(right[band_start:band_end], strip))
        for column, item in zip(
            columns.tolist(), right[band_start:band_end][columns].tolist()
        ):
            match_masks[item] = match_masks.get(item, 0) | (1 << column)
        band_mask = (1 << (band_end - band_start)) - 1
        for item in strip.tolist():
            match_bits = row_bits & match_masks.get(item, 0)
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & band_mask
    return matches + (band_end - band_start) - row_bits.bit_count()
