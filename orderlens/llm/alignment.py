"""Banded alignment of two sequences of word hashes."""

import numpy as np

from orderlens.llm.batches import mix, run_starts

_INITIAL_BAND_WIDTH = 256
_STRIP_ROWS = 1024


def hash_with_occurrence(values: np.ndarray) -> np.ndarray:
    """Hash each value together with its number of previous occurrences."""
    sort_order = np.argsort(values, kind="stable")
    indices = np.arange(len(values))
    prior_counts = np.empty(len(values), np.uint64)
    prior_counts[sort_order] = indices - np.maximum.accumulate(
        indices * run_starts(values[sort_order])
    )
    return mix(values + prior_counts)


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_distance``.

    Any such alignment stays within ``max_distance`` of the diagonal. Narrower bands are tried
    first so that near-duplicates are checked in linear time.
    """
    a, b = _strip_common_prefix(a, b)
    a, b = _strip_common_prefix(a[::-1], b[::-1])
    max_len = max(len(a), len(b))
    len_diff = abs(len(a) - len(b))
    if max_len <= max_distance or (
        not len_diff and np.count_nonzero(a != b) <= max_distance
    ):
        return True
    common = np.intersect1d(
        hash_with_occurrence(a), hash_with_occurrence(b), assume_unique=True
    )
    if max_len - len(common) > max_distance:
        return False
    band = len_diff + _INITIAL_BAND_WIDTH
    while (
        banded_distance(a.tolist(), b.tolist(), min(band, max_distance)) > max_distance
    ):
        if band >= max_distance:
            return False
        band *= 4
    return True


def banded_distance(
    a: list[int], b: list[int], band: int, strip_rows: int = _STRIP_ROWS
) -> int:
    """Return the exact edit distance if it is at most ``band``, otherwise an upper bound.

    Uses Myers' bit-parallel algorithm (1999), filling the DP matrix in horizontal strips. For each
    column of a strip, ``vp``/``vn`` and ``hp``/``hn`` are bit vectors of the positive/negative
    vertical and horizontal deltas. ``h_deltas`` holds the horizontal deltas of the last row filled.
    """
    h_deltas = [1] * len(b)
    for start in range(0, len(a), strip_rows):
        strip = a[start : start + strip_rows]
        match_masks: dict[int, int] = {}
        for row, word in enumerate(strip):
            match_masks[word] = match_masks.get(word, 0) | 1 << row
        strip_mask = (1 << len(strip)) - 1
        last_row = len(strip) - 1
        vp, vn = strip_mask, 0
        for column in range(
            max(start - band, 0), min(start + len(strip) + band, len(b))
        ):
            eq = match_masks.get(b[column], 0)
            h_in = h_deltas[column]
            eq_with_carry = eq | (h_in < 0)
            diagonal_zero = (((eq_with_carry & vp) + vp) ^ vp) | eq_with_carry | vn
            hp = vn | (strip_mask & ~(diagonal_zero | vp))
            hn = vp & diagonal_zero
            h_deltas[column] = (hp >> last_row) - (hn >> last_row)
            hp = hp << 1 | (h_in > 0)
            hn = hn << 1 | (h_in < 0)
            vp = strip_mask & (hn | ~(eq | vn | hp))
            vn = hp & (eq | vn)
    return len(a) + sum(h_deltas)


def _strip_common_prefix(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    min_len = min(len(a), len(b))
    prefix_len = np.argmax(np.append(a[:min_len] != b[:min_len], True))
    return a[prefix_len:], b[prefix_len:]
