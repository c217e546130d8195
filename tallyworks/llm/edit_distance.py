"""Levenshtein distance and threshold-based string similarity checks."""

import itertools
from bisect import bisect_left
from collections import defaultdict

import numpy as np

WORD_BITS = 64
# Above this many edits, the trigram search window is so wide that most matches are accidental.
TRIGRAM_BOUND_EDITS = 32


def allowed_edits(
    length: int | np.ndarray, min_similarity: float
) -> float | np.ndarray:
    """Return the maximum edit distance that meets ``min_similarity``, given the longer string's ``length``."""
    return ((1 - min_similarity) * length + 1e-9) // 1


def is_similar(left: str, right: str, min_similarity: float) -> bool:
    """Return whether ``1 - Levenshtein distance / longer length`` is at least ``min_similarity``.

    The result is exact. Near-duplicates take linear time. Other pairs take quadratic time, but comparing prefixes
    first avoids most of that work: truncating both strings by the same amount never increases the distance.
    """
    max_edits = int(allowed_edits(max(len(left), len(right)), min_similarity))
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_affixes(left, right)
    shorter, longer = (left, right) if len(left) <= len(right) else (right, left)
    if len(longer) <= max_edits:
        return True
    if max_edits <= TRIGRAM_BOUND_EDITS and _fails_trigram_filter(
        shorter, longer, max_edits
    ):
        return False
    if _distance_upper_bound(left, right) <= max_edits:
        return True
    trims = (max(len(left) - 3 * max_edits // 2, 0), 0)
    return all(
        levenshtein(left[: len(left) - trim], right[: len(right) - trim]) <= max_edits
        for trim in trims
    )


def levenshtein(left: str, right: str) -> int:
    """Compute edit distance with the bit-parallel algorithm of Myers (1999), using integers as DP column vectors."""
    char_masks = defaultdict(int)
    for position, char in enumerate(left):
        char_masks[char] |= 1 << position
    column_mask = (1 << len(left)) - 1
    v_pos, v_neg = column_mask, 0
    for char in right:
        matches = char_masks[char] | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & column_mask
        v_neg = diag_zero & h_pos & column_mask
    return len(right) + v_pos.bit_count() - v_neg.bit_count()


def short_levenshtein(
    left: np.ndarray, lengths: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute a vectorized :func:`levenshtein` over paired rows of code points in ``left`` and ``right``.

    Rows of ``left`` must be padded to ``WORD_BITS``. Their unpadded ``lengths`` must be at least 1.
    """
    column_mask = ~np.uint64(0) >> (WORD_BITS - lengths).astype(np.uint64)
    v_pos = column_mask
    v_neg = np.zeros_like(column_mask)
    for chars in right.T:
        matches = (
            np.packbits(left == chars[:, None], bitorder="little").view("<u8") | v_neg
        )
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos) | matches
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = h_neg | ~(diag_zero | h_pos)
        v_neg = diag_zero & h_pos
    return (
        right.shape[1]
        + np.bitwise_count(v_pos & column_mask).astype(np.int64)
        - np.bitwise_count(v_neg & column_mask)
    )


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which leaves the edit distance unchanged."""
    min_length = min(len(left), len(right))
    prefix_len = bisect_left(
        range(min_length), True, key=lambda i: left[: i + 1] != right[: i + 1]
    )
    suffix_len = bisect_left(
        range(min_length - prefix_len), True, key=lambda i: left[~i:] != right[~i:]
    )
    return (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )


def _fails_trigram_filter(shorter: str, longer: str, max_edits: int) -> bool:
    """Return whether more than ``max_edits`` disjoint trigrams of ``longer`` have no nearby match in ``shorter``.

    Each edit breaks at most one such trigram, so a pair that fails the filter cannot be similar.
    """
    length_diff = len(longer) - len(shorter)
    padded = " " * ((max_edits + length_diff) // 2) + shorter
    n_missing = 0
    for start in range(0, len(longer) - 2, 3):
        if longer[start : start + 3] not in padded[start : start + max_edits + 3]:
            n_missing += 1
            if n_missing > max_edits:
                return True
    return False


def _distance_upper_bound(left: str, right: str) -> int:
    """Bound the edit distance by the cost of replacing each differing word span. Enough for most near-duplicates."""
    left_words = tuple(left.split(" "))
    right_words = tuple(right.split(" "))
    i = j = cost = 0
    while i < len(left_words) and j < len(right_words):
        n_left = n_right = 1
        if left_words[i] != right_words[j]:
            n_left, n_right = _find_resync_offsets(left_words, i, right_words, j)
            spans = left_words[i : i + n_left], right_words[j : j + n_right]
            cost += max(len(" ".join(span)) for span in spans) + (not all(spans))
        i, j = i + n_left, j + n_right
    return cost + sum(len(word) + 1 for word in left_words[i:] + right_words[j:])


def _find_resync_offsets(
    left_words: tuple[str, ...], i: int, right_words: tuple[str, ...], j: int
) -> tuple[int, int]:
    """Return how many words to skip from ``i`` and ``j`` to reach a common bigram or the end of both sequences."""
    left_offsets, right_offsets = {}, {}
    for step in itertools.count():
        left_bigram = left_words[i + step : i + step + 2]
        right_bigram = right_words[j + step : j + step + 2]
        left_offsets.setdefault(left_bigram, step)
        right_offsets.setdefault(right_bigram, step)
        for bigram in (left_bigram, right_bigram):
            if bigram in left_offsets and bigram in right_offsets:
                return left_offsets[bigram], right_offsets[bigram]
