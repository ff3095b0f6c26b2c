"""Exact Levenshtein distance, used to verify candidate matches generated by hashing."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise
from math import isqrt

import numpy as np

_ANCHOR_LENGTH = 8
_ALPHABET_SIZE = 64


def edit_distance(
    pattern: str | bytes, text: str | bytes, anywhere: bool = False
) -> int:
    """Return the edit distance from ``pattern`` to ``text``, or to its best-matching substring if ``anywhere`` is set.

    Uses the bit-vector algorithm of Myers (1999). Each column of the DP matrix is stored as two integers, ``vp`` and
    ``vn``, whose bits mark vertical deltas of +1 and -1. Likewise, ``hp`` and ``hn`` mark the horizontal deltas, and
    ``d0`` marks diagonal deltas of zero.
    """
    if not pattern:
        return 0 if anywhere else len(text)
    match_masks = defaultdict(int)
    for pos, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << pos
    mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vp, vn, top_row_delta = mask, 0, int(not anywhere)
    distance = min_distance = len(pattern)
    for symbol in text:
        matches = match_masks[symbol]
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp, hn = vn | (mask & ~(d0 | vp)), vp & d0
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        hp = (hp << 1) | top_row_delta
        vp = mask & ((hn << 1) | ~(d0 | hp))
        vn = mask & hp & d0
    return min_distance if anywhere else distance


def pieces(text: str | bytes, count: int) -> list:
    """Split ``text`` into ``count`` segments of nearly equal length."""
    return [
        text[start:end]
        for start, end in pairwise(len(text) * i // count for i in range(count + 1))
    ]


def is_within_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``. Cheap bounds short-circuit most cases."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    if _distance_upper_bound(left, right, max_edits) <= max_edits:
        return True
    left, right = _strip_common_affixes(left, right)
    trim_len = max(len(left), len(right)) - filter_prefix_length(max_edits)
    if trim_len > 0 and edit_distance(left[:-trim_len], right[:-trim_len]) > max_edits:
        return False
    return edit_distance(left, right) <= max_edits


def filter_prefix_length(max_edits: int) -> int:
    """Return the prefix length at which unrelated texts are usually more than ``max_edits`` edits apart.

    Trimming the same number of characters from the end of both texts never increases their distance, so a pair can
    safely be rejected on its prefixes.
    """
    return max_edits * 7 // 4 + 8


def prefix_distance_lower_bounds(
    texts: Sequence[str], long_idx: np.ndarray, short_idx: np.ndarray, length: int
) -> np.ndarray:
    """Return an edit distance lower bound for each pair of indices into ``texts``, using ``length``-character prefixes.

    This is :func:`edit_distance` vectorised over all pairs. Each DP column is stored in 64-bit words, processed as a
    wavefront in which each word lags one step behind the word above it.
    """
    (long, long_rows), (short, short_rows) = (
        np.unique(side, return_inverse=True) for side in (long_idx, short_idx)
    )
    long, short = ([texts[i] for i in side.tolist()] for side in (long, short))
    long_lens, short_lens = (np.array(list(map(len, side))) for side in (long, short))
    length = min(length, long_lens.min())
    n_words = (length + 63) // 64
    pos = np.arange(length)

    match_masks = np.zeros(len(short) * n_words * _ALPHABET_SIZE, np.uint64)
    mask_idx = (
        np.arange(len(short))[:, None] * n_words + pos // 64
    ) * _ALPHABET_SIZE + _encode_symbols(short, length)
    np.add.at(
        match_masks,
        mask_idx.ravel(),
        np.tile(1 << pos.astype(np.uint64) % 64, len(short)),
    )
    mask_offsets = (short_rows * n_words + np.arange(n_words)[:, None]) * _ALPHABET_SIZE
    reversed_long = _encode_symbols(long, length).T[::-1].take(long_rows, axis=1)

    vp = np.full(mask_offsets.shape, ~np.uint64(0))
    vn = np.zeros(mask_offsets.shape, np.uint64)
    hp_carry, hn_carry = np.zeros((2, n_words + 1, len(long_idx)), np.uint64)
    hp_carry[0] = 1
    for step in range(length + n_words - 1):
        lo = max(step - length + 1, 0)
        hi = min(step + 1, n_words)
        offset = length - 1 - step
        active = slice(lo, hi)
        next_words = slice(lo + 1, hi + 1)
        matches = (
            match_masks.take(
                mask_offsets[active] + reversed_long[offset + lo : offset + hi]
            )
            | hn_carry[active]
        )
        d0 = (((matches & vp[active]) + vp[active]) ^ vp[active]) | matches | vn[active]
        hp = vn[active] | ~(d0 | vp[active])
        hn = vp[active] & d0
        carries = hp >> 63, hn >> 63
        hp = (hp << 1) | hp_carry[active]
        hn = (hn << 1) | hn_carry[active]
        hp_carry[next_words], hn_carry[next_words] = carries
        vp[active], vn[active] = hn | ~(d0 | hp), hp & d0

    short_prefix_lens = length - long_lens[long_rows] + short_lens[short_rows]
    mask = ~(
        ~np.uint64(0)
        << np.clip(short_prefix_lens - 64 * np.arange(n_words)[:, None], 0, 64).astype(
            np.uint64
        )
    )
    return length + (
        np.bitwise_count(vp & mask).astype(np.int64) - np.bitwise_count(vn & mask)
    ).sum(axis=0)


def _encode_symbols(texts: Sequence[str], length: int) -> np.ndarray:
    """Encode each text as a row of ``length`` symbols. Characters may collide, which can only lower a distance."""
    padded = "".join(text[:length].ljust(length) for text in texts)
    return (
        np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        .astype(np.uint8)
        .reshape(-1, length)
        % _ALPHABET_SIZE
    )


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    prefix_len = bisect_left(
        range(1, len(left) + 1),
        True,
        key=lambda length: not right.startswith(left[:length]),
    )
    left, right = left[prefix_len:], right[prefix_len:]
    suffix_len = bisect_left(
        range(1, len(left) + 1),
        True,
        key=lambda length: not right.endswith(left[-length:]),
    )
    return left[: len(left) - suffix_len], right[: len(right) - suffix_len]


def _distance_upper_bound(left: str, right: str, budget: float) -> int:
    """Bound the edit distance by recursively splitting both texts at a shared anchor until the cost fits ``budget``."""
    left, right = _strip_common_affixes(left, right)
    min_len, max_len = sorted([len(left), len(right)])
    if max_len <= budget or min_len <= _ANCHOR_LENGTH:
        return max_len
    i, mid = len(left) // 2, len(right) // 2
    radius = max_len - min_len + isqrt(max_len) + _ANCHOR_LENGTH
    anchor_pos = right.find(
        left[i : i + _ANCHOR_LENGTH],
        max(mid - radius, 0),
        mid + radius + _ANCHOR_LENGTH,
    )
    j = mid if anchor_pos < 0 else anchor_pos
    return _distance_upper_bound(
        left[:i], right[:j], budget / 2
    ) + _distance_upper_bound(left[i:], right[j:], budget / 2)
