"""Longest common subsequence (LCS) of two sequences, computed in linear space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def longest_common_subsequence(seq_a: Sequence[int], seq_b: Sequence[int]) -> list[int]:
    """Return the indices in ``seq_a`` of a longest common subsequence with ``seq_b``."""
    common = set(seq_a).intersection(seq_b)
    indices = [i for i, value in enumerate(seq_a) if value in common]
    filtered_a = [seq_a[i] for i in indices]
    filtered_b = [value for value in seq_b if value in common]
    return [indices[i] for i in _hirschberg_align(filtered_a, filtered_b, 0)]


def _hirschberg_align(seq_a: list[int], seq_b: list[int], offset: int) -> Iterator[int]:
    """Match the common prefix and suffix, then recursively split the rest (Hirschberg, 1975)."""
    min_len = min(len(seq_a), len(seq_b))
    prefix_len = 0
    suffix_len = 0
    while prefix_len < min_len and seq_a[prefix_len] == seq_b[prefix_len]:
        prefix_len += 1
    while (
        prefix_len + suffix_len < min_len
        and seq_a[-1 - suffix_len] == seq_b[-1 - suffix_len]
    ):
        suffix_len += 1
    inner_a = seq_a[prefix_len : len(seq_a) - suffix_len]
    inner_b = seq_b[prefix_len : len(seq_b) - suffix_len]
    yield from range(offset, offset + prefix_len)
    if len(inner_a) == 1 and inner_a[0] in inner_b:
        yield offset + prefix_len
    elif len(inner_a) > 1 and inner_b:
        mid = len(inner_a) // 2
        forward = _lcs_lengths(inner_a[:mid], inner_b)
        backward = _lcs_lengths(inner_a[mid:][::-1], inner_b[::-1])
        split = int(np.argmax(forward + backward[::-1]))
        yield from _hirschberg_align(
            inner_a[:mid], inner_b[:split], offset + prefix_len
        )
        yield from _hirschberg_align(
            inner_a[mid:], inner_b[split:], offset + prefix_len + mid
        )
    yield from range(offset + len(seq_a) - suffix_len, offset + len(seq_a))


def _lcs_lengths(seq_a: list[int], seq_b: list[int]) -> np.ndarray:
    """Return the LCS length of ``seq_a`` and each prefix of ``seq_b``."""
    b_values = np.array(seq_b, np.int64)
    lengths = np.zeros(len(seq_b) + 1, np.int32)
    for value in seq_a:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (b_values == value))
        )
    return lengths
