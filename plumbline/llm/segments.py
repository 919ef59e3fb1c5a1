"""Maximal scoring segments of a sequence and their statistical significance."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate
from math import exp, expm1, lgamma, log
from typing import NamedTuple


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    lower: int


def find_maximal_segments(
    positions: Iterable[int], scores: Iterable[float], background: float
) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for every maximal scoring segment.

    The sequence has positive ``scores`` at increasing ``positions`` and the negative
    ``background`` score everywhere else. Runs in linear time (Ruzzo and Tompa, 1999): each
    candidate's ``lower`` is the index of the nearest earlier candidate that starts at a lower
    cumulative score.
    """
    candidates: list[_Candidate] = []
    total, previous_end = 0.0, 0
    for start, score in zip(positions, scores):
        total_before = total + background * (start - previous_end)
        total = total_before + score
        previous_end = start + 1
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(_Candidate(start, previous_end, total_before, total, lower))
    return [(c.start, c.end, c.total_after - c.total_before) for c in candidates]


def surprise(normalized_scores: Sequence[float]) -> float:
    """Return the negative log p-value of the segment scores, or 0 if there are none.

    A normalized score is a segment's score minus ``log(K * length)``. The maximum follows a Gumbel
    distribution. The sum of the top ``r`` scores is also tested for every ``r``, so evidence from
    separate passages accumulates (Karlin and Altschul, 1993).
    """
    if not normalized_scores:
        return 0.0
    max_score = max(normalized_scores)
    neg_log_p_values = [max_score if max_score > 30 else -log(-expm1(-exp(-max_score)))]
    top_scores = sorted(
        (score for score in normalized_scores if score > 1), reverse=True
    )
    for count, total in enumerate(accumulate(top_scores), 1):
        neg_log_p_values.append(
            total - (count - 1) * log(total) + lgamma(count + 1) + lgamma(count)
        )
    return max(neg_log_p_values)
