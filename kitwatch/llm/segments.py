"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class _Candidate(NamedTuple):
    start: int
    end: int
    # Cumulative score before and after the candidate.
    low: float
    high: float
    # Index of the nearest preceding candidate with a smaller ``low``, or -1 if there is none.
    below: int


def find_maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return ``(start, end, total)`` for each maximal scoring segment.

    These are the highest-scoring segment and, recursively, the highest-scoring ones on either side.
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        start, low, total = index, total, total + score
        if score <= 0:
            continue
        prev_index = len(candidates) - 1
        while True:
            while prev_index >= 0 and candidates[prev_index].low >= low:
                prev_index = candidates[prev_index].below
            if prev_index < 0 or candidates[prev_index].high >= total:
                break
            to_merge = candidates[prev_index]
            del candidates[prev_index:]
            start = to_merge.start
            low = to_merge.low
            prev_index = to_merge.below
        candidates.append(_Candidate(start, index + 1, low, total, prev_index))
    return [
        (segment.start, segment.end, segment.high - segment.low)
        for segment in candidates
    ]
