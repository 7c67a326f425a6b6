"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class _Segment(NamedTuple):
    first: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier segment with a lower `total_before`, so searches can skip the segments in between.
    lower: int


def maximal_segments(
    scores: Iterable[tuple[int, float]], default_score: float
) -> list[tuple[int, int, float]]:
    """Return `(start, end, score)` for each segment that outscores all its subsegments and is in no other such segment.

    `scores` yields `(position, score)` in position order. Missing positions get `default_score`, which must be <= 0.
    """
    segments: list[_Segment] = []
    total, end = 0.0, 0
    for position, score in scores:
        start = position
        total_before = total + default_score * (position - end)
        total, end = total_before + score, position + 1
        if score <= 0:
            continue
        lower_idx = len(segments) - 1
        while True:
            while lower_idx >= 0 and segments[lower_idx].total_before >= total_before:
                lower_idx = segments[lower_idx].lower
            if lower_idx < 0 or segments[lower_idx].total_after >= total:
                break
            to_merge = segments[lower_idx]
            del segments[lower_idx:]
            start = to_merge.first
            total_before = to_merge.total_before
            lower_idx = to_merge.lower
        segments.append(_Segment(start, end, total_before, total, lower_idx))
    return [
        (segment.first, segment.end, segment.total_after - segment.total_before)
        for segment in segments
    ]
