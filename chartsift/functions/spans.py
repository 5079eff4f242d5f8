"""Compute character-level diffs between two texts using the Ratcliff/Obershelp algorithm."""

import heapq
import sys
from bisect import bisect_right
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import lit, udf

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELETED = "-"
INSERTED = "+"


def _binary_search_max(predicate: Callable[[int], bool], limit: int) -> int:
    """Return the largest integer up to ``limit`` satisfying ``predicate``, which must hold for all smaller ones."""
    best, step = 0, 1
    while best + step <= limit and predicate(best + step):
        best, step = best + step, step * 2
    while step := step // 2:
        if best + step <= limit and predicate(best + step):
            best += step
    return best


def _longest_common_substring(
    left: str, right: str, max_len: int
) -> tuple[int, int, int]:
    """Return the longest match as (left start, right start, length), preferring the earliest in left, then right.

    Slide a window one character longer than the current best match over ``left``. If only a suffix of it
    occurs in ``right``, no longer match can start before that suffix, so the window skips ahead to it.
    """
    best_start = best_len = start = 0
    while best_len < min(max_len, len(right), len(left) - start):
        end = start + best_len + 1
        suffix_len = _binary_search_max(
            lambda size: left[end - size : end] in right, best_len + 1
        )
        if suffix_len > best_len:
            best_len = _binary_search_max(
                lambda size: left[start : start + size] in right,
                min(max_len, len(left) - start),
            )
            best_start = start
        start = max(end - suffix_len, start + 1)
    return best_start, right.find(left[best_start : best_start + best_len]), best_len


def unmatched_runs(expected: str, actual: str) -> list[tuple[str, int, int, str]]:
    """Match the longest common substring, repeat on both sides of it, and return the unmatched spans."""
    spans = []
    stack = [(0, expected, 0, actual, len(expected))]
    while stack:
        left_offset, left, right_offset, right, max_len = stack.pop()
        i, j, size = _longest_common_substring(left, right, max_len)
        if size:
            # Later matches are at most this long, and earlier matches are strictly shorter.
            stack.append(
                (
                    left_offset + i + size,
                    left[i + size :],
                    right_offset + j + size,
                    right[j + size :],
                    size,
                )
            )
            stack.append((left_offset, left[:i], right_offset, right[:j], size - 1))
            continue
        if left:
            spans.append((DELETED, left_offset, left_offset + len(left), left))
        if right:
            spans.append((INSERTED, right_offset, right_offset + len(right), right))
    return spans


def diff_spans(expected: Column | str, actual: Column | str) -> Column:
    """Return the differing spans of two non-null texts. Offsets count code points in each span's source text."""
    spans_schema = (
        "array<struct<diff_type:string,startidx:int,endidx:int,span_text:string>>"
    )
    return udf(unmatched_runs, spans_schema, useArrow=True)(expected, actual)


def _extend_match(
    left: str, right: str, start: int, end: int, diagonal: int
) -> tuple[int, int, int]:
    """Extend a match fully in both directions. Return (-length, left start, right start) so the best sorts first."""
    right_start = start + diagonal
    right_end = end + diagonal
    backward = _binary_search_max(
        lambda n: left[start - n : start] == right[right_start - n : right_start],
        min(start, right_start),
    )
    max_forward = min(len(left) - end, len(right) - right_end)
    forward = _binary_search_max(
        lambda n: left[end : end + n] == right[right_end : right_end + n], max_forward
    )
    return start - backward - end - forward, start - backward, right_start - backward


def gaps_between_runs(
    left: str, right: str, edges: Sequence[Sequence[int]] | None, width: int
) -> list[tuple[int, int, str, str]]:
    """Return the gaps left for ``unmatched_runs`` after applying all matches of at least ``2 * width - 1`` characters.

    ``edges`` lists the start and end of a seed within each such match, as (diagonal, offset in ``left``) pairs.
    """
    endpoints = list(edges if edges is not None else [])
    seeds = zip(endpoints[::2], endpoints[1::2])
    match_heap = sorted(
        _extend_match(left, right, start, end, diagonal)
        for (diagonal, start), (_, end) in seeds
    )
    gaps = [(0, 0, len(left), len(right))]
    while match_heap and -match_heap[0][0] >= 2 * width - 1:
        neg_len, i, j = heapq.heappop(match_heap)
        # Every accepted match is at least as long as this one, so it overlaps at most one gap.
        gap_index = bisect_right(gaps, i - neg_len - 1, key=lambda gap: gap[0]) - 1
        left_start, right_start, left_end, right_end = gaps[gap_index]
        skipped = max(left_start - i, right_start - j, 0)
        size = min(-neg_len, left_end - i, right_end - j) - skipped
        if size < -neg_len:
            heapq.heappush(match_heap, (-size, i + skipped, j + skipped))
        elif left[i : i + size] == right[j : j + size]:
            gaps[gap_index : gap_index + 1] = (left_start, right_start, i, j), (
                i + size,
                j + size,
                left_end,
                right_end,
            )
    return [
        (i, j, left[i:i_end], right[j:j_end])
        for i, j, i_end, j_end in gaps
        if (i, j) != (i_end, j_end)
    ]


def text_gaps(
    left: Column | str, right: Column | str, edges: Column | str, width: int
) -> Column:
    """Apply ``gaps_between_runs`` as a UDF."""
    gaps_schema = "array<struct<left_at:int,right_at:int,left:string,right:string>>"
    return udf(gaps_between_runs, gaps_schema, useArrow=True)(
        left, right, edges, lit(width)
    )
