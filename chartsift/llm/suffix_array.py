"""Per-shard suffix array and longest common prefix (LCP) array construction, and cross-shard merging."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np

from chartsift.llm.buffers import changes, sliding_uint64

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 2**_POSITION_BITS - 1

_LANE_BYTES = 128

# Sentinel offset for a window that occurs more than once.
REPEATED = -1


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of a byte array's suffixes in lexicographic order.

    Uses prefix doubling from Larsson and Sadakane, "Faster suffix sorting" (2007). Suffixes are
    grouped by their first few bytes. Each pass then sorts only the groups that still have ties, by
    the rank of the suffix ``prefix_length`` bytes ahead, which doubles the sorted prefix length.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(1, int(alphabet[-1]).bit_length())
    prefix_length = 2 * _POSITION_BITS // symbol_bits
    symbols = np.append(alphabet[data], np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size]

    suffixes = np.empty(size, np.int64)
    rank_by_position = np.zeros(size + 1, np.int32)
    active_indices = starts = np.arange(size)
    while len(active_indices):
        keys = np.sort(keys << _POSITION_BITS | starts)
        starts = keys & MAX_SHARD_BYTES
        is_group_start = changes(keys >> _POSITION_BITS)
        ranks = np.maximum.accumulate((active_indices + 1) * is_group_start)
        suffixes[active_indices], rank_by_position[starts] = starts, ranks
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        active_indices = active_indices[unsorted]
        starts = starts[unsorted]
        keys = (
            ranks[unsorted] << _POSITION_BITS | rank_by_position[starts + prefix_length]
        )
        prefix_length *= 2
    return suffixes


def lcp_array(data: np.ndarray, suffixes: np.ndarray, max_length: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffixes``, capped at ``max_length``.

    Uses Kasai et al. (2001): in text order, the LCP decreases by at most one per suffix, so each
    comparison resumes from that bound. It is vectorized across lanes of the text, comparing eight
    bytes at a time.
    """
    size, words = len(data), sliding_uint64(data)
    predecessors = np.full(size, size)
    lcp = np.zeros(size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    positions = np.arange(0, size, _LANE_BYTES)
    lane_stops = np.minimum(positions + _LANE_BYTES, size)
    match_lengths = np.zeros_like(positions)
    while len(positions):
        predecessor_positions = predecessors[positions]
        match_limits = np.minimum(
            size - np.maximum(positions, predecessor_positions), max_length
        )
        match_lengths = np.minimum(match_lengths, match_limits)
        diff_bits = (
            words[positions + match_lengths]
            ^ words[predecessor_positions + match_lengths]
        )
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lcp[positions] = match_lengths = np.minimum(
            match_lengths + equal_bytes, match_limits
        )
        is_done = (equal_bytes < 8) | (match_lengths == match_limits)
        positions = positions + is_done
        match_lengths = np.maximum(match_lengths - is_done, 0)
        if not (is_active := positions < lane_stops).all():
            positions = positions[is_active]
            lane_stops = lane_stops[is_active]
            match_lengths = match_lengths[is_active]
    return lcp[suffixes]


class SortedWindows(NamedTuple):
    """Sorted, distinct, fixed-length byte strings, each with its document's row key and an offset or ``REPEATED``."""

    windows: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray


def _merge_two(left: SortedWindows, right: SortedWindows) -> SortedWindows:
    insert_indices = np.searchsorted(left.windows, right.windows)
    is_duplicate = (
        left.windows[np.minimum(insert_indices, len(left.windows) - 1)] == right.windows
    )
    offsets = left.offsets.copy()
    offsets[insert_indices[is_duplicate]] = REPEATED
    marked_left = left._replace(offsets=offsets)
    return SortedWindows(
        *[
            np.insert(left_col, insert_indices[~is_duplicate], right_col[~is_duplicate])
            for left_col, right_col in zip(marked_left, right)
        ]
    )


def merge_sorted(parts: Iterable[SortedWindows]) -> SortedWindows:
    """Merge non-empty sorted parts by binary search, marking windows found in multiple parts as ``REPEATED``.

    Parts of similar size are merged incrementally, so memory scales only with the number of distinct windows.
    """
    stack: list[SortedWindows] = []
    for part in parts:
        while stack and len(stack[-1].windows) < 2 * len(part.windows):
            part = _merge_two(stack.pop(), part)
        stack.append(part)
    return reduce(_merge_two, stack)
