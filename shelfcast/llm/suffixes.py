"""Find maximal repeats within one task using an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import counts_to_offsets, concat_ranges, slice_by_size

_OCCURRENCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Repeats:
    """A suffix array, stored as the start ``rows`` and ``columns`` of its suffixes, and its maximal LCP intervals."""

    rows: np.ndarray
    columns: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray

    def occurrences(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of repeats as (concatenated suffix array indices, occurrence counts, repeat lengths)."""
        for batch in slice_by_size(self.sizes, _OCCURRENCES_PER_BATCH):
            yield concat_ranges(self.firsts[batch], self.sizes[batch]), self.sizes[
                batch
            ], self.lengths[batch]


def find_maximal_repeats(
    segments: np.ndarray, group_sizes: np.ndarray, min_length: int
) -> Repeats:
    """Find repeated substrings of at least ``min_length`` bytes that lose an occurrence if extended left or right.

    ``segments`` holds one text per row, zero-padded on both sides. Consecutive rows form groups, and all
    occurrences of a repeat must start in the same column of the same group.
    """
    rows, columns = _find_candidate_suffixes(segments, group_sizes, min_length)
    width = segments.shape[1] + 1
    suffixes = sliding_window_view(
        np.pad(segments, ((0, 0), (0, width - min_length))), width, axis=1
    )[rows, columns]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    rows = rows[order]
    columns = columns[order]
    suffixes = suffixes[order]
    lcp = ((suffixes[1:] != suffixes[:-1]) | (suffixes[1:] == 0)).argmax(axis=1)
    left_bounds, right_bounds, lengths = _find_lcp_intervals(
        np.where(lcp >= min_length, lcp, 0)
    )

    # An interval is left-maximal if its suffixes have different preceding bytes, or one has no preceding byte.
    prev_bytes = np.where(columns > 0, segments[rows, columns - 1], 0)
    change_counts = counts_to_offsets(
        (prev_bytes[1:] != prev_bytes[:-1]) | (prev_bytes[1:] == 0)
    )
    is_maximal = change_counts[right_bounds] > change_counts[left_bounds]
    return Repeats(
        rows,
        columns,
        left_bounds[is_maximal],
        (right_bounds - left_bounds + 1)[is_maximal],
        lengths[is_maximal],
    )


def _find_candidate_suffixes(
    segments: np.ndarray, group_sizes: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find suffixes of at least ``min_length`` bytes, skipping those whose whole group has the same preceding byte."""
    max_start = segments.shape[1] - min_length
    prev_bytes = segments[:, :max_start]
    group_starts = counts_to_offsets(group_sizes)[:-1]
    group_min = np.minimum.reduceat(prev_bytes, group_starts)
    is_left_diverse = (group_min == 0) | (
        group_min != np.maximum.reduceat(prev_bytes, group_starts)
    )
    is_candidate = (segments[:, : max_start + 1] != 0) & (
        segments[:, min_length - 1 :] != 0
    )
    is_candidate[:, 1:] &= np.repeat(is_left_diverse, group_sizes, axis=0)
    return np.nonzero(is_candidate)


def _find_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the inclusive bounds and prefix length of each non-root longest common prefix (LCP) interval."""
    depths = np.append(lcp, 0)
    boundaries = np.flatnonzero(np.diff(depths, prepend=0))
    stack, intervals = [(0, 0)], []
    for position, depth in zip(boundaries.tolist(), depths[boundaries].tolist()):
        left_bound = position
        while stack[-1][1] > depth:
            left_bound, length = stack.pop()
            intervals += left_bound, position, length
        if stack[-1][1] < depth:
            stack.append((left_bound, depth))
    return np.array(intervals, np.int64).reshape(-1, 3).T
