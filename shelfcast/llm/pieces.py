"""Split texts into overlapping pieces so that identical windows end up in pieces with the same key.

Each window of ``window`` bytes has a content-defined anchor: the position with the lowest hash (a
minimizer; Roberts et al., 2004). Consecutive windows usually share an anchor and form a piece, keyed by
the hash of the bytes at the anchor. To limit skew, every window with a hot anchor becomes a singleton piece
keyed by all of its bytes, so only identical windows need to be co-located.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    Texts,
    lookup_hashes,
    hash_spans,
    sliding_uint64,
    counts_to_parent_indices,
    concat_ranges,
    find_runs,
    slice_by_size,
)

BLOCK_BYTES = 2 << 20
PIECES_PER_BATCH = 1 << 17

_CACHED_POSITIONS = 1 << 14
_HIGH_32_MASK = np.uint64(0xFFFFFFFF00000000)
_NO_ANCHOR = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class Pieces:
    """Parallel arrays of each piece's text index, start offset in that text, and anchor offset in the piece.

    ``windows`` is the piece's window count, or 0 for a singleton window with a hot anchor.
    """

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray

    @classmethod
    def at(cls, text_ids: np.ndarray, packed: np.ndarray) -> "Pieces":
        return cls(text_ids, packed >> 16, packed >> 8 & 0xFF, packed & 0xFF)

    def places_at(self, selection: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack ``starts`` and the selected pieces' window counts and anchor offsets into integers for ``at``."""
        return starts << 16 | self.windows[selection] << 8 | self.leads[selection]


@dataclass(frozen=True)
class AnchorSplitter:
    window: int

    def __post_init__(self):
        if self.window < 8:
            raise ValueError("repeats must be at least 8 bytes long")

    @property
    def slack(self) -> int:
        """Maximum offset of an anchor within its window."""
        return min(2 * self.window // 3, self.window - 8, 254)

    @property
    def width(self) -> int:
        """Maximum length of a piece in bytes."""
        return self.window + self.slack

    def cut(self, texts: Texts, hot: np.ndarray) -> Iterator[tuple[Pieces, np.ndarray]]:
        """Yield batches of pieces and their keys, covering each window of the texts exactly once."""
        for block_start in range(0, len(texts.data) - self.window, BLOCK_BYTES):
            pieces = self._anchored(texts, block_start)
            keys = self.keys(texts, pieces)
            is_hot = lookup_hashes(hot, keys) >= 0
            counts = np.where(is_hot, pieces.windows, 1)
            for batch in slice_by_size(counts, PIECES_PER_BATCH):
                parents = batch.start + counts_to_parent_indices(counts[batch])
                is_singleton = is_hot[parents]
                text_ids = pieces.owners[parents]
                starts = concat_ranges(pieces.starts[batch], counts[batch])
                batch_keys = keys[parents]
                window_starts = (
                    texts.offsets[text_ids[is_singleton]] + starts[is_singleton]
                )
                batch_keys[is_singleton] = hash_spans(
                    texts.data, window_starts, np.full(len(window_starts), self.window)
                )
                yield Pieces(
                    text_ids,
                    starts,
                    pieces.windows[parents] * ~is_singleton,
                    pieces.leads[parents] * ~is_singleton,
                ), batch_keys

    def keys(self, texts: Texts, pieces: Pieces) -> np.ndarray:
        anchors = texts.offsets[pieces.owners] + pieces.starts + pieces.leads
        return hash_spans(texts.data, anchors, self._key_bytes(pieces.windows == 0))

    def keys_of_aligned(self, rows: np.ndarray, is_singleton: np.ndarray) -> np.ndarray:
        """Return keys that group the rows from ``aligned`` the same way as the original piece keys."""
        return hash_spans(
            rows.ravel(),
            np.arange(len(rows)) * self.width + self.slack,
            self._key_bytes(is_singleton),
        )

    def aligned(self, texts: Texts, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of ``width`` bytes per piece with all anchors in one column, and each row's left padding.

        Byte values are incremented to reserve zero for padding. This is safe because UTF-8 never uses 0xFF.
        """
        left_padding = self.slack - pieces.leads
        row_starts = pieces.starts - left_padding
        padded = np.pad(texts.data + 1, (self.slack, self.width))
        rows = sliding_window_view(padded, self.width)[
            self.slack + texts.offsets[pieces.owners] + row_starts
        ]
        prefix_masks = np.tri(self.width + 1, self.width, -1, np.uint8)
        rows *= (
            prefix_masks[left_padding + np.maximum(pieces.windows, 1) - 1 + self.window]
            - prefix_masks[left_padding]
        )
        return rows, left_padding

    def _key_bytes(self, is_singleton: np.ndarray) -> np.ndarray:
        return np.where(is_singleton, self.window, self.window - self.slack)

    def _anchored(self, texts: Texts, block_start: int) -> Pieces:
        """Group the windows that start in one block of the batch into pieces by anchor."""
        anchors = _find_minimizers(
            texts.data[block_start : block_start + BLOCK_BYTES + self.window],
            self.slack,
        )[:BLOCK_BYTES]
        tail_starts = np.maximum(texts.offsets[1:] - self.window, texts.offsets[:-1])
        partial_starts = (
            concat_ranges(tail_starts, texts.offsets[1:] - tail_starts) - block_start
        )
        anchors[
            partial_starts[(partial_starts >= 0) & (partial_starts < len(anchors))]
        ] = _NO_ANCHOR
        starts, window_counts = find_runs(anchors)
        has_anchor = anchors[starts] != _NO_ANCHOR
        starts = starts[has_anchor]
        window_counts = window_counts[has_anchor]
        text_ids = np.searchsorted(texts.offsets, block_start + starts, "right") - 1
        return Pieces(
            text_ids,
            block_start + starts - texts.offsets[text_ids],
            window_counts,
            anchors[starts] - starts,
        )


def _find_minimizers(data: np.ndarray, max_offset: int) -> np.ndarray:
    """For each position, return the leftmost position up to ``max_offset`` ahead with the lowest 8-byte hash."""
    ngrams = sliding_uint64(data)
    minimizers = np.empty(len(data) - max_offset, np.uint32)
    for start in range(0, len(minimizers), _CACHED_POSITIONS):
        sort_keys = (
            ngrams[start : start + _CACHED_POSITIONS + max_offset] * GOLDEN_RATIO_64
            & _HIGH_32_MASK
        )
        sort_keys |= np.arange(start, start + len(sort_keys), dtype=np.uint64)
        covered = 1
        while covered <= max_offset:
            step = min(covered, max_offset + 1 - covered)
            sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
            covered = covered + step
        minimizers[start : start + len(sort_keys)] = sort_keys.astype(np.uint32)
    return minimizers
