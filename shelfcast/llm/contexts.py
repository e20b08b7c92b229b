"""Extract the preceding context of each byte of a text for language model counting and lookup.

A context is at most ``PHRASE_BYTES`` long. Long texts can therefore be processed in bounded segments,
each with a short lookback, and produce the same contexts as if they were processed whole.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import (
    Texts,
    Words,
    is_space,
    mix64,
    sliding_uint64,
    counts_to_offsets,
    concat_ranges,
)

PHRASE_BYTES = 24
CONTINUATION_BYTES = 4
SEGMENT_BYTES = 1 << 20

# This byte never occurs in valid UTF-8, so it serves as both the end-of-text marker and padding.
_BOUNDARY = b"\xff"
_LOOKBACK_BYTES = PHRASE_BYTES + CONTINUATION_BYTES
_SPACE = re.compile(rb"[ \t-\r]")


@dataclass(frozen=True)
class TextSegment:
    """One segment of each text in a batch.

    ``members`` holds the text indices, ``sizes`` their byte counts, and ``places`` the byte positions in ``data``.
    """

    members: np.ndarray
    sizes: np.ndarray
    data: np.ndarray
    places: np.ndarray
    is_first: bool

    def events(self) -> np.ndarray:
        """Return the 5-gram ending at each byte, packed into an integer with the last byte most significant."""
        return sliding_uint64(self.data)[self.places - 4].view(np.int64) & (1 << 40) - 1

    def phrases(self, carried_over: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions that start a text or follow whitespace, and the 64-bit phrase key at each.

        A key's upper 32 bits hash the preceding ``PHRASE_BYTES``; its lower 32 bits hold the *continuation*, the
        bytes starting at that position. ``carried_over`` also includes phrases from the previous segment whose
        continuations extend into this one.
        """
        positions = self.places
        if carried_over and not self.is_first:
            positions = concat_ranges(
                positions[counts_to_offsets(self.sizes)[:-1]] - CONTINUATION_BYTES + 1,
                self.sizes + CONTINUATION_BYTES - 1,
            )
        prev_bytes = self.data[positions - 1]
        windows = sliding_uint64(self.data)
        positions = positions[is_space(prev_bytes) | (prev_bytes == ord(_BOUNDARY))]
        context_hash = np.zeros(len(positions), np.uint64)
        for offset in range(PHRASE_BYTES, 0, -8):
            context_hash = mix64(context_hash + windows[positions - offset])
        return positions, context_hash >> 32 << 32 | windows[positions] & 0xFFFFFFFF


def iter_segments(texts: Texts, size: int = SEGMENT_BYTES) -> Iterator[TextSegment]:
    """Yield successive segments of up to ``size`` bytes per text. The end-of-text marker counts as one byte."""
    lengths = np.diff(texts.offsets)
    for offset in range(0, lengths.max(initial=0), size):
        text_indices = np.flatnonzero(lengths > offset)
        sizes = np.minimum(lengths[text_indices] - offset, size)
        buffers = []
        for text_idx, read_size in zip(
            text_indices.tolist(), (sizes + CONTINUATION_BYTES).tolist()
        ):
            text = texts.data[texts.offsets[text_idx] : texts.offsets[text_idx + 1] - 1]
            buffers.append(
                text[max(offset - _LOOKBACK_BYTES, 0) : offset]
                .tobytes()
                .rjust(_LOOKBACK_BYTES, _BOUNDARY)
            )
            buffers.append(
                text[offset : offset + read_size].tobytes().ljust(read_size, _BOUNDARY)
            )
        starts = (
            counts_to_offsets(_LOOKBACK_BYTES + sizes + CONTINUATION_BYTES)[:-1]
            + _LOOKBACK_BYTES
        )
        yield TextSegment(
            text_indices,
            sizes,
            np.frombuffer(b"".join(buffers), np.uint8),
            concat_ranges(starts, sizes),
            offset == 0,
        )


def iter_word_segments(texts: Texts, size: int = SEGMENT_BYTES) -> Iterator[Words]:
    """Yield the words of a batch in order, in segments of about ``size`` bytes split on word boundaries."""
    start = 0
    while start < len(texts.data):
        stop = _SPACE.search(texts.data, min(start + size, len(texts.data)) - 1).end()
        yield Texts(
            texts.data[start:stop], texts.offsets.clip(start, stop) - start
        ).words()
        start = stop
