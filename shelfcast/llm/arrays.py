"""NumPy helpers for processing batches of texts within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NEWLINE = ord("\n")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order, with each word's byte span, hash and parent text index."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owners, values, len(self.offsets) - 1)

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every word n-gram that does not cross a text boundary."""
        n_windows = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:n_windows].copy()
        for offset in range(1, n):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[offset : offset + n_windows]
        start_indices = np.flatnonzero(self.owners[:n_windows] == self.owners[n - 1 :])
        return start_indices, mix64(hashes[start_indices])


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored as one UTF-8 byte array. A newline is appended to each text, so none is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        terminated = pc.binary_join_element_wise(
            column.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = np.frombuffer(
            terminated.buffers()[1], np.int32, len(terminated) + 1
        ).astype(np.int64)
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Split into words, the runs of bytes selected by ``word_mask`` (default: all but ASCII whitespace)."""
        word_mask = ~is_space(self.data) if word_mask is None else word_mask
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        lengths = boundaries[1::2] - boundaries[::2]
        offsets = np.searchsorted(starts, self.offsets)
        return Words(
            starts,
            lengths,
            hash_spans(self.data, starts, lengths),
            counts_to_parent_indices(np.diff(offsets)),
            offsets,
        )


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def is_any(data: np.ndarray, characters: str) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in characters.encode():
        mask |= data == byte
    return mask


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Flag ASCII letters and non-ASCII bytes, excluding Latin-1 symbols and U+2000 to U+2FFF (quotes, dashes)."""
    mask = between(data | 0x20, "a", "z") | (data >= 0x80)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        np.put(
            mask,
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(width),
            False,
            mode="clip",
        )
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    windows = sliding_uint64(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        spans = np.repeat(long_spans, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_hashes = mix64(
            windows[starts[spans] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_hashes + offsets.astype(np.uint64)),
            counts_to_offsets(counts)[:-1],
        )
    return mix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return each index ``i`` repeated ``counts[i]`` times."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def is_duplicated(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys that occur more than once."""
    order = np.argsort(keys)
    _, sizes = find_runs(keys[order])
    mask = np.empty(len(keys), bool)
    mask[order] = np.repeat(sizes > 1, sizes)
    return mask


def lookup_hashes(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each 64-bit hash's index in ``sorted_hashes``, or -1. A prefilter on the high bits skips most misses."""
    prefix_filter = np.zeros(1 << 20, bool)
    prefix_filter[sorted_hashes >> 44] = True
    candidates = np.flatnonzero(prefix_filter[(hashes >> 44).view(np.int64)])
    insertion_points = np.searchsorted(sorted_hashes, hashes[candidates]).clip(
        max=len(sorted_hashes) - 1
    )
    indices = np.full(len(hashes), -1)
    indices[candidates] = np.where(
        sorted_hashes[insertion_points] == hashes[candidates], insertion_points, -1
    )
    return indices


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode the keys, returning the distinct values and each key's index into them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group flat values into an Arrow list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)
