"""BPE merging with a segment tree, in O(n log n) for a piece of n bytes.

Leaf ``i`` stores ``rank * width + i`` for the token pair that starts at byte ``i``, and each internal node stores the
minimum of its children, so the root identifies the leftmost lowest-ranked pair. A merge takes three point updates:
it invalidates the right token's leaf and re-ranks the pairs that the new token forms with its two neighbours.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import GOLDEN_RATIO_64, Texts, to_list_array

NO_RANK = 1 << 24

# Short pieces have thousands of instances per width and are vectorized; longer ones are too rare to benefit.
_MAX_VECTORIZED_WIDTH = 32
_SLOT_BITS = 18


class BpeMerger:
    """Encodes pieces as token ids using the merge ranks of a byte-level vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if (
            any(bytes([byte]) not in ranks for byte in range(256))
            or max(ranks.values()) >= NO_RANK
        ):
            raise ValueError(
                f"a byte-level vocabulary must hold all 256 single bytes, and ranks below {NO_RANK}"
            )
        self._ranks = ranks
        self._tokens = pa.array(list(ranks), pa.binary())
        self._token_ranks = np.array(list(ranks.values()))
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        keys, merged_ranks = np.array(pairs, np.uint64).reshape(-1, 2).T
        order = np.argsort(keys * GOLDEN_RATIO_64)
        # Pairs are sorted by a bijective hash, whose top bits locate each pair within one or two probes.
        self._pairs = np.append(keys[order] * GOLDEN_RATIO_64, ~np.uint64(0))
        self._pair_ranks = np.append(merged_ranks[order].astype(np.int64), NO_RANK)
        slot_starts = np.arange(1 << _SLOT_BITS, dtype=np.uint64) << 64 - _SLOT_BITS
        self._slots = np.searchsorted(self._pairs, slot_starts).astype(np.int32)

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. A piece in the vocabulary maps to its own id, even if no merges produce it."""
        texts = Texts.of(pieces)
        starts = texts.offsets[:-1]
        widths = np.diff(texts.offsets) - 1
        vocab_indices = (
            pc.index_in(pieces.cast(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        )
        ids = np.full(len(texts.data), NO_RANK)
        ids[starts[vocab_indices >= 0]] = self._token_ranks[
            vocab_indices[vocab_indices >= 0]
        ]
        for width in np.unique(widths[(vocab_indices < 0) & (widths > 0)]).tolist():
            positions = starts[
                (vocab_indices < 0) & (widths == width), None
            ] + np.arange(width)
            if width <= _MAX_VECTORIZED_WIDTH:
                ids[positions] = self._merge_in_lockstep(
                    self._byte_ranks[texts.data[positions]]
                )
            else:
                ids[positions] = [
                    self._merge_alone(piece.tobytes())
                    for piece in texts.data[positions]
                ]
        return to_list_array(
            ids[ids != NO_RANK].astype(np.uint32), texts.count(ids != NO_RANK)
        )

    def _merge_in_lockstep(self, tokens: np.ndarray) -> np.ndarray:
        """Merge equal-width pieces, one tree per piece. Return the token id starting at each byte, or ``NO_RANK``."""
        num_pieces, width = tokens.shape
        # Add a sentinel column for out-of-range neighbours at either end.
        tokens = np.pad(tokens, ((0, 0), (0, 1)), constant_values=NO_RANK)
        next_pos, prev_pos = (
            np.tile(np.arange(width + 1) + step, (num_pieces, 1)) for step in (1, -1)
        )
        trees = np.empty((num_pieces, 2 * width), np.int32)
        trees[:, width:] = self._rank_of(
            tokens[:, :-1], tokens[:, 1:]
        ) * width + np.arange(width)
        for node in range(width - 1, 0, -1):
            trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

        rows = np.arange(num_pieces)
        flat_trees = trees.ravel()
        while len(rows := rows[trees[rows, 1] < NO_RANK * width]):
            merged, left = np.divmod(trees[rows, 1].astype(np.int64), width)
            prev = prev_pos[rows, left]
            right = next_pos[rows, left]
            end = next_pos[rows, left] = next_pos[rows, right]
            prev_pos[rows, end], tokens[rows, left], tokens[rows, right] = (
                left,
                merged,
                NO_RANK,
            )
            trees[rows, width + right] = NO_RANK * width
            # The first token has no preceding pair; its clipped write is overwritten by the next statement.
            trees[rows, width + prev.clip(0)] = (
                self._rank_of(tokens[rows, prev], merged) * width + prev
            )
            trees[rows, width + left] = (
                self._rank_of(merged, tokens[rows, end]) * width + left
            )
            nodes = width + np.stack([prev.clip(0), left, right])
            bases = rows * 2 * width
            for _ in range(width.bit_length()):
                nodes = np.maximum(nodes >> 1, 1)
                flat_trees[bases + nodes] = np.minimum(
                    flat_trees[bases + 2 * nodes], flat_trees[bases + 2 * nodes + 1]
                )
        return tokens[:, :-1]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        hashes = (left << 32 | right).ravel().view(np.uint64) * GOLDEN_RATIO_64
        indices = self._slots[(hashes >> 64 - _SLOT_BITS).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._pairs[indices] < hashes)
        while len(pending):
            indices[pending] += 1
            pending = pending[self._pairs[indices[pending]] < hashes[pending]]
        return np.where(
            self._pairs[indices] == hashes, self._pair_ranks[indices], NO_RANK
        ).reshape(left.shape)

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Merge a single piece. This is the scalar equivalent of ``_merge_in_lockstep``."""
        width, get_rank = len(piece), self._ranks.get
        tokens = [get_rank(piece[start : start + 1]) for start in range(width)]
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))
        tree = [NO_RANK * width] * (2 * width)

        def update_tree(start: int, end: int) -> None:
            rank = (
                get_rank(piece[start:end], NO_RANK) if start < end <= width else NO_RANK
            )
            node, value = width + start, rank * width + start
            while node and tree[node] != value:
                tree[node], value, node = value, min(value, tree[node ^ 1]), node >> 1

        for start in range(width):
            update_tree(start, start + 2)
        while tree[1] < NO_RANK * width:
            merged, left = divmod(tree[1], width)
            right = next_pos[left]
            end = next_pos[left] = next_pos[right]
            prev_pos[end], tokens[left], tokens[right] = left, merged, NO_RANK
            update_tree(right, right)
            if left:
                update_tree(prev_pos[left], end)
            update_tree(left, next_pos[end])
        return tokens
