"""Multiplication of two blocks of a sparse incidence matrix, computed within a single task."""

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import (
    factorize,
    counts_to_offsets,
    concat_ranges,
    slice_by_size,
)

_PAIRS_PER_BATCH = 1 << 21
_DENSE_BLOCK_COLUMNS = 1024
# Approximate cost of a dense multiply-add relative to an indexed one.
_DENSE_COST = 1 / 256


@dataclass(frozen=True)
class Block:
    """A block of ``height`` matrix rows in coordinate (COO) format. All entries in a column have the same weight."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    def take(self, selection: np.ndarray) -> "Block":
        return Block(
            self.height,
            self.rows[selection],
            self.columns[selection],
            self.weights[selection],
        )


def compute_overlaps(left: Block, right: Block) -> np.ndarray:
    """Return the total weight of the columns that each left row shares with each right row.

    Sparse columns are accumulated pair by pair; the rest use dense block multiplication.
    """
    unique_columns, codes = factorize(np.concatenate([left.columns, right.columns]))
    left, right = (
        Block(block.height, block.rows, block_codes, block.weights).take(
            np.argsort(block_codes)
        )
        for block, block_codes in zip(
            (left, right), np.split(codes, [len(left.columns)])
        )
    )
    left_counts, right_counts = (
        np.bincount(block.columns, minlength=len(unique_columns))
        for block in (left, right)
    )
    is_dense = left_counts * right_counts > _DENSE_COST * left.height * right.height
    product = np.zeros((left.height, right.height))

    sparse = left.take(~is_dense[left.columns])
    right_offsets = counts_to_offsets(right_counts)
    for batch in slice_by_size(right_counts[sparse.columns], _PAIRS_PER_BATCH):
        columns = sparse.columns[batch]
        fanout = right_counts[columns]
        cells = np.repeat(sparse.rows[batch] * right.height, fanout)
        cells += right.rows[concat_ranges(right_offsets[columns], fanout)]
        product += np.bincount(
            cells, np.repeat(sparse.weights[batch], fanout), product.size
        ).reshape(product.shape)

    dense_indices = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    for start in range(0, is_dense.sum(), _DENSE_BLOCK_COLUMNS):
        width = min(_DENSE_BLOCK_COLUMNS, is_dense.sum() - start)
        product += (
            _build_dense_block(left, dense_indices - start, width)
            @ np.sign(_build_dense_block(right, dense_indices - start, width)).T
        )
    return product.astype(np.int64)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _build_dense_block(
    block: Block, dense_indices: np.ndarray, width: int
) -> np.ndarray:
    entries = block.take(
        (dense_indices[block.columns] >= 0) & (dense_indices[block.columns] < width)
    )
    dense_block = np.zeros((block.height, width))
    dense_block[entries.rows, dense_indices[entries.columns]] = entries.weights
    return dense_block
