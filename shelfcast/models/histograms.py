"""Executor-side boosting routines: binning rows and aggregating them into histograms by tree node and bin.

A block is ``(groups, weights, num_train, residuals)``. Correlated features, such as those of a date or a series, are
bundled into a dictionary-encoded group ``(features, combinations, ids)``: each bin combination is stored once, and
rows reference it by ID. Other features are stored singly or in pairs, without ``combinations``: their IDs are their
bit-packed bin indices. ``weights`` holds the distinct weights and an ID per row. Rows after the first ``num_train``
form the validation set of the early-stopping trial. ``residuals`` has one array for the fit on all rows and a second
for the trial fit, if there is one.

A tree is ``(splits, leaf_values)``: node ``n`` has children ``2n`` and ``2n + 1``, ``splits`` maps each internal node
to ``(feature, bin, is_categorical)``, and ``leaf_values`` holds the contribution to the prediction of each node on the
deepest level.
"""

import gc
import pickle
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Bundle features only while their combinations, and the bin indices those store, are far fewer than a block's rows.
_MAX_COMBINATIONS = 3000
_MAX_LISTED_BINS = 12_000
# Small enough for the joint histogram of two features to fit in the CPU cache.
_PAIRED_BINS = 128
BLOCK_ROWS = 150_000
# More objects than a pass allocates, but far fewer than the imported libraries hold.
_MAX_SCANNED_OBJECTS = 20_000
# Just under the largest allocation that raises the C allocator's dynamic threshold for retaining freed memory.
_KEPT_BYTES = 31 << 20


def in_settled_worker(
    task: Callable[[Iterable], Iterator], blocks: Iterable[tuple]
) -> Iterator:
    """Run ``task`` after tuning the Python worker to avoid two overheads that recur across a fit's many short tasks.

    A worker runs garbage collection after every task, and scanning its libraries' objects takes about as long as a
    pass, so those objects are frozen. Allocating and freeing one large buffer also makes the allocator retain the
    pages of smaller arrays, instead of returning them to the OS and page-faulting them in again.
    """
    if len(gc.get_objects()) > _MAX_SCANNED_OBJECTS:
        gc.collect()
        gc.freeze()
        np.empty(_KEPT_BYTES, np.uint8)
    return task(blocks)


def bin_batches(
    batches: Iterable[pa.RecordBatch], edges: Sequence, sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Bin rows of features, weight, label and validation flag, and serialize them into one output row per block.

    Categorical features have no ``edges``.
    """

    def pack_block(chunks: list[list[np.ndarray]]) -> pa.RecordBatch:
        *columns, is_validation = map(np.concatenate, zip(*chunks))
        order = np.argsort(is_validation, kind="stable")
        *bins, weights, labels = (_take(column, order) for column in columns)
        block = (
            _bundle_features(bins, sizes),
            _factorize(weights),
            np.count_nonzero(~is_validation),
            labels,
        )
        return pa.record_batch({"rows": [len(labels)], "block": [pickle.dumps(block)]})

    chunks, num_rows = [], 0
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        for feature, (feature_edges, size) in enumerate(zip(edges, sizes)):
            bins = (
                columns[feature]
                if feature_edges is None
                else np.searchsorted(feature_edges, columns[feature])
            )
            columns[feature] = bins.astype(np.min_scalar_type(size))
        chunks.append(columns)
        num_rows += batch.num_rows
        if num_rows >= BLOCK_ROWS:
            yield pack_block(chunks)
            chunks, num_rows = [], 0
    if num_rows:
        yield pack_block(chunks)


def binned_lists(
    batches: Iterable[pa.RecordBatch], edges: Sequence, sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Apply ``bin_batches`` to rows with one list column (features, weight and label) and a validation flag."""

    def expand_list_column(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists, is_validation = batch.columns
        columns = [
            *lists.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(sizes) + 2)
            .T.copy(),
            is_validation,
        ]
        return pa.record_batch(columns, names=list(map(str, range(len(columns)))))

    return bin_batches(map(expand_list_column, batches), edges, sizes)


def unpacked(packed: bytes, fits: int) -> tuple:
    """Deserialize a block and initialize each fit's residuals to the labels."""
    groups, (uniques, weight_ids), num_train, labels = pickle.loads(packed)
    # Permute the rows. Adjacent rows often share a bin, which compresses well but makes each addition wait on the last.
    permutation = np.random.default_rng(0).permutation(len(labels))
    order = permutation[np.argsort(permutation >= num_train, kind="stable")]
    return (
        _select_group_rows(groups, order),
        (uniques, _take(weight_ids, order)),
        num_train,
        [_take(labels, order)] * fits,
    )


def after_trees(block: tuple, trees: Sequence[Sequence[tuple]]) -> tuple:
    """Return the block with the predictions of each fit's ``trees`` subtracted from its residuals."""
    groups, weights, num_train, residuals = block
    get_bins = _make_bin_decoder(groups)
    return (
        groups,
        weights,
        num_train,
        [_update_residuals(t, get_bins, r) for t, r in zip(trees, residuals)],
    )


def add_up(
    blocks: Iterable[tuple],
    sizes: list[int],
    merged: list,
    trees: list,
    levels: list,
    units: list,
    is_first: bool,
) -> Iterator[list[np.ndarray]]:
    """Compute each fit's histograms for a partition, followed by the validation weight and squared error.

    The histograms hold the row count, weight and weighted residual per node and bin. For each fit, ``trees`` has the
    trees not yet applied, ``levels`` has a ``(splits, nodes)`` pair, and ``merged`` maps fine bins to the fit's bins.
    Values are quantized to multiples of ``units``, so the sums are exact and independent of partitioning.
    The root's row counts and weights are the same for every tree, so they are left at 0 unless ``is_first`` is set.
    """
    is_root_level = not any(splits for splits, _ in levels)
    residuals_only = is_root_level and not is_first
    chunks = [[] for _ in levels]
    validation_sums = np.zeros(2)
    for groups, (unique_weights, weight_ids), num_train, residuals in blocks:
        get_bins = _make_bin_decoder(groups)
        num_rows = len(weight_ids)
        fits = list(zip(levels, trees, residuals, (num_rows, num_train)))
        if is_root_level:
            weights = _take(unique_weights, weight_ids)
            weighted_residuals = []
            for _, pending_trees, cached_residuals, train_end in fits:
                new_residuals = _update_residuals(
                    pending_trees, get_bins, cached_residuals
                )
                weighted_residuals.append(
                    _quantize(weights[:train_end] * new_residuals[:train_end], units[1])
                )
                squares = (
                    weights[train_end:]
                    * new_residuals[train_end:]
                    * new_residuals[train_end:]
                )
                validation_sums += (
                    _quantize(weights[train_end:], units[0]).sum(),
                    _quantize(squares, units[2]).sum(),
                )
            if residuals_only:
                chunks[0].append(
                    (groups, [num_rows], _pack_as_complex(*weighted_residuals))
                )
            else:
                for fit_chunks, fit_residuals in zip(chunks, weighted_residuals):
                    packed = _pack_as_complex(
                        _quantize(weights[: len(fit_residuals)], units[0]),
                        fit_residuals,
                    )
                    fit_chunks.append(
                        (
                            _select_group_rows(groups, slice(len(fit_residuals))),
                            [len(fit_residuals)],
                            packed,
                        )
                    )
            continue
        for fit_chunks, (
            (splits, nodes),
            pending_trees,
            cached_residuals,
            train_end,
        ) in zip(chunks, fits):
            if nodes:
                node_ids = route(get_bins, splits, num_rows)[:train_end]
                rows_by_node = [np.flatnonzero(node_ids == node) for node in nodes]
                rows = np.concatenate(rows_by_node)
                subset = _select_group_rows(groups, rows)
                weights = _take(unique_weights, _take(weight_ids, rows))
                new_residuals = _update_residuals(
                    pending_trees,
                    _make_bin_decoder(subset),
                    _take(cached_residuals, rows),
                )
                packed = _pack_as_complex(
                    _quantize(weights, units[0]),
                    _quantize(weights * new_residuals, units[1]),
                )
                fit_chunks.append((subset, list(map(len, rows_by_node)), packed))

    if residuals_only:
        (packed,) = _count(chunks[0], sizes, 1, with_rows=False)
        tables = [
            (np.zeros(part.shape), np.zeros(part.shape), part * units[1])
            for part in (packed.real, packed.imag)
        ]
    else:
        aggregates = [
            _count(c, sizes, len(nodes), with_rows=True)
            for c, (_, nodes) in zip(chunks, levels)
        ]
        tables = [
            (counts, packed.real * units[0], packed.imag * units[1])
            for packed, counts in aggregates
        ]
    sums = [
        [np.bincount(bins, stat) for node in zip(*table) for stat in node]
        for table, bins in zip(tables, merged)
    ]
    yield [
        *(np.reshape(flat, (-1, 3, bins[-1] + 1)) for flat, bins in zip(sums, merged)),
        validation_sums * units[::2],
    ]


def add_each(left: list, right: list) -> list:
    return [a + b for a, b in zip(left, right)]


def _count(
    chunks: list[tuple], sizes: list[int], num_nodes: int, with_rows: bool
) -> list[np.ndarray]:
    """Sum values by node and bin, pre-aggregating by group and ID. Also count rows if ``with_rows`` is set.

    Each chunk holds the feature groups of some rows ordered by node, the row count per node, and the values to sum.
    """
    offsets = np.cumsum([0, *sizes])
    unbundled = defaultdict(list)

    def scatter_add(num_cells: int, parts: Iterable[tuple]) -> list[np.ndarray]:
        sums = [np.zeros(num_cells, complex), np.zeros(num_cells, np.int64)][
            : 1 + with_rows
        ]
        for ids, values in parts:
            indices = ids.astype(np.intp, copy=False)
            for total, increment in zip(sums, (values, np.int64(1))):
                np.add.at(total, indices, increment)
        return sums

    tables = scatter_add(num_nodes * offsets[-1], [])
    for groups, lengths, values in chunks:
        spans = [slice(*bounds) for bounds in pairwise(accumulate(lengths, initial=0))]
        for features, combinations, ids in groups:
            if combinations is None:
                for node, span in enumerate(spans):
                    unbundled[node, tuple(features)].append((ids[span], values[span]))
                continue
            width = combinations.shape[1]
            cells = ids.astype(np.intp)
            for node, span in enumerate(spans[1:], 1):
                cells[span] += node * width
            sums = scatter_add(num_nodes * width, [(cells, values)])
            nonzero_cells = np.flatnonzero(sums[-1] != 0)
            node_indices = nonzero_cells // width
            bin_indices = (
                combinations.take(nonzero_cells - node_indices * width, axis=1)
                + offsets[features, None]
            )
            bin_indices += node_indices * offsets[-1]
            for table, cell_sums in zip(tables, sums):
                np.add.at(
                    table,
                    bin_indices.ravel(),
                    np.tile(_take(cell_sums, nonzero_cells), len(features)),
                )

    tables = [table.reshape(num_nodes, offsets[-1]) for table in tables]
    for (node, features), parts in unbundled.items():
        width = _PAIRED_BINS if len(features) == 2 else 1
        for table, cell_sums in zip(
            tables, scatter_add(sizes[features[0]] * width, parts)
        ):
            for i, axis in zip(features, (1, 0)):
                table[node, offsets[i] : offsets[i + 1]] += cell_sums.reshape(
                    -1, width
                ).sum(axis)[: sizes[i]]
    return tables


def _pack_as_complex(first: np.ndarray, second: Sequence[float] = ()) -> np.ndarray:
    """Pack two arrays into one complex array, which sums almost as fast as either alone. ``second`` may be shorter."""
    packed = first.astype(complex)
    packed.imag[: len(second)] = second
    return packed


def _select_group_rows(
    groups: Sequence[tuple], rows: np.ndarray | slice
) -> list[tuple]:
    return [
        (features, combinations, _take(ids, rows))
        for features, combinations, ids in groups
    ]


def _update_residuals(
    trees: Sequence[tuple], get_bins: Callable, residuals: np.ndarray
) -> np.ndarray:
    """Return the residuals minus the predictions of ``trees``."""
    for splits, leaf_values in trees:
        residuals = residuals - _take(
            leaf_values, route(get_bins, splits, len(residuals))
        )
    return residuals


def route(get_bins: Callable, splits: dict, size: int) -> np.ndarray:
    """Return each row's node ID on the deepest level. Rows that reach a leaf earlier continue down the left branch."""
    node_masks = {1: np.ones(size, bool)}
    node_ids = np.ones(size, np.min_scalar_type(4 * max(splits, default=1)))
    for _, level in groupby(sorted(splits), int.bit_length):
        goes_right = np.zeros(size, bool)
        for node in level:
            (feature, bin_index, is_categorical), mask = splits[node], node_masks.pop(
                node
            )
            right_mask = (
                get_bins(feature) == bin_index
                if is_categorical
                else get_bins(feature) > bin_index
            )
            right_mask &= mask
            mask ^= right_mask
            goes_right |= right_mask
            node_masks[2 * node], node_masks[2 * node + 1] = mask, right_mask
        node_ids += node_ids
        node_ids += goes_right.view(np.uint8)
    return node_ids


def _bundle_features(bins: Sequence[np.ndarray], sizes: Sequence[int]) -> list[tuple]:
    """Bundle adjacent features while their joint cardinality stays low, and pair the rest where possible."""
    bundles = [([0], bins[0])]
    for feature in range(1, len(bins)):
        features, ids = bundles[-1]
        uniques, joint_ids = _factorize(
            ids.astype(np.int64) * sizes[feature] + bins[feature]
        )
        if len(uniques) <= min(
            _MAX_COMBINATIONS, _MAX_LISTED_BINS // (len(features) + 1)
        ):
            bundles[-1] = [*features, feature], joint_ids
        else:
            bundles.append(([feature], bins[feature]))

    def build_combinations(features: list[int], ids: np.ndarray) -> np.ndarray:
        _, first_rows = np.unique(ids, return_index=True)
        return np.array([bins[feature][first_rows] for feature in features])

    groups, has_unpaired = [], False
    for features, ids in bundles:
        can_pair = len(features) == 1 and sizes[features[0]] <= _PAIRED_BINS
        if can_pair and has_unpaired:
            prev_features, _, prev_bins = groups.pop()
            groups.append(
                (
                    [*prev_features, *features],
                    None,
                    prev_bins.astype(np.uint16) * _PAIRED_BINS + ids,
                )
            )
        else:
            groups.append(
                (
                    features,
                    build_combinations(features, ids) if len(features) > 1 else None,
                    ids,
                )
            )
        has_unpaired = can_pair and not has_unpaired
    return groups


def _make_bin_decoder(groups: Sequence[tuple]) -> Callable[[int], np.ndarray]:
    """Return a function that maps a feature index to each row's bin, decoding lazily and caching the result."""
    locations = {
        i: (group, pos)
        for group, (features, *_) in enumerate(groups)
        for pos, i in enumerate(features)
    }
    get_intp_ids = cache(lambda group: groups[group][2].astype(np.intp))

    @cache
    def get_bins(feature: int) -> np.ndarray:
        group, pos = locations[feature]
        features, combinations, ids = groups[group]
        if combinations is not None:
            return _take(combinations[pos], get_intp_ids(group))
        return (
            ids
            if len(features) == 1
            else (ids & (_PAIRED_BINS - 1) if pos else ids // _PAIRED_BINS).astype(
                np.uint8
            )
        )

    return get_bins


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each row's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )


def _take(values: np.ndarray, indices: np.ndarray | slice) -> np.ndarray:
    # All indices are in range, so use "wrap" mode to skip the bounds check.
    return (
        values[indices]
        if isinstance(indices, slice)
        else values.take(indices, mode="wrap")
    )


def _quantize(values: np.ndarray, unit: float) -> np.ndarray:
    scaled = values * (1 / unit)
    return np.rint(scaled, out=scaled)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
