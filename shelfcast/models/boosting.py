"""Histogram-based training for ``GBTRegressor`` without one-hot encoding categorical features.

MLlib stores four bytes per row and one-hot feature, and scans them all for every level of every tree, so each
additional supplier or city costs as much as a whole column. Here each row stores one small bin index per column,
Spark aggregates the rows by node and bin, and categorical splits are computed from those histograms. Bin edges,
splits and early stopping follow MLlib's rules, and the result is a standard MLlib model for scoring and saving.
"""

import heapq
import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import count, islice

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models import histograms
from shelfcast.models.training import (
    EDGE_SAMPLE_ROWS,
    compute_bin_edges,
    sample_rows_for_binning,
)
from shelfcast.operators.frames import union_all
from shelfcast.sources.scratch import temporary

EncodeFn = Callable[[DataFrame], DataFrame]

MAX_TASK_ROWS = 2_000_000
# Above this many bins across all tasks, histograms are merged on the executors before reaching the driver.
MAX_COLLECTED_BINS = 2_000_000
# Each pass applies the latest trees on the fly. At this many trees, caching updated residuals is cheaper.
TREES_PER_CACHE = 2
# Recompute the residuals from the labels after this many trees to keep the RDD lineage short.
TREES_PER_LINEAGE = 64


@dataclass
class Tree:
    """A regression tree: row count, weight and weighted residual per node; split and gain per internal node."""

    totals: dict[int, np.ndarray]
    splits: dict[int, tuple[int, int, bool]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def means(self) -> np.ndarray:
        """Return each node's mean residual, propagating leaf values down the left branch to the deepest level."""
        depth = max(self.totals).bit_length()
        means = np.zeros(1 << depth)
        for node, (_, weight, residual) in sorted(self.totals.items()):
            means[node << np.arange(depth - node.bit_length() + 1)] = residual / weight
        return means


@dataclass(frozen=True)
class Bins:
    """Bin count and edges per feature. Categorical features have no edges, and a last bin for other categories."""

    sizes: list[int]
    edges: list[np.ndarray | None]

    def refined(self, other: "Bins") -> "Bins":
        """Return the bins defined by the union of both sets of edges."""
        edges = [
            None if ours is None else np.union1d(ours, theirs)
            for ours, theirs in zip(self.edges, other.edges)
        ]
        return Bins(
            [
                size if cuts is None else len(cuts) + 1
                for size, cuts in zip(self.sizes, edges)
            ],
            edges,
        )

    def codes_of(self, fine: "Bins") -> list[np.ndarray]:
        """For each feature, map every ``fine`` bin to the bin of this instance that contains it."""
        return [
            (
                np.arange(size)
                if edges is None
                else np.searchsorted(edges, np.append(fine_edges, np.inf))
            )
            for size, edges, fine_edges in zip(self.sizes, self.edges, fine.edges)
        ]

    def best_split(
        self, histogram: np.ndarray, min_rows: int
    ) -> tuple[float, tuple[int, int, bool], np.ndarray]:
        """Return a node's largest variance reduction, the first split that achieves it, and the left child's totals."""
        offsets = np.cumsum([0, *self.sizes[:-1]])
        total = histogram[:, : self.sizes[0]].sum(axis=1, keepdims=True)
        # Each feature's bins sum exactly to the total, so subtracting it resets the cumulative sum between features.
        adjusted = histogram.copy()
        adjusted[:, offsets[1:]] -= total
        is_categorical = np.repeat([edges is None for edges in self.edges], self.sizes)
        is_categorical[offsets - 1] = False
        left = np.where(is_categorical, total - histogram, adjusted.cumsum(axis=1))
        right = total - left
        is_valid = (np.minimum(left[0], right[0]) >= min_rows) & (
            np.minimum(left[1], right[1]) > 0
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[1]
                * right[1]
                * ((left[2] / left[1] - right[2] / right[1]) / total[1]) ** 2
            )
        gains = np.where(is_valid, gains, 0)
        best = gains.argmax()
        feature = int(np.searchsorted(offsets, best, side="right")) - 1
        return (
            float(gains[best]),
            (feature, int(best - offsets[feature]), self.edges[feature] is None),
            left[:, best],
        )


def fit_trees(
    estimator: GBTRegressor,
    train_df: DataFrame,
    encode: EncodeFn,
    features: Mapping[str, int | None],
    trial: bool,
) -> GBTRegressionModel:
    """Fit on all rows of ``train_df``, which needs ``_label``, ``_weight``, ``_stopping`` and the row hash ``_row``.

    ``encode`` adds the columns in ``features``, which maps numeric features to ``None`` and categorical features to
    their one-hot size. With ``trial``, a second fit holds out the ``_stopping`` rows as a validation set and selects
    the number of trees by early stopping. Both fits are trained together, so they share each pass over the data.
    """
    totals = {
        stopping: np.array(sums, float)
        for stopping, *sums in _compute_split_totals(train_df).collect()
    }
    num_rows, weights, squares = overall = sum(totals.values())
    # Quantize to the smallest powers of two that keep the sums of weights, residuals and squares exact in a double.
    units = [
        2.0 ** (math.frexp(bound)[1] - 51)
        for bound in (weights, math.sqrt(weights * squares), squares)
    ]

    fit_bins = _learn_bins(
        estimator,
        train_df,
        encode,
        features,
        [overall, totals[False]] if trial else [overall],
    )
    # Bin the rows once on the union of both fits' edges. Each fit then merges these fine bins into its own.
    fine_bins = fit_bins[0].refined(fit_bins[-1])
    sc = train_df.sparkSession.sparkContext
    cores = sc.defaultParallelism
    num_tasks = min(
        math.ceil(num_rows / (cores * MAX_TASK_ROWS)) * cores,
        math.ceil(num_rows / histograms.BLOCK_ROWS),
    )
    pack_blocks = partial(
        histograms.binned_lists, edges=fine_bins.edges, sizes=fine_bins.sizes
    )
    # Spark checks the size of every column in an Arrow batch after each row, so send the values as one array column.
    encoded_df = encode(train_df).select(
        F.array(*features, "_weight", "_label").alias("numbers"), "_stopping"
    )
    blocks_rdd = _rebalance_blocks(
        encoded_df.mapInArrow(pack_blocks, "rows long, block binary"), num_tasks
    )

    trees = []

    def run_boosting_rounds() -> Iterator[float]:
        with closing(
            _boost(estimator, blocks_rdd, fine_bins, fit_bins, units)
        ) as rounds:
            for tree, error in islice(rounds, estimator.getMaxIter()):
                trees.append(tree)
                yield error

    with closing(run_boosting_rounds()) as errors:
        num_trees = (
            _select_tree_count(errors, estimator.getValidationTol())
            if trial
            else len(list(errors))
        )
    return _to_gbt_model(estimator, trees[:num_trees], fit_bins[0], sc._gateway)


def _compute_split_totals(train_df: DataFrame) -> DataFrame:
    """Aggregate the row count, weight and weighted squared label by the ``_stopping`` flag.

    Weights are summed as decimals so that the result is independent of row order. Casting a double to a decimal is
    slow and weights repeat, so each distinct weight is cast only once.
    """
    weight, label = F.col("_weight"), F.col("_label")
    per_weight_df = train_df.groupBy("_stopping", weight).agg(
        F.count("*").alias("rows"), F.sum(weight * label * label).alias("squares")
    )
    # Multiply the integer and fractional parts separately, because a product of over 38 digits would be rounded.
    decimal_weight = weight.cast("decimal(38,12)")
    row_count = F.col("rows")
    integer_sum = F.sum(F.floor(decimal_weight) * row_count).cast("decimal(25,0)")
    fractional_sum = F.sum(F.pmod(decimal_weight, F.lit(1)) * row_count).cast(
        "decimal(37,12)"
    )
    return per_weight_df.groupBy("_stopping").agg(
        F.sum(row_count), integer_sum + fractional_sum, F.sum("squares")
    )


def _rebalance_blocks(blocks_df: DataFrame, num_tasks: int) -> RDD:
    """Repartition the blocks to even out row counts, because every pass waits for the largest partition."""
    indexed_rdd = blocks_df.rdd.zipWithUniqueId().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loads = [(0, partition) for partition in range(num_tasks)]
        assignments = {}
        for num_rows, block_id in sorted(
            indexed_rdd.map(lambda x: (x[0].rows, x[1])).collect(), reverse=True
        ):
            load, assignments[block_id] = loads[0]
            heapq.heapreplace(loads, (load + num_rows, assignments[block_id]))
        balanced_rdd = (
            indexed_rdd.map(lambda x: (assignments[x[1]], x[0].block))
            .partitionBy(num_tasks, int)
            .values()
        )
        balanced_rdd.count()
        return balanced_rdd
    finally:
        indexed_rdd.unpersist()


def _learn_bins(
    estimator: GBTRegressor,
    train_df: DataFrame,
    encode: EncodeFn,
    features: Mapping[str, int | None],
    fits: list,
) -> list[Bins]:
    """Compute the bins for all fits in a single scan. ``fits`` holds the totals of each fit's training rows."""
    samples = sample_rows_for_binning(
        train_df, [int(num_rows) for num_rows, *_ in fits], estimator.getSeed()
    )
    # Materialize the sampled rows first, so that the full scan only has to look up row hashes.
    with temporary(
        train_df.join(F.broadcast(union_all(samples)), "_row", "left_semi")
    ) as sample_df:
        for index, keys_df in enumerate(samples):
            sample_df = sample_df.join(
                F.broadcast(keys_df.withColumn(f"_drawn_{index}", F.lit(True))),
                "_row",
                "left",
            )
        sample_flags = [
            F.col(f"_drawn_{index}").isNotNull() for index in range(len(fits))
        ]
        encoded_df = encode(sample_df).select(*features, "_weight", *sample_flags)
        columns = [column.to_numpy() for column in encoded_df.toArrow().columns]
    weights, *sample_masks = columns[len(features) :]

    bins = []
    for mask, (num_rows, total_weight, _) in zip(sample_masks, fits):
        expected_weight = total_weight * min(EDGE_SAMPLE_ROWS / num_rows, 1)
        edges = [
            (
                compute_bin_edges(
                    col[mask], weights[mask], expected_weight, estimator.getMaxBins()
                )
                if n is None
                else None
            )
            for col, n in zip(columns, features.values())
        ]
        bins.append(
            Bins(
                [
                    1 + (n if cuts is None else len(cuts))
                    for cuts, n in zip(edges, features.values())
                ],
                edges,
            )
        )
    return bins


def _select_tree_count(errors: Iterator[float], min_gain: float) -> int:
    num_trees, best_error = 1, next(errors)
    for error in errors:
        if best_error - error < min_gain * max(error, 0.01) or error == best_error:
            break
        num_trees, best_error = num_trees + 1, error
    return num_trees


def _boost(
    estimator: GBTRegressor, source: RDD, fine: Bins, fits: list[Bins], units: list
) -> Iterator[tuple[Tree, float]]:
    """Yield the first fit's tree and the trial fit's validation mean squared error for each boosting round."""
    unpack = partial(histograms.unpacked, fits=len(fits))
    cached = [source.map(unpack).persist(StorageLevel.MEMORY_AND_DISK_DESER)]
    num_tasks = source.getNumPartitions()
    bin_maps = [bins.codes_of(fine) for bins in fits]
    flat_bin_maps = [
        np.concatenate(m) + np.repeat(np.cumsum([0, *bins.sizes[:-1]]), fine.sizes)
        for m, bins in zip(bin_maps, fits)
    ]
    histogram_fn = partial(
        histograms.add_up, sizes=fine.sizes, merged=flat_bin_maps, units=units
    )
    ensembles, num_applied = [[] for _ in fits], 0

    def aggregate(levels: list[tuple[dict, list[int]]]) -> list[np.ndarray]:
        levels = [
            (_remap_splits_to_fine_bins(splits, m), nodes)
            for (splits, nodes), m in zip(levels, bin_maps)
        ]
        pending_trees = [ensemble[num_applied:] for ensemble in ensembles]
        partition_fn = partial(
            histogram_fn, trees=pending_trees, levels=levels, is_first=not ensembles[0]
        )
        histograms_rdd = cached[-1].mapPartitions(
            partial(histograms.in_settled_worker, partition_fn)
        )
        if (
            num_tasks
            * sum(
                len(nodes) * sum(bins.sizes) for (_, nodes), bins in zip(levels, fits)
            )
            > MAX_COLLECTED_BINS
        ):
            return histograms_rdd.treeReduce(histograms.add_each)
        return reduce(histograms.add_each, histograms_rdd.collect())

    try:
        *roots, _ = aggregate([({}, [1])] * len(fits))
        for step in count(1):
            trees, rate = _grow_trees(estimator, fits, roots, aggregate), (
                2 * estimator.getStepSize() if step > 1 else 1
            )
            for ensemble, tree, bin_map in zip(ensembles, trees, bin_maps):
                ensemble.append(
                    (
                        _remap_splits_to_fine_bins(tree.splits, bin_map),
                        tree.means() * rate,
                    )
                )
            if step % TREES_PER_CACHE == 0:
                base_rdd, start = (
                    (cached[-1], num_applied)
                    if step % TREES_PER_LINEAGE
                    else (source.map(unpack), 0)
                )
                updated_rdd = base_rdd.map(
                    partial(
                        histograms.after_trees, trees=[e[start:] for e in ensembles]
                    )
                )
                cached.append(updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))
                num_applied = step
            *new_roots, (validation_weight, squared_error) = aggregate(
                [({}, [1])] * len(fits)
            )
            for root, new_root in zip(roots, new_roots):
                root[:, 2] = new_root[:, 2]
            if len(cached) > 1:
                cached.pop(0).unpersist()
            yield trees[0], (
                squared_error / validation_weight if validation_weight else 0.0
            )
    finally:
        for residuals_rdd in cached:
            residuals_rdd.unpersist()


def _remap_splits_to_fine_bins(splits: dict, bin_map: list[np.ndarray]) -> dict:
    """Replace each split's bin with the last fine bin it contains."""
    return {
        node: (
            feature,
            int(bin_map[feature].searchsorted(bin_index, side="right")) - 1,
            is_categorical,
        )
        for node, (feature, bin_index, is_categorical) in splits.items()
    }


def _grow_trees(
    estimator: GBTRegressor,
    fits: list[Bins],
    roots: list[np.ndarray],
    aggregate: Callable,
) -> list[Tree]:
    """Grow one tree per fit, using one pass per level.

    Only the smaller child of each split is aggregated. Its sibling's histogram is the parent's minus its own.
    """
    trees = [
        Tree({1: root[:, : bins.sizes[0]].sum(axis=1)})
        for (root,), bins in zip(roots, fits)
    ]
    levels, min_rows = [
        {1: root} for (root,) in roots
    ], estimator.getMinInstancesPerNode()
    for depth in range(1, estimator.getMaxDepth() + 1):
        smaller_children = [
            _split_level(tree, level, bins, min_rows)
            for tree, level, bins in zip(trees, levels, fits)
        ]
        if depth == estimator.getMaxDepth() or not any(smaller_children):
            break
        child_hists = aggregate(
            [(tree.splits, nodes) for tree, nodes in zip(trees, smaller_children)]
        )
        levels = [
            dict(zip(nodes, hists))
            | {
                node ^ 1: level[node // 2] - histogram
                for node, histogram in zip(nodes, hists)
            }
            for level, nodes, hists in zip(levels, smaller_children, child_hists)
        ]
    return trees


def _split_level(
    tree: Tree, level: dict[int, np.ndarray], bins: Bins, min_rows: int
) -> list[int]:
    """Split every node with a positive gain and return the smaller child of each split."""
    smaller_children = []
    for node, histogram in level.items():
        gain, split, left = bins.best_split(histogram, min_rows)
        if gain > np.finfo(float).eps:
            right = tree.totals[node] - left
            tree.splits[node], tree.gains[node] = split, gain
            tree.totals |= {2 * node: left.copy(), 2 * node + 1: right}
            smaller_children.append(2 * node + int(right[0] < left[0]))
    return smaller_children


def _to_gbt_model(
    estimator: GBTRegressor, trees: list[Tree], bins: Bins, gateway
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model with one vector slot per numeric feature and per category.

    Node impurities (variances) are not stored.
    """
    spark = gateway.jvm.org.apache.spark
    double = gateway.jvm.double
    leaf = spark.ml.tree.LeafNode
    internal = spark.ml.tree.InternalNode
    split = spark.ml.tree.ContinuousSplit
    stats_cls = spark.mllib.tree.impurity.VarianceCalculator
    tree_cls = spark.ml.regression.DecisionTreeRegressionModel
    widths = [
        size - 1 if edges is None else 1 for size, edges in zip(bins.sizes, bins.edges)
    ]
    *offsets, num_features = np.cumsum([0, *widths]).tolist()

    def to_java_array(element_type, values: list):
        java_array = gateway.new_array(element_type, len(values))
        for index, value in enumerate(values):
            java_array[index] = value
        return java_array

    # Every JVM call is a round trip, so transfer the statistics of all nodes in a single buffer.
    nodes = [(n, node) for n, tree in enumerate(trees) for node in tree.totals]
    totals = np.array(
        [trees[n].totals[node] * (1, 1, 2 if n else 1) for n, node in nodes]
    )
    moments = np.column_stack([totals[:, 1:], np.full(len(nodes), math.nan)])
    java_moments = gateway.new_array(double, moments.size)
    copy_of_range = gateway.jvm.java.util.Arrays.copyOfRange
    gateway.jvm.java.nio.ByteBuffer.wrap(
        moments.astype(">f8").tobytes()
    ).asDoubleBuffer().get(java_moments)
    node_indices = {key: index for index, key in enumerate(nodes)}

    def build_node(n: int, node: int = 1):
        tree = trees[n]
        factor = 2 if n else 1
        index = node_indices[n, node]
        num_rows, weight, residual = totals[index].tolist()
        stats = stats_cls(
            copy_of_range(java_moments, 3 * index, 3 * index + 3), int(num_rows)
        )
        if node not in tree.splits:
            return leaf(residual / weight, math.nan, stats)
        feature, code, categorical = tree.splits[node]
        slot, cut = (
            (offsets[feature] + code, 0.5)
            if categorical
            else (offsets[feature], float(bins.edges[feature][code]))
        )
        children = [build_node(n, child) for child in (2 * node, 2 * node + 1)]
        return internal(
            residual / weight,
            math.nan,
            tree.gains[node] * factor**2,
            *children,
            split(slot, cut),
            stats,
        )

    # In MLlib the first tree has weight 1, and the others predict twice the residual.
    java_trees = [
        tree_cls(f"{estimator.uid}_{n}", build_node(n), num_features)
        for n in range(len(trees))
    ]
    weights = to_java_array(
        double, [1.0, *[estimator.getStepSize()] * (len(trees) - 1)]
    )
    gbt = spark.ml.regression.GBTRegressionModel(
        estimator.uid, to_java_array(tree_cls, java_trees), weights, num_features
    )
    model = GBTRegressionModel(gbt)
    return model.setFeaturesCol(estimator.getFeaturesCol()).setPredictionCol(
        estimator.getPredictionCol()
    )
