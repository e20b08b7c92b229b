"""Batch prediction for variants of a row that differ in only a few features.

MLlib would build a vector for every variant and evaluate every tree on it. Here each row is passed to a task once,
and each variant re-evaluates only the trees that split on a feature it changes.
"""

import sys
from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.histograms import route
from shelfcast.sources.filesystem import Location
from shelfcast.sources.scratch import new_scratch_path


def predict_variants(
    spark: SparkSession,
    model: GBTRegressionModel,
    slot_counts: Sequence[int | None],
    variants: Sequence[Sequence[str]],
) -> Column:
    """Return an array column with one prediction per variant. The first variant must be the unmodified row.

    Each variant has a SQL expression for every feature. ``slot_counts`` holds the number of one-hot slots for
    each categorical feature and ``None`` for each numeric feature.
    """
    trees, edges = _read_trees(spark, model, slot_counts)
    unique_exprs = list(dict.fromkeys(sql for variant in variants for sql in variant))
    column_indices = [
        [unique_exprs.index(sql) for sql in variant] for variant in variants
    ]

    @F.arrow_udf("array<double>")
    def predict(*columns: pa.Array) -> pa.Array:
        preds = _predict(
            [column.to_numpy(zero_copy_only=False) for column in columns],
            column_indices,
            trees,
            edges,
        )
        return pa.ListArray.from_arrays(
            np.arange(0, preds.size + 1, len(column_indices), np.int32), preds.T.ravel()
        )

    return predict(*map(F.expr, unique_exprs))


def _predict(
    columns: list[np.ndarray],
    variants: list[list[int]],
    trees: list[tuple],
    edges: list,
) -> np.ndarray:
    """Sum the trees' leaf values for each variant and row. Each variant lists the column index of every feature."""

    @cache
    def bin_column(feature: int, col_index: int) -> np.ndarray:
        codes = (
            columns[col_index]
            if edges[feature] is None
            else np.searchsorted(edges[feature], columns[col_index])
        )
        return codes.astype(np.min_scalar_type(int(codes.max(initial=0))))

    binned = [
        [bin_column(*args) for args in enumerate(variant)] for variant in variants
    ]
    num_rows = len(columns[0])
    changed_features = [
        {i for i, bins in enumerate(codes) if (bins != binned[0][i]).any()}
        for codes in binned
    ]
    preds = np.zeros((len(variants), num_rows))
    for splits, leaf_values in trees:
        used_features = {feature for feature, *_ in splits.values()}
        base_pred = leaf_values.take(route(binned[0].__getitem__, splits, num_rows))
        for pred, codes, changed in zip(preds, binned, changed_features):
            pred += (
                leaf_values.take(route(codes.__getitem__, splits, num_rows))
                if changed & used_features
                else base_pred
            )
    return preds


def _read_trees(
    spark: SparkSession, model: GBTRegressionModel, slot_counts: Sequence[int | None]
) -> tuple[list, list]:
    """Return the trees in the ``histograms`` format, and the bin edges of each numeric feature.

    The trees are read from a saved copy of the model, because inspecting it directly takes several JVM calls per node.
    """
    model_dir = Location(spark, new_scratch_path(spark, "trees"))
    model.save(model_dir.path)
    try:
        nodes_df = spark.read.parquet(f"{model_dir.path}/data").select(
            "treeID", "nodeData.*", "nodeData.split.*"
        )
        nodes = {(row.treeID, row.id): row for row in nodes_df.collect()}
    finally:
        model_dir.remove()

    slot_map = [
        (i, code)
        for i, count in enumerate(slot_counts)
        for code in ([None] if count is None else range(count))
    ]
    thresholds = defaultdict(set)
    for node in nodes.values():
        if node.leftChild >= 0:
            thresholds[slot_map[node.featureIndex][0]].update(
                node.leftCategoriesOrThreshold
            )
    edges = [
        sorted(thresholds[i]) if count is None else None
        for i, count in enumerate(slot_counts)
    ]

    def convert_tree(tree_id: int, weight: float) -> tuple[dict, np.ndarray]:
        splits = {}
        leaves = {}
        stack = [(1, nodes[tree_id, 0])]
        while stack:
            pos, node = stack.pop()
            if node.leftChild < 0:
                leaves[pos] = node.prediction * weight
                continue
            (feature, label), (threshold,) = (
                slot_map[node.featureIndex],
                node.leftCategoriesOrThreshold,
            )
            splits[pos] = (
                (feature, edges[feature].index(threshold), False)
                if label is None
                else (feature, label, True)
            )
            stack += [
                (2 * pos, nodes[tree_id, node.leftChild]),
                (2 * pos + 1, nodes[tree_id, node.rightChild]),
            ]
        depth = max(leaves).bit_length()
        leaf_values = np.zeros(1 << depth)
        for pos, value in leaves.items():
            leaf_values[pos << (depth - pos.bit_length())] = value
        return splits, leaf_values

    return [convert_tree(*args) for args in enumerate(model.treeWeights)], edges


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
