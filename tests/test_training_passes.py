"""Test the number of passes over the training data and the histograms aggregated in each pass."""

import gc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from shelfcast.models import boosting, histograms
from shelfcast.models.demand import BoostingConfig


def fit(spark, trees: int, trial: bool):
    columns = (
        "double(id % 50) AS x",
        "double(id % 50) AS _label",
        "1D AS _weight",
        "id % 7 = 0 AS _stopping",
    )
    train_df = spark.range(15_000, numPartitions=2).selectExpr(
        *columns, "xxhash64(id) AS _row"
    )
    return boosting.fit_trees(
        BoostingConfig(trees=trees, depth=2).learner(),
        train_df,
        lambda df: df,
        {"x": None},
        trial,
    )


@pytest.mark.slow
def test_early_stopping_trial_adds_no_extra_passes(spark, monkeypatch):
    collect_calls, original_collect = [], RDD.collect
    monkeypatch.setattr(
        RDD, "collect", lambda rdd: collect_calls.append(rdd) or original_collect(rdd)
    )
    assert fit(spark, trees=3, trial=False).getNumTrees == 3
    calls_without_trial = len(collect_calls)
    assert fit(spark, trees=3, trial=True).getNumTrees == 3
    assert len(collect_calls) == 2 * calls_without_trial


def test_correlated_features_are_bundled_without_changing_histograms():
    rng = np.random.default_rng(1)
    bin_counts = [100, 300, 7, 30, 90]
    day = rng.integers(300, size=20_000)
    bin_ids = [
        rng.integers(100, size=len(day)),
        day,
        day % 7,
        day // 10,
        rng.integers(90, size=len(day)),
    ]
    weights, labels = rng.integers(1, 9, (2, len(day))).astype(float)
    batch = pa.record_batch(
        [*bin_ids, weights, labels, day >= 280], names=list("abcdewlh")
    )
    (packed,) = histograms.bin_batches([batch], [None] * 5, bin_counts)
    block = histograms.unpacked(packed["block"][0].as_py(), fits=2)
    assert [feature_indices for feature_indices, *_ in block[0]] == [
        [0],
        [1, 2, 3],
        [4],
    ]

    previous_tree = {1: (2, 3, True)}, np.array([0, 0, 1.0, 5.0])
    level = {1: (0, 49, False), 2: (3, 9, False), 3: (2, 6, True)}, [5, 7]
    bin_maps = [np.arange(sum(bin_counts))] * 2
    ((*sums, _),) = histograms.add_up(
        [block],
        bin_counts,
        bin_maps,
        [[previous_tree]] * 2,
        [level] * 2,
        [1, 1, 1],
        False,
    )
    stats = (
        np.ones(len(day)),
        weights,
        weights * (labels - np.where(day % 7 == 3, 5, 1)),
    )
    for fit_sums, train_mask in zip(sums, (True, day < 280)):
        for node_sums, node_mask in zip(
            fit_sums,
            ((bin_ids[0] <= 49) & (day >= 100), (bin_ids[0] > 49) & (day % 7 == 6)),
        ):
            for actual, stat in zip(node_sums, stats):
                expected = [
                    np.bincount(ids, stat * (node_mask & train_mask), n)
                    for ids, n in zip(bin_ids, bin_counts)
                ]
                assert np.array_equal(actual, np.concatenate(expected))


@pytest.mark.slow
def test_trial_and_full_fits_share_one_shuffle_for_bin_edges(spark, monkeypatch):
    df_class = type(spark.range(0))
    partition_keys = []
    repartition = df_class.repartition
    monkeypatch.setattr(
        df_class,
        "repartition",
        lambda df, n, *cols: partition_keys.extend(cols) or repartition(df, n, *cols),
    )
    assert fit(spark, trees=2, trial=True).getNumTrees == 2
    assert partition_keys == ["_order"]


@pytest.mark.parametrize("depth", [0, 1, 2])
def test_independent_features_are_paired_without_changing_histograms(depth):
    rng = np.random.default_rng(2)
    bin_counts = [128, 127, 90, 128, 100]
    bin_ids = [rng.integers(n, size=20_000) for n in bin_counts]
    weights, labels = rng.integers(1, 9, (2, 20_000)) / 2
    holdout_mask = rng.random(20_000) < 0.1
    batch = pa.record_batch(
        [*bin_ids, weights, labels, holdout_mask], names=list("abcdewlh")
    )
    packed = [
        next(histograms.bin_batches([chunk], [None] * 5, bin_counts))
        for chunk in (batch[:12_000], batch[12_000:])
    ]
    blocks = [
        histograms.unpacked(packed_batch["block"][0].as_py(), fits=2)
        for packed_batch in packed
    ]
    assert [feature_indices for feature_indices, *_ in blocks[0][0]] == [
        [0, 1],
        [2, 3],
        [4],
    ]

    trees = [
        [({1: (1, 60, False)}, np.array([0, 0, 1.0, 5.0]))],
        [({1: (2, 7, True)}, np.array([0, 0, 2.0, 3.0]))],
    ]
    residuals = labels - np.where(bin_ids[1] > 60, 5, 1), labels - np.where(
        bin_ids[2] == 7, 3, 2
    )
    level, node_masks = [
        (({}, [1]), [True]),
        (({1: (3, 126, False)}, [3]), [bin_ids[3] == 127]),
        (
            ({1: (0, 99, False), 2: (4, 99, False), 3: (0, 127, True)}, [5, 7]),
            [False, bin_ids[0] == 127],
        ),
    ][depth]
    bin_maps = [np.arange(sum(bin_counts))] * 2
    ((*sums, holdout_sums),) = histograms.add_up(
        blocks, bin_counts, bin_maps, trees, [level] * 2, [1 / 2, 1 / 4, 1 / 8], False
    )
    for fit_sums, fit_residuals, train_mask in zip(
        sums, residuals, (np.ones(20_000), 1.0 * ~holdout_mask), strict=True
    ):
        stats = (
            train_mask * bool(depth),
            train_mask * bool(depth) * weights,
            train_mask * weights * fit_residuals,
        )
        for node_sums, node_mask in zip(fit_sums, node_masks, strict=True):
            expected = [
                [
                    np.bincount(ids, stat * node_mask, n)
                    for ids, n in zip(bin_ids, bin_counts)
                ]
                for stat in stats
            ]
            assert np.array_equal(node_sums, list(map(np.concatenate, expected)))
    assert holdout_sums.tolist() == (
        [0, 0]
        if depth
        else [weights @ holdout_mask, (weights * residuals[1] ** 2) @ holdout_mask]
    )


@pytest.mark.slow
def test_training_pass_limits_gc_tracked_objects_on_workers(spark, monkeypatch):
    original_add_up = histograms.add_up
    initial_freeze_count = gc.get_freeze_count()
    task_count = spark.sparkContext.accumulator(0)
    tasks_over_limit = spark.sparkContext.accumulator(0)

    def add_up_with_gc_check(blocks, **kwargs):
        task_count.add(1)
        tasks_over_limit.add(int(len(gc.get_objects()) > 25_000))
        return original_add_up(blocks, **kwargs)

    monkeypatch.setattr(histograms, "add_up", add_up_with_gc_check)
    assert fit(spark, trees=2, trial=False).getNumTrees == 2
    assert task_count.value > 0 and tasks_over_limit.value == 0
    assert gc.get_freeze_count() == initial_freeze_count
