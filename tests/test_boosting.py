"""Tests comparing boosted trees trained on label-encoded features with MLlib's fit on one-hot vectors."""

import numpy as np
import pytest
from py4j.protocol import MEMORY_COMMAND_NAME
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shelfcast.models import boosting
from shelfcast.models.demand import BoostingConfig, DemandModel
from shelfcast.models.training import repartition_by_row_hash
from shelfcast.plans.features import load_or_build_features
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RetailTables

pytestmark = pytest.mark.slow

LABELS = 6


def test_trees_match_mllib_trained_on_one_hot_vectors(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "TREES_PER_LINEAGE", 4)
    input_df = spark.range(45_000, numPartitions=3).selectExpr(
        "randn(1) AS x",
        f"double(id % {LABELS + 1}) AS code",
        "double(id % 11) AS y",
        "xxhash64(id) AS _row",
    )
    label = "sin(x) + if(code = 2, y / 4, 0) + randn(2) AS _label"
    train_df = materialize(
        input_df.selectExpr(
            "*", label, "rand(3) + 0.5 AS _weight", "rand(4) < 0.12 AS _stopping"
        )
    )
    config = BoostingConfig(trees=12, depth=3, learning_rate=0.4, min_gain=0.003)
    cardinalities = {"x": None, "code": LABELS, "y": None}
    model = boosting.fit_trees(
        config.learner(), train_df, lambda df: df, cardinalities, trial=True
    )

    one_hot = {
        f"is_{code}": (F.col("code") == code).cast("double") for code in range(LABELS)
    }
    assembler = VectorAssembler(inputCols=["x", *one_hot, "y"], outputCol="_features")
    assembled_df = repartition_by_row_hash(
        assembler.transform(train_df.withColumns(one_hot)), 45_000, F.col("_row")
    )
    num_trees = (
        config.learner()
        .setValidationIndicatorCol("_stopping")
        .fit(assembled_df)
        .getNumTrees
    )
    mllib_model = (
        config.learner()
        .setMaxIter(num_trees)
        .setPredictionCol("wanted")
        .fit(assembled_df)
    )
    assert 4 < model.getNumTrees == num_trees < 12
    assert model.featureImportances.toArray() == pytest.approx(
        mllib_model.featureImportances.toArray()
    )
    assert (
        mllib_model.transform(model.transform(assembled_df))
        .where("abs(_factor - wanted) > 1e-9")
        .isEmpty()
    )


def test_training_does_not_assemble_one_hot_vectors(spark, tidy, monkeypatch):
    monkeypatch.setattr(
        VectorAssembler, "transform", lambda *_: pytest.fail("the labels were expanded")
    )
    monkeypatch.setattr(boosting, "MAX_COLLECTED_BINS", 0)
    supplier_id = F.pmod(F.xxhash64("date", "store_id", "product_id"), F.lit(300)).cast(
        "string"
    )
    features_df = load_or_build_features(RetailTables(spark, tidy)).withColumn(
        "supplier_id", supplier_id
    )
    features_df = features_df.withColumn(
        "demand_units", F.expr("demand_units * if(supplier_id = '99', 9, 1)")
    )
    model = DemandModel.fit(
        features_df, boosting=BoostingConfig(trees=1, min_leaf_rows=1)
    )
    assert model.trees.numFeatures > 335 and "supplier_id" in model.inputs_in_use()


def test_mllib_conversion_makes_few_py4j_calls_per_node(spark, monkeypatch):
    node_stats = {node: np.array([node, 2.0, node]) for node in range(1, 64)}
    internal_nodes = range(1, 32)
    tree = boosting.Tree(
        node_stats,
        dict.fromkeys(internal_nodes, (0, 0, False)),
        dict.fromkeys(internal_nodes, 1.0),
    )
    gateway = spark.sparkContext._gateway
    estimator = BoostingConfig().learner()
    calls = []
    original_send = gateway._gateway_client.send_command
    monkeypatch.setattr(
        gateway._gateway_client,
        "send_command",
        lambda cmd: calls.append(cmd) or original_send(cmd),
    )
    call_counts = []
    for input_tree in (boosting.Tree({1: node_stats[1]}), tree):
        calls.clear()
        model = boosting._to_gbt_model(
            estimator, [input_tree] * 4, boosting.Bins([2], [np.array([0.5])]), gateway
        )
        call_counts.append(
            sum(not call.startswith(MEMORY_COMMAND_NAME) for call in calls)
        )
    assert (call_counts[1] - call_counts[0]) / (4 * (len(node_stats) - 1)) < 4
    assert [mllib_tree.predict(Vectors.dense(1)) for mllib_tree in model.trees] == [
        31.5,
        63,
        63,
        63,
    ]
