"""Tests for the models, using synthetic data with known weekend and promotion effects."""

import math
import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark import SparkContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import series_window
from shelfcast.models import inputs
from shelfcast.models.demand import BoostingConfig, DemandModel
from shelfcast.models.training import repartition_by_row_hash
from shelfcast.operators.encoding import label_support
from shelfcast.operators.features import LAGS, WINDOWS, build_feature_table
from shelfcast.operators.splits import two_way
from shelfcast.plans import forecasting
from shelfcast.settings import DEMAND_PROFILES, GRAIN, PERIODS
from shelfcast.sources.schemas import DAILY_SALES, INVENTORY, PRODUCTS
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RetailTables
from tests.comparison import assert_same_rows
from tests.made_up import day, product, series, write_tables
from tests.settings import spark_settings

pytestmark = pytest.mark.slow

FAST_BOOSTING = BoostingConfig(trees=2)
LAST_TRAINING_DAY = day(274)


def split(features, split_name):
    return features.where(two_way(PERIODS.test_start)[split_name])


def reference_history_features():
    """Return reference window expressions for the history features. These also support fractional demand."""
    window_spec = series_window()
    feature_exprs = {
        f"demand_lag_{lag}": F.lag("demand_units", lag).over(window_spec)
        for lag in LAGS
    }
    for size in WINDOWS:
        feature_exprs[f"demand_rolling_mean_{size}"] = F.avg("demand_units").over(
            window_spec.rowsBetween(-size, -1)
        )
        feature_exprs[f"demand_rolling_std_{size}"] = F.std("demand_units").over(
            window_spec.rowsBetween(-size, -1)
        )
    return feature_exprs | {
        "demand_expanding_mean": F.avg("demand_units").over(
            window_spec.rowsBetween(-999, -1)
        )
    }


def total_error(df, prediction_col):
    return df.agg(F.sum(F.abs(F.col(prediction_col) - F.col("demand_units")))).first()[
        0
    ]


@pytest.fixture(scope="module")
def features(spark, tidy):
    return materialize(build_feature_table(*RetailTables(spark, tidy).panel_inputs()))


@pytest.fixture(scope="module")
def model(features):
    return DemandModel.fit(split(features, "train"), boosting=FAST_BOOSTING)


def test_model_specs_have_expected_feature_counts():
    assert [
        len(set(spec.inputs)) for spec in (inputs.BASE_MODEL, *inputs.EXPERIMENTS)
    ] == [41, 43, 48]


def test_model_halves_error_of_rolling_mean_baseline(model, features):
    scored_df = model.predict(split(features, "test"))
    assert (
        total_error(scored_df, "prediction")
        < total_error(scored_df, "demand_rolling_mean_28") / 2
    )


def test_predictions_are_independent_of_same_day_inventory_and_training_partitioning(
    model, features
):
    retrained_model = DemandModel.fit(
        split(features, "train").repartition(7), boosting=FAST_BOOSTING
    )
    test_df = split(features, "test")
    no_inventory_df = test_df.drop(*INVENTORY.values)
    columns = [*GRAIN, "prediction"]
    assert_same_rows(
        retrained_model.predict(no_inventory_df).select(columns),
        model.predict(test_df).select(columns),
        tolerance=0,
    )


def test_predict_handles_null_features_and_unseen_labels(model, features):
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in features.dtypes
        if name not in GRAIN
    }
    df = (
        features.limit(3).withColumns(null_columns).withColumn("city", F.lit("Nowhere"))
    )
    predictions = [row.prediction for row in model.predict(df).collect()]
    assert len(predictions) == 3 and all(
        math.isfinite(value) and value >= 0 for value in predictions
    )


def test_empty_training_set_falls_back_to_rolling_mean(features):
    scored_df = DemandModel.fit(features.limit(0)).predict(split(features, "test"))
    assert scored_df.where(
        F.abs(F.col("prediction") - F.col("demand_rolling_mean_28")) > 1
    ).isEmpty()


def test_high_cardinality_supplier_id_is_one_hot_encoded(features):
    supplier = F.concat(F.lit("V"), F.pmod(F.xxhash64(*GRAIN), F.lit(100)))
    demand = F.col("demand_units") * F.when(supplier == "V99", 5).otherwise(1)
    df = features.withColumns({"supplier_id": supplier, "demand_units": demand})
    fitted_model = DemandModel.fit(
        split(df, "train"), boosting=BoostingConfig(trees=1, min_leaf_rows=10)
    )
    num_labels = sum(map(len, fitted_model.encoder.vocabularies.values()))
    assert (
        len(fitted_model.encoder.vocabularies["supplier_id"]) == 100
        and fitted_model.trees.numFeatures == 35 + num_labels
    )
    high_demand_df = fitted_model.predict(
        split(df, "test").where(F.col("supplier_id") == "V99")
    )
    assert (
        total_error(high_demand_df, "prediction")
        < total_error(high_demand_df, "demand_rolling_mean_28") / 2
    )


def test_pruning_labels_below_min_leaf_size_preserves_predictions(
    features, monkeypatch
):
    train_df = split(features, "train")
    row_num = F.row_number().over(Window.orderBy(F.xxhash64(*GRAIN)))
    supplier = (
        F.when(row_num <= 40, "just enough")
        .when(row_num <= 79, "one short")
        .otherwise((row_num % 200).cast("string"))
    )
    demand = F.col("demand_units") * F.when(row_num <= 79, 9).otherwise(1)
    df = materialize(
        train_df.withColumns({"supplier_id": supplier, "demand_units": demand})
    )
    pruned_model = DemandModel.fit(df, boosting=FAST_BOOSTING)
    monkeypatch.setattr(
        inputs,
        "label_support",
        lambda totals, columns, _: label_support(totals, columns, 0),
    )
    full_model = DemandModel.fit(df, boosting=FAST_BOOSTING)

    assert (
        pruned_model.encoder.vocabularies["supplier_id"] == ["just enough"]
        and pruned_model.encoder.vocabularies["city"] == []
    )
    assert (
        len(full_model.encoder.vocabularies["supplier_id"]) == 202
        and "supplier_id" in pruned_model.inputs_in_use()
    )
    assert_same_rows(pruned_model.predict(df), full_model.predict(df), tolerance=0)


def test_fit_prunes_rare_labels_at_high_cardinality(features):
    train_df = split(features, "train").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(21)))
    )
    supplier = F.when(F.col("copy") == 0, "frequent").otherwise(
        F.concat_ws(" ", *GRAIN, "copy")
    )
    train_df = train_df.withColumn("supplier_id", supplier)
    assert train_df.select("supplier_id").distinct().count() > 60_000
    assert DemandModel.fit(
        train_df, boosting=BoostingConfig(trees=1)
    ).encoder.vocabularies["supplier_id"] == ["frequent"]


def test_final_fit_includes_early_stopping_validation_rows(model, features):
    train_df = split(features, "train")
    no_early_stopping = BoostingConfig(trees=model.trees.getNumTrees, stopping_days=0)
    assert_same_rows(
        model.predict(train_df),
        DemandModel.fit(train_df, boosting=no_early_stopping).predict(train_df),
        0,
    )
    fitted_row_count = (
        model.trees.trees[0]._java_obj.rootNode().impurityStats().rawCount()
    )
    assert model.training_rows == train_df.count() == fitted_row_count

    is_last_week = F.col("date") > LAST_TRAINING_DAY - timedelta(days=7)
    spiked_df = train_df.withColumn(
        "demand_units", F.col("demand_units") * F.when(is_last_week, 3).otherwise(1)
    )
    retrained_model = DemandModel.fit(spiked_df, boosting=FAST_BOOSTING)
    last_week_df = spiked_df.where(is_last_week)
    assert (
        total_error(retrained_model.predict(last_week_df), "prediction")
        < total_error(model.predict(last_week_df), "prediction") / 2
    )


def test_out_of_fold_target_encoding_excludes_own_target(features):
    spec = inputs.EXPERIMENTS[0]
    df = features.where(F.col("date").isin(day(1), day(8)))
    target = F.when(F.col("date") == day(1), 43.0).otherwise(0.0)
    encoder = inputs.LabelEncoder.fit(
        inputs.compute_training_totals(df, spec, target), spec
    )

    def collect_encodings(df, out_of_fold):
        return set(
            encoder.encode(df, out_of_fold)
            .select("date", "product_id_encoded")
            .collect()
        )

    assert collect_encodings(df, out_of_fold=True) == {
        (day(1), 0),
        (day(8), 3 * 43 / (3 + inputs.PRIOR_ROWS)),
    }
    assert {mean for _, mean in collect_encodings(df, out_of_fold=False)} == {
        3 * 43 / (6 + inputs.PRIOR_ROWS)
    }


def test_boosting_stops_early_when_validation_gain_is_below_threshold(features):
    def count_fitted_trees(**kwargs):
        return DemandModel.fit(
            split(features, "train"), boosting=BoostingConfig(depth=1, **kwargs)
        ).trees.getNumTrees

    assert BoostingConfig().trees == 250
    assert (
        count_fitted_trees(min_gain=0.5),
        count_fitted_trees(trees=3),
        count_fitted_trees(trees=3, min_gain=0.5, stopping_days=0),
    ) == (1, 3, 3)


def test_training_partitioning_is_independent_of_cluster_size(spark, monkeypatch):
    def get_partition_assignments(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        with spark_settings(spark, {"spark.sql.shuffle.partitions": num_cores}):
            df = repartition_by_row_hash(
                spark.range(500, numPartitions=num_cores), 100_000, F.xxhash64("id")
            )
            return df.select("id", F.spark_partition_id()).collect()

    assert get_partition_assignments(2) == get_partition_assignments(9) and {
        partition for _, partition in get_partition_assignments(2)
    } == set(range(5))


def test_censored_demand_is_estimated_without_recorded_demand(
    spark, tidy_rows, tmp_path
):
    masked_rows = [
        row | {"demand_units": None, "lost_sales": None} for row in tidy_rows[INVENTORY]
    ]
    source = write_tables(tmp_path, tidy_rows | {INVENTORY: masked_rows})
    estimates = forecasting.censored_demand_estimate(
        spark, source, FAST_BOOSTING
    ).collect()
    true_demand = {
        tuple(row[key] for key in GRAIN): row["demand_units"]
        for row in tidy_rows[INVENTORY]
        if row["lost_sales"]
    }
    assert {row[:3] for row in estimates} == true_demand.keys()
    assert all(
        row.estimated_lost_units == row.estimated_demand - row.units_sold >= 1
        for row in estimates
    )
    error = sum(abs(row.estimated_demand - true_demand[row[:3]]) for row in estimates)
    assert error < 0.6 * sum(true_demand[row[:3]] - row.units_sold for row in estimates)


def test_classifier_predicts_profiles_and_flags_wrong_or_missing_labels(
    spark, tmp_path
):
    rng = random.Random(2)
    demand_patterns = {
        "stable": lambda n: 1,
        "seasonal": lambda n: 1 + 0.5 * math.sin(2 * math.pi * n / 365),
        "trending": lambda n: 0.5 + n / 400,
        "intermittent": lambda n: rng.random() < 0.3,
        "promotion_sensitive": lambda n: 2.5 if n % 20 < 3 else 1,
    }
    true_profiles = {f"P{n}": DEMAND_PROFILES[n % 5] for n in range(50)}
    inventory_rows = series("S1", "short", demand_units=[5] * 179)
    sales_rows = []
    for product_id, profile in true_profiles.items():
        base_demand = rng.randint(10, 40)
        demand = [
            round(base_demand * demand_patterns[profile](n) * rng.uniform(0.9, 1.1))
            for n in range(500)
        ]
        inventory_rows += series("S1", product_id, demand_units=demand)
        sales_rows += series(
            "S1",
            product_id,
            promotion_id=["PR" if n % 20 < 3 else None for n in range(500)],
        )
    labels = true_profiles | {
        "P0": "trending",
        "P1": None,
        "P2": "Trending",
        "short": "stable",
    }
    product_rows = [
        product(product_id, demand_profile=label)
        for product_id, label in labels.items()
    ]
    source = write_tables(
        tmp_path,
        {PRODUCTS: product_rows, INVENTORY: inventory_rows, DAILY_SALES: sales_rows},
    )
    predictions = forecasting.demand_profile_classifier(spark, source).collect()
    assert {
        row.product_id: row.predicted_profile for row in predictions
    } == true_profiles
    assert {row.product_id for row in predictions if row.needs_review} == {
        "P0",
        "P1",
        "P2",
    }
