"""Compare batch scoring of feature variants with scoring each variant separately in MLlib."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shelfcast.models.demand import BoostingConfig, DemandModel
from shelfcast.plans.features import load_or_build_features
from shelfcast.settings import GRAIN
from shelfcast.sources.tables import RetailTables

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def rows(spark, tidy):
    supplier_id = F.pmod(F.xxhash64(*GRAIN), F.lit(4)).cast("string")
    features_df = load_or_build_features(RetailTables(spark, tidy)).withColumn(
        "supplier_id", supplier_id
    )
    return features_df.withColumn(
        "demand_units", F.expr("demand_units * if(supplier_id = '2', 3, 1)")
    )


@pytest.fixture(scope="module")
def model(rows):
    return DemandModel.fit(rows, boosting=BoostingConfig(trees=4, stopping_days=0))


@pytest.mark.parametrize("has_trees", [True, False])
def test_score_variants_matches_scoring_each_variant_separately(rows, model, has_trees):
    assert "supplier_id" in model.inputs_in_use()
    model = model if has_trees else replace(model, trees=None)
    overrides = F.expr(
        "struct(double(day_of_month % 5) AS code, double(NULL) AS absent, 0D AS zero)"
    )
    prepared_df = model.prepare(rows).withColumn("other", overrides)
    variants = [
        {"supplier_id_encoded": "other.code"},
        {"demand_rolling_mean_28": "other.absent", "demand_lag_7": "demand_lag_1"},
        {"demand_rolling_mean_28": "other.code", "demand_expanding_mean": "other.zero"},
    ]
    actual = (
        model.score_variants(prepared_df, variants)
        .select(*GRAIN, "predictions")
        .collect()
    )
    for index, variant in enumerate([{}, *variants]):
        variant_df = prepared_df.select(
            [F.col(variant.get(name, name)).alias(name) for name in prepared_df.columns]
        )
        expected = {
            row[:3]: row.prediction
            for row in model.score(variant_df).select(*GRAIN, "prediction").collect()
        }
        assert {row[:3]: row.predictions[index] for row in actual} == pytest.approx(
            expected, rel=1e-12
        )
