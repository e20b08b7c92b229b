"""Tests for model training jobs: published outputs, data leakage and resume behaviour."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.models.demand import BoostingConfig, DemandModel
from shelfcast.operators.features import build_feature_table
from shelfcast.plans import forecasting
from shelfcast.settings import GRAIN, PERIODS, SERIES_KEYS
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import DAILY_SALES, INVENTORY, PRODUCTS
from shelfcast.sources.scratch import materialize
from tests.comparison import connect
from tests.made_up import column, day, series, write_tables

pytestmark = pytest.mark.slow

FAST_BOOSTING = BoostingConfig(trees=1)


@pytest.fixture
def training_sets(monkeypatch):
    """Capture the training DataFrame passed to each `DemandModel.fit` call during the test."""
    captured_dfs, original_fit = [], DemandModel.fit

    def spy_fit(rows, *args, **kwargs):
        captured_dfs.append(materialize(rows))
        return original_fit(rows, *args, **kwargs)

    monkeypatch.setattr(DemandModel, "fit", spy_fit)
    return captured_dfs


def latest(rows, name="date"):
    return rows.agg(F.max(name)).first()[0]


def test_multi_day_forecasts_cover_horizon_within_error_tolerance(spark, tidy):
    def compute_wape(df, actual_col, prediction_col):
        return df.selectExpr(
            f"sum(abs({prediction_col} - {actual_col})) / sum({actual_col})"
        ).first()[0]

    direct_df = forecasting.protection_period_forecast(
        spark, tidy, boosting=FAST_BOOSTING
    )
    assert direct_df.count() == 12 * 90
    assert (
        compute_wape(
            direct_df, "protection_period_demand", "predicted_protection_demand"
        )
        < 0.15
    )
    recursive_df = forecasting.recursive_demand_forecast(
        spark, tidy, days=3, boosting=FAST_BOOSTING
    )
    assert column(recursive_df, "horizon_day") == [1] * 12 + [2] * 12 + [3] * 12
    assert compute_wape(recursive_df, "demand_units", "prediction") < 0.15


def test_experiments_publish_best_variant(spark, tidy, output):
    scores = {
        row.model: row
        for row in forecasting.model_experiments(
            spark, tidy, output, boosting=FAST_BOOSTING
        ).collect()
    }
    beats_baseline = {row.features: row.improvement_pct > 0 for row in scores.values()}
    assert beats_baseline == {None: False, 41: True, 43: True, 48: True}
    best = min(
        scores["V2 Identity"],
        scores["V3 Identity + Interactions"],
        key=lambda row: row.wape_pct,
    )
    assert [row for row in scores.values() if row.is_best] == [best]
    published_df = OutputFolder(spark, output).read("best_experiment_predictions")
    assert published_df.selectExpr("avg(abs(prediction - demand_units))").first()[
        0
    ] == pytest.approx(best.mae)


def test_calibration_uses_only_validation_errors_and_reports_new_series_as_uncalibrated(
    spark, tidy_rows, tmp_path, output, training_sets
):
    # Set test-period demand to an extreme value so that any leakage shows up in the errors.
    outlier = {"demand_units": 10**6}
    inventory_rows = [
        row | outlier if row["date"] >= PERIODS.test_start else row
        for row in tidy_rows[INVENTORY]
    ]
    inventory_rows += series("new", first=day(260), demand_units=[5] * 100)
    source = write_tables(tmp_path / "source", tidy_rows | {INVENTORY: inventory_rows})
    forecasts_df = forecasting.calibrated_policy_forecasts(
        spark, source, output, boosting=FAST_BOOSTING
    )
    assert sorted(map(latest, training_sets)) == [date(2025, 7, 4), date(2025, 10, 2)]
    assert (
        forecasts_df.count() == 12 * 90
        and latest(forecasts_df, "forecast_error_rmse") < 20
    )
    assert (
        forecasts_df.select(*SERIES_KEYS, "forecast_error_std", "forecast_error_rmse")
        .distinct()
        .count()
        == 12
    )
    assert column(
        OutputFolder(spark, output).read("uncalibrated_series"), "store_id", "store_id"
    ) == ["new"]


def test_rolling_origin_evaluation_trains_only_on_past_data(spark, tidy):
    origins = sorted(
        forecasting.rolling_origin_evaluation(
            spark, tidy, boosting=FAST_BOOSTING
        ).collect()
    )
    assert [row[:3] for row in origins] == [
        (day(n), 12 * (n - 28), 12 * 90) for n in (95, 185, 275)
    ]
    assert all(row.wape_pct < row.baseline_wape_pct for row in origins)


def test_quantile_forecasts_are_calibrated_without_test_period_leakage(
    spark, tidy, output, training_sets
):
    quantiles_df = forecasting.protection_demand_quantiles(
        spark, tidy, output, boosting=FAST_BOOSTING
    )
    assert [latest(train_df, "target_end_date") for train_df in training_sets] == [
        date(2025, 10, 2)
    ]
    assert (
        quantiles_df.count()
        == quantiles_df.where("0 <= p50 AND p50 <= p80 AND p80 <= p95").count()
        == 12 * 90
    )
    for score in (
        OutputFolder(spark, output).read("protection_quantile_scores").collect()
    ):
        coverage_pct = quantiles_df.selectExpr(
            f"100 * avg(int(protection_period_demand <= {score.quantile}))"
        ).first()[0]
        assert score.coverage_pct == pytest.approx(
            coverage_pct
        ) and coverage_pct == pytest.approx(100 * score.level, abs=15)
        assert score.mean_loss < score.normal_mean_loss


def test_new_listing_forecast_uses_peer_series_without_target_leakage(
    spark, tidy_rows, tmp_path
):
    def is_unlisted(row):
        return row["store_id"] == "S3" and row["date"] < day(300)

    # One product has no base daily demand. Test-period demand is set to an extreme value to expose any leakage.
    outlier = {"demand_units": 10**6}
    inventory_rows = [
        row | outlier if row["date"] >= PERIODS.test_start else row
        for row in tidy_rows[INVENTORY]
    ]
    inventory_rows = [row for row in inventory_rows if not is_unlisted(row)] + series(
        "?", "?", day(364), demand_units=[1]
    )
    product_rows = [
        tidy_rows[PRODUCTS][0] | {"base_daily_demand": None},
        *tidy_rows[PRODUCTS][1:],
    ]
    source = write_tables(
        tmp_path, tidy_rows | {INVENTORY: inventory_rows * 2, PRODUCTS: product_rows}
    )
    forecasts = {
        row[:3]: row
        for row in forecasting.new_listing_forecast(
            spark, source, boosting=FAST_BOOSTING
        ).collect()
    }

    assert len(forecasts) == 5 * 28 and all(
        row.prediction >= 0 for row in forecasts.values()
    )
    assert forecasts[day(391), "?", "?"][3:7] == (day(364), 28, None, None)
    true_demand = {
        tuple(row[name] for name in GRAIN): row["demand_units"]
        for row in tidy_rows[INVENTORY]
    }
    for product_id in ("P1", "P2"):
        pairs = [
            (row.prediction, true_demand[key])
            for key, row in forecasts.items()
            if key[2] == product_id
        ]
        assert sum(abs(predicted - actual) for predicted, actual in pairs) < 0.2 * sum(
            actual for _, actual in pairs
        )
