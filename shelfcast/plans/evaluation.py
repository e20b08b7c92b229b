"""Naive baseline forecasts and accuracy evaluation for the baselines and demand plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import baselines, evaluation, splits, targets
from shelfcast.operators.baselines import FOUR_WEEK_MEAN, NAIVE_RULES, SEASONAL_NAIVE
from shelfcast.operators.checks import check_unique, enforce
from shelfcast.operators.keys import join_daily, join_master
from shelfcast.settings import GRAIN, HOLDOUT_DAYS, PERIODS, Periods
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import INVENTORY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RetailTables

PLAN = "Plan"


def baseline_evaluation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Score four naive one-day-ahead forecasts on the holdout period as a benchmark for other models."""
    holdout_scheme = splits.SplitScheme("holdout", {"test": F.lit(True)})
    with OutputFolder(spark, output).release() as folder:
        predictions = folder.write(
            "baseline_predictions", baseline_predictions(spark, source, days)
        )
        profile_scores = evaluation.score_segments(
            predictions, ["demand_profile"], NAIVE_RULES[SEASONAL_NAIVE]
        )
        folder.write_all(
            {
                "baseline_checks": check_unique(predictions, GRAIN),
                "baseline_test_set": splits.describe_splits(
                    predictions, [holdout_scheme]
                ),
                "baseline_results": evaluation.sort_by_wape(
                    evaluation.score_models(predictions, NAIVE_RULES)
                ),
                "seasonal_naive_by_profile": evaluation.sort_by_wape(profile_scores),
            }
        )
        enforce("baseline test set", folder.read("baseline_checks"))
    return evaluation.sort_by_wape(folder.read("baseline_results"))


def baseline_predictions(
    spark: SparkSession, source: str, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the four naive forecasts for each row in the last ``days`` days of the inventory ledger."""
    tables = RetailTables(spark, source)
    inventory = tables.stored(INVENTORY)
    forecasts = baselines.compute_naive_forecasts(
        inventory, splits.get_holdout_start(inventory, days)
    )
    return _with_profile(forecasts, tables).select(
        *GRAIN, "demand_profile", "demand_units", *NAIVE_RULES.values()
    )


def best_rule_per_series(
    spark: SparkSession, source: str, periods: Periods = PERIODS
) -> DataFrame:
    """Select the best naive rule for each series on the validation period and score it on the test period."""
    forecasts = baselines.compute_naive_forecasts(
        RetailTables(spark, source).stored(INVENTORY), periods.validation_start
    )
    return baselines.select_best_rule_per_series(forecasts, periods)


def intermittent_demand_forecast(
    spark: SparkSession, source: str, smoothing: float = 0.1
) -> DataFrame:
    """Forecast daily demand for intermittent-demand products using Croston's method."""
    tables = RetailTables(spark, source)
    intermittent_products = tables.products.where(
        F.col("demand_profile") == "intermittent"
    ).select("product_id")
    inventory = join_master(tables.inventory, intermittent_products, "left_semi")
    return baselines.with_croston_forecast(
        inventory.select(*GRAIN, "demand_units"), smoothing
    )


def forecast_accuracy_by_profile(
    spark: SparkSession, source: str, periods: Periods = PERIODS
) -> DataFrame:
    """Score the demand plan and the seasonal naive baseline by demand profile."""
    tables = RetailTables(spark, source)
    wide_forecasts = _with_profile(_plan_and_naive_forecasts(tables, periods), tables)
    model_cols = [
        F.col("prediction").cast("double").alias(PLAN),
        F.col(NAIVE_RULES[SEASONAL_NAIVE]).alias(SEASONAL_NAIVE),
    ]
    long_forecasts = wide_forecasts.unpivot(
        ["demand_profile", "demand_units"], model_cols, "model", "forecast"
    )
    return evaluation.score_segments(
        long_forecasts, ["model", "demand_profile"], "forecast"
    )


def forecast_improvement(
    spark: SparkSession, source: str, periods: Periods = PERIODS
) -> DataFrame:
    """Compare the demand plan and each naive rule against the 28-day mean baseline on the same rows."""
    forecasts = _plan_and_naive_forecasts(RetailTables(spark, source), periods)
    return evaluation.compare_models(
        forecasts, {PLAN: "prediction", **NAIVE_RULES}, benchmark=FOUR_WEEK_MEAN
    )


def series_forecast_error(
    spark: SparkSession, source: str, periods: Periods = PERIODS
) -> DataFrame:
    """Return the plan's daily forecast error per series on the validation period, with the median series RMSE."""
    errors = materialize(compute_plan_errors(RetailTables(spark, source), periods))
    return errors.withColumn(
        "median_series_rmse", evaluation.median_series_rmse(errors).scalar()
    )


def compute_plan_errors(tables: RetailTables, periods: Periods) -> DataFrame:
    """Compute the demand plan's error metrics per series, using only the validation period."""
    return evaluation.compute_series_errors(
        _plans_with_actuals(tables).where(periods.in_validation)
    )


def protection_accuracy(
    spark: SparkSession, source: str, periods: Periods = PERIODS
) -> DataFrame:
    """Score planned protection-period demand against actual demand over the same period."""
    tables = RetailTables(spark, source)
    plans = tables.demand_plans.where(periods.in_test).drop("planned_demand")
    labelled_plans = targets.with_following_demand(
        plans, tables.inventory.where(F.col("date") > periods.test_start)
    )
    accuracy = evaluation.score_protection_forecasts(
        labelled_plans, "planned_protection_demand"
    )
    return accuracy.withColumnRenamed("forecast_rows", "plan_rows")


def daily_actual_vs_forecast(
    spark: SparkSession, source: str, periods: Periods = PERIODS
) -> DataFrame:
    """Return total actual and planned demand across all stores per test day, in long format for charting."""
    return evaluation.daily_actual_vs_forecast(
        _plans_with_actuals(RetailTables(spark, source)).where(periods.in_test)
    )


def _plans_with_actuals(tables: RetailTables) -> DataFrame:
    return evaluation.with_actuals(
        evaluation.plans_as_forecast(tables.demand_plans), tables.inventory
    )


def _plan_and_naive_forecasts(tables: RetailTables, periods: Periods) -> DataFrame:
    inventory = tables.stored(INVENTORY).where(F.col("date") <= periods.test_end)
    naive_forecasts = baselines.compute_naive_forecasts(inventory, periods.test_start)
    return join_daily(
        naive_forecasts,
        evaluation.plans_as_forecast(tables.demand_plans).where(periods.in_test),
        "left",
    )


def _with_profile(df: DataFrame, tables: RetailTables) -> DataFrame:
    return join_master(
        df,
        tables.products.select("product_id", "demand_profile"),
        series=tables.stored(INVENTORY),
    )
