"""Forecast evaluation against actual demand."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.accuracy import METRICS, accuracy_metrics, improvement_pct
from shelfcast.functions.numeric import MONEY, snap_to_zero
from shelfcast.operators.frames import aggregate_and_unpivot, union_all
from shelfcast.operators.keys import join_daily, join_master
from shelfcast.operators.ranking import compute_exact_quantiles
from shelfcast.settings import GRAIN, SERIES_KEYS
from shelfcast.sources.schemas import HIGH_PRECISION_DECIMAL
from shelfcast.sources.scratch import materialize


def plans_as_forecast(plans: DataFrame) -> DataFrame:
    """Convert daily demand plans to the model output schema."""
    return plans.select(*GRAIN, F.col("planned_demand").alias("prediction"))


def with_actuals(forecasts: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join forecasts to actuals, keeping rows where both ``prediction`` and demand are non-null."""
    joined_df = join_daily(
        forecasts.select(*GRAIN, "prediction"), inventory.select(*GRAIN, "demand_units")
    )
    return joined_df.dropna(subset=["prediction", "demand_units"])


def score_models(
    df: DataFrame, models: Mapping[str, str], actual_col: str = "demand_units"
) -> DataFrame:
    """Return one row of accuracy metrics per model. ``models`` maps model names to forecast columns."""
    scores = {
        model: accuracy_metrics(F.col(actual_col), F.col(column))
        for model, column in models.items()
    }
    return aggregate_and_unpivot(df, "model", scores)


def compare_models(
    df: DataFrame, models: Mapping[str, str], benchmark: str
) -> DataFrame:
    """Score the models on rows where all have a forecast, and add each one's WAPE improvement over ``benchmark``."""
    scores = score_models(df.dropna(subset=list(models.values())), models)
    benchmark_wape = F.max(F.when(F.col("model") == benchmark, F.col("wape_pct"))).over(
        Window.partitionBy()
    )
    return scores.withColumn(
        "improvement_pct", improvement_pct(F.col("wape_pct"), benchmark_wape)
    )


def score_segments(
    df: DataFrame, segment_columns: Sequence[str], prediction_col: str = "prediction"
) -> DataFrame:
    """Compute accuracy metrics per segment, excluding rows with a null segment, demand or prediction."""
    scored_df = df.dropna(subset=[*segment_columns, "demand_units", prediction_col])
    return scored_df.groupBy(*segment_columns).agg(
        *accuracy_metrics(F.col("demand_units"), F.col(prediction_col))
    )


def sort_by_wape(scores: DataFrame) -> DataFrame:
    return scores.orderBy(F.asc_nulls_last("wape_pct"), scores.columns[0])


def select_best_model(scores: DataFrame, candidates: Sequence[str]) -> str:
    """Return the candidate with the lowest WAPE. Ties go to the candidate listed first."""
    position = F.array_position(F.lit(list(candidates)), F.col("model"))
    return (
        scores.where(position > 0)
        .orderBy(F.asc_nulls_last("wape_pct"), position)
        .first()
        .model
    )


def compute_series_errors(scored_df: DataFrame) -> DataFrame:
    """Compute the standard deviation and RMSE of each series' daily forecast errors, used to size safety stock."""
    error = (F.col("demand_units") - F.col("prediction")).cast("double")
    return (
        scored_df.where(error.isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("rows_evaluated"),
            snap_to_zero(F.stddev_samp(error)).alias("forecast_error_std"),
            snap_to_zero(F.sqrt(F.avg(error * error))).alias("forecast_error_rmse"),
        )
    )


def median_series_rmse(errors: DataFrame) -> DataFrame:
    """Return a single row with the exact median RMSE across all series."""
    return compute_exact_quantiles(
        errors, "forecast_error_rmse", {"median_series_rmse": 0.5}
    )


def score_protection_forecasts(forecasts: DataFrame, prediction_col: str) -> DataFrame:
    """Return a single row with the protection-period forecast count and accuracy over rows with a complete target."""
    return forecasts.agg(
        F.count("*").alias("forecast_rows"),
        *accuracy_metrics(F.col("protection_period_demand"), F.col(prediction_col))
    )


def daily_actual_vs_forecast(scored_df: DataFrame) -> DataFrame:
    """Return chain-wide daily totals in long format, with one actual row and one forecast row per date."""
    totals = scored_df.groupBy("date").agg(
        F.sum("demand_units").cast(MONEY).alias("Actual"),
        F.sum("prediction").cast(MONEY).alias("Forecast"),
    )
    return totals.unpivot("date", ["Actual", "Forecast"], "series", "units")


def build_scorecard(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute totals and accuracy from ``actual`` and ``prediction`` by ``scope``: overall, per day and per profile.

    All three scopes are aggregated in one pass. The overall row is returned even for empty input.
    """
    actual = F.col("actual")
    prediction = F.col("prediction").cast(HIGH_PRECISION_DECIMAL)
    profiles = products.select("product_id", "demand_profile")
    joined_df = join_master(forecasts.select(*GRAIN, "actual", "prediction"), profiles)
    is_evaluated = actual.isNotNull() & prediction.isNotNull()
    rows_evaluated, *error_metrics = accuracy_metrics(actual, prediction)
    measures = [
        F.count("*").alias("rows_read"),
        rows_evaluated,
        F.sum(F.when(is_evaluated, actual)).alias("actual_units"),
        F.sum(F.when(is_evaluated, prediction)).cast(MONEY).alias("forecast_units"),
        *error_metrics,
    ]
    scope = F.when(F.grouping("date") == 0, "day").when(
        F.grouping("demand_profile") == 0, "profile"
    )
    groups = joined_df.groupingSets(
        [[], ["date"], ["demand_profile"]], "date", "demand_profile"
    )
    scorecard = materialize(
        groups.agg(scope.otherwise("overall").alias("scope"), *measures)
    )
    if scorecard.isEmpty():
        scorecard = union_all(
            [scorecard, joined_df.agg(F.lit("overall").alias("scope"), *measures)]
        )
    total_columns = ["rows_read", "rows_evaluated", "actual_units", "forecast_units"]
    metric_columns = [
        snap_to_zero(F.col(name)).alias(name)
        for name in METRICS
        if name not in total_columns
    ]
    return scorecard.select(
        "scope", "date", "demand_profile", *total_columns, *metric_columns
    )
