"""Pipelines for training, evaluating and explaining the demand models."""

from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently, run_concurrently
from shelfcast.functions.accuracy import METRICS, accuracy_metrics, wape_pct
from shelfcast.models import (
    censoring,
    importance,
    launches,
    profiles,
    quantiles,
    recursive,
)
from shelfcast.models.demand import (
    DEFAULT_BOOSTING,
    FAST_BOOSTING,
    PROTECTION_DEMAND,
    BoostingConfig,
    DemandModel,
)
from shelfcast.models.inputs import BASE_MODEL, EXPERIMENTS
from shelfcast.models.storage import MODEL, StoredModel
from shelfcast.operators import evaluation, splits, targets
from shelfcast.operators.checks import check_rows, enforce
from shelfcast.operators.frames import create_literal_df, union_all
from shelfcast.operators.keys import join_daily
from shelfcast.operators.next_day import next_day_features
from shelfcast.plans.features import load_or_build_features, build_protection_dataset
from shelfcast.plans.summaries import ledger_files, refresh_summaries
from shelfcast.settings import (
    GRAIN,
    HOLDOUT_DAYS,
    PERIODS,
    REVIEW_DAYS,
    SERIES_KEYS,
    Periods,
)
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import DAILY_SALES, PROMOTIONS
from shelfcast.sources.tables import RetailTables

Model = TypeVar("Model")

DAILY_PREDICTIONS = "daily_predictions"
PROTECTION_PREDICTIONS = "protection_predictions"
VALIDATION_ERRORS = "validation_errors"
NEXT_DAY_FORECAST = "next_day_forecast"

BENCHMARK = "28d Historical Mean"
BENCHMARK_COLUMN = "demand_rolling_mean_28"
PREDICTION_COLUMNS = [*GRAIN, "demand_profile", "demand_units", "prediction"]


def daily_demand_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = PERIODS.test_start,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a single model on data before ``cutoff`` and produce one-day-ahead forecasts for the remaining days."""
    with OutputFolder(spark, output).release() as folder:
        return write_daily_forecast(
            load_or_build_features(RetailTables(spark, source), folder),
            folder,
            cutoff,
            boosting,
        )


def write_daily_forecast(
    features: DataFrame, folder: OutputFolder, cutoff: date, boosting: BoostingConfig
) -> DataFrame:
    """Train on materialized features and write the validated split, model, predictions and accuracy metrics."""
    split = splits.two_way(cutoff)
    _, model = run_concurrently(
        folder.spark,
        partial(_write_split, folder, "daily_forecast_split", features, split),
        partial(DemandModel.fit, features.where(split["train"]), boosting=boosting),
    )
    origin_row = features.select(
        F.date_sub("date", F.col("days_since_start")).alias("origin")
    ).first()
    StoredModel(model, origin_row.origin if origin_row else None, cutoff).write(folder)
    predictions = model.predict(features.where(split["test"]))
    saved_df = folder.write(
        DAILY_PREDICTIONS, predictions.select(*PREDICTION_COLUMNS, BENCHMARK_COLUMN)
    )
    model_columns = {BENCHMARK: BENCHMARK_COLUMN, model.spec.name: "prediction"}
    folder.write_all(
        {
            "daily_forecast_accuracy": evaluation.compare_models(
                saved_df, model_columns, BENCHMARK
            ),
            "daily_forecast_by_profile": _score_by_profile(saved_df),
        }
    )
    return saved_df.select(PREDICTION_COLUMNS)


def saved_model_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model_path: str | None = None,
    ledger_path: str | None = None,
    cutoff: date = PERIODS.test_start,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Forecast the day after the last ledger date with a saved model, using prices from the promotion calendar.

    ``model_path`` is the output folder of a previous daily forecast run. If it is set, training is skipped.
    Otherwise the model in ``output`` is used, and the first run trains it with ``cutoff`` and ``boosting``.

    History is loaded incrementally through the demand summaries in ``output``, so subsequent runs read only new
    or modified ledger files. ``ledger_path`` can point to a corrected ledger, as in ``demand_summaries``.
    """
    if model_path is None:
        folder = OutputFolder(spark, output)
        model_path = output = folder.path
        if MODEL not in folder:
            daily_demand_forecast(spark, source, model_path, cutoff, boosting)
    return forecast_next_day(spark, model_path, source, output, ledger_path)


def forecast_next_day(
    spark: SparkSession,
    model_path: str,
    source: str,
    output: str | None = None,
    ledger_path: str | None = None,
) -> DataFrame:
    """Write the next-day forecast from the model at ``model_path``, along with the series it cannot score."""
    saved_model = StoredModel.read(OutputFolder(spark, model_path))
    tables = RetailTables(spark, source)
    origin = F.lit(saved_model.calendar_origin).cast("date")
    columns = [
        *GRAIN,
        "promotion_id",
        "discount_pct",
        "selling_price",
        BENCHMARK_COLUMN,
        "prediction",
    ]
    reason = (
        F.when(F.col("date").isNull(), "not_on_last_day")
        .otherwise("short_history")
        .alias("reason")
    )
    with OutputFolder(spark, output).release() as folder:
        summaries = refresh_summaries(folder, ledger_files(tables, ledger_path))
        features = next_day_features(
            summaries, tables.unique(PROMOTIONS), tables.products, tables.stores, origin
        )
        scoring_df = folder.scratch(features)
        all_series = summaries.select(*SERIES_KEYS).join(
            scoring_df, SERIES_KEYS, "left"
        )
        folder.write_all(
            {
                NEXT_DAY_FORECAST: saved_model.model.predict(
                    scoring_df.where(splits.is_warmed_up())
                ).select(columns),
                "unscored_series": all_series.where(~splits.is_warmed_up()).select(
                    *SERIES_KEYS, reason
                ),
            }
        )
    return folder.read(NEXT_DAY_FORECAST)


def model_experiments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = PERIODS.test_start,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Compare models with ID and interaction features against the base model and the 28-day mean.

    Flags the experiment with the lowest error as ``is_best`` and writes its predictions.
    """
    with OutputFolder(spark, output).release() as folder:
        features = load_or_build_features(RetailTables(spark, source), folder)
        split = splits.two_way(cutoff)
        fit = partial(
            DemandModel.fit, features.where(split["train"]), boosting=boosting
        )
        _, *models = run_concurrently(
            spark,
            partial(_write_split, folder, "experiment_split", features, split),
            *[partial(fit, spec) for spec in (BASE_MODEL, *EXPERIMENTS)],
        )

        scored_df, model_columns = features.where(split["test"]), {
            BENCHMARK: BENCHMARK_COLUMN
        }
        for index, model in enumerate(models):
            model_columns[model.spec.name] = f"prediction_{index}"
            scored_df = model.predict(scored_df, model_columns[model.spec.name])
        scored_df = folder.scratch(
            scored_df.select(
                *GRAIN, "demand_profile", "demand_units", *model_columns.values()
            )
        )
        scores = evaluation.compare_models(scored_df, model_columns, BENCHMARK)
        best_name = evaluation.select_best_model(
            scores, [spec.name for spec in EXPERIMENTS]
        )

        training_stats = create_literal_df(
            spark,
            [
                (model.spec.name, len(model.spec.inputs), model.training_seconds)
                for model in models
            ],
            "model string, features int, training_seconds double",
        )
        is_best = (F.col("model") == best_name).alias("is_best")
        comparison = scores.join(training_stats, "model", "left").select(
            "model",
            "features",
            "training_seconds",
            *METRICS,
            "improvement_pct",
            is_best,
        )
        predictions = scored_df.withColumnRenamed(
            model_columns[best_name], "prediction"
        ).select(PREDICTION_COLUMNS)
        folder.write_all(
            {
                "model_comparison": evaluation.sort_by_wape(comparison),
                "best_experiment_predictions": predictions,
                "best_experiment_by_profile": _score_by_profile(predictions),
            }
        )
    return folder.read("model_comparison").drop("training_seconds")


def calibrated_policy_forecasts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    periods: Periods = PERIODS,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Forecast the test period and join per-series validation errors for sizing safety stock.

    Errors come from a model trained with the validation period held out. Forecasts come from a model refitted
    on the train and validation sets. Series without validation rows are excluded and reported separately.
    """
    with OutputFolder(spark, output).release() as folder:
        features = load_or_build_features(RetailTables(spark, source), folder)
        split = splits.three_way(periods)
        _, calibration_model, refitted_model = run_concurrently(
            spark,
            partial(_write_split, folder, "policy_forecast_split", features, split),
            partial(DemandModel.fit, features.where(split["train"]), boosting=boosting),
            partial(
                DemandModel.fit,
                features.where(split["train"] | split["validation"]),
                boosting=boosting,
            ),
        )
        errors = write_validation_errors(calibration_model, features, folder, periods)
        test_df = features.where(split["test"])
        forecasts = refitted_model.predict(test_df).join(errors, SERIES_KEYS)
        saved_df = folder.write(
            "policy_forecasts",
            forecasts.select(
                *GRAIN,
                "demand_units",
                "prediction",
                "forecast_error_std",
                "forecast_error_rmse",
            ),
        )
        required_columns = ("prediction", "forecast_error_rmse")
        null_checks = {
            f"null:{name}": F.isnull(name) | F.isnan(name) for name in required_columns
        }
        enforce("policy forecasts", check_rows(saved_df, null_checks))
        folder.write_all(
            {
                "median_series_rmse": evaluation.median_series_rmse(errors),
                "uncalibrated_series": test_df.select(*SERIES_KEYS)
                .distinct()
                .join(errors, SERIES_KEYS, "left_anti"),
            }
        )
    return saved_df


def write_validation_errors(
    model: DemandModel, features: DataFrame, folder: OutputFolder, periods: Periods
) -> DataFrame:
    """Write per-series validation errors. ``model`` must not have been trained on the validation period."""
    validation_df = features.where(splits.three_way(periods)["validation"])
    return folder.write(
        VALIDATION_ERRORS,
        evaluation.compute_series_errors(model.predict(validation_df)),
    )


def protection_period_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    periods: Periods = PERIODS,
    review_days: int = REVIEW_DAYS,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Forecast total demand over lead time plus review period, purging training targets that reach the test period."""
    with OutputFolder(spark, output).release() as folder:
        labelled_df = build_protection_dataset(
            RetailTables(spark, source), folder, review_days
        )
        return write_protection_forecast(
            labelled_df, folder, periods, review_days, boosting
        )


def write_protection_forecast(
    labelled_df: DataFrame,
    folder: OutputFolder,
    periods: Periods,
    review_days: int,
    boosting: BoostingConfig,
) -> DataFrame:
    """Train on saved ``build_protection_dataset`` output and write the validated split, predictions and metrics."""
    fit = partial(DemandModel.fit, target=PROTECTION_DEMAND, boosting=boosting)
    model, test_df = _fit_purged(
        fit, labelled_df, folder, "protection_forecast_split", periods, review_days
    )
    prediction_col = "predicted_protection_demand"
    columns = [
        *GRAIN,
        "lead_time_days",
        "protection_period_days",
        "protection_period_demand",
        prediction_col,
    ]
    saved_df = folder.write(
        PROTECTION_PREDICTIONS, model.predict(test_df, prediction_col).select(columns)
    )
    folder.write(
        "protection_forecast_accuracy",
        evaluation.score_protection_forecasts(saved_df, prediction_col),
    )
    return saved_df


def protection_demand_quantiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    periods: Periods = PERIODS,
    review_days: int = REVIEW_DAYS,
    boosting: BoostingConfig = FAST_BOOSTING,
) -> DataFrame:
    """Forecast the 50th, 80th and 95th percentiles of demand over lead time plus review period.

    Also writes test-period coverage and quantile loss, compared with a baseline that assumes normal errors.
    """
    with OutputFolder(spark, output).release() as folder:
        labelled_df = build_protection_dataset(
            RetailTables(spark, source), folder, review_days
        )
        fit = partial(quantiles.QuantileModel.fit, boosting=boosting)
        model, test_df = _fit_purged(
            fit, labelled_df, folder, "protection_quantile_split", periods, review_days
        )
        columns = [
            *GRAIN,
            "protection_period_days",
            "protection_period_demand",
            *quantiles.LEVELS,
        ]
        predictions = folder.scratch(
            model.predict(test_df).select(
                *columns, BENCHMARK_COLUMN, "demand_rolling_std_28"
            )
        )
        folder.write_all(
            {
                "protection_quantiles": predictions.select(columns),
                "protection_quantile_scores": quantiles.quantile_scores(predictions),
            }
        )
    return folder.read("protection_quantiles")


def new_listing_forecast(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = PERIODS.test_start,
    days: int = launches.LAUNCH_DAYS,
    boosting: BoostingConfig = FAST_BOOSTING,
) -> DataFrame:
    """Produce cold-start forecasts for series launched on or after ``cutoff``, which the daily model skips.

    The model trains on all earlier days to learn how calendar, price and attribute features shift demand from the
    buyers' static estimate. It uses no demand, sales or stock data from ``cutoff`` onwards.
    """
    inventory, sales, products, stores = RetailTables(spark, source).panel_inputs()
    split = splits.SplitScheme(
        "launches",
        {"train": F.col("date") < cutoff, "test": F.col("launch_date") >= cutoff},
    )
    with OutputFolder(spark, output).release() as folder:
        listings = launches.listings(inventory, products, stores, cutoff)
        features = folder.scratch(
            launches.launch_rows(listings, inventory, sales, cutoff, days)
        )
        _, model = run_concurrently(
            spark,
            partial(_write_split, folder, "launch_forecast_split", features, split),
            partial(
                DemandModel.fit,
                features.where(split["train"]),
                launches.LAUNCH_MODEL,
                boosting=boosting,
            ),
        )
        columns = [
            *GRAIN,
            "launch_date",
            "listing_day",
            "demand_units",
            "static_demand",
            "prediction",
        ]
        return folder.write(
            "launch_forecasts",
            model.predict(features.where(split["test"])).select(columns),
        )


def recursive_demand_forecast(
    spark: SparkSession,
    source: str,
    cutoff: date = PERIODS.test_start,
    days: int = 21,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Recursively forecast ``days`` days starting at ``cutoff``, feeding each prediction back as history."""
    tables = RetailTables(spark, source)
    features = load_or_build_features(tables)
    model = DemandModel.fit(
        features.where(splits.two_way(cutoff)["train"]), boosting=boosting
    )
    forecasts = recursive.forecast_ahead(
        model, features, tables.daily_sales, cutoff - timedelta(days=1), days
    )
    actuals = features.where(
        F.col("date").between(cutoff, cutoff + timedelta(days=days - 1))
    )
    scored_df = join_daily(forecasts, actuals.select(*GRAIN, "demand_units"), "left")
    return scored_df.select(*GRAIN, "horizon_day", "demand_units", "prediction")


def rolling_origin_evaluation(
    spark: SparkSession,
    source: str,
    cutoff: date = PERIODS.test_start,
    origins: int = 3,
    days: int = HOLDOUT_DAYS,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Retrain and evaluate the daily model on consecutive backtest windows, the last starting at ``cutoff``."""
    features = load_or_build_features(RetailTables(spark, source))
    demand = F.col("demand_units")

    def evaluate_fold(test_start: date) -> DataFrame:
        split = splits.two_way(test_start)
        model = DemandModel.fit(features.where(split["train"]), boosting=boosting)
        test_df = features.where(
            split["test"] & (F.col("date") < test_start + timedelta(days=days))
        )
        return model.predict(
            test_df.dropna(subset=["demand_units", BENCHMARK_COLUMN])
        ).agg(
            F.lit(test_start).alias("test_start"),
            F.lit(model.training_rows).cast("long").alias("train_rows"),
            *accuracy_metrics(demand, F.col("prediction")),
            wape_pct(demand, F.col(BENCHMARK_COLUMN)).alias("baseline_wape_pct"),
        )

    test_starts = [
        cutoff - timedelta(days=days * offset) for offset in reversed(range(origins))
    ]
    return union_all(map_concurrently(spark, evaluate_fold, test_starts))


def forecast_input_importance(
    spark: SparkSession,
    source: str,
    cutoff: date = PERIODS.test_start,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> DataFrame:
    """Compute the daily model's feature importance on the test period, overall and per demand profile."""
    features = load_or_build_features(RetailTables(spark, source))
    split = splits.two_way(cutoff)
    model = DemandModel.fit(features.where(split["train"]), boosting=boosting)
    return importance.input_importance(model, features.where(split["test"]))


def censored_demand_estimate(
    spark: SparkSession, source: str, boosting: BoostingConfig = DEFAULT_BOOSTING
) -> DataFrame:
    """Estimate demand on stockout days from sales alone, for retailers that do not record lost sales."""
    return censoring.estimate_censored_demand(
        *RetailTables(spark, source).panel_inputs(), boosting
    )


def demand_profile_classifier(spark: SparkSession, source: str) -> DataFrame:
    """Predict demand profiles from demand history to impute missing catalogue labels and flag likely mislabels."""
    tables = RetailTables(spark, source)
    promotion_sales = tables.unique(DAILY_SALES, F.col("promotion_id").isNotNull())
    return profiles.classify_profiles(
        profiles.compute_profile_features(tables.inventory, promotion_sales),
        tables.products,
    )


def _fit_purged(
    fit: Callable[[DataFrame], Model],
    labelled_df: DataFrame,
    folder: OutputFolder,
    split_table: str,
    periods: Periods,
    review_days: int,
) -> tuple[Model, DataFrame]:
    """Fit on validated protection targets that end before the test period; return the model and labelled test set."""
    labelled_df = labelled_df.where(F.col("lead_time_days") > 0)
    split = splits.purged(periods)
    *_, model = run_concurrently(
        folder.spark,
        partial(
            enforce,
            "protection targets",
            targets.check_targets(labelled_df, review_days),
        ),
        partial(_write_split, folder, split_table, labelled_df, split),
        partial(fit, labelled_df.where(split["train"])),
    )
    return model, labelled_df.where(split["test"])


def _write_split(
    folder: OutputFolder, name: str, rows: DataFrame, split: splits.SplitScheme
) -> None:
    enforce(
        name,
        splits.check_chronology(
            folder.write(name, splits.describe_splits(rows, [split]))
        ),
    )


def _score_by_profile(predictions: DataFrame) -> DataFrame:
    return evaluation.sort_by_wape(
        evaluation.score_segments(predictions, ["demand_profile"])
    )
