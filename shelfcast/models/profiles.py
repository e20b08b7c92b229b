"""Demand profile classification from each product's demand history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.functions.calendar import day_of_month_bit
from shelfcast.functions.numeric import ratio
from shelfcast.operators.frames import union_all
from shelfcast.operators.keys import join_daily
from shelfcast.settings import DEMAND_PROFILES, GRAIN, SERIES_KEYS
from shelfcast.sources.scratch import materialize

# Profiles describe demand patterns regardless of scale, so the demand level is deliberately not a feature.
PROFILE_FEATURES = (
    "zero_share",
    "promotion_lift",
    "trend",
    "monthly_variance",
    "yearly_change",
    "half_year_swing",
    "monthly_swing",
)
MIN_ORDINARY_DAYS_PER_MONTH = 10

# Some catalogue labels are wrong; regularization keeps a few bad labels from distorting the decision boundaries.
L2_PENALTY = 0.01


def compute_profile_features(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute ``PROFILE_FEATURES`` and the number of dates with recorded demand for each product.

    Each series is first aggregated to monthly levels of non-promotional demand. Year-over-year changes
    capture trend, six-month changes capture seasonality, and promotion lift is measured against the
    same month's level. Series are then weighted by their demand.
    """
    promoted_days = sales.where(F.col("promotion_id").isNotNull()).select(
        *GRAIN, F.lit(True).alias("promoted")
    )
    demand_df = inventory.where(F.col("demand_units").isNotNull()).select(
        *GRAIN, "demand_units"
    )
    demand = F.greatest("demand_units", F.lit(0))
    is_promoted = F.col("promoted").isNotNull()
    monthly_df = materialize(
        join_daily(demand_df, promoted_days, "left")
        .groupBy(*SERIES_KEYS, (F.year("date") * 12 + F.month("date")).alias("month"))
        .agg(
            F.bit_or(day_of_month_bit()).alias("dates"),
            F.count("*").alias("days"),
            F.count_if(demand == 0).alias("zero_days"),
            F.sum(demand).alias("units"),
            F.count_if(is_promoted).alias("promoted_days"),
            F.sum(F.when(is_promoted, demand)).alias("promoted_units"),
            F.when(
                F.count_if(~is_promoted) >= MIN_ORDINARY_DAYS_PER_MONTH,
                ratio(
                    F.sum(F.when(~is_promoted, demand)) + 1, F.count_if(~is_promoted)
                ),
            ).alias("level"),
        )
    )
    date_counts = (
        monthly_df.groupBy("product_id", "month")
        .agg(F.bit_count(F.bit_or("dates")).alias("dates"))
        .groupBy("product_id")
        .agg(F.sum("dates").alias("demand_dates"))
    )
    return _compute_product_features(_compute_series_features(monthly_df)).join(
        date_counts, "product_id"
    )


def classify_profiles(
    features_df: DataFrame, products: DataFrame, min_dates: int = 180, folds: int = 4
) -> DataFrame:
    """Predict a profile for each catalogue product with enough history, and flag mismatches for review.

    Products are assigned to folds by a hash of their demand totals rather than their IDs. Each fold is
    predicted by a logistic regression trained on the other folds' valid labels, so a product's own
    label never leaks into its prediction. Missing features are imputed with the mean. Without
    training data, the prediction defaults to the first profile, ``stable``.
    """
    profiles = F.lit(list(DEMAND_PROFILES))
    catalog_profile = F.when(
        F.col("demand_profile").isin(*DEMAND_PROFILES), F.col("demand_profile")
    )
    eligible_df = materialize(
        features_df.where(F.col("demand_dates") >= min_dates)
        .join(products, "product_id")
        .select(
            "product_id",
            *PROFILE_FEATURES,
            catalog_profile.alias("catalog_profile"),
            (F.array_position(profiles, catalog_profile) - 1).alias("label"),
            F.pmod(F.xxhash64("days", "units", "zero_days"), F.lit(folds)).alias(
                "fold"
            ),
        )
    )
    means = eligible_df.agg(
        *[F.coalesce(F.avg(name), F.lit(0.0)).alias(name) for name in PROFILE_FEATURES]
    ).first()
    imputed_df = eligible_df.fillna(means.asDict()).withColumn(
        "features", array_to_vector(F.array(*PROFILE_FEATURES))
    )
    labelled_df = imputed_df.where(F.col("label").isNotNull())
    labelled_folds = {
        fold for (fold,) in labelled_df.select("fold").distinct().collect()
    }

    def predict_fold(fold: int) -> DataFrame:
        holdout_df = imputed_df.where(F.col("fold") == fold)
        if not labelled_folds - {fold}:
            return holdout_df.withColumn("prediction", F.lit(0.0))
        estimator = LogisticRegression(
            family="multinomial", regParam=L2_PENALTY, maxIter=30, tol=1e-4
        )
        return estimator.fit(labelled_df.where(F.col("fold") != fold)).transform(
            holdout_df
        )

    predicted_profile = F.get(profiles, F.col("prediction").cast("int"))
    return union_all(
        map_concurrently(features_df.sparkSession, predict_fold, range(folds))
    ).select(
        "product_id",
        "catalog_profile",
        predicted_profile.alias("predicted_profile"),
        (~predicted_profile.eqNullSafe(F.col("catalog_profile"))).alias("needs_review"),
    )


def _compute_series_features(monthly_df: DataFrame) -> DataFrame:
    log_level = F.col("log_level")

    def log_change(lag_months: int) -> Column:
        lag_window = (
            Window.partitionBy(*SERIES_KEYS)
            .orderBy("month")
            .rangeBetween(-lag_months, -lag_months)
        )
        return log_level - F.avg(log_level).over(lag_window)

    changes = {
        "yearly": log_change(12),
        "half_yearly": log_change(6),
        "monthly": log_change(1),
    }
    return (
        monthly_df.withColumn("log_level", F.log("level"))
        .withColumns(changes)
        .groupBy(*SERIES_KEYS)
        .agg(
            *[F.sum(column).alias(column) for column in ("days", "zero_days", "units")],
            F.sum(F.when(F.col("level").isNotNull(), F.col("promoted_units"))).alias(
                "promoted_units"
            ),
            F.sum(F.col("promoted_days") * F.col("level")).alias(
                "units_without_promotion"
            ),
            F.regr_slope(log_level, "month").alias("trend"),
            F.var_pop(log_level).alias("monthly_variance"),
            F.avg("yearly").alias("yearly_change"),
            F.avg(F.abs("half_yearly")).alias("half_year_swing"),
            F.avg(F.abs("monthly")).alias("monthly_swing"),
        )
    )


def _compute_product_features(series_df: DataFrame) -> DataFrame:
    def abs_weighted_mean(feature: str) -> Column:
        weight = F.when(F.col(feature).isNotNull(), F.col("units"))
        return F.abs(ratio(F.sum(F.col(feature) * weight), F.sum(weight))).alias(
            feature
        )

    averaged_features = [
        feature for feature in PROFILE_FEATURES if feature != "promotion_lift"
    ]
    return (
        series_df.withColumn("zero_share", F.col("zero_days") / F.col("days"))
        .groupBy("product_id")
        .agg(
            *[F.sum(column).alias(column) for column in ("days", "zero_days", "units")],
            ratio(F.sum("promoted_units"), F.sum("units_without_promotion")).alias(
                "promotion_lift"
            ),
            *[abs_weighted_mean(feature) for feature in averaged_features],
        )
    )
