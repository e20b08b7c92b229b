"""Model features, targets, chronological splits and data leakage audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.demand import DEFAULT_BOOSTING
from shelfcast.models.inputs import INPUT_GROUPS
from shelfcast.operators import drift, encoding, features, splits, targets
from shelfcast.operators.checks import enforce
from shelfcast.operators.frames import alias_columns
from shelfcast.operators.keys import join_master
from shelfcast.settings import GRAIN, PERIODS, REVIEW_DAYS, SERIES_KEYS, Periods
from shelfcast.sources.outputs import BY_MONTH, OutputFolder, read_stored
from shelfcast.sources.schemas import INVENTORY, PANEL_TABLES
from shelfcast.sources.scratch import materialize
from shelfcast.sources.stored import choose_bucket_count
from shelfcast.sources.tables import RetailTables

FEATURES = "demand_features"
FEATURE_CHECKS = "feature_checks"
FEATURE_MISSINGNESS = "feature_missingness"

_UNUSED_BY_MODELS = [
    *(column for column in INVENTORY.values if column != "demand_units"),
    "promotion_id",
    "year",
]


def feature_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build, validate and publish the 50-column feature table, along with null counts for its history features.

    The table is partitioned by month and bucketed by series, so the build's single shuffle is the only one needed:
    validation, the leakage audit and the protection targets run their window functions on the existing buckets.
    Jobs that share the output folder reuse the table as long as the source is unchanged.
    """
    return publish_features(
        RetailTables(spark, source), OutputFolder(spark, output), rebuild=True
    )


def publish_features(
    tables: RetailTables, folder: OutputFolder, rebuild: bool = False
) -> DataFrame:
    """Publish the feature table as a restartable stage, reusing an up-to-date table unless ``rebuild`` is set."""
    folder.stage(
        [FEATURES],
        tables.fingerprint(PANEL_TABLES),
        lambda: write_features(tables, folder),
        rebuild,
    )
    return folder.read(FEATURES)


def write_features(tables: RetailTables, folder: OutputFolder) -> None:
    """Write and validate the full feature table within the caller's release."""
    num_buckets = choose_bucket_count(tables.spark, tables.size(INVENTORY))
    df = folder.write(
        FEATURES,
        features.build_feature_table(*tables.panel_inputs()),
        BY_MONTH,
        buckets=num_buckets,
    )
    reports = {
        FEATURE_CHECKS: features.check_features(df),
        FEATURE_MISSINGNESS: features.compute_missingness(df),
    }
    folder.write_all(reports)
    enforce("feature table", folder.read(FEATURE_CHECKS))


def has_current_features(tables: RetailTables, folder: OutputFolder | None) -> bool:
    return (
        folder is not None
        and FEATURES in folder
        and folder.made_from(FEATURES) == tables.fingerprint(PANEL_TABLES)
    )


def load_or_build_features(
    tables: RetailTables, folder: OutputFolder | None = None
) -> DataFrame:
    """Load the folder's feature table if it is up to date; otherwise build it from the source tables.

    A newly built table is materialized until the folder's release ends, or for this run if no folder is given.
    """
    if has_current_features(tables, folder):
        return folder.read(FEATURES)
    features_df = features.build_feature_table(*tables.panel_inputs()).drop(
        *_UNUSED_BY_MODELS
    )
    return materialize(features_df) if folder is None else folder.scratch(features_df)


def build_protection_dataset(
    tables: RetailTables, folder: OutputFolder, review_days: int
) -> DataFrame:
    """Return post-warm-up feature rows with protection targets, materialized until the folder's release ends.

    Series without a positive lead time are kept with null targets so that a daily model can use the same table.
    """
    if has_current_features(tables, folder):
        labelled_df = targets.with_protection_target(folder.read(FEATURES), review_days)
    else:
        inventory, sales, products, stores = tables.panel_inputs()
        lead_times = products.select("product_id", "lead_time_days")
        daily_df = join_master(
            features.build_history_with_prices(inventory, sales),
            lead_times,
            series=inventory,
        )
        daily_df = targets.with_protection_target(daily_df, review_days).drop(
            "lead_time_days"
        )
        labelled_df = features.with_context(daily_df, inventory, products, stores)
    return folder.scratch(
        labelled_df.where(splits.is_warmed_up()).drop(*_UNUSED_BY_MODELS)
    )


def cyclical_interaction_features(spark: SparkSession, source: str) -> DataFrame:
    """Return the cyclical calendar features and the promotion and trend interactions derived by the models."""
    features_df = features.build_feature_table(
        *RetailTables(spark, source).panel_inputs()
    )
    return features_df.select(
        *GRAIN,
        *alias_columns(features.cyclical_features() | features.interaction_features()),
    )


def feature_leakage_audit(
    spark: SparkSession, source: str, feature_path: str | None = None
) -> DataFrame:
    """Check that each row's 1-day lag equals the previous day's demand and its 7-day mean covers the preceding week.

    Set ``feature_path`` to a job's output folder or a Parquet path to audit stored features instead of recomputing them.
    """
    if feature_path is None:
        return features.audit_leakage(_history(RetailTables(spark, source)))
    return features.audit_leakage(read_stored(spark, feature_path, FEATURES))


def feature_missingness(spark: SparkSession, source: str) -> DataFrame:
    """Count the missing values of each history feature."""
    return features.compute_missingness(_history(RetailTables(spark, source)))


def protection_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    review_days: int = REVIEW_DAYS,
) -> DataFrame:
    """Label each daily inventory row with future demand over the lead time plus the review period.

    If ``output`` contains an up-to-date feature table, the targets are computed from its buckets without a shuffle.
    """
    tables = RetailTables(spark, source)
    folder = OutputFolder(spark, output)
    if has_current_features(tables, folder):
        daily_df = folder.read(FEATURES)
    else:
        daily_df = join_master(
            tables.inventory,
            tables.products.select("product_id", "lead_time_days"),
            "inner",
        )
    labelled_df = targets.with_protection_target(
        daily_df.where(F.col("lead_time_days") > 0), review_days
    )
    columns = [
        *GRAIN,
        "lead_time_days",
        "protection_period_days",
        "target_end_date",
        "protection_period_demand",
    ]
    with folder.release():
        targets_df = folder.write("protection_targets", labelled_df.select(columns))
        enforce("protection targets", targets.check_targets(targets_df, review_days))
        folder.write("protection_target_coverage", targets.target_coverage(targets_df))
    return targets_df


def split_report(
    spark: SparkSession, source: str, periods: Periods = PERIODS
) -> DataFrame:
    """Describe the four chronological splits that the forecasts use, failing if training overlaps a later period."""
    tables = RetailTables(spark, source)
    daily_df = join_master(
        tables.inventory, tables.products.select("product_id", "lead_time_days")
    )
    labelled_df = targets.with_protection_target(
        features.with_history(daily_df, windows=())
    )
    schemes = [
        splits.holdout(splits.get_holdout_start(tables.stored(INVENTORY))),
        splits.two_way(periods.test_start),
        splits.three_way(periods),
        splits.purged(periods),
    ]
    report = materialize(splits.describe_splits(labelled_df, schemes))
    enforce("splits", splits.check_chronology(report))
    return report


def category_encoding(
    spark: SparkSession, source: str, periods: Periods = PERIODS
) -> DataFrame:
    """Encode product and store categories as indices and one-hot positions, fitting on training rows only."""
    tables = RetailTables(spark, source)
    daily_keys = materialize(
        _history(tables).where(splits.is_warmed_up()).select(*GRAIN)
    )
    series_attributes = materialize(
        daily_keys.groupBy(*SERIES_KEYS)
        .agg((F.min("date") < periods.test_start).alias("in_training"))
        .join(tables.products, "product_id", "left")
        .join(tables.stores, "store_id", "left")
        .select(*SERIES_KEYS, *encoding.ATTRIBUTE_LABELS, "in_training")
    )
    categorical_cols = [*encoding.ATTRIBUTE_LABELS, *encoding.IDENTITY_LABELS]
    vocabulary = encoding.learn_vocabulary(
        series_attributes.where("in_training"), categorical_cols
    )
    codes = encoding.encode_labels(
        series_attributes,
        vocabulary,
        categorical_cols,
        one_hot=encoding.ATTRIBUTE_LABELS,
    )
    return daily_keys.join(codes, SERIES_KEYS).select(
        *GRAIN, *[f"{col}_code" for col in categorical_cols], "one_hot_positions"
    )


def model_label_support(
    spark: SparkSession,
    source: str,
    cutoff: date = PERIODS.test_start,
    min_leaf_rows: int = DEFAULT_BOOSTING.min_leaf_rows,
) -> DataFrame:
    """Count the daily model's training rows per categorical value and flag the values that become features.

    Use this before training to check feature dimensionality and choose which attributes to list in
    ``mean_encoded``. Misspelt values tend to be among those excluded.
    """
    tables = RetailTables(spark, source)
    train_df = _history(tables).where(
        splits.two_way(cutoff)["train"] & (F.col("demand_units") >= 0)
    )
    series_counts = train_df.groupBy(*SERIES_KEYS).agg(F.count("*").alias("rows"))
    enriched_counts = series_counts.join(tables.products, "product_id", "left").join(
        tables.stores, "store_id", "left"
    )
    attribute_counts = materialize(
        enriched_counts.select(*encoding.ATTRIBUTE_LABELS, "rows")
    )
    support = encoding.label_support(
        attribute_counts, encoding.ATTRIBUTE_LABELS, min_leaf_rows
    )
    return support.toDF("attribute", "label", "training_rows", "is_input")


def forecast_input_drift(
    spark: SparkSession,
    source: str,
    feature_path: str | None = None,
    cutoff: date = PERIODS.test_start,
    threshold: float = drift.DRIFT_THRESHOLD,
) -> DataFrame:
    """Measure monthly feature drift from the daily model's training data to indicate when to retrain.

    Calendar features are excluded because they drift by design. Set ``feature_path`` to a job's output folder
    or a Parquet path to use stored features instead of recomputing them.
    """
    df = (
        read_stored(spark, feature_path, FEATURES)
        if feature_path
        else load_or_build_features(RetailTables(spark, source))
    )
    daily_cols = INPUT_GROUPS["history"] + INPUT_GROUPS["price"]
    static_cols = INPUT_GROUPS["product"] + INPUT_GROUPS["store"]
    return drift.input_drift(
        df.where(splits.is_warmed_up()),
        F.col("date") < cutoff,
        daily_cols,
        static_cols,
        threshold,
    )


def _history(tables: RetailTables) -> DataFrame:
    return features.with_history(tables.unique_in_place(INVENTORY))
