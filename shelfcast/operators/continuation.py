"""Incremental feature table builds that use per-series demand summaries instead of the full history.

The latest days in each summary are prepended to the series' new rows as lookback for lags and rolling windows.
The earliest lookback row also carries the count and sum of all older demand, for the expanding mean. These are the
same integer sums that a full rebuild computes, so the features match exactly.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import series_window
from shelfcast.operators import features
from shelfcast.operators.frames import union_all
from shelfcast.settings import SERIES_KEYS

_PRIOR_TOTAL_COLUMNS = ("older_days", "older_total")


def build_incremental_features(
    start: date,
    origin: date,
    summaries: DataFrame,
    inventory: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Return the ``build_feature_table`` rows from ``start`` on, in one shuffle of those days and their lookback.

    ``summaries`` covers each series' history before ``start``, and ``origin`` is the ledger's first date.
    """
    in_range = F.col("date") >= start
    ledger = union_all([inventory.where(in_range), _build_lookback_rows(summaries)])
    features_df = features.build_feature_table(
        ledger, sales.where(in_range), products, stores
    )
    overrides = {
        "demand_expanding_mean": _expanding_mean(),
        "days_since_start": F.datediff("date", F.lit(origin)),
    }
    return (
        features_df.withColumns(overrides).where(in_range).drop(*_PRIOR_TOTAL_COLUMNS)
    )


def check_incremental_features(
    start: date, summaries: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Validate ``stored_df`` from ``start`` on like ``check_features``, using ``summaries`` for earlier history."""
    comparison_df = features.with_expected_features(
        union_all([stored_df, _build_lookback_rows(summaries)])
    )
    comparison_df = comparison_df.withColumn(
        "expected_demand_expanding_mean", _expanding_mean()
    )
    return features.check_expected_features(comparison_df.where(F.col("date") >= start))


def update_missingness(
    previous_counts: DataFrame, removed_df: DataFrame, added_df: DataFrame
) -> DataFrame:
    """Update a table's ``compute_missingness`` counts after ``removed_df`` is replaced by ``added_df``."""
    count_columns = ("null_count", "row_count")
    negated_df = features.compute_missingness(removed_df).withColumns(
        {name: -F.col(name) for name in count_columns}
    )
    combined_df = union_all(
        [previous_counts, negated_df, features.compute_missingness(added_df)]
    )
    return combined_df.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )


def _build_lookback_rows(summaries: DataFrame) -> DataFrame:
    """Explode each series' summary into lookback rows. The earliest row carries the totals of all prior days."""
    recent_df = summaries.withColumn(
        "days", F.slice(F.reverse("days"), 1, features.LOOKBACK_ROWS)
    )
    demands = F.array_compact("days.demand_units")
    prior_totals = (
        F.col("demand_days") - F.size(demands),
        F.aggregate(demands, F.col("demand_total"), lambda acc, demand: acc - demand),
    )
    days = recent_df.withColumns(
        dict(zip(_PRIOR_TOTAL_COLUMNS, prior_totals)) | {"earliest": F.size("days") - 1}
    ).select(
        *SERIES_KEYS,
        "earliest",
        *_PRIOR_TOTAL_COLUMNS,
        F.posexplode("days").alias("back", "day")
    )
    carryover = [
        F.when(F.col("back") == F.col("earliest"), F.col(name)).alias(name)
        for name in _PRIOR_TOTAL_COLUMNS
    ]
    return days.select(*SERIES_KEYS, "day.*", *carryover)


def _expanding_mean() -> Column:
    window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    demand_sum = F.sum(F.zeroifnull("demand_units") + F.zeroifnull("older_total")).over(
        window
    )
    day_count = F.sum(
        F.col("demand_units").isNotNull().cast("long") + F.zeroifnull("older_days")
    ).over(window)
    return F.try_divide(demand_sum, day_count)
