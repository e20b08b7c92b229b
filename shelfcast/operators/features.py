"""Feature engineering on the daily panel. History features always exclude the current row's date."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_number, series_window
from shelfcast.functions.numeric import clip_negative_to_zero, ratio, snap_to_zero
from shelfcast.operators.checks import check_rows
from shelfcast.operators.frames import aggregate_and_unpivot
from shelfcast.operators.keys import join_daily_by_series
from shelfcast.operators.panel import (
    CONTEXT_COLUMNS,
    PRICE_COLUMNS,
    is_promotion,
    with_attributes,
)
from shelfcast.settings import SERIES_KEYS

LAGS = (1, 7, 14, 28)
WINDOWS = (7, 14, 28)
LOOKBACK_ROWS = max(*LAGS, *WINDOWS)
HISTORY_FEATURES = (
    *[f"demand_lag_{lag}" for lag in LAGS],
    *[
        f"demand_rolling_{statistic}_{size}"
        for size in WINDOWS
        for statistic in ("mean", "std")
    ],
    "demand_expanding_mean",
)

AUDIT_TOLERANCE = 1e-6

# Sum the low and high 32 bits of each square separately so that extreme demand values cannot overflow a long.
_RUNNING_SUMS = {
    "count": "count(demand_units)",
    "total": "sum(demand_units)",
    "low_squares": "sum((bigint(demand_units) * demand_units) & 4294967295)",
    "high_squares": "sum(shiftright(bigint(demand_units) * demand_units, 32))",
}


def first_date(rows: DataFrame) -> Column:
    """Return the table's earliest date as a scalar subquery."""
    return rows.agg(F.min("date")).scalar()


def calendar_features(origin: Column) -> dict[str, Column]:
    """Return calendar features for ``date``, with Monday as 0, ISO weeks, and ``origin`` as day 0 of the history."""
    return {
        "day_of_week": F.weekday("date"),
        "day_of_month": F.dayofmonth("date"),
        "month": F.month("date"),
        "quarter": F.quarter("date"),
        "week_of_year": F.weekofyear("date"),
        "day_of_year": F.dayofyear("date"),
        "is_weekend": (F.weekday("date") >= 5).cast("int"),
        "year": F.year("date"),
        "days_since_start": F.datediff("date", origin),
    }


def with_history(
    days: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add lags and rolling statistics of prior demand per series, using one shuffle and one sort.

    Offsets are in rows, not days. Rows with null demand count toward offsets but are ignored by the statistics.
    A sliding frame would re-aggregate the whole window for every row, so the statistics use differences
    of cumulative integer sums instead. This is twice as fast and avoids floating-point drift.
    """
    window_spec = series_window()
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_df = days.withColumns(
        {f"_{name}": F.expr(sql).over(preceding) for name, sql in _RUNNING_SUMS.items()}
    )
    windowed_df = cumulative_df.withColumns(
        {
            f"_{name}_{size}": F.col(f"_{name}")
            - F.coalesce(F.lag(f"_{name}", size).over(window_spec), F.lit(0))
            for size in windows
            for name in _RUNNING_SUMS
        }
        | {
            f"demand_lag_{lag}": F.lag("demand_units", lag)
            .over(window_spec)
            .cast("double")
            for lag in lags
        }
    )
    return windowed_df.select(*days.columns, *_history_columns(lags, windows))


def compute_next_history_features(summaries: DataFrame) -> DataFrame:
    """Replace the ``days`` column of each demand summary with the history features for the series' next row.

    Uses the same integer sums as ``with_history``, so the results match exactly.
    """
    group_cols = [column for column in summaries.columns if column != "days"]
    recent_demand = F.slice(F.reverse("days.demand_units"), 1, LOOKBACK_ROWS)
    lags = [
        F.expr(
            f"double(max(demand_units) FILTER (WHERE _back = {lag - 1})) AS demand_lag_{lag}"
        )
        for lag in LAGS
    ]
    window_sums = [
        F.expr(f"{sql} FILTER (WHERE _back < {size}) AS _{name}_{size}")
        for size in WINDOWS
        for name, sql in _RUNNING_SUMS.items()
    ]
    return (
        summaries.select(
            *group_cols, F.posexplode(recent_demand).alias("_back", "demand_units")
        )
        .groupBy(*group_cols)
        .agg(*lags, *window_sums)
        .withColumns({"_total": F.col("demand_total"), "_count": F.col("demand_days")})
        .select(*group_cols, *_history_columns(LAGS, WINDOWS))
    )


def price_features() -> dict[str, Column]:
    """Return features that compare the selling price with the list price."""
    price = F.col("selling_price")
    list_price = F.col("base_price")
    return {
        "price_ratio_to_base": ratio(price, list_price),
        "discount_amount": clip_negative_to_zero(list_price - price).cast("double"),
    }


def cyclical_features() -> dict[str, Column]:
    """Return sine/cosine encodings of weekday, month and day of year, so that each cycle wraps around."""
    cycles = {
        "dow": (F.col("day_of_week"), 7),
        "month": (F.col("month") - 1, 12),
        "doy": (F.col("day_of_year") - 1, 365.25),
    }
    return {
        f"{name}_{trig_fn.__name__}": snap_to_zero(
            trig_fn(2 * math.pi * position / period), 1e-12
        )
        for name, (position, period) in cycles.items()
        for trig_fn in (F.sin, F.cos)
    }


def interaction_features() -> dict[str, Column]:
    """Return interaction terms that a shallow tree would need several splits to learn."""
    profile = F.col("demand_profile")
    is_promoted = F.col("is_promotion")
    discount = F.col("discount_pct")
    trend_ratio = F.coalesce(
        ratio(F.col("demand_rolling_mean_7"), F.col("demand_rolling_mean_28")),
        F.lit(1.0),
    )
    return {
        "promotion_response": F.when(
            profile == "promotion_sensitive", is_promoted
        ).otherwise(0),
        "discount_elasticity": (discount * F.col("price_elasticity")).cast("double"),
        "promotion_price_effect": is_promoted
        * (discount * F.col("base_daily_demand")).cast("double"),
        "trend_progress": F.when(
            profile == "trending", F.col("days_since_start")
        ).otherwise(0),
        "trend_recent_ratio": F.least(F.greatest(trend_ratio, F.lit(0.0)), F.lit(5.0)),
    }


def build_feature_table(
    inventory: DataFrame, sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the 50-column feature table used by all forecasts. Like ``build_panel``, takes tables as stored."""
    return with_context(
        build_history_with_prices(inventory, sales), inventory, products, stores
    )


def build_history_with_prices(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Add prices and history features to the ledger, partitioned by series (step 1 of ``build_feature_table``)."""
    return with_history(
        join_daily_by_series(
            inventory, sales, ("inventory", "daily_sales"), PRICE_COLUMNS
        )
    )


def with_context(
    history: DataFrame, inventory: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add dimension attributes, calendar features and price features (step 2 of ``build_feature_table``).

    Runs after all window functions to keep these columns out of the shuffle and sort. Extra input columns come last.
    """
    calendar_cols = calendar_features(first_date(inventory))
    price_cols = price_features()
    panel = with_attributes(history, products, stores, series=inventory)
    derived_cols = {"is_promotion": is_promotion(), **calendar_cols, **price_cols}
    columns = [
        *inventory.columns,
        *CONTEXT_COLUMNS,
        *calendar_cols,
        *HISTORY_FEATURES,
        *price_cols,
    ]
    return panel.withColumns(derived_cols).select(
        *columns, *[name for name in history.columns if name not in columns]
    )


def check_features(features: DataFrame) -> DataFrame:
    """Check a stored feature table for duplicate keys and for target leakage in its lags and means.

    Expected means use plain sliding frames that exclude the current row, so they are independent of the
    cumulative sums in ``with_history``.
    """
    return check_expected_features(with_expected_features(features))


def with_expected_features(features: DataFrame) -> DataFrame:
    """Add ``expected_<feature>`` for each lag and mean, and the series' ``previous_date``."""
    window_spec = series_window()

    def trailing_mean(frame_start: int) -> Column:
        return F.avg("demand_units").over(window_spec.rowsBetween(frame_start, -1))

    expected = {
        **{
            f"demand_lag_{lag}": F.lag("demand_units", lag).over(window_spec)
            for lag in LAGS
        },
        **{f"demand_rolling_mean_{size}": trailing_mean(-size) for size in WINDOWS},
        "demand_expanding_mean": trailing_mean(Window.unboundedPreceding),
    }
    columns = {f"expected_{name}": value for name, value in expected.items()}
    return features.withColumns(
        columns | {"previous_date": F.lag("date").over(window_spec)}
    )


def check_expected_features(comparison_df: DataFrame) -> DataFrame:
    """Count per-feature mismatches and duplicate keys in the output of ``with_expected_features``."""
    checked_features = [
        name for name in HISTORY_FEATURES if f"expected_{name}" in comparison_df.columns
    ]
    rules = {
        f"leaking_{name}": _differs(name, f"expected_{name}")
        for name in checked_features
    }
    return check_rows(
        comparison_df, rules | {"repeated_key": F.col("previous_date") == F.col("date")}
    )


def audit_leakage(features: DataFrame) -> DataFrame:
    """Validate any feature table's 1-day lag and 7-day mean against date-range windows, per series.

    The audit fails for features that include the current day and for row-based features that span date gaps.
    """
    day_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    lag_1d = F.avg("demand_units").over(day_window.rangeBetween(-1, -1))
    mean_7d = F.avg("demand_units").over(day_window.rangeBetween(-7, -1))
    comparison_df = features.withColumn("day", day_number()).withColumns(
        {"yesterday": lag_1d, "last_week": mean_7d}
    )
    audit_df = comparison_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("rows_checked"),
        F.count_if(_differs("demand_lag_1", "yesterday")).alias("lag_mismatches"),
        F.count_if(_differs("demand_rolling_mean_7", "last_week")).alias(
            "mean_mismatches"
        ),
        F.min_by(F.col("demand_lag_1").isNull(), "date").alias("first_lag_is_null"),
    )
    has_no_mismatches = (F.col("lag_mismatches") == 0) & (F.col("mean_mismatches") == 0)
    return audit_df.withColumn("passed", F.col("first_lag_is_null") & has_no_mismatches)


def compute_missingness(features: DataFrame) -> DataFrame:
    """Count the nulls in each history feature."""
    measures = {
        name: [
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count("*").alias("row_count"),
        ]
        for name in HISTORY_FEATURES
    }
    return aggregate_and_unpivot(features, "feature", measures)


def _history_columns(lags: Sequence[int], windows: Sequence[int]) -> list[Column]:
    """Build the history feature expressions from the lag, rolling sum and cumulative sum columns."""
    features = [F.col(f"demand_lag_{lag}") for lag in lags]
    for size in windows:
        count, total, low, high = (f"_{name}_{size}" for name in _RUNNING_SUMS)
        long_sql = f"{count} * {low} - {total} * {total}"
        decimal_sql = (
            f"{count} * ({high} * 4294967296BD + {low}) - {total} * 1BD * {total}"
        )
        variance = f"try_divide(if({high} = 0, double({long_sql}), double({decimal_sql})), {count} * ({count} - 1))"
        features += [
            F.expr(f"try_divide({total}, {count}) AS demand_rolling_mean_{size}"),
            F.expr(f"sqrt({variance}) AS demand_rolling_std_{size}"),
        ]
    return [*features, F.expr("try_divide(_total, _count) AS demand_expanding_mean")]


def _differs(actual: str, expected: str) -> Column:
    return F.expr(
        f"coalesce(abs({actual} - {expected}) > {AUDIT_TOLERANCE}, isnull({actual}) != isnull({expected}))"
    )
