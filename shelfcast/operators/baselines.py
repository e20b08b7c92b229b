"""Baseline forecasts that need no training: four naive rules, and Croston's method for intermittent demand."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import series_window
from shelfcast.functions.numeric import percent, ratio
from shelfcast.operators.features import LOOKBACK_ROWS, with_history
from shelfcast.operators.panel import with_lookback
from shelfcast.settings import GRAIN, SERIES_KEYS, Periods

SEASONAL_NAIVE = "Seasonal Naive (7d)"
FOUR_WEEK_MEAN = "Historical Mean (28d)"

# Maps each naive rule's display name to its forecast column.
NAIVE_RULES = {
    "Previous Day": "previous_day",
    SEASONAL_NAIVE: "seasonal_naive_7d",
    "Historical Mean (7d)": "historical_mean_7d",
    FOUR_WEEK_MEAN: "historical_mean_28d",
}
_RULE_FEATURES = {
    "previous_day": "demand_lag_1",
    "seasonal_naive_7d": "demand_lag_7",
    "historical_mean_7d": "demand_rolling_mean_7",
    "historical_mean_28d": "demand_rolling_mean_28",
}

TIE_TOLERANCE = 1e-6


def compute_naive_forecasts(inventory: DataFrame, start: date) -> DataFrame:
    """Return demand and the four one-day-ahead forecasts for each row from ``start`` on. Accepts raw stored rows."""
    demand_df = with_lookback(
        inventory.select(*GRAIN, "demand_units"), start, LOOKBACK_ROWS
    )
    forecast_columns = [
        F.col(feature).alias(column) for column, feature in _RULE_FEATURES.items()
    ]
    return (
        with_history(demand_df)
        .where(F.col("date") >= start)
        .select(*GRAIN, "demand_units", *forecast_columns)
    )


def select_best_rule_per_series(forecasts: DataFrame, periods: Periods) -> DataFrame:
    """Select each series' best naive rule on the validation period and score that rule on the test period.

    Only days on which every rule has a forecast are evaluated. Ties go to the rule listed first.
    """
    demand = F.col("demand_units")

    def sum_abs_error(column: str, in_period: Column) -> Column:
        return F.sum(F.when(in_period, F.abs(F.col(column) - demand)))

    scores = [
        F.struct(
            F.lit(rule).alias("model"),
            sum_abs_error(column, periods.in_validation).alias("validation"),
            sum_abs_error(column, periods.in_test).alias("test"),
        )
        for rule, column in NAIVE_RULES.items()
    ]
    series_scores = (
        forecasts.dropna(subset=["demand_units", *NAIVE_RULES.values()])
        .groupBy(*SERIES_KEYS)
        .agg(
            F.array(*scores).alias("scores"),
            F.count_if(periods.in_validation).alias("validation_rows"),
            F.count_if(periods.in_test).alias("test_rows"),
            F.sum(F.when(periods.in_test, F.abs(demand.cast("long")))).alias(
                "test_demand"
            ),
        )
        .where(F.col("validation_rows") > 0)
    )
    min_error = F.array_min("scores.validation")
    best_score = F.get(
        F.filter("scores", lambda score: score.validation - min_error <= TIE_TOLERANCE),
        0,
    )
    return series_scores.withColumn("best", best_score).select(
        *SERIES_KEYS,
        "best.model",
        ratio(F.col("best.validation"), F.col("validation_rows")).alias(
            "validation_mae"
        ),
        "test_rows",
        ratio(F.col("best.test"), F.col("test_rows")).alias("test_mae"),
        percent(F.col("best.test"), F.col("test_demand")).alias("test_wape_pct"),
    )


def with_croston_forecast(inventory: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Add Croston's (1972) forecast: smoothed positive demand size divided by the smoothed inter-demand interval.

    Unrolling the recursion gives two weighted sums in which the n-th positive demand has weight
    ``(1 - smoothing) ** -n``, up to a factor that cancels in their ratio, so running sums are enough.
    To avoid overflow, the weights reset in blocks that each span a factor of 1e100. Each block carries
    over only the previous block, as older contributions are far below double precision.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie strictly between 0 and 1")
    decay = 1 - smoothing
    block_size = int(math.log(1e-100) / math.log(decay))
    demand = F.col("demand_units")
    events = F.col("_events")
    observations = F.col("_observations")
    cumulative_window = series_window().rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)

    counts_df = inventory.withColumns(
        {
            "_observations": F.count_if(demand >= 0).over(cumulative_window),
            "_events": F.count_if(demand > 0).over(cumulative_window),
        }
    )
    interval = observations - F.coalesce(
        F.max(F.when(demand > 0, observations)).over(preceding_window), F.lit(0)
    )
    weight = F.when(
        demand > 0,
        F.when(events == 1, 1.0).otherwise(smoothing)
        * F.pow(decay, -(events % block_size)),
    )
    weighted_df = counts_df.withColumns(
        {
            "_size": weight * demand,
            "_gap": weight * interval,
            "_block": F.floor(events / block_size),
        }
    )

    curr_block = (
        Window.partitionBy(*SERIES_KEYS, "_block")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_block = Window.partitionBy(*SERIES_KEYS).orderBy("_block").rangeBetween(-1, -1)

    def smooth(column: str) -> Column:
        current, previous = (
            F.coalesce(F.sum(column).over(window), F.lit(0.0))
            for window in (curr_block, prev_block)
        )
        return current + previous * decay**block_size

    return weighted_df.select(
        *inventory.columns, ratio(smooth("_size"), smooth("_gap")).alias("prediction")
    )
