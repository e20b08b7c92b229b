"""Replenishment recommendations per store and product, based on one day's forecast and stock."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip_negative_to_zero, ratio
from shelfcast.functions.stock import safety_stock, stockout_risk
from shelfcast.operators.checks import check_rows, check_unique
from shelfcast.operators.features import with_history
from shelfcast.operators.panel import with_lookback
from shelfcast.settings import GRAIN, REVIEW_DAYS, SERIES_KEYS, SERVICE_FACTOR

VARIABILITY_ROWS = 28
VARIABILITY = f"demand_rolling_std_{VARIABILITY_ROWS}"


def get_stock_positions(inventory: DataFrame, decision_date: date) -> DataFrame:
    """Return closing stock and prior demand variability per series on ``decision_date``, from raw inventory rows."""
    history = inventory.where(F.col("date") <= decision_date).select(
        *GRAIN, "demand_units", "closing_stock"
    )
    recent = with_lookback(history, decision_date, VARIABILITY_ROWS)
    return with_history(recent, lags=(), windows=[VARIABILITY_ROWS]).where(
        F.col("date") == decision_date
    )


def build_decision_snapshot(
    forecasts: DataFrame, stock: DataFrame, products: DataFrame, decision_date: date
) -> DataFrame:
    """Join the replenishment inputs for every position with a forecast or ledger row on ``decision_date``.

    ``stock`` is ``get_stock_positions`` output or a feature table. ``reason`` names the first missing
    input and is null when all required inputs are present.
    """
    is_decision_date = F.col("date") == decision_date
    positions = (
        forecasts.where(is_decision_date)
        .select(*GRAIN, F.col("prediction").cast("double"))
        .join(
            stock.where(is_decision_date).select(*GRAIN, "closing_stock", VARIABILITY),
            GRAIN,
            "full",
        )
        .join(products, "product_id", "left")
    )
    reason = (
        F.when(F.col("prediction").isNull() | F.isnan("prediction"), "no_forecast")
        .when(F.col("closing_stock").isNull(), "no_stock")
        .when(F.coalesce("lead_time_days", F.lit(0)) <= 0, "no_lead_time")
        .when(F.col(VARIABILITY).isNull(), "short_history")
    )
    product_cols = ["category", "subcategory", "lead_time_days", "unit_cost"]
    return positions.select(
        *GRAIN,
        "prediction",
        "closing_stock",
        VARIABILITY,
        *product_cols,
        reason.alias("reason"),
    )


def get_excluded_positions(snapshot: DataFrame) -> DataFrame:
    """Return the positions that ``recommend_orders`` excludes, with the reason for each."""
    return snapshot.where(F.col("reason").isNotNull()).select(*GRAIN, "reason")


def recommend_orders(
    snapshot: DataFrame,
    service_factor: float = SERVICE_FACTOR,
    review_days: int = REVIEW_DAYS,
) -> DataFrame:
    """Recommend ordering up to the target level wherever stock is at or below the reorder point.

    The reorder point covers the lead time; the target also covers the review period.
    Stock exactly at the reorder point is low risk but still triggers an order. Quantities round half to even.
    """
    demand = clip_negative_to_zero(F.col("prediction"))
    lead_days = F.col("lead_time_days")
    stock = F.col("closing_stock")
    lead_demand = demand * lead_days
    safety_units = safety_stock(F.col(VARIABILITY), lead_days, service_factor)
    reorder_point = lead_demand + safety_units
    target = demand * (lead_days.cast("long") + review_days) + safety_units
    quantity = (
        F.when(stock <= reorder_point, F.rint(clip_negative_to_zero(target - stock)))
        .otherwise(0)
        .cast("long")
    )
    return snapshot.where(F.col("reason").isNull()).select(
        *GRAIN,
        "category",
        "subcategory",
        demand.alias("expected_daily_demand"),
        "lead_time_days",
        VARIABILITY,
        lead_demand.alias("forecast_lead_time_demand"),
        safety_units.alias("safety_stock"),
        reorder_point.alias("reorder_point"),
        stock.alias("current_inventory"),
        F.coalesce(ratio(stock, demand), F.lit(float("inf"))).alias(
            "inventory_coverage_days"
        ),
        target.alias("target_inventory"),
        quantity.alias("recommended_replenishment"),
        stockout_risk(stock, lead_demand, reorder_point).alias("stockout_risk"),
        (quantity * F.col("unit_cost").cast("double")).alias(
            "estimated_replenishment_cost"
        ),
    )


def compare_orders(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join two sets of recommendations for the same day and add ``order_change``, treating missing orders as zero.

    ``new`` must include ``demand_expanding_mean`` in addition to the ``recommend_orders`` columns.
    """
    outcome_cols = ["recommended_replenishment", "stockout_risk"]
    rename_map = {
        name: f"old_{name}"
        for name in ("current_inventory", "expected_daily_demand", *outcome_cols)
    }
    input_cols = [
        "current_inventory",
        "lead_time_days",
        "demand_expanding_mean",
        VARIABILITY,
        "expected_daily_demand",
    ]
    level_cols = ["safety_stock", "reorder_point", "target_inventory"]
    order_change = F.zeroifnull("recommended_replenishment") - F.zeroifnull(
        "old_recommended_replenishment"
    )
    old_orders = old.select(*GRAIN, *rename_map).withColumnsRenamed(rename_map)
    new_orders = new.select(*GRAIN, *input_cols, *level_cols, *outcome_cols)
    return old_orders.join(new_orders, GRAIN, "full").withColumn(
        "order_change", order_change
    )


def check_recommendations(recommendations: DataFrame) -> DataFrame:
    """Check for null required columns, invalid quantities or levels, and duplicate store-product keys."""
    required_cols = [
        "expected_daily_demand",
        "current_inventory",
        "lead_time_days",
        VARIABILITY,
        "reorder_point",
        "target_inventory",
    ]
    rules = {
        **{f"null:{column}": F.col(column).isNull() for column in required_cols},
        "negative_order": F.col("recommended_replenishment") < 0,
        "negative_safety_stock": F.col("safety_stock") < 0,
        "reorder_point_below_lead_time_demand": F.col("reorder_point")
        < F.col("forecast_lead_time_demand"),
    }
    return check_rows(recommendations, rules).unionByName(
        check_unique(recommendations, SERIES_KEYS)
    )
