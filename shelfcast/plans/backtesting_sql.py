"""DuckDB reference queries for the policy backtest, simulated one day at a time."""

from shelfcast.plans.common_sql import GRAIN, IN_TEST, LEDGER, PLANS
from shelfcast.plans.evaluation_sql import PROTECTION_ACCURACY, SERIES_FORECAST_ERROR
from shelfcast.plans.replenishment_sql import REPLENISHMENT_SUMMARY

_DEFAULT_POLICY_SETTINGS = [("baseline", 3), ("forecast", 1.65)]
_LEVEL_COLUMNS = "expected_lead_demand, expected_protection_demand, safety_stock, reorder_point, target_inventory"


def _levels_sql(
    settings: list[tuple[str, float]],
    plans: str = PLANS,
    errors: str = f"({SERIES_FORECAST_ERROR})",
) -> str:
    values = ", ".join(
        f"('{policy}', {setting}::DECIMAL(4, 2))" for policy, setting in settings
    )
    return f"""
    SELECT {GRAIN}, policy, safety_setting, demand_units::BIGINT AS demand_units, opening_stock, lead_time_days,
        unit_cost, (date - DATE '2025-10-03') % 7 = 0 AS is_review,
        base_daily_demand::DOUBLE * demand_multiplier::DOUBLE AS standing,
        greatest(planned_protection_demand::DOUBLE, 0) AS planned,
        if(policy = 'baseline', standing * lead_time_days, planned * lead_time_days / protection_period_days)
            AS expected_lead_demand,
        if(policy = 'baseline', standing * protection_period_days, planned) AS expected_protection_demand,
        if(policy = 'baseline', standing * safety_setting::DOUBLE,
            safety_setting::DOUBLE * forecast_error_rmse * sqrt(lead_time_days)) AS safety_stock,
        expected_lead_demand + safety_stock AS reorder_point,
        expected_protection_demand + safety_stock AS target_inventory
    FROM (
        FROM {LEDGER} JOIN {plans} USING ({GRAIN}) JOIN {errors} USING (store_id, product_id)
        JOIN products USING (product_id) JOIN stores USING (store_id)
        WHERE {IN_TEST} AND demand_units >= 0 AND planned_protection_demand IS NOT NULL AND lead_time_days > 0
            AND protection_period_days = lead_time_days + 7 AND (date > DATE '2025-10-03' OR opening_stock >= 0)
            AND unit_cost + base_daily_demand + demand_multiplier IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY store_id, product_id) = 90
    ), (VALUES {values}) settings(policy, safety_setting)"""


def _replay_sql(levels: str) -> str:
    """Build the simulation CTEs, ending in ``ledger``. The recursive state holds open orders as a list."""
    join_keys = f"{GRAIN}, policy, safety_setting"
    receipts_sql = f"""
        SELECT *,
            coalesce(list_sum([o.units FOR o IN open_orders IF o.due = date]), 0)::BIGINT AS received_units,
            coalesce(list_sum([o.units FOR o IN open_orders IF o.due > date]), 0)::BIGINT AS on_order_units
        FROM mornings JOIN levels USING ({join_keys})"""
    end_of_day_sql = f"""
        SELECT *, stock + received_units AS opening_inventory,
            least(opening_inventory, demand_units) AS fulfilled_units, demand_units - fulfilled_units AS lost_sales,
            opening_inventory - fulfilled_units AS closing_inventory,
            closing_inventory + on_order_units AS inventory_position,
            if(is_review AND inventory_position <= reorder_point,
                ceil(greatest(target_inventory - inventory_position, 0)), 0)::BIGINT AS order_quantity
        FROM ({receipts_sql})"""
    return f"""
    WITH RECURSIVE levels AS MATERIALIZED ({levels}),
    mornings AS (
        SELECT {join_keys}, opening_stock::BIGINT AS stock, []::STRUCT(due DATE, units BIGINT)[] AS open_orders
        FROM levels WHERE date = DATE '2025-10-03'
        UNION ALL
        SELECT date + 1, store_id, product_id, policy, safety_setting, closing_inventory,
            [o FOR o IN list_append(open_orders, {{'due': date + lead_time_days, 'units': order_quantity}})
                IF o.due > date AND o.units > 0]
        FROM ({end_of_day_sql})),
    ledger AS ({end_of_day_sql})
    """


_MEASURES = """
    sum(demand_units)::BIGINT AS demand_units, sum(fulfilled_units)::BIGINT AS fulfilled_units,
    sum(lost_sales)::BIGINT AS lost_sales_units,
    100 * sum(fulfilled_units) / nullif(sum(demand_units), 0) AS fill_rate_pct,
    100 * sum(lost_sales) / nullif(sum(demand_units), 0) AS lost_demand_pct,
    count(*) FILTER (lost_sales > 0) AS stockout_store_sku_days,
    100 * avg((lost_sales > 0)::INT) AS stockout_store_sku_day_pct,
    avg(closing_inventory) AS average_closing_inventory, sum(order_quantity)::BIGINT AS replenishment_units,
    sum(order_quantity * unit_cost)::DOUBLE AS replenishment_cost"""
_DEFAULT_REPLAY = _replay_sql(_levels_sql(_DEFAULT_POLICY_SETTINGS))

BACKTEST_LEVELS = f"SELECT {GRAIN}, policy, {_LEVEL_COLUMNS} FROM ({_levels_sql(_DEFAULT_POLICY_SETTINGS)})"

POLICY_BACKTEST = f"""{_DEFAULT_REPLAY}
SELECT {GRAIN}, policy, demand_units, opening_inventory, received_units, fulfilled_units, lost_sales,
    closing_inventory, on_order_units, inventory_position,
    if(is_review, expected_lead_demand, NULL) AS expected_lead_demand,
    if(is_review, expected_protection_demand, NULL) AS expected_protection_demand,
    if(is_review, safety_stock, 0) AS safety_stock, if(is_review, reorder_point, NULL) AS reorder_point,
    if(is_review, target_inventory, NULL) AS target_inventory, order_quantity, unit_cost
FROM ledger
"""

POLICY_SUMMARY = (
    f"{_DEFAULT_REPLAY} SELECT policy, {_MEASURES} FROM ledger GROUP BY policy"
)

POLICY_COMPARISON = f"""
SELECT metric, max(value) FILTER (policy = 'baseline') AS baseline_value,
    max(value) FILTER (policy = 'forecast') AS forecast_value,
    if(metric LIKE '%pct', forecast_value - baseline_value,
        100 * (forecast_value - baseline_value) / nullif(baseline_value, 0)) AS change,
    if(metric LIKE '%pct', 'points', 'percent') AS change_unit
FROM ({POLICY_SUMMARY}) UNPIVOT INCLUDE NULLS (value FOR metric IN (
    fill_rate_pct, stockout_store_sku_day_pct, lost_sales_units, stockout_store_sku_days,
    average_closing_inventory, replenishment_cost))
GROUP BY metric
"""

POLICY_TRADEOFF = f"""
SELECT policy, metric, value FROM ({POLICY_SUMMARY})
UNPIVOT INCLUDE NULLS (value FOR metric IN (fill_rate_pct, stockout_store_sku_day_pct, average_closing_inventory))
"""

DAILY_POLICY_TREND = f"""{_DEFAULT_REPLAY}
SELECT date, policy, sum(lost_sales)::BIGINT AS lost_sales, avg(closing_inventory) AS closing_inventory
FROM ledger GROUP BY date, policy
"""

EXECUTIVE_OVERVIEW = f"""
WITH summary AS MATERIALIZED ({POLICY_SUMMARY})
SELECT (SELECT wape_pct FROM ({PROTECTION_ACCURACY})) AS protection_wape_pct,
    new.fill_rate_pct, old.fill_rate_pct AS baseline_fill_rate_pct,
    new.fill_rate_pct - old.fill_rate_pct AS fill_rate_change_points,
    new.average_closing_inventory, old.average_closing_inventory AS baseline_average_closing_inventory,
    100 * (new.average_closing_inventory / nullif(old.average_closing_inventory, 0) - 1) AS inventory_change_pct,
    new.replenishment_cost, old.replenishment_cost AS baseline_replenishment_cost,
    100 * (new.replenishment_cost / nullif(old.replenishment_cost, 0) - 1) AS cost_change_pct,
    (SELECT max(date) FROM demand_plans) AS decision_date, orders.* EXCLUDE (stockout_risk)
FROM ({REPLENISHMENT_SUMMARY}) orders
LEFT JOIN summary new ON new.policy = 'forecast' LEFT JOIN summary old ON old.policy = 'baseline'
WHERE stockout_risk = 'ALL'
"""

_SWEEP_SETTINGS = [("baseline", days) for days in (0, 3, 5, 7)] + [
    ("forecast", z) for z in (0, 0.84, 1.28, 1.65, 2.05, 2.33)
]
POLICY_PARAMETER_SWEEP = f"""{_replay_sql(_levels_sql(_SWEEP_SETTINGS))}
SELECT policy, safety_setting, {_MEASURES} FROM ledger GROUP BY policy, safety_setting
"""

SERVICE_FACTOR_SEARCH = f"""{_replay_sql(_levels_sql([("forecast", step / 4) for step in range(33)]))}
SELECT store_id, product_id, safety_setting AS service_factor, 100 * fulfilled_units >= 95 * demand_units AS goal_met,
    fill_rate_pct, average_closing_inventory, replenishment_units
FROM (SELECT store_id, product_id, safety_setting, {_MEASURES} FROM ledger GROUP BY ALL)
WHERE goal_met OR safety_setting = 8
QUALIFY safety_setting = min(safety_setting) OVER (PARTITION BY store_id, product_id)
"""

BACKTEST_EXCLUSIONS = f"""
SELECT * FROM (
    SELECT store_id, product_id, CASE
        WHEN count(*) FILTER (demand_units >= 0) < 90 THEN 'incomplete_demand'
        WHEN count(planned_protection_demand + protection_period_days) < 90 THEN 'incomplete_forecast'
        WHEN count(*) FILTER (date = DATE '2025-10-03' AND opening_stock >= 0) = 0 THEN 'no_opening_stock'
        WHEN count(*) FILTER (lead_time_days > 0) = 0 THEN 'no_lead_time'
        WHEN bool_or(protection_period_days <> lead_time_days + 7) THEN 'stale_horizon'
        WHEN count(unit_cost) = 0 THEN 'no_unit_cost'
        WHEN count(base_daily_demand + demand_multiplier) = 0 THEN 'no_standing_demand'
        WHEN count(forecast_error_rmse) = 0 THEN 'no_forecast_error' END AS reason
    FROM {LEDGER} FULL JOIN {PLANS} USING ({GRAIN}) LEFT JOIN ({SERIES_FORECAST_ERROR}) USING (store_id, product_id)
    LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id)
    WHERE {IN_TEST} GROUP BY ALL)
WHERE reason IS NOT NULL
"""

# Expected results given a model run's stored ``protection_predictions`` and ``validation_errors``.
_MODEL_PLANS = f"""(
    SELECT {GRAIN}, protection_period_days, predicted_protection_demand AS planned_protection_demand
    FROM protection_predictions)"""
SUMMARY_OF_STORED_FORECASTS = f"""{_replay_sql(_levels_sql(_DEFAULT_POLICY_SETTINGS, _MODEL_PLANS, "validation_errors"))}
SELECT policy, count(DISTINCT (store_id, product_id)) AS series_count, {_MEASURES} FROM ledger GROUP BY policy
"""
