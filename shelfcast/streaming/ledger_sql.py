"""Batch DuckDB reference queries that define the expected results of the ledger streams."""

from shelfcast.plans.common_sql import (
    GRAIN,
    HISTORY,
    LEDGER,
    LOST_DEMAND_PCT,
    PLANS,
    accuracy_sql,
)

STREAM_STORE_DAILY_TOTALS = f"""
SELECT date, store_id, count(*) AS products, count(*) FILTER (stockout_flag = 1) AS stockout_products,
    sum(demand_units)::BIGINT AS demand_units, sum(units_sold)::BIGINT AS units_sold,
    sum(lost_sales)::BIGINT AS lost_units, {LOST_DEMAND_PCT}
FROM {LEDGER} GROUP BY date, store_id
"""

STREAM_FORECAST_MONITOR = f"""
SELECT date_trunc('week', date)::DATE AS week_start, category, {accuracy_sql("demand_units", "planned_demand")}
FROM {LEDGER} JOIN {PLANS} USING ({GRAIN}) LEFT JOIN products USING (product_id)
GROUP BY week_start, category HAVING rows_evaluated > 0
"""

STREAM_STOCK_RISK = f"""
SELECT store_id, product_id, date, closing_stock AS current_inventory,
    if(demand_rolling_mean_28 < 0, 0, demand_rolling_mean_28) AS expected_daily_demand,
    expected_daily_demand * lead_time_days + 1.65 * (demand_rolling_std_28 * sqrt(lead_time_days)) AS reorder_point,
    CASE WHEN closing_stock + reorder_point IS NULL THEN 'UNKNOWN'
        WHEN closing_stock < expected_daily_demand * lead_time_days THEN 'HIGH'
        WHEN closing_stock < reorder_point THEN 'MEDIUM' ELSE 'LOW' END AS stockout_risk
FROM {HISTORY} JOIN products USING (product_id) WHERE lead_time_days > 0
QUALIFY date = max(date) OVER (PARTITION BY store_id, product_id)
"""
