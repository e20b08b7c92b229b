"""Replenishment recommendations and planner views in DuckDB SQL."""

from shelfcast.plans.common_sql import GRAIN, HISTORY, PLANS

_LATEST_DATE_FILTER = "date = (SELECT max(date) FROM demand_plans)"
_INVENTORY_POSITIONS = f"""
    (FROM {PLANS} WHERE {_LATEST_DATE_FILTER}) FULL JOIN (FROM {HISTORY} WHERE {_LATEST_DATE_FILTER}) USING ({GRAIN})
    LEFT JOIN products USING (product_id)"""
_RISK_ORDER = "list_position(['HIGH', 'MEDIUM', 'LOW'], stockout_risk)"
_URGENCY_ORDER = f"{_RISK_ORDER}, recommended_replenishment DESC, store_id, product_id"

REPLENISHMENT_RECOMMENDATIONS = f"""
SELECT {GRAIN}, category, subcategory, greatest(planned_demand, 0)::DOUBLE AS expected_daily_demand, lead_time_days,
    demand_rolling_std_28, expected_daily_demand * lead_time_days AS forecast_lead_time_demand,
    1.65 * (demand_rolling_std_28 * sqrt(lead_time_days)) AS safety_stock,
    forecast_lead_time_demand + safety_stock AS reorder_point, closing_stock AS current_inventory,
    if(expected_daily_demand = 0, 'Infinity'::DOUBLE, closing_stock / expected_daily_demand) AS inventory_coverage_days,
    expected_daily_demand * (lead_time_days + 7) + safety_stock AS target_inventory,
    if(closing_stock <= reorder_point, round_even(greatest(target_inventory - closing_stock, 0), 0), 0)::BIGINT
        AS recommended_replenishment,
    CASE WHEN closing_stock < forecast_lead_time_demand THEN 'HIGH'
        WHEN closing_stock < reorder_point THEN 'MEDIUM' ELSE 'LOW' END AS stockout_risk,
    recommended_replenishment * unit_cost::DOUBLE AS estimated_replenishment_cost
FROM {_INVENTORY_POSITIONS}
WHERE planned_demand + closing_stock + demand_rolling_std_28 IS NOT NULL AND lead_time_days > 0
"""

REPLENISHMENT_EXCEPTIONS = f"""
SELECT {GRAIN}, CASE
    WHEN planned_demand IS NULL THEN 'no_forecast'
    WHEN closing_stock IS NULL THEN 'no_stock'
    WHEN lead_time_days IS NULL OR lead_time_days <= 0 THEN 'no_lead_time'
    WHEN demand_rolling_std_28 IS NULL THEN 'short_history' END AS reason
FROM {_INVENTORY_POSITIONS} WHERE reason IS NOT NULL
"""

_DECISIONS_CTE = f"""
WITH decisions AS (
    SELECT decision.*, demand_profile, supplier_id, city, store_type FROM ({REPLENISHMENT_RECOMMENDATIONS}) decision
    LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id))
"""


def _build_totals_sql(label_column: str, filters: dict[str, str]) -> str:
    return _DECISIONS_CTE + " UNION ALL ".join(f"""
        SELECT '{name}' AS {label_column}, count(*) AS decisions, count(*) FILTER (recommended_replenishment > 0) AS reorders,
            coalesce(sum(recommended_replenishment), 0)::BIGINT AS recommended_units,
            coalesce(sum(estimated_replenishment_cost), 0) AS procurement_cost
        FROM decisions WHERE {condition}""" for name, condition in filters.items())


REPLENISHMENT_SUMMARY = _build_totals_sql(
    "stockout_risk",
    {risk: f"stockout_risk = '{risk}'" for risk in ("HIGH", "MEDIUM", "LOW")}
    | {"ALL": "true"},
)

PLANNER_FILTER_TOTALS = _build_totals_sql(
    "filter_name",
    {
        "unfiltered": "true",
        "all_choices": "city IN (SELECT city FROM decisions) AND category IN (SELECT category FROM decisions)",
        "at_risk": "stockout_risk <> 'LOW'",
        "local_at_risk": """stockout_risk <> 'LOW' AND city IN ('Varnwick', 'Quillmere', 'Brennadale')
            AND category IN ('Pantry', 'Chilled', 'Drinks')""",
        "no_city": "false",
    },
)

PRIORITY_QUEUE = f"""{_DECISIONS_CTE}
SELECT row_number() OVER (ORDER BY {_URGENCY_ORDER}) AS queue_position,
    store_id, city, store_type, product_id, category, subcategory, demand_profile, stockout_risk, current_inventory,
    expected_daily_demand, safety_stock, reorder_point, recommended_replenishment, estimated_replenishment_cost
FROM decisions
"""

MOST_URGENT_ORDERS = f"""
SELECT *, row_number() OVER (ORDER BY {_URGENCY_ORDER})::INT AS list_rank FROM ({REPLENISHMENT_RECOMMENDATIONS})
WHERE recommended_replenishment > 0 QUALIFY list_rank <= 10
"""

LARGEST_ORDERS = f"""{_DECISIONS_CTE}
SELECT row_number() OVER (ORDER BY recommended_replenishment DESC, {_RISK_ORDER}, store_id, product_id)::INT
        AS list_rank,
    store_id, product_id, store_id || ' · ' || product_id AS store_sku, stockout_risk, recommended_replenishment
FROM decisions WHERE recommended_replenishment > 0 QUALIFY list_rank <= 15
"""

PLANNER_FACETS = _DECISIONS_CTE + " UNION ALL ".join(
    f"""
    SELECT '{facet}' AS facet, {facet} AS facet_value, count(*) AS decisions,
        row_number() OVER (ORDER BY {order_by})::INT AS list_rank
    FROM decisions WHERE {facet} IS NOT NULL GROUP BY {facet}"""
    for facet, order_by in (
        ("stockout_risk", _RISK_ORDER),
        ("city", "city"),
        ("category", "category"),
    )
)

SUPPLIER_ORDER_PLAN = f"""{_DECISIONS_CTE}
SELECT supplier_id, date + lead_time_days AS arrival_date, count(*) AS order_lines, count(DISTINCT store_id) AS stores,
    count(DISTINCT product_id) AS products, count(*) FILTER (stockout_risk = 'HIGH') AS high_risk_lines,
    sum(recommended_replenishment)::BIGINT AS recommended_units,
    coalesce(sum(estimated_replenishment_cost), 0) AS procurement_cost
FROM decisions WHERE recommended_replenishment > 0 GROUP BY ALL
"""
