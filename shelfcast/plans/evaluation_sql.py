"""DuckDB SQL queries for naive baseline forecasts and forecast accuracy."""

from shelfcast.plans.common_sql import (
    GRAIN,
    HISTORY,
    IN_TEST,
    IN_VALIDATION,
    LEDGER,
    PLANS,
    SERIES_WINDOW,
    accuracy_sql,
    future_demand_sql,
)

_RULES = {
    "Previous Day": "demand_lag_1",
    "Seasonal Naive (7d)": "demand_lag_7",
    "Historical Mean (7d)": "demand_rolling_mean_7",
    "Historical Mean (28d)": "demand_rolling_mean_28",
}
_HOLDOUT = f"(FROM {HISTORY} WHERE date > (SELECT max(date) FROM inventory) - 90)"
_SCORED_PLANS = f"(FROM {LEDGER} JOIN {PLANS} USING ({GRAIN}) WHERE demand_units + planned_demand IS NOT NULL)"


def _scores_sql(relation: str, models: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}' AS model, {accuracy_sql('demand_units', col)} FROM {relation}"
        for model, col in models.items()
    )


BASELINE_EVALUATION = f"WITH test AS {_HOLDOUT} {_scores_sql('test', _RULES)}"

BASELINE_PREDICTIONS = f"""
SELECT {GRAIN}, demand_profile, demand_units, demand_lag_1 AS previous_day, demand_lag_7 AS seasonal_naive_7d,
    demand_rolling_mean_7 AS historical_mean_7d, demand_rolling_mean_28 AS historical_mean_28d
FROM {_HOLDOUT} LEFT JOIN products USING (product_id)
"""

_USABLE = f"demand_units + {' + '.join(_RULES.values())} IS NOT NULL"
_RULE_ERRORS = " UNION ALL ".join(
    f"SELECT *, '{model}' AS model, {rule_index} AS place, abs({col} - demand_units) AS miss FROM usable"
    for rule_index, (model, col) in enumerate(_RULES.items())
)
BEST_RULE_PER_SERIES = f"""
WITH usable AS (FROM {HISTORY} WHERE {_USABLE}),
scores AS (
    SELECT store_id, product_id, model, place, sum(miss) FILTER ({IN_VALIDATION}) AS total,
        avg(miss) FILTER ({IN_VALIDATION}) AS validation_mae, count(*) FILTER ({IN_TEST}) AS test_rows,
        avg(miss) FILTER ({IN_TEST}) AS test_mae,
        100 * sum(miss) FILTER ({IN_TEST}) / nullif(sum(abs(demand_units)) FILTER ({IN_TEST}), 0) AS test_wape_pct
    FROM ({_RULE_ERRORS}) GROUP BY ALL)
SELECT * EXCLUDE (place, total)
FROM (FROM scores QUALIFY total <= min(total) OVER (PARTITION BY store_id, product_id) + 1e-6)
QUALIFY place = min(place) OVER (PARTITION BY store_id, product_id)
"""

INTERMITTENT_DEMAND_FORECAST = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT {GRAIN}, demand_units, count(*) FILTER (demand_units >= 0) OVER ({SERIES_WINDOW}) AS seen,
        count(*) FILTER (demand_units > 0) OVER ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n
    FROM {LEDGER} JOIN products USING (product_id) WHERE demand_profile = 'intermittent'),
sales AS MATERIALIZED (SELECT *, seen - lag(seen, 1, 0) OVER ({SERIES_WINDOW}) AS gap FROM days WHERE demand_units > 0),
smoothed AS (
    SELECT store_id, product_id, n + 1 AS n, demand_units::DOUBLE AS size, gap::DOUBLE AS spacing FROM sales WHERE n = 0
    UNION ALL
    SELECT store_id, product_id, n + 1, 0.9 * size + 0.1 * demand_units, 0.9 * spacing + 0.1 * gap
    FROM smoothed JOIN sales USING (store_id, product_id, n))
SELECT {GRAIN}, demand_units, size / spacing AS prediction FROM days LEFT JOIN smoothed USING (store_id, product_id, n)
"""

FORECAST_ACCURACY_BY_PROFILE = f"""
SELECT model, demand_profile, {accuracy_sql("demand_units", "forecast")}
FROM (
    SELECT demand_profile, demand_units, unnest(['Plan', 'Seasonal Naive (7d)']) AS model,
        unnest([planned_demand::DOUBLE, demand_lag_7]) AS forecast
    FROM {HISTORY} LEFT JOIN {PLANS} USING ({GRAIN}) JOIN products USING (product_id)
    WHERE {IN_TEST} AND demand_profile IS NOT NULL)
GROUP BY model, demand_profile HAVING rows_evaluated > 0
"""

FORECAST_IMPROVEMENT = f"""
WITH test AS (
    FROM {HISTORY} JOIN {PLANS} USING ({GRAIN}) WHERE {IN_TEST} AND planned_demand IS NOT NULL AND {_USABLE}),
scores AS ({_scores_sql("test", {"Plan": "planned_demand", **_RULES})})
SELECT scores.*, 100 * (bar - wape_pct) / nullif(bar, 0) AS improvement_pct
FROM scores, (SELECT wape_pct AS bar FROM scores WHERE model = 'Historical Mean (28d)')
"""

SERIES_FORECAST_ERROR = f"""
SELECT *, median(forecast_error_rmse) OVER () AS median_series_rmse FROM (
    SELECT store_id, product_id, count(*) AS rows_evaluated,
        stddev_samp(demand_units - planned_demand) AS forecast_error_std,
        sqrt(avg(pow(demand_units - planned_demand, 2))) AS forecast_error_rmse
    FROM {_SCORED_PLANS} WHERE {IN_VALIDATION} GROUP BY ALL)
"""

PROTECTION_ACCURACY = f"""
SELECT count(*) AS plan_rows, {accuracy_sql("actual", "planned_protection_demand")}
FROM (SELECT *, {future_demand_sql("plan", "plan.protection_period_days")} AS actual FROM {PLANS} plan WHERE {IN_TEST})
"""

DAILY_ACTUAL_VS_FORECAST = f"""
SELECT date, unnest(['Actual', 'Forecast']) AS series, unnest([actual, forecast]) AS units FROM (
    SELECT date, sum(demand_units)::DECIMAL(38, 2) AS actual, sum(planned_demand) AS forecast
    FROM {_SCORED_PLANS} WHERE {IN_TEST} GROUP BY date)
"""
