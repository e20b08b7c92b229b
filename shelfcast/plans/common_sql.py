"""Shared SQL for the DuckDB reference queries. Each table is a view of the same name, including duplicates."""

LEDGER = "(SELECT DISTINCT * FROM inventory)"
SALES = "(SELECT DISTINCT * FROM daily_sales)"
PLANS = "(SELECT DISTINCT * FROM demand_plans)"
PROMOTIONS = "(SELECT DISTINCT * FROM promotions)"

GRAIN = "date, store_id, product_id"
SERIES_WINDOW = "PARTITION BY store_id, product_id ORDER BY date"
IN_VALIDATION = "date BETWEEN DATE '2025-07-05' AND DATE '2025-10-02'"
IN_TEST = "date BETWEEN DATE '2025-10-03' AND DATE '2025-12-31'"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Build SQL that rounds a ratio to two decimal places, half away from zero, using integer arithmetic."""
    num = f"CAST(100 * ({numerator}) AS HUGEINT)"
    denom = f"nullif(CAST(100 * ({denominator}) AS HUGEINT), 0)"
    hundredths = f"sign({num}) * sign({denom}) * ((200 * abs({num}) + abs({denom})) // (2 * abs({denom})))"
    return f"CAST(CAST({hundredths} AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(20, 2))"


def wape_sql(actual: str, prediction: str) -> str:
    return f"100 * sum(abs({prediction} - {actual})) / nullif(sum(abs({actual})) FILTER ({prediction} IS NOT NULL), 0)"


def accuracy_sql(actual: str, prediction: str) -> str:
    error = f"CAST({prediction} - {actual} AS DOUBLE)"
    return f"""count({error}) AS rows_evaluated, avg(abs({error})) AS mae, sqrt(avg({error} * {error})) AS rmse,
        {wape_sql(actual, prediction)} AS wape_pct, avg({error}) AS bias"""


def with_history(relation: str) -> str:
    """Build a subquery that adds the eleven lag, rolling and expanding demand features to ``relation``."""
    lags = [
        f"CAST(lag(demand_units, {k}) OVER ({SERIES_WINDOW}) AS DOUBLE) AS demand_lag_{k}"
        for k in (1, 7, 14, 28)
    ]
    rolling = [
        f"{function}(demand_units) OVER ({SERIES_WINDOW} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        f" AS demand_rolling_{name}_{n}"
        for n in (7, 14, 28)
        for name, function in (("mean", "avg"), ("std", "stddev_samp"))
    ]
    expanding = f"avg(demand_units) OVER ({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"(SELECT *, {', '.join(lags + rolling)}, {expanding} AS demand_expanding_mean FROM {relation})"


def future_demand_sql(outer_alias: str, horizon_days: str) -> str:
    """Build a correlated subquery that sums demand over the ``horizon_days`` after the outer row's date.

    The result is null unless every day in the horizon has non-negative demand.
    """
    return f"""(
        SELECT CASE WHEN count(*) = {horizon_days} THEN sum(later.demand_units)::BIGINT END FROM {LEDGER} later
        WHERE later.store_id = {outer_alias}.store_id AND later.product_id = {outer_alias}.product_id AND later.demand_units >= 0
          AND later.date > {outer_alias}.date AND later.date - {outer_alias}.date <= {horizon_days})"""


HISTORY = with_history(LEDGER)
LOST_DEMAND_PCT = (
    rounded_ratio_sql("100 * sum(lost_sales)", "sum(demand_units)")
    + " AS lost_demand_pct"
)
