"""The business reports in DuckDB SQL."""

from shelfcast.plans.common_sql import (
    GRAIN,
    LEDGER,
    LOST_DEMAND_PCT,
    SALES,
    rounded_ratio_sql,
)

_TILLS = f"""(
    SELECT {GRAIN}, units_sold AS till_units, selling_price::DECIMAL(28, 2) AS price, promotion_id FROM {SALES})"""
_PAIRED = f"{LEDGER} JOIN {_TILLS} USING ({GRAIN})"

_DEMAND = "sum(demand_units)::BIGINT AS demand_units"
_LEDGER_UNITS = "sum(units_sold)::BIGINT AS units_sold"
_TILL_UNITS = "sum(till_units)::BIGINT AS units_sold"
_LOST_UNITS = "sum(lost_sales)::BIGINT AS lost_units"
_REVENUE = "sum(till_units * price) AS revenue"
_LOST_VALUE = "sum(lost_sales * price) AS estimated_lost_sales_value"
_PRODUCT = "product_id, category, subcategory, demand_profile"


def _mean_sql(column: str) -> str:
    return rounded_ratio_sql(f"sum({column})", f"count({column})")


def _top_n_sql(rows: str, order_by: str, count: int) -> str:
    rank_expr = f"row_number() OVER (ORDER BY {order_by})::INT"
    return (
        f"SELECT *, {rank_expr} AS list_rank FROM ({rows}) QUALIFY list_rank <= {count}"
    )


OVERALL_PERFORMANCE = f"""
SELECT {_TILL_UNITS}, {_REVENUE}, {_DEMAND}, {_LOST_UNITS}, {LOST_DEMAND_PCT}, {_LOST_VALUE} FROM {_PAIRED}
"""

STORE_PERFORMANCE = f"""
SELECT store_id, city, store_type, {_TILL_UNITS}, {_REVENUE}, {_LOST_UNITS}, {LOST_DEMAND_PCT}, {_LOST_VALUE}
FROM {_PAIRED} JOIN stores USING (store_id) GROUP BY ALL
"""

TOP_PRODUCTS_BY_REVENUE = _top_n_sql(
    f"SELECT {_PRODUCT}, {_TILL_UNITS}, {_REVENUE} FROM {_TILLS} JOIN products USING (product_id) GROUP BY ALL",
    "revenue DESC NULLS LAST, product_id",
    15,
)

TOP_PRODUCTS_BY_LOST_VALUE = _top_n_sql(
    f"""SELECT {_PRODUCT}, {_DEMAND}, {_LEDGER_UNITS}, {_LOST_UNITS}, {LOST_DEMAND_PCT}, {_LOST_VALUE}
    FROM {_PAIRED} JOIN products USING (product_id) GROUP BY ALL""",
    "estimated_lost_sales_value DESC NULLS LAST, product_id",
    15,
)

CATEGORY_PERFORMANCE = f"""
SELECT category, {_DEMAND}, {_LEDGER_UNITS}, {_LOST_UNITS}, {LOST_DEMAND_PCT}, {_REVENUE}, {_LOST_VALUE}
FROM {_PAIRED} JOIN products USING (product_id) GROUP BY ALL
"""

CATEGORY_LEADERS = f"""
WITH earners AS (
    SELECT category, product_id, subcategory, {_REVENUE} FROM {_TILLS} JOIN products USING (product_id)
    GROUP BY ALL HAVING revenue IS NOT NULL)
SELECT * FROM (
    SELECT *, (
        SELECT 1 + count(DISTINCT rival.revenue) FROM earners rival
        WHERE rival.category IS NOT DISTINCT FROM own.category AND rival.revenue > own.revenue)::INT AS category_rank
    FROM earners own)
WHERE category_rank <= 3
"""

PROMOTION_COMPARISON = f"""
SELECT if(promotion_id IS NULL, 'No Promotion', 'Promotion') AS promotion_status, count(*) AS store_sku_days,
    {_mean_sql("demand_units")} AS avg_daily_demand, {_mean_sql("till_units")} AS avg_units_sold,
    {_mean_sql("price")} AS avg_selling_price, {LOST_DEMAND_PCT}
FROM {_PAIRED} GROUP BY promotion_status
"""

PROMOTION_LIFT_BY_PROFILE = f"""
SELECT demand_profile, {rounded_ratio_sql("on_units", "on_days")} AS promotion_demand,
    {rounded_ratio_sql("off_units", "off_days")} AS non_promotion_demand,
    {rounded_ratio_sql("100 * (on_units * off_days - off_units * on_days)", "off_units * on_days")} AS observed_demand_lift_pct
FROM (
    SELECT demand_profile,
        sum(demand_units) FILTER (promotion_id IS NOT NULL) AS on_units,
        count(demand_units) FILTER (promotion_id IS NOT NULL) AS on_days,
        sum(demand_units) FILTER (promotion_id IS NULL) AS off_units,
        count(demand_units) FILTER (promotion_id IS NULL) AS off_days
    FROM {_PAIRED} JOIN products USING (product_id) GROUP BY ALL)
"""

MONTHLY_TREND = f"""
SELECT date_trunc('month', date)::DATE AS month, {_DEMAND}, {_LEDGER_UNITS}, {_LOST_UNITS}, {LOST_DEMAND_PCT}
FROM {LEDGER} GROUP BY ALL
"""

WEEKDAY_PATTERN = f"""
SELECT isodow(date)::INT AS weekday_number, strftime(date, '%a') AS weekday,
    {_mean_sql("demand_units")} AS avg_demand, {_mean_sql("units_sold")} AS avg_units_sold
FROM {LEDGER} GROUP BY ALL
"""

PROFILE_BEHAVIOUR = f"""
SELECT demand_profile, count(DISTINCT product_id) AS products, {_mean_sql("demand_units")} AS avg_daily_demand,
    stddev_samp(demand_units)::DECIMAL(20, 2) AS demand_stddev,
    (stddev_samp(demand_units) / nullif(avg(demand_units), 0))::DECIMAL(20, 3) AS coefficient_of_variation,
    {rounded_ratio_sql("100 * count(*) FILTER (demand_units = 0)", "count(*)")} AS zero_demand_pct
FROM {LEDGER} JOIN products USING (product_id) GROUP BY demand_profile
"""

STOCKOUT_HOTSPOTS = _top_n_sql(
    f"""SELECT store_id, product_id, city, category, subcategory, {_DEMAND}, {_LOST_UNITS},
        sum(stockout_flag)::BIGINT AS stockout_days,
        {rounded_ratio_sql("100 * sum(stockout_flag)", "count(*)")} AS stockout_day_pct, {LOST_DEMAND_PCT}
    FROM {LEDGER} JOIN stores USING (store_id) JOIN products USING (product_id)
    GROUP BY ALL HAVING lost_units > 0""",
    "lost_units DESC, store_id, product_id",
    20,
)

WORST_SERIES_TREND = f"""
SELECT {GRAIN}, demand_units,
    {rounded_ratio_sql("sum(demand_units) OVER week", "count(demand_units) OVER week")} AS demand_7d_rolling_avg
FROM {LEDGER} SEMI JOIN (
    SELECT store_id, product_id FROM {LEDGER} GROUP BY store_id, product_id
    ORDER BY sum(lost_sales) DESC NULLS LAST, store_id, product_id LIMIT 1
) USING (store_id, product_id)
WINDOW week AS (ORDER BY date ROWS 6 PRECEDING)
"""

_PACK = {
    "overall_performance": (OVERALL_PERFORMANCE, 6),
    "store_performance": (STORE_PERFORMANCE, 8),
    "top_products_by_revenue": (TOP_PRODUCTS_BY_REVENUE, 7),
    "top_products_by_lost_value": (TOP_PRODUCTS_BY_LOST_VALUE, 10),
    "category_performance": (CATEGORY_PERFORMANCE, 7),
    "promotion_comparison": (PROMOTION_COMPARISON, 6),
    "promotion_lift_by_profile": (PROMOTION_LIFT_BY_PROFILE, 4),
    "monthly_trend": (MONTHLY_TREND, 5),
    "weekday_pattern": (WEEKDAY_PATTERN, 4),
    "profile_behaviour": (PROFILE_BEHAVIOUR, 6),
    "stockout_hotspots": (STOCKOUT_HOTSPOTS, 11),
    "category_leaders": (CATEGORY_LEADERS, 5),
    "worst_series_trend": (WORST_SERIES_TREND, 5),
}
BUSINESS_REPORT_PACK = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, {column_count} AS column_count FROM ({sql})"
    for name, (sql, column_count) in _PACK.items()
)
