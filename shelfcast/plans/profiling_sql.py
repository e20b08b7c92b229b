"""DuckDB SQL equivalents of the exact (non-approximate) demand profiling queries."""

from shelfcast.plans.common_sql import GRAIN, LEDGER, SALES

_MEASURES = """avg(demand_units) AS mean_demand, stddev_samp(demand_units) AS std_demand,
    100 * count(*) FILTER (demand_units = 0) / count(*) AS zero_demand_pct,
    sum(demand_units)::BIGINT AS total_demand, std_demand / nullif(mean_demand, 0) AS cv"""

DEMAND_PROFILING = f"SELECT store_id, product_id, {_MEASURES} FROM {LEDGER} GROUP BY store_id, product_id"

PANEL_SUMMARY = f"""
SELECT count(*) AS row_count, min(date) AS start_date, max(date) AS end_date, count(DISTINCT store_id) AS stores,
    count(DISTINCT product_id) AS products, count(DISTINCT (store_id, product_id)) AS series_count,
    sum(demand_units)::BIGINT AS total_demand, sum(units_sold)::BIGINT AS total_sold,
    sum(lost_sales)::BIGINT AS total_lost, sum(stockout_flag)::BIGINT AS stockout_rows,
    100 * avg(stockout_flag) AS stockout_rate_pct
FROM {LEDGER}
"""

PROFILE_DISTRIBUTION = """
SELECT demand_profile, count(*) AS products,
    row_number() OVER (ORDER BY count(*) DESC, demand_profile)::INT AS list_rank
FROM products WHERE demand_profile IS NOT NULL GROUP BY demand_profile
"""

STOCKOUT_CENSORING = f"""
SELECT count(*) AS stockout_rows, avg(demand_units) AS mean_demand, avg(units_sold) AS mean_sold,
    avg(lost_sales) AS mean_lost,
    median(100 * (demand_units::BIGINT - units_sold) / nullif(demand_units, 0)) AS median_understatement_pct,
    (SELECT nullif(corr(demand_units, units_sold), 'NaN') FROM {LEDGER}) AS demand_sales_correlation
FROM {LEDGER} WHERE stockout_flag = 1
"""

SERIES_DISTRIBUTION = f"WITH statistics AS ({DEMAND_PROFILING})" + " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, count(x) AS series_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
        min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
        quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95,
        max(x) AS max_value
    FROM (SELECT {measure} AS x FROM statistics)"""
    for measure in ("mean_demand", "cv", "zero_demand_pct")
)

DAILY_DEMAND_VS_SALES = f"""
SELECT date, sum(demand_units)::BIGINT AS demand_units, sum(units_sold)::BIGINT AS units_sold
FROM {LEDGER} GROUP BY date
"""

PRICE_ELASTICITY_FIT = f"""
WITH centred AS (
    SELECT product_id, ln(selling_price) - avg(ln(selling_price)) OVER series AS x,
        ln(demand_units) - avg(ln(demand_units)) OVER series AS y,
        selling_price > min(selling_price) OVER series AS differs
    FROM {LEDGER} JOIN {SALES} USING ({GRAIN}) WHERE demand_units > 0 AND selling_price > 0
    WINDOW series AS (PARTITION BY store_id, product_id))
SELECT product_id, count(*) AS observations,
    CASE WHEN count(*) >= 30 AND bool_or(differs) THEN -sum(x * y) / sum(x * x) END AS fitted_elasticity,
    price_elasticity AS catalog_elasticity
FROM centred JOIN products USING (product_id) GROUP BY product_id, price_elasticity
"""

ABC_XYZ_SEGMENTS = f"""
WITH takings AS (
    SELECT product_id, sum(units_sold * selling_price::DECIMAL(28, 2)) AS revenue FROM {SALES} GROUP BY product_id),
series AS (
    SELECT product_id, stddev_samp(demand_units) AS std, avg(demand_units) AS mean
    FROM {LEDGER} GROUP BY store_id, product_id),
spreads AS (SELECT product_id, sum(std) / nullif(sum(mean) FILTER (std NOT NULL), 0) AS cv FROM series GROUP BY ALL)
SELECT product_id, category, revenue, 100 * so_far::DOUBLE / nullif(total, 0) AS cumulative_revenue_pct,
    CASE WHEN so_far - earned < 0.8 * total THEN 'A' WHEN so_far - earned < 0.95 * total THEN 'B' ELSE 'C' END
        AS revenue_class,
    cv AS demand_cv, CASE WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1 THEN 'Y' WHEN cv > 1 THEN 'Z' END AS variability_class
FROM (
    SELECT *, greatest(revenue, 0) AS earned, sum(earned) OVER (ORDER BY revenue DESC, product_id) AS so_far,
        sum(earned) OVER () AS total
    FROM takings FULL JOIN spreads USING (product_id) LEFT JOIN products USING (product_id))
"""

PROFILE_STATISTICS = f"""
SELECT demand_profile, count(DISTINCT product_id) AS products, {_MEASURES}
FROM {LEDGER} JOIN products USING (product_id) GROUP BY demand_profile
"""

WEEKDAY_DEMAND = f"""
SELECT weekday, avg(demand_units) AS mean_demand
FROM (SELECT dayname(DATE '2024-01-01' + unnest(range(7))::INT) AS weekday)
LEFT JOIN {LEDGER} ON dayname(date) = weekday GROUP BY weekday
"""
