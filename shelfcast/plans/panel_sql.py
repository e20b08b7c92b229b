"""DuckDB SQL equivalents of the daily analysis tables."""

from shelfcast.plans.common_sql import (
    GRAIN,
    LEDGER,
    PROMOTIONS,
    PLANS,
    SALES,
    SERIES_WINDOW,
    rounded_ratio_sql,
)

PANEL = f"""(
    SELECT ledger.*, selling_price, promotion_id, discount_pct, products.* EXCLUDE (product_id),
        stores.* EXCLUDE (store_id), (promotion_id IS NOT NULL)::INT AS is_promotion
    FROM {LEDGER} ledger LEFT JOIN {SALES} USING ({GRAIN})
    LEFT JOIN products USING (product_id) LEFT JOIN stores USING (store_id))"""

DEMAND_PANEL = f"SELECT *, dayname(date) AS weekday, strftime(date, '%Y-%m') AS year_month FROM {PANEL}"

DENSE_DEMAND_PANEL = f"""
WITH spans AS (SELECT store_id, product_id, min(date) AS first_day, max(date) AS last_day FROM inventory GROUP BY ALL),
days AS (SELECT *, DATE '2024-01-01' + unnest(range(731))::INT AS date FROM spans)
SELECT {GRAIN}, coalesce(ledger.demand_units, 0) AS demand_units, ledger.demand_units IS NULL AS is_filled,
    date BETWEEN first_day AND last_day AS is_listed
FROM days LEFT JOIN {LEDGER} ledger USING ({GRAIN})
"""

ACTIVE_PROMOTIONS = f"""
SELECT {GRAIN}, promotion_id, discount_pct FROM (
    SELECT *, start_date + unnest(range(end_date - start_date + 1))::INT AS date FROM {PROMOTIONS}
    WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND discount_pct BETWEEN 0 AND 1)
QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY discount_pct DESC, promotion_id) = 1
"""

PROMOTION_PRICES = f"""
SELECT date, sale.store_id, sale.product_id, offer.promotion_id AS due_promotion_id,
    coalesce(offer.discount_pct, 0)::DECIMAL(5, 2) AS due_discount_pct,
    round(base_price * (1 - due_discount_pct), 2)::DECIMAL(10, 2) AS due_price,
    (selling_price - due_price)::DECIMAL(11, 2) AS price_gap
FROM {SALES} sale
LEFT JOIN products USING (product_id)
LEFT JOIN {PROMOTIONS} offer ON offer.store_id = sale.store_id AND offer.product_id = sale.product_id
    AND date BETWEEN start_date AND end_date AND offer.discount_pct BETWEEN 0 AND 1
QUALIFY row_number() OVER (
    PARTITION BY date, sale.store_id, sale.product_id ORDER BY offer.discount_pct DESC, offer.promotion_id) = 1
"""

PROMOTION_SCORECARD = f"""
WITH days AS MATERIALIZED (
    SELECT {GRAIN}, demand_units, lost_sales, active.promotion_id AS in_force,
        till.units_sold * selling_price::DECIMAL(28, 2) AS takings
    FROM {LEDGER} LEFT JOIN ({ACTIVE_PROMOTIONS}) active USING ({GRAIN}) LEFT JOIN {SALES} till USING ({GRAIN})
    WHERE demand_units IS NOT NULL)
SELECT promotion_id, store_id, product_id, promotion_type, discount_pct, count(*) FILTER (own) AS observed_days,
    (sum(demand_units) FILTER (own))::BIGINT AS demand_units, (sum(lost_sales) FILTER (own))::BIGINT AS lost_units,
    sum(takings) FILTER (own) AS revenue, count(*) FILTER (earlier) AS baseline_days,
    avg(demand_units) FILTER (earlier) AS baseline_daily_demand,
    100 * (avg(demand_units) FILTER (own) / nullif(baseline_daily_demand, 0) - 1) AS observed_demand_lift_pct
FROM (
    SELECT *, in_force = promotion_id AS own, in_force IS NULL AND start_date - date BETWEEN 1 AND 28 AS earlier
    FROM {PROMOTIONS} LEFT JOIN days USING (store_id, product_id)
    WHERE store_id || product_id IS NOT NULL AND end_date - start_date IS NOT NULL AND discount_pct BETWEEN 0 AND 1)
GROUP BY promotion_id, store_id, product_id, promotion_type, discount_pct
"""

STOCK_LEDGER_ROLLFORWARD = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT {GRAIN}, greatest(opening_stock, 0)::BIGINT AS first_stock,
        greatest(received_units, 0)::BIGINT AS received_units, greatest(demand_units, 0)::BIGINT AS demand_units,
        row_number() OVER ({SERIES_WINDOW}) AS n
    FROM {LEDGER}),
openings AS (
    SELECT store_id, product_id, n, first_stock AS opening_stock FROM moves WHERE n = 1
    UNION ALL
    SELECT store_id, product_id, n + 1, greatest(opening_stock + received_units - demand_units, 0)
    FROM openings JOIN moves USING (store_id, product_id, n))
SELECT {GRAIN}, opening_stock, received_units, demand_units,
    least(demand_units, opening_stock + received_units) AS units_sold, demand_units - units_sold AS lost_sales,
    opening_stock + received_units - units_sold AS closing_stock, (lost_sales > 0)::INT AS stockout_flag
FROM moves JOIN openings USING (store_id, product_id, n)
"""

STOCKOUT_EPISODES = f"""
WITH days AS (
    SELECT {GRAIN}, lost_sales, selling_price, (date - lag(date) OVER ({SERIES_WINDOW})) IS DISTINCT FROM 1 AS begins
    FROM {LEDGER} LEFT JOIN {SALES} USING ({GRAIN}) WHERE stockout_flag = 1)
SELECT store_id, product_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS stockout_days,
    sum(lost_sales)::BIGINT AS lost_units,
    sum(lost_sales * selling_price::DECIMAL(28, 2)) AS estimated_lost_sales_value
FROM (SELECT *, sum(begins::INT) OVER ({SERIES_WINDOW}) AS episode FROM days)
GROUP BY store_id, product_id, episode
"""

STOCK_WRITE_OFFS = f"""
SELECT store_id, product_id, count(*) AS nights_compared, count(*) FILTER (closing > opening_stock) AS write_off_nights,
    sum(greatest(closing - opening_stock, 0))::BIGINT AS written_off_units,
    sum(greatest(opening_stock - closing, 0))::BIGINT AS found_units,
    (written_off_units * unit_cost)::DECIMAL(38, 2) AS written_off_cost
FROM {LEDGER}
JOIN (SELECT date + 1 AS date, store_id, product_id, closing_stock::BIGINT AS closing FROM {LEDGER}) USING ({GRAIN})
LEFT JOIN products USING (product_id)
WHERE closing - opening_stock IS NOT NULL GROUP BY store_id, product_id, unit_cost
"""

STOCK_TURNOVER = f"""
SELECT category, month, {rounded_ratio_sql("stock_value", "days")} AS average_stock_value, cost_of_sales,
    {rounded_ratio_sql("stock_value", "cost_of_sales")} AS days_of_supply, ledger_days, COLUMNS('days_without_.*')
FROM (
    SELECT category, date_trunc('month', date)::DATE AS month,
        count(DISTINCT date) FILTER (closing_stock IS NOT NULL AND unit_cost IS NOT NULL) AS days,
        sum(closing_stock * unit_cost::DECIMAL(28, 2)) AS stock_value,
        sum(units_sold * unit_cost::DECIMAL(28, 2)) AS cost_of_sales,
        count(*) AS ledger_days, count(*) - count(unit_cost) AS days_without_cost,
        count(*) - count(closing_stock) AS days_without_stock, count(*) - count(units_sold) AS days_without_sales
    FROM {LEDGER} LEFT JOIN products USING (product_id) GROUP BY ALL)
"""

STOCK_EXPIRY_RISK = f"""
WITH RECURSIVE stock AS (
    SELECT {GRAIN}, closing_stock FROM {LEDGER} WHERE date = (SELECT max(date) FROM inventory) AND closing_stock > 0),
receipts AS (
    SELECT store_id, product_id, date AS received_date,
        if(row_number() OVER ({SERIES_WINDOW}) = 1, 2147483647, greatest(received_units, 0)) AS units
    FROM {LEDGER}),
held AS (
    SELECT *, sum(units) OVER (PARTITION BY store_id, product_id ORDER BY received_date DESC) AS covered,
        (least(covered, closing_stock) - least(covered - units, closing_stock))::BIGINT AS units_on_hand
    FROM stock JOIN receipts USING (store_id, product_id)),
lots AS (
    SELECT *, CASE WHEN shelf_life_days > 0 THEN received_date + shelf_life_days END AS expiry_date,
        row_number() OVER (PARTITION BY store_id, product_id ORDER BY received_date) AS age_rank
    FROM held LEFT JOIN products USING (product_id) LEFT JOIN {PLANS} USING ({GRAIN}) WHERE units_on_hand > 0),
selling AS (
    SELECT store_id, product_id, 0::BIGINT AS age_rank, 0::DECIMAL(30, 2) AS sold, 0::DECIMAL(30, 2) AS sold_before
    FROM stock
    UNION ALL
    SELECT store_id, product_id, lots.age_rank, least(
            units_on_hand, greatest(greatest(planned_demand, 0) * (expiry_date - date) - sold - sold_before, 0)),
        selling.sold + sold_before
    FROM selling JOIN lots USING (store_id, product_id) WHERE lots.age_rank = selling.age_rank + 1)
SELECT {GRAIN}, received_date, expiry_date, units_on_hand,
    CASE WHEN expiry_date <= date OR (expiry_date IS NOT NULL AND planned_demand IS NOT NULL)
        THEN units_on_hand - sold END::DECIMAL(18, 2) AS units_at_risk,
    (units_at_risk::DECIMAL(28, 2) * unit_cost)::DECIMAL(38, 4) AS cost_at_risk
FROM lots JOIN selling USING (store_id, product_id, age_rank)
"""

DEMAND_SPIKE_CLEANSING = f"""
WITH ordinary AS (
    SELECT {GRAIN}, demand_units FROM {LEDGER}
    ANTI JOIN (FROM daily_sales WHERE promotion_id IS NOT NULL) USING ({GRAIN}) WHERE demand_units > 0),
measured AS (
    SELECT *, (count(*) OVER earlier)::INT AS history_days, median(demand_units::DOUBLE) OVER earlier AS typical_demand,
        mad(demand_units::DOUBLE) OVER earlier AS demand_spread
    FROM ordinary
    WINDOW earlier AS ({SERIES_WINDOW} RANGE BETWEEN INTERVAL 56 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, floor(typical_demand + 10 * greatest(demand_spread, 1))::INT AS cleaned_demand
FROM measured WHERE history_days >= 14 AND demand_units > typical_demand + 10 * greatest(demand_spread, 1)
"""
