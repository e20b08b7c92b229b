"""The demand summaries in DuckDB SQL, recomputed from the full inventory ledger."""

from shelfcast.plans.common_sql import GRAIN, LEDGER, with_history

_WITH_NEXT_ROW = f"""(
    SELECT {GRAIN}, demand_units FROM {LEDGER}
    UNION ALL SELECT max(date) + 1, store_id, product_id, NULL FROM inventory GROUP BY store_id, product_id)"""

DEMAND_SUMMARIES = f"""
SELECT * EXCLUDE (date, demand_units)
FROM (
    SELECT store_id, product_id, max(date) AS last_date, count(*) AS ledger_rows, count(demand_units) AS demand_days,
        coalesce(sum(demand_units), 0)::BIGINT AS demand_total
    FROM {LEDGER} GROUP BY ALL)
JOIN {with_history(_WITH_NEXT_ROW)} USING (store_id, product_id)
WHERE date > last_date
"""
