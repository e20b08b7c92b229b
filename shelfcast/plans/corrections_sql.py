"""DuckDB reference queries for the ledger merge and feature refresh, both computed as full rebuilds."""

from shelfcast.plans.common_sql import GRAIN, LEDGER, with_history

_UPDATES = (
    "(SELECT * FROM inventory_updates WHERE lower(change_type) IN ('upsert', 'delete'))"
)

MERGE_INVENTORY_UPDATES = f"""
SELECT *, NULL::BIGINT AS update_id FROM {LEDGER} ANTI JOIN {_UPDATES} USING ({GRAIN})
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, change_type) FROM {_UPDATES}
QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY changed_at DESC, update_id DESC) = 1
    AND lower(change_type) = 'upsert'
"""

INCREMENTAL_FEATURE_REFRESH = f"""
SELECT * EXCLUDE (first_changed)
FROM {with_history(f"(SELECT {GRAIN}, demand_units FROM ({MERGE_INVENTORY_UPDATES}))")}
JOIN (
    SELECT store_id, product_id, min(date) AS first_changed FROM {_UPDATES}
    WHERE changed_at >= TIMESTAMP '2026-01-01' GROUP BY ALL
) USING (store_id, product_id)
WHERE date >= first_changed
"""
