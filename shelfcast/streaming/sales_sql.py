"""Batch DuckDB reference queries that define the expected results of the sales streams."""

from shelfcast.plans.common_sql import GRAIN, LEDGER, SALES
from shelfcast.plans.loading_sql import PARSE_SALES_UPLOADS

STREAM_SALES_UPSERT = f"""
WITH winners AS (
    SELECT parsed.* EXCLUDE (status) FROM ({PARSE_SALES_UPLOADS}) parsed JOIN sales_uploads USING (line_id)
    WHERE status = 'ok' QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY landed_at DESC, line_id DESC) = 1)
SELECT *, NULL::BIGINT AS line_id FROM {SALES} ANTI JOIN winners USING ({GRAIN})
UNION ALL BY NAME SELECT * FROM winners
"""

STREAM_SALES_RECONCILIATION = f"""
SELECT {GRAIN}, CASE
        WHEN book.date IS NULL THEN 'missing_inventory'
        WHEN till.date IS NULL THEN 'missing_sales'
        WHEN till.units_sold <> book.units_sold THEN 'units_differ' END AS issue,
    till.units_sold AS sales_units, book.units_sold AS inventory_units
FROM {SALES} till FULL JOIN {LEDGER} book USING ({GRAIN}) WHERE issue IS NOT NULL
"""
