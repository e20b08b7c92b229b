"""DuckDB SQL equivalents of the data loading pipelines."""

from shelfcast.plans import quality_sql

TABLES = ("products", "stores", "promotions", "daily_sales", "inventory")

_KNOWN_SERIES = """store_id IN (SELECT store_id FROM judged_stores WHERE valid)
    AND product_id IN (SELECT product_id FROM judged_products WHERE valid)"""

# CTEs that flag each table's deduplicated rows as ``valid`` (quality rules) and ``linked`` (referential integrity).
VALIDATION_CTES = f"""
judged_products AS (SELECT *, len(rules) = 0 AS valid, true AS linked FROM {quality_sql.CHECKED_PRODUCTS}),
judged_stores AS (SELECT *, len(rules) = 0 AS valid, true AS linked FROM {quality_sql.CHECKED_STORES}),
judged_promotions AS (
    SELECT *, len(rules) = 0 AS valid, {_KNOWN_SERIES} AS linked FROM {quality_sql.CHECKED_PROMOTIONS}),
judged_inventory AS (SELECT *, len(rules) = 0 AS valid, {_KNOWN_SERIES} AS linked FROM {quality_sql.CHECKED_LEDGER}),
judged_daily_sales AS (
    SELECT *, len(rules) = 0 AS valid, {_KNOWN_SERIES} AND (promotion_id IS NULL
        OR promotion_id IN (SELECT promotion_id FROM judged_promotions WHERE valid AND linked)) AS linked
    FROM {quality_sql.CHECKED_SALES})
"""

LOAD_WITH_QUARANTINE = f"WITH {VALIDATION_CTES}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
        (SELECT count(*) FROM {table}) - count(*) AS repeated_rows, count(*) FILTER (NOT valid) AS invalid_rows,
        count(*) FILTER (valid AND NOT linked) AS orphan_rows, count(*) FILTER (valid AND linked) AS rows_loaded
    FROM judged_{table}""" for table in TABLES)

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",\r\n]*)'
_LINE_PATTERN = "^" + ",".join([_FIELD_PATTERN] * 7) + "$"
_RAW_FIELDS = ", ".join(
    f"regexp_extract(line, '{_LINE_PATTERN}', {n}) AS raw{n}" for n in range(1, 8)
)
_FIELDS = ", ".join(
    f"""nullif(CASE WHEN raw{n} LIKE '"%' THEN replace(raw{n}[2:-2], '""', '"') ELSE raw{n} END, '') AS f{n}"""
    for n in range(1, 8)
)

PARSE_SALES_UPLOADS = rf"""
WITH lines AS (
    SELECT line_id, regexp_replace(regexp_replace(raw_line, '^\x{{FEFF}}', ''), '\r$', '') AS line FROM sales_uploads),
split AS (
    SELECT line_id, regexp_matches(line, '{_LINE_PATTERN}') AS well_formed, {_RAW_FIELDS}
    FROM lines WHERE line <> '' AND NOT starts_with(line, 'date,')),
typed AS (
    SELECT *, try_cast(f1 AS DATE) AS date, f2 AS store_id, f3 AS product_id, try_cast(f4 AS INT) AS units_sold,
        try_cast(f5 AS DECIMAL(10, 2)) AS selling_price, f6 AS promotion_id,
        try_cast(f7 AS DECIMAL(5, 2)) AS discount_pct
    FROM (SELECT line_id, well_formed, {_FIELDS} FROM split)),
judged AS (
    SELECT line_id, CASE
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN NOT regexp_full_match(f1, '\d{{4}}-\d\d-\d\d') OR f1 LIKE '0000%' OR (f1 IS NOT NULL AND date IS NULL)
            OR NOT regexp_full_match(f4, '-?\d{{1,9}}') OR NOT regexp_full_match(f5, '-?\d{{1,8}}(\.\d\d?)?')
            OR NOT regexp_full_match(f7, '-?\d{{1,3}}(\.\d\d?)?') THEN 'bad_type'
        WHEN (f1 || f2 || f3 || f4 || f5 || f7) IS NULL OR units_sold < 0 OR selling_price < 0
            OR discount_pct NOT BETWEEN 0 AND 1 THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM typed)
SELECT judged.line_id, status, date, store_id, product_id, units_sold, selling_price, promotion_id, discount_pct
FROM judged LEFT JOIN typed ON typed.line_id = CASE WHEN status = 'ok' THEN judged.line_id END
"""

SQL_WAREHOUSE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {name}))::INT AS column_count"""
    for name in ("products", "stores", "promotions", "daily_sales", "inventory")
)
