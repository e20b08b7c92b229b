"""The data quality results in DuckDB SQL."""

from shelfcast.plans.common_sql import (
    GRAIN,
    LEDGER,
    LOST_DEMAND_PCT,
    PROMOTIONS,
    SALES,
    SERIES_WINDOW,
    rounded_ratio_sql,
)


def _rule_violations_sql(
    table: str,
    required_columns: str,
    max_lengths: dict[str, int],
    extra_rules: dict[str, str],
) -> str:
    """Build a subquery of the table's distinct rows, with each row's violations listed in ``rules``."""
    rules = {
        f"null:{column}": f"{column} IS NULL" for column in required_columns.split()
    }
    rules |= {
        f"length:{column}": f"length({column}) > {limit}"
        for column, limit in max_lengths.items()
    } | extra_rules
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END" for name, condition in rules.items()
    )
    return f"(SELECT *, list_distinct([{case_exprs}]) AS rules FROM (SELECT DISTINCT * FROM {table}))"


CHECKED_PRODUCTS = _rule_violations_sql(
    "products",
    "product_id category subcategory demand_profile unit_cost base_price shelf_life_days supplier_id "
    "lead_time_days base_daily_demand price_elasticity",
    {
        "product_id": 10,
        "category": 50,
        "subcategory": 50,
        "demand_profile": 30,
        "supplier_id": 10,
    },
    {
        **{
            f"range:{name}": f"{name} <= 0"
            for name in "unit_cost base_price shelf_life_days lead_time_days".split()
        },
        **{
            f"range:{name}": f"{name} < 0"
            for name in ("base_daily_demand", "price_elasticity")
        },
        "value:demand_profile": (
            "demand_profile NOT IN ('stable', 'seasonal', 'trending', 'intermittent', 'promotion_sensitive')"
        ),
        "price_not_above_cost": "base_price <= unit_cost",
    },
)
CHECKED_STORES = _rule_violations_sql(
    "stores",
    "store_id city store_type size_sqft demand_multiplier",
    {"store_id": 10, "city": 50, "store_type": 30},
    {
        "range:size_sqft": "size_sqft <= 0",
        "range:demand_multiplier": "demand_multiplier <= 0",
        "value:store_type": "store_type NOT IN ('Express', 'Supermarket', 'Hypermarket')",
    },
)
CHECKED_PROMOTIONS = _rule_violations_sql(
    "promotions",
    "promotion_id product_id store_id start_date end_date discount_pct promotion_type",
    {"promotion_id": 20, "product_id": 10, "store_id": 10, "promotion_type": 50},
    {
        "range:discount_pct": "discount_pct NOT BETWEEN 0 AND 1",
        "end_before_start": "end_date < start_date",
    },
)
CHECKED_SALES = _rule_violations_sql(
    "daily_sales",
    "date store_id product_id units_sold selling_price discount_pct",
    {"store_id": 10, "product_id": 10, "promotion_id": 20},
    {
        "range:units_sold": "units_sold < 0",
        "range:selling_price": "selling_price < 0",
        "range:discount_pct": "discount_pct NOT BETWEEN 0 AND 1",
    },
)
_QUANTITIES = (
    "opening_stock received_units demand_units units_sold lost_sales closing_stock"
)
CHECKED_LEDGER = _rule_violations_sql(
    "inventory",
    f"date store_id product_id {_QUANTITIES} stockout_flag",
    {"store_id": 10, "product_id": 10},
    {
        **{f"range:{name}": f"{name} < 0" for name in _QUANTITIES.split()},
        "range:stockout_flag": "stockout_flag NOT IN (0, 1)",
        "sold_above_demand": "units_sold > demand_units",
        "sold_above_stock": "units_sold > opening_stock::BIGINT + received_units",
        "lost_sales_identity": "lost_sales <> demand_units::BIGINT - units_sold",
        "closing_stock_identity": "closing_stock <> opening_stock::BIGINT + received_units - units_sold",
        "stockout_flag_identity": "(lost_sales > 0 AND stockout_flag <> 1) OR (lost_sales <= 0 AND stockout_flag <> 0)",
    },
)

MASTER_RULE_VIOLATIONS = f"""
SELECT 'products' AS table_name, product_id AS row_id, unnest(rules) AS rule FROM {CHECKED_PRODUCTS}
UNION ALL SELECT 'stores', store_id, unnest(rules) FROM {CHECKED_STORES}
UNION ALL SELECT 'promotions', promotion_id, unnest(rules) FROM {CHECKED_PROMOTIONS}
"""

FACT_RULE_VIOLATIONS = f"""
SELECT 'daily_sales' AS table_name, {GRAIN}, unnest(rules) AS rule FROM {CHECKED_SALES}
UNION ALL SELECT 'inventory', {GRAIN}, unnest(rules) FROM {CHECKED_LEDGER}
"""

DUPLICATE_KEYS = f"""
SELECT table_name, row_key, count(*) AS copies FROM (
    SELECT 'products' AS table_name, product_id AS row_key FROM products
    UNION ALL SELECT 'stores', store_id FROM stores
    UNION ALL SELECT 'promotions', promotion_id FROM promotions
    UNION ALL SELECT 'daily_sales', concat_ws('|', {GRAIN}) FROM daily_sales
    UNION ALL SELECT 'inventory', concat_ws('|', {GRAIN}) FROM inventory)
GROUP BY ALL HAVING copies > 1
"""

_FOREIGN_KEYS = [
    *[
        (table, column, parent)
        for table in ("promotions", "daily_sales", "inventory")
        for column, parent in (("store_id", "stores"), ("product_id", "products"))
    ],
    ("daily_sales", "promotion_id", "promotions"),
]
ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS child_rows
    FROM (SELECT DISTINCT * FROM {table}) ANTI JOIN {parent} USING ({column})
    WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, parent in _FOREIGN_KEYS
)

_PROMOTED_SALES = f"{SALES} sale JOIN {PROMOTIONS} offer USING (promotion_id)"
_VIOLATING_ROWS = {
    "duplicate_groups": f"(SELECT 1 FROM daily_sales GROUP BY {GRAIN} HAVING count(*) > 1)",
    "sales_without_inventory": f"{SALES} ANTI JOIN inventory USING ({GRAIN})",
    "inventory_without_sales": f"{LEDGER} ANTI JOIN daily_sales USING ({GRAIN})",
    "units_sold_mismatches": f"{SALES} s JOIN {LEDGER} l USING ({GRAIN}) WHERE s.units_sold <> l.units_sold",
    "inventory_equation_violations": f"{CHECKED_LEDGER} WHERE list_contains(rules, 'closing_stock_identity')",
    "lost_sales_violations": f"{CHECKED_LEDGER} WHERE list_contains(rules, 'lost_sales_identity')",
    "stockout_flag_violations": f"{LEDGER} WHERE stockout_flag <> coalesce(lost_sales > 0, false)::INT",
    "invalid_sales_rows": f"{SALES} WHERE least(units_sold, selling_price, discount_pct, 1 - discount_pct) < 0",
    "invalid_promotion_references": f"{SALES} ANTI JOIN promotions USING (promotion_id) WHERE promotion_id IS NOT NULL",
    "invalid_promotion_dates": f"{_PROMOTED_SALES} WHERE date NOT BETWEEN start_date AND end_date",
    "promotion_scope_mismatches": (
        f"{_PROMOTED_SALES} WHERE NOT (sale.store_id = offer.store_id AND sale.product_id = offer.product_id)"
    ),
}
DATA_QUALITY_CHECKS = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS violations, count(*) = 0 AS passed FROM {from_clause}"
    for name, from_clause in _VIOLATING_ROWS.items()
)

_STORED_COUNTS = ", ".join(
    f"(SELECT count(*) FROM {table}) AS stored_{table}"
    for table in ("products", "stores", "promotions", "daily_sales", "inventory")
)
DATA_COVERAGE_SUMMARY = f"""
SELECT {_STORED_COUNTS}, * FROM (
    SELECT min(date) AS start_date, max(date) AS end_date, count(DISTINCT date) AS distinct_days,
        count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products, count(*) AS total_sales_rows,
        count(promotion_id) AS promotional_rows,
        {rounded_ratio_sql("100 * count(promotion_id)", "count(*)")} AS promotion_coverage_pct
    FROM {SALES})
POSITIONAL JOIN (
    SELECT sum(demand_units)::BIGINT AS total_demand, sum(units_sold)::BIGINT AS total_units_sold,
        sum(lost_sales)::BIGINT AS total_lost_sales, sum(stockout_flag)::BIGINT AS stockout_rows, {LOST_DEMAND_PCT},
        {rounded_ratio_sql("100 * sum(stockout_flag)", "count(stockout_flag)")} AS stockout_rate_pct
    FROM {LEDGER})
"""

PANEL_COMPLETENESS = f"""
SELECT store_id, product_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days_present,
    last_date - first_date + 1 - days_present AS missing_days, greatest(max(step) - 1, 0) AS longest_gap_days,
    count(*) - days_present AS repeated_rows,
    repeated_rows = 0 AND days_present = (SELECT max(date) - min(date) + 1 FROM inventory) AS is_complete
FROM (SELECT *, date - lag(date) OVER ({SERIES_WINDOW}) AS step FROM inventory)
GROUP BY store_id, product_id
"""
