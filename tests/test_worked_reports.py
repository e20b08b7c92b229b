"""Test data quality checks and reports against hand-calculated values for a small single-week dataset."""

from datetime import date
from decimal import Decimal

import pytest

from shelfcast.catalog import all_queries
from shelfcast.sources.schemas import (
    DAILY_SALES,
    INVENTORY,
    PRODUCTS,
    PROMOTIONS,
    STORES,
)
from tests.made_up import product, make_promotion, store, write_tables

QUERIES = all_queries()
THURSDAY = date(2025, 1, 30)
FRIDAY = date(2025, 1, 31)
SATURDAY = date(2025, 2, 1)
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)

# Value columns: opening stock, received, demand, sold, lost, closing stock and stockout flag.
# P2's opening stock on Friday is 1 less than its closing stock on Thursday.
LEDGER = [
    (THURSDAY, "S1", "P1", 6, 0, 4, 4, 0, 2, 0),
    (THURSDAY, "S1", "P1", 6, 0, 4, 4, 0, 2, 0),
    (FRIDAY, "S1", "P1", 2, 0, 5, 2, 3, 0, 1),
    (SATURDAY, "S1", "P1", 0, 8, 9, 8, 1, 0, 1),
    (THURSDAY, "S2", "P2", 20, 0, 2, 2, 0, 18, 0),
    (FRIDAY, "S2", "P2", 17, 0, 2, 2, 0, 14, 0),
    (THURSDAY, "S2", "P3", 5, 0, 0, 0, 0, None, 1),
    (FRIDAY, "S2", "P3", 5, 0, None, None, None, 5, None),
]
# Value columns: units, price, promotion and discount. P1 and P2 tie at a revenue of 20.
SALES = [
    (THURSDAY, "S1", "P1", 4, "2.00", None, "0"),
    (FRIDAY, "S1", "P1", 2, "2.00", None, "0"),
    (FRIDAY, "S1", "P1", 2, "2.00", None, "0"),
    (SATURDAY, "S1", "P1", 8, "1.00", "PR1", "0.50"),
    (THURSDAY, "S2", "P2", 2, "4.00", "PR1", "0"),
    (FRIDAY, "S2", "P2", 1, "4.00", None, "2"),
    (SATURDAY, "S2", "P2", 2, "4.00", "PR9", "0"),
    (THURSDAY, "S2", "P3", 0, None, None, "0"),
]
RICE = ("Pantry", "Rice", "stable")
BULBS = ("Home", "Bulbs", "intermittent")

EXPECTED = {
    "overall_performance": [(17, 32, 22, 4, 18.18, 7)],
    "store_performance": [
        ("S1", "Varnwick", "Express", 14, 20, 4, 22.22, 7),
        ("S2", None, "Express", 3, 12, 0, 0, 0),
    ],
    "top_products_by_revenue": [
        ("P1", *RICE, 14, 20, 1),
        ("P2", *RICE, 5, 20, 2),
        ("P3", *BULBS, 0, None, 3),
    ],
    "top_products_by_lost_value": [
        ("P1", *RICE, 18, 14, 4, 22.22, 7, 1),
        ("P2", *RICE, 4, 4, 0, 0, 0, 2),
        ("P3", *BULBS, 0, 0, 0, None, None, 3),
    ],
    "category_performance": [
        ("Pantry", 22, 18, 4, 18.18, 32, 7),
        ("Home", 0, 0, 0, None, None, None),
    ],
    "category_leaders": [
        ("Pantry", "P1", "Rice", 20, 1),
        ("Pantry", "P2", "Rice", 20, 1),
    ],
    "promotion_comparison": [
        ("Promotion", 2, 5.5, 5, 2.5, 9.09),
        ("No Promotion", 4, 2.75, 1.75, 2.67, 27.27),
    ],
    "promotion_lift_by_profile": [
        ("stable", 5.5, 3.67, 50),
        ("intermittent", None, 0, None),
    ],
    "monthly_trend": [(JANUARY, 13, 10, 3, 23.08), (FEBRUARY, 9, 8, 1, 11.11)],
    "weekday_pattern": [(4, "Thu", 2, 2), (5, "Fri", 3.5, 2), (6, "Sat", 9, 8)],
    "profile_behaviour": [
        ("stable", 2, 4.4, 2.88, 0.655, 0),
        ("intermittent", 1, 0, None, None, 50),
    ],
    "stockout_hotspots": [
        ("S1", "P1", "Varnwick", "Pantry", "Rice", 18, 4, 2, 66.67, 22.22, 1)
    ],
    "worst_series_trend": [
        (THURSDAY, "S1", "P1", 4, 4),
        (FRIDAY, "S1", "P1", 5, 4.5),
        (SATURDAY, "S1", "P1", 9, 6),
    ],
    "stockout_episodes": [
        ("S1", "P1", FRIDAY, SATURDAY, 2, 4, 7),
        ("S2", "P3", THURSDAY, THURSDAY, 1, 0, None),
    ],
    "stock_write_offs": [("S1", "P1", 2, 0, 0, 0, 0), ("S2", "P2", 1, 1, 1, 0, 3)],
    "stock_turnover": [
        ("Pantry", JANUARY, 49, 18, 5.44, 4, 0, 0, 0),
        ("Pantry", FEBRUARY, 0, 8, 0, 1, 0, 0, 0),
        ("Home", JANUARY, None, None, None, 2, 2, 1, 1),
    ],
    "abc_xyz_segments": [
        ("P1", "Pantry", 20, 50, "A", 7**0.5 / 6, "X"),
        ("P2", "Pantry", 20, 100, "A", 0, "X"),
        ("P3", "Home", None, 100, "C", None, None),
    ],
    "promotion_scorecard": [
        ("PR1", "S1", "P1", "price_cut", 0.5, 1, 9, 1, 8, 2, 4.5, 100),
        ("PR2", "S1", "P1", "price_cut", 0.5, 0, None, None, None, 2, 4.5, None),
    ],
}


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    sales_rows = [
        (*row[:4], row[4] and Decimal(row[4]), row[5], Decimal(row[6])) for row in SALES
    ]
    bulb_attrs = dict(
        zip(("category", "subcategory", "demand_profile"), BULBS), unit_cost=None
    )
    tables = {
        PRODUCTS: [
            product("P1", unit_cost=Decimal(1)),
            product("P2", unit_cost=Decimal(3)),
            product("P3", **bulb_attrs),
        ],
        STORES: [store("S1"), store("S2", city=None)],
        PROMOTIONS: [
            make_promotion("PR1", 31, 33, "0.50"),
            make_promotion("PR2", 31, 31, "0.50"),
        ],
        INVENTORY: [dict(zip(INVENTORY.columns, row)) for row in LEDGER],
        DAILY_SALES: [dict(zip(DAILY_SALES.columns, row)) for row in sales_rows],
    }
    return write_tables(tmp_path_factory.mktemp("week"), tables)


def normalize_rows(rows):
    numeric_types = int | float | Decimal
    return sorted(
        (
            [round(float(v), 9) if isinstance(v, numeric_types) else v for v in row]
            for row in rows
        ),
        key=repr,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(spark, week, name):
    assert normalize_rows(QUERIES[name](spark, week).collect()) == normalize_rows(
        EXPECTED[name]
    )
