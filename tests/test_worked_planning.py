"""Test rule selection, price elasticity, service factors and supplier plans against hand-calculated values."""

from decimal import Decimal

import pytest
from shelfcast.plans import evaluation, profiling
from shelfcast.settings import Periods
from shelfcast.sources.schemas import (
    DAILY_SALES,
    DEMAND_PLANS,
    INVENTORY,
    PRODUCTS,
    STORES,
)
from tests.made_up import day, product, series, store, write_tables


def test_selects_rule_with_lowest_validation_error_and_breaks_ties_by_rule_order(
    spark, tmp_path
):
    histories = {
        "weekly": [9, 0, 0, 0, 0, 0, 0] * 2,
        "rising": list(range(14)),
        "nothing": [0] * 14,
    }
    inventory_rows = [
        row
        for store_id, demand in histories.items()
        for row in series(store_id, demand_units=demand)
    ]
    periods = Periods(day(7), day(11), day(13))
    best_rules_df = evaluation.best_rule_per_series(
        spark, write_tables(tmp_path, {INVENTORY: inventory_rows}), periods
    )
    assert sorted(best_rules_df.collect()) == [
        ("nothing", "P1", "Previous Day", 0.0, 3, 0.0, None),
        ("rising", "P1", "Previous Day", 1.0, 3, 1.0, 300 / 36),
        ("weekly", "P1", "Seasonal Naive (7d)", 0.0, 3, 0.0, None),
    ]


def test_elasticity_is_two_when_demand_quadruples_at_half_price_regardless_of_store_size(
    spark, tmp_path
):
    cases = [
        ("S1", "P1", [8, 4], [1, 4]),
        ("S2", "P1", [20, 10], [50, 200]),
        ("S1", "P2", [8, 8], [1, 4]),
    ]
    tables = {PRODUCTS: [product("P1"), product("P2")], INVENTORY: [], DAILY_SALES: []}
    for store_id, product_id, prices, demands in cases:
        tables[INVENTORY] += series(
            store_id, product_id, demand_units=demands * 15 + [0]
        )
        tables[DAILY_SALES] += series(
            store_id,
            product_id,
            selling_price=[Decimal(price) for price in prices * 16],
        )
    elasticities = sorted(
        profiling.price_elasticity_fit(spark, write_tables(tmp_path, tables)).collect()
    )
    assert elasticities == [("P1", 60, pytest.approx(2), 1), ("P2", 30, None, 1)]
