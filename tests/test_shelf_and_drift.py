"""Test stock expiry risk, demand spike capping and input drift against hand-calculated values."""

import math
from decimal import Decimal

import pytest
from shelfcast.plans import panel
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import DAILY_SALES, DEMAND_PLANS, INVENTORY, PRODUCTS
from tests.made_up import column, day, product, series, create_df, write_tables


def test_expired_units_do_not_consume_demand_for_newer_lots(spark, tmp_path):
    receipts = {
        "received_units": [3, 0, None, -4, 0, 10, 0, 2, 0, 20],
        "closing_stock": [0] * 9 + [40],
    }
    inventory_rows = [
        row
        for store_id in ("planned", "unplanned")
        for row in series(store_id, **receipts)
    ]
    inventory_rows += series(
        "covered", received_units=[9, 9, 9], closing_stock=[1, 1, 10], first=day(7)
    )
    demand_plans = series("planned", first=day(9), planned_demand=[Decimal("2.50")])
    tables = {
        INVENTORY: inventory_rows * 2,
        DEMAND_PLANS: demand_plans,
        PRODUCTS: [product("P1", shelf_life_days=6)],
    }
    lots_df = panel.stock_expiry_risk(spark, write_tables(tmp_path, tables))
    assert sorted(
        lots_df.select(
            "store_id", "received_date", "units_on_hand", "cost_at_risk"
        ).collect()
    ) == [
        ("covered", day(8), 1, None),
        ("covered", day(9), 9, None),
        *[
            ("planned", day(n), *values)
            for n, values in {0: (8, 16), 5: (10, 10), 7: (2, 0), 9: (20, 24)}.items()
        ],
        *[
            ("unplanned", day(n), units, 16 if n == 0 else None)
            for n, units in {0: 8, 5: 10, 7: 2, 9: 20}.items()
        ],
    ]


def test_caps_only_non_promotional_spikes_with_sufficient_history(
    spark, tmp_path, output
):
    baseline = [2, 5] * 7
    histories = {
        "at the limit": [*baseline, 18],
        "promoted": [*baseline, 99],
        "short": [*baseline[1:], 0, None, -1, 99],
        "spike": [*baseline, 19],
    }
    inventory_rows = [
        row
        for store_id, demand in histories.items()
        for row in series(store_id, demand_units=demand)
    ]
    inventory_rows += series("stale", demand_units=baseline) + series(
        "stale", first=day(57), demand_units=[99]
    )
    sales_rows = series("promoted", first=day(14), promotion_id=["PR1"])
    source_dir = write_tables(
        tmp_path / "source", {INVENTORY: inventory_rows * 2, DAILY_SALES: sales_rows}
    )
    spikes_df = panel.demand_spike_cleansing(spark, source_dir, output)
    assert spikes_df.collect() == [(day(14), "spike", "P1", 19, 14, 3.5, 1.5, 18)]
    history_df = OutputFolder(spark, output).read("cleaned_demand_history")
    expected = [
        18 if row["demand_units"] == 19 else row["demand_units"]
        for row in inventory_rows
    ]
    assert column(history_df, "cleaned_demand", "store_id", "date") == expected
