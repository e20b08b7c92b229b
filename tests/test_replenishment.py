import math

import pytest

from shelfcast.operators import replenishment
from shelfcast.sources.schemas import PRODUCTS
from tests.made_up import column, day, create_table_df, product, create_df

FORECAST_SCHEMA = "date date, store_id string, product_id string, prediction double"


def test_order_quantity_and_stockout_risk_at_boundary_values(spark):
    # Each case is ((forecast, demand std, stock), (reorder point, target inventory, order quantity, risk, days of cover)).
    cases = {
        "half rounds to even": ((10.0, 5.0, 30), (56.5, 126.5, 96, "HIGH", 3)),
        "stock equals lead demand": ((10.0, 5.0, 40), (56.5, 126.5, 86, "MEDIUM", 4)),
        "above the reorder point": ((10.0, 5.0, 57), (56.5, 126.5, 0, "LOW", 5.7)),
        "at the reorder point": ((10.0, 0.0, 40), (40, 110, 70, "LOW", 4)),
        "negative forecast": ((-2.0, 0.0, 5), (0, 0, 0, "LOW", math.inf)),
        "negative stock": ((0.0, 0.0, -3), (0, 0, 3, "HIGH", math.inf)),
    }
    input_df = create_df(
        spark,
        f"{FORECAST_SCHEMA}, demand_rolling_std_28 double, closing_stock int",
        [(day(0), name, "P1", *inputs) for name, (inputs, _) in cases.items()],
    )
    snapshot_df = replenishment.build_decision_snapshot(
        input_df, input_df, create_table_df(spark, PRODUCTS, [product("P1")]), day(0)
    )
    columns = ["reorder_point", "target_inventory", "recommended_replenishment"]
    columns += ["stockout_risk", "inventory_coverage_days"]
    actual = {
        row[0]: row[1:]
        for row in replenishment.recommend_orders(snapshot_df)
        .select("store_id", *columns)
        .collect()
    }
    assert actual == {name: expected for name, (_, expected) in cases.items()}
