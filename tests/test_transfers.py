import random
from shelfcast.operators.transfers import plan_transfers
from tests.made_up import day, create_df

POSITIONS_SCHEMA = """date date, product_id string, city string, store_id string, stockout_risk string, current_inventory int,
    target_inventory double, recommended_replenishment long, estimated_replenishment_cost double"""


def test_highest_risk_order_is_filled_from_largest_surplus_in_same_city(spark):
    rows = [
        ("P1", "Alby", "large order", "MEDIUM", 5, 25.0, 20, None),
        ("P1", "Alby", "urgent", "HIGH", 0, 6.0, 6, 15.0),
        ("P1", "Alby", "rich", "LOW", 20, 9.5, 0, 0.0),
        ("P1", "Alby", "modest", "LOW", 7, 4.0, 0, 0.0),
        ("P1", "Alby", "at target", "LOW", 4, 3.2, 0, 0.0),
        ("P1", "Brill", "far away", "LOW", 99, 1.0, 0, 0.0),
        ("P2", "Alby", "rich", "LOW", 99, 1.0, 0, 0.0),
        ("P1", None, "nowhere", "LOW", 99, 1.0, 0, 0.0),
        ("P1", None, "nowhere else", "HIGH", 0, 9.0, 9, 9.0),
    ]
    transfers_df = plan_transfers(
        create_df(spark, POSITIONS_SCHEMA, [(day(0), *row) for row in rows])
    )
    assert sorted(row[3:] for row in transfers_df.collect()) == [
        ("modest", "large order", "MEDIUM", 3, None),
        ("rich", "large order", "MEDIUM", 4, None),
        ("rich", "urgent", "HIGH", 6, 15.0),
    ]
