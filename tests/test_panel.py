from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.ledger import rebuild_ledger
from shelfcast.operators.panel import build_panel, densify, with_lookback
from shelfcast.sources.schemas import (
    DAILY_SALES,
    INVENTORY,
    PANEL_TABLES,
    PRODUCTS,
    STORES,
)
from tests.made_up import column, day, create_table_df, product, series, store


@pytest.mark.parametrize(
    ("table", "row", "message"),
    [
        (INVENTORY, series(demand_units=[2])[0], "differing rows of inventory"),
        (DAILY_SALES, series(units_sold=[2])[0], "differing rows of daily_sales"),
        (PRODUCTS, product("P1"), "products repeats the key P1"),
        (STORES, store("S1"), "stores repeats the key S1"),
    ],
)
def test_build_panel_rejects_inputs_that_cause_join_fanout(spark, table, row, message):
    rows_by_table = {
        INVENTORY: series(demand_units=[1]),
        DAILY_SALES: series(units_sold=[1]),
        PRODUCTS: [product("P1")],
        STORES: [store("S1")],
    }
    rows_by_table[table].append(row)
    with pytest.raises(Exception, match=message):
        build_panel(
            *[
                create_table_df(spark, spec, rows_by_table[spec])
                for spec in PANEL_TABLES
            ]
        ).collect()


def test_densify_fills_gaps_and_ignores_rows_outside_date_range(spark):
    rows = series(demand_units=[9, 9, 4, 9, None, -1])
    inventory_rows = [
        rows[0],
        rows[2],
        rows[4],
        rows[5],
        *series("later", first=day(50), demand_units=[1]),
    ]
    dense_rows = (
        densify(create_table_df(spark, INVENTORY, inventory_rows), day(1), day(6))
        .orderBy("store_id", "date")
        .collect()
    )
    assert [row.date for row in dense_rows] == [day(n) for n in range(1, 7)] * 2
    assert [row.demand_units for row in dense_rows] == [0, 4, 0, 0, -1, 0] + [0] * 6
    assert [row.is_filled for row in dense_rows] == [
        True,
        False,
        True,
        True,
        False,
        True,
    ] + [True] * 6
    assert [row.is_listed for row in dense_rows] == [True] * 5 + [False] * 7


def test_lookback_spans_gaps_and_prunes_older_dense_history(spark):
    dense_rows = series("dense", demand_units=[1] * 100)
    sparse_rows = series("gapped", demand_units=[1] * 5) + series(
        "gapped", first=day(97), demand_units=[1] * 3
    )
    inactive_rows = series("ended", demand_units=[1] * 5)
    lookback_df = with_lookback(
        create_table_df(spark, INVENTORY, dense_rows + sparse_rows + inactive_rows),
        day(99),
        lookback_rows=3,
    )
    assert dict(lookback_df.groupBy("store_id").count().collect()) == {
        "dense": 7,
        "gapped": 8,
    }


stock_movement_strategy = st.one_of(st.none(), st.integers(-3, 20))


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(
                stock_movement_strategy,
                stock_movement_strategy,
                stock_movement_strategy,
            ),
            min_size=1,
            max_size=25,
        ),
        min_size=4,
        max_size=8,
    )
)
def test_rebuild_ledger_matches_sequential_reference(spark, histories):
    rows, expected = [], []
    for store_index, history in enumerate(histories):
        opening_stocks, receipts, demands = zip(*history)
        rows += series(
            f"S{store_index}",
            opening_stock=opening_stocks,
            received_units=receipts,
            demand_units=demands,
        )
        stock = max(opening_stocks[0] or 0, 0)
        for received, demand in (
            (max(r or 0, 0), max(d or 0, 0)) for r, d in zip(receipts, demands)
        ):
            sold = min(demand, stock + received)
            expected.append(
                (
                    stock,
                    received,
                    demand,
                    sold,
                    demand - sold,
                    stock + received - sold,
                    int(sold < demand),
                )
            )
            stock += received - sold
    rebuilt_rows = rebuild_ledger(
        create_table_df(spark, INVENTORY, rows[::-1])
    ).collect()
    assert [
        tuple(row)[3:]
        for row in sorted(rebuilt_rows, key=lambda row: (row.store_id, row.date))
    ] == expected
