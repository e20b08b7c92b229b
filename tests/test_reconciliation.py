"""Tests for reconciling sales and inventory by date bucket: shuffle volume and reported discrepancies."""

from datetime import date

from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import DAILY_SALES, INVENTORY
from shelfcast.streaming.sales import DISCREPANCIES, stream_sales_reconciliation
from tests.made_up import series, write_tables
from tests.shuffles import count_shuffled_rows


def test_matching_days_are_not_shuffled_individually(spark, tmp_path, monkeypatch):
    shuffled_row_counts = {}
    original_replace_partitions = OutputFolder.replace_partitions

    def spy_replace_partitions(folder, name, df, partitions):
        shuffled_row_counts[name] = count_shuffled_rows(df)
        original_replace_partitions(folder, name, df, partitions)

    monkeypatch.setattr(OutputFolder, "replace_partitions", spy_replace_partitions)
    feeds = {
        INVENTORY: series(units_sold=[2] * 1000),
        DAILY_SALES: series(units_sold=[2] * 999 + [3]),
    }
    discrepancies_df = stream_sales_reconciliation(spark, write_tables(tmp_path, feeds))
    assert [row[3:] for row in discrepancies_df.collect()] == [("units_differ", 3, 2)]
    assert shuffled_row_counts[DISCREPANCIES] < 300


def test_distinguishes_null_and_extreme_units_from_missing_rows(spark, tmp_path):
    int_min, int_max = -(2**31), 2**31 - 1
    feeds = {
        INVENTORY: series(
            first=date(1969, 12, 29), units_sold=[None, None, 5, int_min, None]
        )
        * 2,
        DAILY_SALES: series(
            first=date(1969, 12, 30), units_sold=[4, None, int_max, None, None]
        ),
    }
    discrepancies_df = stream_sales_reconciliation(spark, write_tables(tmp_path, feeds))
    assert sorted((row.date, *row[3:]) for row in discrepancies_df.collect()) == [
        (date(1969, 12, 29), "missing_sales", None, None),
        (date(1970, 1, 1), "units_differ", int_max, int_min),
        (date(1970, 1, 3), "missing_inventory", None, None),
    ]
