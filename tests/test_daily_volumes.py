"""Tests for shuffle volume, parsing overhead and partition size in jobs that read the daily tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.catalog import all_queries
from shelfcast.operators import keys, panel
from shelfcast.sources import csv_faults
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import (
    DAILY_SALES,
    INVENTORY,
    INVENTORY_UPDATES,
    PRODUCTS,
    STORES,
)
from shelfcast.sources.tables import RetailTables
from tests.made_up import product, series, store, write_tables
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings
from tests.shuffles import collect_shuffle_metrics

DAYS = 2000


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write 20 series of 100 days each, with one inventory row appearing three times."""
    columns = dict(
        zip(INVENTORY.values, [[value] * 100 for value in (5, 0, 2, 2, 0, 3, 0)])
    )
    store_ids = [f"S{n}" for n in range(20)]
    inventory_rows = [
        row for store_id in store_ids for row in series(store_id, "P1", **columns)
    ]
    sales_rows = [
        row
        for store_id in store_ids
        for row in series(store_id, "P1", units_sold=[2] * 100)
    ]
    dimension_tables = {
        PRODUCTS: [product("P1")],
        STORES: [store(store_id) for store_id in store_ids],
    }
    fact_tables = {
        INVENTORY: inventory_rows + inventory_rows[:1] * 2,
        DAILY_SALES: sales_rows,
        INVENTORY_UPDATES: [],
    }
    return write_tables(
        tmp_path_factory.mktemp("volumes"), dimension_tables | fact_tables
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrame and rebalance flag of the first write to each output table."""
    writes, original_store = {}, OutputFolder._store

    def capture_write(folder, name, df, layout, rebalance=True):
        writes.setdefault(name, (df, rebalance))
        return original_store(folder, name, df, layout, rebalance)

    monkeypatch.setattr(OutputFolder, "_store", capture_write)
    return writes


def count_full_shuffles(df) -> int:
    return sum(shuffle.rows >= DAYS for shuffle in collect_shuffle_metrics(df))


def test_partition_size_defaults_to_16mb_unless_overridden(spark, source):
    session = spark.newSession()
    config_key = "spark.sql.files.maxPartitionBytes"
    RetailTables(session, source)
    assert (
        session.conf.get(config_key)
        == session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
        == "16m"
    )
    session.conf.set(config_key, "40m")
    RetailTables(session, source)
    assert session.conf.get(config_key) == "40m"


def test_only_valid_records_bypass_csv_parser():
    def matches_pattern(date_str="2024-01-31", units="5", store_id="S1"):
        pattern = csv_faults.valid_record_pattern(INVENTORY).replace(r"\z", r"\Z")
        return bool(re.match(pattern, f"{date_str},{store_id},P1,{units},0,,2,0,-3,0"))

    assert (
        matches_pattern()
        and matches_pattern(units="")
        and matches_pattern(units="999999999")
    )
    assert not any(
        matches_pattern(date_str=d)
        for d in ("2023-02-29", "2024-04-31", "0000-01-01", "31/01/2024", "date")
    )
    assert not any(
        matches_pattern(units=units)
        for units in ("2147483648", "n/a", "1,2", "1.5", "-")
    )
    assert not matches_pattern(store_id='S"1')


def test_price_join_does_not_shuffle_per_row_hashes(spark, source):
    inventory_df, sales_df, *_ = RetailTables(spark, source).panel_inputs()

    def count_shuffled_bytes(df):
        priced_df = panel.priced_days(df, sales_df).select(
            "demand_units", "selling_price"
        )
        return sum(
            sum(shuffle.bytes_per_task)
            for shuffle in collect_shuffle_metrics(priced_df)
        )

    high_cardinality_df = inventory_df.withColumn(
        "opening_stock", F.hash("date", "store_id")
    )
    assert (
        count_shuffled_bytes(high_cardinality_df) - count_shuffled_bytes(inventory_df)
        < DAYS
    )


def test_join_daily_by_series_avoids_sort(spark, source):
    inventory_df, sales_df, *_ = RetailTables(spark, source).panel_inputs()
    pos_df = sales_df.withColumnRenamed("units_sold", "till_units")
    df = keys.join_daily_by_series(
        inventory_df,
        pos_df,
        ("inventory", "daily_sales"),
        ["till_units", "promotion_id"],
    )
    assert "Sort" not in df._jdf.queryExecution().executedPlan().toString()
    assert df.groupBy("till_units").count().collect() == [(2, DAYS)]


def test_demand_panel_shuffles_daily_rows_once_without_auto_broadcast(spark, tidy):
    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        shuffles = collect_shuffle_metrics(all_queries()["demand_panel"](spark, tidy))
    *other_sizes, largest_size = sorted(
        sum(shuffle.bytes_per_task) for shuffle in shuffles
    )
    assert sum(other_sizes) < largest_size / 4


def test_feature_missingness_shuffles_daily_rows_once(spark, source):
    result_df = all_queries()["feature_missingness"](spark, source)
    assert count_full_shuffles(result_df) == 1
    assert ("demand_lag_7", 20 * 7, DAYS) in result_df.collect()


def test_dense_demand_panel_shuffles_daily_rows_once(spark, source):
    result_df = all_queries()["dense_demand_panel"](spark, source)
    assert count_full_shuffles(result_df) == 1
    assert result_df.count() == 20 * 731


def test_weekday_demand_avoids_full_shuffle(spark, source):
    result_df = all_queries()["weekday_demand"](spark, source)
    assert count_full_shuffles(result_df) == 0
    assert [row.mean_demand for row in result_df.collect()] == [2] * 7


def test_stock_ledger_rollforward_shuffles_daily_rows_once(spark, source):
    result_df = all_queries()["stock_ledger_rollforward"](spark, source)
    assert count_full_shuffles(result_df) == 1
    assert result_df.count() == DAYS


def test_monthly_trend_avoids_full_shuffle(spark, source):
    result_df = all_queries()["monthly_trend"](spark, source)
    assert count_full_shuffles(result_df) == 0
    assert sum(row.demand_units for row in result_df.collect()) == 2 * DAYS
