"""Check for data skew and unnecessary shuffles with broadcast joins and AQE skew join handling disabled."""

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features, replenishment
from shelfcast.operators.keys import build_membership_filter
from shelfcast.sources.schemas import INVENTORY, PRODUCTS, STORES
from shelfcast.sources.tables import RetailTables
from tests.made_up import day, create_table_df, product, series, store
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings
from tests.shuffles import collect_shuffle_metrics

SHUFFLE_PARTITIONS = 16
NO_SKEW_JOIN_CONFIGS = LARGE_TABLE_CONFIGS | {
    "spark.sql.adaptive.skewJoin.enabled": "false",
    "spark.sql.shuffle.partitions": SHUFFLE_PARTITIONS,
}


@pytest.fixture(autouse=True)
def unaided(spark):
    with spark_settings(spark, NO_SKEW_JOIN_CONFIGS):
        yield


@pytest.fixture(scope="module")
def bestseller(spark):
    """Build skewed tables where one product accounts for nearly all 12,000 inventory rows."""
    daily_values = dict(
        zip(INVENTORY.values, [[value] * 30 for value in (5, 0, 2, 2, 0, 3, 0)])
    )
    inventory_rows = [
        row
        for n in range(400)
        for row in series(f"S{n}", "P1" if n else "unlisted", **daily_values)
    ]
    tables = {
        PRODUCTS: [product("P1")],
        STORES: [store(f"S{n}") for n in range(400)],
        INVENTORY: inventory_rows,
    }
    return {
        table: create_table_df(spark, table, rows) for table, rows in tables.items()
    }


def test_stock_positions_do_not_shuffle_old_rows_of_dense_series(spark):
    dense_rows = [
        row for n in range(5) for row in series(f"S{n}", demand_units=[4] * 700)
    ]
    sparse_rows = series("gapped", demand_units=[1, 3, 5]) + series(
        "gapped", first=day(699), demand_units=[99]
    )
    positions_df = replenishment.get_stock_positions(
        create_table_df(spark, INVENTORY, dense_rows + sparse_rows * 2), day(699)
    )
    assert (
        max(shuffle.rows for shuffle in collect_shuffle_metrics(positions_df))
        <= 5 * 57 + 8
    )
    variability = dict(
        positions_df.select("store_id", replenishment.VARIABILITY).collect()
    )
    assert variability == {"gapped": 2.0} | {f"S{n}": 0.0 for n in range(5)}


def test_feature_table_shuffles_daily_rows_once_without_duplicates(spark, tidy):
    inventory_df, sales_df, *dimension_dfs = RetailTables(spark, tidy).panel_inputs()

    def get_shuffle_bytes(input_df):
        features_df = features.build_feature_table(input_df, sales_df, *dimension_dfs)
        return sorted(
            sum(shuffle.bytes_per_task)
            for shuffle in collect_shuffle_metrics(features_df)
        )

    *other_shuffle_bytes, daily_shuffle_bytes = get_shuffle_bytes(inventory_df)
    assert sum(other_shuffle_bytes) < daily_shuffle_bytes / 4
    duplicated_df = inventory_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20)))
    ).drop("copy")
    assert get_shuffle_bytes(duplicated_df)[-1] == daily_shuffle_bytes


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row.id
        for row in spark.range(50_000)
        .where(build_membership_filter(spark.range(0, 50_000, 25)))
        .collect()
    }
    assert matched_ids >= set(range(0, 50_000, 25)) and len(matched_ids) < 3000
