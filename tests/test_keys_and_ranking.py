import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.checks import CheckFailed, check_unique, enforce
from shelfcast.operators.keys import (
    checked_join,
    deduplicate_strict,
    join_daily_by_series,
    lookup_join,
)
from shelfcast.operators.ranking import compute_exact_quantiles, with_row_number
from tests.made_up import column, create_df
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings


@pytest.mark.parametrize("other", [("k", 1, 3), ("k", None, 1), ("k", 1, 1)])
def test_deduplicate_strict_raises_on_conflicting_rows(spark, other):
    df = create_df(
        spark, "id string, a int, b int", [("k", 1, None), ("k", 1, None), other]
    )
    with pytest.raises(Exception, match="differing rows of things share the key k"):
        deduplicate_strict(df, ["id"], "things").select("id").collect()


def test_checked_join_raises_on_cardinality_violation(spark):
    unique_df = create_df(spark, "id int, a int", [(1, 1), (2, 2)])
    duplicated_df = create_df(spark, "id int, b int", [(1, 5), (1, 5)])
    assert column(checked_join(duplicated_df, unique_df, ["id"]), "a", "id") == [1, 1]
    with pytest.raises(Exception, match="the right side repeats the key 1"):
        checked_join(unique_df, duplicated_df, ["id"]).collect()
    with pytest.raises(Exception, match="the left side repeats the key 1"):
        checked_join(duplicated_df, unique_df, ["id"], "one_to_one").collect()


def test_lookup_join_avoids_null_key_skew(spark):
    df = spark.range(4000).withColumn("key", F.when(F.col("id") < 10, F.col("id")))
    lookup_df = spark.range(5).select(
        F.col("id").alias("key"), F.lit("found").alias("value")
    )
    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        nullable_lookup_df = lookup_df.withColumn("key", F.nullif("key", F.lit(-1)))
        joined_pdf = (
            lookup_join(df, nullable_lookup_df, "key", ["id"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(joined_pdf.id[joined_pdf.value.notna()]) == [0, 1, 2, 3, 4]
    assert len(joined_pdf) == 4000 and joined_pdf.task.value_counts().max() < 1500


def test_enforce_reports_each_failed_check(spark):
    df = create_df(spark, "id int", [(1,), (1,), (2,), (2,), (None,)])
    with pytest.raises(
        CheckFailed, match=r"ids failed: repeated_key \(2\), null_key \(1\)"
    ):
        enforce("ids", check_unique(df, ["id"]))


def test_with_row_number_orders_skewed_data_across_partitions(spark):
    rows = [(0 if n % 3 else n % 50, f"id{n}") for n in range(900)]
    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        numbered_rows = with_row_number(
            create_df(spark, "size int, id string", rows),
            [F.desc("size"), "id"],
            "place",
        ).collect()
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert {(row.size, row.id): row.place for row in numbered_rows} == {
        row: n + 1 for n, row in enumerate(sorted_rows)
    }


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "ties": [float(rng.randint(0, 3)) for _ in range(300)],
        "spread": [rng.random() for _ in range(500)],
    }
    groups |= {"one": [4.0], "two": [-1.0, 3.0]}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"low": 0.0, "p25": 0.25, "median": 0.5, "p95": 0.95, "high": 1.0}
    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        actual = compute_exact_quantiles(
            create_df(spark, "kind string, x double", rows),
            "x",
            probabilities,
            within="kind",
        ).collect()
    assert len(actual) == len(groups)
    for group, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[group], list(probabilities.values())), abs=1e-12
        )


def test_join_daily_by_series_deduplicates_and_reports_table_with_conflicts(spark):
    def run_join(left_rows, right_rows):
        key_schema = "date int, store_id string, product_id string"
        dfs = create_df(spark, f"{key_schema}, units int", left_rows), create_df(
            spark, f"{key_schema}, units int, price int", right_rows
        )
        return sorted(
            join_daily_by_series(*dfs, ("ledger", "tills"), ["price"]).collect()
        )

    inventory_rows = [(1, "S", "P", 5), (2, "S", "P", None)]
    sales_rows = [(1, "S", "P", 9, 70), (3, "S", "P", 9, 80)]
    assert run_join(inventory_rows * 2, sales_rows * 3) == [
        (1, "S", "P", 5, 70),
        (2, "S", "P", None, None),
    ]
    with pytest.raises(
        Exception, match=r"differing rows of ledger share the key 2\|S\|P"
    ):
        run_join([*inventory_rows, (2, "S", "P", 0)], sales_rows)
    with pytest.raises(
        Exception, match=r"differing rows of tills share the key 3\|S\|P"
    ):
        run_join(inventory_rows, [*sales_rows, (3, "S", "P", 8, 80)])
