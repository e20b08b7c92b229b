import statistics

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.calendar import series_window
from shelfcast.operators import encoding, features, splits
from shelfcast.operators.checks import CheckFailed
from shelfcast.plans import features as plans
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import DEMAND_PLANS, INVENTORY
from tests.made_up import (
    LARGEST_INT,
    column,
    day,
    create_table_df,
    series,
    create_df,
    write_tables,
)

DEMAND = [4, 0, 8, 6, 2, 10]


def failed(report_df):
    return {
        row.check_name: row.violations for row in report_df.collect() if not row.passed
    }


def leaky_rolling_mean():
    return F.avg("demand_units").over(series_window().rowsBetween(-6, 0))


def test_history_features_use_only_preceding_rows(spark):
    inventory_df = create_table_df(spark, INVENTORY, series(demand_units=DEMAND))
    actual = (
        features.with_history(inventory_df, lags=[1], windows=[3])
        .orderBy("date")
        .toArrow()
        .to_pydict()
    )
    assert actual["demand_lag_1"] == [None, 4, 0, 8, 6, 2]
    assert actual["demand_rolling_mean_3"] == pytest.approx(
        [None, 4, 2, 4, 14 / 3, 16 / 3]
    )
    assert actual["demand_rolling_std_3"] == pytest.approx(
        [None, None, 2.8284, 4, 4.1633, 3.0551], abs=1e-4
    )
    assert actual["demand_expanding_mean"] == [None, 4, 2, 4, 4.5, 4]


def test_rolling_std_is_numerically_stable_with_extreme_values(spark):
    demand = [LARGEST_INT] * 4 + [
        LARGEST_INT - 1,
        -LARGEST_INT - 1,
        65_535,
        65_536,
        1,
        2,
        3,
        3,
        3,
        3,
    ]
    history_df = features.with_history(
        create_table_df(spark, INVENTORY, series(demand_units=demand)), windows=[3]
    )
    expected = [
        statistics.stdev(demand[max(i - 3, 0) : i]) for i in range(2, len(demand))
    ]
    assert column(history_df, "demand_rolling_std_3")[2:] == pytest.approx(
        expected, rel=1e-14, abs=0
    )


def test_leakage_audit_fails_when_stored_feature_includes_current_day(spark, tmp_path):
    df = create_table_df(
        spark,
        INVENTORY,
        series("honest", demand_units=DEMAND) + series("leaky", demand_units=DEMAND),
    )
    mean = F.when(F.col("store_id") == "leaky", leaky_rolling_mean()).otherwise(
        F.col("demand_rolling_mean_7")
    )
    path = str(tmp_path / "features")
    features.with_history(df).withColumn("demand_rolling_mean_7", mean).write.parquet(
        path
    )
    assert column(
        plans.feature_leakage_audit(spark, "unused", path), "passed", "store_id"
    ) == [True, False]


def test_feature_table_with_leakage_is_not_published(
    spark, tmp_path, output, monkeypatch
):
    original_fn = features.with_history
    monkeypatch.setattr(
        features,
        "with_history",
        lambda df: original_fn(df).withColumn(
            "demand_rolling_mean_7", leaky_rolling_mean()
        ),
    )
    source = write_tables(tmp_path / "source", {INVENTORY: series(demand_units=DEMAND)})
    with pytest.raises(CheckFailed, match="leaking_demand_rolling_mean_7"):
        plans.feature_table(spark, source, output)
    assert OutputFolder(spark, output).names == []


def test_detects_overlapping_splits(spark):
    splits_df = create_df(
        spark,
        "scheme string, split string, start_date date, end_date date",
        [
            ("a", "train", day(0), day(5)),
            ("a", "validation", None, None),
            ("a", "test", day(5), day(9)),
        ],
    )
    assert failed(splits.check_chronology(splits_df)) == {
        "split_overlaps_earlier_one": 1
    }


def test_labels_unseen_in_training_are_encoded_as_unknown(spark):
    df = create_df(
        spark,
        "store_id string, product_id string, city string, training boolean",
        [("S1", "b", "Zed", True), ("S2", "B", None, True), ("S3", "a", "New", False)],
    )
    categorical_cols = ["product_id", "city"]
    vocabulary = encoding.learn_vocabulary(df.where("training"), categorical_cols)
    encoded_df = encoding.encode_labels(
        df, vocabulary, categorical_cols, one_hot=categorical_cols
    ).orderBy("store_id")
    assert [tuple(row)[4:] for row in encoded_df.collect()] == [
        (1, 0, "1,2"),
        (0, -1, "0"),
        (-1, -1, ""),
    ]
