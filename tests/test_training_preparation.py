"""Test the efficiency of the data processing steps before and after tree training."""

import re
from datetime import date

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shelfcast.models import boosting, inputs
from shelfcast.models.demand import BoostingConfig
from shelfcast.operators import features, splits
from shelfcast.plans.features import build_protection_dataset
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.tables import RetailTables


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def examples(spark):
    columns = (
        "double(id % 50) AS x",
        "double(id % 9) AS _label",
        "id % 13 / 28 + 0.5 AS _weight",
    )
    return spark.range(40_000, numPartitions=2).selectExpr(
        *columns, "id % 7 = 0 AS _stopping", "xxhash64(id) AS _row"
    )


def test_bin_edge_sample_is_encoded_separately_from_full_scan(examples):
    plans = []
    totals = examples.agg(F.count("*"), F.sum("_weight"), F.lit(0)).first()
    (bins,) = boosting._learn_bins(
        BoostingConfig().learner(),
        examples,
        lambda df: plans.append(get_executed_plan(df)) or df,
        {"x": None},
        [totals],
    )
    assert bins.edges[0].tolist() == [value + 0.5 for value in range(49)]
    assert len(plans) == 1 and "Range" not in plans[0]


def test_training_totals_group_only_by_categorical_features_without_target_encoding(
    spark,
):
    columns = (
        "string(id % 20) AS store_id",
        "'P1' AS product_id",
        "if(id < 150, 'north', 'south') AS city",
    )
    train_df = spark.range(200).selectExpr(
        "date_from_unix_date(int(id)) AS date", *columns
    )
    totals_df = inputs.compute_training_totals(
        train_df, inputs.ModelSpec("cities", ("city",)), F.lit(1.0)
    )
    actual_df = totals_df.select(
        "city", "rows", F.unix_date("first_date"), F.unix_date("last_date")
    )
    assert sorted(actual_df.collect()) == [
        ("north", 150, 0, 149),
        ("south", 50, 150, 199),
    ]


def test_split_totals_are_exact_with_one_decimal_cast_per_distinct_weight(examples):
    examples = examples.withColumn(
        "_weight", F.expr("if(x = 3, _weight * 1e15, _weight)")
    )
    totals_df = boosting._compute_split_totals(examples)
    expected_df = examples.groupBy("_stopping").agg(
        F.count("*"), F.sum(F.col("_weight").cast("decimal(38,12)"))
    )
    assert "decimal" not in get_executed_plan(totals_df).rpartition("Exchange")[2]
    assert sorted(row[:3] for row in totals_df.collect()) == sorted(
        expected_df.collect()
    )


def test_protection_targets_are_computed_before_dimension_joins(
    spark, tidy, output, monkeypatch
):
    monkeypatch.setattr(OutputFolder, "scratch", lambda _, df: df)
    plan = get_executed_plan(
        build_protection_dataset(
            RetailTables(spark, tidy), OutputFolder(spark, output), 7
        )
    )
    operators_from_root = re.findall(r"Join \[|Window \[", plan)
    assert operators_from_root[:3] == ["Join [", "Join [", "Window ["]


@pytest.mark.slow
def test_numeric_columns_are_passed_to_binning_tasks_as_one_array(
    examples, monkeypatch
):
    df_class, input_dtypes = type(examples), []
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: input_dtypes.extend(df.dtypes) or map_in_arrow(df, *args),
    )
    train_df = examples.withColumns(
        {"y": F.col("_label"), "_label": (F.col("x") > 20).cast("double")}
    )
    model = boosting.fit_trees(
        BoostingConfig(trees=1).learner(),
        train_df,
        lambda df: df,
        {"y": None, "x": None},
        False,
    )
    assert [dtype for _, dtype in input_dtypes] == ["array<double>", "boolean"]
    assert [model.predict(Vectors.dense(3, x)) for x in (20, 21)] == pytest.approx(
        [0, 1]
    )
