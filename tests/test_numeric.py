from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.accuracy import accuracy_metrics
from shelfcast.functions.numeric import rounded_ratio
from tests.made_up import create_df


def test_rounded_ratio_rounds_exact_halves_away_from_zero(spark):
    cases = {
        (201, 200): "1.01",
        (-201, 200): "-1.01",
        (201, -200): "-1.01",
        (-201, -200): "1.01",
        (1, 3): "0.33",
        (5 * 10**15 - 1, 10**18): "0.00",
        (1, 0): None,
        (None, 2): None,
    }
    df = create_df(spark, "n long, d long", list(cases)).withColumn(
        "r", rounded_ratio(F.col("n"), F.col("d"))
    )
    assert {(n, d): r for n, d, r in df.collect()} == {
        key: expected and Decimal(expected) for key, expected in cases.items()
    }


def test_accuracy_metrics_ignore_rows_with_null_actual_or_prediction(spark):
    df = create_df(
        spark,
        "actual int, guess double",
        [(10, 8.0), (0, 1.0), (5, 5.0), (5, 9.0), (99, None), (None, 1.0)],
    )
    metrics = df.agg(*accuracy_metrics(F.col("actual"), F.col("guess"))).first()
    assert tuple(metrics) == pytest.approx((4, 1.75, 5.25**0.5, 35.0, 0.75))


def test_wape_is_null_when_demand_is_zero(spark):
    df = create_df(spark, "actual int, guess double", [(0, 2.0)])
    assert (
        df.agg(*accuracy_metrics(F.col("actual"), F.col("guess"))).first().wape_pct
        is None
    )
