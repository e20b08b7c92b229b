import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import baselines, profiling, totals
from shelfcast.plans import profiling as plans
from shelfcast.plans import profiling_sql, reports, reports_sql
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import INVENTORY
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import column, day, create_table_df, series


def test_business_reports_match_reference_sql(spark, awkward, output):
    report_names = column(
        reports.business_report_pack(spark, awkward, output), "report", "report"
    )
    folder = OutputFolder(spark, output)
    assert folder.names == report_names and len(report_names) == 13
    for name in report_names:
        assert_same_rows(
            folder.read(name), run_sql(awkward, getattr(reports_sql, name.upper()))
        )


def test_demand_profiling_publishes_overview_reports(spark, awkward, output):
    plans.demand_profiling(spark, awkward, output)
    folder = OutputFolder(spark, output)
    report_names = {
        "panel_summary",
        "stockout_censoring",
        "series_distribution",
        "daily_demand_vs_sales",
    }
    for name in report_names | {"weekday_demand", "profile_statistics"}:
        assert_same_rows(
            folder.read(name), run_sql(awkward, getattr(profiling_sql, name.upper()))
        )
    assert folder.read("promotion_demand").count() == 7


def test_correlation_is_null_for_constant_column(spark):
    inventory_df = create_table_df(
        spark, INVENTORY, series(demand_units=[3, 7, 5] * 7, units_sold=[3] * 21)
    ).repartition(5)
    assert (
        profiling.demand_sales_correlation(
            totals.with_terms(inventory_df, totals.CORRELATION_TERMS)
        ).first()[0]
        is None
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    source = str(data_dir / "sf0.01")
    reference_table = run_sql(
        source,
        """SELECT category, date_trunc('month', date)::DATE AS month, list(demand_units) AS demands
        FROM (SELECT DISTINCT * FROM inventory) LEFT JOIN products USING (product_id)
        WHERE demand_units IS NOT NULL GROUP BY ALL""",
    )
    groups = {
        (row["category"], row["month"]): np.array(row["demands"])
        for row in reference_table.to_pylist()
    }
    estimates = plans.approx_demand_quantiles(spark, source).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.category, row.month]
        assert row.row_count == len(values)
        for name, quantile in profiling.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.005) * len(values) - 1


def test_assortment_coverage_approximates_distinct_counts_at_every_grouping_level(
    spark,
):
    row_id = F.col("id")
    inventory_df = spark.range(120_000).select(
        F.date_add(F.lit(day(0)), (row_id % 59).cast("int")).alias("date"),
        F.when(row_id % 3 == 0, "").otherwise("big").alias("store_id"),
        (row_id % 50_000).cast("string").alias("product_id"),
        F.when(row_id % 3 == 1, row_id % 5).cast("int").alias("stockout_flag"),
    )
    stockout_key = F.when(
        F.col("stockout_flag") == 1, F.struct("store_id", "product_id")
    )
    exact_counts_df = inventory_df.cube("store_id", F.trunc("date", "month")).agg(
        F.count_distinct("product_id"),
        F.count_distinct("store_id", "product_id"),
        F.count_distinct(stockout_key),
    )
    expected = {row[:2]: row[2:] for row in exact_counts_df.collect()}
    estimates = profiling.estimate_assortment_coverage(
        inventory_df.union(inventory_df)
    ).collect()
    assert len(estimates) == len(expected) == 9
    for level, store_id, month, *counts in estimates:
        dimensions = [
            name
            for name, value in (("store", store_id), ("month", month))
            if value is not None
        ]
        assert level == ("_".join(dimensions) or "all")
        assert counts == pytest.approx(expected[store_id, month], rel=0.05)


def test_assortment_coverage_is_exact_at_low_cardinality(spark, tidy):
    grand_total = (
        plans.approx_assortment_coverage(spark, tidy)
        .where("store_id IS NULL AND month IS NULL")
        .first()
    )
    assert grand_total[3:5] == (4, 12)


@pytest.mark.parametrize("smoothing", [0.1, 0.9])
def test_croston_matches_recurrence_on_long_history_without_weight_overflow(
    spark, smoothing
):
    rng = random.Random(5)
    demands = [
        rng.choice([None, -1, 0, 0, rng.randint(1, 50), rng.randint(1, 5)])
        for _ in range(24_000)
    ]
    expected, size, interval, gap = [], None, None, 0
    for demand in demands:
        expected.append(size and size / interval)
        gap += demand is not None and demand >= 0
        if demand and demand > 0:
            size = (
                demand if size is None else (1 - smoothing) * size + smoothing * demand
            )
            interval = (
                gap
                if interval is None
                else (1 - smoothing) * interval + smoothing * gap
            )
            gap = 0
    forecast_df = baselines.with_croston_forecast(
        create_table_df(spark, INVENTORY, series(demand_units=demands)), smoothing
    )
    np.testing.assert_allclose(
        np.array(column(forecast_df, "prediction"), float),
        np.array(expected, float),
        rtol=1e-11,
    )
