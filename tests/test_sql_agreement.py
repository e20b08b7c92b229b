"""Check that every query expressible in SQL matches its reference SQL run in DuckDB."""

import importlib
import importlib.util

import pytest

from shelfcast.catalog import all_queries
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import write_tables
from tests.settings import LARGE_TABLE_CONFIGS, spark_settings

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def assert_matches_sql(spark, name: str, source_dir: str) -> None:
    assert_same_rows(
        QUERIES[name](spark, source_dir), run_sql(source_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if get_reference_sql(name) and not name.startswith("stream_")
    ],
)
def test_matches_sql_on_edge_case_tables(spark, awkward, name):
    expected = run_sql(awkward, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward), expected)


@pytest.mark.parametrize(
    "name", ["stockout_hotspots", "promotion_prices", "stream_stock_risk"]
)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(spark, name, str(data_dir / "sf0.001"))


@pytest.mark.parametrize(
    "name",
    [
        "cyclical_interaction_features",
        "promotion_prices",
        "protection_targets",
        "intermittent_demand_forecast",
    ],
)
def test_matches_sql_when_dimension_tables_are_too_large_to_broadcast(
    spark, awkward, name
):
    with spark_settings(spark, LARGE_TABLE_CONFIGS):
        assert_matches_sql(spark, name, awkward)


@pytest.mark.parametrize(
    "name",
    [
        "overall_performance",
        "series_distribution",
        "stockout_censoring",
        "split_report",
        "forecast_improvement",
    ],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_matches_sql(spark, name, write_tables(tmp_path, {}))
