"""Tests that incremental feature updates match a full rebuild and leave earlier monthly partitions untouched."""

from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import features
from shelfcast.plans import features_sql
from shelfcast.plans.feature_updates import LAST_UPDATE, nightly_feature_table
from shelfcast.plans.features import (
    FEATURE_MISSINGNESS,
    FEATURES,
    feature_table,
    has_current_features,
)
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import DAILY_SALES, INVENTORY, PANEL_TABLES, PRODUCTS
from shelfcast.sources.tables import RetailTables
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import (
    ALL_TABLES,
    create_arrow_table,
    day,
    append_file,
    corrupt_parquet_files,
    product,
    series,
)
from tests.shuffles import collect_shuffle_metrics

DECEMBER = date(2025, 12, 1)


def append_all_tables(source, tables):
    for table in ALL_TABLES:
        append_file(source, table, tables.get(table, []))


def run_and_verify_update(spark, source, output):
    """Run the update, check it against the reference SQL, and return the update reason and start date."""
    features_df = nightly_feature_table(spark, str(source), output)
    assert_same_rows(features_df, run_sql(str(source), features_sql.FEATURE_TABLE))
    return OutputFolder(spark, output).read(LAST_UPDATE).first()[:2]


def test_appends_new_dates_without_reading_old_source_files(
    spark, awkward_rows, awkward, tmp_path, output
):
    def filter_by_date(table, start, end):
        return [row for row in awkward_rows[table] if start <= row["date"] < end]

    source = tmp_path / "a b%"
    facts = (INVENTORY, DAILY_SALES)
    append_all_tables(
        source,
        awkward_rows
        | {table: filter_by_date(table, date.min, DECEMBER) for table in facts},
    )
    nightly_feature_table(spark, str(source), output)
    old_partitions = OutputFolder(spark, output).locations(FEATURES)

    corrupt_parquet_files(*[source / f"{table.name}.parquet" for table in facts])
    for table in facts:
        append_file(source, table, filter_by_date(table, DECEMBER, date.max))
    features_df = nightly_feature_table(spark, str(source), output)

    folder = OutputFolder(spark, output)
    assert_same_rows(features_df, run_sql(awkward, features_sql.FEATURE_TABLE))
    assert_same_rows(
        folder.read(FEATURE_MISSINGNESS), features.compute_missingness(features_df)
    )
    assert folder.read(LAST_UPDATE).first()[:2] == ("days_changed", DECEMBER)
    assert folder.locations(FEATURES)[: len(old_partitions)] == old_partitions
    assert has_current_features(RetailTables(spark, str(source)), folder)
    assert collect_shuffle_metrics(features.audit_leakage(features_df)) == []

    nightly_feature_table(spark, str(source), output)
    assert OutputFolder(spark, output).locations(FEATURES) == folder.locations(FEATURES)


def test_applies_deletes_and_late_prices_but_does_not_publish_on_conflict(
    spark, tmp_path, output
):
    source = tmp_path / "source"
    append_all_tables(
        source,
        {INVENTORY: series(demand_units=[3, None, 8] * 15), PRODUCTS: [product("P1")]},
    )
    append_file(source, INVENTORY, series(first=day(70), demand_units=[5] * 30))
    nightly_feature_table(spark, str(source), output)

    pq.write_table(
        create_arrow_table(INVENTORY, []), source / "inventory.parquet/part-1.parquet"
    )
    append_file(
        source, DAILY_SALES, series(first=day(40), selling_price=[Decimal("2.50")])
    )
    assert run_and_verify_update(spark, source, output) == (
        "days_changed",
        date(2025, 2, 1),
    )
    published_partitions = OutputFolder(spark, output).locations(FEATURES)
    assert len(published_partitions) == 2

    append_file(
        source, DAILY_SALES, series(first=day(40), selling_price=[Decimal("9.99")])
    )
    with pytest.raises(Exception, match="differing rows of daily_sales"):
        nightly_feature_table(spark, str(source), output)
    assert OutputFolder(spark, output).locations(FEATURES) == published_partitions


@pytest.mark.slow
def test_changes_affecting_all_rows_trigger_full_rebuild(spark, tmp_path, output):
    source = tmp_path / "source"
    other_source = tmp_path / "other"
    append_all_tables(source, {})
    append_all_tables(other_source, {})
    assert run_and_verify_update(spark, source, output) == ("first_run", None)
    append_file(source, INVENTORY, series(first=day(3), demand_units=[1, 2] * 20))
    assert run_and_verify_update(spark, source, output) == (
        "first_month_changed",
        day(3),
    )
    append_file(source, PRODUCTS, [product("P1")])
    assert run_and_verify_update(spark, source, output) == (
        "products_or_stores_changed",
        day(3),
    )
    feature_table(spark, str(other_source), output)
    assert run_and_verify_update(spark, source, output) == ("table_replaced", day(3))
