"""Test SQL access to published tables through catalog views that point to the current release."""

import uuid
from pathlib import Path

import pytest

from shelfcast.plans import reports, reports_sql
from shelfcast.sources import outputs
from shelfcast.sources.outputs import BY_MONTH, OutputFolder
from shelfcast.sources.schemas import INVENTORY
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import day, create_table_df, series


@pytest.fixture
def database():
    return f"db_{uuid.uuid4().hex}"


def ledger(spark, start_day, *demand):
    return create_table_df(
        spark, INVENTORY, series(first=day(start_day), demand_units=demand)
    )


def publish(spark, output, df, **write_options):
    with OutputFolder(spark, output).release() as folder:
        folder.write("days", df, **write_options)
    return folder


def read_demand_from_catalog(spark, database):
    """Read demand in a new Spark session that shares only the catalog with the job."""
    return [
        row[0]
        for row in spark.newSession()
        .sql(f"SELECT demand_units FROM {database}.days ORDER BY 1")
        .collect()
    ]


def test_views_return_only_latest_reports_and_previous_files_are_retained(
    spark, tidy, awkward, output, database
):
    OutputFolder(spark, output).expose(database)
    reports.business_report_pack(spark, tidy, output)
    first_run_files = set(Path(output).rglob("*"))
    report_names = [
        row.report
        for row in reports.business_report_pack(spark, awkward, output).collect()
    ]
    assert len(report_names) == 13 and first_run_files < set(Path(output).rglob("*"))
    for name in report_names:
        expected = run_sql(awkward, getattr(reports_sql, name.upper()))
        assert_same_rows(spark.sql(f"SELECT * FROM {database}.{name}"), expected)


@pytest.mark.parametrize("buckets", [None, 2])
def test_view_reflects_overwritten_and_emptied_partitions(
    spark, output, database, buckets
):
    publish(
        spark, output, ledger(spark, 30, 1, 2), partition_by=BY_MONTH, buckets=buckets
    ).expose(database)
    initial_df = spark.table(f"{database}.days")
    initial_files = set(Path(output).rglob("*"))
    with OutputFolder(spark, output).release() as folder:
        folder.replace_partitions("days", ledger(spark, 40, 7), ["2025-02-01"])
        assert read_demand_from_catalog(spark, database) == [1, 2]
    assert read_demand_from_catalog(spark, database) == [1, 7]
    assert len(spark.catalog.listTables(database)) == (2 if buckets else 1)
    with folder.release():
        folder.replace_partitions(
            "days", ledger(spark, 0), ["2025-01-01", "2025-02-01"]
        )
    assert (
        read_demand_from_catalog(spark, database) == []
        and spark.table(f"{database}.days").dtypes == initial_df.dtypes
    )
    assert initial_df.count() == 2 and initial_files < set(Path(output).rglob("*"))


def test_view_reflects_schema_changes_and_ignores_failed_release(
    spark, output, database
):
    publish(spark, output, ledger(spark, 0, 1)).expose(database)
    with pytest.raises(ZeroDivisionError), OutputFolder(
        spark, output
    ).release() as folder:
        folder.write("days", ledger(spark, 0, 2))
        raise ZeroDivisionError
    assert read_demand_from_catalog(spark, database) == [1]
    publish(
        spark, output, ledger(spark, 0, 3).selectExpr("demand_units", "'new' AS note")
    )
    assert spark.table(f"{database}.days").collect() == [(3, "new")]


def test_rerun_updates_stale_views_after_interrupted_run(
    spark, output, database, monkeypatch
):
    def run_stage():
        folder = OutputFolder(spark, output)
        folder.stage(
            ["days"],
            "second delivery",
            lambda: folder.write("days", ledger(spark, 0, 2)),
        )

    publish(spark, output, ledger(spark, 0, 1)).expose(database)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(outputs, "point_views", lambda *_: 1 / 0)
        run_stage()
    assert read_demand_from_catalog(spark, database) == [1]
    run_stage()
    assert read_demand_from_catalog(spark, database) == [2]


@pytest.mark.parametrize("kind", ["VIEW {}", "TABLE {} USING parquet"])
def test_user_created_tables_and_views_are_not_replaced_or_dropped(
    spark, output, database, kind
):
    spark.sql(f"CREATE DATABASE {database}")
    spark.sql(
        f"CREATE {kind.format(f'{database}.days__backup')} AS SELECT 5 AS demand_units"
    )
    publish(spark, output, ledger(spark, 0, 1), buckets=2).expose(database)
    assert spark.table(f"{database}.days__backup").count() == 1
    with pytest.raises(ValueError, match="days__backup"), OutputFolder(
        spark, output
    ).release() as folder:
        folder.write("days__backup", ledger(spark, 0, 2, 3))
    assert spark.table(f"{database}.days__backup").collect() == [(5,)]
