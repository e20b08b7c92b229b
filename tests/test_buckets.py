"""Tests for daily tables bucketed by series key: on-disk layout and shuffle-free reads."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import features
from shelfcast.plans import features as plans
from shelfcast.plans import features_sql
from shelfcast.settings import SERIES_KEYS
from shelfcast.sources.outputs import BY_MONTH, OutputFolder
from shelfcast.sources.schemas import INVENTORY
from shelfcast.sources.stored import (
    LEDGER_BYTES_PER_BUCKET,
    repartition_by_bucket,
    choose_bucket_count,
)
from shelfcast.sources.tables import RetailTables
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import column, day, create_table_df, series, write_tables
from tests.settings import spark_settings
from tests.shuffles import collect_shuffle_metrics

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture(scope="module")
def published(spark, awkward, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("features"))
    plans.feature_table(spark, awkward, path)
    return OutputFolder(spark.newSession(), path)


def files_by_bucket(partition_dir: str) -> dict[int, Path]:
    files = list(Path(partition_dir).glob("*.parquet"))
    bucket_files = {
        int(re.search(r"_(\d+)\.c\d+", file.name)[1]): file for file in files
    }
    assert len(bucket_files) == len(files)
    return bucket_files


def test_each_series_is_in_one_bucket_sorted_by_date(published):
    bucket_by_series = {}
    for partition_dir in published.locations(plans.FEATURES):
        for bucket, file in files_by_bucket(partition_dir).items():
            rows = [
                tuple(row.values())
                for row in pq.ParquetFile(file).read([*SERIES_KEYS, "date"]).to_pylist()
            ]
            assert rows == sorted(rows)
            assert all(
                bucket_by_series.setdefault(row[:2], bucket) == bucket for row in rows
            )
    assert len(set(bucket_by_series.values())) == 4


def test_bucketed_read_avoids_shuffle_with_different_shuffle_partition_count(
    published, awkward
):
    spark = published.spark
    with spark_settings(spark, {SHUFFLE_PARTITIONS_KEY: 7}):
        audit_df = plans.feature_leakage_audit(spark, awkward, published.path)
        assert collect_shuffle_metrics(audit_df) == []
        assert_same_rows(audit_df, run_sql(awkward, features_sql.FEATURE_LEAKAGE_AUDIT))


def test_protection_targets_read_bucketed_table_instead_of_source(
    spark, published, awkward, monkeypatch
):
    monkeypatch.setattr(
        RetailTables, "stored", lambda *_: pytest.fail("the source was read")
    )
    targets_df = plans.protection_targets(spark, awkward, published.path)
    assert_same_rows(targets_df, run_sql(awkward, features_sql.PROTECTION_TARGETS))


@pytest.mark.parametrize(("buckets", "added"), [(4, 0), (12, 0), (3, 1)])
def test_no_extra_shuffle_when_bucket_count_is_multiple_of_shuffle_partitions(
    spark, tidy, buckets, added
):
    df = features.build_feature_table(*RetailTables(spark, tidy).panel_inputs()).select(
        *SERIES_KEYS, "demand_lag_1", "city"
    )
    assert (
        len(collect_shuffle_metrics(repartition_by_bucket(df, buckets)))
        == len(collect_shuffle_metrics(df)) + added
    )


def test_bucket_count_scales_with_inventory_size(spark):
    with spark_settings(spark, {SHUFFLE_PARTITIONS_KEY: 300}):
        sizes = [
            0,
            10 * LEDGER_BYTES_PER_BUCKET,
            100 * LEDGER_BYTES_PER_BUCKET,
            301 * LEDGER_BYTES_PER_BUCKET,
            10**14,
        ]
        assert [choose_bucket_count(spark, size) for size in sizes] == [
            8,
            10,
            300,
            600,
            99_900,
        ]


@pytest.mark.parametrize("buckets", [3, 8])
def test_replace_partitions_preserves_bucketing(spark, tmp_path, buckets):
    def create_inventory_df(start_date, num_days, demand):
        rows = [
            row
            for n in range(9)
            for row in series(
                f"S{n}", first=start_date, demand_units=[demand] * num_days
            )
        ]
        return create_table_df(spark, INVENTORY, rows)

    folder = OutputFolder(spark, str(tmp_path / "it's a, b 5%"))
    folder.write("days", create_inventory_df(day(0), 90, 1), BY_MONTH, buckets=buckets)
    folder.replace_partitions(
        "days", create_inventory_df(day(31), 2, 100), ["2025-02-01"]
    )
    totals_df = (
        folder.read("days")
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("demand_units").alias("total"))
    )
    assert (
        collect_shuffle_metrics(totals_df) == []
        and column(totals_df, "total", "store_id") == [262] * 9
    )
    assert (
        len(
            {
                frozenset(files_by_bucket(partition_dir))
                for partition_dir in folder.locations("days")
            }
        )
        == 1
    )
    assert all(
        "2025-02-01" in file
        for file in folder.read_days("days", day(32), day(32)).inputFiles()
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_publishes_empty_feature_table(spark, tmp_path, output):
    features_df = plans.feature_table(
        spark, write_tables(tmp_path / "source", {}), output
    )
    assert (len(features_df.columns), features_df.count()) == (50, 0)
