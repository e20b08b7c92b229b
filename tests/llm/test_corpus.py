"""Tests for shared operator helpers: bounded sampling, and materialisation that preserves the session config."""

import pytest
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.llm.corpus import hash_sample, bottom_k, read_optional_table, store

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.mark.parametrize("partitions", [1, 64])
def test_hash_sample_matches_full_sort_and_prefilters_rows(spark, partitions):
    df = spark.range(500_000, numPartitions=partitions)
    sample_df = hash_sample(df, 2000)
    assert (
        sample_df.collect()
        == df.orderBy(F.shiftrightunsigned(F.xxhash64("id"), 1)).limit(2000).collect()
    )
    node = sample_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Filter":
        node = node.children().head()
    assert node.metrics().apply("numOutputRows").value() < 2300


def test_bottom_k_applies_tiebreaker_and_hash_sample_handles_small_inputs(spark):
    df = spark.range(10)
    assert [
        row.id for row in bottom_k(df, -(F.col("id") % 3), 4, F.desc("id")).collect()
    ] == [8, 5, 2, 7]
    assert (hash_sample(df, 99).count(), hash_sample(df.limit(0), 99).count()) == (
        10,
        0,
    )


def test_concurrent_store_calls_preserve_session_config(spark):
    session = spark.newSession()
    stored_dfs = map_concurrently(
        session, lambda size: store(session.range(size * 1000)), range(8)
    )
    assert (
        stored_dfs[-1].count() == 7000
        and session.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    )
    session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    store(session.range(1))
    assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) == "false"


def test_read_optional_table_returns_none_only_if_missing(spark, tmp_path):
    assert read_optional_table(spark, str(tmp_path), "absent") is None
    (tmp_path / "hollow.parquet").mkdir()
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        read_optional_table(spark, str(tmp_path), "hollow")
