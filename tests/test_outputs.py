from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfcast.sources.outputs import (
    BY_DAY,
    BY_MONTH,
    BY_WEEK,
    OutputFolder,
    choose_date_partitioning,
)
from shelfcast.sources.scratch import materialize, get_checkpoint_dir, temporary
from tests.made_up import column, day, create_df

JANUARY = "2025-01-01"
FEBRUARY = "2025-02-01"
MARCH = "2025-03-01"


def days(spark, *offsets):
    return create_df(
        spark, "date date, n int", [(day(offset), offset) for offset in offsets]
    )


def published(spark, output, table_name):
    return column(OutputFolder(spark, output).read(table_name), "n")


def test_new_release_replaces_only_rewritten_tables(spark, output):
    with OutputFolder(spark, output).release() as folder:
        folder.write_all({"a": days(spark, 1), "b": days(spark, 2)})
    (superseded_path,) = folder.locations("a")
    with OutputFolder(spark, output).release() as folder:
        folder.write("a", days(spark, 3))
        assert published(spark, output, "a") == [1]
    assert (published(spark, output, "a"), published(spark, output, "b")) == ([3], [2])
    assert folder.superseded() == [superseded_path]
    assert Path(superseded_path).exists()


def test_failed_release_publishes_nothing(spark, output):
    folder = OutputFolder(spark, output)
    with folder.release():
        folder.write("a", days(spark, 1))
    with pytest.raises(RuntimeError), folder.release():
        folder.write_all({"a": days(spark, 2), "b": days(spark, 2)})
        raise RuntimeError("stopped")
    assert folder.names == OutputFolder(spark, output).names == ["a"]
    assert published(spark, output, "a") == [1]


def test_second_concurrent_writer_fails_to_commit(spark, output):
    first_writer = OutputFolder(spark, output)
    second_writer = OutputFolder(spark, output)
    with first_writer.release():
        first_writer.write("a", days(spark, 1))
    with pytest.raises(FileExistsError), second_writer.release():
        second_writer.write("a", days(spark, 2))
    assert published(spark, output, "a") == [1]


def test_replace_partitions_overwrites_or_clears_only_specified_partitions(
    spark, output
):
    with OutputFolder(spark, output).release() as folder:
        folder.write("a", days(spark, 0, 31, 59), BY_MONTH)
    january_path, february_path, march_path = folder.locations("a")
    with folder.release():
        folder.replace_partitions("a", days(spark, 32), [FEBRUARY, MARCH])
    assert published(spark, output, "a") == [0, 32]
    assert folder.locations("a", [JANUARY]) == [january_path]
    assert folder.superseded() == [february_path, march_path]
    with pytest.raises(ValueError, match="outside the partitions"):
        folder.replace_partitions("a", days(spark, 1), [FEBRUARY])


def test_read_days_prunes_partitions_outside_date_range(spark, output):
    folder = OutputFolder(spark, output)
    folder.write("a", days(spark, 0, 31, 40, 59), BY_MONTH, rebalance=False)
    single_day_df = folder.read_days("a", day(40), day(40))
    assert column(single_day_df, "n") == [40] and all(
        FEBRUARY in path for path in single_day_df.inputFiles()
    )
    assert column(folder.read_days("a", day(-5), day(31)), "n") == [0, 31]


def test_scratch_tables_are_deleted_when_release_ends(spark, output):
    with OutputFolder(spark, output).release() as folder:
        scratch_file = Path(
            folder.scratch(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()


def test_stage_reruns_only_when_inputs_change(spark, output):
    runs = []

    def run_stage(fingerprint):
        folder = OutputFolder(spark, output)
        folder.stage(
            ["a"],
            fingerprint,
            lambda: runs.append(folder.write("a", days(spark, len(runs)))),
        )

    for fingerprint in ("x", "x", "y", "x"):
        run_stage(fingerprint)
    assert published(spark, output, "a") == [2]


def test_larger_tables_get_finer_partitions():
    assert [
        choose_date_partitioning(size) for size in (10**6, 5 * 10**10, 10**14)
    ] == [BY_MONTH, BY_WEEK, BY_DAY]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with temporary(spark.range(3)) as temp_df:
        assert temp_df.agg(F.sum("id")).first()[0] == 3
        temp_dir = Path(temp_df.inputFiles()[0].removeprefix("file://")).parent
    assert not temp_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
