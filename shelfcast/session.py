"""Build and tune Spark sessions for the command line and local development."""

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Joins on store, product or promotion ids rely on adaptive query execution (AQE) to handle skewed keys, even
# when that costs an extra shuffle. The JVM does not JIT-compile methods over 8,000 bytes, which wide rows
# can produce, so Spark falls back from whole-stage codegen for those stages.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# A daily row takes about 6 bytes in Parquet and 20 in a shuffle, but over 100 in a task's hash table or sort. With
# Spark's defaults of 128 and 64 MB, a task would hold gigabytes and spill to disk.
PARTITION_SIZE_CONFIGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# About 700,000 daily rows, which one task can still sort with all their feature columns.
PARQUET_BYTES_PER_PARTITION = 4 << 20
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_CHOSEN_PARTITIONS_KEY = "shelfcast.chosenInitialPartitions"


def tune_for_daily_tables(spark: SparkSession) -> None:
    """Apply the partition size and codegen method limits without overriding values already set on the session."""
    for key, value in (
        PARTITION_SIZE_CONFIGS
        | {_HUGE_METHOD_LIMIT_KEY: DEFAULTS[_HUGE_METHOD_LIMIT_KEY]}
    ).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_shuffle_partitions(spark: SparkSession, parquet_bytes: int) -> None:
    """Scale the initial shuffle partition count to a daily table's size, unless the user has configured it.

    AQE coalesces small partitions, but never splits large ones in an aggregation or a window. The count is
    never lowered, because DataFrames over a larger table may not have been evaluated yet.
    """
    current_count = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
    required_count = math.ceil(parquet_bytes / PARQUET_BYTES_PER_PARTITION)
    default_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if current_count == spark.conf.get(_CHOSEN_PARTITIONS_KEY, None) and (
        current_count or required_count > default_count
    ):
        for key in (INITIAL_PARTITIONS_KEY, _CHOSEN_PARTITIONS_KEY):
            spark.conf.set(
                key, max(required_count, default_count, int(current_count or 0))
            )


def build_session(
    app_name: str = "shelfcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master specified by ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def build_local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session that partitions even files of a few megabytes across all cores."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(settings={**local_settings, **(settings or {})})
