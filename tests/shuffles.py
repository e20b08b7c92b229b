"""Helpers for collecting runtime shuffle metrics and counting the Spark jobs an action triggers."""

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes_per_task: list[int]


def collect_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the query and return metrics for each shuffle in its final physical plan."""
    df.collect()
    return list(_iter_plan_shuffles(df._jdf.queryExecution().executedPlan()))


def count_shuffled_rows(df: DataFrame) -> int:
    return sum(shuffle.rows for shuffle in collect_shuffle_metrics(df))


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def _iter_plan_shuffles(node) -> Iterator[ShuffleMetrics]:
    if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
        row_count = int(str(node.getRuntimeStatistics().rowCount().get()))
        yield ShuffleMetrics(
            row_count, list(node.mapStats().get().bytesByPartitionId())
        )
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
    for child in children:
        yield from _iter_plan_shuffles(child)
