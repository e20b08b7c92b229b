"""Bin edge selection for numeric features, using the same sample and algorithm as MLlib."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.concurrency import run_concurrently
from shelfcast.sources.scratch import materialize

# The sample is only used to compute bin edges. Binning and training use every row.
EDGE_SAMPLE_ROWS = 10_000

MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 250_000
SMALL_DATASET_PARTITIONS = 8


def repartition_by_row_hash(
    df: DataFrame, row_count: int, row_hash: Column
) -> DataFrame:
    """Evenly repartition and sort training rows by row hash, independently of their storage layout.

    MLlib samples by position within partitions. This layout depends only on the data, so the model is
    reproducible across reruns, cluster sizes and executor failures.
    """
    min_partitions = min(row_count // MIN_PARTITION_ROWS, SMALL_DATASET_PARTITIONS)
    num_partitions = max(math.ceil(row_count / MAX_PARTITION_ROWS), min_partitions, 1)
    partitioned_df = df.withColumn("_order", row_hash).repartition(
        num_partitions, "_order"
    )
    return partitioned_df.sortWithinPartitions("_order").drop("_order")


def sample_rows_for_binning(
    examples: DataFrame, row_counts: Sequence[int], seed: int
) -> list[DataFrame]:
    """Return the ``_row`` hashes that MLlib would sample from the examples in canonical order.

    ``row_counts[0]`` is the total example count. An optional second count requests a sample of the non-``_stopping``
    rows, with the same partitioning. Only the hashes are shuffled, once, and the shuffle files are then cleaned up.
    """
    spark = examples.sparkSession
    keys_df = examples.select("_row", "_stopping")

    def to_dataframe(rdd) -> DataFrame:
        return DataFrame(
            spark._jsparkSession.createDataFrame(rdd, keys_df._jdf.schema()), spark
        )

    ordered_rdd = repartition_by_row_hash(
        keys_df, row_counts[0], F.col("_row")
    )._jdf.rdd()
    # Sample through the RDD API, because ``DataFrame.sample`` selects different rows for the same seed.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()

    def sample(predicate: str, row_count: int) -> DataFrame:
        df = to_dataframe(ordered_rdd).where(predicate)
        if row_count > EDGE_SAMPLE_ROWS:
            df = to_dataframe(
                df._jdf.rdd().sample(False, EDGE_SAMPLE_ROWS / row_count, sample_seed)
            )
        return materialize(df.select("_row").distinct())

    samples = run_concurrently(
        spark,
        *[
            partial(sample, *args)
            for args in zip(("true", "NOT _stopping"), row_counts)
        ],
    )
    ordered_rdd.cleanShuffleDependencies(True)
    return samples


def compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, max_bins: int
) -> np.ndarray:
    """Return midpoints that split the sampled values into at most ``max_bins`` bins of roughly equal weight.

    The value zero is assigned the sample's ``expected_weight`` minus the total weight of the non-zero values.
    """
    order = np.lexsort((weights, values))
    order = order[values[order] != 0]
    values, weights = values[order], weights[order]
    zero_weight = expected_weight - weights.sum()
    if zero_weight > 1e-9 * expected_weight:
        values = np.append(values, 0)
        weights = np.append(weights, zero_weight)
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    cumulative_weights = np.bincount(inverse_indices, weights).cumsum().tolist()
    edges = []
    target_weight = stride = expected_weight / max_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            edges.append(midpoint)
            target_weight += stride
    return np.array(edges)
