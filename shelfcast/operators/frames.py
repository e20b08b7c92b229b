"""Reshaping helpers for report tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    unioned_df = union_all(summaries)
    return unioned_df.agg(
        *[F.max(column).alias(column) for column in unioned_df.columns]
    )


def aggregate_and_unpivot(
    df: DataFrame, label_col: str, measures: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Aggregate ``df`` in one pass and return one row of measures per label, even if the input is empty."""
    structs = [
        F.struct(F.lit(label).alias(label_col), *columns)
        for label, columns in measures.items()
    ]
    return df.agg(F.array(*structs).alias("entries")).select(F.inline("entries"))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the JVM, which avoids starting a Python worker."""
    fields = StructType.fromDDL(schema).fields
    structs = [
        F.struct(
            *[
                F.lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            ]
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions before a fan-out or compute-heavy step.

    The partition count is explicit because AQE sizes partitions by input bytes and would coalesce them into too few.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return spark._jconf.numShufflePartitions()
