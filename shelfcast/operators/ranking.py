"""Ranks, running totals and exact quantiles over tables too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def get_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``list_rank``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("list_rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def with_running_total(
    df: DataFrame,
    order_by: SortOrder,
    value: Column,
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add the running sum of ``value`` over a total ordering, restarting for each non-null value of ``within``.

    A plain window would process each group in a single task. Instead, rows are range-partitioned, summed
    within each partition, and offset by the totals of the preceding partitions. ``within`` should have
    low cardinality, since the offsets table has one row per partition and group.
    """
    group_cols = [within] if within else []
    # Range boundaries are sampled, so materialize the partition assignment before using it twice.
    ranged_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        ranged_df.groupBy(*group_cols, "_range")
        .agg(F.sum(value).alias("_total"))
        .select(
            *group_cols,
            "_range",
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_offset")
        )
    )
    cumulative = (
        Window.partitionBy(*group_cols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranged_df.withColumn("_inside", F.sum(value).over(cumulative))
        .join(F.broadcast(offsets_df), [*group_cols, "_range"])
        .select(*df.columns, (F.col("_offset") + F.col("_inside")).alias(output_col))
    )


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, within: str | None = None
) -> DataFrame:
    """Add a 1-based row number over a total ordering, computed in parallel."""
    return with_running_total(df, order_by, F.lit(1), output_col, within)


def compute_exact_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    within: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of the non-null values, one column per named quantile.

    Spark's ``percentile`` collects every distinct value in one task. This instead counts each value, computes
    cumulative counts with a parallel running total, and interpolates between the two values on either
    side of each quantile. Without ``within``, the result always has one row.
    """
    group_cols = [within] if within else []
    value = F.col(column)
    counts_df = (
        df.where(value.isNotNull())
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_df = with_running_total(
        counts_df, [column], F.col("_copies"), "_through", within
    )
    sizes_df = cumulative_df.groupBy(*group_cols).agg(F.sum("_copies").alias("_size"))
    distribution_df = (
        cumulative_df.join(F.broadcast(sizes_df), group_cols)
        if group_cols
        else cumulative_df.withColumn("_size", sizes_df.scalar())
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_through") > position, value))

    def interpolate(quantile: float) -> Column:
        position = (F.col("_size") - 1) * quantile
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return distribution_df.groupBy(*group_cols).agg(
        *[interpolate(q).alias(name) for name, q in quantiles.items()]
    )
