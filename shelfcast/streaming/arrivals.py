"""Deduplicate streaming rows across micro-batches, with no limit on lateness."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_of_month_bit
from shelfcast.settings import SERIES_KEYS
from shelfcast.sources.outputs import BY_MONTH, OutputFolder
from shelfcast.sources.scratch import temporary


class NewArrivals(NamedTuple):
    """Rows not seen in earlier batches (including in-batch duplicates) and the month partitions the batch affects."""

    rows: DataFrame
    months: list[str]


def record_arrivals(
    batch_df: DataFrame,
    folder: OutputFolder,
    state_table: str,
    keys: Sequence[str] = tuple(SERIES_KEYS),
) -> NewArrivals:
    """Return the rows of ``batch_df`` whose date and keys are new, and mark them as seen in ``state_table``.

    The state table stores one integer bitmask per series and month, with a bit for each day seen. A month
    of state is thus the size of one day of the feed, and late rows rewrite only their own month partitions.
    """
    encoded_df = batch_df.withColumns(
        {"month": F.expr(BY_MONTH), "day_bit": day_of_month_bit()}
    )

    def aggregate_bitmasks(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy("month", *keys).agg(F.bit_or(column).alias("days_seen"))

    with temporary(aggregate_bitmasks(encoded_df, "day_bit")) as batch_masks_df:
        folder.declare(state_table, batch_masks_df.schema, partition_by="month")
        months = folder.partitions_of(state_table, batch_masks_df)
        state_df = folder.read(state_table, months)
        folder.replace_partitions(
            state_table,
            aggregate_bitmasks(state_df.unionByName(batch_masks_df), "days_seen"),
            months,
        )

    is_new = F.coalesce("days_seen", F.lit(0)).bitwiseAND(F.col("day_bit")) == 0
    return NewArrivals(
        encoded_df.join(state_df, ["month", *keys], "left")
        .where(is_new)
        .select(batch_df.columns),
        months,
    )
