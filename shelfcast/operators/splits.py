"""Chronological splits. A random split would leak future data into training."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.checks import check_rows
from shelfcast.operators.frames import create_literal_df
from shelfcast.operators.panel import get_latest_date
from shelfcast.settings import GRAIN, HOLDOUT_DAYS, SERIES_KEYS, Periods

SPLIT_ORDER = ("train", "validation", "test")


@dataclass(frozen=True, eq=False)
class SplitScheme:
    """A named set of filter conditions, one per split. A row may match none of them."""

    name: str
    conditions: dict[str, Column]

    def __getitem__(self, split: str) -> Column:
        return self.conditions[split]

    @property
    def label(self) -> Column:
        return F.coalesce(
            *[F.when(condition, split) for split, condition in self.conditions.items()]
        )


def is_warmed_up() -> Column:
    """Return a condition that is true once a series has enough history for the longest lag."""
    return F.col("demand_lag_28").isNotNull()


def get_holdout_start(df: DataFrame, days: int = HOLDOUT_DAYS) -> date:
    """Return the start date of the last ``days`` calendar days in ``df``."""
    return get_latest_date(df) - timedelta(days=days - 1)


def holdout(start: date) -> SplitScheme:
    return SplitScheme("holdout", {"test": F.col("date") >= start})


def two_way(test_start: date) -> SplitScheme:
    day, warmed_up = F.col("date"), is_warmed_up()
    return SplitScheme(
        "two_way",
        {
            "train": warmed_up & (day < test_start),
            "test": warmed_up & (day >= test_start),
        },
    )


def three_way(periods: Periods) -> SplitScheme:
    day, warmed_up = F.col("date"), is_warmed_up()
    conditions = {
        "train": warmed_up & (day < periods.validation_start),
        "validation": warmed_up & periods.in_validation,
        "test": warmed_up & (day >= periods.test_start),
    }
    return SplitScheme("three_way", conditions)


def purged(periods: Periods) -> SplitScheme:
    """Split for protection-period targets: training horizons must be fully observed and end before the test period."""
    is_eligible = is_warmed_up() & F.col("protection_period_days").isNotNull()
    is_target_known = F.col("protection_period_demand").isNotNull() & (
        F.col("target_end_date") < periods.test_start
    )
    return SplitScheme(
        "purged",
        {"train": is_eligible & is_target_known, "test": is_eligible & periods.in_test},
    )


def describe_splits(df: DataFrame, schemes: Sequence[SplitScheme]) -> DataFrame:
    """Return the date range and row, day and series counts per split, including empty splits, in one pass."""
    scheme_names = [scheme.name for scheme in schemes]
    labelled = df.select(
        *GRAIN, *[scheme.label.alias(scheme.name) for scheme in schemes]
    )
    # Pre-aggregate per day and per series to shrink the table before the unpivot repeats it for each scheme.
    counts = labelled.groupingSets(
        [[*scheme_names, "date"], [*scheme_names, *SERIES_KEYS]], *scheme_names, *GRAIN
    ).count()
    split_stats = (
        counts.unpivot([*GRAIN, "count"], scheme_names, "scheme", "split")
        .where(F.col("split").isNotNull())
        .groupBy("scheme", "split")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum(F.when(F.col("date").isNotNull(), F.col("count"))).alias("row_count"),
            F.count_distinct("date").alias("day_count"),
            F.count_distinct(*SERIES_KEYS).alias("series_count"),
        )
    )
    all_splits = [
        (scheme.name, split) for scheme in schemes for split in scheme.conditions
    ]
    return (
        create_literal_df(df.sparkSession, all_splits, "scheme string, split string")
        .join(split_stats, ["scheme", "split"], "left")
        .fillna(0, ["row_count", "day_count", "series_count"])
    )


def check_chronology(split_stats: DataFrame) -> DataFrame:
    """Check that each split in ``describe_splits`` output starts after the preceding splits in its scheme end."""
    split_index = F.array_position(F.lit(list(SPLIT_ORDER)), F.col("split"))
    preceding_window = (
        Window.partitionBy("scheme")
        .orderBy(split_index)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_prior_end = split_stats.withColumn(
        "earlier_end", F.max("end_date").over(preceding_window)
    )
    return check_rows(
        with_prior_end,
        {"split_overlaps_earlier_one": F.col("start_date") <= F.col("earlier_end")},
    )
