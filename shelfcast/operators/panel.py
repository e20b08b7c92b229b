"""The daily panel: one row per store, product and day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import series_window, weekday_name
from shelfcast.operators.keys import (
    deduplicate,
    deduplicate_stored,
    join_daily,
    join_daily_by_series,
    join_master,
    build_membership_filter,
    require_unique,
)
from shelfcast.settings import GRAIN, SERIES_KEYS
from shelfcast.sources.schemas import PRODUCTS, STORES
from shelfcast.sources.scratch import materialize

PRICE_COLUMNS = ["selling_price", "promotion_id", "discount_pct"]
CONTEXT_COLUMNS = [*PRICE_COLUMNS, *PRODUCTS.values, *STORES.values, "is_promotion"]


def is_promotion() -> Column:
    return F.col("promotion_id").isNotNull().cast("int")


def priced_days(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Left-join the price and promotion columns from sales onto the daily ledger.

    Takes tables as stored. Exact duplicates are removed; conflicting rows for a key fail the job.
    """
    daily_df = deduplicate_stored(inventory, GRAIN, "inventory").drop("copies")
    prices = deduplicate_stored(sales, GRAIN, "daily_sales").select(
        *GRAIN, *PRICE_COLUMNS
    )
    return join_daily(daily_df, prices, "left")


def with_attributes(
    df: DataFrame, products: DataFrame, stores: DataFrame, series: DataFrame
) -> DataFrame:
    """Add product and store attributes, null where unmatched. A duplicate dimension key fails the job."""
    for table, dim_df in ((PRODUCTS, products), (STORES, stores)):
        df = join_master(
            df,
            require_unique(dim_df.select(table.columns), table.key, table.name),
            series=series,
        )
    return df


def build_panel(
    inventory: DataFrame, sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Join the four source tables into a panel with exactly one row per ledger day. Takes tables as stored."""
    # Partitioning by series avoids reshuffling the daily rows, even if a dimension table is too large to broadcast.
    daily_df = join_daily_by_series(
        inventory, sales, ("inventory", "daily_sales"), PRICE_COLUMNS
    )
    panel = with_attributes(daily_df, products, stores, series=inventory)
    return panel.withColumn("is_promotion", is_promotion()).select(
        *inventory.columns, *CONTEXT_COLUMNS
    )


def with_period_labels(panel: DataFrame) -> DataFrame:
    """Add the weekday name and the ``yyyy-MM`` month, for grouping in analyses."""
    return panel.withColumns(
        {
            "weekday": weekday_name(F.weekday("date")),
            "year_month": F.date_format("date", "yyyy-MM"),
        }
    )


def densify(inventory: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row per series and day from ``start`` to ``end``, filling missing demand with 0.

    Each record is exploded into the dates up to the next record, and a series' first and last records extend
    to the range boundaries, which avoids a calendar join. ``is_filled`` flags imputed zeros, and
    ``is_listed`` flags dates from the series' first record through its last.
    """
    window_spec = series_window()
    is_first = F.lag("date").over(window_spec).isNull()
    spans_df = inventory.select(
        *SERIES_KEYS,
        F.col("date").alias("recorded_on"),
        "demand_units",
        F.when(is_first, F.lit(start))
        .otherwise(F.greatest("date", F.lit(start)))
        .alias("span_start"),
        F.lead("date").over(window_spec).alias("next_recorded_on"),
    ).withColumn("span_end", F.least(F.date_sub("next_recorded_on", 1), F.lit(end)))
    dense_df = spans_df.where(F.col("span_start") <= F.col("span_end")).withColumn(
        "date", F.explode(F.sequence("span_start", "span_end"))
    )
    is_recorded = F.col("date") == F.col("recorded_on")
    demand = F.when(is_recorded, F.col("demand_units"))
    in_gap = (F.col("date") > F.col("recorded_on")) & F.col(
        "next_recorded_on"
    ).isNotNull()
    return dense_df.select(
        *GRAIN,
        F.coalesce(demand, F.lit(0)).alias("demand_units"),
        demand.isNull().alias("is_filled"),
        (is_recorded | in_gap).alias("is_listed"),
    )


def get_latest_date(df: DataFrame) -> date:
    """Return the latest date in ``df``, or ``date.max`` if it is empty.

    The value is collected to the driver so that filters using it can prune files and partitions.
    """
    return df.agg(F.max("date")).first()[0] or date.max


def with_lookback(df: DataFrame, start: date, lookback_rows: int) -> DataFrame:
    """Return rows from ``start`` onward, plus at least ``lookback_rows`` preceding rows per series where available.

    Takes a table as stored and deduplicates it. Windows of up to ``lookback_rows`` rows give the same results as on
    the full table, without shuffling the full history: the last few weeks cover nearly every series,
    and a membership filter limits the scan of older dates mostly to series with gaps in those weeks.
    """
    day = F.col("date")
    lookback_start = start - timedelta(days=2 * lookback_rows)
    recent_df = df.where(day >= lookback_start)
    sparse_series = materialize(
        recent_df.groupBy(*SERIES_KEYS)
        .agg(
            F.size(F.collect_set(F.when(day < start, day))).alias("rows_before"),
            F.max(day).alias("last_date"),
        )
        .where((F.col("rows_before") < lookback_rows) & (F.col("last_date") >= start))
        .select(*SERIES_KEYS)
    )
    older_df = deduplicate(
        df.where((day < lookback_start) & build_membership_filter(sparse_series)), GRAIN
    )
    return deduplicate(recent_df, GRAIN).unionByName(
        older_df.join(sparse_series, SERIES_KEYS, "left_semi")
    )
