"""Exploratory demand statistics to inform model selection.

``ledger`` is a DataFrame of ``totals.ledger_terms``, either at daily grain or partially aggregated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import WEEKDAYS
from shelfcast.functions.numeric import (
    percent,
    ratio,
    scaled_covariance,
    std_from_sums,
    sum_or_zero,
)
from shelfcast.operators.frames import (
    alias_columns,
    aggregate_and_unpivot,
    cross_join_summaries,
)
from shelfcast.operators.keys import join_master
from shelfcast.operators.ranking import compute_exact_quantiles
from shelfcast.operators.totals import add_up
from shelfcast.settings import SERIES_KEYS

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}
SERIES_MEASURES = ("mean_demand", "cv", "zero_demand_pct")


def demand_measures() -> dict[str, Column]:
    """Return expressions for demand level, variability and intermittency over aggregated ledger terms."""
    count = F.col("demand_days")
    total = F.col("demand_units")
    mean = ratio(total, count)
    std = std_from_sums(count, total, F.col("squared_demand"))
    return {
        "mean_demand": mean,
        "std_demand": std,
        "zero_demand_pct": percent(F.col("zero_days"), F.col("days")),
        "total_demand": total,
        "cv": ratio(std, mean),
    }


def compute_demand_statistics(ledger: DataFrame, *keys: str) -> DataFrame:
    return add_up(ledger, *keys).select(*keys, *alias_columns(demand_measures()))


def series_statistics(ledger: DataFrame) -> DataFrame:
    return compute_demand_statistics(ledger, *SERIES_KEYS)


def aggregate_by_profile(ledger: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate ledger terms and count products per demand profile, excluding any missing from ``products``."""
    product_totals = add_up(ledger, "product_id").join(products, "product_id")
    return add_up(product_totals, "demand_profile", count_as="products")


def profile_statistics(ledger: DataFrame, products: DataFrame) -> DataFrame:
    return aggregate_by_profile(ledger, products).select(
        "demand_profile", "products", *alias_columns(demand_measures())
    )


def count_products_by_profile(products: DataFrame) -> DataFrame:
    return (
        products.dropna(subset=["demand_profile"])
        .groupBy("demand_profile")
        .agg(F.count("*").alias("products"))
    )


def panel_summary(ledger: DataFrame) -> DataFrame:
    """Summarize the panel's size, date range and totals in one row. Distinct counts run on per-series aggregates."""
    return add_up(ledger, *SERIES_KEYS).agg(
        sum_or_zero("days").alias("row_count"),
        F.min("first_date").alias("start_date"),
        F.max("last_date").alias("end_date"),
        F.count_distinct("store_id").alias("stores"),
        F.count_distinct("product_id").alias("products"),
        F.count("*").alias("series_count"),
        F.sum("demand_units").alias("total_demand"),
        F.sum("units_sold").alias("total_sold"),
        F.sum("lost_units").alias("total_lost"),
        F.sum("stockout_days").alias("stockout_rows"),
        percent(F.sum("stockout_days"), F.sum("flagged_days")).alias(
            "stockout_rate_pct"
        ),
    )


def stockout_censoring(stockouts: DataFrame, correlation_terms: DataFrame) -> DataFrame:
    """Return one row with the sales shortfall on stockout days and the demand-sales correlation over all days."""
    demand = F.col("demand_units").cast("long")
    shortfalls = stockouts.select(
        percent(demand - F.col("units_sold"), demand).alias("shortfall")
    )
    means_df = stockouts.agg(
        F.count("*").alias("stockout_rows"),
        F.avg("demand_units").alias("mean_demand"),
        F.avg("units_sold").alias("mean_sold"),
        F.avg("lost_sales").alias("mean_lost"),
    )
    median_df = compute_exact_quantiles(
        shortfalls, "shortfall", {"median_understatement_pct": 0.5}
    )
    return cross_join_summaries(
        means_df, median_df, demand_sales_correlation(correlation_terms)
    )


def demand_sales_correlation(correlation_terms: DataFrame) -> DataFrame:
    """Return the Pearson correlation as one row. Exact sums give null, not rounding noise, for a constant column."""

    def covariance(left: str, right: str) -> Column:
        sum_cols = (
            "compared_days",
            f"compared_{left}",
            f"compared_{right}",
            f"{left}_by_{right}",
        )
        return scaled_covariance(*map(F.col, sum_cols))

    denominator = F.sqrt(covariance("demand", "demand") * covariance("sold", "sold"))
    correlation = ratio(covariance("demand", "sold"), denominator)
    return add_up(correlation_terms).select(
        correlation.alias("demand_sales_correlation")
    )


def weekday_demand(ledger: DataFrame) -> DataFrame:
    """Compute mean demand per weekday, Monday to Sunday. Always returns seven rows."""
    mean = ratio(F.col("demand_units"), F.col("demand_days"))
    means = {
        name: [F.max(F.when(F.col("index") == index, mean)).alias("mean_demand")]
        for index, name in enumerate(WEEKDAYS)
    }
    return aggregate_and_unpivot(
        add_up(ledger, F.weekday("date").alias("index")), "weekday", means
    )


def series_distribution(stats_df: DataFrame) -> DataFrame:
    """Summarize the distribution of each ``series_statistics`` measure across series. Scans the input several times."""
    aggregates = {
        measure: [
            F.count(measure).alias("series_count"),
            F.avg(measure).alias("mean_value"),
            (
                F.stddev_samp(measure) * (F.min(measure) < F.max(measure)).cast("int")
            ).alias("std_value"),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        ]
        for measure in SERIES_MEASURES
    }
    unpivoted_df = stats_df.unpivot([], list(SERIES_MEASURES), "measure", "value")
    return (
        aggregate_and_unpivot(stats_df, "measure", aggregates)
        .join(
            compute_exact_quantiles(unpivoted_df, "value", QUANTILES, within="measure"),
            "measure",
            "left",
        )
        .select(
            "measure",
            "series_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUANTILES,
            "max_value",
        )
    )


def daily_demand_vs_sales(ledger: DataFrame) -> DataFrame:
    return add_up(ledger, "date").select("date", "demand_units", "units_sold")


def estimate_demand_quantiles(
    inventory: DataFrame, products: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily demand quantiles per category and month using mergeable sketches of bounded size."""
    approx_quantiles = F.percentile_approx(
        "demand_units", list(QUANTILES.values()), round(1 / rank_error)
    )
    estimates_df = (
        join_master(inventory, products.select("product_id", "category"))
        .where(F.col("demand_units").isNotNull())
        .groupBy("category", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("row_count"), approx_quantiles.alias("estimates"))
    )
    quantile_cols = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return estimates_df.select("category", "month", "row_count", *quantile_cols)


def estimate_assortment_coverage(
    inventory: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct counts of products, series and series with stockouts over a store-by-month cube.

    HyperLogLog sketches are built per store and month and then rolled up, so the ledger is scanned once and
    duplicate rows have no effect. The default precision has a standard error of 0.8%.
    """
    series_hash = F.xxhash64(*SERIES_KEYS)
    sketch_inputs = {
        "products": F.xxhash64("product_id"),
        "series_count": series_hash,
        "stockout_series": F.when(F.col("stockout_flag") == 1, series_hash),
    }
    sketches_df = inventory.groupBy(
        "store_id", F.trunc("date", "month").alias("month")
    ).agg(
        *[
            F.hll_sketch_agg(value, log2_registers).alias(name)
            for name, value in sketch_inputs.items()
        ]
    )
    level = F.get(
        F.lit(["store_month", "store", "month", "all"]), F.grouping_id().cast("int")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    cube_df = sketches_df.cube("store_id", "month").agg(
        level.alias("level"), *estimates
    )
    return cube_df.select("level", "store_id", "month", *sketch_inputs)
