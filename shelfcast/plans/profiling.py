"""Demand profiling and exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import profiling, promotions, reports, totals
from shelfcast.operators.panel import is_promotion, priced_days, with_attributes
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import INVENTORY
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import RetailTables


def demand_profiling(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write demand level, variability and intermittency statistics per series, along with summary reports."""
    tables = RetailTables(spark, source)
    inventory, sales, products, stores = tables.panel_inputs()
    daily_df = priced_days(inventory, sales).withColumn("is_promotion", is_promotion())
    terms = totals.with_terms(daily_df, totals.LEDGER_TERMS | totals.CORRELATION_TERMS)
    series_totals, daily_totals = totals.compute_marginal_totals(
        terms, ["is_promotion"]
    )
    enriched_totals = with_attributes(
        series_totals, products, stores, series=series_totals
    )
    with OutputFolder(spark, output).release() as folder:
        statistics = folder.write(
            "series_statistics", profiling.series_statistics(enriched_totals)
        )
        folder.write_all(
            {
                "panel_summary": profiling.panel_summary(enriched_totals),
                "stockout_censoring": profiling.stockout_censoring(
                    _load_stockouts(tables), daily_totals
                ),
                "profile_statistics": profiling.profile_statistics(
                    enriched_totals, products
                ),
                "store_type_statistics": profiling.compute_demand_statistics(
                    enriched_totals, "store_type"
                ),
                "promotion_demand": reports.promotion_lift(enriched_totals, products),
                "weekday_demand": profiling.weekday_demand(daily_totals),
                "series_distribution": profiling.series_distribution(statistics),
                "daily_demand_vs_sales": profiling.daily_demand_vs_sales(daily_totals),
            }
        )
    return statistics


def panel_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the demand history in one row: row count, date range, series count, demand, sales and stockouts."""
    return profiling.panel_summary(_load_ledger_terms(spark, source))


def profile_statistics(spark: SparkSession, source: str) -> DataFrame:
    """Compute unrounded demand level, variability and intermittency statistics per demand profile."""
    tables = RetailTables(spark, source)
    return profiling.profile_statistics(
        totals.ledger_terms(tables.inventory), tables.products
    )


def weekday_demand(spark: SparkSession, source: str) -> DataFrame:
    """Compute mean demand for all seven days of the week, returning null for days with no demand data."""
    return profiling.weekday_demand(
        totals.ledger_terms(RetailTables(spark, source).unique_in_place(INVENTORY))
    )


def profile_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count catalogue products per demand profile and rank the profiles by descending count."""
    counts = profiling.count_products_by_profile(RetailTables(spark, source).products)
    ranked_df = with_row_number(
        counts, [F.desc("products"), "demand_profile"], "list_rank"
    )
    return ranked_df.withColumn("list_rank", F.col("list_rank").cast("int"))


def stockout_censoring(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much sales understate demand during stockouts. This bias is why the models train on demand."""
    tables = RetailTables(spark, source)
    terms = totals.with_terms(tables.inventory, totals.CORRELATION_TERMS)
    return profiling.stockout_censoring(_load_stockouts(tables), terms)


def series_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the distribution of level, variability and intermittency across series, using exact percentiles."""
    statistics = profiling.series_statistics(_load_ledger_terms(spark, source))
    return profiling.series_distribution(materialize(statistics))


def daily_demand_vs_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate chain-wide demand and sales by date."""
    return profiling.daily_demand_vs_sales(_load_ledger_terms(spark, source))


def approx_demand_quantiles(
    spark: SparkSession, source: str, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles of daily demand per category and month."""
    tables = RetailTables(spark, source)
    return profiling.estimate_demand_quantiles(
        tables.inventory, tables.products, rank_error
    )


def approx_assortment_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct counts of listed and out-of-stock products and series per store and month, with rollups."""
    return profiling.estimate_assortment_coverage(
        RetailTables(spark, source).stored(INVENTORY)
    )


def abc_xyz_segments(spark: SparkSession, source: str) -> DataFrame:
    """Classify products by revenue share (ABC) and demand variability (XYZ) to prioritise planning effort."""
    tables = RetailTables(spark, source)
    sales = totals.sales_terms(tables.daily_sales)
    ledger = totals.ledger_terms(tables.inventory)
    return reports.segment_products(sales, ledger, tables.products)


def price_elasticity_fit(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each product's price elasticity from history and return it alongside the catalogue value."""
    tables = RetailTables(spark, source)
    return promotions.price_elasticity(
        tables.inventory, tables.daily_sales, tables.products
    )


def _load_ledger_terms(spark: SparkSession, source: str) -> DataFrame:
    return totals.ledger_terms(RetailTables(spark, source).inventory)


def _load_stockouts(tables: RetailTables) -> DataFrame:
    return tables.unique(INVENTORY, F.col("stockout_flag") == 1)
