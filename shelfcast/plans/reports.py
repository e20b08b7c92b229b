"""Build the thirteen business reports, individually or together. Invalid values are included as recorded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import reports, totals
from shelfcast.operators.frames import union_all
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import INVENTORY
from shelfcast.sources.tables import RetailTables


def business_report_pack(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all thirteen reports from one aggregation of the daily tables and return their row and column counts."""
    tables = RetailTables(spark, source)
    products, stores = tables.products, tables.stores
    is_present = F.lit(True)
    daily_df = totals.joined_terms(
        tables.daily_sales.withColumn("in_sales", is_present),
        tables.inventory.withColumn("in_ledger", is_present),
        "full",
    )
    series_totals, date_totals = totals.compute_marginal_totals(
        daily_df, ["in_sales", "in_ledger", "is_promotion"]
    )
    sales_totals = series_totals.where("in_sales")
    ledger_totals = series_totals.where("in_ledger")
    matched_totals = sales_totals.where("in_ledger")
    reports_by_name = {
        "overall_performance": reports.overall_performance(matched_totals),
        "store_performance": reports.store_performance(matched_totals, stores),
        "top_products_by_revenue": reports.top_products_by_revenue(
            sales_totals, products
        ),
        "top_products_by_lost_value": reports.top_products_by_lost_value(
            matched_totals, products
        ),
        "category_performance": reports.category_performance(matched_totals, products),
        "promotion_comparison": reports.promotion_comparison(matched_totals),
        "promotion_lift_by_profile": reports.promotion_lift(matched_totals, products),
        "monthly_trend": reports.monthly_trend(date_totals.where("in_ledger")),
        "weekday_pattern": reports.weekday_pattern(date_totals.where("in_ledger")),
        "profile_behaviour": reports.profile_behaviour(ledger_totals, products),
        "stockout_hotspots": reports.stockout_hotspots(ledger_totals, stores, products),
        "category_leaders": reports.category_leaders(sales_totals, products),
        "worst_series_trend": reports.compute_series_trend(
            tables.inventory, reports.get_highest_loss_series(ledger_totals)
        ),
    }
    with OutputFolder(spark, output).release() as folder:
        folder.write_all(reports_by_name)
    return union_all(
        _get_report_size(name, folder.read(name)) for name in reports_by_name
    )


def overall_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return total sales, revenue and demand, and the volume and value of lost demand."""
    return reports.overall_performance(
        _join_sales_and_inventory(RetailTables(spark, source))
    )


def store_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue and lost demand per store, excluding stores missing from the stores table."""
    tables = RetailTables(spark, source)
    return reports.store_performance(_join_sales_and_inventory(tables), tables.stores)


def top_products_by_revenue(
    spark: SparkSession, source: str, top_n: int = 15
) -> DataFrame:
    """Return the products with the highest revenue."""
    tables = RetailTables(spark, source)
    return reports.top_products_by_revenue(
        totals.sales_terms(tables.daily_sales), tables.products, top_n
    )


def top_products_by_lost_value(
    spark: SparkSession, source: str, top_n: int = 15
) -> DataFrame:
    """Return the products with the highest estimated value of sales lost to stockouts."""
    tables = RetailTables(spark, source)
    return reports.top_products_by_lost_value(
        _join_sales_and_inventory(tables), tables.products, top_n
    )


def category_performance(spark: SparkSession, source: str) -> DataFrame:
    """Return demand, revenue and lost demand per product category."""
    tables = RetailTables(spark, source)
    return reports.category_performance(
        _join_sales_and_inventory(tables), tables.products
    )


def category_leaders(spark: SparkSession, source: str, max_rank: int = 3) -> DataFrame:
    """Return the top-ranked products by revenue in each category."""
    tables = RetailTables(spark, source)
    return reports.category_leaders(
        totals.sales_terms(tables.daily_sales), tables.products, max_rank
    )


def promotion_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare demand, sales, price and lost demand between promotion and non-promotion days."""
    return reports.promotion_comparison(
        _join_sales_and_inventory(RetailTables(spark, source))
    )


def promotion_lift_by_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return the observed (not causal) demand lift on promotion days per demand profile."""
    tables = RetailTables(spark, source)
    return reports.promotion_lift(_join_sales_and_inventory(tables), tables.products)


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return demand, sales and lost demand per calendar month."""
    return reports.monthly_trend(
        totals.ledger_terms(RetailTables(spark, source).unique_in_place(INVENTORY))
    )


def weekday_pattern(spark: SparkSession, source: str) -> DataFrame:
    """Return mean demand and sales per day of the week."""
    return reports.weekday_pattern(
        totals.ledger_terms(RetailTables(spark, source).inventory)
    )


def profile_behaviour(spark: SparkSession, source: str) -> DataFrame:
    """Return mean demand, variability and the share of zero-demand days per demand profile."""
    tables = RetailTables(spark, source)
    return reports.profile_behaviour(
        totals.ledger_terms(tables.inventory), tables.products
    )


def stockout_hotspots(spark: SparkSession, source: str, top_n: int = 20) -> DataFrame:
    """Return the store-product pairs with the most units lost to stockouts."""
    tables = RetailTables(spark, source)
    return reports.stockout_hotspots(
        totals.ledger_terms(tables.inventory), tables.stores, tables.products, top_n
    )


def worst_series_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return daily demand and its rolling average for the store-product pair with the most lost units."""
    tables = RetailTables(spark, source)
    return reports.compute_series_trend(
        tables.inventory,
        reports.get_highest_loss_series(reports.loss_terms(tables.stored(INVENTORY))),
    )


def _join_sales_and_inventory(tables: RetailTables) -> DataFrame:
    return totals.joined_terms(tables.daily_sales, tables.inventory)


def _get_report_size(name: str, report_df: DataFrame) -> DataFrame:
    return report_df.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        F.lit(len(report_df.columns)).alias("column_count"),
    )
