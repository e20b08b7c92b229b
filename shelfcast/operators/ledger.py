"""Inventory ledger calculations: roll-forward, stockouts, write-offs and turnover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_number, day_of_month_bit, series_window
from shelfcast.functions.numeric import (
    MONEY,
    clip_negative_to_zero,
    rounded_ratio,
    sum_or_zero,
)
from shelfcast.settings import GRAIN, SERIES_KEYS
from shelfcast.sources.schemas import INVENTORY


def roll_forward(
    movements: DataFrame, keys: Sequence[str] = tuple(SERIES_KEYS)
) -> DataFrame:
    """Derive the ledger columns from receipts, demand and each group's first ``opening_stock``.

    Unmet demand counts as lost sales. A closed form (Lindley, 1952) avoids iteration: let the balance go
    negative as if demand were backordered. The largest deficit to date equals cumulative lost sales, and
    adding it back to the balance gives the closing stock.
    """
    window_spec = Window.partitionBy(*keys).orderBy("date")
    cumulative = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    received = F.col("received_units")
    demand = F.col("demand_units")
    balance = F.first("opening_stock").over(cumulative) + F.sum(received - demand).over(
        cumulative
    )
    balances_df = movements.withColumn("_balance", balance).withColumns(
        {
            "_lost_by_today": -F.least(F.min("_balance").over(cumulative), F.lit(0)),
            "_lost_by_yesterday": -F.least(F.min("_balance").over(preceding), F.lit(0)),
        }
    )
    lost_sales = F.col("_lost_by_today") - F.col("_lost_by_yesterday")
    units_sold = demand - lost_sales
    closing_stock = F.col("_balance") + F.col("_lost_by_today")
    ledger_cols = {
        "opening_stock": closing_stock + units_sold - received,
        "units_sold": units_sold,
        "lost_sales": lost_sales,
        "closing_stock": closing_stock,
        "stockout_flag": (lost_sales > 0).cast("int"),
    }
    return balances_df.withColumns(ledger_cols).drop(
        "_balance", "_lost_by_today", "_lost_by_yesterday"
    )


def rebuild_ledger(inventory: DataFrame) -> DataFrame:
    """Rebuild a consistent ledger from recorded stock movements, treating null or negative values as 0."""
    movement_cols = [
        F.greatest(column, F.lit(0)).cast("long").alias(column)
        for column in ("opening_stock", "received_units", "demand_units")
    ]
    return roll_forward(inventory.select(*GRAIN, *movement_cols)).select(
        INVENTORY.columns
    )


def stockout_episodes(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one row per run of consecutive stockout days, with lost units and estimated lost revenue."""
    stockouts = inventory.where(F.col("stockout_flag") == 1).select(
        *GRAIN, "lost_sales"
    )
    prices = sales.select(*GRAIN, "selling_price").join(stockouts, GRAIN, "left_semi")
    # Gaps and islands: day number minus row number is constant across consecutive calendar days.
    episode_id = day_number() - F.row_number().over(series_window())
    return (
        stockouts.join(prices, GRAIN, "left")
        .withColumn("episode", episode_id)
        .groupBy(*SERIES_KEYS, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("stockout_days"),
            F.sum("lost_sales").alias("lost_units"),
            F.sum(F.col("lost_sales") * F.col("selling_price"))
            .cast(MONEY)
            .alias("estimated_lost_sales_value"),
        )
        .drop("episode")
    )


def compute_overnight_stock_changes(
    inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Summarize discrepancies between closing stock and the next day's opening stock, per series.

    Row-level balance checks cannot detect these. Only consecutive calendar days with both
    values present are compared. Losses are valued at the current unit cost.
    """
    previous_row = F.lag(F.struct("date", "closing_stock")).over(series_window())
    shrinkage = F.col("yesterday.closing_stock").cast("long") - F.col("opening_stock")
    return (
        inventory.withColumn("yesterday", previous_row)
        .where((F.datediff("date", "yesterday.date") == 1) & shrinkage.isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("nights_compared"),
            F.count_if(shrinkage > 0).alias("write_off_nights"),
            F.sum(clip_negative_to_zero(shrinkage)).alias("written_off_units"),
            F.sum(clip_negative_to_zero(-shrinkage)).alias("found_units"),
        )
        .join(products.select("product_id", "unit_cost"), "product_id", "left")
        .select(
            *SERIES_KEYS,
            "nights_compared",
            "write_off_nights",
            "written_off_units",
            "found_units",
            (F.col("written_off_units") * F.col("unit_cost"))
            .cast(MONEY)
            .alias("written_off_cost"),
        )
    )


def stock_turnover(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute average stock value and days of supply per category and month.

    Stock and sales are valued at the current unit cost, each over the ledger days where it is non-null. Days that
    could not be valued are counted by reason. Products missing from ``products`` fall under the null category.
    """
    product_month_df = inventory.groupBy(
        "product_id", F.trunc("date", "month").alias("month")
    ).agg(
        F.sum("closing_stock").alias("stock_days"),
        F.sum("units_sold").alias("sold"),
        F.bit_or(F.when(F.col("closing_stock").isNotNull(), day_of_month_bit())).alias(
            "dates"
        ),
        F.count("*").alias("days"),
        F.count_if(F.isnull("closing_stock")).alias("without_stock"),
        F.count_if(F.isnull("units_sold")).alias("without_sales"),
    )
    stock_value, cost_of_sales = (
        F.sum(F.col(units) * F.col("unit_cost")) for units in ("stock_days", "sold")
    )
    num_valued_dates = F.bit_count(
        F.bit_or(F.when(F.col("unit_cost").isNotNull(), F.col("dates")))
    )
    return (
        product_month_df.join(products, "product_id", "left")
        .groupBy("category", "month")
        .agg(
            rounded_ratio(stock_value, num_valued_dates).alias("average_stock_value"),
            cost_of_sales.cast(MONEY).alias("cost_of_sales"),
            rounded_ratio(stock_value, cost_of_sales).alias("days_of_supply"),
            F.sum("days").alias("ledger_days"),
            sum_or_zero(F.when(F.isnull("unit_cost"), F.col("days"))).alias(
                "days_without_cost"
            ),
            F.sum("without_stock").alias("days_without_stock"),
            F.sum("without_sales").alias("days_without_sales"),
        )
    )
