"""Inventory ageing and expiry risk for on-hand stock."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip_negative_to_zero
from shelfcast.operators.keys import join_master
from shelfcast.settings import GRAIN, SERIES_KEYS


def split_stock_into_lots(inventory: DataFrame, as_of_date: date) -> DataFrame:
    """Split positive closing stock on ``as_of_date`` into lots by ``received_date``. Accepts raw stored rows.

    Assumes FIFO, so remaining stock is allocated to the most recent receipts. Unallocated stock is treated as
    received on the series' first date. Only days with a receipt are included in the single shuffle.
    """
    receipt = F.when(F.col("received_units") > 0, F.struct("date", "received_units"))
    series_df = (
        inventory.where(F.col("date") <= as_of_date)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.collect_set(receipt).alias("receipts"),
            F.min("date").alias("first_date"),
            F.max(F.when(F.col("date") == as_of_date, F.col("closing_stock"))).alias(
                "stock"
            ),
        )
        .where(F.col("stock") > 0)
    )
    later_receipts = F.filter("receipts", lambda x: x["date"] > F.col("first_date"))
    opening_lot = F.struct(
        F.col("first_date").alias("date"), F.col("stock").alias("received_units")
    )
    newer_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unallocated_units = F.col("stock") - F.zeroifnull(
        F.sum("received_units").over(newer_window)
    )
    lots = series_df.select(
        *SERIES_KEYS, "stock", F.inline(F.array_append(later_receipts, opening_lot))
    )
    return (
        lots.withColumn("units_on_hand", F.least("received_units", unallocated_units))
        .where(F.col("units_on_hand") > 0)
        .select(
            F.lit(as_of_date).alias("date"),
            *SERIES_KEYS,
            F.col("date").alias("received_date"),
            "units_on_hand",
        )
    )


def compute_expiry_risk(
    lots: DataFrame, plans: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each lot's expiry date, and the quantity and cost of the units expected to expire unsold.

    Lots sell in FIFO order from the next day, at the ``planned_demand`` in ``plans`` for the snapshot date.
    Cumulative waste is the running maximum of cumulative stock minus the units sellable before expiry, which avoids
    a loop over days. Expired lots are fully at risk; other lots have null risk if the shelf life or plan is missing.
    """
    shelf_life = F.when(F.col("shelf_life_days") > 0, F.col("shelf_life_days"))
    days_to_expiry = shelf_life.cast("long") - F.datediff("date", "received_date")
    sellable = clip_negative_to_zero(F.col("planned_demand")) * clip_negative_to_zero(
        days_to_expiry
    )
    fifo_window = Window.partitionBy(*SERIES_KEYS).orderBy("received_date")
    cumulative_window = fifo_window.rowsBetween(Window.unboundedPreceding, 0)
    waste_df = (
        join_master(lots, products.select("product_id", "shelf_life_days", "unit_cost"))
        .join(plans.select(*GRAIN, "planned_demand"), GRAIN, "left")
        .withColumn(
            "excess",
            clip_negative_to_zero(
                F.sum("units_on_hand").over(cumulative_window) - sellable
            ),
        )
        .withColumn("waste", F.max("excess").over(cumulative_window))
    )
    lot_waste = F.col("waste") - F.lag("waste", 1, 0).over(fifo_window)
    units_at_risk = (
        F.when(days_to_expiry <= 0, F.col("units_on_hand"))
        .otherwise(lot_waste)
        .cast("decimal(18,2)")
    )
    return waste_df.withColumn("units_at_risk", units_at_risk).select(
        *GRAIN,
        "received_date",
        F.date_add("received_date", shelf_life).alias("expiry_date"),
        "units_on_hand",
        "units_at_risk",
        (F.col("units_at_risk") * F.col("unit_cost"))
        .cast("decimal(38,4)")
        .alias("cost_at_risk"),
    )
