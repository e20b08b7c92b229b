"""Inter-store transfers that fill orders from surplus stock in the same city before purchasing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.stock import risk_rank
from shelfcast.operators.planner import COST, QUANTITY

_POOL_KEYS = ["date", "product_id", "city"]


def plan_transfers(recommendations: DataFrame) -> DataFrame:
    """Allocate surplus stock (whole units above target) to orders for the same product in the same city.

    Orders are prioritized by risk, then size, and filled from the largest surplus first; store id breaks ties.
    Stores with no city or with their own order supply nothing. ``purchase_saved`` is null if the cost is unknown.

    Running totals map orders and surpluses to intervals of cumulative units, and each overlap between an
    order and a surplus is a transfer. This avoids a self-join and yields fewer transfers than stores per pool.
    """
    is_order = F.col(QUANTITY) > 0
    units = F.when(is_order, F.col(QUANTITY)).otherwise(
        F.floor(F.col("current_inventory") - F.col("target_inventory"))
    )
    positions = recommendations.where(F.col("city").isNotNull()).withColumns(
        {"is_order": is_order, "units": units}
    )
    priority = F.when(is_order, risk_rank(F.col("stockout_risk")))
    priority_window = Window.partitionBy(*_POOL_KEYS).orderBy(
        priority, F.desc("units"), "store_id"
    )
    order_end, surplus_end = (
        F.sum(F.when(side, F.col("units"))).over(priority_window)
        for side in (is_order, ~is_order)
    )
    endpoints = positions.where("units > 0").withColumn(
        "end", F.when(is_order, order_end).otherwise(surplus_end)
    )

    reverse_window = Window.partitionBy(*_POOL_KEYS).orderBy(F.desc("end"), "is_order")

    def backfill_store(side: Column) -> Column:
        store = F.struct(
            "store_id", "stockout_risk", F.try_divide(COST, QUANTITY).alias("unit_cost")
        )
        return F.last(F.when(side, store), ignorenulls=True).over(reverse_window)

    length = F.col("end") - F.lead("end", 1, 0).over(reverse_window)
    intervals = endpoints.withColumns(
        {
            "giver": backfill_store(~is_order),
            "taker": backfill_store(is_order),
            "units": length,
        }
    )
    return intervals.where(
        "units > 0 AND giver IS NOT NULL AND taker IS NOT NULL"
    ).select(
        *_POOL_KEYS,
        F.col("giver.store_id").alias("from_store_id"),
        F.col("taker.store_id").alias("to_store_id"),
        "taker.stockout_risk",
        "units",
        (F.col("units") * F.col("taker.unit_cost")).alias("purchase_saved"),
    )
