"""Daily analysis tables: the demand panel, the promotion calendar and the reconciled inventory ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import expiry, ledger, panel, promotions, spikes
from shelfcast.operators.keys import join_daily_by_series
from shelfcast.settings import GRAIN
from shelfcast.sources.outputs import BY_MONTH, OutputFolder
from shelfcast.sources.schemas import DAILY_SALES, DEMAND_PLANS, INVENTORY, PROMOTIONS
from shelfcast.sources.stored import choose_bucket_count
from shelfcast.sources.tables import RetailTables


def demand_panel(spark: SparkSession, source: str) -> DataFrame:
    """Join the ledger, prices, products and stores into one row per series and day, failing on join fan-out."""
    return panel.with_period_labels(
        panel.build_panel(*RetailTables(spark, source).panel_inputs())
    )


def dense_demand_panel(
    spark: SparkSession,
    source: str,
    start: date = date(2024, 1, 1),
    end: date = date(2025, 12, 31),
) -> DataFrame:
    """Fill in missing dates for every series so that row offsets equal day offsets."""
    return panel.densify(
        RetailTables(spark, source).unique_in_place(INVENTORY), start, end
    )


def active_promotions(spark: SparkSession, source: str) -> DataFrame:
    """Resolve overlapping promotions to one active promotion per store, product and day."""
    return promotions.active_promotions(RetailTables(spark, source).unique(PROMOTIONS))


def promotion_prices(spark: SparkSession, source: str) -> DataFrame:
    """Compute expected daily prices from list prices and promotions, and compare them with actual selling prices."""
    tables = RetailTables(spark, source)
    return promotions.due_prices(
        tables.daily_sales, tables.unique(PROMOTIONS), tables.products
    )


def promotion_scorecard(
    spark: SparkSession, source: str, baseline_days: int = 28
) -> DataFrame:
    """Report each promotion's revenue, lost sales and observed lift over the pre-promotion baseline."""
    tables = RetailTables(spark, source)
    return promotions.promotion_results(
        tables.unique(PROMOTIONS), tables.inventory, tables.daily_sales, baseline_days
    )


def stock_ledger_rollforward(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild a balanced ledger by rolling each series' initial stock forward with receipts and demand."""
    return ledger.rebuild_ledger(RetailTables(spark, source).unique_in_place(INVENTORY))


def stockout_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Group consecutive stockout days into episodes, with lost units and estimated lost revenue."""
    tables = RetailTables(spark, source)
    return ledger.stockout_episodes(
        tables.unique(INVENTORY, F.col("stockout_flag") == 1), tables.daily_sales
    )


def stock_write_offs(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate overnight stock losses, gains and write-off cost per series."""
    tables = RetailTables(spark, source)
    return ledger.compute_overnight_stock_changes(tables.inventory, tables.products)


def stock_turnover(spark: SparkSession, source: str) -> DataFrame:
    """Report stock value and days of supply per category and month to show the capital cost of avoiding stockouts."""
    tables = RetailTables(spark, source)
    return ledger.stock_turnover(tables.inventory, tables.products)


def stock_expiry_risk(spark: SparkSession, source: str) -> DataFrame:
    """Split current stock into lots by receipt date and estimate the units and cost expiring under planned demand."""
    tables = RetailTables(spark, source)
    inventory = tables.stored(INVENTORY)
    latest_date = panel.get_latest_date(inventory)
    demand_plans = tables.unique(DEMAND_PLANS, F.col("date") == latest_date)
    return expiry.compute_expiry_risk(
        expiry.split_stock_into_lots(inventory, latest_date),
        demand_plans,
        tables.products,
    )


def demand_spike_cleansing(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rule: spikes.SpikeRule = spikes.DEFAULT_SPIKE_RULE,
) -> DataFrame:
    """Return non-promotional demand spikes and write the full history with those spikes capped.

    The ``cleaned_demand_history`` table contains every ledger row with both recorded and cleaned demand. It is
    bucketed by series, so forecasting and safety stock features can be computed from it without a shuffle.
    """
    tables = RetailTables(spark, source)
    table_names = (INVENTORY.name, DAILY_SALES.name)
    daily_df = join_daily_by_series(
        tables.stored(INVENTORY),
        tables.stored(DAILY_SALES),
        table_names,
        ["promotion_id"],
    )
    with OutputFolder(spark, output).release() as folder:
        num_buckets = choose_bucket_count(spark, tables.size(INVENTORY))
        saved_df = folder.write(
            "cleaned_demand_history",
            spikes.cap_spikes(daily_df, rule),
            BY_MONTH,
            buckets=num_buckets,
        )
    return saved_df.where("is_spike").select(
        *GRAIN, "demand_units", *spikes.SPIKE_STAT_COLUMNS, "cleaned_demand"
    )
