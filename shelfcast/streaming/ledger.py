"""Streaming jobs for the stock ledger feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.accuracy import METRICS
from shelfcast.functions.numeric import (
    clip_negative_to_zero,
    percent,
    ratio,
    rounded_percent,
)
from shelfcast.functions.stock import safety_stock, stockout_risk
from shelfcast.operators.evaluation import plans_as_forecast, with_actuals
from shelfcast.operators.features import with_history
from shelfcast.operators.keys import deduplicate, join_master, build_membership_filter
from shelfcast.operators.replenishment import VARIABILITY, VARIABILITY_ROWS
from shelfcast.settings import GRAIN, SERIES_KEYS, SERVICE_FACTOR
from shelfcast.sources.outputs import BY_MONTH, OutputFolder
from shelfcast.sources.schemas import INVENTORY
from shelfcast.sources.tables import RetailTables
from shelfcast.streaming.arrivals import record_arrivals
from shelfcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

STORE_TOTALS = "store_daily_totals"
WEEKLY_ACCURACY = "weekly_forecast_accuracy"
STOCK_RISK = "stock_risk_changes"

# Compact the change log into one partition at this many generations to keep reads fast.
MAX_GENERATIONS = 32


def stream_store_daily_totals(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain demand, sales and stockout totals per store and day, handling late and duplicate ledger rows."""
    ledger_df = RetailTables(spark, source).stream(INVENTORY, pace.batch_bytes)
    folder = OutputFolder(spark, output)
    folder.declare(
        STORE_TOTALS,
        _aggregate_store_totals(_compute_store_measures(ledger_df)).schema,
        BY_MONTH,
    )

    def process_batch(batch_df: DataFrame) -> None:
        new_df, months = record_arrivals(batch_df, folder, f"{STORE_TOTALS}_arrivals")
        measures_df = _compute_store_measures(deduplicate(new_df, GRAIN))
        existing_df = folder.read(STORE_TOTALS, months).select(measures_df.columns)
        folder.replace_partitions(
            STORE_TOTALS,
            _aggregate_store_totals(existing_df.unionByName(measures_df)),
            months,
        )

    run_stream(
        ledger_df.drop("opening_stock", "received_units", "closing_stock"),
        folder,
        STORE_TOTALS,
        process_batch,
        pace,
    )
    return folder.read(STORE_TOTALS)


def stream_forecast_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track the demand plan's weekly accuracy per category as actuals arrive; late rows update their week's metrics."""
    tables = RetailTables(spark, source)
    folder = OutputFolder(spark, output)
    plans_df = plans_as_forecast(tables.demand_plans)
    categories_df = tables.products.select("product_id", "category")
    ledger_df = tables.stream(INVENTORY, pace.batch_bytes).select(
        *GRAIN, "demand_units"
    )
    folder.declare(
        WEEKLY_ACCURACY,
        _aggregate_weekly_accuracy(
            _compute_error_terms(tables.inventory, plans_df, categories_df)
        ).schema,
    )
    in_plan_range = _date_range_filter(plans_df)

    def process_batch(batch_df: DataFrame) -> None:
        batch_df = batch_df.where(in_plan_range)
        new_df = deduplicate(
            record_arrivals(batch_df, folder, f"{WEEKLY_ACCURACY}_arrivals").rows, GRAIN
        )
        error_terms_df = _compute_error_terms(
            new_df, plans_df.where(_date_range_filter(batch_df)), categories_df
        )
        existing_df = folder.read(WEEKLY_ACCURACY).select(error_terms_df.columns)
        folder.write(
            WEEKLY_ACCURACY,
            _aggregate_weekly_accuracy(existing_df.unionByName(error_terms_df)),
        )

    run_stream(ledger_df, folder, WEEKLY_ACCURACY, process_batch, pace)
    return folder.read(WEEKLY_ACCURACY).select("week_start", "category", *METRICS)


def stream_stock_risk(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    service_factor: float = SERVICE_FACTOR,
) -> DataFrame:
    """Maintain each series' stockout risk from its latest ledger date and the preceding demand history.

    The state holds each series' latest rows by date, so a late row is merged in date order or is too old to
    affect the result. Each batch writes a new generation with one row per affected series; use
    ``current_stock_risk`` to read them.
    """
    tables = RetailTables(spark, source)
    folder = OutputFolder(spark, output)
    ledger_df = tables.stream(INVENTORY, pace.batch_bytes).select(
        *GRAIN, "demand_units", "closing_stock"
    )
    lead_times_df = tables.products.where(F.col("lead_time_days") > 0).select(
        "product_id", "lead_time_days"
    )

    def build_changes(history_df: DataFrame, generation: int) -> DataFrame:
        return _compute_stock_risk(
            history_df, lead_times_df, service_factor
        ).withColumn("generation", F.lit(generation))

    def process_batch(batch_df: DataFrame) -> None:
        generations = folder.partitions(STOCK_RISK)
        generation = max(map(int, generations), default=0) + 1
        if len(generations) >= MAX_GENERATIONS:
            compacted_df = _get_latest_records(folder.read(STOCK_RISK)).withColumn(
                "generation", F.lit(generation - 1)
            )
            folder.replace_partitions(STOCK_RISK, compacted_df, generations)
        batch_keys_df = folder.scratch(batch_df.select(*SERIES_KEYS).distinct())
        state_df = _get_latest_records(
            folder.read(STOCK_RISK).where(build_membership_filter(batch_keys_df))
        ).join(batch_keys_df, SERIES_KEYS)
        history_df = (
            state_df.select(*SERIES_KEYS, F.inline("recent_days"))
            .unionByName(batch_df)
            .distinct()
        )
        folder.replace_partitions(
            STOCK_RISK, build_changes(history_df, generation), [str(generation)]
        )

    folder.declare(STOCK_RISK, build_changes(tables.inventory, 0).schema, "generation")
    run_stream(ledger_df, folder, STOCK_RISK, process_batch, pace)
    return current_stock_risk(folder)


def current_stock_risk(folder: OutputFolder) -> DataFrame:
    """Read the latest risk for each series with a lead time from the output folder of ``stream_stock_risk``."""
    latest_df = _get_latest_records(folder.read(STOCK_RISK)).where(
        F.col("lead_time_days").isNotNull()
    )
    return latest_df.drop("lead_time_days", "recent_days", "generation")


def _get_latest_records(changes_df: DataFrame) -> DataFrame:
    recency_rank = F.row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy(F.desc("generation"))
    )
    return (
        changes_df.withColumn("age", recency_rank).where(F.col("age") == 1).drop("age")
    )


def _date_range_filter(rows: DataFrame) -> Column:
    return F.col("date").between(*rows.agg(F.min("date"), F.max("date")).first())


def _sum_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[F.sum(column).alias(column) for column in df.columns if column not in keys]
    )


def _compute_store_measures(ledger_df: DataFrame) -> DataFrame:
    """Compute each ledger row's additive measures for the daily store totals."""
    return ledger_df.select(
        "date",
        "store_id",
        F.lit(1).alias("products"),
        F.col("stockout_flag").eqNullSafe(1).cast("int").alias("stockout_products"),
        "demand_units",
        "units_sold",
        F.col("lost_sales").alias("lost_units"),
    )


def _aggregate_store_totals(measures_df: DataFrame) -> DataFrame:
    totals_df = _sum_by_keys(measures_df, ["date", "store_id"])
    return totals_df.withColumn(
        "lost_demand_pct", rounded_percent(F.col("lost_units"), F.col("demand_units"))
    )


def _compute_error_terms(
    ledger_df: DataFrame, plans_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Compute additive error terms for each planned day. Decimal terms make the weekly sums order-independent."""
    error = F.col("prediction") - F.col("demand_units")
    return join_master(
        with_actuals(plans_df, ledger_df), categories_df, series=plans_df
    ).select(
        F.trunc("date", "week").alias("week_start"),
        "category",
        F.lit(1).alias("rows_evaluated"),
        error.alias("total_error"),
        F.abs(error).alias("absolute_error"),
        (error * error).alias("squared_error"),
        F.abs(F.col("demand_units").cast("long")).alias("absolute_demand"),
    )


def _aggregate_weekly_accuracy(error_terms_df: DataFrame) -> DataFrame:
    row_count = F.col("rows_evaluated")
    return _sum_by_keys(error_terms_df, ["week_start", "category"]).withColumns(
        {
            "mae": ratio(F.col("absolute_error"), row_count),
            "rmse": F.sqrt(ratio(F.col("squared_error"), row_count)),
            "wape_pct": percent(F.col("absolute_error"), F.col("absolute_demand")),
            "bias": ratio(F.col("total_error"), row_count),
        }
    )


def _compute_stock_risk(
    days: DataFrame, lead_times_df: DataFrame, service_factor: float
) -> DataFrame:
    """Compute each series' risk on its latest date, with the ``recent_days`` history needed for later updates."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    ranked_df = days.withColumn(
        "age", F.row_number().over(series_window.orderBy(F.desc("date")))
    )
    latest_df = (
        with_history(
            ranked_df.where(F.col("age") <= VARIABILITY_ROWS + 1),
            lags=(),
            windows=[VARIABILITY_ROWS],
        )
        .withColumn(
            "recent_days",
            F.collect_list(F.struct("date", "demand_units", "closing_stock")).over(
                series_window
            ),
        )
        .where(F.col("age") == 1)
        .withColumn(
            "expected_daily_demand",
            clip_negative_to_zero(F.col(f"demand_rolling_mean_{VARIABILITY_ROWS}")),
        )
    )
    lead_days = F.col("lead_time_days")
    stock = F.col("closing_stock")
    lead_time_demand = F.col("expected_daily_demand") * lead_days
    reorder_point = lead_time_demand + safety_stock(
        F.col(VARIABILITY), lead_days, service_factor
    )
    return latest_df.join(lead_times_df, "product_id", "left").select(
        *SERIES_KEYS,
        "date",
        stock.alias("current_inventory"),
        "expected_daily_demand",
        reorder_point.alias("reorder_point"),
        stockout_risk(stock, lead_time_demand, reorder_point).alias("stockout_risk"),
        "lead_time_days",
        "recent_days",
    )
