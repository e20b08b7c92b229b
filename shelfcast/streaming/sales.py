"""Streaming jobs for the sales feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.frames import spread, union_all
from shelfcast.plans.corrections import CURRENT_SALES, merge_uploads, start_sales
from shelfcast.settings import GRAIN, SERIES_KEYS
from shelfcast.sources.outputs import BY_MONTH, OutputFolder
from shelfcast.sources.schemas import DAILY_SALES, INVENTORY, SALES_UPLOADS
from shelfcast.sources.tables import RetailTables
from shelfcast.streaming.arrivals import record_arrivals
from shelfcast.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

DISCREPANCIES = "sales_discrepancies"

_DAYS_PER_CHUNK = 16
# Sentinel for an entry with null units, so that null can mean a missing entry. Smaller than any 32-bit int.
_UNKNOWN_UNITS = -(1 << 32)


def stream_sales_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert uploads into a stored sales table as they arrive, quarantining invalid lines.

    The table is initialised from the source's sales and keeps the latest upload line per day, store and product.
    """
    tables = RetailTables(spark, source)
    folder = OutputFolder(spark, output)
    with folder.release():
        start_sales(tables, folder)
    run_stream(
        tables.stream(SALES_UPLOADS, pace.batch_bytes),
        folder,
        CURRENT_SALES,
        partial(merge_uploads, folder),
        pace,
    )
    return folder.read(CURRENT_SALES).drop("landed_at")


def stream_sales_reconciliation(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Reconcile the sales and ledger feeds as they arrive, maintaining a table of daily discrepancies.

    That table also serves as the state for unmatched rows, so reconciled days need no storage
    beyond their bit in the arrivals bitmask.
    """
    tables = RetailTables(spark, source)
    folder = OutputFolder(spark, output)
    sales_df = tables.stream(DAILY_SALES, pace.batch_bytes).withColumn(
        "is_sale", F.lit(True)
    )
    ledger_df = tables.stream(INVENTORY, pace.batch_bytes).withColumn(
        "is_sale", F.lit(False)
    )
    entries_df = union_all([sales_df, ledger_df]).select(
        *GRAIN, "is_sale", "units_sold"
    )
    folder.declare(DISCREPANCIES, _find_discrepancies(entries_df).schema, BY_MONTH)

    def process_batch(batch_df: DataFrame) -> None:
        new_df, months = record_arrivals(
            batch_df, folder, f"{DISCREPANCIES}_arrivals", [*SERIES_KEYS, "is_sale"]
        )
        pending_df = _discrepancies_to_entries(folder.read(DISCREPANCIES, months))
        folder.replace_partitions(
            DISCREPANCIES,
            _find_discrepancies(
                pending_df.unionByName(_get_unreconciled_entries(new_df))
            ),
            months,
        )

    run_stream(entries_df, folder, DISCREPANCIES, process_batch, pace)
    return folder.read(DISCREPANCIES)


def _get_unreconciled_entries(entries_df: DataFrame) -> DataFrame:
    """Deduplicate the entries and drop the days on which both feeds match.

    Each series is compared in multi-day chunks, pivoted by day, so that tasks hold and shuffle one key per
    chunk instead of one per day.
    """
    epoch_day = F.unix_date("date")
    is_sale = F.col("is_sale")
    units = F.col("units")
    chunked_df = entries_df.withColumns(
        {
            "start": epoch_day - F.pmod(epoch_day, _DAYS_PER_CHUNK),
            "place": F.pmod(epoch_day, _DAYS_PER_CHUNK),
            "units": F.coalesce("units_sold", F.lit(_UNKNOWN_UNITS)),
        }
    )
    units_by_day = F.array(
        *[
            F.max(F.when(F.col("place") == offset, units))
            for offset in range(_DAYS_PER_CHUNK)
        ]
    )
    per_feed_df = chunked_df.groupBy("start", *SERIES_KEYS, "is_sale").agg(
        units_by_day.alias("units")
    )
    mismatched_chunks_df = (
        spread(per_feed_df, "start", *SERIES_KEYS)
        .groupBy("start", *SERIES_KEYS)
        .agg(
            F.max(F.when(is_sale, units)).alias("sales"),
            F.max(F.when(~is_sale, units)).alias("ledger"),
        )
        .where("NOT sales <=> ledger")
    )
    exploded_df = mismatched_chunks_df.select(
        "start",
        *SERIES_KEYS,
        "sales",
        "ledger",
        F.explode(F.lit([*range(_DAYS_PER_CHUNK)])).alias("place"),
    )
    unpivoted_df = exploded_df.where("NOT sales[place] <=> ledger[place]").selectExpr(
        "date_from_unix_date(start + place) AS date",
        *SERIES_KEYS,
        "stack(2, true, sales[place], false, ledger[place]) AS (is_sale, units)",
    )
    units_sold = F.nullif(units, F.lit(_UNKNOWN_UNITS)).cast("int").alias("units_sold")
    return unpivoted_df.where(units.isNotNull()).select(*GRAIN, "is_sale", units_sold)


def _find_discrepancies(entries_df: DataFrame) -> DataFrame:
    """Return the keys that are missing from one feed or whose units differ between feeds."""
    is_sale = F.col("is_sale")
    units = F.col("units_sold")
    sales_units = F.max(F.when(is_sale, units))
    inventory_units = F.max(F.when(~is_sale, units))
    issue = (
        F.when(F.bool_and(is_sale), "missing_inventory")
        .when(~F.bool_or(is_sale), "missing_sales")
        .when(sales_units != inventory_units, "units_differ")
    )
    compared_df = entries_df.groupBy(*GRAIN).agg(
        issue.alias("issue"),
        sales_units.alias("sales_units"),
        inventory_units.alias("inventory_units"),
    )
    return compared_df.where(F.col("issue").isNotNull())


def _discrepancies_to_entries(discrepancies_df: DataFrame) -> DataFrame:
    """Reconstruct the feed entries that produced the given discrepancies."""

    def get_feed_entries(
        is_sale: bool, missing_issue: str, units_column: str
    ) -> DataFrame:
        present_df = discrepancies_df.where(F.col("issue") != missing_issue)
        return present_df.select(
            *GRAIN,
            F.lit(is_sale).alias("is_sale"),
            F.col(units_column).alias("units_sold"),
        )

    return get_feed_entries(True, "missing_sales", "sales_units").unionByName(
        get_feed_entries(False, "missing_inventory", "inventory_units")
    )
