"""Incremental updates to the published feature table that avoid reprocessing the full history."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import map_concurrently
from shelfcast.operators import continuation
from shelfcast.operators.checks import enforce
from shelfcast.operators.frames import create_literal_df
from shelfcast.plans.features import (
    FEATURE_CHECKS,
    FEATURE_MISSINGNESS,
    FEATURES,
    write_features,
)
from shelfcast.plans.summaries import refresh_summaries, summaries_before
from shelfcast.sources.file_spans import FileSpans
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import (
    DAILY_SALES,
    INVENTORY,
    PANEL_TABLES,
    PRODUCTS,
    STORES,
)
from shelfcast.sources.tables import RetailTables

log = logging.getLogger(__name__)

LAST_UPDATE = "last_feature_update"

_FILE_MANIFESTS = {
    INVENTORY: "feature_ledger_files",
    DAILY_SALES: "feature_sales_files",
}


def nightly_feature_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the feature table by overwriting monthly partitions from the earliest change onward.

    The result matches ``feature_table``, and later jobs using the same folder treat it as up to date. Earlier
    partitions are left untouched, and source files that end before the overwritten months are skipped because history
    is read from the folder's demand summaries. A full rebuild happens on the first run, after another job replaces the
    table, or when products, stores or the inventory ledger's first month change, since those affect every row.
    ``last_feature_update`` records what was rewritten and why.
    """
    tables = RetailTables(spark, source)
    folder = OutputFolder(spark, output)
    folder.stage(
        [FEATURES, LAST_UPDATE],
        tables.fingerprint(PANEL_TABLES),
        lambda: _update_features(tables, folder),
    )
    return folder.read(FEATURES)


def _update_features(tables: RetailTables, folder: OutputFolder) -> None:
    dim_fingerprint = tables.fingerprint([PRODUCTS, STORES])
    inventory, sales = map_concurrently(
        tables.spark,
        lambda spec: FileSpans.survey(
            spec, tables.files(spec), folder, _FILE_MANIFESTS[spec]
        ),
        _FILE_MANIFESTS,
    )
    refresh_summaries(folder, inventory.files)
    first_changed_months = [
        spans.changed_from.replace(day=1)
        for spans in (inventory, sales)
        if spans.changed_from
    ]
    start = min(first_changed_months, default=None)
    min_date = inventory.first_date()

    if reason := _get_full_rebuild_reason(folder, dim_fingerprint, start, min_date):
        write_features(tables, folder)
        start = min_date
    elif start:
        _overwrite_months_from(start, min_date, inventory, sales, tables, folder)
        reason = "days_changed"
    else:
        reason = "no_day_changed"
    log.info("feature table written from %s: %s", start, reason)
    schema = "reason string, written_from date, masters string"
    folder.write(
        LAST_UPDATE,
        create_literal_df(tables.spark, [(reason, start, dim_fingerprint)], schema),
    )


def _get_full_rebuild_reason(
    folder: OutputFolder,
    dim_fingerprint: str,
    start: date | None,
    min_date: date | None,
) -> str | None:
    if LAST_UPDATE not in folder:
        return "first_run"
    if folder.made_from(FEATURES) != folder.made_from(LAST_UPDATE):
        return "table_replaced"
    if folder.read(LAST_UPDATE).where(F.col("masters") == dim_fingerprint).isEmpty():
        return "products_or_stores_changed"
    if start and (min_date is None or start <= min_date):
        return "first_month_changed"
    return None


def _overwrite_months_from(
    start: date,
    min_date: date,
    inventory: FileSpans,
    sales: FileSpans,
    tables: RetailTables,
    folder: OutputFolder,
) -> None:
    """Overwrite and validate the monthly partitions from ``start`` onward, preserving the table's bucketing."""

    def list_affected_months() -> list[str]:
        return [
            month for month in folder.partitions(FEATURES) if month >= start.isoformat()
        ]

    history = summaries_before(folder, start)
    inventory_df = inventory.rows_from(start)
    inputs = inventory_df, sales.rows_from(start), tables.products, tables.stores
    old_df = folder.read(FEATURES, list_affected_months())
    months = list_affected_months() + folder.partitions_of(FEATURES, inventory_df)
    folder.replace_partitions(
        FEATURES,
        continuation.build_incremental_features(start, min_date, history, *inputs),
        months,
    )

    new_df = folder.read(FEATURES, list_affected_months())
    folder.write_all(
        {
            FEATURE_CHECKS: continuation.check_incremental_features(
                start, history, new_df
            ),
            FEATURE_MISSINGNESS: continuation.update_missingness(
                folder.read(FEATURE_MISSINGNESS), old_df, new_df
            ),
        }
    )
    enforce("feature table", folder.read(FEATURE_CHECKS))
