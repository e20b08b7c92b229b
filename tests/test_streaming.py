"""Streaming results must match batch results regardless of input order, batching, duplicates or interruptions."""

import random

import pytest
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import DAILY_SALES, INVENTORY
from shelfcast.streaming import ledger, ledger_sql
from shelfcast.streaming.runner import TriggerConfig
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import day, append_file, series

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


def fail_before_checkpoint_commit(monkeypatch):
    """Inject a worst-case failure: after a micro-batch is published but before its checkpoint is committed."""
    original_publish = OutputFolder._publish

    def publish_then_fail(folder):
        original_publish(folder)
        if folder.spark.streams.active:
            raise RuntimeError("stopped")

    monkeypatch.setattr(OutputFolder, "_publish", publish_then_fail)


def test_small_batch_writes_only_affected_series_and_old_generations_are_compacted(
    spark, tidy_rows, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(ledger, "MAX_GENERATIONS", 2)
    for table, rows in tidy_rows.items():
        append_file(tmp_path, table, rows)
    ledger.stream_stock_risk(spark, str(tmp_path), output)
    for store_id in ("S1", "S2"):
        append_file(
            tmp_path,
            INVENTORY,
            series(store_id, first=day(365), demand_units=[5], closing_stock=[0]),
        )

    risk_df = ledger.stream_stock_risk(spark, str(tmp_path), output, ONE_FILE_PER_BATCH)
    assert_same_rows(risk_df, run_sql(str(tmp_path), ledger_sql.STREAM_STOCK_RISK))
    generation_counts_df = (
        OutputFolder(spark, output)
        .read(ledger.STOCK_RISK)
        .groupBy("generation")
        .count()
    )
    assert dict(generation_counts_df.collect()) == {2: 12, 3: 1}
