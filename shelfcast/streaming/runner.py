"""Run a streaming query that writes to an output folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfcast.sources.outputs import OutputFolder


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. Without an ``interval`` (e.g. ``"5 minutes"``), the stream processes available data and stops."""

    interval: str | None = None
    batch_bytes: int = 64 * 1024**3


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    stream_df: DataFrame,
    folder: OutputFolder,
    name: str,
    process_batch: Callable[[DataFrame], None],
    pace: TriggerConfig,
) -> None:
    """Commit each micro-batch as one release of ``folder``, resuming from the checkpoint stored there under ``name``."""

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with folder.release():
            process_batch(batch_df)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{folder.path}/_checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
