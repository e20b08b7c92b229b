"""Materialize intermediate tables in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.filesystem import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/shelfcast-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    This truncates the lineage, enables column pruning for each consumer, and gives Spark accurate size
    statistics when it decides whether to broadcast the result.
    """
    folder, stored_df = _store(rows)
    folder.remove_at_exit()
    return stored_df


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the block exits, as needed for streaming micro-batches."""
    folder, stored_df = _store(rows)
    try:
        yield stored_df
    finally:
        folder.remove()


def _store(rows: DataFrame) -> tuple[Location, DataFrame]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    # Computed doubles have high cardinality, and attempting dictionary encoding nearly doubles the write time.
    write_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, data_type in rows.dtypes
        if data_type == "double"
    }
    rows.write.options(**write_options).parquet(path)
    return Location(spark, path), spark.read.schema(rows.schema).parquet(path)
