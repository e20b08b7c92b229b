"""Helpers for running NumPy code over a text column in size-limited chunks and shuffling arrays in bulk."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import find_runs, slice_by_size
from shelfcast.operators.frames import get_shuffle_partitions, spread

Columns = Sequence[np.ndarray | pa.Array | list]

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_ROWS_PER_BATCH = 1024


def valid_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def add_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from chunks of ``input_col``, replacing any with the same name."""
    spark_schema = _prepare_arrow_schema(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in _slice_by_bytes(values, chunk_bytes):
                yield _to_record_batch(
                    func(values[chunk_slice]), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Expand the struct with a generator so the optimiser does not re-evaluate the UDF for each use of its result.
    return df.drop(*spark_schema.names).select(
        "*", F.inline(F.array(compute_columns(input_col)))
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk and return the rows it yields. Chunks are sized by ``text`` bytes, if present."""
    return fold_chunks(
        df, lambda chunks: chain.from_iterable(map(func, chunks)), schema, chunk_bytes
    )


def fold_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like ``map_chunks``, but pass ``func`` an iterator over a partition's chunks so it can aggregate across them."""
    spark_schema = _prepare_arrow_schema(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk_slice in (
            _slice_by_bytes(batch["text"], chunk_bytes)
            if "text" in batch.schema.names
            else [slice(None)]
        ):
            yield batch[chunk_slice]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(chain.from_iterable(map(split_batch, batches))):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order and return the rows it yields."""
    spark_schema = _prepare_arrow_schema(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield _to_record_batch(list(zip(*batch_rows)), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group and return the resulting rows. The caller must keep group sizes bounded."""
    spark_schema = _prepare_arrow_schema(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return spread(df, *keys).groupBy(*keys).applyInArrow(process_group, spark_schema)


@contextmanager
def broadcasting(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value of bounded size and destroy it on exit. Materialise dependent results inside the block."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def get_bucket_count(spark: SparkSession, num_entries: int, bucket_size: int) -> int:
    """Return a bucket count that targets ``bucket_size`` entries each and is high enough to balance partitions."""
    return max(math.ceil(num_entries / bucket_size), 4 * get_shuffle_partitions(spark))


def pack_buckets(bucket_ids: np.ndarray, *columns: np.ndarray) -> Columns:
    """Pack entries into one row per bucket: the bucket ID, then each column's values as raw bytes.

    Shuffle cost depends far more on row count than on bytes, so entries for the same task are packed together.
    """
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    starts, _ = find_runs(bucket_ids[order])
    packed = [bucket_ids[order[starts]].astype(np.int64)]
    for column in columns:
        offsets = (
            np.append(starts, len(order))
            * column.itemsize
            * math.prod(column.shape[1:])
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(column[order].ravel())]
        packed.append(pa.Array.from_buffers(pa.large_binary(), len(starts), buffers))
    return packed


def unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise a packed column into a flat NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> StructType:
    """Parse the DDL ``schema`` and, unless a limit is already set, cap the Arrow batch size to handle long texts."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
    return StructType.fromDDL(schema)


def _release_memory() -> None:
    """Return unused Arrow pool memory to the OS, since an idle worker would otherwise hold it between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slice_by_size(
        pc.binary_length(values).fill_null(0).to_numpy() + 1, max_bytes
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
