"""Tables stored as Parquet directories, optionally bucketed by series to avoid downstream shuffles.

Spark gets bucketing metadata only from the catalog. The tables registered here are external, so
dropping one leaves its files intact. Those registered just for a read or write are dropped immediately afterwards.
"""

import math
import os.path
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.operators.frames import get_shuffle_partitions
from shelfcast.settings import SERIES_KEYS
from shelfcast.sources.filesystem import literal_pattern

LEDGER_BYTES_PER_BUCKET = 16 << 20

_MIN_BUCKET_BYTES = 1 << 20
_SMALL_TABLE_BUCKETS = 8
_BUCKET_SORT_COLUMNS = [*SERIES_KEYS, "date"]


def choose_bucket_count(spark: SparkSession, ledger_bytes: int) -> int:
    """Choose a bucket count for a daily table from the on-disk size of the ledger with the same rows.

    Bucketing and shuffling use the same hash. If the count is a multiple of the shuffle partition count, each
    bucket falls within one partition of a shuffle by series, so its output can be written without another shuffle.
    A table too small for that many files gets fewer buckets, at the cost of one extra shuffle.
    """
    num_partitions = get_shuffle_partitions(spark)
    target_buckets = max(math.ceil(ledger_bytes / LEDGER_BYTES_PER_BUCKET), 1)
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    if num_partitions > max_buckets or (
        num_partitions > _SMALL_TABLE_BUCKETS
        and ledger_bytes < num_partitions * _MIN_BUCKET_BYTES
    ):
        return min(max(target_buckets, _SMALL_TABLE_BUCKETS), max_buckets)
    return num_partitions * min(
        math.ceil(target_buckets / num_partitions), max_buckets // num_partitions
    )


def repartition_by_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition so each bucket goes to one task. Spark skips the shuffle if ``df`` was already shuffled by series."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartition(
        num_buckets if num_buckets % num_partitions else num_partitions, *SERIES_KEYS
    )


def write_bucketed(
    df: DataFrame, path: str, num_buckets: int, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` to a new directory with one file per bucket and partition, sorted by series and date.

    Spark reads ``path`` back as a pattern, so it must not contain glob characters.
    """
    writer = (
        repartition_by_bucket(df, num_buckets)
        .write.bucketBy(num_buckets, *SERIES_KEYS)
        .sortBy(*_BUCKET_SORT_COLUMNS)
    )
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, "parquet", partitionBy=list(partition_by) or None, path=path
        )


def quoted(*names: str) -> str:
    """Build a dot-separated SQL identifier with each part quoted in backticks."""
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class StoredTable:
    """Parquet directories that share a schema. ``buckets`` is the bucket count if they are bucketed by series."""

    spark: SparkSession
    folders: Sequence[str]
    schema: StructType
    buckets: int | None = None

    @property
    def needs_declaring(self) -> bool:
        return bool(self.buckets and self.folders)

    @property
    def pattern(self) -> str:
        """A glob pattern that matches exactly this table's directories."""
        if len(self.folders) == 1:
            return literal_pattern(self.folders[0])
        parent = os.path.commonprefix(list(self.folders)).rpartition("/")[0]
        alternatives = ",".join(
            literal_pattern(folder.removeprefix(f"{parent}/"))
            for folder in self.folders
        )
        return f"{literal_pattern(parent)}/{{{alternatives}}}"

    @property
    def query(self) -> str:
        """A SQL query that reads the files directly, bypassing the catalog and its bucketing metadata."""
        if self.folders:
            return f"SELECT {', '.join(map(quoted, self.schema.names))} FROM parquet.{quoted(self.pattern)}"
        null_columns = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {quoted(column.name)}"
            for column in self.schema
        ]
        return f"SELECT {', '.join(null_columns)} WHERE false"

    def read(self) -> DataFrame:
        """Read the table. If it is bucketed, windows, aggregations and joins by series need no shuffle."""
        if self.needs_declaring:
            with _temp_table_name(self.spark) as table_name:
                self.declare(table_name)
                return self.spark.table(table_name)
        if self.folders:
            return self.spark.read.schema(self.schema).parquet(
                *map(literal_pattern, self.folders)
            )
        return self.spark.sql(self.query)

    def declare(self, table_name: str, comment: str = "") -> None:
        """Register the bucketed files in the catalog as an external table."""
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({self.schema.toNullable().toDDL()}) USING parquet
            CLUSTERED BY ({", ".join(SERIES_KEYS)}) SORTED BY ({", ".join(_BUCKET_SORT_COLUMNS)}) INTO {self.buckets} BUCKETS
            LOCATION {sql_string_literal(self.pattern)} COMMENT {sql_string_literal(comment)}"""
        )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"shelfcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
