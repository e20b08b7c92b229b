"""File-level table access for incremental jobs that read only unprocessed files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.filesystem import literal_pattern

SOURCE_FILE_COLUMN = "source_file"
# A file is considered unchanged if its path, size and modification time are the same.
FILE_IDENTITY_COLUMNS = [SOURCE_FILE_COLUMN, "length", "modified"]


def source_file_path() -> Column:
    return F.col("_metadata.file_path").alias(SOURCE_FILE_COLUMN)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``FILE_IDENTITY_COLUMNS`` of each data file at or under ``paths``, without opening any files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(literal_pattern, paths)))
    )
    return files_df.select(
        source_file_path(), "length", F.col("modificationTime").alias("modified")
    )


def collect_file_paths(files_df: DataFrame) -> list[str]:
    """Collect the sorted file paths to the driver, where Spark needs them to plan a scan."""
    return sorted(path for (path,) in files_df.select(SOURCE_FILE_COLUMN).collect())


@dataclass(frozen=True)
class TableFiles:
    """A table's file locations and a ``scan`` function that reads selected files and adds ``SOURCE_FILE_COLUMN``."""

    spark: SparkSession
    paths: Sequence[str]
    scan: Callable[[list[str]], DataFrame]

    @classmethod
    def parquet(
        cls,
        spark: SparkSession,
        paths: Sequence[str],
        schema: StructType,
        **options: str
    ) -> "TableFiles":
        def scan(patterns: list[str]) -> DataFrame:
            return spark.read.load(patterns, "parquet", schema, **options).select(
                *schema.names, source_file_path()
            )

        return cls(spark, paths, scan)

    def listing(self) -> DataFrame:
        return list_files(self.spark, self.paths)

    def read(self, file_paths: Sequence[str]) -> DataFrame:
        """Read one or more of the files returned by ``listing``."""
        return self.scan([literal_pattern(unquote(path)) for path in file_paths])

    def where(self, condition: Column) -> "TableFiles":
        return replace(self, scan=lambda patterns: self.scan(patterns).where(condition))
