"""Read retail tables from a directory."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.keys import deduplicate, deduplicate_stored
from shelfcast.session import tune_for_daily_tables, tune_shuffle_partitions
from shelfcast.sources import schemas
from shelfcast.sources.csv_files import read_csv_table, scan_csv_table
from shelfcast.sources.filesystem import Location
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import Table
from shelfcast.sources.table_files import FILE_IDENTITY_COLUMNS, TableFiles, list_files

_CSV_BYTES_PER_PARQUET_BYTE = 6


class RetailTables:
    """Typed access to raw exports (``<table>.parquet`` or ``<table>.csv``) or to the output of a load job.

    Raw exports may contain duplicates. ``stored`` returns rows as is; ``unique`` and the daily table
    properties deduplicate them. Load job output is already deduplicated, so reading it skips
    that shuffle. If ``max_record_bytes`` is set, a CSV record that exceeds it fails the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        formats: tuple[str, ...] = ("parquet", "csv"),
        max_record_bytes: int | None = None,
    ):
        tune_for_daily_tables(spark)
        self.spark = spark
        self._formats = formats
        self._max_record_bytes = max_record_bytes
        self._folder = Location(spark, folder)
        self._loaded = OutputFolder(spark, folder)
        daily_tables = (schemas.INVENTORY, schemas.DAILY_SALES, schemas.DEMAND_PLANS)
        tune_shuffle_partitions(spark, max(map(self._parquet_bytes, daily_tables)))

    def stored(self, table: Table) -> DataFrame:
        if table.name in self._loaded:
            return self._loaded.read(table.name)
        path = self._export(table).path
        if path.endswith(".csv"):
            return read_csv_table(self.spark, path, table, self._max_record_bytes)
        return self.spark.read.schema(table.schema).parquet(path).select(table.columns)

    def unique(self, table: Table, predicate: Column | None = None) -> DataFrame:
        """Return one row per key. ``predicate`` is applied in the scan, before the shuffle."""
        df = (
            self.stored(table)
            if predicate is None
            else self.stored(table).where(predicate)
        )
        return df if table.name in self._loaded else deduplicate(df, table.key)

    def unique_in_place(self, table: Table) -> DataFrame:
        """Deduplicate like ``unique``, using an extra scan instead of a shuffle, for jobs that repartition anyway."""
        df = self.stored(table)
        return (
            df
            if table.name in self._loaded
            else deduplicate_stored(df, table.key).drop("copies")
        )

    def stored_base_tables(self) -> dict[Table, DataFrame]:
        return {table: self.stored(table) for table in schemas.BASE_TABLES}

    def panel_inputs(self) -> list[DataFrame]:
        """Return the stored inventory, sales, products and stores, in the order the panel operators expect."""
        return [self.stored(table) for table in schemas.PANEL_TABLES]

    def stream(self, table: Table, max_bytes_per_batch: int) -> DataFrame:
        """Read the table's existing and newly arriving Parquet files as a stream."""
        export = self._export(table, formats=("parquet",))
        # The file source monitors directories and globs, so a single file must be given as a glob.
        parent_dir, _, name = export.path.rpartition("/")
        path = export.path if export.is_folder() else f"{parent_dir}/{{{name}}}"
        # The default maxFileAge would skip new files with a modification time over a week old.
        options = {"maxBytesPerTrigger": max_bytes_per_batch, "maxFileAge": "36500d"}
        return (
            self.spark.readStream.schema(table.schema)
            .options(**options)
            .parquet(path)
            .select(table.columns)
        )

    def files(self, table: Table) -> TableFiles:
        """Return the table's files for selective reads. No deduplication is applied."""
        if table.name in self._loaded:
            return self._loaded.files(table.name)
        spark = self.spark
        export = self._export(table)
        max_record_bytes = self._max_record_bytes
        if export.path.endswith(".csv"):
            return TableFiles(
                spark,
                [export.path],
                lambda paths: scan_csv_table(spark, paths, table, max_record_bytes),
            )
        # Set basePath so that partition columns are discovered relative to the export root.
        options = {"basePath": export.path} if export.is_folder() else {}
        return TableFiles.parquet(spark, [export.path], table.schema, **options)

    def has_export(self, table: Table) -> bool:
        return any(
            (self._folder / name).exists()
            for name in _export_names(table, self._formats)
        )

    def size(self, table: Table) -> int:
        return sum(Location(self.spark, path).size() for path in self._paths(table))

    def fingerprint(self, tables: Iterable[Table]) -> str:
        """Hash the tables' file names, sizes and modification times without reading file contents."""
        files_df = list_files(
            self.spark, [path for table in tables for path in self._paths(table)]
        )
        return str(
            files_df.agg(F.hex(F.bit_xor(F.xxhash64(*FILE_IDENTITY_COLUMNS)))).first()[
                0
            ]
        )

    @cached_property
    def products(self) -> DataFrame:
        return self.stored(schemas.PRODUCTS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.stored(schemas.STORES)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return self.unique(schemas.DAILY_SALES)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.unique(schemas.INVENTORY)

    @cached_property
    def demand_plans(self) -> DataFrame:
        return self.unique(schemas.DEMAND_PLANS)

    def _parquet_bytes(self, table: Table) -> int:
        """Estimate the table's size as Parquet, or return 0 if the table is missing."""
        if table.name not in self._loaded and not self.has_export(table):
            return 0
        is_csv = any(path.endswith(".csv") for path in self._paths(table))
        return self.size(table) // (_CSV_BYTES_PER_PARQUET_BYTE if is_csv else 1)

    def _paths(self, table: Table) -> list[str]:
        return (
            self._loaded.locations(table.name)
            if table.name in self._loaded
            else [self._export(table).path]
        )

    def _export(self, table: Table, formats: tuple[str, ...] = ()) -> Location:
        names = _export_names(table, formats or self._formats)
        for name in names:
            if (location := self._folder / name).exists():
                return location
        raise FileNotFoundError(f"{self._folder.path} has none of {names}")


def _export_names(table: Table, formats: Iterable[str]) -> list[str]:
    return [
        f"{name}.{suffix}"
        for name in (table.name, *table.other_file_names)
        for suffix in formats
    ]
