"""Track the date range of each file in a daily table, so jobs can find the earliest date a change affects."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.schemas import Table
from shelfcast.sources.stored import StoredTable
from shelfcast.sources.table_files import (
    SOURCE_FILE_COLUMN,
    FILE_IDENTITY_COLUMNS,
    TableFiles,
    collect_file_paths,
)

_FILE_SPANS_SCHEMA = f"{SOURCE_FILE_COLUMN} string, length long, modified timestamp, first_date date, last_date date"


@dataclass(frozen=True)
class FileSpans:
    """An index of the ``first_date`` and ``last_date`` in each of a table's files; both are null for empty files.

    ``changed_from`` is the earliest date in any file added, removed or modified since the last ``survey`` call.
    """

    table: Table
    files: TableFiles
    spans: DataFrame
    changed_from: date | None

    @classmethod
    def survey(
        cls, table: Table, files: TableFiles, folder: OutputFolder, index_name: str
    ) -> "FileSpans":
        """Refresh the file index ``index_name`` within the caller's release, reading only new or modified files."""
        folder.declare(index_name, StructType.fromDDL(_FILE_SPANS_SCHEMA))
        listed_df = files.listing().withColumn("is_listed", F.lit(True))
        known_df = folder.read(index_name).withColumn("is_known", F.lit(True))
        comparison_df = folder.scratch(
            listed_df.join(known_df, FILE_IDENTITY_COLUMNS, "full")
        )
        new_files_df = comparison_df.where("is_known IS NULL").drop(
            "first_date", "last_date"
        )
        if paths := collect_file_paths(new_files_df):
            date_aggs = F.min("date").alias("first_date"), F.max("date").alias(
                "last_date"
            )
            new_spans_df = new_files_df.join(
                files.read(paths).groupBy(SOURCE_FILE_COLUMN).agg(*date_aggs),
                SOURCE_FILE_COLUMN,
                "left",
            )
            comparison_df = folder.scratch(
                comparison_df.where("is_known").unionByName(new_spans_df)
            )
        changed_from = (
            comparison_df.where("is_known IS NULL OR is_listed IS NULL")
            .agg(F.min("first_date"))
            .first()[0]
        )
        spans_df = folder.write(
            index_name, comparison_df.where("is_listed").drop("is_listed", "is_known")
        )
        return cls(table, files, spans_df, changed_from)

    def first_date(self) -> date | None:
        return self.spans.agg(F.min("first_date")).first()[0]

    def rows_from(self, start_date: date) -> DataFrame:
        """Read the rows dated on or after ``start_date``, skipping files that end earlier."""
        if paths := collect_file_paths(
            self.spans.where(F.col("last_date") >= start_date)
        ):
            return (
                self.files.read(paths)
                .where(F.col("date") >= start_date)
                .drop(SOURCE_FILE_COLUMN)
            )
        return StoredTable(self.files.spark, [], self.table.schema).read()
