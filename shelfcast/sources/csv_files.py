"""Read and write strict CSV: UTF-8, a header, RFC 4180 quoting, ISO dates, and an unquoted empty field for null.

Files are read as lines, so they are splittable across tasks at any size, and one grammar parses every record. A
record ends at a line feed outside quotes, with or without a carriage return; empty lines are skipped.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, StringType

from shelfcast.operators.frames import union_all
from shelfcast.sources.csv_records import (
    join_quoted_lines,
    quote_parity,
    with_fixed_splits,
    with_line_numbers,
)
from shelfcast.sources.schemas import Table
from shelfcast.sources.table_files import SOURCE_FILE_COLUMN, source_file_path

_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text as a date, returning null for any other text."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_or_null(text: Column, data_type: DataType, rounding: bool = False) -> Column:
    """Parse text as a numeric or date ``data_type``, returning null for values that ``parse_or_fail`` rejects."""
    value = (
        parse_iso_date(text) if data_type == DateType() else text.try_cast(data_type)
    )
    if isinstance(data_type, DecimalType) and not rounding:
        return F.when(
            text.rlike(rf"\A\s*[+-]?\d*(\.\d{{0,{data_type.scale}}}0*)?\s*\z"), value
        )
    return value


def parse_or_fail(
    text: Column, column_name: str, data_type: DataType, rounding: bool = False
) -> Column:
    """Parse text as ``data_type``, failing the job on invalid values. NaN and empty numbers or dates become null.

    A number with more decimal places than the scale of ``data_type`` is invalid unless ``rounding`` is enabled.
    """
    if data_type == StringType():
        return text
    error_message = F.concat(
        F.lit(f"unreadable {data_type.simpleString()} in column {column_name}: "), text
    )
    parsed = F.when(
        text != "",
        F.coalesce(
            parse_or_null(text, data_type, rounding), F.raise_error(error_message)
        ),
    )
    return F.nanvl(parsed, F.lit(None)) if data_type == DoubleType() else parsed


def exact_header_pattern(names: Sequence[str]) -> str:
    """Build a regex for a header with exactly these column names."""
    return ",".join(_column_name_pattern([name]) for name in names) + r"\r?\z"


def required_columns_pattern(column_aliases: Sequence[Sequence[str]]) -> str:
    """Build a regex for a header with an alias of each required column, in any order. Extra columns are allowed."""
    return "".join(
        rf"(?=(?:.*,)?{_column_name_pattern(names)}(?:,|\r?\z))"
        for names in column_aliases
    )


def field(index: int) -> Column:
    """Return the ``CsvFiles.read`` column for the field at this zero-based index."""
    return F.col(f"field_{index}")


def with_fields(records_df: DataFrame) -> DataFrame:
    """Add each record's ``fields``, still quoted, and strip the trailing carriage return from its ``text``."""
    text = F.regexp_replace("text", r"\r\z", "")
    fields = F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(_FIELD_PATTERN))
    return records_df.withColumns({"text": text, "fields": fields})


def is_well_quoted() -> Column:
    """Check that joining ``fields`` reproduces ``text``, which holds unless a quote or line break is misplaced."""
    return F.array_join("fields", ",") == F.col("text")


def unquote_field(text: Column) -> Column:
    """Unquote and unescape an element of ``fields``, returning null for an unquoted empty field."""
    unescaped = F.replace(
        F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(text.startswith('"'), unescaped).when(text != "", text)


class InvalidHeaderError(ValueError):
    """Raised when a file does not begin with a valid header."""

    def __init__(self, file: str, names: Sequence[str]):
        super().__init__(f"unreadable header in {file}: {list(names)}")
        self.file, self.names = file, names


class CsvFiles:
    """Reader for the CSV files at or under the given paths, all profiled in a single distributed pass.

    The first line of each file, and no other record, must match the ``header`` regex, and every quote must be
    closed. Records may have any length and any number of lines, unless ``max_record_bytes`` is given. Profiling
    collects one small row per file to the driver, which is no larger than the file listing Spark already holds.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str],
        header: str,
        max_record_bytes: int | None = None,
    ):
        self._scan = spark.read.text(
            list(paths), lineSep="\n", recursiveFileLookup=True
        )
        self._is_header = F.col("text").rlike(rf"\A{_BYTE_ORDER_MARK}?{header}")
        self._max_record_bytes = max_record_bytes
        self._files = self._survey(self._lines())
        self._by_header: dict[tuple[str, ...], list[Row]] = defaultdict(list)
        if empty_files := set(map(_path, self._scan.inputFiles())) - {
            _path(stats.file) for stats in self._files
        }:
            raise InvalidHeaderError(min(empty_files), [])
        for stats in self._files:
            if stats.header is None:
                first_line = (
                    self._lines([stats])
                    .orderBy("block", "line")
                    .select(F.left("text", F.lit(10_000)))
                    .first()
                )
                raise InvalidHeaderError(stats.file, _parse_header(first_line[0]))
            if stats.quote_lines % 2:
                raise ValueError(
                    f"unreadable record in {stats.file}: a quote stays open to the end of the file"
                )
            self._by_header[_parse_header(stats.header)].append(stats)

    @property
    def headers(self) -> list[tuple[str, ...]]:
        """The distinct headers, each as a tuple of column names."""
        return sorted(self._by_header)

    def read(self, header: Sequence[str]) -> DataFrame:
        """Read the files with this header, returning ``SOURCE_FILE_COLUMN`` and each ``field`` as a string.

        Only files with multiline quoted values incur the cost of merging lines, and even those are not shuffled.
        """
        files = self._by_header[tuple(header)]
        record_dfs = []
        if single_line_files := [stats for stats in files if not stats.quote_lines]:
            _require_one_header(single_line_files)
            record_dfs.append(self._lines(single_line_files))
        if multiline_files := [stats for stats in files if stats.quote_lines]:
            record_dfs.append(
                join_quoted_lines(self._lines(multiline_files), self._max_record_bytes)
            )
            # A line inside a quoted value may look like the header, so recount on the merged records.
            if any(stats.header_lines > 1 for stats in multiline_files):
                _require_one_header(self._survey(record_dfs[-1]))
        return self._split(
            union_all(record_dfs).where(
                ~self._is_header & ~F.col("text").isin("", "\r")
            ),
            len(header),
        )

    def numbered_records(self) -> DataFrame:
        """Return raw records after line 1, with ``SOURCE_FILE_COLUMN``, ``line_number``, ``text`` and ``is_header``."""
        record_dfs = []
        for is_multiline in (False, True):
            if files := [
                stats
                for stats in self._files
                if bool(stats.quote_lines) == is_multiline
            ]:
                lines_df = with_fixed_splits(self._lines(files))
                records_df = (
                    join_quoted_lines(lines_df, self._max_record_bytes)
                    if is_multiline
                    else lines_df
                )
                record_dfs.append(with_line_numbers(records_df, lines_df))
        records_df = union_all(record_dfs).where(
            (F.col("line_number") > 1) & ~F.col("text").isin("", "\r")
        )
        return records_df.withColumn("is_header", self._is_header)

    def _lines(self, files: Sequence[Row] | None = None) -> DataFrame:
        """Return each line's ``text``, with ``block`` and ``line`` as the sort keys within its source file."""
        scan_df = self._scan
        if files is not None and len(files) < len(self._files):
            scan_df = scan_df.where(
                source_file_path().isin([stats.file for stats in files])
            )
        return scan_df.select(
            source_file_path(),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.validate_utf8("value").alias("text"),
        )

    def _survey(self, lines_df: DataFrame) -> list[Row]:
        """Collect stats per ``file``: ``header`` (its first line, if valid), ``header_lines`` and ``quote_lines``."""
        block_stats_df = lines_df.groupBy(
            SOURCE_FILE_COLUMN,
            "block",
            F.when(self._is_header, F.col("text")).alias("header"),
        ).agg(
            F.min("line").alias("line"),
            F.count("*").alias("lines"),
            F.sum(quote_parity()).alias("quote_lines"),
        )
        file_stats_df = block_stats_df.groupBy(
            F.col(SOURCE_FILE_COLUMN).alias("file")
        ).agg(
            F.min_by("header", F.struct("block", "line")).alias("header"),
            F.sum(F.when(F.col("header").isNotNull(), F.col("lines"))).alias(
                "header_lines"
            ),
            F.sum("quote_lines").alias("quote_lines"),
        )
        return sorted(file_stats_df.collect(), key=lambda stats: stats.file)

    def _split(self, records_df: DataFrame, num_fields: int) -> DataFrame:
        fields_df = with_fields(records_df)
        is_valid = (F.size("fields") == num_fields) & is_well_quoted()
        if self._max_record_bytes is not None:
            is_valid &= F.octet_length("text") <= self._max_record_bytes
        error_message = F.format_string(
            "unreadable record of %d bytes in %s: %.200s",
            F.octet_length("text"),
            SOURCE_FILE_COLUMN,
            "text",
        )
        validated_df = fields_df.select(
            SOURCE_FILE_COLUMN,
            F.when(is_valid, F.col("fields"))
            .otherwise(F.raise_error(error_message))
            .alias("fields"),
        )
        return validated_df.select(
            SOURCE_FILE_COLUMN,
            *[
                unquote_field(F.col("fields")[n]).alias(f"field_{n}")
                for n in range(num_fields)
            ],
        )


def read_fields(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Read all fields as strings. Fail unless each file has exactly this header on its first line and nowhere else."""
    records_df = validate_csv_files(spark, paths, header, max_record_bytes).read(header)
    return records_df.select(
        [field(index).alias(name) for index, name in enumerate(header)]
    )


def scan_csv_table(
    spark: SparkSession,
    paths: Sequence[str],
    table: Table,
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Read files that have exactly the table's columns into typed rows, including ``SOURCE_FILE_COLUMN``."""
    typed_columns = [
        parse_or_fail(field(index), name, data_type).alias(name)
        for index, (name, data_type) in enumerate(table.types.items())
    ]
    return (
        validate_csv_files(spark, paths, table.columns, max_record_bytes)
        .read(table.columns)
        .select(*typed_columns, SOURCE_FILE_COLUMN)
    )


def read_csv_table(
    spark: SparkSession, path: str, table: Table, max_record_bytes: int | None = None
) -> DataFrame:
    """Read a CSV file or a directory of part files, enforcing the table's schema."""
    return scan_csv_table(spark, [path], table, max_record_bytes).drop(
        SOURCE_FILE_COLUMN
    )


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV part files with headers to a new directory, so that every value round-trips unchanged."""
    writer = df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, header=True, escape='"', compression=compression)


def validate_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    header: Sequence[str],
    max_record_bytes: int | None,
) -> CsvFiles:
    """Return a ``CsvFiles`` reader, checking that at least one file exists and all begin with exactly this header."""
    try:
        files = CsvFiles(spark, paths, exact_header_pattern(header), max_record_bytes)
    except InvalidHeaderError as error:
        raise ValueError(f"{error}; expected {list(header)}") from None
    if not files.headers:
        raise FileNotFoundError(f"no CSV file in {', '.join(paths)}")
    return files


def _require_one_header(files: Sequence[Row]) -> None:
    if invalid_files := [stats.file for stats in files if stats.header_lines != 1]:
        raise ValueError(
            f"unreadable record in {invalid_files[0]}: the header occurs more than once"
        )


def _column_name_pattern(names: Sequence[str]) -> str:
    return "(?:" + "|".join(rf'\Q{name}\E|"\Q{name}\E"' for name in names) + ")"


def _parse_header(line: str) -> tuple[str, ...]:
    return tuple(
        next(csv.reader([line.removeprefix(_BYTE_ORDER_MARK).partition("\r")[0]]))
    )


def _path(address: str) -> str:
    return unquote(urlsplit(address).path)
