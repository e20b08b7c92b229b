"""Report every error in a table's CSV files that would fail the strict reader, using the same grammar."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from shelfcast.sources.csv_files import (
    validate_csv_files,
    is_well_quoted,
    parse_or_null,
    unquote_field,
    with_fields,
)
from shelfcast.sources.schemas import Table
from shelfcast.sources.table_files import SOURCE_FILE_COLUMN

_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_VALID_VALUE_PATTERNS = {
    "string": r'[^",\r\n]*',
    "int": r"-?[0-9]{1,9}",
    "date": rf"[1-9][0-9]{{3}}-(?:{_MONTH_DAY_PATTERN})",
}


def find_csv_errors(
    spark: SparkSession,
    paths: Sequence[str],
    table: Table,
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Return each error's source file, ``line_number``, ``fault``, ``column_name`` and offending text (``found``).

    Record-level errors have no column name, and only the first that applies is reported: ``repeated_header``,
    ``too_long``, ``bad_quoting`` or ``wrong_field_count``. Any other record yields one row per ``unreadable_value``.
    A multiline record is numbered by its first line. Only records that cross split boundaries are shuffled.
    File-level errors that prevent identifying records still raise: an invalid header, an unclosed quote or
    invalid UTF-8.
    """
    is_known_valid = F.col("text").rlike(valid_record_pattern(table)) & ~F.col(
        "is_header"
    )
    if max_record_bytes is not None:
        is_known_valid &= F.octet_length("text") <= max_record_bytes
    records_df = validate_csv_files(
        spark, paths, table.columns, max_record_bytes
    ).numbered_records()
    candidates_df = with_fields(records_df.where(~is_known_valid))
    record_error_type = (
        F.when(F.col("is_header"), "repeated_header")
        .when(F.octet_length("text") > F.lit(max_record_bytes), "too_long")
        .when(~is_well_quoted(), "bad_quoting")
        .when(F.size("fields") != len(table.columns), "wrong_field_count")
    )
    record_errors = F.array(_error_struct(F.col("shape"), None, F.col("text")))
    errors = F.when(F.col("shape").isNull(), _value_parse_errors(table)).otherwise(
        record_errors
    )
    exploded_df = candidates_df.withColumn("shape", record_error_type).select(
        SOURCE_FILE_COLUMN, "line_number", F.inline(errors)
    )
    return exploded_df.where(F.col("fault").isNotNull())


def valid_record_pattern(table: Table) -> str:
    """Build a regex that matches only valid records. It is a cheap prefilter: non-matches still need full parsing."""
    field_patterns = []
    for data_type in table.types.values():
        if (
            isinstance(data_type, DecimalType)
            and data_type.precision > data_type.scale > 0
        ):
            field_patterns.append(
                rf"-?[0-9]{{1,{data_type.precision - data_type.scale}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
            )
        else:
            field_patterns.append(
                _VALID_VALUE_PATTERNS.get(data_type.simpleString(), "")
            )
    return r"\A" + ",".join(f"(?:{pattern})?" for pattern in field_patterns) + r"\r?\z"


def _value_parse_errors(table: Table) -> Column:
    """Build an array with one error struct per numeric or date column; ``fault`` is null if the value parses."""
    errors = []
    for index, (name, data_type) in enumerate(table.types.items()):
        if data_type != StringType():
            text = unquote_field(F.get("fields", index))
            errors.append(
                _error_struct(
                    F.when(
                        (text != "") & parse_or_null(text, data_type).isNull(),
                        "unreadable_value",
                    ),
                    name,
                    text,
                )
            )
    return F.array(*errors)


def _error_struct(error_type: Column, column_name: str | None, text: Column) -> Column:
    return F.struct(
        error_type.alias("fault"),
        F.lit(column_name).cast("string").alias("column_name"),
        text.alias("found"),
    )
