"""Read result files from external tools, mapping column aliases to canonical names."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType

from shelfcast.operators.frames import union_all
from shelfcast.sources import csv_files
from shelfcast.sources.csv_files import (
    CsvFiles,
    InvalidHeaderError,
    required_columns_pattern,
    parse_or_fail,
)
from shelfcast.sources.filesystem import Location, literal_pattern
from shelfcast.sources.schemas import AMOUNT, DAY, INT, TEXT


@dataclass(frozen=True)
class Field:
    """An output column and its accepted source column names, in order of preference."""

    name: str
    kind: DataType
    accepted: tuple[str, ...] = ()
    required: bool = True

    @property
    def candidates(self) -> list[str]:
        return list(self.accepted or [self.name])

    def header_in(self, header: Sequence[str]) -> str | None:
        return next(
            (candidate for candidate in self.candidates if candidate in header), None
        )


_SERIES_FIELDS = (Field("store_id", TEXT), Field("product_id", TEXT))

# Column aliases accepted in forecast and recommendation files.
_ACTUAL_NAMES = ("demand_units", "actual_demand", "actual", "y_true")
_PREDICTION_NAMES = ("predicted_demand", "prediction", "forecast", "y_pred")
RECOMMENDATION_FIELDS = (
    *_SERIES_FIELDS,
    Field("stockout_risk", TEXT, ("stockout_risk", "risk_level", "risk")),
    Field(
        "recommended_replenishment",
        LongType(),
        (
            "recommended_replenishment",
            "recommended_replenishment_units",
            "replenishment_units",
            "recommended_order_quantity",
        ),
    ),
    Field(
        "current_inventory",
        INT,
        ("current_inventory", "closing_stock", "current_stock"),
        required=False,
    ),
    Field(
        "expected_daily_demand",
        DoubleType(),
        (
            "forecast_demand",
            "expected_demand",
            "predicted_demand",
            "expected_daily_demand",
        ),
        required=False,
    ),
    Field("forecast_next_14_days", DoubleType(), required=False),
    Field("safety_stock", DoubleType(), required=False),
    Field("reorder_point", DoubleType(), required=False),
    Field(
        "estimated_replenishment_cost",
        DoubleType(),
        ("estimated_replenishment_cost", "replenishment_cost", "procurement_cost"),
        required=False,
    ),
)


def read_results(
    spark: SparkSession,
    folder: str,
    fields: Sequence[Field],
    max_record_bytes: int | None = None,
) -> DataFrame:
    """Recursively read the CSV files under ``folder`` into one typed DataFrame. Headers may differ between files.

    All headers are read and validated in one pass, then files with the same header are read in a single
    scan. At least one field must be required. For each field with aliases, ``<name>_column`` records
    which source column was used. Other columns are ignored.
    """
    required_fields = [field for field in fields if field.required]
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"no result files in {folder}")
    try:
        pattern = required_columns_pattern(
            [field.candidates for field in required_fields]
        )
        files = CsvFiles(spark, [literal_pattern(folder)], pattern, max_record_bytes)
    except InvalidHeaderError as error:
        missing = [
            f"none of the columns {field.candidates}"
            for field in required_fields
            if not field.header_in(error.names)
        ]
        raise ValueError(
            f"{error} has {' and '.join(missing) or 'broken quoting'}"
        ) from None
    if not files.headers:
        raise FileNotFoundError(f"no result files in {folder}")
    return union_all(
        files.read(header).select(_resolve_columns(header, fields))
        for header in files.headers
    )


def read_forecasts(
    spark: SparkSession, folder: str, prediction_type: DataType = AMOUNT
) -> DataFrame:
    """Forecast files as ``date, store_id, product_id, actual, prediction`` and the two headers chosen.

    Predictions are rounded to the type ``precision``.
    """
    value_fields = Field("actual", INT, _ACTUAL_NAMES), Field(
        "prediction", prediction_type, _PREDICTION_NAMES
    )
    return read_results(
        spark, folder, (Field("date", DAY), *_SERIES_FIELDS, *value_fields)
    )


def read_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Read recommendations for the planner, with uppercase risk levels and the quantity's source column name."""
    df = read_results(spark, folder, RECOMMENDATION_FIELDS).withColumn(
        "stockout_risk", F.upper("stockout_risk")
    )
    quantity_column = F.col("recommended_replenishment_column").alias("quantity_column")
    return df.select(*[field.name for field in RECOMMENDATION_FIELDS], quantity_column)


def _resolve_columns(header: Sequence[str], fields: Sequence[Field]) -> list[Column]:
    value_columns, lineage_columns = [], []
    for field in fields:
        source_name = field.header_in(header)
        value = F.lit(None).cast(field.kind)
        if source_name:
            value = parse_or_fail(
                csv_files.field(header.index(source_name)),
                source_name,
                field.kind,
                rounding=True,
            )
        value_columns.append(value.alias(field.name))
        if field.accepted:
            lineage_columns.append(
                F.lit(source_name).cast("string").alias(f"{field.name}_column")
            )
    return value_columns + lineage_columns
