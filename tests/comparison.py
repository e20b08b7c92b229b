"""Helpers for comparing Spark and DuckDB results over the same Parquet files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per ``<table>.parquet`` file or directory."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def run_sql(folder: str, sql: str) -> pa.Table:
    with connect(folder) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_column, expected_column = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(
                expected_column.is_null()
            ), f"nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                tolerance,
                tolerance,
                err_msg=field.name,
            )
        elif not actual_column.equals(expected_column):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_column, expected_column))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} != {expected.slice(mismatch_index, 1).to_pylist()}"
            )
