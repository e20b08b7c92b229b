"""Tests for CSV input validation, using synthetic, deliberately malformed files."""

import random
from pathlib import Path

import pytest
from shelfcast.sources.csv_faults import find_csv_errors
from shelfcast.sources.schemas import INVENTORY, STORES
from tests.settings import spark_settings
from tests.shuffles import count_shuffled_rows

SPLIT_BYTES = 1500
HEADER = ",".join(STORES.columns)
# Expected (error type, column, raw value) tuples per record. Errors with no column report the whole record.
RECORDS = {
    "S1,Pune,Express,900,1.5": [],
    "S1,,,,\r": [],
    "": [],
    f'S2,"Two\n\n{HEADER}\nlines ""more""",Express,900,1': [],
    'S3,"Two\nlines",Express,9e99,1': [("unreadable_value", "size_sqft", "9e99")],
    'S4,Pune,Express,"1,5",1.2345': [
        ("unreadable_value", "size_sqft", "1,5"),
        ("unreadable_value", "demand_multiplier", "1.2345"),
    ],
    "S5,Pune,Express,900": [("wrong_field_count", None, None)],
    'S6,Pu"n"e,Express,900,1': [("bad_quoting", None, None)],
    f"S7,{'x' * 300},Express,900,1": [("too_long", None, None)],
    HEADER: [("repeated_header", None, None)],
}


def write_stores(file: Path, records: list[str]) -> list[tuple]:
    """Write the records to a stores CSV file and return the expected errors with their line numbers."""
    file.write_bytes("\n".join([HEADER, *records]).encode())
    errors, line_no = [], 2
    for record in records:
        errors += [
            (file.name, line_no, error, column, value or record)
            for error, column, value in RECORDS[record]
        ]
        line_no += record.count("\n") + 1
    return errors


def test_error_line_numbers_are_correct_across_input_splits(spark, tmp_path):
    records = random.Random(0).choices(list(RECORDS), k=150)
    expected = write_stores(tmp_path / "spanning.csv", records)
    expected += write_stores(
        tmp_path / "plain.csv", [record for record in records if "\n" not in record]
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": SPLIT_BYTES}):
        errors_df = find_csv_errors(
            spark, [str(tmp_path)], STORES, max_record_bytes=200
        )
        assert count_shuffled_rows(errors_df) <= 2 * (
            (tmp_path / "spanning.csv").stat().st_size // SPLIT_BYTES
        )
        actual = [(Path(file).name, *rest) for file, *rest in errors_df.collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
