"""Row-level data quality rules and pass/fail reports.

A rule is a predicate that is true for invalid rows; a null result is not a violation. Checks
return ``check_name, violations, passed`` rows, and ``enforce`` fails the job if any check did not pass.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.frames import aggregate_and_unpivot, union_all

Rules = Mapping[str, Column]


class CheckFailed(ValueError):
    """Raised when a result fails a data quality check and is not published."""


def violates_any_rule(rules: Rules) -> Column:
    return reduce(or_, rules.values())


def violated_rule_names(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )


def totals_differ(actual: Column, expected: Column) -> Column:
    """Return whether two totals differ by more than floating-point summation error, or exactly one is null."""
    exceeds_tolerance = F.abs(actual - expected) > 1e-9 * F.greatest(
        F.abs(expected), F.lit(1)
    )
    return F.coalesce(exceeds_tolerance, actual.isNull() != expected.isNull())


def build_check_report(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Aggregate the named violation counts in a single pass over ``df`` and return one row per check."""
    measures = {
        name: [F.coalesce(count, F.lit(0)).cast("long").alias("violations")]
        for name, count in violations.items()
    }
    return aggregate_and_unpivot(df, "check_name", measures).withColumn(
        "passed", F.col("violations") == 0
    )


def check_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows that violate each rule."""
    return build_check_report(
        df, {name: F.count_if(is_violated) for name, is_violated in rules.items()}
    )


def check_unique(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count duplicate keys and keys with a null in any column."""
    has_null = reduce(or_, [F.col(column).isNull() for column in key_columns])
    return check_rows(
        df.groupBy(*key_columns).count(),
        {"repeated_key": F.col("count") > 1, "null_key": has_null},
    )


def enforce(subject: str, *reports: DataFrame) -> None:
    """Raise ``CheckFailed`` listing every failed check, if there are any."""
    failed_checks = union_all(reports).where(~F.col("passed")).collect()
    if failed_checks:
        details = ", ".join(
            f"{row.check_name} ({row.violations})" for row in failed_checks
        )
        raise CheckFailed(f"{subject} failed: {details}")
