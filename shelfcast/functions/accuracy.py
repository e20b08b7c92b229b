"""Forecast accuracy metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent

METRICS = ["rows_evaluated", "mae", "rmse", "wape_pct", "bias"]


def wape_pct(actual: Column, prediction: Column) -> Column:
    """Aggregate the weighted absolute percentage error (WAPE) over rows where both values are non-null."""
    error = (prediction - actual).cast("double")
    return percent(
        F.sum(F.abs(error)),
        F.sum(F.when(error.isNotNull(), F.abs(actual.cast("double")))),
    )


def accuracy_metrics(actual: Column, prediction: Column) -> list[Column]:
    """Return the ``METRICS`` aggregates over rows where both values are non-null. Positive bias is an over-forecast."""
    error = (prediction - actual).cast("double")
    return [
        F.count(error).alias("rows_evaluated"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        wape_pct(actual, prediction).alias("wape_pct"),
        F.avg(error).alias("bias"),
    ]


def improvement_pct(error: Column, benchmark_error: Column) -> Column:
    """Return the percentage error reduction relative to the benchmark; negative if the model is worse."""
    return percent(benchmark_error - error, benchmark_error)
