"""The additive terms behind the business and profiling reports.

Every figure in those reports is a function of sums over days. So a report gives the same answer
from one row of terms per day as from terms that were already added up, and a job that produces many
reports can reduce the daily tables once.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.keys import join_daily
from shelfcast.settings import SERIES_KEYS
from shelfcast.sources.scratch import materialize


def _indicator_sql(condition: str) -> str:
    return f"if({condition}, 1, 0)"


def _multiply_sql(left: str, right: str) -> str:
    """The product of two 32-bit integers, in a type whose sum over any table stays exact."""
    return f"cast(bigint({left}) * {right} AS decimal(20, 0))"


def _if_comparable(value: str) -> str:
    return f"if(demand_units IS NULL OR units_sold IS NULL, NULL, {value})"


LEDGER_TERMS = {
    "days": "1",
    "first_date": "date",
    "last_date": "date",
    "demand_units": "demand_units",
    "demand_days": _indicator_sql("demand_units IS NOT NULL"),
    "zero_days": _indicator_sql("demand_units = 0"),
    "squared_demand": _multiply_sql("demand_units", "demand_units"),
    "units_sold": "units_sold",
    "sold_days": _indicator_sql("units_sold IS NOT NULL"),
    "lost_units": "lost_sales",
    "stockout_days": "stockout_flag",
    "flagged_days": _indicator_sql("stockout_flag IS NOT NULL"),
}
SALES_TERMS = {
    "till_units": "till_units",
    "till_days": _indicator_sql("till_units IS NOT NULL"),
    "price_total": "selling_price",
    "priced_days": _indicator_sql("selling_price IS NOT NULL"),
    "revenue": "till_units * selling_price",
}
LOSS_TERMS = {"lost_value": "lost_sales * selling_price"}
CORRELATION_TERMS = {
    "compared_days": _if_comparable("1"),
    "compared_demand": _if_comparable("demand_units"),
    "compared_sold": _if_comparable("units_sold"),
    "demand_by_demand": _if_comparable(_multiply_sql("demand_units", "demand_units")),
    "sold_by_sold": _if_comparable(_multiply_sql("units_sold", "units_sold")),
    "demand_by_sold": _multiply_sql("demand_units", "units_sold"),
}

_TERM_AGG_FUNCTIONS = {
    name: "sum" for name in LEDGER_TERMS | SALES_TERMS | LOSS_TERMS | CORRELATION_TERMS
}
_TERM_AGG_FUNCTIONS |= {"first_date": "min", "last_date": "max"}


class MarginalTotals(NamedTuple):
    per_series: DataFrame
    per_date: DataFrame


def with_terms(days: DataFrame, terms: dict[str, str]) -> DataFrame:
    return days.withColumns({name: F.expr(term) for name, term in terms.items()})


def ledger_terms(inventory: DataFrame) -> DataFrame:
    return with_terms(inventory, LEDGER_TERMS)


def sales_terms(sales: DataFrame) -> DataFrame:
    return with_terms(sales.withColumnRenamed("units_sold", "till_units"), SALES_TERMS)


def joined_terms(
    sales: DataFrame, inventory: DataFrame, how: str = "inner"
) -> DataFrame:
    """The terms of ledger and till rows of the same day, labelled with ``is_promotion``."""
    paired = join_daily(
        inventory, sales.withColumnRenamed("units_sold", "till_units"), how
    )
    label = {"is_promotion": _indicator_sql("promotion_id IS NOT NULL")}
    return with_terms(paired, LEDGER_TERMS | SALES_TERMS | LOSS_TERMS | label)


def add_up(
    terms: DataFrame, *keys: Column | str, count_as: str = "rows_added"
) -> DataFrame:
    """The terms per group, under their own names. Those that a report does not use are never computed."""
    return terms.groupBy(*keys).agg(
        F.count("*").alias(count_as), *_build_agg_exprs(terms)
    )


def compute_marginal_totals(terms: DataFrame, labels: Sequence[str]) -> MarginalTotals:
    """Add the terms up per series and per date in one pass, keeping ``labels`` apart, and store both."""
    groups = terms.groupingSets(
        [[*labels, *SERIES_KEYS], [*labels, "date"]], *labels, *SERIES_KEYS, "date"
    )
    both = materialize(groups.agg(*_build_agg_exprs(terms)))
    return MarginalTotals(
        both.where(F.col("date").isNull()), both.where(F.col("date").isNotNull())
    )


def _build_agg_exprs(terms: DataFrame) -> list[Column]:
    return [
        F.expr(f"{_TERM_AGG_FUNCTIONS[name]}({name}) AS {name}")
        for name in terms.columns
        if name in _TERM_AGG_FUNCTIONS
    ]
