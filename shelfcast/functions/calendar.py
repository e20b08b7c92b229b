"""Date expressions and the per-series time window."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.settings import SERIES_KEYS

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def weekday_name(index: Column) -> Column:
    """Return the English name for a weekday index (Monday = 0), regardless of locale."""
    return F.get(F.lit(list(WEEKDAYS)), index)


def day_number(column: str = "date") -> Column:
    """Return days since the Unix epoch as a long, so adding a forecast horizon cannot overflow."""
    return F.unix_date(column).cast("long")


def day_of_month_bit() -> Column:
    """Return a single-bit mask for the day of month of ``date``. OR the masks to get a bitmap of a month's days."""
    return F.expr("shiftleft(1, dayofmonth(date) - 1)")


def series_window() -> WindowSpec:
    """Return a window partitioned by store and product and ordered by date."""
    return Window.partitionBy(*SERIES_KEYS).orderBy("date")
