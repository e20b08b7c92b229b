"""Key columns, planning constants and the default evaluation periods."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_KEYS = ["store_id", "product_id"]
GRAIN = ["date", *SERIES_KEYS]

REVIEW_DAYS = 7
SERVICE_FACTOR = 1.65
BUFFER_DAYS = 3
HOLDOUT_DAYS = 90

# Allowed values for a product's demand profile and a store's type.
DEMAND_PROFILES = (
    "stable",
    "seasonal",
    "trending",
    "intermittent",
    "promotion_sensitive",
)
STORE_TYPES = ("Express", "Supermarket", "Hypermarket")


@dataclass(frozen=True)
class Periods:
    """Date boundaries of the chronological train/validation/test split. ``test_end`` is inclusive."""

    validation_start: date = date(2025, 7, 5)
    test_start: date = date(2025, 10, 3)
    test_end: date = date(2025, 12, 31)

    def __post_init__(self) -> None:
        if not self.validation_start < self.test_start <= self.test_end:
            raise ValueError(f"periods are out of order: {self}")

    @property
    def test_days(self) -> int:
        return (self.test_end - self.test_start).days + 1

    @property
    def in_validation(self) -> Column:
        return F.col("date").between(
            self.validation_start, self.test_start - timedelta(days=1)
        )

    @property
    def in_test(self) -> Column:
        return F.col("date").between(self.test_start, self.test_end)


PERIODS = Periods()
