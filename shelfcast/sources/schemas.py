"""Explicit schemas and keys for the retail tables. Schemas are never inferred from files."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfcast.settings import GRAIN

TEXT = StringType()
DAY = DateType()
INT = IntegerType()
AMOUNT = DecimalType(10, 2)
RATE = DecimalType(10, 3)
FRACTION = DecimalType(5, 2)
HIGH_PRECISION_DECIMAL = DecimalType(36, 18)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, primary key and column types, and the parent tables its foreign keys reference."""

    name: str
    key: list[str]
    types: dict[str, DataType]
    parents: tuple["Table", ...] = ()
    other_file_names: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.types if column not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column, data_type) for column, data_type in self.types.items()]
        )


_GRAIN_TYPES = {"date": DAY, "store_id": TEXT, "product_id": TEXT}

PRODUCTS = Table(
    "products",
    ["product_id"],
    {
        "product_id": TEXT,
        "category": TEXT,
        "subcategory": TEXT,
        "demand_profile": TEXT,
        "unit_cost": AMOUNT,
        "base_price": AMOUNT,
        "shelf_life_days": INT,
        "supplier_id": TEXT,
        "lead_time_days": INT,
        "base_daily_demand": RATE,
        "price_elasticity": RATE,
    },
)

STORES = Table(
    "stores",
    ["store_id"],
    {
        "store_id": TEXT,
        "city": TEXT,
        "store_type": TEXT,
        "size_sqft": INT,
        "demand_multiplier": RATE,
    },
)

PROMOTIONS = Table(
    "promotions",
    ["promotion_id"],
    {
        "promotion_id": TEXT,
        "product_id": TEXT,
        "store_id": TEXT,
        "start_date": DAY,
        "end_date": DAY,
        "discount_pct": FRACTION,
        "promotion_type": TEXT,
    },
    parents=(STORES, PRODUCTS),
)

DAILY_SALES = Table(
    "daily_sales",
    GRAIN,
    {
        **_GRAIN_TYPES,
        "units_sold": INT,
        "selling_price": AMOUNT,
        "promotion_id": TEXT,
        "discount_pct": FRACTION,
    },
    parents=(STORES, PRODUCTS, PROMOTIONS),
    other_file_names=("sales",),
)

INVENTORY = Table(
    "inventory",
    GRAIN,
    {
        **_GRAIN_TYPES,
        "opening_stock": INT,
        "received_units": INT,
        "demand_units": INT,
        "units_sold": INT,
        "lost_sales": INT,
        "closing_stock": INT,
        "stockout_flag": INT,
    },
    parents=(STORES, PRODUCTS),
)

DEMAND_PLANS = Table(
    "demand_plans",
    GRAIN,
    {
        **_GRAIN_TYPES,
        "planned_demand": AMOUNT,
        "protection_period_days": INT,
        "planned_protection_demand": AMOUNT,
    },
)

INVENTORY_UPDATES = Table(
    "inventory_updates",
    ["update_id"],
    {
        "update_id": LongType(),
        "changed_at": TimestampNTZType(),
        "change_type": TEXT,
        **INVENTORY.types,
    },
)

SALES_UPLOADS = Table(
    "sales_uploads",
    ["line_id"],
    {
        "line_id": LongType(),
        "file_name": TEXT,
        "line_no": INT,
        "landed_at": TimestampNTZType(),
        "raw_line": TEXT,
    },
)

# Parent tables come before the tables that reference them.
BASE_TABLES = (PRODUCTS, STORES, PROMOTIONS, DAILY_SALES, INVENTORY)
PANEL_TABLES = (INVENTORY, DAILY_SALES, PRODUCTS, STORES)
