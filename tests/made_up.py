"""Small synthetic retail tables for tests, including deliberately corrupted ones."""

import os
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.settings import DEMAND_PROFILES, PERIODS, STORE_TYPES
from shelfcast.sources.schemas import (
    BASE_TABLES,
    DAILY_SALES,
    DEMAND_PLANS,
    INVENTORY,
    INVENTORY_UPDATES,
    PRODUCTS,
    PROMOTIONS,
    SALES_UPLOADS,
    STORES,
    Table,
)

ALL_TABLES = (*BASE_TABLES, DEMAND_PLANS, INVENTORY_UPDATES, SALES_UPLOADS)
FIRST_DAY = date(2025, 1, 1)
LARGEST_INT = 2**31 - 1

Rows = list[dict]
Tables = dict[Table, Rows]


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def create_arrow_table(table: Table, rows: Rows) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(table.schema))


def create_table_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*(order_by or ["date"])).collect()]


def series(
    store_id: str = "S1",
    product_id: str = "P1",
    first: date = FIRST_DAY,
    **columns: list,
) -> Rows:
    """Build consecutive daily rows for one store and product from a list of values per column."""
    series_key = {"store_id": store_id, "product_id": product_id}
    return [
        {"date": first + timedelta(days=n), **series_key, **dict(zip(columns, values))}
        for n, values in enumerate(zip(*columns.values()))
    ]


def write_tables(folder: Path, tables: Tables) -> str:
    """Write each table as a single Parquet file. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def append_file(folder: Path, table: Table, rows: Rows) -> None:
    """Append a Parquet part file to the table's directory."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def corrupt_parquet_files(*folders: Path | str) -> None:
    """Corrupt test Parquet files, preserving size and mtime, so that any job that opens one fails."""
    for file in (file for folder in folders for file in Path(folder).glob("*.parquet")):
        original_stat = file.stat()
        file.write_bytes(b"x" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def product(product_id: str, **overrides) -> dict:
    return {
        "product_id": product_id,
        "category": "Pantry",
        "subcategory": "Rice",
        "demand_profile": "stable",
        "unit_cost": Decimal("2.00"),
        "base_price": Decimal("3.05"),
        "shelf_life_days": 30,
        "supplier_id": "V1",
        "lead_time_days": 4,
        "base_daily_demand": Decimal(10),
        "price_elasticity": Decimal(1),
    } | overrides


def store(store_id: str, **overrides) -> dict:
    defaults = {
        "city": "Varnwick",
        "store_type": "Express",
        "size_sqft": 900,
        "demand_multiplier": Decimal(1),
    }
    return {"store_id": store_id} | defaults | overrides


def make_promotion(
    promotion_id: str,
    first: int,
    last: int,
    discount: str,
    store_id="S1",
    product_id="P1",
) -> dict:
    period = {"start_date": day(first), "end_date": day(last)}
    ids = {"promotion_id": promotion_id, "store_id": store_id, "product_id": product_id}
    return (
        ids
        | period
        | {"discount_pct": Decimal(discount), "promotion_type": "price_cut"}
    )


def generate_clean_tables(
    seed: int, store_ids=("S1", "S2", "S3"), product_ids=("P1", "P2", "P3", "P4")
) -> Tables:
    """Generate a year of valid data with a base demand per series plus weekend and promotion uplifts."""
    rng = random.Random(seed)
    tables: Tables = {table: [] for table in ALL_TABLES}
    for n, store_id in enumerate(store_ids):
        multiplier = Decimal(80 + 15 * n) / 100
        tables[STORES].append(
            store(store_id, store_type=STORE_TYPES[n % 3], demand_multiplier=multiplier)
        )
    for n, product_id in enumerate(product_ids):
        overrides = {
            "category": ("Pantry", "Drinks", "Home")[n % 3],
            "demand_profile": DEMAND_PROFILES[n % 5],
            "supplier_id": f"V{n % 2}",
            "lead_time_days": (1, 7, 10, 4, 23, 14)[n % 6],
            "base_daily_demand": Decimal(rng.randint(5, 40)),
        }
        tables[PRODUCTS].append(product(product_id, **overrides))
        for store_row in tables[STORES]:
            _add_year(tables, store_row, tables[PRODUCTS][-1], rng)
    return tables


def _add_year(
    tables: Tables, store_row: dict, product_row: dict, rng: random.Random
) -> None:
    ids = {"store_id": store_row["store_id"], "product_id": product_row["product_id"]}
    baseline = float(product_row["base_daily_demand"] * store_row["demand_multiplier"])
    promos_by_day = {}
    for first in range(rng.randint(0, 30), 360, 40):
        promo = make_promotion(
            f"PR{len(tables[PROMOTIONS]):04d}",
            first,
            first + 5,
            rng.choice(["0.10", "0.30"]),
            **ids,
        )
        tables[PROMOTIONS].append(promo)
        promos_by_day |= dict.fromkeys(range(first, first + 6), promo)
    stock = round(4 * baseline)
    horizon = product_row["lead_time_days"] + 7
    for n in range(365):
        key = {"date": day(n), **ids}
        promo = promos_by_day.get(n)
        expected = (
            baseline * (1.8 if day(n).weekday() >= 5 else 1) * (1.6 if promo else 1)
        )
        demand = max(round(rng.gauss(expected, expected**0.5 / 2)), 0)
        received = round(8.6 * baseline) if n % 7 == 0 else 0
        sold = min(demand, stock + received)
        quantities = (
            stock,
            received,
            demand,
            sold,
            demand - sold,
            stock + received - sold,
            int(sold < demand),
        )
        tables[INVENTORY].append(key | dict(zip(INVENTORY.values, quantities)))
        stock += received - sold
        discount = promo["discount_pct"] if promo else Decimal(0)
        price = round(product_row["base_price"] * (1 - discount), 2)
        sale = (sold, price, promo and promo["promotion_id"], discount)
        tables[DAILY_SALES].append(key | dict(zip(DAILY_SALES.values, sale)))
        if day(n) >= PERIODS.validation_start:
            plan = (
                Decimal(round(expected * 4)) / 4,
                horizon,
                Decimal(round(baseline * horizon * rng.uniform(1, 1.5))),
            )
            tables[DEMAND_PLANS].append(key | dict(zip(DEMAND_PLANS.values, plan)))


def generate_dirty_tables(seed: int) -> Tables:
    """Generate tables with data quality issues: malformed IDs, nulls, gaps, duplicates, ties, orphans and outliers."""
    rng = random.Random(seed)
    store_ids = ("S1", "s1", "S1 ", "\U0001f3ea")
    product_ids = ("P1", "P2", 'P,"3"', "", "\uff30", "P\n6", "P7", "P8-much-too-long")
    tables = generate_clean_tables(seed, store_ids, product_ids)
    _corrupt_dimension_tables(tables)
    _corrupt_promotions(tables[PROMOTIONS], rng)

    # Keep one store's test period intact so that some series qualify for a backtest.
    def can_corrupt(row: dict) -> bool:
        return row["store_id"] != "S1" or row["date"] < PERIODS.test_start

    for row in tables[INVENTORY]:
        if row["product_id"] == "" and rng.random() < 0.7:
            row.update(demand_units=0, units_sold=0, lost_sales=0, stockout_flag=0)
        if row["product_id"] == "P2" and row["store_id"] in ("S1", "s1"):
            row["demand_units"] = 7 if row["store_id"] == "S1" else 0
    for table in (INVENTORY, DAILY_SALES, DEMAND_PLANS):
        rows = [
            row
            for row in tables[table]
            if not (can_corrupt(row) and (rng.random() < 0.02 or _in_long_gap(row)))
        ]
        for row in filter(can_corrupt, rows):
            _corrupt_values(row, table, rng)
        tables[table] = rows + rng.sample(rows, 60) + rows[:1] * 50
        rng.shuffle(tables[table])
    tables[INVENTORY] += series("lone", "P1", demand_units=[None])
    tables[INVENTORY] += series(
        "huge", "P1", **dict.fromkeys(INVENTORY.values, [LARGEST_INT] * 3)
    )
    tables[INVENTORY_UPDATES] = _generate_inventory_updates(tables[INVENTORY], rng)
    tables[SALES_UPLOADS] = _generate_sales_uploads(rng)
    return tables


def _in_long_gap(row: dict) -> bool:
    """Return whether the row falls in a long gap in its series.

    One series resumes just before the end, one starts on the last day and one stops early.
    """
    gaps = {("s1", "P1"): (200, 360), ("s1", "P7"): (0, 363), ("S1 ", "P2"): (300, 364)}
    first, last = gaps.get((row["store_id"], row["product_id"]), (1, 0))
    return day(first) <= row["date"] <= day(last)


def _corrupt_dimension_tables(tables: Tables) -> None:
    products = tables[PRODUCTS]
    stores = tables[STORES]
    products[2].update(category=None, subcategory=' a,"b"\r\nc ', supplier_id=None)
    products[5].update(demand_profile=None, unit_cost=None, base_price=Decimal(0))
    products[6].update(
        demand_profile="Stable",
        lead_time_days=0,
        price_elasticity=Decimal(-1),
        subcategory="",
    )
    products[7] = product("unsold", subcategory="x" * 51, base_price=Decimal(2))
    stores[1].update(city=None, demand_multiplier=None)
    stores[2] = store("closed", store_type="Kiosk", size_sqft=0)
    stores[3].update(city="Östrevall")


def _corrupt_promotions(promos: Rows, rng: random.Random) -> None:
    for n, promo in enumerate(rng.sample(promos, 60)):
        shifted_dates = {
            name: promo[name] + timedelta(days=2) for name in ("start_date", "end_date")
        }
        promos.append(
            promo
            | shifted_dates
            | {"promotion_id": f"{'AZ'[n % 2]}{n}", "discount_pct": Decimal("0.30")}
        )
    corruptions = [{name: None} for name in PROMOTIONS.values] + [
        {"discount_pct": Decimal(15)},
        {"discount_pct": Decimal(0)},
        {"discount_pct": Decimal(1)},
        {"end_date": day(-9)},
        {"end_date": day(900)},
        {"store_id": "nowhere"},
    ]
    for promo, corruption in zip(
        rng.sample(promos, 2 * len(corruptions)), corruptions * 2
    ):
        promo.update(corruption)
    promos += rng.sample(promos, 10)


def _corrupt_values(row: dict, table: Table, rng: random.Random) -> None:
    for name in table.values:
        if rng.random() < 0.02:
            value = row[name]
            bad_values = (
                ["PR0001", "unknown"]
                if name == "promotion_id"
                else [value + 1, -value - 1, value * 0]
            )
            row[name] = rng.choice([None, *bad_values])


def _generate_inventory_updates(inventory_rows: Rows, rng: random.Random) -> Rows:
    keys = [
        {name: row[name] for name in INVENTORY.key}
        for row in rng.sample(inventory_rows, 25)
    ]
    keys += series("new", "P1", first=day(364), demand_units=[1, 2]) + series(
        "lone", "P1", demand_units=[3]
    )
    timestamps = [
        datetime(2025, 12, 31, 23, 59, 59),
        datetime(2026, 1, 1),
        datetime(2026, 1, 2),
    ]
    updates = [
        {name: rng.choice([None, 0, 5, 9]) for name in INVENTORY.values}
        | rng.choice(keys)
        | {
            "update_id": update_id,
            "changed_at": rng.choice(timestamps),
            "change_type": rng.choice(
                ["upsert", "upsert", "UPSERT", "delete", "Delete", "upsert ", "audit"]
            ),
        }
        for update_id in range(80)
    ]
    return updates + updates[:9]


def _generate_sales_uploads(rng: random.Random) -> Rows:
    lines = [line for line, _ in UPLOAD_LINES] + [
        f"{day(rng.randint(360, 368))},S1,{rng.choice(['P1', 'P2'])},{rng.randint(0, 99)},2.5,,0"
        for _ in range(40)
    ]
    return [
        {
            "line_id": line_id,
            "file_name": f"sales_{line_id // 10}.csv",
            "line_no": line_id % 10 + 1,
            "landed_at": datetime(2026, 1, rng.randint(2, 4)),
            "raw_line": line,
        }
        for line_id, line in enumerate(lines)
    ]


# (raw line, expected status) pairs. The status is None for skipped lines.
UPLOAD_LINES = [
    (None, None),
    ("", None),
    ("\r", None),
    ("\ufeffdate,store_id,product_id\r", None),
    ("2026-01-01,S1,P1,3,2.50,,0.0", "ok"),
    ("\ufeff2026-01-01,S1 ,P1,-0,2,PR1,1\r", "ok"),
    ('"2024-02-29","S1","P1","999999999","99999999.99","a, ""b""","0.05"', "ok"),
    ('2026-01-01,a-very-long-store-id,P1,3,2.5,"",0', "ok"),
    ("2026-01-01,S1,P1,3,2.50,", "bad_shape"),
    ("2026-01-01,S1,P1,3,2.50,,0,extra", "bad_shape"),
    ('2026-01-01,S1,"P1,3,2.50,,0', "bad_shape"),
    ('2026-01-01,S1,P"1,3,2.50,,0', "bad_shape"),
    ('2026-01-01,S1,"P1"x,3,2.50,,0', "bad_shape"),
    ('"' + 'junk "" ' * 2500, "bad_shape"),
    ("2026-02-30,S1,P1,3,2.50,,0", "bad_type"),
    ("2026-1-01,S1,P1,3,2.50,,0", "bad_type"),
    ("01/01/2026,,P1,3,2.50,,0", "bad_type"),
    ("2026-01-01,S1,P1, 3,2.50,,0", "bad_type"),
    ("2026-01-01,S1,P1,\u0663,2.50,,0", "bad_type"),
    ("2026-01-01,S1,P1,1234567890,2.50,,0", "bad_type"),
    ('2026-01-01,S1,P1,3,"2,50",,0', "bad_type"),
    ("2026-01-01,S1,P1,3,2.505,,0", "bad_type"),
    ("2026-01-01,S1,P1,3,2.,,0", "bad_type"),
    ('2026-01-01,S1,P1,3,2.50,,"0\n"', "bad_type"),
    ('2026-01-01,"",P1,3,2.50,,0', "bad_value"),
    (",S1,P1,3,2.50,,0", "bad_value"),
    ("2026-01-01,S1,P1,-3,2.50,,0", "bad_value"),
    ("2026-01-01,S1,P1,3,2.50,,1.01", "bad_value"),
    ("2026-01-01,S1,P1,3,2.50,,", "bad_value"),
]
