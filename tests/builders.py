"""Synthetic test data builders. Inconsistent spellings and invalid values are intentional."""

import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fulfil.primitives.slices import MIN_ROWS_SETTING
from fulfil.sources.schemas import INPUT_TABLES, ORDERS

# Exercise large-data code paths on small inputs: many slices and batches, no broadcast joins.
LARGE_DATA_SETTINGS = {
    MIN_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}

FEED_START = datetime(2026, 1, 1, tzinfo=UTC)

EDGE_CASE_TEXTS = (
    "",
    " padded ",
    'say "hi", twice',
    '""',
    "back\\slash\\",
    "two\nlines",
    "old\r\nbreak\r",
    "#hash",
    "null",
    "\\N",
    "Édition Ω 𠜎",
    "Ａ",
)

_ids = count(1)


def order(**overrides: object) -> dict:
    """Build a default order that was delivered on time, with optional field overrides."""
    return {
        "order_id": f"O{next(_ids):07d}",
        "customer_id": "C1",
        "product_id": "P1",
        "product_name": "Kettle",
        "category": "Kitchen",
        "warehouse_id": "W1",
        "region": "North",
        "supplier_id": "S1",
        "order_date": date(2024, 3, 4),
        "ship_date": date(2024, 3, 5),
        "delivery_date": date(2024, 3, 7),
        "inventory_level": 50,
        "demand": 10,
        "stock_received": 0,
        "stock_issued": 4,
        "transportation_mode": "Road",
        "carrier": "Swift",
        "distance_km": 200,
        "delivery_status": "Delivered",
        "order_status": "Delivered",
        "order_quantity": 4,
        "selling_price": 100,
        "procurement_cost": 60,
        "shipping_cost": 15,
        "warehouse_cost": 5,
        "return_flag": "No",
        "late_delivery_flag": "No",
        "forecast_demand": 12,
    } | overrides


def update(
    update_id: int, hour: float, delay_hours: float = 0, **overrides: object
) -> dict:
    """Build an update made ``hour`` hours after ``FEED_START`` and received ``delay_hours`` later."""
    updated_at = FEED_START + timedelta(hours=hour)
    received_at = updated_at + timedelta(hours=delay_hours)
    return order(
        update_id=update_id, updated_at=updated_at, received_at=received_at, **overrides
    )


def make_product(**overrides: object) -> dict:
    return {
        "product_id": "P1",
        "product_name": "Kettle",
        "category": "Kitchen",
        "brand": "Acme",
        "base_procurement_cost": 15,
        "base_selling_price": 25,
        "daily_demand_rate": 1,
        "unit_weight_kg": 2,
        "supplier_id": "S1",
    } | overrides


def make_supplier(**overrides: object) -> dict:
    return {
        "supplier_id": "S1",
        "supplier_name": "Acme Works",
        "avg_lead_time_days": 4,
        "defect_rate": 0.02,
        "reliability_score": 0.9,
    } | overrides


def make_warehouse(**overrides: object) -> dict:
    return {
        "warehouse_id": "W1",
        "region": "North",
        "hub_city": "Northport",
        "capacity_units": 1000,
        "avg_processing_days": 1,
        "storage_cost_per_unit": 2,
    } | overrides


def table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table. Decimal columns may be given as plain numbers."""
    arrow_schema = to_arrow_schema(schema)
    decimal_cols = [
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    ]
    converted_rows = [
        {
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in decimal_cols
                if row[name] is not None
            },
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType = ORDERS
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *order_by: str) -> list[dict]:
    return df.toArrow().sort_by([(name, "ascending") for name in order_by]).to_pylist()


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(table(tables.get(name, ()), schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_order(rng: random.Random, **overrides: object) -> dict:
    """Build a random order from low-cardinality values that cause sorting and rounding ties.

    About a third of the orders share one hot product and warehouse key to simulate skew.
    """
    pick = rng.choice
    # Leave whole months without orders, and skew a fifth of the orders onto one leap day.
    day = date(2023, 10, 28) + timedelta(days=pick([*range(0, 200), *range(290, 800)]))
    day = date(2024, 2, 29) if rng.random() < 0.2 else day
    is_hot_key = rng.random() < 0.35
    nullable = {
        "customer_id": "C1" if is_hot_key else f"C{rng.randrange(40)}",
        "product_name": pick(EDGE_CASE_TEXTS),
        "category": pick(
            ["Grocery"] * 4 + ["Apparel", "Electronics", "grocery", "Unknown", "ALL"]
        ),
        "region": pick(
            ["North", "North", "South", "East", "north ", "*", "", "Ａ", "𠜎"]
        ),
        "supplier_id": f"S{rng.randrange(16)}",
        "ship_date": day + timedelta(days=pick([-1, 0, 1, 1, 2, 3])),
        "delivery_date": day + timedelta(days=pick([-2, *range(13), 400])),
        "inventory_level": pick(
            [-3.5, 0, 0, 0, 0.5, 12, 80.3, rng.randrange(9000) / 10]
        ),
        "demand": pick([-4, 0, 1, 8, rng.randrange(60), rng.randrange(300)]),
        "stock_received": pick([0, 0, 40.5]),
        "stock_issued": pick([-1, 0, 1, 2.5, 4, 8, 30]),
        "transportation_mode": pick(
            ["Road", "Road", "Air", "Air", "Rail", "Sea", "road", "Barge"]
        ),
        "carrier": pick(
            ["Swift", "Swift", "Slow & Co", "Värn", "Va\u0308rn", "", "swift"]
        ),
        "distance_km": pick(
            [0, 19.9, 20, 225, 300, 300.1, 675, 900, 1200, 1500, 3500, 3500.1]
        ),
        "delivery_status": pick(["Delivered", "In Transit", "Cancelled", "Pending"]),
        "order_status": pick(
            ["Delivered"] * 6
            + ["Returned", "Cancelled", "Backordered", "In Transit", "cancelled"]
        ),
        "order_quantity": pick([-2, 0, 1, 4, 4, 8, 3, 45]),
        "selling_price": pick(
            [-50, 0, 0.01, 100, 100, 200, rng.randrange(2_000_000) / 100]
        ),
        "procurement_cost": pick([-400, 0, 70, 85, rng.randrange(20_000) / 100]),
        "shipping_cost": pick([0, 4.99, 500, 12_000.5, rng.randrange(90_000) / 100]),
        "warehouse_cost": pick([0, 0.01, rng.randrange(3_000) / 100]),
        "return_flag": pick(["No", "No", "No", "Yes", "yes"]),
        "late_delivery_flag": pick(["No", "Yes"]),
        "forecast_demand": pick([0, 1, 9, rng.randrange(200)]),
    }
    return (
        order(
            product_id="P1" if is_hot_key else f"P{rng.randrange(32)}",
            warehouse_id="W1" if is_hot_key else f"W{rng.randrange(6)}",
            order_date=day,
            **{
                name: None if rng.random() < 0.06 else value
                for name, value in nullable.items()
            },
        )
        | overrides
    )


def make_edge_case_tables(seed: int, num_orders: int = 900) -> dict[str, list[dict]]:
    """Generate small input tables covering the edge cases allowed in production data."""
    rng = random.Random(seed)
    pick = rng.choice
    ids = [f"O{number}" for number in rng.sample(range(10 * num_orders), num_orders)]
    updates = [
        update(
            number,
            hour=pick([24 * rng.randrange(14), rng.randrange(330), rng.random() * 330]),
            delay_hours=pick([-1, 0, 0, 1, 48, 48.0001, 200]),
            **make_edge_case_order(
                rng,
                order_id=(
                    ids[0]
                    if number % 3 == 0
                    else pick([*ids[:40], *"ABCDEFGHIJKLMNOP"])
                ),
                order_date=date(2026, 1, 1)
                + timedelta(days=pick([-900, -40, *range(12), 70])),
            ),
        )
        for number in range(num_orders // 3)
    ]
    feed = updates + rng.choices(updates, k=len(updates) // 4)
    rng.shuffle(feed)
    return {
        "raw_orders": [
            make_edge_case_order(rng, order_id=order_id) for order_id in ids
        ],
        "order_updates": feed,
        "dim_products": [
            make_product(
                product_id=f"P{number}",
                product_name=EDGE_CASE_TEXTS[number % len(EDGE_CASE_TEXTS)],
                category=pick(["Grocery", "Apparel"]),
                base_procurement_cost=pick([-5, 0, 0.02, 15, 312.48]),
                daily_demand_rate=pick([0, 0.03, 1, 2.5, 4.35, 18]),
                unit_weight_kg=pick([0, 0.05, 1.25, 60]),
                supplier_id="S3" if number == 1 else f"S{rng.randrange(16)}",
            )
            for number in (*range(1, 30), 99)
        ],
        "dim_suppliers": [
            make_supplier(
                supplier_id=f"S{number}",
                supplier_name=pick(EDGE_CASE_TEXTS),
                avg_lead_time_days=(-2, 0, 7, 4, 25)[number % 5],
                defect_rate=pick([-0.01, 0.004, 0.05, 0.24, 0.3]),
                reliability_score=pick([0.7, 0.955]),
            )
            for number in (*range(1, 15), 99)
        ],
        "dim_warehouses": [
            make_warehouse(
                warehouse_id=f"W{n}", hub_city=f"Hub {n // 2}", capacity_units=units
            )
            for n, units in ((1, 900), (2, 0), (3, -5), (4, 7001), (5, 333), (9, 2500))
        ],
        "dim_customers": [
            {"customer_id": f"C{n}", "customer_region": "North", "customer_city": city}
            for n, city in enumerate(rng.choices(EDGE_CASE_TEXTS, k=49), 1)
        ],
        "dim_carriers": [
            {"carrier": name, "reliability_modifier": modifier}
            for name, modifier in (("Swift", 1.12), ("Slow & Co", 0.55), ("Värn", 1))
        ],
        "region_access": [
            {"user_name": name, "region": region}
            for name, regions in {
                "everything": ["*", "North", "*"],
                "twice": ["North", "North", "South"],
                "misspelt": ["north", None],
                "blank": [""],
            }.items()
            for region in regions
        ],
    }
