"""Explicit table schemas and keys. Schema inference is never used."""

from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_DATE = DateType()
_INT = IntegerType()
_TENTHS = DecimalType(10, 1)
_MONEY = DecimalType(14, 2)


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


def widen_for_median(data_type: DataType) -> DataType:
    """Widen an integer or decimal type by one decimal place to hold any midpoint exactly."""
    if isinstance(data_type, IntegerType):
        return DecimalType(11, 1)
    if isinstance(data_type, LongType):
        return DecimalType(20, 1)
    if isinstance(data_type, DecimalType):
        return DecimalType(data_type.precision + 1, data_type.scale + 1)
    return data_type


ORDERS = StructType(
    _build_fields(
        order_id=_TEXT,
        customer_id=_TEXT,
        product_id=_TEXT,
        product_name=_TEXT,
        category=_TEXT,
        warehouse_id=_TEXT,
        region=_TEXT,
        supplier_id=_TEXT,
        order_date=_DATE,
        ship_date=_DATE,
        delivery_date=_DATE,
        inventory_level=_TENTHS,
        demand=_INT,
        stock_received=_TENTHS,
        stock_issued=_TENTHS,
        transportation_mode=_TEXT,
        carrier=_TEXT,
        distance_km=_TENTHS,
        delivery_status=_TEXT,
        order_status=_TEXT,
        order_quantity=_INT,
        selling_price=_MONEY,
        procurement_cost=_MONEY,
        shipping_cost=_MONEY,
        warehouse_cost=_MONEY,
        return_flag=_TEXT,
        late_delivery_flag=_TEXT,
        forecast_demand=_INT,
    )
)
REQUIRED_ORDER_COLUMNS = ("order_id", "product_id", "warehouse_id", "order_date")

ORDER_UPDATES = StructType(
    _build_fields(
        update_id=LongType(), updated_at=TimestampType(), received_at=TimestampType()
    )
    + ORDERS.fields
)

ORDER_FILE_LINES = StructType(
    _build_fields(line_id=LongType(), file_name=_TEXT, line_no=_INT, line_text=_TEXT)
)

PRODUCTS = StructType(
    _build_fields(
        product_id=_TEXT,
        product_name=_TEXT,
        category=_TEXT,
        brand=_TEXT,
        base_procurement_cost=DecimalType(12, 2),
        base_selling_price=DecimalType(12, 2),
        daily_demand_rate=DecimalType(8, 2),
        unit_weight_kg=DecimalType(8, 2),
        supplier_id=_TEXT,
    )
)

CUSTOMERS = StructType(
    _build_fields(customer_id=_TEXT, customer_region=_TEXT, customer_city=_TEXT)
)

WAREHOUSES = StructType(
    _build_fields(
        warehouse_id=_TEXT,
        region=_TEXT,
        hub_city=_TEXT,
        capacity_units=_INT,
        avg_processing_days=DecimalType(6, 2),
        storage_cost_per_unit=DecimalType(8, 2),
    )
)

SUPPLIERS = StructType(
    _build_fields(
        supplier_id=_TEXT,
        supplier_name=_TEXT,
        avg_lead_time_days=_INT,
        defect_rate=DecimalType(5, 4),
        reliability_score=DecimalType(4, 3),
    )
)

CARRIERS = StructType(
    _build_fields(carrier=_TEXT, reliability_modifier=DecimalType(4, 2))
)

REGION_ACCESS = StructType(_build_fields(user_name=_TEXT, region=_TEXT))

TRIAL_ROUTES = StructType(
    _build_fields(
        route_id=LongType(),
        warehouse_id=_TEXT,
        destination=_TEXT,
        arm=_TEXT,
        start_date=_DATE,
        end_date=_DATE,
    )
)

TRIAL_SHIPMENTS = StructType(
    _build_fields(
        shipment_id=LongType(),
        route_id=LongType(),
        order_date=_DATE,
        delivery_date=_DATE,
        transportation_mode=_TEXT,
        weight_kg=DecimalType(10, 2),
        distance_km=_TENTHS,
        shipping_cost=_MONEY,
    )
)

FACT_ORDERS = StructType(
    [
        StructField(field.name, widen_for_median(field.dataType))
        for field in ORDERS
        if field.name != "product_name"
    ]
    + _build_fields(
        total_cost=DecimalType(17, 2),
        profit=DecimalType(17, 2),
        profit_margin_pct=DecimalType(24, 2),
        forecast_error_pct=DecimalType(18, 2),
        is_delivered=_INT,
        order_to_ship_days=_INT,
        order_to_delivery_days=_INT,
        delivery_delay_days=_INT,
        fill_rate=DoubleType(),
        stockout_flag=_INT,
        order_year=_INT,
        order_month=_INT,
        order_quarter=_INT,
    )
)

INPUT_TABLES = {
    "raw_orders": ORDERS,
    "order_updates": ORDER_UPDATES,
    "order_file_lines": ORDER_FILE_LINES,
    "dim_products": PRODUCTS,
    "dim_customers": CUSTOMERS,
    "dim_warehouses": WAREHOUSES,
    "dim_suppliers": SUPPLIERS,
    "dim_carriers": CARRIERS,
    "region_access": REGION_ACCESS,
    "trial_routes": TRIAL_ROUTES,
    "trial_shipments": TRIAL_SHIPMENTS,
}

DIMENSION_KEYS = {
    "dim_products": "product_id",
    "dim_warehouses": "warehouse_id",
    "dim_suppliers": "supplier_id",
    "dim_customers": "customer_id",
}


class StarTable(NamedTuple):
    schema: StructType
    key: str
    required: tuple[str, ...]


STAR_TABLES = {
    **{
        name: StarTable(INPUT_TABLES[name], key, tuple(INPUT_TABLES[name].names))
        for name, key in DIMENSION_KEYS.items()
    },
    "fact_orders": StarTable(
        FACT_ORDERS,
        "order_id",
        (*REQUIRED_ORDER_COLUMNS, "customer_id", "supplier_id", "category", "region"),
    ),
}
