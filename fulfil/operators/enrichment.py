"""Dimensional model builders: enriched orders, order numbers, date dimension and fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions.dates import year_month, year_quarter
from fulfil.functions.numeric import rounded
from fulfil.primitives.joins import join_lookup_tables
from fulfil.primitives.sequences import add_sequence_numbers
from fulfil.sources.schemas import DIMENSION_KEYS, FACT_ORDERS

_ORDER_NUMBER_DIGITS = 7


def with_master_data(
    orders: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each given dimension table to the orders as a struct column, null if unmatched.

    Measures can then be grouped and filtered by ``product.brand``, ``warehouse.region``,
    ``supplier.defect_rate``, ``customer.customer_city`` and so on.
    """
    lookups = {
        key: dimensions[name].select(key, F.struct("*").alias(key.removesuffix("_id")))
        for name, key in DIMENSION_KEYS.items()
        if name in dimensions
    }
    return join_lookup_tables(orders, lookups)


def enrich_orders(orders: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Look up the product, warehouse, supplier and customer attributes of each order."""
    lookups = {
        "product_id": dimensions["dim_products"].select(
            "product_id",
            "brand",
            F.col("category").alias("catalogue_category"),
            "unit_weight_kg",
        ),
        "customer_id": dimensions["dim_customers"],
        "warehouse_id": dimensions["dim_warehouses"].select(
            "warehouse_id", "hub_city", F.col("region").alias("warehouse_region")
        ),
        "supplier_id": dimensions["dim_suppliers"].select(
            "supplier_id", "supplier_name", "avg_lead_time_days"
        ),
    }
    return join_lookup_tables(orders, lookups).select(
        "order_id",
        "brand",
        "catalogue_category",
        rounded(F.col("unit_weight_kg") * F.col("order_quantity"), 2).alias(
            "shipment_weight_kg"
        ),
        "hub_city",
        "warehouse_region",
        "supplier_name",
        "avg_lead_time_days",
        "customer_city",
        "customer_region",
        (F.col("category") != F.col("catalogue_category")).alias("category_mismatch"),
    )


def number_orders(orders: DataFrame) -> DataFrame:
    """Assign gapless sequence numbers to orders in ledger order.

    Also compute the days since the previous order for the same product and warehouse.
    """
    sort_cols = ["product_id", "warehouse_id", "order_date", "order_id"]
    digits = F.col("sequence_no").cast("string")
    padding = F.repeat(F.lit("0"), _ORDER_NUMBER_DIGITS - F.length(digits))
    same_stock_key = (F.col("previous.product_id") == F.col("product_id")) & (
        F.col("previous.warehouse_id") == F.col("warehouse_id")
    )
    gap_days = F.when(
        same_stock_key, F.datediff("order_date", "previous.order_date")
    ).otherwise(0)
    return add_sequence_numbers(orders.select(*sort_cols), sort_cols).select(
        "order_id",
        "sequence_no",
        F.concat(F.lit("ORD"), padding, digits).alias("order_number"),
        gap_days.alias("days_since_previous"),
    )


def date_dimension(
    orders: DataFrame, months_ahead: int = policy.FORECAST_MONTHS
) -> DataFrame:
    """Build a date dimension from the first order date to the end of the forecast horizon."""
    day = F.col("calendar_date")
    horizon_end = F.last_day(F.add_months("history_end", months_ahead))
    return (
        orders.agg(
            F.min("order_date").alias("first"),
            F.last_day(F.max("order_date")).alias("history_end"),
        )
        .withColumn("calendar_date", F.explode(F.sequence("first", horizon_end)))
        .select(
            day,
            F.year(day).alias("calendar_year"),
            F.quarter(day).alias("calendar_quarter"),
            F.month(day).alias("calendar_month"),
            F.monthname(day).alias("month_name"),
            (day > F.col("history_end")).alias("in_forecast_horizon"),
            year_month(day).alias("month_year"),
            year_quarter(day).alias("year_quarter"),
        )
    )


def fact_orders(orders: DataFrame) -> DataFrame:
    """Cast cleaned orders to the fact table schema, which stores its two flags as 0 or 1."""
    return orders.select(
        *[F.col(field.name).cast(field.dataType) for field in FACT_ORDERS]
    )
