"""Stock positions.

``inventory_level`` is a snapshot taken at each order, so summing it counts the same stock many
times. A position is the latest reading of a product at a warehouse.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfil.functions import orders as order
from fulfil.functions.aggregates import latest_order_value, row_count
from fulfil.functions.dates import month_start
from fulfil.functions.numeric import (
    clip_lower,
    coalesce_zero,
    percent,
    ratio_or_zero,
    rounded,
    to_stable_decimal,
)
from fulfil.primitives.periods import order_span
from fulfil.primitives.sequences import find_consecutive_runs

STOCK_KEY = ("product_id", "warehouse_id")
ORDER_SORT_COLUMNS = ("order_date", "order_id")


def _drop_null_readings(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("inventory_level").isNotNull())


def latest_readings(orders: DataFrame) -> DataFrame:
    """Return the latest order's inventory level per product and warehouse, even if it is null."""
    latest_level = latest_order_value("inventory_level").alias("inventory_level")
    return orders.groupBy(*STOCK_KEY).agg(latest_level)


def last_known_levels(orders: DataFrame) -> DataFrame:
    """Return the latest non-null inventory level per product and warehouse."""
    return latest_readings(_drop_null_readings(orders))


def latest_inventory(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return current inventory per product and warehouse, valued at cost.

    ``summed_readings_value`` sums every reading, so it overstates stock and is only for comparison.
    """
    unit_cost = F.col("base_procurement_cost")
    return (
        orders.groupBy(*STOCK_KEY)
        .agg(
            F.max(F.struct(*ORDER_SORT_COLUMNS, "inventory_level")).alias("last"),
            F.sum("inventory_level").alias("all_readings"),
        )
        .join(products.select("product_id", unit_cost), "product_id", "left")
        .select(
            "warehouse_id",
            "product_id",
            F.col("last.order_id").alias("last_order_id"),
            F.col("last.order_date").alias("as_of_date"),
            "last.inventory_level",
            rounded(F.col("last.inventory_level") * unit_cost, 3).alias(
                "inventory_value"
            ),
            rounded(F.col("all_readings") * unit_cost, 3).alias(
                "summed_readings_value"
            ),
        )
    )


def availability(orders: DataFrame) -> DataFrame:
    """Count the products in each warehouse that were out of stock at their latest order."""
    return (
        latest_readings(orders)
        .groupBy("warehouse_id")
        .agg(
            row_count().alias("products_stocked"),
            F.count_if(order.is_stockout()).alias("products_out_of_stock"),
        )
        .withColumn(
            "stockout_pct", percent("products_out_of_stock", "products_stocked")
        )
    )


def fill_rate_by_category(orders: DataFrame) -> DataFrame:
    """Compute the average fill rate (share of order quantity covered by stock) per category."""
    return orders.groupBy(order.label("category")).agg(
        row_count().alias("orders"),
        rounded(to_stable_decimal(F.avg(order.fill_rate()) * 100), 1).alias(
            "avg_fill_rate_pct"
        ),
    )


def month_end_inventory(
    orders: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute month-end stock units, value and capacity utilization per warehouse.

    Each reading is carried forward until the next one. To avoid a row per product per month,
    readings are converted to deltas and a running sum reconstructs the positions.
    """
    prev_level = F.lag("level").over(Window.partitionBy(*STOCK_KEY).orderBy("month"))
    monthly_deltas = (
        _drop_null_readings(orders)
        .groupBy(*STOCK_KEY, month_start("order_date").alias("month"))
        .agg(latest_order_value("inventory_level").alias("level"))
        .withColumns(
            {
                "is_new": prev_level.isNull(),
                "change": F.col("level") - coalesce_zero(prev_level),
            }
        )
        .join(
            products.select("product_id", "base_procurement_cost"), "product_id", "left"
        )
        .groupBy("warehouse_id", "month")
        .agg(
            F.count_if("is_new").alias("products"),
            F.sum("change").alias("units"),
            F.sum(F.col("change") * F.col("base_procurement_cost")).alias("value"),
        )
    )
    months = F.sequence(
        month_start("span.first"), "span.last", F.expr("interval 1 month")
    )
    cumulative_window = Window.partitionBy("warehouse_id").orderBy("month")
    return (
        warehouses.withColumn("span", order_span(orders))
        .withColumn("month", F.explode(months))
        .join(monthly_deltas, ["warehouse_id", "month"], "left")
        .withColumns(
            {
                c: coalesce_zero(F.sum(c).over(cumulative_window))
                for c in ("products", "units", "value")
            }
        )
        .select(
            "warehouse_id",
            F.last_day("month").alias("month_end"),
            F.col("products").alias("products_held"),
            rounded("units", 1).alias("stock_units"),
            rounded("value", 3).alias("stock_value"),
            ratio_or_zero("units", "capacity_units").alias("utilization"),
        )
    )


def stockout_episodes(orders: DataFrame) -> DataFrame:
    """Return each run of consecutive stockouts per product and warehouse, with unserved units."""
    readings = _drop_null_readings(orders).select(
        *STOCK_KEY,
        *ORDER_SORT_COLUMNS,
        order.is_stockout().alias("is_empty"),
        clip_lower(F.col("order_quantity") - F.col("stock_issued"), 0).alias(
            "unserved"
        ),
    )
    return (
        find_consecutive_runs(
            readings, STOCK_KEY, ORDER_SORT_COLUMNS, "is_empty", sums=["unserved"]
        )
        .filter("is_empty")
        .select(
            F.col("start.order_id").alias("first_order_id"),
            *STOCK_KEY,
            F.col("start.order_date").alias("start_date"),
            F.col("next_start.order_date").alias("recovered_date"),
            F.datediff("next_start.order_date", "start.order_date").alias("days_out"),
            F.col("rows").alias("orders"),
            rounded(coalesce_zero("unserved"), 1).alias("unserved_units"),
        )
    )
