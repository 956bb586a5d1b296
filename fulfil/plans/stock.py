"""Inventory level, availability and turnover queries."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.operators import products, stock
from fulfil.plans import sql_terms as sql
from fulfil.sources.files import write_table
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot

_INVENTORY_VALUE = "inventory_level::DECIMAL(20, 1) * base_procurement_cost"


def latest_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current inventory per warehouse and product, valued at cost."""
    inputs = Inputs(spark, data_dir)
    inventory_df = stock.latest_inventory(inputs.orders, inputs.products)
    with publish_snapshot(spark, output_dir, "current_inventory") as snapshot_dir:
        return write_table(inventory_df, snapshot_dir)


LATEST_INVENTORY_SQL = f"""
SELECT warehouse_id, product_id, order_id AS last_order_id, order_date AS as_of_date,
       inventory_level, ({_INVENTORY_VALUE})::DECIMAL(24, 3) AS inventory_value,
       sum({_INVENTORY_VALUE}) OVER stock::DECIMAL(24, 3) AS summed_readings_value
FROM raw_orders LEFT JOIN dim_products USING (product_id)
WINDOW stock AS (PARTITION BY warehouse_id, product_id)
QUALIFY row_number() OVER (stock {sql.NEWEST_FIRST}) = 1
"""


def month_end_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-end inventory by warehouse."""
    inputs = Inputs(spark, data_dir)
    return stock.month_end_inventory(inputs.orders, inputs.products, inputs.warehouses)


MONTH_END_INVENTORY_SQL = f"""
WITH closings AS (
    SELECT warehouse_id, capacity_units, last_day({sql.calendar("month")}) AS month_end
    FROM dim_warehouses
), standing AS (
    SELECT c.*, product_id, inventory_level
    FROM closings c LEFT JOIN raw_orders o ON o.warehouse_id = c.warehouse_id
        AND order_date <= month_end AND inventory_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.warehouse_id, month_end, product_id
                               {sql.NEWEST_FIRST}) = 1
)
SELECT warehouse_id, month_end, count(product_id) AS products_held,
       {sql.decimal(sql.total("inventory_level"), 1)} AS stock_units,
       {sql.decimal(sql.total(_INVENTORY_VALUE), 3)} AS stock_value,
       {sql.ratio_or_zero("stock_units", "capacity_units")} AS utilization
FROM standing LEFT JOIN dim_products USING (product_id) GROUP BY 1, 2, capacity_units
"""


def stock_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of products currently out of stock at each warehouse."""
    return stock.availability(Inputs(spark, data_dir).orders)


STOCK_AVAILABILITY_SQL = f"""
SELECT warehouse_id, count(*) AS products_stocked,
       {sql.count("inventory_level <= 0")} AS products_out_of_stock,
       {sql.percent("products_out_of_stock", "products_stocked")} AS stockout_pct
FROM {sql.LAST_ORDERS} GROUP BY 1
"""


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout episodes per product and warehouse, with duration and unfulfilled units."""
    return stock.stockout_episodes(Inputs(spark, data_dir).orders)


STOCKOUT_EPISODES_SQL = f"""
WITH readings AS (
    SELECT *, {sql.count("inventory_level > 0")} OVER stock AS episode,
           lead(order_date) OVER stock AS next_date
    FROM raw_orders WHERE inventory_level IS NOT NULL
    WINDOW stock AS (PARTITION BY product_id, warehouse_id ORDER BY order_date, order_id)
)
SELECT last(order_id {sql.NEWEST_FIRST}) AS first_order_id, product_id, warehouse_id,
       min(order_date) AS start_date, first(next_date {sql.NEWEST_FIRST}) AS recovered_date,
       (recovered_date - start_date)::INT AS days_out, count(*) AS orders,
       sum(greatest(order_quantity - stock_issued, 0))::DECIMAL(24, 1) AS unserved_units
FROM readings WHERE inventory_level <= 0 GROUP BY product_id, warehouse_id, episode
"""


def fill_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order fill rate by category."""
    return stock.fill_rate_by_category(Inputs(spark, data_dir).orders)


FILL_RATE_BY_CATEGORY_SQL = f"""
SELECT {sql.coalesce_unknown("category")}, count(*) AS orders,
       {sql.decimal(f"100 * avg({sql.FILL_RATE})", 1)} AS avg_fill_rate_pct
FROM raw_orders GROUP BY 1
"""


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products by inventory turnover ratio."""
    inputs = Inputs(spark, data_dir)
    return products.inventory_turnover(inputs.orders, inputs.products)


INVENTORY_TURNOVER_SQL = f"""
SELECT product_id, p.product_name, p.category,
       {sql.total("order_quantity", sql.VALID)}::BIGINT AS units_sold,
       {sql.exact_mean("inventory_level", 1)} AS avg_inventory,
       {sql.exact_ratio("units_sold * count(inventory_level)", "sum(inventory_level)", 2)}
           AS turnover_ratio
FROM dim_products p JOIN raw_orders USING (product_id)
GROUP BY 1, 2, 3 HAVING bool_or({sql.VALID}) ORDER BY 6 DESC NULLS LAST, 1 LIMIT 15
"""
