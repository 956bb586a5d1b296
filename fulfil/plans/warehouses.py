"""Warehouse performance and capacity queries."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.functions.dates import MONTH_NAMES
from fulfil.operators import rebalancing, warehouses
from fulfil.plans import sql_terms as sql
from fulfil.sources.files import write_csv
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot


def warehouse_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the warehouse scorecard: volume, processing time, on-time rate, returns and utilization."""
    inputs = Inputs(spark, data_dir)
    report = warehouses.warehouse_performance(inputs.orders, inputs.warehouses)
    with publish_snapshot(spark, output_dir, "warehouse_performance") as snapshot_dir:
        return write_csv(report, snapshot_dir)


WAREHOUSE_PERFORMANCE_SQL = f"""
WITH work AS (
    SELECT warehouse_id, count(*) AS total_orders,
           {sql.decimal(sql.total("selling_price"), 2)} AS total_revenue,
           {sql.decimal(sql.total("warehouse_cost"), 2)} AS total_warehouse_cost,
           avg(ship_date - order_date) AS avg_processing_days,
           {sql.count(sql.DELIVERED)} AS delivered_orders, {sql.count(sql.LATE)} AS late_deliveries,
           {sql.count(sql.RETURNED)} AS returns,
           {sql.count(f"{sql.ON_TIME} AND return_flag = 'No'")} AS perfect_orders
    FROM raw_orders WHERE {sql.VALID} GROUP BY 1
), held AS (SELECT warehouse_id, sum(inventory_level) AS units FROM {sql.LAST_READINGS} GROUP BY 1)
SELECT warehouse_id, region, hub_city, capacity_units, work.* EXCLUDE warehouse_id,
       {sql.percent("delivered_orders - late_deliveries", "delivered_orders")} AS on_time_pct,
       {sql.percent("returns", "total_orders")} AS return_rate_pct,
       {sql.percent("perfect_orders", "total_orders")} AS perfect_order_pct,
       coalesce(units, 0)::DECIMAL(24, 1) AS current_units,
       {sql.percent("current_units", "capacity_units")} AS utilization_pct
FROM dim_warehouses JOIN work USING (warehouse_id) LEFT JOIN held USING (warehouse_id)
"""


def warehouse_revenue_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, revenue and profit of valid orders by warehouse."""
    inputs = Inputs(spark, data_dir)
    return warehouses.revenue_and_profit(inputs.orders, inputs.warehouses)


WAREHOUSE_REVENUE_PROFIT_SQL = f"""
SELECT warehouse_id, site.region, hub_city, count(*) AS total_orders,
       {sql.decimal(sql.total("selling_price"), 0)} AS total_revenue,
       {sql.decimal(sql.total(sql.PROFIT), 0)} AS total_profit
FROM dim_warehouses site JOIN raw_orders USING (warehouse_id) WHERE {sql.VALID} GROUP BY ALL
"""


def warehouse_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current capacity utilization by warehouse."""
    inputs = Inputs(spark, data_dir)
    return warehouses.utilization(inputs.orders, inputs.warehouses)


WAREHOUSE_UTILIZATION_SQL = f"""
SELECT warehouse_id, site.region, hub_city, capacity_units,
       {sql.decimal(sql.total("inventory_level"), 0)} AS current_units,
       {sql.percent(sql.total("inventory_level"), "capacity_units")} AS utilization_pct
FROM dim_warehouses site JOIN {sql.LAST_ORDERS} USING (warehouse_id) GROUP BY 1, 2, 3, 4
"""


def warehouse_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's order counts by status and the total for its hub city."""
    inputs = Inputs(spark, data_dir)
    return warehouses.status_mix(inputs.orders, inputs.warehouses)


WAREHOUSE_STATUS_MIX_SQL = f"""
SELECT warehouse_id, hub_city, {sql.count("order_status = 'Delivered'")} AS delivered,
       {sql.count("order_status = 'Returned'")} AS returned,
       {sql.count("order_status = 'Cancelled'")} AS cancelled,
       {sql.count("order_status = 'Backordered'")} AS backordered,
       {sql.count("order_status = 'In Transit'")} AS in_transit,
       count(order_id) - delivered - returned - cancelled - backordered - in_transit
           AS other_status,
       count(order_id) AS total_orders,
       sum(count(order_id)) OVER (PARTITION BY hub_city)::BIGINT AS hub_orders
FROM dim_warehouses LEFT JOIN raw_orders USING (warehouse_id) GROUP BY 1, 2
"""


def warehouse_on_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's on-time rate, pivoted by month of the year."""
    return warehouses.on_time_heatmap(Inputs(spark, data_dir).orders)


_MONTH_COLUMNS = ", ".join(
    f"coalesce(avg(punctual) FILTER (month = {month}), 0) AS on_time_{month_name.lower()}"
    for month, month_name in enumerate(MONTH_NAMES, 1)
)
WAREHOUSE_ON_TIME_HEATMAP_SQL = f"""
SELECT warehouse_id, {_MONTH_COLUMNS}
FROM (SELECT warehouse_id, month(order_date) AS month,
             CASE WHEN {sql.DELIVERED} THEN {sql.ON_TIME}::INT END AS punctual FROM raw_orders)
GROUP BY 1
"""


def warehouse_rank_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by quarterly revenue, with the rank change from the previous quarter."""
    return warehouses.rank_by_quarter(Inputs(spark, data_dir).orders)


WAREHOUSE_RANK_BY_QUARTER_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER league::INT AS revenue_rank,
           dense_rank() OVER league::INT AS dense_revenue_rank
    FROM (SELECT year(order_date)::INT AS order_year, quarter(order_date)::INT AS order_quarter,
                 warehouse_id, {sql.decimal(sql.total("selling_price"), 2)} AS revenue
          FROM raw_orders GROUP BY ALL)
    WINDOW league AS (PARTITION BY order_year, order_quarter ORDER BY revenue DESC)
)
SELECT r.*, p.revenue_rank - r.revenue_rank AS rank_gain
FROM ranked r LEFT JOIN ranked p ON p.warehouse_id = r.warehouse_id
    AND 4 * p.order_year + p.order_quarter + 1 = 4 * r.order_year + r.order_quarter
"""


def warehouse_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth by warehouse."""
    return warehouses.revenue_growth(Inputs(spark, data_dir).orders)


WAREHOUSE_REVENUE_GROWTH_SQL = f"""
WITH months AS {sql.gap_filled_series("month", "warehouse_id", "selling_price")}
SELECT m.series AS warehouse_id, m.period AS month_start, m.amount::DECIMAL(24, 2) AS revenue,
       p.amount::DECIMAL(24, 2) AS prior_month_revenue,
       y.amount::DECIMAL(24, 2) AS prior_year_revenue,
       {sql.ratio_or_zero("m.amount - p.amount", "p.amount")} AS mom_growth,
       {sql.ratio_or_zero("m.amount - y.amount", "y.amount")} AS yoy_growth
FROM months m
LEFT JOIN months p ON p.series = m.series AND p.period = m.period - INTERVAL 1 MONTH
LEFT JOIN months y ON y.series = m.series AND y.period = m.period - INTERVAL 1 YEAR
"""


def stock_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum stock transfers needed to equalize utilization across warehouses."""
    inputs = Inputs(spark, data_dir)
    return rebalancing.rebalancing_plan(inputs.orders, inputs.warehouses)
