"""Batch and streaming jobs that update tables from the change feed.

When rerun with the same ``output_dir``, each job resumes from its stored state.
"""

from pyspark.sql import DataFrame, SparkSession

from fulfil.jobs import incremental
from fulfil.operators import history
from fulfil.plans import sql_terms as sql
from fulfil.sources.files import write_table
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot
from fulfil.sources.storage import resolve_output_folder
from fulfil.streaming.feed import read_feed
from fulfil.streaming.hourly_activity import HourlyActivity
from fulfil.streaming.ingest import OrderIngest
from fulfil.streaming.reorder_alerts import ReorderAlerts
from fulfil.streaming.sla_breaches import SlaBreaches
from fulfil.streaming.warehouse_kpis import WarehouseKpis


def _read_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(Inputs(spark, data_dir).location("order_updates"))


def upsert_order_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the change feed into the stored orders and return each order's latest version."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    return incremental.upsert_orders(inputs.orders, inputs.updates, output_folder)


UPSERT_ORDER_UPDATES_SQL = f"""
SELECT * EXCLUDE (update_id, updated_at, received_at), update_id AS last_update_id,
       if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted') AS change_type
FROM {sql.LATEST_UPDATES}
UNION ALL
SELECT *, NULL, 'untouched' FROM raw_orders ANTI JOIN order_updates USING (order_id)
"""


def refresh_monthly_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored monthly totals using only the changed orders."""
    inputs = Inputs(spark, data_dir)
    output_folder = resolve_output_folder(spark, output_dir)
    return incremental.refresh_monthly_trends(
        inputs.orders, inputs.updates, output_folder
    )


REFRESH_MONTHLY_TRENDS_SQL = f"""
WITH states AS (
    SELECT true AS is_new, order_date, selling_price, demand FROM ({UPSERT_ORDER_UPDATES_SQL})
    UNION ALL SELECT false, order_date, selling_price, demand FROM raw_orders
)
SELECT month_start, {sql.count("is_new")} AS total_orders,
       {sql.decimal(sql.total("selling_price", "is_new"), 2)} AS total_revenue,
       {sql.total("demand", "is_new")}::BIGINT AS total_demand,
       total_orders - {sql.count("NOT is_new")} AS orders_change,
       (total_revenue - {sql.total("selling_price", "NOT is_new")})::DECIMAL(24, 2)
           AS revenue_change
FROM (SELECT {sql.calendar("month", "states")} AS month_start)
LEFT JOIN states ON month_start = {sql.MONTH} GROUP BY 1
"""


def order_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's status history, including the time spent in each status."""
    with publish_snapshot(spark, output_dir, "status_history") as snapshot_dir:
        status_intervals = history.status_history(Inputs(spark, data_dir).updates)
        return write_table(status_intervals, snapshot_dir)


ORDER_STATUS_HISTORY_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS place,
           place - row_number() OVER (PARTITION BY order_id, order_status
                                      ORDER BY updated_at, update_id) AS island
    FROM (SELECT * REPLACE ({sql.coalesce_unknown("order_status")}) FROM {sql.UPDATES})
), spells AS (
    SELECT order_id, order_status, island, min(place) AS place, count(*) AS updates,
           min(updated_at) AS valid_from
    FROM placed GROUP BY ALL
)
SELECT order_id, row_number() OVER life::INT AS spell_no, order_status, updates, valid_from,
       lead(valid_from) OVER life AS valid_to,
       (epoch_us(valid_to) - epoch_us(valid_from)) // 1000000 AS seconds_in_status
FROM spells WINDOW life AS (PARTITION BY order_id ORDER BY place)
"""


def stream_order_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into a deduplicated update log with derived features."""
    return OrderIngest(resolve_output_folder(spark, output_dir)).catch_up(
        _read_order_updates(spark, data_dir)
    )


STREAM_ORDER_INGEST_SQL = f"""
SELECT update_id, order_id, updated_at, {sql.coalesce_unknown("order_status")},
       {sql.DELIVERED} AS is_delivered, ({sql.DELAY})::INT AS delivery_delay_days,
       {sql.LATE_FLAG} AS late_delivery_flag, {sql.decimal(sql.PROFIT, 2)} AS profit,
       (ship_date < order_date OR delivery_date < ship_date) IS NOT TRUE AS dates_valid
FROM {sql.UPDATES}
"""


def stream_warehouse_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into live KPIs per warehouse."""
    return WarehouseKpis(resolve_output_folder(spark, output_dir)).catch_up(
        _read_order_updates(spark, data_dir)
    )


STREAM_WAREHOUSE_KPIS_SQL = f"""
SELECT warehouse_id, count(*) AS orders, {sql.count(sql.DELIVERED)} AS delivered_orders,
       {sql.count("order_status = 'Cancelled'")} AS cancelled_orders,
       orders - delivered_orders - cancelled_orders AS open_orders,
       {sql.count(sql.LATE)} AS late_deliveries,
       {sql.decimal(sql.total("selling_price", sql.VALID), 2)} AS revenue
FROM {sql.LATEST_UPDATES} GROUP BY 1
"""


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed into hourly counts per warehouse, counting late-arriving updates separately."""
    return HourlyActivity(resolve_output_folder(spark, output_dir)).catch_up(
        _read_order_updates(spark, data_dir)
    )


STREAM_HOURLY_ACTIVITY_SQL = f"""
SELECT warehouse_id, to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AS hour_start,
       {sql.count("timely")} AS updates, count(DISTINCT order_id) FILTER (timely) AS orders,
       {sql.count("timely AND order_status = 'Delivered'")} AS deliveries,
       {sql.count("timely AND order_status = 'Cancelled'")} AS cancellations,
       {sql.count("NOT timely")} AS overdue_updates
FROM (SELECT *, received_at <= updated_at + INTERVAL 48 HOUR AS timely FROM {sql.UPDATES})
GROUP BY 1, 2
"""


def stream_reorder_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return the stock positions currently below their reorder point."""
    inputs = Inputs(spark, data_dir)
    job = ReorderAlerts(
        resolve_output_folder(spark, output_dir), inputs.products, inputs.suppliers
    )
    return job.catch_up(_read_order_updates(spark, data_dir))


STREAM_REORDER_ALERTS_SQL = f"""
SELECT product_id, warehouse_id, update_id, order_date, inventory_level,
       {sql.flat_reorder_units("1.65")} AS reorder_point, inventory_level <= 0 AS out_of_stock
FROM order_updates JOIN {sql.PLANNED_PRODUCTS} USING (product_id)
WHERE inventory_level IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id
                           {sql.NEWEST_FIRST}, updated_at DESC, update_id DESC) = 1
    AND inventory_level < reorder_point
"""


def stream_sla_breaches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the feed and return the orders that were still open at their SLA deadline."""
    return SlaBreaches(resolve_output_folder(spark, output_dir)).catch_up(
        _read_order_updates(spark, data_dir)
    )


STREAM_SLA_BREACHES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(order_status IN ('Delivered', 'Returned', 'Cancelled'), false) AS closing
    FROM order_updates
)
SELECT order_id, warehouse_id, to_timestamp(epoch(order_date + {sql.SLA} + 1)) AS deadline,
       min(updated_at) FILTER (closing) OVER (PARTITION BY order_id) AS closed_at
FROM marked
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) = 1
    AND NOT closing AND deadline <= coalesce(closed_at, max(updated_at) OVER ())
"""
