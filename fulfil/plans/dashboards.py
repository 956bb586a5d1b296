"""Query plans for the dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.jobs import reports
from fulfil.operators import dashboards, products
from fulfil.operators.dashboards import NO_FILTERS, Slicers
from fulfil.operators.repairs import impute
from fulfil.plans import sql_terms as sql
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import DIMENSION_KEYS
from fulfil.sources.snapshots import publish_snapshot

_REVENUE = sql.total("selling_price")
_PROFIT = sql.total(sql.PROFIT)
_SPEND = sql.total("shipping_cost")
_VALID = sql.count(sql.VALID)

_MEASURES = {
    "total_orders": "count(order_id)",
    "valid_orders": _VALID,
    "delivered_orders": sql.count(sql.DELIVERED),
    "on_time_deliveries": sql.count(sql.ON_TIME),
    "late_deliveries": sql.count(sql.LATE),
    "backorders": sql.count("order_status = 'Backordered'"),
    "total_revenue": sql.decimal(_REVENUE, 2),
    "total_profit": sql.decimal(_PROFIT, 2),
    "total_demand": f"{sql.total('demand')}::BIGINT",
    "logistics_cost": sql.decimal(_SPEND, 2),
    "warehouse_cost": sql.decimal(sql.total("warehouse_cost"), 2),
    "avg_delivery_days": f"avg({sql.DELIVERY_DAYS}) FILTER ({sql.DELIVERED})",
    "avg_late_delay_days": f"avg({sql.DELAY}) FILTER ({sql.LATE})",
    "avg_processing_days": "avg(ship_date - order_date)",
    "avg_demand": "avg(demand)",
    "avg_forecast_demand": "avg(forecast_demand)",
    "fill_rate": f"avg({sql.FILL_RATE})",
    "mape": f"avg({sql.FORECAST_ERROR_PCT})::DOUBLE",
    "profit_margin": sql.ratio_or_zero(_PROFIT, _REVENUE),
    "cancelled_rate": sql.ratio_or_zero(f"count(*) - {_VALID}", "count(*)"),
    "avg_order_value": sql.ratio_or_zero(_REVENUE, _VALID),
    "on_time_rate": sql.ratio_or_zero(sql.count(sql.ON_TIME), sql.count(sql.DELIVERED)),
    "perfect_order_rate": sql.ratio_or_zero(
        sql.count(f"{sql.ON_TIME} AND return_flag = 'No'"), _VALID
    ),
    "stockout_rate": sql.ratio_or_zero(sql.count("inventory_level <= 0"), "count(*)"),
    "return_rate": sql.ratio_or_zero(sql.count(sql.RETURNED), _VALID),
    "fulfillment_rate": sql.ratio_or_zero(
        sql.total("stock_issued"), "sum(order_quantity)"
    ),
    "logistics_cost_share": sql.ratio_or_zero(_SPEND, _REVENUE),
    "logistics_cost_per_order": sql.ratio_or_zero(_SPEND, _VALID),
    "forecast_accuracy_pct": f"100 - avg({sql.FORECAST_ERROR_PCT})::DOUBLE",
    "forecast_bias": "avg(forecast_demand) - avg(demand)",
}


def _measures_sql(*names: str) -> str:
    return ", ".join(f"{_MEASURES[name]} AS {name}" for name in names)


def dashboard_slices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slicers: Slicers = NO_FILTERS,
) -> DataFrame:
    """Run the dashboard job on imputed orders and return KPIs for every slicer combination."""
    inputs = Inputs(spark, data_dir)
    with publish_snapshot(spark, output_dir, "dashboard") as folder:
        imputed_orders = impute(inputs.staged("raw_orders"))
        outputs = reports.dashboard_reports(
            imputed_orders, inputs.dimensions, folder, slicers
        )
    slices = outputs["dashboard_slices"].withColumnRenamed(
        "warehouse_utilization", "utilization"
    )
    return slices.select(
        "pooled",
        *dashboards.SLICER_COLUMNS,
        *_SLICE_MEASURES,
        "inventory_value",
        "utilization",
    )


_SLICE_MEASURES = (
    "total_orders",
    "late_deliveries",
    "on_time_rate",
    "perfect_order_rate",
    "fill_rate",
    "stockout_rate",
    "backorders",
    "return_rate",
    "mape",
    "forecast_bias",
    "avg_processing_days",
)

DASHBOARD_SLICES_SQL = f"""
WITH filled AS (
    SELECT *, year(order_date) || '-Q' || quarter(order_date) AS quarter,
           CASE row_number() OVER (PARTITION BY product_id, warehouse_id {sql.NEWEST_FIRST})
               WHEN 1 THEN inventory_level END AS level,
           warehouse_id IN (SELECT warehouse_id FROM dim_warehouses) AS listed
    FROM {sql.IMPUTED_ORDERS}
    LEFT JOIN (SELECT product_id, base_procurement_cost FROM dim_products) USING (product_id)
), slices AS (
    SELECT grouping(quarter, region, category)::INT AS pooled,
           coalesce(quarter, 'ALL') AS year_quarter, coalesce(region, 'ALL') AS region,
           coalesce(category, 'ALL') AS category, {_measures_sql(*_SLICE_MEASURES)},
           {sql.decimal(sql.total("level * base_procurement_cost"), 4)} AS inventory_value,
           {sql.total("level", "listed")} AS units
    FROM filled GROUP BY CUBE (quarter, region, category) HAVING count(*) > 0
)
SELECT * EXCLUDE (units, capacity), {sql.ratio_or_zero("units", "capacity")} AS utilization
FROM (SELECT *, (SELECT sum(capacity_units) FROM dim_warehouses w
                 WHERE pooled & 2 = 2 OR w.region = slices.region) AS capacity FROM slices)
"""


def measures_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key measures for imputed orders by brand, hub, supplier, customer city, etc."""
    inputs = Inputs(spark, data_dir)
    return dashboards.measures_by_attribute(impute(inputs.orders), inputs.dimensions)


MEASURES_BY_ATTRIBUTE_SQL = f"WITH filled AS MATERIALIZED {sql.IMPUTED_ORDERS}" + "UNION ALL".join(
    f"""
SELECT '{attribute}' AS attribute, value IS NOT NULL AS listed, {sql.coalesce_unknown("value")},
       count(*) AS total_orders, {sql.decimal(_REVENUE, 3)} AS total_revenue,
       {sql.decimal(_SPEND, 3)} AS logistics_cost,
       {_measures_sql("total_profit", "profit_margin", "avg_order_value", "on_time_rate")},
       {_measures_sql("perfect_order_rate", "fill_rate", "return_rate", "mape")}
FROM filled LEFT JOIN (SELECT {DIMENSION_KEYS[table]}, {column} AS value FROM {table})
    USING ({DIMENSION_KEYS[table]})
GROUP BY 2, 3
""" for attribute, (table, column) in dashboards.ATTRIBUTES.items()
)


def kpi_cards(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the value of each KPI card on the six dashboard pages."""
    inputs = Inputs(spark, data_dir)
    return dashboards.kpi_cards(inputs.orders, inputs.dimensions, slicers)


KPI_CARDS_SQL = f"""
SELECT 'Inventory' AS page, 'inventory_value' AS measure,
       {sql.total("inventory_level * base_procurement_cost")}::DOUBLE AS value
FROM {sql.LAST_ORDERS} JOIN dim_products USING (product_id)
UNION ALL
SELECT 'Inventory', 'summed_readings_value', {sql.total("inventory_level * base_procurement_cost")}
FROM raw_orders JOIN dim_products USING (product_id)
UNION ALL
SELECT 'Warehouse', 'warehouse_utilization',
       {sql.ratio_or_zero("sum(inventory_level)", "SELECT sum(capacity_units) FROM dim_warehouses")}
FROM {sql.LAST_ORDERS} SEMI JOIN dim_warehouses USING (warehouse_id)
UNION ALL SELECT 'Supplier', 'avg_supplier_lead_time', avg(avg_lead_time_days) FROM dim_suppliers
UNION ALL SELECT 'Supplier', 'avg_supplier_defect_rate', avg(defect_rate) FROM dim_suppliers
""" + "".join(
    f"UNION ALL SELECT '{page}', '{name}', {_MEASURES[name]} FROM raw_orders\n"
    for page, names in dashboards.PAGE_CARDS.items()
    for name in names
)


def chart_series(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return chart series by month, category, region, carrier, mode, warehouse and supplier."""
    return dashboards.chart_series(Inputs(spark, data_dir).orders, slicers)


CHART_SERIES_SQL = f"""
SELECT axis, {sql.coalesce_unknown("value")},
       {_measures_sql("total_orders", "total_revenue", "total_profit", "logistics_cost")},
       {_measures_sql("total_demand", "logistics_cost_per_order", "late_deliveries")},
       {_measures_sql("on_time_rate", "avg_demand", "avg_forecast_demand")},
       {_measures_sql("forecast_accuracy_pct", "fill_rate", "perfect_order_rate", "return_rate")}
FROM (SELECT *, unnest(['month', 'category', 'region', 'carrier', 'transportation_mode',
                        'warehouse_id', 'supplier_id']) AS axis,
             unnest([{sql.MONTH}::VARCHAR, category, region, carrier, transportation_mode,
                     warehouse_id, supplier_id]) AS value
      FROM raw_orders)
GROUP BY 1, 2
"""


def sales_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate sales and cost measures for every combination of the three slicers."""
    return dashboards.sales_kpi_cube(Inputs(spark, data_dir).orders)


SALES_KPI_CUBE_SQL = f"""
SELECT grouping(quarter, region, category)::INT AS pooled, coalesce(quarter, 'ALL') AS year_quarter,
       coalesce(region, 'ALL') AS region, coalesce(category, 'ALL') AS category,
       {_measures_sql("total_orders", "valid_orders", "total_revenue", "total_profit")},
       {_measures_sql("logistics_cost", "warehouse_cost", "profit_margin", "cancelled_rate")},
       {_measures_sql("avg_order_value", "logistics_cost_share", "logistics_cost_per_order")}
FROM (SELECT * REPLACE ({sql.coalesce_unknown("region", "category")}),
             year(order_date) || '-Q' || quarter(order_date) AS quarter FROM raw_orders)
GROUP BY CUBE (quarter, region, category) HAVING count(*) > 0
"""


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery KPIs by month and region."""
    return dashboards.delivery_kpis(Inputs(spark, data_dir).orders)


DELIVERY_KPIS_SQL = f"""
SELECT {sql.MONTH} AS month_start, {sql.coalesce_unknown("region")},
       {_measures_sql("delivered_orders", "on_time_deliveries", "late_deliveries", "on_time_rate")},
       {_measures_sql("avg_delivery_days", "avg_late_delay_days", "perfect_order_rate")}
FROM raw_orders GROUP BY 1, 2
"""


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory service-level KPIs by category, with a grand total row."""
    return dashboards.inventory_kpis(Inputs(spark, data_dir).orders)


INVENTORY_KPIS_SQL = f"""
SELECT grouping(category) = 1 AS is_total, coalesce(category, 'ALL') AS category,
       {_measures_sql("fill_rate")}, coalesce(round(fill_rate, 11) >= 0.9, false) AS meets_target,
       {_measures_sql("stockout_rate", "backorders", "return_rate", "fulfillment_rate")}
FROM (SELECT * REPLACE ({sql.coalesce_unknown("category")}) FROM raw_orders) GROUP BY ROLLUP (category)
"""


def secured_region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category KPIs for each user, applying row-level security by region."""
    inputs = Inputs(spark, data_dir)
    return dashboards.secured_region_kpis(inputs.orders, inputs.table("region_access"))


SECURED_REGION_KPIS_SQL = f"""
WITH users AS (SELECT user_name, list(region) AS granted FROM region_access GROUP BY 1)
SELECT user_name, {sql.coalesce_unknown("category")}, count(*) AS visible_orders,
       {sql.decimal(_REVENUE, 2)} AS revenue,
       {sql.ratio_or_zero("revenue", "sum(revenue) OVER (PARTITION BY user_name)")} AS revenue_share
FROM users JOIN raw_orders ON list_contains(granted, '*') OR list_contains(granted, region)
GROUP BY 1, 2
"""


def product_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drill-through metrics per product: orders, on-time rate and forecast accuracy."""
    inputs = Inputs(spark, data_dir)
    return products.product_detail(inputs.orders, inputs.products)


PRODUCT_DETAIL_SQL = f"""
SELECT product_id, p.product_name, {_measures_sql("total_orders")},
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT customer_id) AS customers, {_MEASURES["total_revenue"]} AS revenue,
       {_measures_sql("on_time_rate", "mape", "forecast_accuracy_pct", "forecast_bias")}
FROM dim_products p LEFT JOIN raw_orders USING (product_id) GROUP BY 1, 2
"""
