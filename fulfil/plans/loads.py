"""Query plans for dimensional model loads, exports and full refreshes."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.jobs import bi_export, query_library, refresh, star_schema
from fulfil.jobs.outputs import Outputs
from fulfil.operators import enrichment
from fulfil.operators.features import with_stored_features
from fulfil.operators.repairs import impute
from fulfil.plans import sql_terms as sql
from fulfil.sources.files import write_table
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot
from fulfil.sources.storage import Location, resolve_output_folder


def date_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a contiguous date dimension covering the order history and the forecast quarter."""
    dim_date = enrichment.date_dimension(Inputs(spark, data_dir).orders)
    with publish_snapshot(spark, output_dir, "dim_date") as folder:
        return write_table(dim_date, folder)


DATE_DIMENSION_SQL = """
WITH days AS (
    SELECT unnest(generate_series(min(order_date), last_day(max(order_date) + INTERVAL 3 MONTH),
                                  INTERVAL 1 DAY))::DATE AS d,
           last_day(max(order_date)) AS history_end
    FROM raw_orders
)
SELECT d AS calendar_date, year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
       month(d)::INT AS calendar_month, strftime(d, '%b') AS month_name,
       d > history_end AS in_forecast_horizon, strftime(d, '%Y-%m') AS month_year,
       year(d) || '-Q' || quarter(d) AS year_quarter
FROM days
"""


def _publish_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Outputs:
    inputs = Inputs(spark, data_dir)
    with publish_snapshot(spark, output_dir, "star_schema") as folder:
        cleaned_orders = with_stored_features(impute(inputs.staged("raw_orders")))
        return star_schema.load(cleaned_orders, inputs.dimensions, folder)


def load_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema, register its SQL views, and summarize the loaded tables."""
    star_tables = _publish_star_schema(spark, data_dir, output_dir)
    star_schema.register_views(star_tables)
    return star_schema.load_summary(star_tables)


LOAD_STAR_SCHEMA_SQL = f"""
SELECT 'fact_orders' AS table_name, count(*) AS row_count,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM dim_products)
                        OR warehouse_id NOT IN (SELECT warehouse_id FROM dim_warehouses)
                        OR supplier_id NOT IN (SELECT supplier_id FROM dim_suppliers)
                        OR customer_id NOT IN (SELECT customer_id FROM dim_customers)
       ) AS orphan_rows,
       {sql.count(sql.DELIVERED)} AS delivered_orders,
       {sql.count("inventory_level <= 0")} AS stockout_orders,
       {sql.decimal(sql.total(sql.PROFIT), 2)} AS total_profit
FROM {sql.IMPUTED_ORDERS}
UNION ALL
SELECT 'dim_products', count(*),
       count(*) FILTER (supplier_id NOT IN (SELECT supplier_id FROM dim_suppliers)),
       NULL, NULL, NULL
FROM dim_products
UNION ALL SELECT 'dim_warehouses', count(*), 0, NULL, NULL, NULL FROM dim_warehouses
UNION ALL SELECT 'dim_suppliers', count(*), 0, NULL, NULL, NULL FROM dim_suppliers
UNION ALL SELECT 'dim_customers', count(*), 0, NULL, NULL, NULL FROM dim_customers
"""


def star_query_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Run the fifteen business queries on the star schema and return their unpivoted metrics.

    The schema is loaded first, unless ``model_dir`` points to the output of a load or refresh.
    """
    if model_dir:
        star_tables = star_schema.open_current(Location(spark, str(model_dir)))
    else:
        star_tables = _publish_star_schema(spark, data_dir, output_dir)
    with publish_snapshot(spark, output_dir, "business_questions") as folder:
        return query_library.unpivot_metrics(
            query_library.write_query_reports(star_tables, folder)
        )


def export_bi_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the fact, dimension and date tables as verified CSV and return control totals."""
    inputs = Inputs(spark, data_dir)
    with publish_snapshot(spark, output_dir, "bi_model") as folder:
        fact = enrichment.fact_orders(
            with_stored_features(impute(inputs.staged("raw_orders")))
        )
        exported = bi_export.export({"fact_orders": fact, **inputs.dimensions}, folder)
    return bi_export.export_summary(spark, exported)


EXPORT_BI_MODEL_SQL = f"""
WITH fact_orders AS (SELECT {sql.coalesce_unknown("carrier")} FROM raw_orders),
     dim_date AS ({DATE_DIMENSION_SQL})
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS data_set, count(*) AS row_count,
               {sql.total(f"length({column})")}::BIGINT AS text_chars FROM {table}"""
    for table, column in bi_export.CONTROL_COLUMNS.items()
)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run all batch jobs from raw input, resuming any interrupted run, and return summary KPIs."""
    return refresh.full_refresh(
        Inputs(spark, data_dir), resolve_output_folder(spark, output_dir), strict
    )


FULL_REFRESH_SQL = f"""
SELECT count(*) AS total_orders, {sql.decimal(sql.total("selling_price"), 3)} AS total_revenue,
       {sql.decimal(sql.total(sql.PROFIT), 2)} AS total_profit,
       100 * avg({sql.FILL_RATE}) AS fill_rate_pct,
       100 * {sql.ratio(sql.count(sql.ON_TIME), sql.count(sql.DELIVERED))} AS on_time_pct
FROM {sql.IMPUTED_ORDERS}
"""
