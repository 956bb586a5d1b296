"""Audits of the raw orders: nulls, rule violations, key integrity, duplicates and outliers."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.jobs import cleaning
from fulfil.operators import outliers, quality
from fulfil.plans import sql_terms as sql
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import DIMENSION_KEYS, STAR_TABLES
from fulfil.sources.snapshots import publish_snapshot

_UNDELIVERED = (
    "coalesce(order_status IN ('Cancelled', 'Backordered', 'In Transit'), false)"
)


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, separating the expected null delivery dates of undelivered orders."""
    return quality.null_audit(Inputs(spark, data_dir).orders)


NULL_AUDIT_SQL = f"""
SELECT column_name, {sql.count("is_null")} AS null_count,
       {sql.count("is_null AND excused AND column_name = 'delivery_date'")} AS structural_nulls,
       null_count - structural_nulls AS unexpected_nulls, 100 * avg(is_null::INT) AS null_pct
FROM (UNPIVOT (SELECT {_UNDELIVERED} AS excused, COLUMNS(*) IS NULL FROM raw_orders)
      ON COLUMNS(* EXCLUDE excused) INTO NAME column_name VALUE is_null)
GROUP BY column_name HAVING null_count > 0
"""


def quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations of each data quality rule and quarantine the failing orders."""
    with publish_snapshot(spark, output_dir, "quality") as snapshot_dir:
        return cleaning.check_rules(Inputs(spark, data_dir).orders, snapshot_dir)[
            "quality_checks"
        ]


QUALITY_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) AS violations, count(*) = 0 AS passed,
               min(order_id) AS first_order_id FROM raw_orders WHERE {violation_condition}"""
    for rule, violation_condition in {
        "missing_delivery_date": f"delivery_date IS NULL AND NOT {_UNDELIVERED}",
        "ship_before_order": "ship_date < order_date",
        "delivery_before_order": f"{sql.DELIVERED} AND delivery_date < order_date",
        "delivery_before_ship": "delivery_date < ship_date",
        "margin_out_of_range": f"{sql.MARGIN} NOT BETWEEN -1000 AND 100",
    }.items()
)


def key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicate keys and incomplete rows per star schema source, before cleaning."""
    inputs = Inputs(spark, data_dir)
    return quality.key_integrity({**inputs.dimensions, "fact_orders": inputs.orders})


KEY_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               count(DISTINCT {table.key}) AS distinct_keys,
               count(DISTINCT {table.key}) FILTER (copies > 1) AS repeated_keys,
               {sql.count(" OR ".join(f"{c} IS NULL" for c in table.required))} AS incomplete_rows
        FROM (SELECT *, count(*) OVER (PARTITION BY {table.key}) AS copies
              FROM {name.replace("fact_", "raw_")})"""
    for name, table in STAR_TABLES.items()
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in orders or products that are missing from the dimension tables."""
    inputs = Inputs(spark, data_dir)
    return quality.orphan_keys(inputs.orders, inputs.dimensions)


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{source_table}' AS source_table, '{key}' AS column_name, {key} AS missing_key,
               count(*) AS row_count
        FROM {source_table} ANTI JOIN {dim_table} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for source_table, dim_table, key in [
        *[("raw_orders", *dimension) for dimension in DIMENSION_KEYS.items()],
        ("dim_products", "dim_suppliers", "supplier_id"),
    ]
)


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders submitted under different IDs, with the overstated revenue."""
    return quality.duplicate_orders(Inputs(spark, data_dir).orders)


DUPLICATE_ORDERS_SQL = """
SELECT min(order_id) AS first_order_id, max(order_id) AS last_order_id, customer_id, product_id,
       order_date, count(*) AS copies,
       ((count(*) - 1) * selling_price)::DECIMAL(24, 2) AS excess_revenue
FROM raw_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id, product_id, warehouse_id, order_date, order_quantity, selling_price
HAVING count(*) > 1
"""


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, IQR fences and outlier counts per category and monitored column."""
    orders = Inputs(spark, data_dir).orders
    return outliers.fence_report(orders, outliers.exact_fences(orders))


OUTLIER_FENCES_SQL = f"""
WITH cells AS (
    UNPIVOT (SELECT {sql.coalesce_unknown("category")}, selling_price, procurement_cost, shipping_cost,
                    distance_km FROM raw_orders)
    ON COLUMNS(* EXCLUDE category) INTO NAME column_name VALUE amount
), quartiles AS (
    SELECT category, column_name, quantile_cont(amount::DECIMAL(24, 4), 0.25) AS q1,
           quantile_cont(amount::DECIMAL(24, 4), 0.75) AS q3
    FROM cells GROUP BY ALL
), fences AS (
    SELECT *, (2.5 * q1 - 1.5 * q3)::DECIMAL(24, 5) AS lower_fence,
           (2.5 * q3 - 1.5 * q1)::DECIMAL(24, 5) AS upper_fence
    FROM quartiles
)
SELECT category, column_name, count(*) AS value_count, q1, q3, lower_fence, upper_fence,
       {sql.count("amount NOT BETWEEN lower_fence AND upper_fence")} AS outliers,
       100 * outliers / value_count AS outlier_pct
FROM cells JOIN fences USING (category, column_name)
GROUP BY category, column_name, q1, q3, lower_fence, upper_fence
"""


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles, with exact counts of values outside them."""
    orders = Inputs(spark, data_dir).orders
    return outliers.fence_report(orders, outliers.approx_fences(orders))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts per month and region, with totals."""
    return quality.approx_distinct_counts(Inputs(spark, data_dir).orders)
