"""Query plans for inventory policy: ABC classes, order quantities, safety stock and simulation."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.jobs import reports
from fulfil.operators import flat_policy, ledger, procurement, replenishment
from fulfil.operators.repairs import impute_selected
from fulfil.plans import sql_terms as sql
from fulfil.plans.suppliers import SUPPLIER_SCORECARD_SQL
from fulfil.sources.files import materialize
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot


def _demand_statistics_sql(table: str, keys: str = "product_id") -> str:
    """Build a subquery for daily demand statistics, filling missing days with zero demand."""
    return f"""(
    SELECT {keys}, sum(units) AS total_demand, count(*) AS days, avg(units) AS daily_mean,
           stddev_samp(units) AS daily_std
    FROM (SELECT {keys}, order_date, {sql.total("demand")} AS units
          FROM (SELECT *, {sql.calendar("day")} AS order_date
                FROM (SELECT DISTINCT {keys} FROM raw_orders))
          LEFT JOIN {table} USING ({keys}, order_date) GROUP BY ALL)
    GROUP BY ALL)"""


def _policy_sql(table: str) -> str:
    eoq = "sqrt(CASE WHEN squared_lot >= 0 THEN squared_lot END)"
    sqrt_lead_days = (
        "sqrt(CASE WHEN lead_days >= 0 THEN lead_days END)::DECIMAL(18, 12)"
    )
    return f"""(
    SELECT product_id, total_demand, avg_lead_time_days AS lead_days,
           {sql.exact_ratio("total_demand", "days", 3)} AS avg_daily_demand,
           {sql.decimal("daily_std", 3)} AS demand_std,
           {sql.exact_ratio("total_demand", "2", 1)} AS annual_demand,
           {sql.decimal("0.2 * base_procurement_cost", 2)} AS unit_holding_cost,
           {sql.ratio("500 * total_demand", "unit_holding_cost")} AS squared_lot,
           {sql.decimal(eoq, 0)}::BIGINT AS eoq,
           {sql.decimal(f"1.65 * demand_std * {sqrt_lead_days}", 1)} AS safety_stock,
           {sql.decimal("avg_daily_demand * lead_days + safety_stock", 1)} AS reorder_point
    FROM {_demand_statistics_sql(table)} JOIN dim_products USING (product_id)
    LEFT JOIN dim_suppliers USING (supplier_id))"""


def _abc_classes_sql(table: str) -> str:
    cumulative_revenue = "sum(revenue) OVER (ORDER BY revenue DESC, product_id)"
    return f"""(
    SELECT *, {sql.ratio(cumulative_revenue, "sum(revenue) OVER ()")} AS running_share,
           CASE WHEN round(running_share, 12) <= 0.7 THEN 'A'
                WHEN round(running_share, 12) <= 0.9 THEN 'B' ELSE 'C' END AS abc_class
    FROM (SELECT product_id, {sql.total("selling_price")} AS revenue
          FROM {table} WHERE {sql.VALID} GROUP BY 1))"""


def inventory_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the inventory job and return each product's ABC class, order policy and reorder flag."""
    inputs = Inputs(spark, data_dir)
    imputed_orders = impute_selected(inputs.orders, reports.INVENTORY_NUMERIC_COLUMNS)
    with publish_snapshot(spark, output_dir, "inventory") as folder:
        outputs = reports.inventory_reports(
            imputed_orders, inputs.products, inputs.suppliers, folder
        )
    return outputs["inventory_report"].select(
        "product_id",
        "revenue",
        "running_share",
        "abc_class",
        "eoq",
        "safety_stock",
        "reorder_point",
        "latest_inventory",
        "reorder_needed",
    )


INVENTORY_REPORT_SQL = f"""
WITH filled AS {sql.IMPUTED_ORDERS}, levels AS (
    SELECT product_id, first(inventory_level {sql.NEWEST_FIRST}) AS level FROM filled GROUP BY 1
)
SELECT product_id, revenue::DECIMAL(24, 3) AS revenue, running_share, abc_class, eoq, safety_stock,
       reorder_point, level::DECIMAL(24, 2) AS latest_inventory,
       coalesce(level < reorder_point, false) AS reorder_needed
FROM {_abc_classes_sql("filled")} JOIN levels USING (product_id)
LEFT JOIN {_policy_sql("filled")} USING (product_id)
"""


def eoq_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's economic order quantity (EOQ), reorder point and annual cost."""
    inputs = Inputs(spark, data_dir)
    return replenishment.eoq_policy(inputs.orders, inputs.products, inputs.suppliers)


EOQ_POLICY_SQL = f"""
SELECT * EXCLUDE (lead_days, squared_lot) REPLACE (total_demand::BIGINT AS total_demand),
       {sql.exact_ratio("annual_demand", "eoq", 1)} AS orders_per_year,
       (500 * orders_per_year)::BIGINT AS annual_ordering_cost,
       round(unit_holding_cost * eoq * 0.5)::BIGINT AS annual_holding_cost,
       annual_ordering_cost + annual_holding_cost AS annual_inventory_cost
FROM {_policy_sql("raw_orders")}
"""


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total demand and daily demand mean and standard deviation across products."""
    return replenishment.demand_profile(
        materialize(eoq_policy(spark, data_dir), "order-policy")
    )


DEMAND_PROFILE_SQL = f"""
SELECT statistic, count(*) AS products, avg(x) AS mean, stddev_samp(x) AS deviation,
       min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum
FROM (UNPIVOT (SELECT COLUMNS(['total_demand', 'avg_daily_demand', 'demand_std'])::DOUBLE
               FROM {_policy_sql("raw_orders")})
      ON COLUMNS(*) INTO NAME statistic VALUE x)
GROUP BY 1
"""


def abc_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize product count, revenue, EOQ and demand variability by ABC class."""
    inputs = Inputs(spark, data_dir)
    return replenishment.abc_class_summary(inputs.orders, inputs.products)


ABC_CLASS_SUMMARY_SQL = f"""
WITH classes AS {_abc_classes_sql("raw_orders")}
SELECT abc_class, count(*) AS products, sum(c.revenue)::DECIMAL(24, 2) AS revenue,
       {sql.exact_ratio("sum(c.revenue)", "SELECT sum(revenue) FROM classes", 3)} AS revenue_share,
       avg(eoq) AS avg_eoq, avg({sql.ratio("daily_std", "daily_mean")}) AS avg_demand_cv
FROM classes c JOIN {_demand_statistics_sql("raw_orders")} USING (product_id)
LEFT JOIN {_policy_sql("raw_orders")} USING (product_id) GROUP BY 1
"""


def network_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose network-wide stock is below the reorder point."""
    inputs = Inputs(spark, data_dir)
    return replenishment.shortages(
        inputs.orders, inputs.products, inputs.suppliers
    ).drop("eoq")


NETWORK_REORDER_ALERTS_SQL = f"""
SELECT product_id, count(*) AS warehouses, sum(inventory_level)::DECIMAL(24, 1) AS network_stock,
       reorder_point, (reorder_point - network_stock)::DECIMAL(24, 1) AS shortfall
FROM {sql.LAST_READINGS} JOIN {_policy_sql("raw_orders")} USING (product_id)
GROUP BY product_id, reorder_point HAVING network_stock < reorder_point
"""


def purchase_order_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write purchase orders for products below their reorder point; return warehouse allocations."""
    inputs = Inputs(spark, data_dir)
    with publish_snapshot(spark, output_dir, "procurement") as folder:
        orders = inputs.staged("raw_orders")
        purchase_lines = procurement.purchase_lines(
            orders, inputs.products, inputs.suppliers
        )
        return reports.procurement_reports(purchase_lines, folder)["purchase_plan"]


PURCHASE_ORDER_PLAN_SQL = f"""
WITH bought AS (
    SELECT product_id, coalesce(nullif(eoq, 0), 1) AS lot,
           (ceil(shortfall / lot) * lot)::BIGINT AS product_units
    FROM ({NETWORK_REORDER_ALERTS_SQL}) JOIN {_policy_sql("raw_orders")} USING (product_id)
), shares AS (
    SELECT product_id, warehouse_id, sum(demand) AS own,
           sum(own) OVER (PARTITION BY product_id ORDER BY warehouse_id) AS running,
           sum(own) OVER (PARTITION BY product_id) AS overall
    FROM raw_orders GROUP BY 1, 2 HAVING own > 0
)
SELECT product_id, warehouse_id, supplier_id, coalesce(abc_class, 'C') AS abc_class,
       own::BIGINT AS warehouse_demand, product_units,
       (product_units * running // overall - product_units * (running - own) // overall)::BIGINT
           AS units,
       (units * base_procurement_cost)::DECIMAL(28, 2) AS purchase_cost,
       avg_lead_time_days AS lead_time_days,
       return_group IS NOT DISTINCT FROM 'worst' AS quality_review
FROM bought JOIN shares USING (product_id) JOIN dim_products USING (product_id)
JOIN ({SUPPLIER_SCORECARD_SQL}) USING (supplier_id)
LEFT JOIN {_abc_classes_sql("raw_orders")} USING (product_id)
"""


def delisting_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that were class C in every quarter, with profit and inventory value."""
    inputs = Inputs(spark, data_dir)
    return procurement.delisting_candidates(inputs.orders, inputs.products)


DELISTING_CANDIDATES_SQL = f"""
WITH sales AS (
    SELECT *, date_trunc('quarter', order_date) AS quarter FROM raw_orders WHERE {sql.VALID}
), leaders AS (
    SELECT product_id
    FROM (SELECT quarter, product_id, {sql.total("selling_price")} AS earned
          FROM sales GROUP BY 1, 2)
    QUALIFY sum(earned) OVER (PARTITION BY quarter) > 0
        AND sum(earned) OVER (PARTITION BY quarter ORDER BY earned DESC, product_id)
            <= 0.9 * sum(earned) OVER (PARTITION BY quarter)
), stock AS (SELECT product_id, sum(inventory_level) AS held FROM {sql.LAST_READINGS} GROUP BY 1)
SELECT product_id, p.category, count(DISTINCT quarter) AS quarters_sold,
       max(order_date) AS last_sale_date, {sql.decimal(sql.total("selling_price"), 2)} AS revenue,
       {sql.decimal(sql.total(sql.PROFIT), 2)} AS profit,
       {sql.decimal("coalesce(held, 0)", 1)} AS stock_units,
       {sql.decimal("stock_units * base_procurement_cost", 3)} AS stock_value,
       {sql.decimal("0.2 * stock_value", 4)} AS annual_holding_cost
FROM dim_products p LEFT JOIN stock USING (product_id) LEFT JOIN sales USING (product_id)
WHERE product_id NOT IN (FROM leaders) GROUP BY 1, 2, held, base_procurement_cost
"""


def safety_stock_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flat-policy safety stock with what observed demand requires per product-warehouse pair."""
    inputs = Inputs(spark, data_dir)
    return flat_policy.safety_stock_gap(
        inputs.orders, inputs.products, inputs.suppliers
    )


SAFETY_STOCK_GAP_SQL = f"""
SELECT product_id, warehouse_id, flat_std::DOUBLE AS flat_std,
       1.65 * flat_std * sqrt(lead_days) AS flat_safety_stock,
       rate * lead_days + flat_safety_stock AS flat_reorder_point, lot::DOUBLE AS lot_size,
       daily_std AS observed_std, {sql.ratio("daily_std", "daily_mean")} AS demand_cv,
       1.65 * daily_std * sqrt(lead_days) AS needed_safety_stock,
       {sql.ratio("flat_safety_stock", "needed_safety_stock")} AS coverage
FROM {_demand_statistics_sql("raw_orders", "product_id, warehouse_id")}
JOIN {sql.PLANNED_PRODUCTS} USING (product_id)
"""


def inventory_ledger_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate receipts, issues and stock levels for historical orders under the flat policy."""
    inputs = Inputs(spark, data_dir)
    return ledger.replay_ledger(inputs.orders, inputs.products, inputs.suppliers)


def safety_factor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum safety factor meeting the fill rate target per product-warehouse pair."""
    inputs = Inputs(spark, data_dir)
    return ledger.safety_factor_search(inputs.orders, inputs.products, inputs.suppliers)
