"""Revenue, profit and product sales queries."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.operators import products, revenue
from fulfil.plans import sql_terms as sql
from fulfil.sources.files import write_csv
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot

_REVENUE = sql.total("selling_price")
_PROFIT = sql.total(sql.PROFIT)


def monthly_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gap-filled monthly report of orders, revenue, demand and profit."""
    report = revenue.monthly_trends(Inputs(spark, data_dir).orders)
    with publish_snapshot(spark, output_dir, "monthly_trends") as snapshot_dir:
        return write_csv(report, snapshot_dir)


MONTHLY_TRENDS_SQL = f"""
SELECT month_start, count(order_id) AS total_orders, {sql.decimal(_REVENUE, 2)} AS total_revenue,
       {sql.total("demand")}::BIGINT AS total_demand, {sql.decimal(_PROFIT, 2)} AS total_profit,
       avg(selling_price)::DOUBLE AS avg_order_value
FROM (SELECT {sql.calendar("month")} AS month_start)
LEFT JOIN raw_orders ON month_start = {sql.MONTH} GROUP BY 1
"""


def regional_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seasonality report by region and quarter of the year."""
    report = revenue.regional_trends(Inputs(spark, data_dir).orders)
    with publish_snapshot(spark, output_dir, "regional_trends") as snapshot_dir:
        return write_csv(report, snapshot_dir)


REGIONAL_TRENDS_SQL = f"""
SELECT {sql.coalesce_unknown("region")}, quarter(order_date)::INT AS order_quarter, count(*) AS total_orders,
       {sql.decimal(_REVENUE, 2)} AS total_revenue, {sql.total("demand")}::BIGINT AS total_demand,
       {sql.percent(sql.count(sql.LATE), "count(*)")} AS late_delivery_pct
FROM raw_orders GROUP BY 1, 2
"""


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from valid orders and its growth over the previous month with sales."""
    return revenue.monthly_growth(Inputs(spark, data_dir).orders)


MONTHLY_REVENUE_GROWTH_SQL = f"""
WITH months AS (
    SELECT {sql.MONTH} AS month, {_REVENUE} AS amount FROM raw_orders WHERE {sql.VALID} GROUP BY 1
)
SELECT strftime(m.month, '%Y-%m') AS sales_month, {sql.decimal("m.amount", 0)} AS monthly_revenue,
       {sql.decimal("m.amount - p.amount", 0)} AS revenue_change,
       {sql.percent("m.amount - p.amount", "p.amount")} AS growth_pct
FROM months m ASOF LEFT JOIN months p ON m.month > p.month
"""


def revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, month-to-date and year-to-date revenue and year-over-year growth by category."""
    return revenue.revenue_to_date(Inputs(spark, data_dir).orders)


REVENUE_TO_DATE_SQL = f"""
WITH days AS {sql.gap_filled_series("day", "category", "selling_price")}
SELECT d.series AS category, d.period AS calendar_date, d.amount::DECIMAL(24, 2) AS revenue,
       sum(d.amount) OVER (PARTITION BY d.series, last_day(d.period) ORDER BY d.period)
           ::DECIMAL(24, 2) AS revenue_mtd,
       sum(d.amount) OVER (PARTITION BY d.series, year(d.period) ORDER BY d.period)
           ::DECIMAL(24, 2) AS revenue_ytd,
       p.amount::DECIMAL(24, 2) AS revenue_py,
       {sql.ratio_or_zero("d.amount - p.amount", "p.amount")} AS yoy_growth
FROM days d LEFT JOIN days p ON p.series = d.series AND p.period = d.period - INTERVAL 1 YEAR
"""


def category_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit, margin, order share and profit share by category."""
    return revenue.category_profit(Inputs(spark, data_dir).orders)


CATEGORY_PROFIT_SQL = f"""
WITH sold AS (SELECT *, {sql.MARGIN} AS margin FROM raw_orders WHERE {sql.VALID})
SELECT {sql.coalesce_unknown("category")}, count(*) AS orders, {sql.decimal(_REVENUE, 0)} AS total_revenue,
       {sql.decimal(_PROFIT, 0)} AS total_profit, {sql.exact_mean("margin", 1)} AS avg_margin_pct,
       {sql.percent(_PROFIT, sql.total("selling_price", "margin IS NOT NULL"))}
           AS weighted_margin_pct,
       {sql.percent("count(*)", "SELECT count(*) FROM sold")} AS order_share_pct,
       {sql.percent(_PROFIT, f"SELECT {_PROFIT} FROM sold")} AS profit_share_pct
FROM sold GROUP BY 1
"""


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue-to-profit waterfall by category and overall."""
    return revenue.profit_bridge(Inputs(spark, data_dir).orders)


PROFIT_BRIDGE_SQL = f"""
WITH sums AS (
    SELECT grouping(category) = 1 AS is_total, coalesce(category, 'ALL') AS category,
           [sum(selling_price), -sum(procurement_cost), -sum(shipping_cost), -sum(warehouse_cost),
            sum({sql.PROFIT})] AS amounts
    FROM (SELECT * REPLACE ({sql.coalesce_unknown("category")}) FROM raw_orders)
    WHERE {sql.PROFIT} IS NOT NULL GROUP BY ROLLUP (category) HAVING count(*) > 0
), steps AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS step_no FROM sums)
SELECT is_total, category, step_no,
       ['Revenue', 'Procurement Cost', 'Shipping Cost', 'Warehouse Cost', 'Profit'][step_no]
           AS step,
       amounts[step_no]::DECIMAL(24, 2) AS amount,
       list_sum(amounts[:least(step_no, 4)])::DECIMAL(24, 2) AS running_total
FROM steps
"""


def peak_season_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's November revenue lift over October, by category and overall."""
    return revenue.peak_season_lift(Inputs(spark, data_dir).orders)


PEAK_SEASON_LIFT_SQL = f"""
SELECT order_year, grouping(category) = 1 AS is_total, coalesce(category, 'ALL') AS category,
       {sql.decimal(sql.total("selling_price", "month = 10"), 2)} AS october_revenue,
       {sql.decimal(sql.total("selling_price", "month = 11"), 2)} AS november_revenue,
       100 * {sql.ratio("november_revenue - october_revenue", "october_revenue")} AS lift_pct
FROM (SELECT year(order_date)::INT AS order_year, month(order_date) AS month,
             {sql.coalesce_unknown("category")}, selling_price FROM raw_orders)
WHERE month IN (10, 11) GROUP BY order_year, ROLLUP (category)
"""


def weekend_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order volume and average order value between weekends and weekdays."""
    return revenue.weekend_profile(Inputs(spark, data_dir).orders)


WEEKEND_ORDER_PROFILE_SQL = f"""
WITH days AS (
    SELECT isodow(day) > 5 AS is_weekend, count(*) AS calendar_days
    FROM (SELECT {sql.calendar("day")} AS day) GROUP BY 1
)
SELECT is_weekend, count(*) AS orders, orders / (SELECT count(*) FROM raw_orders) AS order_share,
       avg(selling_price)::DOUBLE AS avg_order_value, calendar_days,
       orders / calendar_days AS orders_per_day
FROM raw_orders JOIN days ON is_weekend = (isodow(order_date) > 5)
GROUP BY is_weekend, calendar_days
"""


def order_value_vs_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's value as a ratio to its category mean, and its decile in the category."""
    return revenue.order_value_vs_category(Inputs(spark, data_dir).orders)


ORDER_VALUE_VS_CATEGORY_SQL = f"""
SELECT *, avg(selling_price) OVER (PARTITION BY category)::DOUBLE AS category_avg_price,
       {sql.ratio("selling_price", "category_avg_price")} AS price_ratio,
       ntile(10) OVER (PARTITION BY category ORDER BY selling_price, order_id)::INT AS price_decile
FROM (SELECT order_id, {sql.coalesce_unknown("category")}, selling_price FROM raw_orders)
WHERE selling_price IS NOT NULL
"""


def top_products_cumulative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue with their cumulative revenue share."""
    inputs = Inputs(spark, data_dir)
    return products.top_products_cumulative_share(inputs.orders, inputs.products)


TOP_PRODUCTS_CUMULATIVE_SHARE_SQL = f"""
WITH sales AS (
    SELECT product_id, p.product_name, {_REVENUE} AS amount
    FROM raw_orders JOIN dim_products p USING (product_id) WHERE {sql.VALID} GROUP BY ALL
), reach AS (
    SELECT *, (SELECT sum(amount) FROM sales WHERE amount >= s.amount) AS covered FROM sales s
)
SELECT product_id, product_name, {sql.decimal("amount", 0)} AS revenue,
       {sql.percent("covered", "SELECT sum(amount) FROM sales")} AS cumulative_revenue_pct
FROM reach ORDER BY 3 DESC, 1 LIMIT 20
"""


def top_products_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 products by revenue for each region and category."""
    return products.top_products_per_group(Inputs(spark, data_dir).orders)


TOP_PRODUCTS_PER_GROUP_SQL = f"""
SELECT region, category, product_id,
       row_number() OVER (own ORDER BY revenue DESC, product_id)::INT AS product_rank,
       revenue, units, {sql.ratio("revenue", "sum(revenue) OVER own")} AS revenue_share
FROM (SELECT {sql.coalesce_unknown("region", "category")}, product_id, {sql.decimal(_REVENUE, 2)} AS revenue,
             {sql.total("order_quantity")}::BIGINT AS units
      FROM raw_orders WHERE {sql.VALID} GROUP BY 1, 2, 3)
WINDOW own AS (PARTITION BY region, category) QUALIFY product_rank <= 5
"""
