"""Query plans for delivery performance."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.jobs import reports
from fulfil.operators import delivery, risk_models
from fulfil.operators.repairs import impute_selected
from fulfil.plans import sql_terms as sql
from fulfil.sources.files import write_csv
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot


def logistics_warehouse_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the logistics job; return the overall on-time rate and worst regions and carriers."""
    inputs = Inputs(spark, data_dir)
    imputed_orders = impute_selected(inputs.orders, reports.LOGISTICS_NUMERIC_COLUMNS)
    with publish_snapshot(spark, output_dir, "logistics") as folder:
        return reports.logistics_reports(imputed_orders, inputs.warehouses, folder)[
            "most_delayed"
        ]


LOGISTICS_WAREHOUSE_REPORTS_SQL = f"""
WITH groups AS (
    SELECT ['Region', 'Carrier', 'Overall'][grouping(region, carrier)] AS dimension,
           coalesce(region, carrier, 'ALL') AS value,
           {sql.count(sql.DELIVERED)} AS delivered_orders,
           {sql.count(sql.LATE)} AS late_deliveries,
           {sql.percent(sql.count(sql.ON_TIME), sql.count(sql.DELIVERED))} AS on_time_pct,
           {sql.decimal(sql.total("shipping_cost", sql.VALID), 1)} AS shipping_cost
    FROM {sql.IMPUTED_ORDERS} GROUP BY GROUPING SETS (region, carrier, ())
)
SELECT dimension, value, row_number() OVER worst_first::INT AS delay_rank,
       * EXCLUDE (dimension, value)
FROM groups WHERE delivered_orders > 0 OR dimension = 'Overall'
WINDOW worst_first AS (PARTITION BY dimension
                       ORDER BY {sql.ratio("late_deliveries", "delivered_orders")} DESC, value)
QUALIFY delay_rank <= 3
"""


def delivery_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the on-time report by region, carrier, mode and warehouse."""
    report = delivery.delivery_performance(Inputs(spark, data_dir).orders)
    with publish_snapshot(spark, output_dir, "delivery_performance") as folder:
        return write_csv(report, folder)


DELIVERY_PERFORMANCE_SQL = f"""
SELECT dimension, {sql.coalesce_unknown("value")}, count(*) AS orders,
       {sql.count(sql.LATE)} AS late_deliveries,
       {sql.exact_mean(sql.DELIVERY_DAYS, 2)} AS avg_delivery_days,
       {sql.exact_mean(sql.DELAY, 2)} AS avg_delay_days,
       {sql.percent(sql.count(sql.ON_TIME), "count(*)")} AS on_time_pct
FROM (SELECT *, unnest(['Region', 'Carrier', 'Mode', 'Warehouse']) AS dimension,
             unnest([region, carrier, transportation_mode, warehouse_id]) AS value
      FROM raw_orders WHERE {sql.DELIVERED})
GROUP BY 1, 2
"""


def delivery_time_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, median, p90 and p99 delivery times by region and overall."""
    return delivery.delivery_time_by_region(Inputs(spark, data_dir).orders)


DELIVERY_TIME_BY_REGION_SQL = f"""
SELECT grouping(region) = 1 AS is_total, coalesce(region, 'ALL REGIONS') AS region,
       {sql.exact_mean("days", 2)} AS avg_delivery_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days, quantile_cont(days, 0.99) AS p99_days
FROM (SELECT {sql.coalesce_unknown("region")}, {sql.DELIVERY_DAYS} AS days FROM raw_orders WHERE {sql.DELIVERED})
GROUP BY ROLLUP (region)
"""


def late_rate_by_region_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten region-carrier pairs with the highest late delivery rate."""
    return delivery.late_rate_by_region_carrier(Inputs(spark, data_dir).orders)


LATE_RATE_BY_REGION_CARRIER_SQL = f"""
SELECT {sql.coalesce_unknown("region", "carrier")}, count(*) AS deliveries,
       {sql.count(sql.LATE)} AS late_deliveries,
       {sql.percent("late_deliveries", "deliveries")} AS late_pct
FROM raw_orders WHERE {sql.DELIVERED} GROUP BY 1, 2 ORDER BY late_pct DESC, 1, 2 LIMIT 10
"""


def region_delay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by late delivery rate, highest first."""
    return delivery.region_delay_rank(Inputs(spark, data_dir).orders)


REGION_DELAY_RANK_SQL = f"""
SELECT *, rank() OVER (ORDER BY late_pct DESC)::INT AS delay_rank
FROM (SELECT {sql.coalesce_unknown("region")}, {sql.percent(sql.count(sql.LATE), "count(*)")} AS late_pct
      FROM raw_orders WHERE {sql.DELIVERED} GROUP BY 1)
"""


def delivery_promise_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers' distance-based SLA compliance with their rated reliability."""
    inputs = Inputs(spark, data_dir)
    return delivery.promised_delivery_performance(inputs.orders, inputs.carriers)


DELIVERY_PROMISE_CHECK_SQL = f"""
WITH modes (transportation_mode, speed, reliability) AS (
    VALUES ('Road', 450, 0.90), ('Rail', 600, 0.85), ('Air', 3000, 0.96), ('Sea', 350, 0.80)
), judged AS (
    SELECT {sql.coalesce_unknown("carrier")}, transportation_mode, reliability,
           {sql.DELIVERY_DAYS} <= round_even(distance_km::DOUBLE / speed, 0) + (ship_date - order_date) + 1
               AS in_time
    FROM raw_orders JOIN modes USING (transportation_mode) WHERE {sql.DELIVERED}
)
SELECT carrier, transportation_mode, count(*) AS deliveries, {sql.count("in_time")} AS kept,
       avg(in_time::INT) AS kept_rate,
       any_value(least(greatest(reliability * reliability_modifier, 0.5), 0.99))
           FILTER (reliability_modifier IS NOT NULL)::DECIMAL(24, 4) AS expected_rate
FROM judged LEFT JOIN dim_carriers USING (carrier) WHERE in_time IS NOT NULL GROUP BY 1, 2
"""


def fulfilment_cycle_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each warehouse's cycle time into processing and transit time."""
    return delivery.cycle_time_breakdown(Inputs(spark, data_dir).orders)


FULFILMENT_CYCLE_SPLIT_SQL = f"""
WITH timed AS (
    SELECT warehouse_id, ship_date - order_date AS processing, delivery_date - ship_date AS transit
    FROM raw_orders WHERE {sql.DELIVERED} AND transit IS NOT NULL
)
SELECT warehouse_id, count(*) AS deliveries, avg(processing) AS avg_processing_days,
       avg(transit) AS avg_transit_days,
       avg(processing) - (SELECT avg(processing) FROM timed) AS processing_gap,
       avg(transit) - (SELECT avg(transit) FROM timed) AS transit_gap,
       avg(processing) / nullif(greatest(min(avg(processing)) OVER (), 0), 0)
           AS processing_vs_fastest
FROM timed GROUP BY warehouse_id
"""


def late_delivery_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city with a late delivery, and those with no orders since the latest."""
    inputs = Inputs(spark, data_dir)
    return delivery.late_delivery_customers(inputs.orders, inputs.customers)


LATE_DELIVERY_CUSTOMERS_SQL = f"""
WITH let_down AS (
    SELECT customer_id, max(delivery_date) AS since FROM raw_orders WHERE {sql.LATE} GROUP BY 1
), silent AS (
    SELECT customer_id FROM let_down l
    WHERE NOT EXISTS (FROM raw_orders o WHERE o.customer_id = l.customer_id AND order_date > since)
)
SELECT customer_region, customer_city, count(*) AS customers,
       {sql.count("customer_id IN (SELECT customer_id FROM raw_orders)")} AS ordering_customers,
       {sql.count("customer_id IN (SELECT customer_id FROM let_down)")} AS late_customers,
       {sql.count("customer_id IN (FROM silent)")} AS silent_customers
FROM dim_customers GROUP BY 1, 2
"""


def late_delivery_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict late delivery probability for recent deliveries and report model performance."""
    inputs = Inputs(spark, data_dir)
    with publish_snapshot(spark, output_dir, "late_delivery_model") as folder:
        scores = risk_models.late_delivery_scores(
            inputs.orders, inputs.warehouses, inputs.carriers
        )
        return reports.model_reports(scores, "is_late", "late_probability", folder)[
            "scores"
        ]
