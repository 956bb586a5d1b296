"""Shipping cost queries."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.operators import freight, trial
from fulfil.plans import sql_terms as sql
from fulfil.sources.files import write_csv
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot

_SPEND = sql.total("shipping_cost")


def logistics_cost_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the shipping cost report by carrier, mode and region."""
    report = freight.logistics_cost_summary(Inputs(spark, data_dir).orders)
    with publish_snapshot(spark, output_dir, "logistics_cost_summary") as snapshot_dir:
        return write_csv(report, snapshot_dir)


LOGISTICS_COST_SUMMARY_SQL = f"""
SELECT dimension, {sql.coalesce_unknown("value")}, count(*) AS orders,
       {sql.decimal(_SPEND, 1)} AS total_shipping_cost,
       {sql.exact_mean("shipping_cost", 1)} AS avg_shipping_cost,
       {sql.decimal(sql.total("selling_price"), 1)} AS total_revenue,
       {sql.exact_mean("distance_km", 1)} AS avg_distance_km,
       {sql.decimal(sql.percent(_SPEND, "sum(selling_price)", 2), 1)} AS shipping_pct_of_revenue,
       round({sql.exact_ratio(f"{_SPEND} * count(distance_km)", "sum(distance_km) * count(*)", 2)},
             1)::DECIMAL(24, 1) AS cost_per_km
FROM (SELECT *, unnest(['Carrier', 'Mode', 'Region']) AS dimension,
             unnest([carrier, transportation_mode, region]) AS value
      FROM raw_orders WHERE {sql.VALID})
GROUP BY 1, 2
"""


def logistics_cost_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipping cost rollup by region, carrier and mode, including the grand total."""
    return freight.cost_tree(Inputs(spark, data_dir).orders)


LOGISTICS_COST_TREE_SQL = f"""
WITH nodes AS (
    SELECT list_filter([region, carrier, transportation_mode], lambda x: x IS NOT NULL) AS path,
           count(*) AS orders, {_SPEND} AS cost, avg(distance_km)::DOUBLE AS km
    FROM (SELECT {sql.coalesce_unknown(*freight.ROUTE_KEY)}, shipping_cost, distance_km FROM raw_orders)
    GROUP BY ROLLUP (region, carrier, transportation_mode) HAVING count(*) > 0
)
SELECT len(n.path)::INT AS depth, coalesce(n.path[1], 'ALL') AS region,
       coalesce(n.path[2], 'ALL') AS carrier, coalesce(n.path[3], 'ALL') AS transportation_mode,
       n.orders, n.cost::DECIMAL(24, 2) AS logistics_cost, n.km AS avg_distance_km,
       CASE WHEN depth > 0 THEN {sql.ratio_or_zero("n.cost", "p.cost")} END AS share_of_parent
FROM nodes n JOIN nodes p ON p.path = array_pop_back(n.path)
"""


def shipping_cost_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 carrier and mode pairs by total shipping cost, each with a cost tier."""
    return freight.cost_tiers(Inputs(spark, data_dir).orders)


SHIPPING_COST_TIERS_SQL = f"""
SELECT {sql.coalesce_unknown("carrier", "transportation_mode")}, count(*) AS shipments,
       {sql.decimal(_SPEND, 0)} AS total_shipping_cost,
       {sql.exact_mean("shipping_cost", 1)} AS avg_shipping_cost,
       CASE WHEN coalesce(avg(shipping_cost), 0) <= 500 THEN 'Low Cost'
            WHEN avg(shipping_cost) <= 5000 THEN 'Medium Cost' ELSE 'High Cost' END AS cost_tier
FROM raw_orders WHERE {sql.VALID} GROUP BY 1, 2 ORDER BY 4 DESC, 1, 2 LIMIT 10
"""


def costliest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 routes by average shipping cost, excluding low-volume routes."""
    return freight.costliest_routes(Inputs(spark, data_dir).orders)


COSTLIEST_ROUTES_SQL = f"""
SELECT {sql.coalesce_unknown(*freight.ROUTE_KEY)}, count(*) AS shipments,
       {sql.exact_mean("distance_km", 0)} AS avg_distance_km,
       {sql.exact_mean("shipping_cost", 0)} AS avg_shipping_cost
FROM raw_orders WHERE {sql.VALID} GROUP BY 1, 2, 3
HAVING 300 * shipments > (SELECT count(*) FROM raw_orders)
ORDER BY 6 DESC NULLS LAST, 1, 2, 3 LIMIT 10
"""


def carrier_cost_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's share of total shipping cost."""
    return freight.carrier_cost_share(Inputs(spark, data_dir).orders)


CARRIER_COST_SHARE_SQL = f"""
WITH billed AS (FROM raw_orders WHERE {sql.VALID})
SELECT {sql.coalesce_unknown("carrier")}, {sql.decimal(_SPEND, 0)} AS carrier_cost,
       {sql.percent(_SPEND, "SELECT sum(shipping_cost) FROM billed")} AS cost_share_pct
FROM billed GROUP BY 1
"""


def category_mode_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's transportation mode mix and Air cost premium over Sea and Rail."""
    return freight.category_mode_mix(Inputs(spark, data_dir).orders)


def _cost_share_sql(modes: str) -> str:
    mode_filter = f"mode IN ({modes})"
    return sql.ratio(
        sql.total("shipping_cost", mode_filter), sql.total("selling_price", mode_filter)
    )


CATEGORY_MODE_MIX_SQL = f"""
SELECT grouping(category) = 1 AS is_total, coalesce(category, 'ALL') AS category,
       {sql.count("mode = 'Air'")} AS air_orders, {sql.count("mode = 'Road'")} AS road_orders,
       {sql.count("mode = 'Rail'")} AS rail_orders, {sql.count("mode = 'Sea'")} AS sea_orders,
       {sql.count("mode IS NULL OR mode NOT IN ('Air', 'Road', 'Rail', 'Sea')")} AS other_orders,
       {_cost_share_sql("'Air'")} AS air_cost_share,
       {_cost_share_sql("'Sea', 'Rail'")} AS sea_rail_cost_share,
       {sql.ratio("air_cost_share", "sea_rail_cost_share")} AS air_premium
FROM (SELECT {sql.coalesce_unknown("category")}, transportation_mode AS mode, shipping_cost, selling_price
      FROM raw_orders WHERE {sql.VALID})
GROUP BY ROLLUP (category)
"""


def freight_cost_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shipment's billed cost with its tariff cost and assign a distance band."""
    inputs = Inputs(spark, data_dir)
    return freight.freight_cost_audit(inputs.orders, inputs.products)


FREIGHT_COST_AUDIT_SQL = f"""
WITH tariff (transportation_mode, rate) AS (
    VALUES ('Road', 0.028), ('Rail', 0.015), ('Air', 0.090), ('Sea', 0.010)
)
SELECT order_id,
       {sql.decimal("distance_km::DECIMAL(20, 1) * rate * unit_weight_kg * order_quantity + 35", 2)}
           AS tariff_cost,
       (shipping_cost - tariff_cost)::DECIMAL(24, 2) AS overcharge,
       CASE WHEN distance_km IS NULL THEN NULL
            WHEN distance_km BETWEEN 20 AND 300 THEN 'same_region'
            WHEN distance_km < 20 OR distance_km > 3500 THEN 'out_of_range'
            WHEN distance_km > 1200 AND o.category IN ('Grocery', 'Beauty & Personal Care')
                THEN 'out_of_range'
            ELSE 'cross_region' END AS haul_band
FROM raw_orders o LEFT JOIN dim_products USING (product_id)
LEFT JOIN tariff USING (transportation_mode) WHERE {sql.VALID}
"""


def air_to_road_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate savings by region and category from switching eligible Air shipments to Road."""
    inputs = Inputs(spark, data_dir)
    return freight.air_to_road_savings(inputs.orders, inputs.products)


AIR_TO_ROAD_SAVINGS_SQL = f"""
WITH flown AS (
    SELECT region, o.category, ship_date - order_date + distance_km::DOUBLE / 450 <= 3 AS can_wait,
           distance_km::DECIMAL(20, 1) * unit_weight_kg * order_quantity * 0.062 AS saving
    FROM raw_orders o JOIN dim_products USING (product_id)
    WHERE {sql.VALID} AND transportation_mode = 'Air'
)
SELECT {sql.coalesce_unknown("region", "category")}, count(*) AS air_orders,
       {sql.count("can_wait")} AS switchable_orders, {sql.decimal("sum(saving)", 2)} AS full_saving,
       {sql.decimal(sql.total("saving", "can_wait"), 2)} AS switchable_saving
FROM flown WHERE saving IS NOT NULL AND can_wait IS NOT NULL GROUP BY 1, 2
"""


def air_to_road_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Air-to-Road trial's effect on cost and on-time rate, with confidence intervals."""
    inputs = Inputs(spark, data_dir)
    return trial.air_to_road_trial(
        inputs.table("trial_routes"), inputs.table("trial_shipments")
    )
