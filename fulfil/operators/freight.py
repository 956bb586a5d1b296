"""Shipping cost analysis: carrier and route breakdowns, tariff audit and potential savings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions import orders as order
from fulfil.functions.aggregates import rounded_mean, row_count, total, global_window
from fulfil.functions.numeric import (
    percent,
    ratio,
    ratio_or_zero,
    rounded,
    rounded_ratio,
    to_stable_decimal,
)
from fulfil.functions.orders import label, labels
from fulfil.operators.features import valid_orders
from fulfil.operators.measures import evaluate_subtotals
from fulfil.primitives.grouping import (
    build_rollup_aggregates,
    aggregate_by_dimension,
    is_total,
    pooled_label,
    rollup,
    aggregate_grouping_sets,
)
from fulfil.primitives.joins import join_lookup_tables

ROUTE_KEY = ("region", "carrier", "transportation_mode")

# Mean shipping cost above which a carrier and mode count as high or medium cost.
HIGH_COST_THRESHOLD = 5000
MEDIUM_COST_THRESHOLD = 500

# A route is only ranked if its share of all orders exceeds 1 / RARE_ROUTE_DIVISOR.
RARE_ROUTE_DIVISOR = 300


def cost_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions used by ``logistics_cost_summary``."""
    return {
        "orders": row_count(),
        "cost": total("shipping_cost"),
        "with_cost": F.count("shipping_cost"),
        "revenue": total("selling_price"),
        "km": F.sum("distance_km"),
        "with_km": F.count("distance_km"),
    }


def logistics_cost_summary(orders: DataFrame, summed: bool = False) -> DataFrame:
    """Summarize shipping cost by carrier, mode and region, highest total first.

    If ``summed`` is true, ``orders`` holds ``cost_aggregates`` pre-aggregated by those
    dimensions and order status.
    """
    dimensions = {
        "Carrier": "carrier",
        "Mode": "transportation_mode",
        "Region": "region",
    }
    aggs = (
        build_rollup_aggregates(orders, cost_aggregates())
        if summed
        else cost_aggregates()
    )
    # Impute missing distances with the group mean.
    cost_per_km = to_stable_decimal(
        ratio("cost", ratio("km", "with_km") * F.col("orders"))
    )
    return (
        aggregate_by_dimension(valid_orders(orders), dimensions, aggs)
        .select(
            "dimension",
            "value",
            "orders",
            rounded("cost", 1).alias("total_shipping_cost"),
            rounded_ratio("cost", "with_cost", 1).alias("avg_shipping_cost"),
            rounded("revenue", 1).alias("total_revenue"),
            rounded_ratio("km", "with_km", 1).alias("avg_distance_km"),
            # Both rates are rounded to two decimal places, then to one for display in the report.
            rounded(percent("cost", "revenue", 2), 1).alias("shipping_pct_of_revenue"),
            rounded(rounded(cost_per_km, 2), 1).alias("cost_per_km"),
        )
        .orderBy("dimension", F.desc("total_shipping_cost"), "value")
    )


def cost_tree(orders: DataFrame) -> DataFrame:
    """Roll up shipping cost by region, carrier and mode, with each node's share of its parent."""
    nodes = evaluate_subtotals(
        orders.withColumns({column: label(column) for column in ROUTE_KEY}),
        ["total_orders", "logistics_cost", "avg_distance_km"],
        rollup(*ROUTE_KEY),
    ).withColumn("depth", len(ROUTE_KEY) - F.bit_count("pooled"))
    depth = F.col("depth")
    parent_key = [
        F.when(depth > level, F.col(column))
        for level, column in enumerate(ROUTE_KEY[:-1], 1)
    ]
    parent_cost = F.sum("logistics_cost").over(Window.partitionBy(depth, *parent_key))
    return nodes.select(
        depth,
        *map(pooled_label, ROUTE_KEY),
        F.col("total_orders").alias("orders"),
        rounded("logistics_cost", 2).alias("logistics_cost"),
        "avg_distance_km",
        F.when(depth > 0, ratio_or_zero("logistics_cost", parent_cost)).alias(
            "share_of_parent"
        ),
    )


def cost_tiers(orders: DataFrame, top: int = 10) -> DataFrame:
    """Return the carrier and mode pairs with the highest total cost, tiered by mean cost."""
    total_cost = total("shipping_cost")
    billed_count = F.count("shipping_cost")
    tier = (
        F.when(total_cost > billed_count * HIGH_COST_THRESHOLD, "High Cost")
        .when(total_cost > billed_count * MEDIUM_COST_THRESHOLD, "Medium Cost")
        .otherwise("Low Cost")
    )
    return (
        valid_orders(orders)
        .groupBy(*labels("carrier", "transportation_mode"))
        .agg(
            row_count().alias("shipments"),
            rounded(total_cost, 0).alias("total_shipping_cost"),
            rounded_mean("shipping_cost", 1).alias("avg_shipping_cost"),
            tier.alias("cost_tier"),
        )
        .orderBy(F.desc("total_shipping_cost"), "carrier", "transportation_mode")
        .limit(top)
    )


def costliest_routes(orders: DataFrame, top: int = 10) -> DataFrame:
    """Return the routes with the highest mean shipping cost, excluding low-volume routes."""
    is_valid = order.is_valid()
    total_orders = F.sum(row_count()).over(global_window())
    return (
        orders.groupBy(*labels(*ROUTE_KEY))
        .agg(
            F.count_if(is_valid).alias("shipments"),
            rounded_mean(F.when(is_valid, F.col("distance_km")), 0).alias(
                "avg_distance_km"
            ),
            rounded_mean(F.when(is_valid, F.col("shipping_cost")), 0).alias(
                "avg_shipping_cost"
            ),
            (F.count_if(is_valid) * RARE_ROUTE_DIVISOR > total_orders).alias("regular"),
        )
        .filter("regular")
        .drop("regular")
        .orderBy(F.desc_nulls_last("avg_shipping_cost"), *ROUTE_KEY)
        .limit(top)
    )


def carrier_cost_share(orders: DataFrame) -> DataFrame:
    """Compute each carrier's shipping cost and its percentage of the total."""
    return (
        valid_orders(orders)
        .groupBy(label("carrier"))
        .agg(total("shipping_cost").alias("cost"))
        .select(
            "carrier",
            rounded("cost", 0).alias("carrier_cost"),
            percent("cost", F.sum("cost").over(global_window())).alias(
                "cost_share_pct"
            ),
        )
    )


def category_mode_mix(orders: DataFrame) -> DataFrame:
    """Count valid orders by mode and compute Air's cost premium over Sea and Rail.

    The result has one row per category plus a grand total.
    """
    mode = F.col("transportation_mode")
    mode_filters = {
        f"{name.lower()}_orders": mode == name
        for name in ("Air", "Road", "Rail", "Sea")
    }
    is_air = mode == "Air"
    is_sea_or_rail = mode.isin("Sea", "Rail")
    aggs = {
        "orders": row_count(),
        **{name: F.count_if(condition) for name, condition in mode_filters.items()},
        "air_cost": total("shipping_cost", is_air),
        "air_revenue": total("selling_price", is_air),
        "sea_rail_cost": total("shipping_cost", is_sea_or_rail),
        "sea_rail_revenue": total("selling_price", is_sea_or_rail),
    }
    air_cost_share = ratio("air_cost", "air_revenue")
    sea_rail_cost_share = ratio("sea_rail_cost", "sea_rail_revenue")
    shipments = valid_orders(orders).withColumn("category", label("category"))
    return aggregate_grouping_sets(
        shipments, rollup("category"), aggs, always_total=True
    ).select(
        is_total(),
        pooled_label("category"),
        *mode_filters,
        (F.col("orders") - sum(map(F.col, mode_filters))).alias("other_orders"),
        air_cost_share.alias("air_cost_share"),
        sea_rail_cost_share.alias("sea_rail_cost_share"),
        ratio(air_cost_share, sea_rail_cost_share).alias("air_premium"),
    )


def _distance_band() -> Column:
    distance = F.col("distance_km")
    max_km = F.when(
        F.col("category").isin(*policy.REGIONAL_CATEGORIES),
        policy.MAX_REGIONAL_DISTANCE_KM,
    ).otherwise(policy.MAX_DISTANCE_KM)
    min_km, max_same_region_km = policy.SAME_REGION_KM
    return (
        F.when(~distance.between(min_km, max_km), "out_of_range")
        .when(distance <= max_same_region_km, "same_region")
        .when(distance > max_same_region_km, "cross_region")
    )


def freight_cost_audit(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the tariff cost and overcharge of each valid shipment."""
    weights = products.select("product_id", "unit_weight_kg")
    kg_km = F.col("distance_km") * F.col("unit_weight_kg") * F.col("order_quantity")
    tariff = kg_km * order.lookup_by_mode(policy.FREIGHT_RATES) + policy.HANDLING_FEE
    return (
        join_lookup_tables(valid_orders(orders), {"product_id": weights})
        .withColumn("tariff_cost", rounded(tariff, 2))
        .select(
            "order_id",
            "tariff_cost",
            rounded(F.col("shipping_cost") - F.col("tariff_cost"), 2).alias(
                "overcharge"
            ),
            _distance_band().alias("haul_band"),
        )
    )


def air_to_road_savings(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the tariff savings from switching Air shipments to Road.

    Savings are reported for all Air shipments and for those that would still meet the Air SLA.
    """
    remaining_sla_days = policy.SLA_DAYS["Air"] - order.processing_days().cast("bigint")
    is_switchable = (
        F.col("distance_km") <= remaining_sla_days * policy.KM_PER_DAY["Road"]
    )
    unit_km = F.col("distance_km") * F.col("order_quantity")
    rate_diff = F.lit(policy.FREIGHT_RATES["Air"] - policy.FREIGHT_RATES["Road"])

    def compute_savings(unit_km_col: str) -> Column:
        return rounded(
            total(F.col(unit_km_col) * F.col("unit_weight_kg")) * rate_diff, 2
        )

    return (
        valid_orders(orders)
        .filter(F.col("transportation_mode") == "Air")
        .dropna(subset=["distance_km", "order_quantity", "ship_date"])
        .groupBy(*labels("region", "category"), "product_id")
        .agg(
            row_count().alias("air_orders"),
            F.count_if(is_switchable).alias("switchable_orders"),
            total(unit_km).alias("unit_km"),
            total(unit_km, is_switchable).alias("switchable_unit_km"),
        )
        .join(products.select("product_id", "unit_weight_kg"), "product_id")
        .groupBy("region", "category")
        .agg(
            F.sum("air_orders").alias("air_orders"),
            F.sum("switchable_orders").alias("switchable_orders"),
            compute_savings("unit_km").alias("full_saving"),
            compute_savings("switchable_unit_km").alias("switchable_saving"),
        )
    )
