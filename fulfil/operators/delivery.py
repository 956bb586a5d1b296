"""Delivery performance metrics: late rates, lead times and affected customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions import orders as order
from fulfil.functions.aggregates import row_count, total, global_window
from fulfil.functions.numeric import clip, percent, ratio, rounded, rounded_ratio
from fulfil.functions.orders import label, labels
from fulfil.operators.features import delivered_orders
from fulfil.primitives.grouping import (
    build_rollup_aggregates,
    aggregate_by_dimension,
    aggregate_grouping_sets,
)


def on_time_pct(deliveries_col: str) -> Column:
    return percent(F.col(deliveries_col) - F.col("late_deliveries"), deliveries_col)


def expected_reliability() -> Column:
    """Return the expected on-time rate from the mode and the carrier's ``reliability_modifier``."""
    reliability = order.lookup_by_mode(policy.MODE_RELIABILITY) * F.col(
        "reliability_modifier"
    )
    return clip(reliability, *policy.RELIABILITY_RANGE)


def performance_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions used by ``delivery_performance``."""
    days = order.delivery_days()
    delay = order.delay_days()
    return {
        "orders": row_count(),
        "late_deliveries": F.count_if(order.is_late()),
        "days": F.sum(days),
        "with_days": F.count(days),
        "delay": F.sum(delay),
        "with_delay": F.count(delay),
    }


def delivery_performance(orders: DataFrame, summed: bool = False) -> DataFrame:
    """Summarize on-time performance by region, carrier, mode and warehouse, worst first.

    If ``summed`` is true, ``orders`` holds ``performance_aggregates`` pre-aggregated by those
    dimensions and order status.
    """
    dimensions = {
        "Region": "region",
        "Carrier": "carrier",
        "Mode": "transportation_mode",
        "Warehouse": "warehouse_id",
    }
    aggs = (
        build_rollup_aggregates(orders, performance_aggregates())
        if summed
        else performance_aggregates()
    )
    return (
        aggregate_by_dimension(delivered_orders(orders), dimensions, aggs)
        .select(
            "dimension",
            "value",
            "orders",
            "late_deliveries",
            rounded_ratio("days", "with_days", 2).alias("avg_delivery_days"),
            rounded_ratio("delay", "with_delay", 2).alias("avg_delay_days"),
            on_time_pct("orders").alias("on_time_pct"),
        )
        .orderBy("dimension", "on_time_pct", "value")
    )


def delay_rank_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions used by ``most_delayed``."""
    return {
        "delivered_orders": F.count_if(order.is_delivered()),
        "late_deliveries": F.count_if(order.is_late()),
        "shipping_cost": total("shipping_cost", where=order.is_valid()),
    }


def most_delayed(orders: DataFrame, top: int = 3, summed: bool = False) -> DataFrame:
    """Return the overall on-time rate and the regions and carriers with the lowest rates.

    If ``summed`` is true, ``orders`` holds ``delay_rank_aggregates`` pre-aggregated by region
    and carrier.
    """
    aggs = (
        build_rollup_aggregates(orders, delay_rank_aggregates())
        if summed
        else delay_rank_aggregates()
    )
    rank_window = Window.partitionBy("dimension").orderBy(
        ratio("late_deliveries", "delivered_orders").desc(), "value"
    )
    return (
        aggregate_by_dimension(
            orders, {"Region": "region", "Carrier": "carrier"}, aggs, overall="Overall"
        )
        .filter((F.col("delivered_orders") > 0) | (F.col("dimension") == "Overall"))
        .select(
            "dimension",
            "value",
            F.row_number().over(rank_window).alias("delay_rank"),
            "delivered_orders",
            "late_deliveries",
            on_time_pct("delivered_orders").alias("on_time_pct"),
            rounded("shipping_cost", 1).alias("shipping_cost"),
        )
        .filter(F.col("delay_rank") <= top)
    )


def _late_rates(orders: DataFrame, *group_cols: str) -> DataFrame:
    return (
        delivered_orders(orders)
        .groupBy(*labels(*group_cols))
        .agg(
            row_count().alias("deliveries"),
            F.count_if(order.is_late()).alias("late_deliveries"),
        )
        .withColumn("late_pct", percent("late_deliveries", "deliveries"))
    )


def late_rate_by_region_carrier(orders: DataFrame, top: int = 10) -> DataFrame:
    """Return the region and carrier pairs with the highest late delivery rate."""
    late_rates = _late_rates(orders, "region", "carrier")
    return late_rates.orderBy(F.desc("late_pct"), "region", "carrier").limit(top)


def region_delay_rank(orders: DataFrame) -> DataFrame:
    """Rank regions by rounded late percentage, so equal displayed values share a rank."""
    rank = F.rank().over(global_window().orderBy(F.desc("late_pct")))
    return _late_rates(orders, "region").select(
        "region", "late_pct", rank.alias("delay_rank")
    )


def delivery_time_by_region(orders: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of delivery days, per region and overall.

    Delivery times are whole days, so a single pass reduces the orders to a small histogram.
    """
    percentiles = {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    deliveries = F.col("deliveries")
    durations = delivered_orders(orders).select(
        label("region"), order.delivery_days().alias("days")
    )
    grouping_sets = [("days", "region"), ("days",), ()]
    avg_days = rounded_ratio(F.sum(F.col("days") * deliveries), F.sum(deliveries), 2)
    return (
        aggregate_grouping_sets(
            durations, grouping_sets, {"deliveries": row_count()}, always_total=True
        )
        .withColumn("deliveries", F.when(F.isnull("days"), 0).otherwise(deliveries))
        .groupBy(
            F.isnull("region").alias("is_total"),
            F.coalesce("region", F.lit("ALL REGIONS")).alias("region"),
        )
        .agg(
            avg_days.alias("avg_delivery_days"),
            *[
                F.percentile("days", p, deliveries).alias(name)
                for name, p in percentiles.items()
            ],
        )
    )


def promised_delivery_performance(orders: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compare actual and expected rates of delivery by the promised date, per carrier and mode.

    The promised lead time is the actual processing time, plus distance over the mode's speed in
    whole days, plus a one-day buffer. Processing time cancels out, so only transit is checked.
    """
    max_transit_days = (
        F.rint(ratio("distance_km", order.lookup_by_mode(policy.KM_PER_DAY))) + 1
    )
    return (
        delivered_orders(orders)
        .withColumn("kept", order.transit_days() <= max_transit_days)
        .filter(F.col("kept").isNotNull())
        .groupBy(label("carrier"), "transportation_mode")
        .agg(row_count().alias("deliveries"), F.count_if("kept").alias("kept"))
        .join(carriers, "carrier", "left")
        .select(
            "carrier",
            "transportation_mode",
            "deliveries",
            "kept",
            ratio("kept", "deliveries").alias("kept_rate"),
            rounded(expected_reliability(), 4).alias("expected_rate"),
        )
    )


def cycle_time_breakdown(orders: DataFrame) -> DataFrame:
    """Compare each warehouse's mean processing and transit times with the network averages."""
    network_window = global_window()

    def warehouse_avg(days_col: str) -> Column:
        return ratio(days_col, "deliveries")

    def gap_to_network(days_col: str) -> Column:
        return warehouse_avg(days_col) - ratio(
            F.sum(days_col).over(network_window),
            F.sum("deliveries").over(network_window),
        )

    min_processing = F.min(warehouse_avg("processing")).over(network_window)
    return (
        delivered_orders(orders)
        .filter(F.col("ship_date").isNotNull() & F.col("delivery_date").isNotNull())
        .groupBy("warehouse_id")
        .agg(
            row_count().alias("deliveries"),
            F.sum(order.processing_days()).alias("processing"),
            F.sum(order.transit_days()).alias("transit"),
        )
        .select(
            "warehouse_id",
            "deliveries",
            warehouse_avg("processing").alias("avg_processing_days"),
            warehouse_avg("transit").alias("avg_transit_days"),
            gap_to_network("processing").alias("processing_gap"),
            gap_to_network("transit").alias("transit_gap"),
            F.when(
                min_processing > 0, ratio(warehouse_avg("processing"), min_processing)
            ).alias("processing_vs_fastest"),
        )
    )


def late_delivery_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customers per city who had a late delivery, and those who have not ordered since."""
    customer_activity = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"),
        F.max(F.when(order.is_late(), F.col("delivery_date"))).alias(
            "last_late_delivery"
        ),
    )
    inactive_since_late = F.col("last_order") <= F.col("last_late_delivery")
    return (
        customers.join(customer_activity, "customer_id", "left")
        .groupBy("customer_region", "customer_city")
        .agg(
            row_count().alias("customers"),
            F.count("last_order").alias("ordering_customers"),
            F.count("last_late_delivery").alias("late_customers"),
            F.count_if(inactive_since_late).alias("silent_customers"),
        )
    )
