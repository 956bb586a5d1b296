"""Per-order features and the order-level views built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.functions import orders as order
from fulfil.functions.dates import day_name, is_weekend
from fulfil.functions.numeric import rounded, rounded_ratio
from fulfil.functions.orders import label, labels


def time_features() -> dict[str, Column]:
    """Return expressions for calendar fields, lead times and delay against the SLA."""
    return {
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_month_name": F.monthname("order_date"),
        "order_quarter": F.quarter("order_date"),
        "order_day_of_week": day_name("order_date"),
        "is_weekend_order": is_weekend("order_date"),
        "order_to_ship_days": order.processing_days(),
        "ship_to_delivery_days": order.transit_days(),
        "order_to_delivery_days": order.delivery_days(),
        "is_delivered": order.is_delivered(),
        "sla_days": order.sla_days(),
        "delivery_delay_days": order.delay_days(),
        "late_delivery_flag": order.late_flag(),
    }


def value_features() -> dict[str, Column]:
    """Return expressions for cost, profit, unit economics, service level and forecast error."""
    cost = order.total_cost()
    error = order.forecast_error()
    return {
        **_financial_features(),
        "revenue_per_unit": rounded_ratio("selling_price", "order_quantity", 2),
        "cost_per_unit": rounded_ratio(cost, "order_quantity", 2),
        "fill_rate": order.fill_rate(),
        "stockout_flag": order.is_stockout(),
        "fully_fulfilled_flag": order.coalesce_false(
            F.col("stock_issued") >= F.col("order_quantity")
        ),
        "forecast_error": error,
        "absolute_forecast_error": F.abs(error),
        "forecast_error_pct": order.forecast_error_pct(),
    }


def _financial_features() -> dict[str, Column]:
    return {
        "total_cost": rounded(order.total_cost(), 2),
        "profit": rounded(order.profit(), 2),
        "profit_margin_pct": order.margin_pct(),
    }


def with_features(orders: DataFrame) -> DataFrame:
    """Add all feature columns, overwriting the carrier's late flag with the SLA-based one."""
    return orders.withColumns(time_features() | value_features())


def with_stored_features(imputed_orders: DataFrame) -> DataFrame:
    """Add the cleaned table's features, setting the margin to 0 unless the price is positive."""
    margin = F.when(F.col("selling_price") > 0, F.col("profit_margin_pct")).otherwise(
        rounded(0, 2)
    )
    return with_features(imputed_orders).withColumn("profit_margin_pct", margin)


def feature_table(orders: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Select ``order_id`` and the given features."""
    return orders.select(
        "order_id", *[expr.alias(name) for name, expr in features.items()]
    )


def valid_orders(orders: DataFrame) -> DataFrame:
    """Filter out cancelled orders."""
    return orders.filter(order.is_valid())


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Filter to delivered orders, including those later returned."""
    return orders.filter(order.is_delivered())


def margin_tiers(orders: DataFrame) -> DataFrame:
    """Return valid orders with their profit and margin tier. A null margin counts as a loss."""
    margin = F.col("profit_margin_pct")
    tier = (
        F.when(margin >= 25, "High Margin")
        .when(margin >= 10, "Medium Margin")
        .when(margin >= 0, "Low Margin")
        .otherwise("Loss Making")
    )
    financials = _financial_features()
    return (
        valid_orders(orders)
        .withColumns(financials)
        .select(
            "order_id",
            "product_id",
            label("category"),
            "warehouse_id",
            label("region"),
            "order_date",
            "selling_price",
            *financials,
            tier.alias("margin_tier"),
        )
    )


def delay_buckets(orders: DataFrame) -> DataFrame:
    """Bucket delivered orders by days of delay. A null delay counts as on time."""
    delay = F.col("delivery_delay_days")
    bucket = (
        F.when(delay > 5, "Severely Late (5+ days)")
        .when(delay > 2, "Late (3-5 days)")
        .when(delay > 0, "Slightly Late (1-2 days)")
        .otherwise("On Time")
    )
    return (
        delivered_orders(orders)
        .select(
            "order_id",
            "warehouse_id",
            *labels("region", "carrier", "transportation_mode"),
            "order_date",
            "delivery_date",
            order.delivery_days().alias("order_to_delivery_days"),
            order.delay_days().alias("delivery_delay_days"),
            order.late_flag().alias("late_delivery_flag"),
        )
        .withColumn("delay_bucket", bucket)
    )
