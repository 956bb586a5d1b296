"""Warehouse scorecards: volume, fulfilment performance and capacity utilization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil.functions.aggregates import row_count, total
from fulfil.functions.dates import MONTH_NAMES
from fulfil.functions.numeric import growth_rate, coalesce_zero, percent, rounded
from fulfil.functions.orders import has_status
from fulfil.operators.features import valid_orders
from fulfil.operators.measures import evaluate, expand_measures
from fulfil.operators.stock import last_known_levels, latest_readings
from fulfil.primitives.periods import MONTH, build_order_series

_WAREHOUSE_COLUMNS = ("warehouse_id", "region", "hub_city")
_COUNT_MEASURES = ("delivered_orders", "late_deliveries", "returns", "perfect_orders")
_VOLUME_MEASURES = (
    "total_orders",
    "total_revenue",
    "warehouse_cost",
    "avg_processing_days",
)
_SCORECARD_MEASURES = (*_VOLUME_MEASURES, *_COUNT_MEASURES, "on_time_deliveries")


def _with_utilization(
    report: DataFrame, stock_levels: DataFrame, how: str
) -> DataFrame:
    warehouse_stock = stock_levels.groupBy("warehouse_id").agg(
        F.sum("inventory_level").alias("current_units")
    )
    return (
        report.join(warehouse_stock, "warehouse_id", how)
        .withColumn("current_units", coalesce_zero("current_units"))
        .withColumn("utilization_pct", percent("current_units", "capacity_units"))
    )


def scorecard_aggregates() -> dict[str, Column]:
    """Return the sum and count expressions used by ``warehouse_performance``."""
    agg_exprs, _ = expand_measures(_SCORECARD_MEASURES)
    return agg_exprs


def warehouse_performance(
    orders: DataFrame, warehouses: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """Build the scorecard for each warehouse with valid orders, sorted by descending revenue.

    If a ``summary`` of ``scorecard_aggregates`` by warehouse and status is provided, ``orders``
    is used only for stock levels.
    """
    is_aggregated = summary is not None
    metrics = evaluate(
        valid_orders(summary if is_aggregated else orders),
        _SCORECARD_MEASURES,
        by=["warehouse_id"],
        summed=is_aggregated,
    ).join(warehouses.select(*_WAREHOUSE_COLUMNS, "capacity_units"), "warehouse_id")
    return (
        _with_utilization(metrics, last_known_levels(orders), "left")
        .select(
            *_WAREHOUSE_COLUMNS,
            "capacity_units",
            "total_orders",
            rounded("total_revenue", 2).alias("total_revenue"),
            rounded("warehouse_cost", 2).alias("total_warehouse_cost"),
            "avg_processing_days",
            *_COUNT_MEASURES,
            percent("on_time_deliveries", "delivered_orders").alias("on_time_pct"),
            percent("returns", "total_orders").alias("return_rate_pct"),
            percent("perfect_orders", "total_orders").alias("perfect_order_pct"),
            rounded("current_units", 1).alias("current_units"),
            "utilization_pct",
        )
        .orderBy(F.desc("total_revenue"), "warehouse_id")
    )


def utilization(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute capacity utilization from stock at each product's latest order; nulls count as 0."""
    return _with_utilization(warehouses, latest_readings(orders), "inner").select(
        *_WAREHOUSE_COLUMNS,
        "capacity_units",
        rounded("current_units", 0).alias("current_units"),
        "utilization_pct",
    )


def revenue_and_profit(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Aggregate the count, revenue and profit of valid orders per warehouse in ``warehouses``."""
    measures = ["total_orders", "total_revenue", "total_profit"]
    return (
        evaluate(valid_orders(orders), measures, by=["warehouse_id"])
        .join(warehouses, "warehouse_id")
        .select(
            *_WAREHOUSE_COLUMNS,
            "total_orders",
            rounded("total_revenue", 0).alias("total_revenue"),
            rounded("total_profit", 0).alias("total_profit"),
        )
    )


def status_mix(orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Count orders by status for each warehouse in ``warehouses``, with its hub city's total."""
    statuses = {
        "delivered": "Delivered",
        "returned": "Returned",
        "cancelled": "Cancelled",
        "backordered": "Backordered",
        "in_transit": "In Transit",
    }
    status_counts = orders.groupBy("warehouse_id").agg(
        row_count().alias("total_orders"),
        *[
            F.count_if(has_status(status)).alias(name)
            for name, status in statuses.items()
        ],
    )
    return (
        warehouses.join(status_counts, "warehouse_id", "left")
        .fillna(0, ["total_orders", *statuses])
        .select(
            "warehouse_id",
            "hub_city",
            *statuses,
            (F.col("total_orders") - sum(map(F.col, statuses))).alias("other_status"),
            "total_orders",
            F.sum("total_orders")
            .over(Window.partitionBy("hub_city"))
            .alias("hub_orders"),
        )
    )


def on_time_heatmap(orders: DataFrame) -> DataFrame:
    """Pivot each warehouse's on-time rate by month of year; months without deliveries are 0."""

    def build_month_column(month_number: int, month_name: str) -> Column:
        rate = F.max(F.when(F.col("month") == month_number, F.col("on_time_rate")))
        return coalesce_zero(rate).alias(f"on_time_{month_name.lower()}")

    group_cols = ["warehouse_id", F.month("order_date").alias("month")]
    return (
        evaluate(orders, ["on_time_rate"], group_cols)
        .groupBy("warehouse_id")
        .agg(
            *[
                build_month_column(number, name)
                for number, name in enumerate(MONTH_NAMES, 1)
            ]
        )
    )


def rank_by_quarter(orders: DataFrame) -> DataFrame:
    """Rank warehouses by quarterly revenue, with the rank gain over the previous quarter."""
    rank_window = Window.partitionBy("quarter").orderBy(F.desc("revenue"))
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("quarter")
    is_consecutive = F.lag("quarter").over(warehouse_window) == F.add_months(
        "quarter", -3
    )
    rank_gain = F.lag("revenue_rank").over(warehouse_window) - F.col("revenue_rank")
    return (
        orders.groupBy(
            F.trunc("order_date", "quarter").alias("quarter"), "warehouse_id"
        )
        .agg(rounded(total("selling_price"), 2).alias("revenue"))
        .withColumn("revenue_rank", F.rank().over(rank_window))
        .withColumn("dense_revenue_rank", F.dense_rank().over(rank_window))
        .select(
            F.year("quarter").alias("order_year"),
            F.quarter("quarter").alias("order_quarter"),
            "warehouse_id",
            "revenue",
            "revenue_rank",
            "dense_revenue_rank",
            F.when(is_consecutive, rank_gain).alias("rank_gain"),
        )
    )


def revenue_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year growth in each warehouse's monthly revenue."""
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("month_start")
    return (
        build_order_series(
            orders, ["warehouse_id"], MONTH, revenue=rounded(F.sum("selling_price"), 2)
        )
        .select("warehouse_id", F.col("period").alias("month_start"), "revenue")
        .withColumn("prior_month_revenue", F.lag("revenue", 1).over(warehouse_window))
        .withColumn("prior_year_revenue", F.lag("revenue", 12).over(warehouse_window))
        .withColumn("mom_growth", growth_rate("revenue", "prior_month_revenue"))
        .withColumn("yoy_growth", growth_rate("revenue", "prior_year_revenue"))
    )
