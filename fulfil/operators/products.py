"""Product rankings and the drill-through page."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions import orders as order
from fulfil.functions.aggregates import rounded_mean, total
from fulfil.functions.numeric import (
    coalesce_zero,
    percent,
    ratio,
    rounded,
    rounded_ratio,
)
from fulfil.operators.features import valid_orders
from fulfil.operators.measures import evaluate
from fulfil.primitives.sequences import add_running_totals
from fulfil.sources.files import materialize

# Salt buckets that spread each region and category's products across tasks before the final ranking.
_SALT_BUCKETS = 256


def product_revenue(orders: DataFrame) -> DataFrame:
    """Sum revenue from valid orders per product."""
    return (
        valid_orders(orders)
        .groupBy("product_id")
        .agg(total("selling_price").alias("revenue"))
    )


def with_running_revenue(revenue: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``running_revenue``, accumulated in descending revenue order, and ``total_revenue``."""
    with_sort_key = revenue.withColumn("descending", -F.col("revenue"))
    return add_running_totals(
        with_sort_key, by, ["descending", "product_id"], revenue=F.col("revenue")
    )


def abc_classes(orders: DataFrame) -> DataFrame:
    """Assign ABC (Pareto) classes by cumulative revenue share.

    A product that crosses a threshold is assigned to the lower class.
    """
    ranked = with_running_revenue(
        materialize(product_revenue(orders), "product-revenue")
    )
    # Cross-multiply so the comparison stays exact even when a share equals a threshold.
    running_revenue = F.col("running_revenue")
    total_revenue = F.col("total_revenue")
    sign_adjusted = F.when(total_revenue > 0, running_revenue).when(
        total_revenue < 0, -running_revenue
    )
    within_a, within_b = (
        sign_adjusted <= F.abs(total_revenue) * F.lit(limit)
        for limit in policy.ABC_LIMITS
    )
    return ranked.select(
        "product_id",
        "revenue",
        ratio("revenue", total_revenue).alias("revenue_share"),
        ratio(running_revenue, total_revenue).alias("running_share"),
        F.when(within_a, "A").when(within_b, "B").otherwise("C").alias("abc_class"),
    )


def top_products_cumulative_share(
    orders: DataFrame, products: DataFrame, top: int = 20
) -> DataFrame:
    """Return the top products by revenue with their cumulative share, which includes tied products.

    Only revenues at or above the top-N cutoff are accumulated. Ranking uses whole currency units,
    so the window sees at most ``top`` distinct values plus the cent values within one unit.
    """
    sales = materialize(
        product_revenue(orders)
        .join(products.select("product_id", "product_name"), "product_id")
        .withColumnRenamed("revenue", "exact"),
        "product-revenue",
    )
    top_products = sales.orderBy(rounded("exact", 0).desc(), "product_id").limit(top)
    revenue_window = Window.orderBy(F.desc("exact"))
    cumulative = (
        sales.filter(F.col("exact") >= top_products.agg(F.min("exact")).scalar())
        .groupBy("exact")
        .agg(F.sum(F.sum("exact")).over(revenue_window).alias("cumulative"))
    )
    return top_products.join(cumulative, "exact").select(
        "product_id",
        "product_name",
        rounded("exact", 0).alias("revenue"),
        percent("cumulative", sales.agg(F.sum("exact")).scalar()).alias(
            "cumulative_revenue_pct"
        ),
    )


def top_products_per_group(orders: DataFrame, top: int = 5) -> DataFrame:
    """Return the top products per region and category, with their share of the group's revenue.

    Products are first ranked within salt buckets. Each bucket's top rows also carry its total
    revenue, so the final ranking processes a bounded number of rows regardless of group size.
    """
    group_cols = ["region", "category"]
    sort_order = [F.desc("revenue"), F.asc("product_id")]
    bucket_window = Window.partitionBy(*group_cols, "heat")
    group_window = Window.partitionBy(*group_cols)
    group_revenue = F.sum(F.when(F.col("place") == 1, F.col("heat_revenue"))).over(
        group_window
    )
    return (
        valid_orders(orders)
        .groupBy(*order.labels(*group_cols), "product_id")
        .agg(
            total("selling_price").alias("revenue"),
            total("order_quantity").alias("units"),
        )
        .withColumn("heat", F.pmod(F.xxhash64("product_id"), F.lit(_SALT_BUCKETS)))
        .withColumn("heat_revenue", F.sum("revenue").over(bucket_window))
        .withColumn("place", F.row_number().over(bucket_window.orderBy(*sort_order)))
        .filter(F.col("place") <= top)
        .select(
            *group_cols,
            "product_id",
            F.row_number()
            .over(group_window.orderBy(*sort_order))
            .alias("product_rank"),
            rounded("revenue", 2).alias("revenue"),
            "units",
            ratio("revenue", group_revenue).alias("revenue_share"),
        )
        .filter(F.col("product_rank") <= top)
    )


def inventory_turnover(
    orders: DataFrame, products: DataFrame, top: int = 15
) -> DataFrame:
    """Return the top products by inventory turnover (units sold / average inventory)."""
    catalogue = products.select("product_id", "product_name", "category")
    units_sold = total("order_quantity", where=order.is_valid())
    turnover = rounded_ratio(
        rounded(units_sold, 1) * F.count("inventory_level"), F.sum("inventory_level"), 2
    )
    return (
        orders.groupBy("product_id")
        .agg(
            F.bool_or(order.is_valid()).alias("sells"),
            units_sold.alias("units_sold"),
            rounded_mean("inventory_level", 1).alias("avg_inventory"),
            turnover.alias("turnover_ratio"),
        )
        .filter("sells")
        .join(catalogue, "product_id")
        .select(*catalogue.columns, "units_sold", "avg_inventory", "turnover_ratio")
        .orderBy(F.desc_nulls_last("turnover_ratio"), "product_id")
        .limit(top)
    )


def product_detail(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return order history, on-time rate and forecast accuracy for every catalogue product."""
    forecast_measures = ["mape", "forecast_accuracy_pct", "forecast_bias"]
    performance = evaluate(
        orders,
        ["total_orders", "total_revenue", "on_time_rate", *forecast_measures],
        by=["product_id"],
    )
    # Aggregate separately from the measures: the distinct count shuffles one row per product and
    # customer, which mitigates skew from hot products, but those rows should stay narrow.
    order_stats = orders.groupBy("product_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return products.join(
        performance.join(order_stats, "product_id"), "product_id", "left"
    ).select(
        "product_id",
        "product_name",
        coalesce_zero("total_orders").alias("total_orders"),
        "first_order_date",
        "last_order_date",
        coalesce_zero("customers").alias("customers"),
        rounded(coalesce_zero("total_revenue"), 2).alias("revenue"),
        coalesce_zero("on_time_rate").alias("on_time_rate"),
        *forecast_measures,
    )
