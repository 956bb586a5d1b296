"""Replenishment policies based on observed demand: order quantities and reorder points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil.functions.aggregates import (
    mean,
    latest_order_value,
    row_count,
    total,
    global_window,
)
from fulfil.functions.numeric import (
    decimal_divide,
    ratio,
    root,
    rounded,
    rounded_ratio,
    to_stable_decimal,
    round_to_integer,
)
from fulfil.functions.orders import coalesce_false, labels
from fulfil.operators.products import abc_classes
from fulfil.operators.stock import last_known_levels
from fulfil.policy import DEFAULT_ORDERING_ASSUMPTIONS, OrderingAssumptions
from fulfil.primitives.periods import DAY, count_days_spanned, build_order_series
from fulfil.primitives.quantiles import (
    MEDIAN,
    QUARTILES,
    unpivot_columns,
    exact_quantiles,
)

DEMAND_STATISTICS = ("total_demand", "avg_daily_demand", "demand_std")


def daily_demand(orders: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Return daily demand per key over the order history, zero-filling days without orders."""
    daily_series = build_order_series(orders, keys, DAY, demand=F.sum("demand"))
    return daily_series.select(*keys, F.col("period").alias("calendar_date"), "demand")


def demand_statistics(
    orders: DataFrame, keys: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Summarize ``daily_demand``: total, days, sample standard deviation, coefficient of variation.

    Days without orders add nothing to the sum or the sum of squares, so no gap filling is needed.
    Both sums are exact, which avoids catastrophic cancellation in the variance.
    """
    demand = F.col("demand").cast("decimal(17,1)")
    num_days = F.col("days").cast("bigint")
    total_demand = rounded("total_demand", 1)
    variance = ratio(
        num_days * F.col("squares") - total_demand * total_demand,
        num_days * (num_days - 1),
    )
    return (
        orders.groupBy(*keys, "order_date")
        .agg(F.sum("demand").alias("demand"))
        .groupBy(*keys)
        .agg(
            total("demand").alias("total_demand"),
            total(demand * demand).alias("squares"),
        )
        .withColumn("days", count_days_spanned(orders))
        .withColumn("deviation", root(variance))
        .withColumn("demand_cv", ratio(F.col("deviation") * num_days, "total_demand"))
        .drop("squares")
    )


def lead_times(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add the supplier's ``lead_days`` to each product, or null if no supplier matches."""
    supplier_lead_times = suppliers.select(
        "supplier_id", F.col("avg_lead_time_days").alias("lead_days")
    )
    return products.join(supplier_lead_times, "supplier_id", "left")


def _unit_holding_cost(assumptions: OrderingAssumptions) -> Column:
    return rounded(
        F.col("base_procurement_cost") * F.lit(assumptions.yearly_holding_rate), 2
    )


def _economic_order_quantity(assumptions: OrderingAssumptions) -> Column:
    """Return the EOQ, the lot size at which annual ordering and holding costs are equal."""
    ordering_term = F.col("total_demand") * F.lit(
        2 * assumptions.cost_per_purchase_order
    )
    holding_term = _unit_holding_cost(assumptions) * F.lit(assumptions.history_years)
    return round_to_integer(root(decimal_divide(ordering_term, holding_term)))


def eoq_policy(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    assumptions: OrderingAssumptions = DEFAULT_ORDERING_ASSUMPTIONS,
) -> DataFrame:
    """Compute the EOQ, safety stock, reorder point and annual cost of each ordered product.

    Each metric uses the rounded values of earlier metrics, so a planner can verify a row by hand.
    """
    # Decimal keeps the root of a perfect square exact, and with it rounding ties in safety stock.
    sqrt_lead_time = root("lead_days").cast("decimal(20,15)")
    safety_stock = (
        F.lit(assumptions.safety_factor) * F.col("demand_std") * sqrt_lead_time
    )
    lead_time_demand = F.col("avg_daily_demand") * F.col("lead_days")
    metrics = {
        "avg_daily_demand": rounded_ratio("total_demand", "days", 3),
        "demand_std": rounded(to_stable_decimal("deviation"), 3),
        "annual_demand": rounded_ratio("total_demand", assumptions.history_years, 1),
        "unit_holding_cost": _unit_holding_cost(assumptions),
        "eoq": _economic_order_quantity(assumptions),
        "safety_stock": rounded(safety_stock, 1),
        "reorder_point": rounded(lead_time_demand + F.col("safety_stock"), 1),
        "orders_per_year": rounded_ratio("annual_demand", "eoq", 1),
        "annual_ordering_cost": round_to_integer(
            F.col("orders_per_year") * F.lit(assumptions.cost_per_purchase_order)
        ),
        "annual_holding_cost": round_to_integer(
            F.col("unit_holding_cost") * F.col("eoq") / 2
        ),
        "annual_inventory_cost": F.col("annual_ordering_cost")
        + F.col("annual_holding_cost"),
    }
    policy = demand_statistics(orders).join(
        lead_times(products, suppliers), "product_id"
    )
    for name, expr in metrics.items():
        policy = policy.withColumn(name, expr)
    return policy.select("product_id", "total_demand", *metrics)


def class_totals(
    classified_products: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate product count, revenue, revenue share and ``extra_aggregates`` by ABC class."""
    classes = classified_products.groupBy("abc_class").agg(
        row_count().alias("products"),
        F.sum("revenue").alias("revenue"),
        *extra_aggregates,
    )
    return classes.select(
        "abc_class",
        "products",
        rounded("revenue", 2).alias("revenue"),
        rounded_ratio("revenue", F.sum("revenue").over(global_window()), 3).alias(
            "revenue_share"
        ),
        *classes.drop("abc_class", "products", "revenue").columns,
    )


def abc_class_summary(
    orders: DataFrame,
    products: DataFrame,
    assumptions: OrderingAssumptions = DEFAULT_ORDERING_ASSUMPTIONS,
) -> DataFrame:
    """Summarize product count, revenue share, mean EOQ and mean demand volatility by ABC class."""
    product_stats = (
        abc_classes(orders)
        .join(demand_statistics(orders), "product_id")
        .join(
            products.select("product_id", "base_procurement_cost"), "product_id", "left"
        )
    )
    return class_totals(
        product_stats,
        F.avg(_economic_order_quantity(assumptions)).alias("avg_eoq"),
        F.avg("demand_cv").alias("avg_demand_cv"),
    )


def inventory_report(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    assumptions: OrderingAssumptions = DEFAULT_ORDERING_ASSUMPTIONS,
) -> DataFrame:
    """Report the ABC class, EOQ policy and reorder flag of every product with valid orders.

    The flag uses only the stock at the latest order's warehouse; ``shortages`` sums all warehouses.
    """
    classes = abc_classes(orders)
    policy = eoq_policy(orders, products, suppliers, assumptions)
    latest_inventory = orders.groupBy("product_id").agg(
        rounded(latest_order_value("inventory_level"), 2).alias("latest_inventory")
    )
    return (
        classes.join(latest_inventory, "product_id")
        .join(policy, "product_id", "left")
        .join(
            products.select("product_id", "product_name", "category"),
            "product_id",
            "left",
        )
        .withColumn("revenue", rounded("revenue", 3))
        .select(
            "product_id",
            *labels("product_name", "category"),
            *classes.drop("product_id").columns,
            *policy.drop("product_id").columns,
            "latest_inventory",
            coalesce_false(F.col("latest_inventory") < F.col("reorder_point")).alias(
                "reorder_needed"
            ),
        )
    )


def reorder_share(report: DataFrame) -> DataFrame:
    """Return the count and share of products in the inventory report that need reordering."""
    reorder_count = F.count_if("reorder_needed")
    return report.agg(
        row_count().alias("products"),
        reorder_count.alias("products_to_reorder"),
        ratio(reorder_count, row_count()).alias("reorder_share"),
    )


def demand_profile(policy: DataFrame) -> DataFrame:
    """Summarize each demand statistic's distribution across products, with exact quartiles."""
    summary_stats = (
        unpivot_columns(policy, DEMAND_STATISTICS, ())
        .groupBy("column_name")
        .agg(
            row_count().alias("products"),
            mean("value").alias("mean"),
            F.stddev_samp("value").alias("deviation"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
    quartiles = exact_quantiles(policy, DEMAND_STATISTICS, MEDIAN | QUARTILES)
    return summary_stats.join(quartiles, "column_name").select(
        F.col("column_name").alias("statistic"),
        "products",
        "mean",
        "deviation",
        *[
            F.col(name).cast("double")
            for name in ("minimum", "q1", "median", "q3", "maximum")
        ],
    )


def shortages(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    assumptions: OrderingAssumptions = DEFAULT_ORDERING_ASSUMPTIONS,
) -> DataFrame:
    """Return products whose stock across all warehouses is below their network-wide reorder point.

    Each row includes ``eoq``, the lot size to purchase.
    """
    policy = eoq_policy(orders, products, suppliers, assumptions)
    return (
        last_known_levels(orders)
        .groupBy("product_id")
        .agg(
            row_count().alias("warehouses"),
            rounded(F.sum("inventory_level"), 1).alias("network_stock"),
        )
        .join(policy.select("product_id", "eoq", "reorder_point"), "product_id")
        .withColumn(
            "shortfall", rounded(F.col("reorder_point") - F.col("network_stock"), 1)
        )
        .filter(F.col("shortfall") > 0)
    )
