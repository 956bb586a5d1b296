"""Purchase planning per warehouse and product delisting candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions import orders as order
from fulfil.functions.aggregates import row_count, total
from fulfil.functions.dates import year_quarter
from fulfil.functions.numeric import floor_divide, coalesce_zero, rounded
from fulfil.operators.features import valid_orders
from fulfil.operators.products import abc_classes, with_running_revenue
from fulfil.operators.replenishment import shortages
from fulfil.operators.stock import STOCK_KEY, last_known_levels
from fulfil.operators.suppliers import scorecard
from fulfil.policy import DEFAULT_ORDERING_ASSUMPTIONS, OrderingAssumptions
from fulfil.sources.files import materialize

PURCHASE_ORDER_KEY = ("supplier_id", "warehouse_id")


def purchase_lines(
    orders: DataFrame,
    products: DataFrame,
    suppliers: DataFrame,
    assumptions: OrderingAssumptions = DEFAULT_ORDERING_ASSUMPTIONS,
) -> DataFrame:
    """Round network-wide product shortfalls up to whole lots and allocate by warehouse demand.

    Each warehouse receives its increment of the floored cumulative share. Allocations are therefore
    integers, less than one unit from the pro rata share, and sum to the purchased quantity.
    """
    lot_size = F.greatest("eoq", F.lit(1))
    lot_count = floor_divide(F.ceil("shortfall") + lot_size - 1, lot_size)
    supplier_metrics = scorecard(orders, suppliers).select(
        "supplier_id",
        F.col("avg_lead_time_days").alias("lead_time_days"),
        F.col("return_group").eqNullSafe("worst").alias("quality_review"),
    )
    purchases = (
        shortages(orders, products, suppliers, assumptions)
        .select("product_id", (lot_count * lot_size).alias("product_units"))
        .join(
            products.select("product_id", "supplier_id", "base_procurement_cost"),
            "product_id",
        )
        .join(
            abc_classes(orders).select("product_id", "abc_class"), "product_id", "left"
        )
    )
    demand = F.col("warehouse_demand")
    product_window = Window.partitionBy("product_id")
    running_demand = F.sum(demand).over(product_window.orderBy("warehouse_id"))

    def allocate_units(partial_demand: Column) -> Column:
        numerator = F.col("product_units").cast("decimal(19,0)") * partial_demand.cast(
            "decimal(18,0)"
        )
        return floor_divide(numerator, F.sum(demand).over(product_window))

    return (
        orders.groupBy(*STOCK_KEY)
        .agg(total("demand").alias("warehouse_demand"))
        .filter(demand > 0)
        .join(purchases, "product_id")
        .withColumn(
            "units",
            allocate_units(running_demand) - allocate_units(running_demand - demand),
        )
        .join(supplier_metrics, "supplier_id")
        .select(
            *STOCK_KEY,
            "supplier_id",
            F.coalesce("abc_class", F.lit("C")).alias("abc_class"),
            demand,
            "product_units",
            "units",
            (F.col("units") * F.col("base_procurement_cost"))
            .cast("decimal(28,2)")
            .alias("purchase_cost"),
            "lead_time_days",
            "quality_review",
        )
    )


def purchase_orders(lines: DataFrame) -> DataFrame:
    """Build one order per supplier and warehouse, with its highest ABC class as ``priority``."""
    return lines.groupBy(*PURCHASE_ORDER_KEY, "lead_time_days", "quality_review").agg(
        F.min("abc_class").alias("priority"),
        row_count().alias("lines"),
        F.sum("units").alias("units"),
        F.sum("purchase_cost").alias("purchase_cost"),
    )


def delisting_candidates(
    orders: DataFrame,
    products: DataFrame,
    assumptions: OrderingAssumptions = DEFAULT_ORDERING_ASSUMPTIONS,
) -> DataFrame:
    """Return catalogue products not in class A or B in any quarter, with their inventory costs."""
    quarterly_sales = (
        valid_orders(orders)
        .groupBy(year_quarter("order_date").alias("quarter"), "product_id")
        .agg(
            total("selling_price").alias("revenue"),
            total(order.profit()).alias("profit"),
            F.max("order_date").alias("last_sale_date"),
        )
    )
    total_revenue = F.col("total_revenue")
    is_class_a_or_b = (total_revenue > 0) & (
        F.col("running_revenue") <= total_revenue * F.lit(policy.ABC_LIMITS[-1])
    )
    sales = (
        with_running_revenue(
            materialize(quarterly_sales, "quarterly-revenue"), ["quarter"]
        )
        .groupBy("product_id")
        .agg(
            F.bool_or(is_class_a_or_b).alias("mattered"),
            row_count().alias("quarters_sold"),
            F.max("last_sale_date").alias("last_sale_date"),
            *[F.sum(column).alias(column) for column in ("revenue", "profit")],
        )
    )
    stock_levels = last_known_levels(orders)
    product_stock = stock_levels.groupBy("product_id").agg(
        total("inventory_level").alias("held")
    )
    stock_units = rounded(coalesce_zero("held"), 1)
    stock_value = rounded(stock_units * F.col("base_procurement_cost"), 3)
    return (
        products.join(sales, "product_id", "left")
        .filter(~order.coalesce_false(F.col("mattered")))
        .join(product_stock, "product_id", "left")
        .select(
            "product_id",
            "category",
            coalesce_zero("quarters_sold").alias("quarters_sold"),
            "last_sale_date",
            *[
                rounded(coalesce_zero(column), 2).alias(column)
                for column in ("revenue", "profit")
            ],
            stock_units.alias("stock_units"),
            stock_value.alias("stock_value"),
            rounded(stock_value * F.lit(assumptions.yearly_holding_rate), 4).alias(
                "annual_holding_cost"
            ),
        )
    )
