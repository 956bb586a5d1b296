"""Revenue and profit over time and by category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil.functions import orders as order
from fulfil.functions.aggregates import (
    mean,
    rounded_mean,
    row_count,
    total,
    global_window,
)
from fulfil.functions.dates import is_weekend, month_start, year_month
from fulfil.functions.numeric import floor_divide, growth_rate, percent, ratio, rounded
from fulfil.functions.orders import label
from fulfil.operators.features import valid_orders
from fulfil.operators.measures import evaluate, expand_measures
from fulfil.primitives.grouping import (
    build_rollup_aggregates,
    is_total,
    pooled_label,
    rollup,
    aggregate_grouping_sets,
)
from fulfil.primitives.periods import DAY, MONTH, build_order_series
from fulfil.primitives.sequences import add_running_totals

OCTOBER = 10
NOVEMBER = 11

_REGIONAL_MEASURES = (
    "total_orders",
    "total_revenue",
    "total_demand",
    "late_deliveries",
)


def monthly_aggregates() -> dict[str, Column]:
    """Return the sum and count expressions used by ``monthly_trends``."""
    aggregates, _ = expand_measures(
        ["total_orders", "total_revenue", "total_demand", "total_profit"]
    )
    return aggregates | {"priced": F.count("selling_price")}


def monthly_trends(orders: DataFrame, summed: bool = False) -> DataFrame:
    """Aggregate orders, revenue, demand and profit by calendar month, including empty months.

    If ``summed`` is true, ``orders`` holds ``monthly_aggregates`` pre-aggregated by order date.
    """
    aggregates = (
        build_rollup_aggregates(orders, monthly_aggregates())
        if summed
        else monthly_aggregates()
    )
    monthly_series = build_order_series(orders, (), MONTH, **aggregates)
    return monthly_series.select(
        F.col("period").alias("month_start"),
        "total_orders",
        rounded("total_revenue", 2).alias("total_revenue"),
        "total_demand",
        rounded("total_profit", 2).alias("total_profit"),
        ratio("total_revenue", "priced").alias("avg_order_value"),
    ).orderBy("month_start")


def regional_aggregates() -> dict[str, Column]:
    """Return the sum and count expressions used by ``regional_trends``."""
    aggregates, _ = expand_measures(_REGIONAL_MEASURES)
    return aggregates


def regional_trends(orders: DataFrame, summed: bool = False) -> DataFrame:
    """Aggregate orders by region and quarter of the year, combining all years.

    If ``summed`` is true, ``orders`` holds ``regional_aggregates`` pre-aggregated by region and
    order date.
    """
    quarter = F.quarter("order_date").alias("order_quarter")
    return (
        evaluate(
            orders, _REGIONAL_MEASURES, by=[label("region"), quarter], summed=summed
        )
        .withColumn("total_revenue", rounded("total_revenue", 2))
        .withColumn("late_delivery_pct", percent("late_deliveries", "total_orders"))
        .drop("late_deliveries")
        .orderBy("region", "order_quarter")
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute month-over-month revenue growth for valid orders, skipping months without sales."""
    previous_revenue = F.lag("revenue").over(global_window().orderBy("month"))
    revenue_change = F.col("revenue") - previous_revenue
    return (
        valid_orders(orders)
        .groupBy(month_start("order_date").alias("month"))
        .agg(total("selling_price").alias("revenue"))
        .select(
            year_month("month").alias("sales_month"),
            rounded("revenue", 0).alias("monthly_revenue"),
            rounded(revenue_change, 0).alias("revenue_change"),
            percent(revenue_change, previous_revenue).alias("growth_pct"),
        )
    )


def revenue_to_date(orders: DataFrame) -> DataFrame:
    """Compute daily, month-to-date, year-to-date and prior-year revenue per category."""
    day = F.col("calendar_date")
    category_window = Window.partitionBy("category").orderBy(day)

    def sum_period_to_date(unit: str) -> Column:
        period_window = Window.partitionBy("category", F.trunc(day, unit)).orderBy(day)
        return rounded(F.sum("revenue").over(period_window), 2)

    # The series has no gaps, so the same date a year ago is 365 or 366 rows back.
    spans_leap_day = F.datediff(day, F.add_months(day, -12)) == 366
    prior_year_revenue = F.when(
        spans_leap_day, F.lag("revenue", 366).over(category_window)
    ).otherwise(F.lag("revenue", 365).over(category_window))
    labelled_orders = orders.withColumn("category", label("category"))
    return (
        build_order_series(
            labelled_orders,
            ["category"],
            DAY,
            revenue=rounded(F.sum("selling_price"), 2),
        )
        .select("category", F.col("period").alias("calendar_date"), "revenue")
        .withColumn("revenue_mtd", sum_period_to_date("month"))
        .withColumn("revenue_ytd", sum_period_to_date("year"))
        .withColumn("revenue_py", prior_year_revenue)
        .withColumn("yoy_growth", growth_rate("revenue", "revenue_py"))
    )


def category_profit(orders: DataFrame, margin: Column | None = None) -> DataFrame:
    """Compute valid order count, profit, and mean and price-weighted margins per category.

    Pass ``margin`` to use a precomputed per-order margin column.
    """
    profit = order.profit()
    return (
        valid_orders(orders)
        .withColumn("margin", order.margin_pct() if margin is None else margin)
        .groupBy(label("category"))
        .agg(
            row_count().alias("orders"),
            total("selling_price").alias("revenue"),
            total("selling_price", where=profit.isNotNull()).alias("costed_revenue"),
            total(profit).alias("profit"),
            rounded_mean("margin", 1).alias("avg_margin_pct"),
        )
        .select(
            "category",
            "orders",
            rounded("revenue", 0).alias("total_revenue"),
            rounded("profit", 0).alias("total_profit"),
            "avg_margin_pct",
            percent("profit", "costed_revenue").alias("weighted_margin_pct"),
            percent("orders", F.sum("orders").over(global_window())).alias(
                "order_share_pct"
            ),
            percent("profit", F.sum("profit").over(global_window())).alias(
                "profit_share_pct"
            ),
        )
    )


def profit_bridge(orders: DataFrame) -> DataFrame:
    """Build the revenue-to-profit waterfall, per category and overall.

    Orders with a null price or cost are excluded so that the steps reconcile exactly.
    """
    cost_columns = {
        "Procurement Cost": "procurement_cost",
        "Shipping Cost": "shipping_cost",
        "Warehouse Cost": "warehouse_cost",
    }
    amount_columns = ["selling_price", *cost_columns.values()]
    balance = F.col("selling_price")
    steps = [("Revenue", balance, balance)]
    for step_name, cost_column in cost_columns.items():
        balance = balance - F.col(cost_column)
        steps.append((step_name, -F.col(cost_column), balance))
    steps.append(("Profit", balance, balance))

    waterfall = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step_name).alias("step"),
            rounded(amount, 2).alias("amount"),
            rounded(running_total, 2).alias("running_total"),
        )
        for step_no, (step_name, amount, running_total) in enumerate(steps, 1)
    ]
    costed_orders = orders.dropna(subset=amount_columns).withColumn(
        "category", label("category")
    )
    return aggregate_grouping_sets(
        costed_orders,
        rollup("category"),
        {name: F.sum(name) for name in amount_columns},
    ).select(is_total(), pooled_label("category"), F.inline(F.array(*waterfall)))


def peak_season_lift(orders: DataFrame) -> DataFrame:
    """Compute each year's October-to-November revenue lift, per category and overall."""
    month = F.month("order_date")
    oct_nov_orders = orders.filter(month.isin(OCTOBER, NOVEMBER)).withColumns(
        {"order_year": F.year("order_date"), "category": label("category")}
    )
    aggregates = {
        "october": total("selling_price", where=month == OCTOBER),
        "november": total("selling_price", where=month == NOVEMBER),
    }
    return aggregate_grouping_sets(
        oct_nov_orders, [("order_year", "category"), ("order_year",)], aggregates
    ).select(
        "order_year",
        is_total(),
        pooled_label("category"),
        rounded("october", 2).alias("october_revenue"),
        rounded("november", 2).alias("november_revenue"),
        ratio((F.col("november") - F.col("october")) * 100, "october").alias(
            "lift_pct"
        ),
    )


def weekend_profile(orders: DataFrame) -> DataFrame:
    """Compare weekends and weekdays by order share, mean order value and orders per calendar day."""
    window = global_window()
    date_range = F.sequence(F.min("first").over(window), F.max("last").over(window))
    calendar_days = F.size(
        F.filter("history", lambda day: is_weekend(day) == F.col("is_weekend"))
    )
    return (
        orders.groupBy(is_weekend("order_date").alias("is_weekend"))
        .agg(
            row_count().alias("orders"),
            mean("selling_price").alias("avg_order_value"),
            F.min("order_date").alias("first"),
            F.max("order_date").alias("last"),
        )
        .withColumn("history", date_range)
        .select(
            "is_weekend",
            "orders",
            ratio("orders", F.sum("orders").over(window)).alias("order_share"),
            "avg_order_value",
            calendar_days.cast("bigint").alias("calendar_days"),
        )
        .withColumn("orders_per_day", ratio("orders", "calendar_days"))
    )


def _ntile_from_rank(rank: Column, group_size: Column, num_buckets: int) -> Column:
    """Compute SQL ``ntile`` from a row's 1-based rank and its group size."""
    base_size = floor_divide(group_size, num_buckets)
    num_large_buckets = group_size % num_buckets
    return 1 + F.when(
        rank <= num_large_buckets * (base_size + 1),
        floor_divide(rank - 1, base_size + 1),
    ).otherwise(floor_divide(rank - 1 - num_large_buckets, base_size))


def order_value_vs_category(orders: DataFrame) -> DataFrame:
    """Compute each priced order's ratio to the mean price and price decile within its category."""
    price = F.col("selling_price")
    priced_orders = orders.filter(price.isNotNull()).select(
        "order_id", label("category"), price
    )
    ranked_orders = add_running_totals(
        priced_orders,
        ["category"],
        ["selling_price", "order_id"],
        orders=F.lit(1),
        price=price,
    )
    category_mean = ratio("total_price", "total_orders")
    return ranked_orders.select(
        *priced_orders.columns,
        category_mean.alias("category_avg_price"),
        ratio("selling_price", category_mean).alias("price_ratio"),
        _ntile_from_rank(F.col("running_orders"), F.col("total_orders"), 10)
        .cast("int")
        .alias("price_decile"),
    )
