"""Tests for stock positions, ABC classes and order policies against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fulfil.operators import flat_policy, products, replenishment, stock
from fulfil.policy import OrderingAssumptions
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import PRODUCTS, SUPPLIERS
from tests.builders import (
    make_df,
    order,
    make_product,
    collect_sorted_rows,
    make_supplier,
)
from tests.comparison import assert_same_rows


def make_sales_df(spark, *revenues):
    sales = [
        order(product_id=f"P{n}", selling_price=price)
        for n, price in enumerate(revenues)
    ]
    return make_df(spark, sales)


@pytest.mark.parametrize(
    ("revenues", "classes"),
    [
        ((70, 20, 10), "ABC"),
        ((70.01, 19.99, 10), "BBC"),
        ((5,) * 4, "AABC"),
        ((5, -5), "CC"),
    ],
)
def test_abc_thresholds_are_inclusive_and_ties_break_by_id(spark, revenues, classes):
    classified = collect_sorted_rows(
        products.abc_classes(make_sales_df(spark, *revenues)), "product_id"
    )
    assert "".join(row["abc_class"] for row in classified) == classes


def test_cumulative_share_includes_ties_and_products_outside_top_n(spark):
    # P1 ranks second on the ID tiebreaker, although P2 has equal revenue and P3 a few cents more.
    orders = make_sales_df(spark, 40, 19.9, 19.9, 20.2)
    dim_products = make_df(
        spark, [make_product(product_id=f"P{n}") for n in range(4)], PRODUCTS
    )
    top_products = products.top_products_cumulative_share(orders, dim_products, top=2)
    shares = top_products.select("product_id", "cumulative_revenue_pct").collect()
    assert dict(shares) == {"P0": 40, "P1": 100}


def test_latest_readings_keep_nulls_and_last_known_levels_skip_them(spark):
    levels = {"C": (1, 30), "B": (2, 20), "A": (2, 10), "0": (3, None)}
    orders = make_df(
        spark,
        [
            order(
                order_id=order_id, order_date=date(2024, 1, day), inventory_level=level
            )
            for order_id, (day, level) in levels.items()
        ],
    )
    assert stock.latest_readings(orders).first().inventory_level is None
    assert stock.last_known_levels(orders).first().inventory_level == 20


def test_demand_statistics_match_dense_daily_series(spark, awkward_dir):
    orders = Inputs(spark, awkward_dir).orders
    expected = (
        replenishment.daily_demand(orders)
        .groupBy("product_id")
        .agg(
            F.sum("demand").alias("total_demand"),
            F.stddev_samp("demand").alias("deviation"),
        )
    )
    assert_same_rows(
        replenishment.demand_statistics(orders).select(*expected.columns), expected
    )


def test_eoq_policy_uses_custom_assumptions(spark):
    # Daily demand of 30, 0 and 60 has mean 30 and stddev 30; unit holding cost is 15 * 0.4 = 6.
    orders = [
        order(order_date=date(2024, 1, day), demand=n) for day, n in ((1, 30), (3, 60))
    ]
    assumptions = OrderingAssumptions(
        Decimal(30), Decimal("0.4"), Decimal(2), Decimal(1)
    )
    master_data = make_df(spark, [make_product()], PRODUCTS), make_df(
        spark, [make_supplier()], SUPPLIERS
    )
    policy = replenishment.eoq_policy(
        make_df(spark, orders), *master_data, assumptions
    ).first()
    assert (policy.eoq, policy.safety_stock, policy.reorder_point) == (30, 120, 240)
    assert policy.annual_ordering_cost == policy.annual_holding_cost == 90


def test_integer_reorder_point_is_not_rounded_up_by_floating_point_error(spark):
    inputs = spark.range(1, 4001).select(
        (F.col("id") * Decimal("0.01")).cast("decimal(8,2)").alias("daily_demand_rate"),
        F.lit(25).alias("lead_days"),
    )
    for safety_factor in (Decimal(0), Decimal("1.65"), Decimal("7.5")):
        safety_stock = flat_policy.assumed_demand_std() * 5 * safety_factor
        expected = F.ceil(25 * F.col("daily_demand_rate") + safety_stock)
        assert inputs.filter(
            flat_policy.reorder_point_units(safety_factor) != expected
        ).isEmpty()
