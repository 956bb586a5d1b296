"""Boundary tests for per-order rules, with hand-calculated expected values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fulfil.operators import features, outliers, quality, repairs
from tests.builders import make_df, order, collect_sorted_rows
from tests.comparison import assert_same_rows


def collect_column(df, column):
    return [row[column] for row in collect_sorted_rows(df, "order_id")]


def make_delivered_order(days, **overrides):
    return order(delivery_date=date(2024, 3, 4) + timedelta(days=days), **overrides)


def make_order_with_cost(cost, price=100):
    return order(
        selling_price=price, procurement_cost=cost, shipping_cost=0, warehouse_cost=0
    )


@pytest.mark.parametrize(
    ("mode", "sla"), [("Air", 3), ("Rail", 5), ("Road", 6), ("Sea", 9)]
)
def test_order_is_late_only_when_sla_is_exceeded(spark, mode, sla):
    orders = [
        make_delivered_order(sla + offset, transportation_mode=mode)
        for offset in (-1, 0, 1)
    ]
    result = features.feature_table(make_df(spark, orders), features.time_features())
    assert collect_column(result, "delivery_delay_days") == [0, 0, 1]
    assert collect_column(result, "late_delivery_flag") == ["No", "No", "Yes"]


def test_delay_is_null_without_delivery_date_or_sla(spark):
    orders = [
        make_delivered_order(30, transportation_mode="road", late_delivery_flag="Yes"),
        make_delivered_order(30, order_status="In Transit"),
        make_delivered_order(30, order_status=None),
        order(delivery_date=None),
    ]
    result = features.with_features(make_df(spark, orders))
    assert collect_column(result, "delivery_delay_days") == [None] * 4
    assert collect_column(result, "late_delivery_flag") == ["No"] * 4


def test_division_by_zero_returns_defaults_and_nulls_propagate(spark):
    zeros = {"order_quantity": 0, "selling_price": 0, "demand": 0}
    nulls = {"stock_issued": None, "shipping_cost": None, "forecast_demand": None}
    result = features.with_features(
        make_df(spark, [order(**zeros), order(**zeros, **nulls)])
    )
    assert collect_column(result, "fill_rate") == [1.0, None]
    assert collect_column(result, "profit_margin_pct") == [0, None]
    assert collect_column(result, "forecast_error_pct") == [0, None]
    assert collect_column(result, "revenue_per_unit") == [None, None]


def test_rounds_half_away_from_zero_without_double_rounding(spark):
    orders = [
        order(selling_price=2.01, order_quantity=2),
        order(selling_price=-2.01, order_quantity=2),
        order(selling_price=10_000_000, order_quantity=2_000_000_001),
    ]
    per_unit = collect_column(
        features.with_features(make_df(spark, orders)), "revenue_per_unit"
    )
    assert per_unit == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.00")]


def test_extreme_values_do_not_overflow(spark):
    max_amount = "999999999999.99"
    extreme_order = order(
        selling_price=0.01,
        procurement_cost=max_amount,
        shipping_cost=max_amount,
        warehouse_cost=max_amount,
        demand=-(2**31),
        forecast_demand=2**31 - 1,
    )
    result = features.with_features(make_df(spark, [extreme_order])).first()
    assert result.profit_margin_pct == Decimal("-29999999999999600.00")
    assert result.forecast_error == 2**32 - 1


def test_margin_tiers_include_their_lower_bounds(spark):
    orders = [make_order_with_cost(cost) for cost in (75, 75.01, 90, 100, 100.01, None)]
    tiers = collect_column(features.margin_tiers(make_df(spark, orders)), "margin_tier")
    assert tiers == [
        "High Margin",
        *["Medium Margin"] * 2,
        "Low Margin",
        *["Loss Making"] * 2,
    ]


def test_delay_buckets_include_their_upper_bounds(spark):
    orders = [make_delivered_order(6 + delay) for delay in (0, 2, 3, 5, 6)]
    buckets = collect_column(
        features.delay_buckets(make_df(spark, orders)), "delay_bucket"
    )
    assert [name.split()[0] for name in buckets] == [
        "On",
        "Slightly",
        "Late",
        "Late",
        "Severely",
    ]


def test_margin_rule_validates_rounded_margin(spark):
    costs = (-0.04, -0.05, 11_000.04, 11_000.05)
    orders = [make_order_with_cost(cost, price=1000) for cost in costs]
    violations = quality.find_rule_violations(make_df(spark, orders))
    assert collect_column(violations, "procurement_cost") == [
        Decimal("-0.05"),
        Decimal("11000.05"),
    ]


def test_invalid_order_lists_all_violated_rules(spark):
    invalid_order = order(ship_date=date(2024, 3, 3), delivery_date=date(2024, 3, 2))
    violations = quality.find_rule_violations(make_df(spark, [order(), invalid_order]))
    assert collect_column(violations, "broken_rules") == [
        ["ship_before_order", "delivery_before_order", "delivery_before_ship"]
    ]


def test_imputation_interpolates_median_and_skips_dates_and_all_null_columns(spark):
    orders = [
        order(demand=demand, carrier=carrier, ship_date=None, distance_km=None)
        for demand, carrier in ((1, ""), (2, None), (None, "Swift"))
    ]
    imputed = repairs.impute(make_df(spark, orders))
    assert collect_column(imputed, "demand") == [1, 2, Decimal("1.5")]
    assert collect_column(imputed, "carrier") == ["", "Unknown", "Swift"]
    assert (
        collect_column(imputed, "ship_date")
        == collect_column(imputed, "distance_km")
        == [None] * 3
    )
    assert repairs.imputation_log(
        imputed, repairs.compute_fill_values(imputed)
    ).isEmpty()


def test_flags_outliers_strictly_outside_per_category_iqr_fences(spark):
    # Quartiles 20 and 40 put the upper IQR fence at 70.
    prices = {
        "on": [10, 20, 30, 40, 70],
        "beyond": [10, 20, 30, 40, 70.01],
        "dear": [900, None],
    }
    orders = make_df(
        spark,
        [
            order(category=name, selling_price=p)
            for name in prices
            for p in prices[name]
        ],
    )
    flagged = outliers.flag_outliers(orders, outliers.exact_fences(orders))
    assert (
        collect_column(flagged, "selling_price_outlier")
        == [False] * 9 + [True] + [False] * 2
    )


def test_status_normalization_is_idempotent(spark):
    orders = [
        order(delivery_date=date(2026, 1, 1), late_delivery_flag="Yes"),
        order(order_status="Backordered"),
        order(order_status=None),
        order(delivery_date=date(2025, 12, 31)),
    ]
    normalized = repairs.normalize_status(make_df(spark, orders))
    assert collect_column(normalized, "delivery_status") == [
        "In Transit",
        "Pending",
        "Pending",
        "Delivered",
    ]
    assert repairs.status_repairs(normalized).isEmpty()
    assert_same_rows(repairs.normalize_status(normalized), normalized)
