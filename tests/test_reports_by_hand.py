"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from fulfil.catalog import QUERIES
from tests.builders import (
    order,
    make_product,
    make_supplier,
    make_warehouse,
    write_inputs,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name].run(
        spark, write_inputs(tmp_path, **tables)
    )


def test_supplier_scorecard(report):
    # Supplier n has n orders with one return, but the only order of S01 is cancelled.
    orders = [
        order(supplier_id=f"S{n:02}", return_flag="No" if k else "Yes")
        for n in range(2, 14)
        for k in range(n)
    ]
    cancelled_return = {"order_status": "Cancelled", "return_flag": "Yes"}
    orders += [
        order(supplier_id=supplier_id, **cancelled_return)
        for supplier_id in ("S01", "S02")
    ]
    suppliers = [make_supplier(supplier_id=f"S{n:02}") for n in range(14)]
    rows = sorted(
        report(
            "supplier_scorecard", raw_orders=orders, dim_suppliers=suppliers
        ).collect()
    )
    assert [row.total_orders for row in rows] == [0, 1, 3, *range(3, 14)]
    assert [row.return_rate for row in rows[:5]] == [0, 0, 1, 1 / 3, 1 / 4]
    assert [row.top_by_volume for row in rows] == [False] * 4 + [True] * 10
    expected_groups = [None] * 2 + ["worst"] * 5 + [None] * 2 + ["best"] * 5
    assert [row.return_group for row in rows] == expected_groups


def test_revenue_to_date(report):
    sales = {(2023, 2, 28): 40, (2024, 1, 31): 7, (2024, 2, 28): 10, (2024, 2, 29): 60}
    orders = [
        order(order_date=date(*day), selling_price=price)
        for day, price in sales.items()
    ]
    metrics_by_date = {
        row[1]: row[2:]
        for row in report("revenue_to_date", raw_orders=orders).collect()
    }
    assert len(metrics_by_date) == 367
    assert metrics_by_date[date(2023, 3, 1)] == (0, 0, 40, None, 0)
    assert metrics_by_date[date(2024, 2, 28)] == (10, 10, 17, 40, -0.75)
    assert metrics_by_date[date(2024, 2, 29)] == (60, 70, 77, 40, 0.5)


def test_month_end_inventory(report):
    readings = [("P1", 1, 5, 90), ("P1", 1, 31, 40), ("P1", 2, 9, None)]
    readings += [("P9", 3, 1, 10), ("P1", 4, 1, -2)]
    orders = [
        order(
            product_id=product_id,
            order_date=date(2024, month, day),
            inventory_level=level,
        )
        for product_id, month, day, level in readings
    ]
    master_data = {
        "dim_products": [make_product()],
        "dim_warehouses": [make_warehouse(), make_warehouse(warehouse_id="W2")],
    }
    rows = sorted(
        report("month_end_inventory", raw_orders=orders, **master_data).collect()
    )
    assert [row[1:] for row in rows[:4]] == [
        (date(2024, 1, 31), 1, 40, 600, 0.04),
        (date(2024, 2, 29), 1, 40, 600, 0.04),
        (date(2024, 3, 31), 2, 50, 600, 0.05),
        (date(2024, 4, 30), 2, 8, -30, 0.008),
    ]
    assert [row[2:] for row in rows[4:]] == [(0, 0, 0, 0)] * 4


def test_delivery_promise_check(report):
    # By road, 675 km and 1,125 km both round to 2 days. Dispatch and a buffer day bring it to 4.
    def make_delivery(km, days, **overrides):
        return order(
            distance_km=km,
            delivery_date=date(2024, 3, 4) + timedelta(days),
            **overrides,
        )

    orders = [
        make_delivery(675, 4),
        make_delivery(1125, 5),
        make_delivery(1126, 5),
        make_delivery(None, 1),
    ]
    orders += [
        make_delivery(1500, 3, transportation_mode="Air"),
        make_delivery(10, 2, carrier=None),
    ]
    carriers = [{"carrier": "Swift", "reliability_modifier": 1.05}]
    rows = report(
        "delivery_promise_check", raw_orders=orders, dim_carriers=carriers
    ).collect()
    assert sorted(rows) == [
        ("Swift", "Air", 1, 0, 0, Decimal("0.99")),
        ("Swift", "Road", 3, 2, 2 / 3, Decimal("0.945")),
        ("Unknown", "Road", 1, 1, 1, None),
    ]


def test_costliest_routes(report):
    # There are 600 orders including cancellations, so a route needs more than 2 valid shipments.
    orders = [order(carrier="Rare", shipping_cost=9000) for _ in range(2)]
    orders += [order(carrier="Rare", order_status="Cancelled") for _ in range(592)]
    orders += [
        order(carrier="Dear", shipping_cost=cost, distance_km=None)
        for cost in (100, 101, None)
    ]
    orders += [order(distance_km=km) for km in (1, 2, 4.5)]
    assert report("costliest_routes", raw_orders=orders).collect() == [
        ("North", "Dear", "Road", 3, None, 101),
        ("North", "Swift", "Road", 3, 3, 15),
    ]


def test_forecast_holdout(report):
    # A linear trend fitted to 10 and 20 predicts 30, 40 and 50, with errors of 50%, 0% and 100%.
    monthly_demand = enumerate([10, 20, 60, 40, 25], 1)
    orders = [
        order(order_date=date(2024, month, 9), demand=units)
        for month, units in monthly_demand
    ]
    rows = (
        report("forecast_holdout", raw_orders=orders)
        .filter("scope = 'network'")
        .collect()
    )
    for row, (actual, forecast) in zip(
        sorted(rows), [(60, 30), (40, 40), (25, 50)], strict=True
    ):
        assert row[3:] == pytest.approx((actual, 1, forecast, forecast, 50, 50))
