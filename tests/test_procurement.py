"""Tests for purchase order planning and product delisting."""

from collections import Counter
from datetime import date

from fulfil.plans.replenishment import delisting_candidates, purchase_order_plan
from fulfil.sources.snapshots import Snapshots
from tests.builders import order, make_product, write_inputs
from tests.test_batch_jobs import read_csv_rows


def test_purchases_are_allocated_by_demand_and_sorted_by_abc_class(
    spark, sample_dir, out
):
    plan = purchase_order_plan(spark, sample_dir, out.path).collect()
    demand = Counter()
    allocated_units = Counter()
    ordered_units = Counter()
    for row in plan:
        demand[row.product_id] += row.warehouse_demand
        allocated_units[row.product_id] += row.units
        ordered_units[row.supplier_id, row.warehouse_id] += row.units
    assert plan
    for row in plan:
        assert allocated_units[row.product_id] == row.product_units
        pro_rata_units = (
            row.product_units * row.warehouse_demand / demand[row.product_id]
        )
        assert abs(row.units - pro_rata_units) < 1

    snapshot = Snapshots(out / "procurement").current()
    headers = read_csv_rows(snapshot / "purchase_orders")
    lines = read_csv_rows(snapshot / "purchase_order_lines")
    assert {
        (h["supplier_id"], h["warehouse_id"]): int(h["units"]) for h in headers
    } == +ordered_units
    assert [header["priority"] for header in headers] == sorted(
        header["priority"] for header in headers
    )
    sort_keys = [
        (line["supplier_id"], line["warehouse_id"], line["abc_class"]) for line in lines
    ]
    assert sort_keys == sorted(sort_keys)
    assert len(lines) == sum(row.units > 0 for row in plan)


def test_product_above_class_c_in_one_quarter_is_not_delisted(spark, tmp_path):
    # P2 is class C in Q1, but its cumulative revenue share is exactly 90% in Q2.
    sales = [("P1", 1, 700), ("P2", 1, 250), ("P3", 1, 50)]
    sales += [("P1", 4, 60), ("P2", 4, 30), ("P3", 4, 10)]
    orders = [
        order(
            product_id=product_id, order_date=date(2024, month, 1), selling_price=price
        )
        for product_id, month, price in sales
    ]
    products = [make_product(product_id=f"P{i}") for i in range(1, 5)]
    data_dir = write_inputs(tmp_path, raw_orders=orders, dim_products=products)
    assert sorted(delisting_candidates(spark, data_dir).collect()) == [
        ("P3", "Kitchen", 2, date(2024, 4, 1), 60, -100, 50, 750, 150),
        ("P4", "Kitchen", 0, None, 0, 0, 0, 0, 0),
    ]
