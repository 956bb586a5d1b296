"""Tests for dashboard slicers and measures grouped by master data attributes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from fulfil.operators.dashboards import Slicers
from fulfil.operators.enrichment import with_master_data
from fulfil.operators.measures import evaluate
from fulfil.plans.dashboards import dashboard_slices, kpi_cards
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import Snapshots
from tests.builders import (
    order,
    make_product,
    make_supplier,
    make_warehouse,
    write_inputs,
)


@pytest.fixture
def shop(tmp_path):
    """Write inputs where W1's stock falls from 80 to 30 in Q2 and W9 has no master data."""
    may_dates = {
        "order_date": date(2024, 5, 2),
        "ship_date": None,
        "delivery_date": None,
    }
    south_warehouse = make_warehouse(
        warehouse_id="W2", region="South", capacity_units=300
    )
    return write_inputs(
        tmp_path / "in",
        raw_orders=[
            order(inventory_level=80),
            order(inventory_level=30, selling_price=200, **may_dates),
            order(
                inventory_level=100, warehouse_id="W2", region="South", category="Toys"
            ),
            order(inventory_level=7, warehouse_id="W9", product_id="P2", **may_dates),
        ],
        dim_products=[make_product(), make_product(product_id="P2", brand="Zenith")],
        dim_warehouses=[make_warehouse(), south_warehouse],
        dim_suppliers=[
            make_supplier(),
            make_supplier(supplier_id="S2", avg_lead_time_days=8),
        ],
    )


@pytest.mark.parametrize(
    ("slicers", "revenue", "units", "utilization"),
    [
        (Slicers(), 500, 137, 130 / 1300),
        (Slicers(region=["North"]), 400, 37, 30 / 1000),
        (
            Slicers(year_quarter=["2024-Q1"], region=["North", "South"]),
            200,
            100,
            100 / 1300,
        ),
        (Slicers(year_quarter=["2024-Q2"], category=["Toys"]), 0, 0, 0),
    ],
)
def test_slicers_filter_all_but_supplier_cards(
    spark, shop, slicers, revenue, units, utilization
):
    rows = kpi_cards(spark, shop, slicers).collect()
    cards = {row.measure: row.value for row in rows}
    assert len({row.page for row in rows}) == 6
    assert (cards["total_revenue"], cards["inventory_value"]) == (revenue, 15 * units)
    assert cards["warehouse_utilization"] == pytest.approx(utilization)
    assert cards["avg_supplier_lead_time"] == 6


def test_dashboard_job_writes_all_slices_and_selected_view(spark, shop, out):
    def read_output(name):
        folder = Snapshots(out / "dashboard").current() / name
        return spark.read.csv(folder.path, header=True)

    dashboard_slices(spark, shop, out.path, Slicers(region=["South"]))
    south_slice = (
        read_output("dashboard_slices")
        .filter("pooled = 5 AND region = 'South'")
        .first()
    )
    cards = read_output("kpi_cards").collect()
    assert len(cards) == 23
    assert all(float(south_slice[card.measure]) == float(card.value) for card in cards)
    points = {
        (row.axis, row.value, row.total_orders)
        for row in read_output("chart_series").collect()
    }
    assert len(points) == 7
    assert {("category", "Toys", "1"), ("warehouse_id", "W2", "1")} < points


def test_measures_group_and_filter_by_master_data_columns(spark, shop):
    inputs = Inputs(spark, shop)
    enriched = with_master_data(inputs.orders, inputs.dimensions)
    by = ["warehouse.capacity_units"]
    where = F.col("product.brand") == "Acme"
    assert dict(evaluate(enriched, ["total_revenue"], by, where).collect()) == {
        1000: 300,
        300: 100,
    }
