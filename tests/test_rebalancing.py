"""Tests for stock rebalancing plan invariants."""

import math
from collections import Counter
from fractions import Fraction
from operator import itemgetter

import pytest

from fulfil.plans.warehouses import stock_rebalancing_plan
from tests.builders import read_input_rows, order, make_warehouse, write_inputs


def check_plan_invariants(spark, data_dir):
    warehouses = read_input_rows(data_dir, "dim_warehouses")
    capacity = {
        warehouse["warehouse_id"]: max(warehouse["capacity_units"], 0)
        for warehouse in warehouses
    }
    stock = Counter()
    for row in sorted(
        read_input_rows(data_dir, "raw_orders"),
        key=itemgetter("order_date", "order_id"),
    ):
        if row["warehouse_id"] in capacity and row["inventory_level"] is not None:
            units = max(math.floor(row["inventory_level"]), 0)
            stock[row["warehouse_id"], row["product_id"]] = units
    excess = {
        warehouse_id: sum(
            units for key, units in stock.items() if key[0] == warehouse_id
        )
        - Fraction(stock.total() * capacity[warehouse_id], sum(capacity.values()))
        for warehouse_id in capacity
    }

    plan = stock_rebalancing_plan(spark, data_dir).collect()
    remaining_excess = dict(excess)
    assert len({transfer[:3] for transfer in plan}) == len(plan)
    for product_id, source, destination, units in plan:
        assert units > 0
        assert excess[source] > 0 > excess[destination]
        stock[source, product_id] -= units
        remaining_excess[source] -= units
        remaining_excess[destination] += units
    assert min(stock.values()) >= 0
    assert all(abs(units) < 1 for units in remaining_excess.values())
    return plan


def write_warehouse_inputs(data_dir, *sites):
    """Write inputs with one single-product warehouse per (capacity, units) pair."""
    return write_inputs(
        data_dir,
        dim_warehouses=[
            make_warehouse(warehouse_id=f"W{n}", capacity_units=site[0])
            for n, site in enumerate(sites)
        ],
        raw_orders=[
            order(warehouse_id=f"W{n}", inventory_level=site[1])
            for n, site in enumerate(sites)
        ],
    )


def test_invariants_hold_on_sample_data(spark, sample_dir):
    assert check_plan_invariants(spark, sample_dir)


@pytest.mark.usefixtures("as_if_huge")
def test_invariants_hold_on_edge_case_data_with_slicing(spark, awkward_dir):
    assert check_plan_invariants(spark, awkward_dir)


@pytest.mark.parametrize(
    ("sites", "moved"),
    [
        ([(1, 10), (1, 0), (1, 0)], 6),
        ([(1, 4), (1, 3), (1, 3)], 0),
        ([(0, 7.9), (5, -2)], 7),
        ([(1, 9), (1, 9), (2, 6), (2, 0)], 10),
    ],
)
def test_plan_transfers_minimum_units(spark, tmp_path, sites, moved):
    assert (
        sum(
            row.units
            for row in check_plan_invariants(
                spark, write_warehouse_inputs(tmp_path, *sites)
            )
        )
        == moved
    )


def test_plan_is_empty_without_capacity(spark, tmp_path):
    assert stock_rebalancing_plan(
        spark, write_warehouse_inputs(tmp_path, (0, 5), (-3, 1))
    ).isEmpty()
