"""Tests for the inventory ledger and safety factor search against a sequential reference replay."""

import math
from decimal import Decimal
from itertools import groupby
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fulfil.operators import ledger, ledger_spans
from fulfil.plans.replenishment import inventory_ledger_replay, safety_factor_search
from fulfil.sources.schemas import PRODUCTS, SUPPLIERS
from tests.builders import (
    make_edge_case_tables,
    make_df,
    read_input_rows,
    order,
    make_product,
    collect_sorted_rows,
    make_supplier,
    write_inputs,
)


def simulate_ledger(balance, reorder_point, lot_size, steps):
    """Return (received, issued, balance) after each (other usage, order quantity) step."""
    entries = []
    for other_usage, quantity in steps:
        balance -= other_usage
        received = lot_size * (balance < reorder_point)
        issued = sorted((0, balance + received, quantity))[1]
        balance += received - issued
        entries.append((received, issued, balance))
    return entries


def load_plannable_stocks(data_dir):
    """Yield (key, date-sorted orders, demand rate, lead time) per plannable product-warehouse."""
    suppliers = read_input_rows(data_dir, "dim_suppliers")
    lead_times = {row["supplier_id"]: row["avg_lead_time_days"] for row in suppliers}
    planning_params = {
        p["product_id"]: (p["daily_demand_rate"], lead_times[p["supplier_id"]])
        for p in read_input_rows(data_dir, "dim_products")
        if lead_times.get(p["supplier_id"], -1) >= 0
    }
    orders = read_input_rows(data_dir, "raw_orders")
    orders.sort(key=itemgetter("product_id", "warehouse_id", "order_date", "order_id"))
    for key, group in groupby(orders, itemgetter("product_id", "warehouse_id")):
        if key[0] in planning_params:
            yield key, list(group), *planning_params[key[0]]


def replay_orders(orders, demand_rate, lead_days, factor):
    demand_std = max(demand_rate * 3 / 10, Decimal("0.5"))
    reorder_point = math.ceil(
        demand_rate * lead_days + factor * Decimal(lead_days).sqrt() * demand_std
    )
    lot_size = math.ceil(20 * max(demand_rate, 1))
    quantities = [max(row["order_quantity"] or 0, 0) for row in orders]
    steps = [
        (max((o["demand"] or 0) - q, 0), q)
        for o, q in zip(orders, quantities, strict=True)
    ]
    return (
        reorder_point,
        sum(quantities),
        simulate_ledger(reorder_point + lot_size, reorder_point, lot_size, steps),
    )


def check_replay(spark, data_dir):
    expected = set()
    for key, orders, demand_rate, lead_days in load_plannable_stocks(data_dir):
        *_, entries = replay_orders(orders, demand_rate, lead_days, Decimal("1.65"))
        for row, (received, issued, balance) in zip(orders, entries, strict=True):
            expected.add((row["order_id"], *key, received, issued, max(balance, 0)))
    actual = inventory_ledger_replay(spark, data_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def check_search(spark, data_dir):
    expected = []
    for key, orders, demand_rate, lead_days in load_plannable_stocks(data_dir):
        for factor in (Decimal(step) / 4 for step in range(41)):
            reorder_point, ordered, entries = replay_orders(
                orders, demand_rate, lead_days, factor
            )
            issued = sum(entry[1] for entry in entries)
            if 10 * issued >= 9 * ordered:
                break
        else:
            factor = None
        expected.append((*key, factor, reorder_point, ordered, issued))
    assert (
        sorted(map(tuple, safety_factor_search(spark, data_dir).collect())) == expected
    )


@pytest.mark.parametrize("check", [check_replay, check_search])
def test_matches_reference_on_sample_data(spark, sample_dir, check):
    check(spark, sample_dir)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("check", [check_replay, check_search])
@pytest.mark.parametrize(
    "rate", [0.5, 1.9, 18], ids=["in debt", "often empty", "well stocked"]
)
def test_sliced_hot_key_replay_matches_reference(spark, tmp_path, check, rate):
    tables = make_edge_case_tables(seed=2)
    tables["dim_products"][0]["daily_demand_rate"] = rate
    check(spark, write_inputs(tmp_path, **tables))


@pytest.mark.usefixtures("as_if_huge")
def test_hot_key_replay_is_split_across_tasks(spark, configure, awkward_dir):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    entries = inventory_ledger_replay(spark, awkward_dir).withColumn(
        "task", F.spark_partition_id()
    )
    hot_key_counts = (
        entries.filter("product_id = 'P1' AND warehouse_id = 'W1'")
        .groupBy("task")
        .count()
    )
    rows_per_task = [row["count"] for row in hot_key_counts.collect()]
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_ledger_matches_hand_calculated_entries(spark):
    # Reorder point is ceil(1 * 4 + 1.65 * 2 * 0.5) = 6 and lot size is 20, so opening stock is 26.
    steps = [(10, 4), (15, 4), (30, 30), (50, 2), (None, 3)]
    orders = make_df(
        spark, [order(demand=demand, order_quantity=units) for demand, units in steps]
    )
    master_data = make_df(spark, [make_product()], PRODUCTS), make_df(
        spark, [make_supplier()], SUPPLIERS
    )
    entries = collect_sorted_rows(
        ledger.replay_ledger(orders, *master_data), "order_id"
    )
    assert list(map(itemgetter("received", "issued", "stock_level"), entries)) == [
        (0, 4, 16),
        (20, 4, 21),
        (0, 21, 0),
        (20, 0, 0),
        (20, 0, 0),
    ]


AMOUNTS = st.integers(0, 4) | st.integers(0, 50)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=1),
    st.integers(-9, 30),
    st.integers(1, 25),
)
def test_spans_map_every_opening_balance_to_closing_balance(
    steps, reorder_point, lot_size
):
    other_usage, quantities = np.array(steps).T
    opening_balances = range(-70, reorder_point + lot_size + 1)
    initial_spans = [ledger_spans.Span(opening_balances[0], opening_balances[-1], 1, 0)]
    spans = ledger_spans.advance(
        initial_spans, other_usage, quantities, reorder_point, lot_size
    )
    closing_balances = [
        s.balance(opening) for s in spans for opening in range(s.low, s.high + 1)
    ]
    assert closing_balances == [
        simulate_ledger(opening, reorder_point, lot_size, steps)[-1][2]
        for opening in opening_balances
    ]


def test_large_lot_with_zero_lead_time_splits_into_many_exact_spans():
    other_usage, quantities = np.random.default_rng(0).integers(0, 12, (2, 5000))
    steps = list(zip(other_usage.tolist(), quantities.tolist(), strict=True))
    spans = ledger_spans.advance(
        [ledger_spans.Span(0, 20_000, 1, 0)], other_usage, quantities, 0, 20_000
    )
    assert len(spans) > 1000
    for span in spans[::50]:
        assert (
            span.balance(span.high)
            == simulate_ledger(span.high, 0, 20_000, steps)[-1][2]
        )
