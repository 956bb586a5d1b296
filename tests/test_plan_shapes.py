"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from fulfil.catalog import QUERIES
from tests.comparison import get_query_plan

READ_ONLY_QUERIES = [
    name for name, query in QUERIES.items() if not query.accepts("output_dir")
]
SEQUENTIAL_QUERIES = ("inventory_ledger_replay", "safety_factor_search")


@pytest.fixture
def plan(spark, sample_dir):
    return lambda name: get_query_plan(QUERIES[name].run(spark, sample_dir))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_nested_loop_joins_and_udfs_only_in_sequential_queries(plan, name):
    physical_plan = plan(name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan
    )
    assert bool(re.search("InArrow|InPandas|ArrowEval", physical_plan)) == (
        name in SEQUENTIAL_QUERIES
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_kpi_cube",
        "chart_series",
        "logistics_cost_tree",
        "delivery_time_by_region",
        "forecast_holdout",
        "weekly_demand_decomposition",
        "top_products_per_group",
        "secured_region_kpis",
        "orphan_keys",
        "costliest_routes",
        "measures_by_attribute",
    ],
)
def test_reports_with_multiple_groupings_scan_orders_once(plan, name):
    assert len(re.findall(r"Location:.*raw_orders", plan(name))) == 1


@pytest.mark.parametrize("name", ["freight_cost_audit"])
def test_per_order_queries_do_not_shuffle(plan, name):
    assert ") Exchange" not in plan(name)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    physical_plan = plan("region_delay_rank")
    assert re.search(r"PushedFilters:.*In\(order_status", physical_plan)
    assert re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", physical_plan)[1]
    ) == [
        "region",
        "order_date",
        "delivery_date",
        "transportation_mode",
        "order_status",
    ]


@pytest.mark.parametrize("name", ["inventory_ledger_replay", "stockout_episodes"])
def test_sequence_queries_shuffle_once_without_hot_keys(plan, name):
    assert plan(name).count(") Exchange") == 1


def test_trial_scans_shipments_once(plan):
    assert (
        len(re.findall(r"Location:.*trial_shipments", plan("air_to_road_trial"))) == 1
    )
