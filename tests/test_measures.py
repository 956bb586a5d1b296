"""Tests for the measure registry and row-level security."""

import pytest
from pyspark.sql import functions as F

from fulfil.functions.orders import label
from fulfil.operators import dashboards
from fulfil.operators.measures import (
    DERIVED_MEASURES,
    MEAN_MEASURES,
    ADDITIVE_MEASURES,
    evaluate,
    evaluate_subtotals,
)
from fulfil.primitives.grouping import cube
from fulfil.sources.inputs import Inputs
from tests.builders import make_df, order
from tests.comparison import assert_same_rows, get_query_plan

ALL_MEASURES = [*ADDITIVE_MEASURES, *MEAN_MEASURES, *DERIVED_MEASURES]


def test_all_measures_use_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_query_plan(
        evaluate(Inputs(spark, sample_dir).orders, ALL_MEASURES, by=["region"])
    )
    assert plan.count("Location:") == 1
    assert plan.count(") Exchange") == 1


def test_rolled_up_subtotals_match_direct_evaluation(spark, awkward_dir):
    orders = Inputs(spark, awkward_dir).orders
    subtotals = evaluate_subtotals(orders, ALL_MEASURES, cube("region", "carrier"))
    by_region = subtotals.filter("pooled = 1").select("region", *ALL_MEASURES)
    assert_same_rows(by_region, evaluate(orders, ALL_MEASURES, by=["region"]))


def test_each_measure_combines_its_own_filter_with_slicer(spark):
    orders = [
        order(selling_price=100),
        order(selling_price=50, order_status="Cancelled", return_flag="Yes"),
        order(selling_price=999, region="South"),
    ]
    measures = ["avg_order_value", "return_rate", "cancelled_rate"]
    result = evaluate(
        make_df(spark, orders), measures, where=F.col("region") == "North"
    )
    assert result.first() == (150, 1, 0.5)


def test_empty_input_returns_zero_rates_and_null_means(spark):
    result = evaluate(
        make_df(spark, []), ["total_revenue", "on_time_rate", "fill_rate"]
    )
    assert result.first() == (0, 0, None)


def test_unknown_measure_raises_error_listing_valid_names(spark):
    with pytest.raises(ValueError, match="'revenue'.*total_revenue"):
        evaluate(make_df(spark, []), ["revenue"])


@pytest.mark.parametrize(
    "user", ["everything", "twice", "misspelt", "blank", "stranger"]
)
def test_accessible_order_counts_match_secured_kpis(spark, awkward_dir, user):
    inputs = Inputs(spark, awkward_dir)
    orders = inputs.orders
    access = inputs.table("region_access")
    counts = (
        dashboards.visible_orders(orders, access, user)
        .groupBy(label("category"))
        .count()
    )
    kpis = dashboards.secured_region_kpis(orders, access).filter(
        F.col("user_name") == user
    )
    assert dict(counts.collect()) == dict(
        kpis.select("category", "visible_orders").collect()
    )
    assert counts.isEmpty() == (user in ("misspelt", "stranger"))
