"""Test the air-to-road trial evaluation on synthetic shipments with a known treatment effect."""

import random
from datetime import date, timedelta

import pytest

from fulfil.operators.trial import air_to_road_trial
from fulfil.sources.schemas import TRIAL_ROUTES, TRIAL_SHIPMENTS
from tests.builders import make_df

NEW_YEAR = date(2025, 1, 1)


def make_route(route_id, arm, start, end=None):
    start_date, end_date = (
        days and NEW_YEAR + timedelta(days) for days in (start, end)
    )
    dates = {"start_date": start_date, "end_date": end_date}
    return {
        "route_id": route_id,
        "warehouse_id": "W1",
        "destination": "D",
        "arm": arm,
        **dates,
    }


def make_shipment(shipment_id, route_id, day, mode, weight, cost):
    return {
        "shipment_id": shipment_id,
        "route_id": route_id,
        "order_date": NEW_YEAR + timedelta(day),
        "delivery_date": NEW_YEAR + timedelta(day + (2 if mode == "Air" else 5)),
        "transportation_mode": mode,
        "weight_kg": weight,
        "distance_km": 500,
        "shipping_cost": round(cost, 2),
    }


def get_overall_results(spark, routes, shipments):
    tables = make_df(spark, routes, TRIAL_ROUTES), make_df(
        spark, shipments, TRIAL_SHIPMENTS
    )
    return {
        row.outcome: row
        for row in air_to_road_trial(*tables).filter("is_total").collect()
    }


def generate_year_of_shipments(compliance):
    """Simulate a year in which weights double, rates rise and 10% ship by road in either arm."""
    rng = random.Random(4)
    routes = []
    shipments = []
    savings = 0
    moved_count = 0
    for route_id in range(120):
        is_treated = route_id % 2
        start = (120, 200, 260)[route_id % 3]
        rate = rng.uniform(2, 9)
        routes.append(make_route(route_id, ("control", "treatment")[is_treated], start))
        for day in rng.choices(range(365), k=rng.randint(60, 200)):
            weight = round(rng.uniform(1, 30) * (1 + day / 365), 2)
            air_cost = rate * weight * (1 + day / 900) * rng.uniform(0.9, 1.1)
            is_always_taker = rng.random() < 0.1
            is_complier = (
                is_treated
                and day >= start
                and not is_always_taker
                and rng.random() < compliance
            )
            mode, cost = (
                ("Road", 0.3 * air_cost)
                if is_always_taker or is_complier
                else ("Air", air_cost)
            )
            shipments.append(
                make_shipment(len(shipments), route_id, day, mode, weight, cost)
            )
            savings = savings + is_complier * 0.7 * air_cost
            moved_count = moved_count + is_complier
    return routes, shipments, savings, moved_count


def test_confidence_intervals_contain_true_effects(spark):
    routes, shipments, savings, moved_count = generate_year_of_shipments(compliance=0.7)
    results = get_overall_results(spark, routes, shipments)
    true_effects = {
        "shipping_cost": -savings,
        "by_road": moved_count,
        "delivery_days": 3 * moved_count,
    }
    for outcome, effect in (true_effects | {"within_air_sla": -moved_count}).items():
        assert results[outcome].ci_low < effect < results[outcome].ci_high
        assert results[outcome].ci_high - results[outcome].ci_low < 0.25 * abs(effect)
    assert results["shipping_cost"].realised_saving == pytest.approx(savings, rel=0.1)
    assert results["delivery_days"].effect_per_moved_shipment == pytest.approx(3)
    assert results["within_own_sla"].total_effect == 0


def test_zero_compliance_reports_no_savings(spark):
    results = get_overall_results(spark, *generate_year_of_shipments(compliance=0)[:2])
    assert results["shipping_cost"].realised_saving == 0
    assert not any(
        row.significant or row.effect_per_moved_shipment for row in results.values()
    )


def test_trial_matches_hand_calculated_results(spark):
    # Control rates rise 10%, so the counterfactual cost of 20 kg on routes 1 and 2 is 220 each.
    arms = [
        "treatment",
        "Treatment",
        "control",
        "control ",
        "reserve",
        None,
        "treatment",
    ]
    routes = [
        make_route(route_id, arm, start=10, end=20)
        for route_id, arm in enumerate(arms, 1)
    ]
    pre_trial = [make_shipment(n, n, 5, "Air", 10, 100) for n in range(1, 7)]
    costs = [("Road", 50), ("road", 70), ("Air", 220), ("Air", 220), *[("Road", 1)] * 4]
    in_trial = [
        make_shipment(10 + n, n, 20, mode, 20, cost)
        for n, (mode, cost) in enumerate(costs, 1)
    ]
    post_trial = make_shipment(99, 1, 21, "Road", 20, 9000)
    cost = get_overall_results(
        spark, routes, [*pre_trial, *in_trial, in_trial[0], post_trial]
    )["shipping_cost"]
    assert (cost.treatment_routes, cost.control_routes) == (2, 2)
    assert (cost.shipments, cost.uncompared_shipments, cost.moved_shipments) == (
        2,
        1,
        2,
    )
    assert (cost.observed, cost.realised_saving, cost.std_error) == pytest.approx(
        (120, 320, 20)
    )


def test_result_is_empty_without_shipments(spark):
    assert get_overall_results(spark, [make_route(1, "treatment", 10)], []) == {}
