"""Test the risk models on holdout months."""

import math
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from fulfil.functions import orders as rules
from fulfil.operators import risk_models
from fulfil.plans.deliveries import late_delivery_model
from fulfil.plans.suppliers import return_model
from fulfil.policy import SLA_DAYS
from fulfil.sources.inputs import Inputs
from fulfil.sources.schemas import SUPPLIERS
from tests.builders import make_df, read_input_rows, order, make_supplier
from tests.comparison import assert_same_rows

SCORED_FROM = date(2025, 10, 1)


def skill(scores, label_col, probability_col):
    return risk_models.evaluate_scores(scores, label_col, probability_col).first()


def baseline_log_loss(labeled_df, label, holdout_rate):
    train_df = labeled_df.filter(F.col("order_date") < SCORED_FROM)
    train_rate = train_df.agg(F.avg(label.cast("int"))).first()[0]
    return -holdout_rate * math.log(train_rate) - (1 - holdout_rate) * math.log(
        1 - train_rate
    )


def test_late_delivery_model_outperforms_baseline(spark, large_dir, out):
    metrics = skill(
        late_delivery_model(spark, large_dir, out.path), "is_late", "late_probability"
    )
    labeled_df = Inputs(spark, large_dir).orders.filter(rules.delay_days().isNotNull())
    assert (
        metrics.scored_orders
        == labeled_df.filter(F.col("order_date") >= SCORED_FROM).count()
    )
    assert metrics.auc > 0.8
    baseline_loss = baseline_log_loss(labeled_df, rules.is_late(), metrics.outcome_rate)
    assert metrics.log_loss < 0.85 * baseline_loss
    assert out.glob("late_delivery_model/*/model_quality/*.csv")


def test_return_model_matches_rule_auc_and_beats_baseline_log_loss(spark, large_dir):
    scores = return_model(spark, large_dir)
    metrics = skill(scores, "is_returned", "return_probability")
    orders = Inputs(spark, large_dir).orders
    labeled_df = orders.filter(
        rules.is_delivered() & F.col("return_flag").isin("Yes", "No")
    )
    assert (
        metrics.scored_orders
        == labeled_df.filter(F.col("order_date") >= SCORED_FROM).count()
    )
    assert metrics.auc > skill(scores, "is_returned", "rule_risk").auc - 0.01
    assert metrics.log_loss < baseline_log_loss(
        labeled_df, rules.is_returned(), metrics.outcome_rate
    )


def test_holdout_outcomes_do_not_leak_into_scores(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    is_holdout = F.col("order_date") >= SCORED_FROM
    overrides = {
        "ship_date": F.date_add("ship_date", 9),
        "delivery_date": F.date_add("delivery_date", 20),
        "late_delivery_flag": F.lit("Yes"),
        "return_flag": F.replace("return_flag", F.lit("No"), F.lit("Yes")),
    }
    perturbed_df = inputs.orders.repartition(5).withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )

    def score_late_deliveries(orders):
        return risk_models.late_delivery_scores(
            orders, inputs.warehouses, inputs.carriers
        )

    def score_returns(orders):
        return risk_models.return_scores(orders, inputs.suppliers)

    for model, label_col in (
        (score_late_deliveries, "is_late"),
        (score_returns, "is_returned"),
    ):
        assert_same_rows(
            model(perturbed_df).drop(label_col), model(inputs.orders).drop(label_col)
        )


@pytest.mark.usefixtures("as_if_huge")
def test_holdout_deliveries_are_scored_despite_missing_features(spark, awkward_dir):
    orders = read_input_rows(awkward_dir, "raw_orders")
    months = [12 * row["order_date"].year + row["order_date"].month for row in orders]
    holdout_orders = [
        row
        for row, month in zip(orders, months, strict=True)
        if month > max(months) - 3 and row["order_status"] in ("Delivered", "Returned")
    ]
    late_labels = {
        row["order_id"]: (row["delivery_date"] - row["order_date"]).days > sla
        for row in holdout_orders
        if row["delivery_date"] and (sla := SLA_DAYS.get(row["transportation_mode"]))
    }
    return_flags = {row["order_id"]: row["return_flag"] for row in holdout_orders}
    return_labels = {
        order_id: flag == "Yes"
        for order_id, flag in return_flags.items()
        if flag in ("Yes", "No")
    }
    for model, labels in (
        (late_delivery_model, late_labels),
        (return_model, return_labels),
    ):
        scores = model(spark, awkward_dir).collect()
        assert sorted(row[:2] for row in scores) == sorted(labels.items())
        assert all(0 < row[-1] < 1 for row in scores)


@pytest.mark.parametrize("training", [[], ["No"] * 3, ["Yes"], ["Yes", "No"]])
def test_small_or_single_class_training_set_yields_valid_probabilities(spark, training):
    holdout_order = order(order_date=date(2025, 1, 1), supplier_id=None, category=None)
    orders = make_df(
        spark, [holdout_order, *[order(return_flag=flag) for flag in training]]
    )
    (score,) = risk_models.return_scores(
        orders, make_df(spark, [make_supplier()], SUPPLIERS)
    ).collect()
    assert score.rule_risk == 0
    assert 0 < score.return_probability < 1


def test_auc_and_log_loss_match_reference_formulas(spark):
    scores = [(n % 3 == 0 or n > 40, (n % 7 + n // 20 + 1) / 10) for n in range(50)]
    positives, negatives = (
        [p for y, p in scores if y == label] for label in (True, False)
    )
    metrics = skill(spark.createDataFrame(scores, "hit boolean, p double"), "hit", "p")
    assert metrics.auc == pytest.approx(
        fmean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    )
    assert metrics.log_loss == pytest.approx(
        -fmean(math.log(p if y else 1 - p) for y, p in scores)
    )
