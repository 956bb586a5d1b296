"""Evaluation of a randomized trial that moves routes from Air to Road.

Effects are estimated by difference-in-differences: each route is compared with its pre-trial
baseline, and treatment routes with control routes of the same wave. This controls for fixed
differences between routes and for seasonality. Routes are analysed in their assigned arm,
regardless of actual shipping mode (intention-to-treat). Dividing by the number of shipments that
the trial moved gives the effect per moved shipment. Randomization was by route, so standard errors
are clustered by route.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions import orders as order
from fulfil.functions.aggregates import total
from fulfil.functions.numeric import clip_lower, ratio
from fulfil.primitives.grouping import is_total, rollup, aggregate_grouping_sets

_ARMS = ("treatment", "control")
_Z_CRITICAL_975 = 1.959964


def _outcomes() -> dict[str, tuple[Column, Column]]:
    """Map each outcome to its per-shipment value (null if unknown) and its rate denominator.

    The Air SLA is included because customers moved to Road still expect it.
    """
    mode = F.col("transportation_mode")
    per_shipment = F.lit(1)
    delivery_days = F.when(order.delivery_days() >= 0, order.delivery_days())
    has_cost_and_weight = (F.col("shipping_cost") > 0) & (F.col("weight_kg") > 0)
    return {
        "by_road": (
            F.when(mode.isin(*policy.SLA_DAYS), (mode == "Road").cast("int")),
            per_shipment,
        ),
        "shipping_cost": (
            F.when(has_cost_and_weight, F.col("shipping_cost")),
            F.col("weight_kg"),
        ),
        "delivery_days": (delivery_days, per_shipment),
        "within_air_sla": (
            (delivery_days <= policy.SLA_DAYS["Air"]).cast("int"),
            per_shipment,
        ),
        "within_own_sla": (
            (delivery_days <= order.sla_days()).cast("int"),
            per_shipment,
        ),
    }


def _t_critical_975(dof: Column) -> Column:
    """Approximate the 97.5% t quantile by lookup below three degrees of freedom, else by series."""
    z = _Z_CRITICAL_975
    coef1 = (z**3 + z) / 4
    coef2 = (5 * z**5 + 16 * z**3 + 3 * z) / 96
    coef3 = (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384
    expansion = z + (coef1 + (coef2 + coef3 / dof) / dof) / dof
    return F.when(dof < 2, 12.706).when(dof < 3, 4.303).otherwise(expansion)


def route_changes(routes: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute ``observed`` and baseline ``expected`` trial totals per route and outcome.

    Shipments are deduplicated, and arms and modes are trimmed and case-normalized. ``expected``
    uses the pre-trial rate, so it is null for a route without pre-trial shipments.
    """
    outcomes = _outcomes()
    order_date = F.col("order_date")
    agg_exprs = []
    for name, (value, denominator) in outcomes.items():
        stats = (
            F.sum(value),
            F.sum(F.when(value.isNotNull(), denominator)),
            F.count(value),
        )
        named_stats = zip(stats, ("value", "amount", "shipments"), strict=True)
        agg_exprs.append(
            F.struct(
                *[x.cast("double").alias(field) for x, field in named_stats]
            ).alias(name)
        )
    daily_totals = (
        shipments.drop("distance_km")
        .distinct()
        .withColumn("transportation_mode", F.initcap(F.trim("transportation_mode")))
        .groupBy("route_id", order_date)
        .agg(*agg_exprs)
    )
    assigned_routes = routes.withColumn("arm", F.lower(F.trim("arm"))).filter(
        F.col("arm").isin(*_ARMS)
    )
    in_baseline = order_date < F.col("start_date")
    in_trial = ~in_baseline & ~order.coalesce_false(order_date > F.col("end_date"))
    baseline_rate = ratio(
        total("sums.value", in_baseline), total("sums.amount", in_baseline)
    )
    return (
        daily_totals.join(assigned_routes, "route_id")
        .unpivot(
            ["route_id", "arm", "start_date", "end_date", order_date],
            [*outcomes],
            "outcome",
            "sums",
        )
        .groupBy("route_id", "arm", F.col("start_date").alias("wave"), "outcome")
        .agg(
            total("sums.shipments", in_trial).cast("bigint").alias("shipments"),
            total("sums.value", in_trial).alias("observed"),
            (total("sums.amount", in_trial) * baseline_rate).alias("expected"),
        )
        .filter(F.col("shipments") > 0)
    )


def _wave_effects(changes: DataFrame) -> DataFrame:
    """Estimate each arm's change from baseline and its variance, per wave and outcome.

    The change is a ratio of sums over routes: relative to expected cost for shipping cost, and
    per shipment for all other outcomes.
    """
    has_baseline = F.col("expected").isNotNull()
    is_cost = F.col("outcome") == "shipping_cost"
    weight = F.when(is_cost, F.col("expected")).when(has_baseline, F.col("shipments"))
    delta = F.col("observed") - F.col("expected")
    route_count = F.count(weight)
    change = ratio(F.sum(delta), F.sum(weight))
    residual_sum_sq = (
        F.sum(delta**2)
        - 2 * change * F.sum(delta * weight)
        + change**2 * F.sum(weight**2)
    )
    # Use Kish's effective sample size, which shrinks when one route is much larger than the rest.
    effective_n = ratio(F.sum(weight) ** 2, F.sum(weight**2))
    dof = F.when(route_count > 1, effective_n - 1)
    variance = ratio(clip_lower(residual_sum_sq, 0.0), F.sum(weight) ** 2) * ratio(
        effective_n, dof
    )
    stats = F.struct(
        route_count.alias("routes"),
        total("shipments", has_baseline).alias("shipments"),
        total("shipments").alias("all_shipments"),
        total("observed", has_baseline).alias("observed"),
        F.sum(weight).alias("base"),
        change.alias("change"),
        variance.alias("variance"),
        ratio(variance**2, dof).alias("doubt"),
    )
    arm_stats = changes.groupBy("outcome", "wave", "arm").agg(stats.alias("figures"))
    return (
        arm_stats.groupBy("outcome", "wave")
        .pivot("arm", list(_ARMS))
        .agg(F.first("figures"))
    )


def air_to_road_trial(routes: DataFrame, shipments: DataFrame) -> DataFrame:
    """Estimate the trial's effect on each outcome of the treatment routes, per wave and overall.

    ``total_effect`` is ``observed`` minus the counterfactual, with a 95% confidence interval; for
    ``by_road`` it is the number of ``moved_shipments``. Unless that number is significantly above
    zero, ``effect_per_moved_shipment`` is null and the cost outcome's ``realised_saving`` is 0.
    Shipments on routes without a baseline, or in waves without control routes, are counted as
    ``uncompared_shipments``.
    """
    treatment, control = map(F.col, _ARMS)
    diff_in_diff = treatment["change"] - control["change"]
    has_both_arms = diff_in_diff.isNotNull()
    variance = treatment["base"] ** 2 * (treatment["variance"] + control["variance"])
    agg_exprs = {
        "treatment_routes": total(treatment["routes"], has_both_arms),
        "control_routes": total(control["routes"], has_both_arms),
        "shipments": total(treatment["shipments"], has_both_arms),
        "all_shipments": total(treatment["all_shipments"]),
        "observed": total(treatment["observed"], has_both_arms),
        "total_effect": F.sum(treatment["base"] * diff_in_diff),
        "variance": F.sum(variance),
        "doubt": F.sum(
            treatment["base"] ** 4 * (treatment["doubt"] + control["doubt"])
        ),
        "single_routes": F.count_if(has_both_arms & variance.isNull()),
    }
    grouping_sets = [("outcome", *grouping) for grouping in rollup("wave")]
    effect = F.col("total_effect")
    std_error = F.col("std_error")
    margin = F.col("margin")
    welch_dof = ratio(F.col("variance") ** 2, "doubt")
    is_road_outcome = F.col("outcome") == "by_road"
    wave_window = Window.partitionBy("wave")
    moved_shipments = F.max(F.when(is_road_outcome, effect)).over(wave_window)
    is_shift_significant = order.coalesce_false(
        F.max(F.when(is_road_outcome, effect > margin)).over(wave_window)
    )
    saving = F.when(is_shift_significant, -effect).otherwise(0.0)
    return (
        aggregate_grouping_sets(
            _wave_effects(route_changes(routes, shipments)), grouping_sets, agg_exprs
        )
        .withColumn(
            "std_error", F.when(F.col("single_routes") == 0, F.sqrt("variance"))
        )
        .withColumn(
            "margin",
            F.when(std_error == 0, 0.0).otherwise(
                _t_critical_975(welch_dof) * std_error
            ),
        )
        .select(
            is_total(),
            F.col("wave").alias("wave_start"),
            "outcome",
            "treatment_routes",
            "control_routes",
            "shipments",
            (F.col("all_shipments") - F.col("shipments")).alias("uncompared_shipments"),
            "observed",
            effect,
            std_error,
            (effect - margin).alias("ci_low"),
            (effect + margin).alias("ci_high"),
            order.coalesce_false(F.abs(effect) > margin).alias("significant"),
            moved_shipments.alias("moved_shipments"),
            F.when(is_shift_significant, ratio(effect, moved_shipments)).alias(
                "effect_per_moved_shipment"
            ),
            F.when(F.col("outcome") == "shipping_cost", saving).alias(
                "realised_saving"
            ),
        )
    )
