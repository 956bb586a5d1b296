"""Late delivery and return risk models, using features available at order time.

Both are logistic regressions, trained on earlier orders and scored on the latest months. The
features have low cardinality, so one pass aggregates the training orders into weighted rows and
the solver never rescans the orders. Scoring is a plain column expression.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions import orders as order
from fulfil.functions.aggregates import row_count, total
from fulfil.functions.numeric import clip_lower, clip, coalesce_zero, ratio
from fulfil.operators.delivery import expected_reliability
from fulfil.operators.features import delivered_orders
from fulfil.operators.suppliers import is_return_prone, return_risk
from fulfil.primitives.joins import join_lookup_tables
from fulfil.primitives.periods import start_of_last_months
from fulfil.sources.files import materialize

PEAK_MONTHS = (11, 12)

# Keeps the coefficients finite under perfect separation or collinear features.
_L2_REG_PARAM = 1e-4

# Probabilities are quantized to this many steps and clipped to exclude 0 and 1 for finite log loss.
_RESOLUTION = 100_000


def late_delivery_scores(
    orders: DataFrame, warehouses: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the SLA breach probability and actual outcome for each holdout delivery.

    The main feature is slack: the SLA minus planned warehouse processing time and transit time
    for the transport mode. Piecewise linear terms at a few knots let its effect saturate.
    """
    lookup_tables = {
        "warehouse_id": warehouses.select("warehouse_id", "avg_processing_days"),
        "carrier": carriers,
    }
    labelled_orders = delivered_orders(orders).filter(order.delay_days().isNotNull())
    transit_days = ratio("distance_km", order.lookup_by_mode(policy.KM_PER_DAY))
    slack_days = (
        order.sla_days()
        - coalesce_zero("avg_processing_days")
        - coalesce_zero(transit_days)
    )
    slack = F.col("slack")
    examples = join_lookup_tables(labelled_orders, lookup_tables).withColumns(
        {"is_late": order.is_late(), "slack": F.rint(clip(slack_days, -6, 9) * 4) / 4}
    )
    features = {
        "slack": slack,
        **{
            f"slack_bend_{i}": clip_lower(slack, knot)
            for i, knot in enumerate((-1, 1, 3))
        },
        **{
            f"by_{mode}": F.col("transportation_mode") == mode
            for mode in ("Air", "Rail", "Sea")
        },
        "unreliability": 1 - expected_reliability(),
        "peak_season": F.month("order_date").isin(*PEAK_MONTHS),
        "unknown_distance": F.isnull("distance_km"),
        "unknown_warehouse": F.isnull("avg_processing_days"),
        "unknown_carrier": F.isnull("reliability_modifier"),
    }
    return _train_and_score(
        orders, examples, "is_late", features, "late_probability"
    ).select("order_id", "is_late", "late_probability")


def return_scores(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Predict the return probability of each holdout delivery, alongside the rule-based risk.

    The model calibrates the rule's inputs; the square root term lets the log odds grow sublinearly.
    """
    labelled_orders = delivered_orders(orders).filter(
        F.col("return_flag").isin("Yes", "No")
    )
    defect_rates = suppliers.select("supplier_id", "defect_rate")
    examples = join_lookup_tables(
        labelled_orders, {"supplier_id": defect_rates}
    ).withColumns({"is_returned": order.is_returned(), "rule_risk": return_risk()})
    features = {
        "risk": F.col("rule_risk"),
        "risk_root": F.sqrt("rule_risk"),
        "return_prone": is_return_prone(),
        "unknown_supplier": F.isnull("defect_rate"),
    }
    return _train_and_score(
        orders, examples, "is_returned", features, "return_probability"
    ).select("order_id", "is_returned", "rule_risk", "return_probability")


def _train_and_score(
    orders: DataFrame,
    examples: DataFrame,
    label_column: str,
    features: Mapping[str, Column],
    output_column: str,
) -> DataFrame:
    """Train on earlier examples and return the holdout examples with predicted probabilities."""
    numeric_features = {
        name: coalesce_zero(value.cast("double")) for name, value in features.items()
    }
    is_holdout = F.col("order_date") >= start_of_last_months(
        orders, policy.HOLDOUT_MONTHS
    )
    log_odds = _fit_log_odds(
        examples.filter(~is_holdout), label_column, numeric_features
    )
    scaled_probability = clip(
        F.rint(_RESOLUTION / (1 + F.exp(-log_odds))), 1, _RESOLUTION - 1
    )
    return examples.filter(is_holdout).withColumn(
        output_column, scaled_probability / _RESOLUTION
    )


def _fit_log_odds(
    training_data: DataFrame, label_column: str, features: Mapping[str, Column]
) -> Column:
    """Fit the model and return its log odds expression, or 0 if the training data is empty."""
    weighted_examples = materialize(
        training_data.groupBy(
            F.col(label_column).cast("double").alias("label"),
            *[value.alias(name) for name, value in features.items()],
        ).agg(row_count().alias("orders")),
        "training-cells",
    )
    if weighted_examples.isEmpty():
        return F.lit(0.0)
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        weighted_examples
    )
    model = LogisticRegression(weightCol="orders", regParam=_L2_REG_PARAM).fit(vectors)
    terms = zip(model.coefficients.toArray().tolist(), features.values(), strict=True)
    return sum(
        (coefficient * value for coefficient, value in terms), F.lit(model.intercept)
    )


def evaluate_scores(
    scores: DataFrame, label_column: str, probability_column: str
) -> DataFrame:
    """Compute ROC AUC and log loss from the label counts at each distinct probability.

    The probabilities are quantized, which bounds the number of rows in the ranking window.
    """
    probability = F.col(probability_column)
    positives = F.col("hits")
    negatives = F.col("misses")
    negatives_below = F.sum(negatives).over(Window.orderBy(probability)) - negatives / 2
    log_likelihood = F.sum(
        positives * F.log(probability) + negatives * F.log1p(-probability)
    )
    mean_negatives_below = ratio(
        F.sum(positives * F.col("misses_below")), F.sum(positives)
    )
    scored_count = total(positives + negatives)
    return (
        scores.groupBy(probability_column)
        .agg(
            F.count_if(label_column).alias("hits"),
            F.count_if(~F.col(label_column)).alias("misses"),
        )
        .withColumn("misses_below", negatives_below)
        .agg(
            scored_count.alias("scored_orders"),
            ratio(F.sum(positives), scored_count).alias("outcome_rate"),
            ratio(mean_negatives_below, F.sum(negatives)).alias("auc"),
            ratio(-log_likelihood, scored_count).alias("log_loss"),
        )
    )
