"""Supplier quality: master data attributes compared with actual returns.

Orders are attributed to the supplier that fulfilled them, which may differ from the catalogue's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions.aggregates import mean, global_window
from fulfil.functions.numeric import clip, coalesce_zero, percent, ratio, rounded
from fulfil.functions.orders import coalesce_false, label
from fulfil.operators.measures import evaluate


def is_return_prone() -> Column:
    return coalesce_false(F.col("category").isin(*policy.RETURN_PRONE_CATEGORIES))


def return_risk() -> Column:
    """Compute heuristic return risk: the defect rate plus an uplift for return-prone categories."""
    uplift = F.when(is_return_prone(), policy.RETURN_PRONE_RISK_UPLIFT)
    risk = coalesce_zero("defect_rate") + coalesce_zero(uplift)
    return rounded(clip(risk, 0, policy.MAX_RETURN_RISK), 4)


def return_rates(orders: DataFrame, suppliers: DataFrame, top: int = 10) -> DataFrame:
    """List the suppliers with the highest return rates, with their master data quality metrics."""
    return (
        evaluate(orders, ["total_orders", "returns"], by=["supplier_id"])
        .join(suppliers, "supplier_id")
        .select(
            "supplier_id",
            "supplier_name",
            "reliability_score",
            "defect_rate",
            "avg_lead_time_days",
            F.col("total_orders").alias("orders_supplied"),
            percent("returns", "total_orders", 2).alias("return_rate_pct"),
        )
        .orderBy(F.desc("return_rate_pct"), "supplier_id")
        .limit(top)
    )


def scorecard(
    orders: DataFrame,
    suppliers: DataFrame,
    top_n_by_volume: int = 10,
    return_group_size: int = 5,
) -> DataFrame:
    """Compute volume and return rate per supplier, flagging the largest, best and worst."""
    measures = ["total_orders", "valid_orders", "return_rate"]
    has_valid_orders = F.col("valid_orders") > 0
    volume_rank = F.row_number().over(
        global_window().orderBy(F.desc("total_orders"), "supplier_id")
    )
    rate_rank = F.row_number().over(
        global_window().orderBy(~has_valid_orders, "return_rate", "supplier_id")
    )
    reverse_rank = F.count_if(has_valid_orders).over(global_window()) - rate_rank
    return_group = F.when(rate_rank <= return_group_size, "best").when(
        reverse_rank < return_group_size, "worst"
    )
    return (
        suppliers.join(
            evaluate(orders, measures, by=["supplier_id"]), "supplier_id", "left"
        )
        .fillna(0, measures)
        .select(
            *suppliers.columns,
            "total_orders",
            "return_rate",
            ((F.col("total_orders") > 0) & (volume_rank <= top_n_by_volume)).alias(
                "top_by_volume"
            ),
            F.when(has_valid_orders, return_group).alias("return_group"),
        )
    )


def return_correlation(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each supplier attribute with the actual return rate."""
    attributes = ["defect_rate", "avg_lead_time_days", "reliability_score"]
    rates = evaluate(orders, ["total_orders", "returns"], by=["supplier_id"]).select(
        "supplier_id", ratio("returns", "total_orders").alias("rate")
    )
    rate = F.col("rate")

    def build_correlation_stats(attribute: str) -> Column:
        paired_value = F.when(rate.isNotNull(), F.col(attribute))
        has_variance = (F.min(paired_value) < F.max(paired_value)) & (
            F.min(rate) < F.max(rate)
        )
        pearson = ratio(
            F.covar_pop(paired_value, rate),
            F.stddev_pop(paired_value) * F.stddev_pop(rate),
        )
        return F.struct(
            F.lit(attribute).alias("attribute"),
            mean(attribute).alias("overall_mean"),
            F.count(rate).alias("suppliers"),
            F.when(has_variance, pearson).alias("correlation"),
        )

    return (
        suppliers.join(rates, "supplier_id", "left")
        .agg(F.array(*map(build_correlation_stats, attributes)).alias("findings"))
        .select(F.inline("findings"))
    )


def return_risk_check(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compare returns predicted by ``return_risk`` with actuals, per supplier and category."""
    expected_returns = F.col("total_orders") * F.col("return_risk")
    return (
        evaluate(
            orders, ["total_orders", "returns"], by=["supplier_id", label("category")]
        )
        .join(suppliers, "supplier_id")
        .withColumn("return_risk", return_risk())
        .select(
            "supplier_id",
            "category",
            "return_risk",
            F.col("total_orders").alias("orders"),
            rounded(expected_returns, 4).alias("expected_returns"),
            F.col("returns").alias("actual_returns"),
            rounded(F.col("returns") - expected_returns, 4).alias("excess_returns"),
        )
    )
