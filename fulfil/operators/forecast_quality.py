"""Accuracy metrics and bias correction for the planners' demand forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions import orders as order
from fulfil.functions.aggregates import mean, rounded_mean, row_count, global_window
from fulfil.functions.numeric import clip_lower, coalesce_zero, rounded
from fulfil.primitives.joins import join_lookup_tables
from fulfil.primitives.periods import start_of_last_months
from fulfil.sources.files import materialize


def forecast_accuracy(orders: DataFrame) -> DataFrame:
    """Compute forecast error and bias per category, sorted by descending MAPE.

    The most over-forecast and most under-forecast categories are flagged.
    """
    error = order.forecast_error()
    bias = F.col("bias")
    bias_label = F.when(
        (bias > 0) & (bias == F.max(bias).over(global_window())), "most over"
    ).when((bias < 0) & (bias == F.min(bias).over(global_window())), "most under")
    return (
        orders.withColumn("error_pct", order.forecast_error_pct())
        .groupBy(order.label("category"))
        .agg(
            row_count().alias("total_orders"),
            rounded_mean("demand", 2).alias("avg_actual_demand"),
            rounded_mean("forecast_demand", 2).alias("avg_forecast_demand"),
            rounded_mean(F.abs(error), 2).alias("mae"),
            rounded_mean("error_pct", 2).alias("mape"),
            rounded_mean(error, 2).alias("bias"),
        )
        .withColumns(
            {
                "accuracy_pct": rounded(100 - F.col("mape"), 1),
                "bias_extreme": bias_label,
            }
        )
        .orderBy(F.desc_nulls_last("mape"), "category")
    )


def bias_correction(
    orders: DataFrame, test_months: int = policy.HOLDOUT_MONTHS
) -> DataFrame:
    """Fit a per-category bias correction on earlier orders and evaluate it on the holdout months."""
    error = order.forecast_error()
    observations = orders.dropna(subset=["demand", "forecast_demand"]).withColumn(
        "category", order.label("category")
    )
    is_test = F.col("order_date") >= start_of_last_months(orders, test_months)
    category_bias = materialize(
        observations.filter(~is_test)
        .groupBy("category")
        .agg(row_count().alias("train_orders"), mean(error).alias("correction")),
        "forecast-bias",
    )
    corrected_forecast = clip_lower(
        F.col("forecast_demand") - coalesce_zero("correction"), 0
    )
    corrected_error = corrected_forecast - F.col("demand")
    return (
        join_lookup_tables(observations.filter(is_test), {"category": category_bias})
        .groupBy("category")
        .agg(
            coalesce_zero(F.max("train_orders")).alias("train_orders"),
            row_count().alias("test_orders"),
            coalesce_zero(F.max("correction")).alias("correction"),
            mean(error).alias("bias_before"),
            mean(corrected_error).alias("bias_after"),
            mean(F.abs(error)).alias("mae_before"),
            mean(F.abs(corrected_error)).alias("mae_after"),
        )
    )
