"""Supplier quality and returns queries."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.jobs import reports
from fulfil.operators import risk_models, suppliers
from fulfil.plans import sql_terms as sql
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot

_RETURN_COUNT = sql.count(sql.RETURNED)


def supplier_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 suppliers with the highest return rates."""
    inputs = Inputs(spark, data_dir)
    return suppliers.return_rates(inputs.orders, inputs.suppliers)


SUPPLIER_RETURN_RATES_SQL = f"""
SELECT supplier_id, supplier_name, reliability_score, defect_rate, avg_lead_time_days,
       count(*) AS orders_supplied, {sql.percent(_RETURN_COUNT, "count(*)", 2)} AS return_rate_pct
FROM dim_suppliers JOIN raw_orders USING (supplier_id) GROUP BY ALL ORDER BY 7 DESC, 1 LIMIT 10
"""


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order volume and return rate per supplier, flagging the largest, best and worst."""
    inputs = Inputs(spark, data_dir)
    return suppliers.scorecard(inputs.orders, inputs.suppliers)


SUPPLIER_SCORECARD_SQL = f"""
WITH card AS (
    SELECT s.*, count(order_id) AS total_orders, count(order_id) FILTER ({sql.VALID}) AS valid,
           {sql.ratio_or_zero(_RETURN_COUNT, "valid")} AS return_rate
    FROM dim_suppliers s LEFT JOIN raw_orders USING (supplier_id) GROUP BY 1, 2, 3, 4, 5
), largest AS (
    SELECT supplier_id FROM card WHERE total_orders > 0 ORDER BY total_orders DESC, 1 LIMIT 10
), best AS (SELECT supplier_id FROM card WHERE valid > 0 ORDER BY return_rate, 1 LIMIT 5
), worst AS (SELECT supplier_id FROM card WHERE valid > 0 ORDER BY return_rate DESC, 1 DESC LIMIT 5)
SELECT * EXCLUDE valid, supplier_id IN (FROM largest) AS top_by_volume,
       CASE WHEN supplier_id IN (FROM best) THEN 'best'
            WHEN supplier_id IN (FROM worst) THEN 'worst' END AS return_group
FROM card
"""


def supplier_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each supplier attribute and the observed return rate."""
    inputs = Inputs(spark, data_dir)
    return suppliers.return_correlation(inputs.orders, inputs.suppliers)


SUPPLIER_RETURN_CORRELATION_SQL = f"""
WITH rated AS (
    SELECT s.*, {sql.ratio(_RETURN_COUNT, "count(order_id)")} AS rate
    FROM dim_suppliers s LEFT JOIN raw_orders USING (supplier_id) GROUP BY ALL
)
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS attribute, avg({name})::DOUBLE AS overall_mean, count(rate) AS suppliers,
               nullif(corr({name}, rate), 'NaN') AS correlation FROM rated"""
    for name in ("defect_rate", "avg_lead_time_days", "reliability_score")
)


def return_risk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual returns with those expected from supplier defect rate and category."""
    inputs = Inputs(spark, data_dir)
    return suppliers.return_risk_check(inputs.orders, inputs.suppliers)


RETURN_RISK_CHECK_SQL = f"""
WITH rated AS (
    SELECT *, defect_rate + if(category IN ('Apparel', 'Electronics'), 0.02, 0) AS unbounded,
           least(greatest(unbounded, 0), 0.25)::DECIMAL(24, 4) AS return_risk
    FROM raw_orders JOIN dim_suppliers USING (supplier_id)
)
SELECT supplier_id, {sql.coalesce_unknown("category")}, return_risk, count(*) AS orders,
       sum(return_risk)::DECIMAL(24, 4) AS expected_returns, {_RETURN_COUNT} AS actual_returns,
       (actual_returns - expected_returns)::DECIMAL(24, 4) AS excess_returns
FROM rated GROUP BY 1, 2, 3
"""


def return_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict return probability for recent deliveries and write the model evaluation reports."""
    inputs = Inputs(spark, data_dir)
    with publish_snapshot(spark, output_dir, "return_model") as snapshot_dir:
        scores = risk_models.return_scores(inputs.orders, inputs.suppliers)
        return reports.model_reports(
            scores, "is_returned", "return_probability", snapshot_dir
        )["scores"]
