"""Query plans for demand forecasting and forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession

from fulfil.jobs import reports
from fulfil.operators import daily_forecast, forecast_quality, seasonality
from fulfil.operators.repairs import impute_selected
from fulfil.plans import sql_terms as sql
from fulfil.sources.files import write_csv, write_table
from fulfil.sources.inputs import Inputs
from fulfil.sources.snapshots import publish_snapshot


def _demand_series_sql(unit: str, *scopes: str) -> str:
    keys = {"network": "'ALL'", **{scope: scope for scope in scopes}}
    return " UNION ALL ".join(
        f"SELECT '{scope}' AS scope, * FROM {sql.gap_filled_series(unit, key, 'demand')}"
        for scope, key in keys.items()
    )


# Fit a linear trend and seasonal indices to each series in ``history``; forecast three months.
_PROJECTION = """
lines AS (
    SELECT scope, series, regr_slope(amount, t) AS slope, regr_intercept(amount, t) AS intercept,
           max(t) AS last_t, max(period) AS last_month
    FROM history GROUP BY ALL HAVING count(*) >= 2
), seasons AS (
    SELECT scope, series, month(period) AS month, avg(amount / (intercept + slope * t)) AS own,
           avg(own) OVER (PARTITION BY scope, series) AS typical
    FROM history JOIN lines USING (scope, series)
    WHERE intercept + slope * t >= 0.001 GROUP BY 1, 2, 3
), coming AS (
    SELECT scope, series, (last_month + to_months(k))::DATE AS period, month(period) AS month,
           intercept + slope * (last_t + k) AS trend
    FROM (SELECT *, unnest([1, 2, 3]) AS k FROM lines)
), projection AS (
    SELECT coming.*, CASE WHEN typical > 0 THEN own / typical ELSE 1 END AS seasonal_index,
           greatest(trend * seasonal_index, 0) AS forecast
    FROM coming LEFT JOIN seasons USING (scope, series, month)
)"""


def demand_forecast_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the forecasting job and return next quarter's demand with the model's holdout error."""
    imputed_orders = impute_selected(
        Inputs(spark, data_dir).orders, reports.FORECAST_NUMERIC_COLUMNS
    )
    with publish_snapshot(spark, output_dir, "forecasting") as folder:
        return reports.forecast_reports(imputed_orders, folder)["next_quarter_forecast"]


def demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide monthly demand history and next quarter's forecast as one series."""
    return seasonality.network_outlook(
        impute_selected(Inputs(spark, data_dir).orders, ["demand"])
    )


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare seasonal and trend-only forecasts per series, holding out the last three months."""
    return seasonality.forecast_holdout(Inputs(spark, data_dir).orders)


def _mape_sql(forecast: str) -> str:
    mape = f"avg(100 * abs(actual - {forecast}) / nullif(abs(actual), 0)) OVER own"
    return f"CASE WHEN bool_and(actual <> 0) OVER own THEN {mape} END"


FORECAST_HOLDOUT_SQL = f"""
WITH months AS ({_demand_series_sql("month", "category", "region")}),
     history AS (FROM months WHERE t < n - 3), {_PROJECTION}
SELECT scope, series, period AS month_start, amount::BIGINT AS actual, seasonal_index,
       greatest(trend, 0) AS trend_forecast, forecast AS seasonal_forecast,
       {_mape_sql("seasonal_forecast")} AS seasonal_mape,
       {_mape_sql("trend_forecast")} AS trend_mape
FROM projection JOIN months USING (scope, series, period)
WINDOW own AS (PARTITION BY scope, series)
"""


def product_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write next quarter's monthly demand forecast for each product."""
    forecasts = seasonality.demand_forecast(Inputs(spark, data_dir).orders)
    with publish_snapshot(spark, output_dir, "product_forecasts") as folder:
        return write_table(forecasts, folder)


PRODUCT_DEMAND_FORECAST_SQL = f"""
WITH history AS (SELECT 'product' AS scope, * FROM {sql.gap_filled_series("month", "product_id", "demand")}),
     {_PROJECTION}
SELECT series AS product_id, period AS month_start, trend, seasonal_index,
       forecast AS forecast_demand
FROM projection
"""


def weekly_demand_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose weekly demand into trend, annual seasonality and residual, overall and by category."""
    return seasonality.weekly_decomposition(Inputs(spark, data_dir).orders)


WEEKLY_DEMAND_DECOMPOSITION_SQL = f"""
WITH weeks AS ({_demand_series_sql("week", "category")}), averages AS (
    SELECT scope, series, w.t, w.n, sum(if(abs(w.t - v.t) = 26, 1, 2) * v.amount) / 104 AS average
    FROM weeks w JOIN weeks v USING (scope, series)
    WHERE abs(w.t - v.t) <= 26 AND w.n >= 104 GROUP BY ALL HAVING count(*) = 53
), ends AS (
    SELECT scope, series, early, regr_slope(average, t) AS slope,
           regr_intercept(average, t) AS intercept
    FROM (SELECT *, unnest([true, false]) AS early FROM averages)
    WHERE t < n - 27 AND if(early, t < 78, t >= n - 79) GROUP BY ALL
), trended AS (
    SELECT w.*, coalesce(average, intercept + slope * t) AS trend, t % 52 AS place
    FROM (SELECT *, t < 26 AS early FROM weeks) w
    LEFT JOIN averages USING (scope, series, t) LEFT JOIN ends USING (scope, series, early)
), seasons AS (
    SELECT scope, series, place, avg(amount - trend) AS swing,
           swing - avg(swing) OVER (PARTITION BY scope, series) AS seasonal
    FROM trended GROUP BY 1, 2, 3
)
SELECT scope, series, period + 6 AS week_end, amount::BIGINT AS observed, trend, seasonal,
       amount - trend - seasonal AS residual
FROM trended JOIN seasons USING (scope, series, place)
"""


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of daily demand per warehouse with intervals; backtest on the last four."""
    return daily_forecast.daily_demand_forecast(Inputs(spark, data_dir).orders)


def forecast_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of the planners' forecast error and bias by category."""
    report = forecast_quality.forecast_accuracy(Inputs(spark, data_dir).orders)
    with publish_snapshot(spark, output_dir, "forecast_accuracy") as folder:
        return write_csv(report, folder)


FORECAST_ACCURACY_SQL = f"""
SELECT *, {sql.decimal("100 - mape", 1)} AS accuracy_pct,
       CASE WHEN bias > 0 AND bias = max(bias) OVER () THEN 'most over'
            WHEN bias < 0 AND bias = min(bias) OVER () THEN 'most under' END AS bias_extreme
FROM (SELECT {sql.coalesce_unknown("category")}, count(*) AS total_orders,
             {sql.exact_mean("demand", 2)} AS avg_actual_demand,
             {sql.exact_mean("forecast_demand", 2)} AS avg_forecast_demand,
             {sql.exact_mean(f"abs({sql.ERROR})", 2)} AS mae,
             {sql.exact_mean(sql.FORECAST_ERROR_PCT, 2)} AS mape, {sql.exact_mean(sql.ERROR, 2)} AS bias
      FROM raw_orders GROUP BY 1)
"""


def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the planners' latest forecasts before and after removing historical category bias."""
    return forecast_quality.bias_correction(Inputs(spark, data_dir).orders)


FORECAST_BIAS_CORRECTION_SQL = f"""
WITH known AS (
    SELECT {sql.coalesce_unknown("category")}, demand, forecast_demand, {sql.ERROR} AS miss,
           date_diff('month', {sql.MONTH}, (SELECT max(order_date) FROM raw_orders)) < 3 AS is_test
    FROM raw_orders WHERE miss IS NOT NULL
), learned AS (
    SELECT category, {sql.count("NOT is_test")} AS train_orders,
           coalesce(avg(miss) FILTER (NOT is_test), 0) AS correction
    FROM known GROUP BY 1
), tested AS (
    SELECT *, greatest(forecast_demand - correction, 0) - demand AS new_miss
    FROM known JOIN learned USING (category) WHERE is_test
)
SELECT category, train_orders, count(*) AS test_orders, correction, avg(miss) AS bias_before,
       avg(new_miss) AS bias_after, avg(abs(miss)) AS mae_before, avg(abs(new_miss)) AS mae_after
FROM tested GROUP BY ALL
"""
