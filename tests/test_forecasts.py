"""Tests for forecasts against reference series and holdout data."""

import math
from datetime import date, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from fulfil.operators import seasonality
from fulfil.operators.daily_forecast import daily_demand_forecast
from fulfil.plans.forecasts import demand_forecast_reports, demand_outlook
from fulfil.sources.inputs import Inputs
from tests.builders import make_df, read_input_rows, order, collect_sorted_rows
from tests.comparison import assert_same_rows

# Two years of a retailer's monthly demand, with the expected forecast and holdout error.
KNOWN_DEMAND = [
    *(214400, 467665, 620596, 666631, 717759, 690225),
    *(741253, 748247, 724012, 743877, 879562, 799470),
    *(672193, 639861, 753765, 731339, 777530, 712425),
    *(774729, 752473, 727617, 765358, 880004, 798310),
]
KNOWN_FORECAST = {"2026-01": 561380, "2026-02": 726991, "2026-03": 903845}
KNOWN_MAPE = 17.94


def make_monthly_demand_df(spark, demands):
    rows = [
        order(order_date=date(2024 + month // 12, month % 12 + 1, 15), demand=demand)
        for month, demand in enumerate(demands)
    ]
    return make_df(spark, rows)


def every(step_days, spark, demands):
    start = date(2023, 1, 2)
    rows = [
        order(order_date=start + timedelta(step_days * i), demand=d)
        for i, d in enumerate(demands)
    ]
    return make_df(spark, rows)


def forecast_next_quarter(spark, demands):
    outlook = seasonality.network_outlook(make_monthly_demand_df(spark, demands))
    return seasonality.next_quarter(outlook).collect()


def test_reference_series_produces_expected_forecast(spark):
    rows = forecast_next_quarter(spark, KNOWN_DEMAND)
    assert {row.forecast_month: row.forecast_demand for row in rows} == KNOWN_FORECAST
    assert rows[0].holdout_mape == pytest.approx(KNOWN_MAPE, abs=0.005)


def reference_forecast(demands):
    """Forecast three months in NumPy using a least-squares trend and seasonal indices."""
    steps = np.arange(len(demands) + 3)
    trend = np.polynomial.Polynomial.fit(steps[:-3], demands, 1)(steps)
    seasonal_indices = np.array(
        [np.mean((demands / trend[:-3])[month::12]) for month in range(12)]
    )
    return np.maximum(
        trend * seasonal_indices[steps % 12] / seasonal_indices.mean(), 0
    )[-3:]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("query", [demand_outlook, demand_forecast_reports])
def test_network_forecast_matches_numpy_reference(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    orders = read_input_rows(data_dir, "raw_orders")
    non_null_demands = [row["demand"] for row in orders if row["demand"] is not None]
    fill_value = median(non_null_demands)
    months = np.array(
        [12 * row["order_date"].year + row["order_date"].month for row in orders]
    )
    weights = [fill_value if row["demand"] is None else row["demand"] for row in orders]
    demands = np.bincount(months - months.min(), weights)

    forecasts = sorted(
        query(spark, data_dir).filter("forecast_demand IS NOT NULL").collect()
    )
    assert [row.forecast_demand for row in forecasts] == list(
        reference_forecast(demands).round()
    )
    errors = abs(reference_forecast(demands[:-3]) / demands[-3:] - 1)
    assert forecasts[0].holdout_mape == pytest.approx(100 * errors.mean())


@pytest.mark.parametrize(
    ("demands", "forecast", "mape"),
    [
        ([5], [None] * 3, None),
        ([10, 20, 30, 40], [50, 60, 70], None),
        ([10, 20, 30, 40, 50], [60, 70, 80], 0),
        ([50, 40, 30, 20, 10], [0, 0, 0], 0),
        ([0, 10, 20, 30, 40], [None] * 3, None),
    ],
    ids=[
        "one month",
        "too short to validate",
        "rising",
        "falling",
        "trend through zero",
    ],
)
def test_short_and_degenerate_series(spark, demands, forecast, mape):
    rows = forecast_next_quarter(spark, demands)
    assert [row.forecast_demand for row in rows] == forecast
    assert [row.holdout_mape for row in rows] == [mape] * 3


def test_seasonal_index_defaults_to_one_for_unobserved_months(spark):
    forecast = seasonality.demand_forecast(
        make_monthly_demand_df(spark, [9, 1, 7, 3, 8, 2, 6, 4, 5])
    )
    assert [row.seasonal_index for row in forecast.collect()] == [1.0] * 3


def test_decomposition_recovers_trend_and_seasonality(spark):
    seasonal = [round(300 * math.sin(2 * math.pi * week / 52)) for week in range(156)]
    trend = [1000 + 5 * week for week in range(156)]
    orders = every(7, spark, map(sum, zip(trend, seasonal, strict=True)))
    weeks = collect_sorted_rows(
        seasonality.weekly_decomposition(orders, ()), "week_end"
    )
    assert weeks[0]["week_end"] == date(2023, 1, 8)
    assert [week["trend"] for week in weeks] == pytest.approx(trend)
    assert [week["seasonal"] for week in weeks] == pytest.approx(seasonal, abs=1e-6)
    assert [week["residual"] for week in weeks] == pytest.approx([0] * 156, abs=1e-6)


def test_decomposition_requires_two_years_of_history(spark):
    weeks = seasonality.weekly_decomposition(every(7, spark, [1] * 103), ())
    assert (
        weeks.select("observed", "trend", "seasonal").collect()
        == [(1, None, None)] * 103
    )


@pytest.mark.parametrize("rush", [None, date(2024, 12, 15), date(2024, 12, 1)], ids=str)
@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_daily_forecast_meets_holdout_accuracy_thresholds(spark, request, folder, rush):
    orders = Inputs(spark, request.getfixturevalue(folder)).orders
    if rush:
        skewed_date = F.when(F.crc32("order_id") % 3 == 0, rush).otherwise(
            F.col("order_date")
        )
        orders = orders.withColumn("order_date", skewed_date)
    check_daily_holdout(orders)


def check_daily_holdout(orders):
    rows = daily_demand_forecast(orders).collect()
    holdout = [row for row in rows if row.phase == "holdout"]
    holdout_start = min(row.calendar_date for row in holdout)
    lookback_orders = orders.filter(
        F.datediff(F.lit(holdout_start), "order_date").between(1, 28)
    )
    baseline = dict(
        lookback_orders.groupBy("warehouse_id").agg(F.sum("demand") / 28).collect()
    )
    baseline_mae = fmean(
        abs(r.actual - (baseline.get(r.warehouse_id) or 0)) for r in holdout
    )

    assert (
        len(rows)
        == 2 * len(holdout)
        == 56 * orders.select("warehouse_id").distinct().count()
    )
    assert all(
        0 <= r.lower_bound <= r.forecast <= r.upper_bound < math.inf for r in rows
    )
    assert all((row.actual is None) == (row.phase == "future") for row in rows)
    assert fmean(abs(r.actual - r.forecast) for r in holdout) < 1.05 * baseline_mae
    assert fmean(r.lower_bound <= r.actual <= r.upper_bound for r in holdout) > 0.9
    assert fmean(r.upper_bound - r.lower_bound for r in holdout) < 6 * baseline_mae


def test_daily_holdout_has_no_data_leakage(spark):
    def forecast_holdout(holdout_demands):
        history = [day * 37 % 23 - 3 for day in range(500)]
        forecast = daily_demand_forecast(every(1, spark, history + holdout_demands))
        return forecast.filter("phase = 'holdout'").drop("actual")

    assert_same_rows(forecast_holdout([0] * 28), forecast_holdout([9000] * 28))


def test_daily_forecast_is_robust_to_single_outlier(spark):
    forecast = daily_demand_forecast(every(1, spark, [10] * 400 + [90_000] + [10] * 30))
    assert {row.forecast for row in forecast.collect()} == {10}


@pytest.mark.parametrize(("days", "rows"), [(55, 0), (56, 56)])
def test_daily_forecast_requires_eight_weeks_of_history(spark, days, rows):
    forecast = daily_demand_forecast(every(1, spark, [None] * days))
    assert (
        forecast.select("lower_bound", "forecast", "upper_bound").collect()
        == [(0, 0, 0)] * rows
    )


def test_new_warehouse_gets_forecast_and_prediction_interval(spark):
    history = every(1, spark, [10] * 730)
    (max_date,) = history.agg(F.max("order_date")).first()
    new_rows = [
        order(warehouse_id="W2", order_date=max_date - timedelta(n), demand=500)
        for n in range(3)
    ]
    forecast = daily_demand_forecast(history.union(make_df(spark, new_rows)))
    rows = forecast.filter("warehouse_id = 'W2' AND phase = 'future'").collect()
    # The last three days account for 1 - 0.5 ** 0.3 of the weight in the smoothed level.
    assert fmean(row.forecast for row in rows) == pytest.approx(
        500 * (1 - 0.5**0.3), rel=0.02
    )
    assert all(0 < row.forecast < row.upper_bound - 30 for row in rows)
