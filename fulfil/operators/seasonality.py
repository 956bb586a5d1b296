"""Demand trend, annual seasonality and monthly forecasts.

Two years of history are too few cycles for models that learn seasonality incrementally, so it is
modelled as an explicit index per month. All fits are window aggregates partitioned by series:
millions of series run in parallel, each with one row per period regardless of order volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions.dates import year_month
from fulfil.functions.numeric import (
    clip_lower,
    ratio,
    to_stable_decimal,
    round_to_integer,
)
from fulfil.functions.orders import label
from fulfil.primitives.grouping import aggregate_grouping_sets
from fulfil.primitives.periods import (
    MONTH,
    WEEK,
    Grain,
    fill_gaps,
    build_order_series,
    report_span,
)

WEEKS_PER_YEAR = 52
MONTHS_PER_YEAR = 12

# Dividing by a trend this close to zero would give a meaningless seasonal ratio.
_MIN_USABLE_TREND = 0.001

_SERIES_KEY = ("scope", "series")


def demand_series_by_scope(
    orders: DataFrame, grain: Grain, scopes: Sequence[str]
) -> DataFrame:
    """Build gap-filled demand series for the network and each value of the ``scopes`` columns."""
    period = grain.period_of("order_date").alias("period")
    orders_with_period = orders.select(period, *map(label, scopes), "demand")
    grouping_sets = [("period",), *[("period", scope) for scope in scopes]]
    scope_names = [F.when(F.col(scope).isNotNull(), scope) for scope in scopes]
    totals = aggregate_grouping_sets(
        orders_with_period, grouping_sets, {"demand": F.sum("demand")}
    ).select(
        F.coalesce(*scope_names, F.lit("network")).alias("scope"),
        F.coalesce(*scopes, F.lit(policy.ROLLUP_LABEL)).alias("series"),
        "period",
        "demand",
    )
    return fill_gaps(totals, _SERIES_KEY, grain, report_span())


def seasonal_model(
    monthly_demand: DataFrame,
    keys: Sequence[str] = (),
    holdout: int = 0,
    robust: bool = True,
) -> DataFrame:
    """Add ``trend``, ``seasonal_index`` and ``forecast`` to gap-filled monthly ``demand`` series.

    The trend is a linear least-squares fit excluding the last ``holdout`` months of history. A
    month's index is its mean ratio of demand to trend, normalized so that the indices average 1.

    A sparse series often has a trend that crosses zero. A ``robust`` fit skips months with a
    negative or near-zero trend and falls back to an index of 1; otherwise all months are included
    and division by zero gives null.
    """
    series_window = Window.partitionBy(*keys)
    train_size = (F.col("steps") - holdout).cast("double")
    train_demand = F.when(F.col("step") < train_size, F.col("demand").cast("double"))
    # Doubling the offset from the midpoint makes it an integer, so the sums are exact and a
    # zero trend evaluates to exactly zero.
    offset = 2 * F.col("step") - train_size + 1
    variance_term = train_size * train_size - 1
    demand_sum = F.sum(train_demand).over(series_window)
    weighted_sum = F.sum(offset * train_demand).over(series_window)
    linear_fit = F.when(
        train_size >= 2,
        ratio(
            demand_sum * variance_term + 3 * weighted_sum * offset,
            train_size * variance_term,
        ),
    )

    trend = F.col("trend")
    raw_index = F.col("own_index")
    trend_ratio = ratio(
        train_demand, F.when(trend >= _MIN_USABLE_TREND, trend) if robust else trend
    )
    mean_index = F.avg(F.when(F.col("step") < MONTHS_PER_YEAR, raw_index)).over(
        series_window
    )
    if robust:
        seasonal_index = F.coalesce(
            F.when(mean_index > 0, ratio(raw_index, mean_index)), F.lit(1.0)
        )
    else:
        is_defined = ~F.max(train_demand.isNotNull() & (trend == 0)).over(series_window)
        normalized_index = F.when(raw_index.isNull(), 1.0).otherwise(
            ratio(raw_index, mean_index)
        )
        seasonal_index = F.when(is_defined, normalized_index)
    return (
        monthly_demand.withColumn("trend", linear_fit)
        .withColumn(
            "own_index",
            F.avg(trend_ratio).over(Window.partitionBy(*keys, F.month("period"))),
        )
        .withColumn("seasonal_index", seasonal_index)
        .withColumn("forecast", clip_lower(trend * F.col("seasonal_index"), 0.0))
        .drop("own_index")
    )


def _mape(
    forecast: Column | str, is_scored: Column, keys: Sequence[str] = ()
) -> Column:
    """Compute MAPE over a series' scored months, or null if any month's error is undefined."""
    series_window = Window.partitionBy(*keys)
    abs_pct_error = F.when(is_scored, F.abs(ratio(forecast, "demand") - 1) * 100)
    is_complete = F.count(abs_pct_error).over(series_window) == F.count_if(
        is_scored
    ).over(series_window)
    return F.when(is_complete, F.avg(abs_pct_error).over(series_window))


def _is_held_out(holdout_months: int) -> Column:
    return (F.col("steps") - F.col("step")).between(1, holdout_months)


def _is_future() -> Column:
    return F.col("step") >= F.col("steps")


def forecast_holdout(
    orders: DataFrame, holdout_months: int = policy.HOLDOUT_MONTHS
) -> DataFrame:
    """Backtest seasonal and trend-only forecasts for the network, each category and each region."""
    demand = demand_series_by_scope(orders, MONTH, ["category", "region"])
    is_holdout = _is_held_out(holdout_months)
    trend_only = clip_lower("trend", 0.0)
    return (
        seasonal_model(demand, _SERIES_KEY, holdout=holdout_months)
        .filter(is_holdout & F.col("trend").isNotNull())
        .select(
            *_SERIES_KEY,
            F.col("period").alias("month_start"),
            F.col("demand").alias("actual"),
            "seasonal_index",
            trend_only.alias("trend_forecast"),
            F.col("forecast").alias("seasonal_forecast"),
            _mape("forecast", is_holdout, _SERIES_KEY).alias("seasonal_mape"),
            _mape(trend_only, is_holdout, _SERIES_KEY).alias("trend_mape"),
        )
    )


def demand_forecast(
    orders: DataFrame,
    keys: Sequence[str] = ("product_id",),
    horizon_months: int = policy.FORECAST_MONTHS,
) -> DataFrame:
    """Forecast monthly demand, fitting trend and seasonality separately for each series."""
    demand = build_order_series(
        orders, keys, MONTH, ahead=horizon_months, demand=F.sum("demand")
    )
    return (
        seasonal_model(demand, keys)
        .filter(_is_future() & F.col("trend").isNotNull())
        .select(
            *keys,
            F.col("period").alias("month_start"),
            "trend",
            "seasonal_index",
            F.col("forecast").alias("forecast_demand"),
        )
    )


def network_outlook(
    orders: DataFrame, horizon_months: int = policy.FORECAST_MONTHS
) -> DataFrame:
    """Return actual and forecast monthly network demand as one series, with the holdout MAPE."""
    demand = build_order_series(
        orders, (), MONTH, ahead=horizon_months, demand=F.sum("demand")
    )
    backtest = seasonal_model(demand, holdout=policy.HOLDOUT_MONTHS, robust=False)
    holdout_mape = _mape("forecast", _is_held_out(policy.HOLDOUT_MONTHS))
    demand_with_mape = backtest.select(
        *demand.columns, holdout_mape.alias("holdout_mape")
    )
    return (
        seasonal_model(demand_with_mape, robust=False)
        .select(
            year_month("period").alias("month"),
            _is_future().alias("is_forecast"),
            F.when(~_is_future(), F.col("demand")).alias("actual_demand"),
            F.when(_is_future(), round_to_integer(to_stable_decimal("forecast"))).alias(
                "forecast_demand"
            ),
            "holdout_mape",
        )
        .orderBy("month")
    )


def next_quarter(outlook: DataFrame) -> DataFrame:
    """Return the forecast rows of ``network_outlook``."""
    forecasts = outlook.filter("is_forecast").orderBy("month")
    return forecasts.select(
        F.col("month").alias("forecast_month"), "forecast_demand", "holdout_mape"
    )


def decompose(
    weekly_demand: DataFrame, keys: Sequence[str], cycle_length: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Decompose gap-filled ``demand`` series into ``trend``, ``seasonal`` and ``residual``.

    Uses classical additive decomposition and requires an even ``cycle_length`` and two full cycles.
    The trend is a centred moving average, extrapolated at each end by a linear fit to the nearest
    cycle of averages. By convention, these fits exclude the final average.
    """
    half_cycle = cycle_length // 2
    step = F.col("step")
    demand = F.col("demand").cast("double")
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy(step)
    endpoint_sum = F.lag(demand, half_cycle).over(ordered_window) + F.lead(
        demand, half_cycle
    ).over(ordered_window)
    moving_avg = (
        F.sum(demand).over(ordered_window.rowsBetween(-half_cycle, half_cycle))
        - endpoint_sum / 2
    ) / cycle_length
    last_avg_step = F.col("steps") - 1 - half_cycle

    def extrapolate_trend(in_fit_range: Column) -> Column:
        average = F.when(in_fit_range & (step < last_avg_step), F.col("average"))
        slope = F.regr_slope(average, step)
        intercept = F.regr_intercept(average, step)
        return intercept.over(series_window) + slope.over(series_window) * step

    trend = (
        F.when(step < half_cycle, extrapolate_trend(step < half_cycle + cycle_length))
        .when(
            step > last_avg_step,
            extrapolate_trend(step >= last_avg_step - cycle_length),
        )
        .otherwise(F.col("average"))
    )
    raw_seasonal = F.avg(demand - F.col("trend")).over(
        Window.partitionBy(*keys, step % cycle_length)
    )
    mean_seasonal = F.avg(F.when(step < cycle_length, F.col("swing"))).over(
        series_window
    )
    return (
        weekly_demand.withColumn(
            "average", F.when(F.col("steps") >= 2 * cycle_length, moving_avg)
        )
        .withColumn("trend", trend)
        .withColumn("swing", raw_seasonal)
        .withColumn("seasonal", F.col("swing") - mean_seasonal)
        .withColumn("residual", demand - F.col("trend") - F.col("seasonal"))
        .drop("average", "swing")
    )


def weekly_decomposition(
    orders: DataFrame, scopes: Sequence[str] = ("category",)
) -> DataFrame:
    """Decompose weekly network and per-scope demand into trend, seasonal and residual components."""
    return decompose(demand_series_by_scope(orders, WEEK, scopes), _SERIES_KEY).select(
        *_SERIES_KEY,
        F.col("period").alias("week_end"),
        F.col("demand").alias("observed"),
        "trend",
        "seasonal",
        "residual",
    )
