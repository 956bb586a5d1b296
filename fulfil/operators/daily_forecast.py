"""Short-term daily demand forecasts per warehouse, with a 95% prediction interval.

Each forecast is the warehouse's exponentially smoothed level multiplied by two seasonal factors:
day of week, and the change in demand over the same dates a year earlier. Both are estimated
across the whole network because individual warehouses are too noisy.

Daily demand is never capped. Instead, each day is smoothly downweighted by its age and by how far
it exceeds all neighbouring days, so that a single flash sale does not become a trend.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil.functions.numeric import clip_lower, coalesce_zero, ratio
from fulfil.primitives.periods import DAY, build_order_series

HORIZON_DAYS = 28

_YEAR_DAYS = 52 * 7
_LEVEL_HALF_LIFE_DAYS = 10
_NOISE_HALF_LIFE_DAYS = 28
_WEEKDAY_HALF_LIFE_DAYS = _YEAR_DAYS

# A day's weight is halved at this multiple of the highest demand on any other day within four weeks.
_SPIKE_RATIO = 3
_NEIGHBOUR_DAYS = 28

# Typical random drift over one horizon, as a fraction of the level. It widens the prediction
# interval, and a prior-year change of this size gets only half weight.
_LEVEL_DRIFT = 0.07

# Strength, in weeks, of the prior that shrinks each weekday factor towards 1.
_WEEKDAY_PRIOR_WEEKS = 12

_NORMAL_975 = 1.96


def daily_demand_forecast(orders: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Backtest the last ``horizon`` days (``holdout``) and forecast the next, per warehouse."""
    level = clip_lower("level", 0.0)
    day = F.col("calendar_date")
    seasonality = F.col("yearly_factor") * F.get("weekday_factors", F.weekday(day))
    margin = _NORMAL_975 * F.sqrt(F.col("variance") + (level * _LEVEL_DRIFT) ** 2)
    estimates = {
        "forecast": level,
        "lower_bound": clip_lower(level - margin, 0.0),
        "upper_bound": level + margin,
    }
    forecast_dates = F.sequence(
        F.date_add("last_seen", 1), F.date_add("last_seen", horizon)
    )
    return (
        _with_network_factors(_fit_statistics(_history(orders, horizon), horizon))
        .withColumn("calendar_date", F.explode(forecast_dates))
        .select(
            "warehouse_id",
            day,
            "phase",
            F.col("actuals")[day].alias("actual"),
            # Round because the last bits of a floating-point sum depend on row order.
            *[
                F.round(expr * seasonality, 4).alias(name)
                for name, expr in estimates.items()
            ],
        )
    )


def _history(orders: DataFrame, horizon: int) -> DataFrame:
    """Build the daily series per warehouse and phase, with ``age`` and outlier weight ``typical``.

    ``age`` is the number of days before the phase's training cutoff, so it is negative for
    held-out days.
    """
    holdout_days = F.when(F.col("phase") == "holdout", horizon).otherwise(0)
    series_window = Window.partitionBy("warehouse_id", "phase").orderBy("step")
    abs_demand = F.abs("seen")
    neighbour_max = F.greatest(
        F.max(abs_demand).over(series_window.rowsBetween(-_NEIGHBOUR_DAYS, -1)),
        F.max(abs_demand).over(series_window.rowsBetween(1, _NEIGHBOUR_DAYS)),
    )
    spike_score = coalesce_zero(ratio(abs_demand, neighbour_max)) / _SPIKE_RATIO
    return (
        build_order_series(orders, ["warehouse_id"], DAY, demand=F.sum("demand"))
        .filter(F.col("steps") >= 2 * horizon)
        .withColumn("phase", F.explode(F.lit(["holdout", "future"])))
        .withColumn("age", F.col("steps") - holdout_days - 1 - F.col("step"))
        .withColumn("seen", F.when(F.col("age") >= 0, F.col("demand")))
        .withColumn("typical", 1 / (1 + spike_score**8))
        .withColumns(
            {
                # Half the squared first difference estimates noise variance, robust to level shifts.
                "noise": (F.col("seen") - F.lag("seen").over(series_window)) ** 2 / 2,
                "typical_pair": F.col("typical") * F.lag("typical").over(series_window),
            }
        )
    )


def _fit_statistics(history: DataFrame, horizon: int) -> DataFrame:
    """Aggregate the history into one row of model statistics per warehouse and phase."""
    age = F.col("age")
    observed = F.col("seen")
    outlier_weight = F.col("typical")
    prior_year_age = age - _YEAR_DAYS

    def decay_weight(age_days: Column, half_life: int) -> Column:
        return F.when(age_days >= 0, F.pow(0.5, age_days / half_life))

    def weighted_mean(value: Column, weight: Column) -> Column:
        return ratio(F.sum(weight * value), F.sum(weight))

    prior_year_weight = outlier_weight * decay_weight(
        prior_year_age, _LEVEL_HALF_LIFE_DAYS
    )
    prior_year_horizon_weight = F.when(
        prior_year_age.between(-horizon, -1), outlier_weight
    )
    noise_weight = F.col("typical_pair") * decay_weight(age, _NOISE_HALF_LIFE_DAYS)
    long_run_weight = outlier_weight * decay_weight(age, _WEEKDAY_HALF_LIFE_DAYS)
    weekday_means = [
        weighted_mean(observed, F.when(F.weekday("period") == n, long_run_weight))
        for n in range(7)
    ]
    # Effective sample size: the equivalent number of days with equal weighted demand.
    weighted_demand = long_run_weight * F.abs(observed)
    effective_days = coalesce_zero(
        ratio(F.sum(weighted_demand) ** 2, F.sum(weighted_demand**2))
    )
    holdout_actuals = F.collect_list(F.when(age < 0, F.struct("period", "demand")))
    return history.groupBy("warehouse_id", "phase").agg(
        F.max(F.when(age >= 0, F.col("period"))).alias("last_seen"),
        weighted_mean(
            observed, outlier_weight * decay_weight(age, _LEVEL_HALF_LIFE_DAYS)
        ).alias("level"),
        weighted_mean(F.col("noise"), noise_weight).alias("variance"),
        weighted_mean(observed, prior_year_weight).alias("then_level"),
        weighted_mean(observed, prior_year_horizon_weight).alias("then_ahead"),
        (F.sum(prior_year_weight) * (1 - 0.5 ** (1 / _LEVEL_HALF_LIFE_DAYS))).alias(
            "then_known"
        ),
        (effective_days / 7).alias("weeks"),
        weighted_mean(observed, long_run_weight).alias("any_day"),
        *[
            weekday_mean.alias(f"weekday_{n}")
            for n, weekday_mean in enumerate(weekday_means)
        ],
        F.map_from_entries(holdout_actuals).alias("actuals"),
    )


def _with_network_factors(stats: DataFrame) -> DataFrame:
    """Add ``yearly_factor`` and ``weekday_factors``, defaulting to 1 if they cannot be estimated.

    The prior-year change is weighted by its size relative to random drift, the history coverage of
    its baseline level, and the similarity between prior-year and current demand levels.
    """
    phase_window = Window.partitionBy("phase")

    def network_ratio(numerator: Column | str, denominator: Column | str) -> Column:
        sums = [
            F.sum(clip_lower(expr, 0.0)).over(phase_window)
            for expr in (numerator, denominator)
        ]
        return F.coalesce(ratio(*sums), F.lit(1.0))

    prior_year_change = F.col("move")
    growth = F.col("growth")
    weeks = F.col("weeks")
    signal_weight = prior_year_change**2 / (prior_year_change**2 + _LEVEL_DRIFT**2)
    level_similarity = (2 * growth / (1 + growth**2)) ** 2
    yearly_weight = (
        signal_weight
        * coalesce_zero(F.avg("then_known").over(phase_window))
        * level_similarity
    )
    weekday_weight = weeks / (weeks + _WEEKDAY_PRIOR_WEEKS)
    weekday_lifts = [network_ratio(f"weekday_{n}", "any_day") - 1 for n in range(7)]
    return stats.withColumns(
        {
            "move": network_ratio("then_ahead", "then_level") - 1,
            "growth": network_ratio("level", "then_level"),
            "weeks": network_ratio(weeks * F.col("any_day"), "any_day"),
        }
    ).withColumns(
        {
            "yearly_factor": 1 + yearly_weight * prior_year_change,
            "weekday_factors": F.array(
                *[1 + weekday_weight * lift for lift in weekday_lifts]
            ),
        }
    )
