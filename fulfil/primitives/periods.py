"""Gap-filled time series over the date range of the order history."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulfil.functions.aggregates import global_window
from fulfil.functions.dates import month_start, week_end
from fulfil.functions.numeric import operand, coalesce_zero


class Grain(NamedTuple):
    """A time grain: functions to map a date to its period, count periods and add periods."""

    period_of: Callable[[Column | str], Column]
    between: Callable[[Column, Column], Column]
    after: Callable[[Column, Column], Column]


DAY = Grain(operand, lambda start, end: F.datediff(end, start), F.date_add)
WEEK = Grain(
    week_end,
    lambda start, end: (F.datediff(end, start) / 7).cast("int"),
    lambda start, weeks: F.date_add(start, weeks * 7),
)
MONTH = Grain(
    month_start,
    lambda start, end: 12 * (F.year(end) - F.year(start))
    + F.month(end)
    - F.month(start),
    F.add_months,
)


def order_span(orders: DataFrame) -> Column:
    """Return a scalar subquery for the ``first`` and ``last`` order date, scanning one column."""
    bounds = F.struct(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    return orders.agg(bounds).scalar()


def report_span() -> Column:
    """Return a small report's own period range, avoiding the extra scan in ``order_span``."""
    first, last = (agg_fn("period").over(global_window()) for agg_fn in (F.min, F.max))
    return F.struct(first.alias("first"), last.alias("last"))


def count_days_spanned(orders: DataFrame) -> Column:
    """Count the days from the first to the last order date, inclusive."""
    return orders.agg(F.datediff(F.max("order_date"), F.min("order_date")) + 1).scalar()


def start_of_last_months(orders: DataFrame, months: int) -> Column:
    """Return the first day of the trailing ``months`` calendar months, as of the latest order.

    The result is a literal, so the train and test scans can each prune the other's files.
    """
    (start,) = orders.agg(
        F.add_months(month_start(F.max("order_date")), 1 - months)
    ).first()
    return F.lit(start).cast("date")


def fill_gaps(
    totals_df: DataFrame,
    keys: Sequence[str],
    grain: Grain,
    span: Column,
    ahead: int = 0,
) -> DataFrame:
    """Fill each series with a row for every period in ``span``, plus ``ahead`` future periods.

    ``totals_df`` has one row per key and ``period``; its other columns are 0 in the added rows.
    ``step`` is the zero-based period index, and ``steps`` is the number of periods in the span.
    Each row is exploded to cover the gap after it, which avoids a join with a calendar table.
    """
    value_cols = [
        column for column in totals_df.columns if column not in (*keys, "period")
    ]
    first_period = grain.period_of(F.col("_span.first"))
    series_window = Window.partitionBy(*keys).orderBy("_own_step")
    source_step = F.col("_own_step")
    return (
        totals_df.withColumn("_span", span)
        .withColumns(
            {
                "_own_step": grain.between(first_period, F.col("period")),
                "steps": grain.between(
                    first_period, grain.period_of(F.col("_span.last"))
                )
                + 1,
            }
        )
        .withColumns(
            {
                "_from": F.when(
                    F.lag(source_step).over(series_window).isNull(), 0
                ).otherwise(source_step),
                "_until": F.coalesce(
                    F.lead(source_step).over(series_window), F.col("steps") + ahead
                ),
            }
        )
        .withColumn("step", F.explode(F.sequence("_from", F.col("_until") - 1)))
        .select(
            *keys,
            grain.after(first_period, F.col("step")).alias("period"),
            "step",
            "steps",
            *[
                coalesce_zero(F.when(F.col("step") == source_step, F.col(c))).alias(c)
                for c in value_cols
            ],
        )
    )


def build_order_series(
    orders: DataFrame,
    keys: Sequence[str],
    grain: Grain,
    ahead: int = 0,
    **aggregates: Column
) -> DataFrame:
    """Aggregate orders by key and order date period, filling missing periods with 0."""
    sparse_df = orders.groupBy(
        *keys, grain.period_of("order_date").alias("period")
    ).agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return fill_gaps(
        sparse_df, keys, grain, order_span(orders) if keys else report_span(), ahead
    )
