"""Aggregate expressions. Sums and means ignore nulls."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from fulfil.functions.numeric import operand, coalesce_zero, ratio, rounded_ratio


def row_count() -> Column:
    return F.count("*")


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``; return 0 if there are no non-null values."""
    return coalesce_zero(
        F.sum(value if where is None else F.when(where, operand(value)))
    )


def mean(value: Column | str) -> Column:
    """Return the unrounded mean. ``avg`` would limit a decimal result to the input scale plus 4."""
    return ratio(F.sum(value), F.count(value))


def rounded_mean(value: Column | str, scale: int) -> Column:
    return rounded_ratio(F.sum(value), F.count(value), scale)


def latest_order_value(value: Column | str) -> Column:
    """Return ``value`` from the group's latest order, breaking date ties by order id."""
    return F.max_by(value, F.struct("order_date", "order_id"))


def global_window() -> WindowSpec:
    """Return an unpartitioned window for computing shares and ranks over an aggregated report.

    It runs in a single task and avoids a second scan of the orders. Use it only for results with
    one row per carrier, region, category, warehouse, supplier or calendar period. For orders,
    products or customers, use ``fulfil.primitives.sequences``.
    """
    return Window.partitionBy()
