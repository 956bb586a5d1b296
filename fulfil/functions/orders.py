"""Per-order expressions for status, on-time delivery, profit, service level and forecast error.

Every expression reads only the columns of the raw extract, so the same report runs on raw
orders, cleaned orders, the star schema's fact table or the change feed.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from fulfil import policy
from fulfil.functions.numeric import clip_lower, map_lookup, percent, ratio, rounded


def label(column: str) -> Column:
    """Replace nulls in a string column with 'Unknown' for display in reports."""
    return F.coalesce(column, F.lit(policy.UNKNOWN)).alias(column)


def labels(*columns: str) -> list[Column]:
    return [label(column) for column in columns]


def coalesce_false(condition: Column) -> Column:
    """Treat a null condition as false."""
    return F.coalesce(condition, F.lit(False))


def lookup_by_mode(mapping: Mapping[str, Any]) -> Column:
    """Look up the order's transportation mode in ``mapping``; return null for unmapped modes."""
    return map_lookup("transportation_mode", mapping)


def has_status(*statuses: str) -> Column:
    """Return a status predicate that is never null and can be pushed down to Parquet scans."""
    status = F.col("order_status")
    return status.isNotNull() & status.isin(*statuses)


def is_cancelled() -> Column:
    return has_status("Cancelled")


def is_valid() -> Column:
    """Return true for non-cancelled orders, including those with an unknown status."""
    return ~is_cancelled()


def is_delivered() -> Column:
    return has_status(*policy.DELIVERED_STATUSES)


def is_returned() -> Column:
    return F.col("return_flag").eqNullSafe("Yes")


def processing_days() -> Column:
    return F.datediff("ship_date", "order_date")


def transit_days() -> Column:
    return F.datediff("delivery_date", "ship_date")


def delivery_days() -> Column:
    return F.datediff("delivery_date", "order_date")


def sla_days() -> Column:
    return lookup_by_mode(policy.SLA_DAYS)


def delay_days() -> Column:
    """Return days past the SLA, or null if the order is undelivered or lacks a date or an SLA."""
    return F.when(is_delivered(), clip_lower(delivery_days() - sla_days(), 0))


def is_late() -> Column:
    """Return true if delivered after the SLA. The carrier's late flag is deliberately ignored."""
    return is_delivered() & coalesce_false(delivery_days() > sla_days())


def is_on_time() -> Column:
    return is_delivered() & ~coalesce_false(delivery_days() > sla_days())


def late_flag() -> Column:
    return F.when(is_late(), "Yes").otherwise("No")


def is_perfect() -> Column:
    """Return true if delivered on time and explicitly flagged as not returned."""
    return is_on_time() & F.col("return_flag").eqNullSafe("No")


def total_cost() -> Column:
    return F.col("procurement_cost") + F.col("shipping_cost") + F.col("warehouse_cost")


def profit() -> Column:
    """Return price minus total cost, rounded to cents as imputed medians can have 3 decimals."""
    return (F.col("selling_price") - total_cost()).cast("decimal(17,2)")


def _percent_of_positive(value: Column, base: str) -> Column:
    """Return ``value`` as a percentage of a positive ``base``, else 0. Null values stay null."""
    return F.when(F.col(base) > 0, percent(value, base, 2)).when(
        value.isNotNull(), rounded(0, 2)
    )


def margin_pct() -> Column:
    return _percent_of_positive(profit(), "selling_price")


def fill_rate() -> Column:
    """Return the fraction of the ordered quantity issued; zero-quantity orders count as filled.

    The denominator is the order quantity, since ``demand`` includes other uses of the same stock.
    """
    issued = F.col("stock_issued")
    quantity = F.col("order_quantity")
    has_shortfall = (quantity > 0) & (issued < quantity)
    has_quantities = issued.isNotNull() & quantity.isNotNull()
    return F.when(has_shortfall, ratio(issued, quantity)).when(has_quantities, 1.0)


def is_stockout() -> Column:
    return coalesce_false(F.col("inventory_level") <= 0)


def forecast_error() -> Column:
    """Return forecast minus actual demand; positive values indicate over-forecasting."""
    # Adding a bigint zero prevents integer overflow and, unlike a cast, keeps imputed fractions.
    return F.col("forecast_demand") + F.lit(0).cast("bigint") - F.col("demand")


def forecast_error_pct() -> Column:
    return _percent_of_positive(F.abs(forecast_error()), "demand")
